"""Application features: one narrow projection per applicant, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import columns as C


def days_to_years(app: DataFrame) -> DataFrame:
    """AGE_YEARS and EMPLOYED_YEARS from the day offsets; the employment
    placeholder gives NULL."""
    return app.select(
        S.KEY,
        C.days_to_years("DAYS_BIRTH").alias("AGE_YEARS"),
        C.days_to_years("DAYS_EMPLOYED", drop_placeholder=True).alias("EMPLOYED_YEARS"),
    )


def sentinel_to_null(app: DataFrame) -> DataFrame:
    """DAYS_EMPLOYED_ANOM flags the placeholder; DAYS_EMPLOYED_CLEAN blanks it."""
    return app.select(
        S.KEY,
        C.placeholder_flag("DAYS_EMPLOYED").alias("DAYS_EMPLOYED_ANOM"),
        C.without_placeholder("DAYS_EMPLOYED").alias("DAYS_EMPLOYED_CLEAN"),
    )


def _ratio_columns():
    return [
        C.safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("CREDIT_INCOME_RATIO"),
        C.safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_RATIO"),
        C.safe_ratio("AMT_ANNUITY", "AMT_CREDIT").alias("CREDIT_TERM"),
        C.safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("CREDIT_GOODS_RATIO"),
        C.safe_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_FAM_MEMBER"),
    ]


def affordability_ratios(app: DataFrame) -> DataFrame:
    """Credit, annuity and income ratios; NULL on a NULL side or a zero denominator."""
    return app.select(S.KEY, *_ratio_columns())


def _ext_columns(cols=S.EXT_SOURCES):
    return [
        C.row_mean(cols).alias("EXT_SOURCE_MEAN"),
        C.row_sample_std(cols).alias("EXT_SOURCE_STD"),
        C.present_count(cols).alias("EXT_SOURCE_COUNT"),
    ]


def ext_source_row_stats(app: DataFrame) -> DataFrame:
    """Mean, sample deviation and count of the present external scores."""
    return app.select(S.KEY, *_ext_columns())


def application_features(app: DataFrame) -> DataFrame:
    """The 39-column application feature table (38 without TARGET).

    TARGET (when present), the key, 16 raw numerics, 10 categoricals as read,
    then 11 engineered features, in one projection.
    """
    label = [S.LABEL] if S.LABEL in app.columns else []
    return app.select(
        *label,
        S.KEY,
        *S.RAW_NUMERIC,
        *S.CATEGORICAL,
        C.days_to_years("DAYS_BIRTH").alias("AGE_YEARS"),
        C.placeholder_flag("DAYS_EMPLOYED").alias("DAYS_EMPLOYED_ANOM"),
        C.days_to_years("DAYS_EMPLOYED", drop_placeholder=True).alias("EMPLOYED_YEARS"),
        *_ratio_columns(),
        *_ext_columns(),
    )


def status_flags(previous: DataFrame) -> DataFrame:
    """IS_APPROVED and IS_REFUSED 0/1 flags from the exact status text."""
    return previous.select(
        "SK_ID_PREV",
        S.KEY,
        C.equals_flag("NAME_CONTRACT_STATUS", "Approved").alias("IS_APPROVED"),
        C.equals_flag("NAME_CONTRACT_STATUS", "Refused").alias("IS_REFUSED"),
    )


def payment_gaps(instalments: DataFrame) -> DataFrame:
    """DAYS_LATE (paid day - due day) and SHORTFALL (due - paid) per payment row."""
    return instalments.select(
        "SK_ID_PREV",
        S.KEY,
        "NUM_INSTALMENT_NUMBER",
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("DAYS_LATE"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("SHORTFALL"),
    )


def card_utilization(cards: DataFrame) -> DataFrame:
    """Balance over credit limit per monthly card row; NULL for a zero limit."""
    return cards.select(
        "SK_ID_PREV",
        S.KEY,
        "MONTHS_BALANCE",
        C.safe_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL").alias("UTILIZATION"),
    )
