"""Credit-history roll-ups: one row per credit, then one row per applicant.

Each history table is reduced to per-applicant features with partial (map-side)
aggregation, so an applicant who owns a large share of the rows costs one
buffer per task, not one hot reducer. The combined build unions the five
prepared tables and aggregates them in a single shuffle on the applicant key,
instead of five shuffles and four full outer joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import columns as C

ARREARS_STATUSES = ["1", "2", "3", "4", "5"]


def bureau_balance_rollup(bureau_balance: DataFrame) -> DataFrame:
    """Per SK_ID_BUREAU: BB_MONTHS_COUNT (non-null statuses) and
    BB_EVER_DELINQUENT (any status '1'..'5')."""
    return bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.count("STATUS").alias("BB_MONTHS_COUNT"),
        F.max(C.in_flag("STATUS", ARREARS_STATUSES)).alias("BB_EVER_DELINQUENT"),
    )


def bureau_with_balance(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Each bureau credit with its monthly roll-up (NULL without balance rows)."""
    rolled = bureau_balance_rollup(bureau_balance)
    return bureau.join(rolled, "SK_ID_BUREAU", "left").select(
        "SK_ID_BUREAU",
        S.KEY,
        *[c for c in bureau.columns if c not in ("SK_ID_BUREAU", S.KEY)],
        "BB_MONTHS_COUNT",
        "BB_EVER_DELINQUENT",
    )


# Each source below is prepared into prefixed columns plus a row marker, and
# its aggregates read only those columns. Rows of other sources hold NULL there,
# so the same aggregates work on one table or on the union of all five.


def _present(marker: str, expr: Column) -> Column:
    """NULL for applicants without rows in this source (counts and sums too)."""
    return F.when(F.count(marker) > 0, expr)


def _sum0(c: str) -> Column:
    """A sum over only NULL values is 0, not NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def _bureau_prepared(bureau_wb: DataFrame) -> DataFrame:
    return bureau_wb.select(
        S.KEY,
        F.lit(1).alias("b_row"),
        C.equals_flag("CREDIT_ACTIVE", "Active").alias("b_active"),
        F.col("DAYS_CREDIT").alias("b_days_credit"),
        F.col("CREDIT_DAY_OVERDUE").alias("b_overdue"),
        F.col("AMT_CREDIT_SUM").cast("double").alias("b_sum"),
        F.col("AMT_CREDIT_SUM_DEBT").cast("double").alias("b_debt"),
        F.col("BB_EVER_DELINQUENT").alias("b_delinquent"),
    )


def _bureau_aggs() -> list[Column]:
    p = partial(_present, "b_row")
    return [
        p(F.count("b_row")).alias("BUREAU_COUNT"),
        p(F.avg("b_active")).alias("BUREAU_ACTIVE_SHARE"),
        p(F.min("b_days_credit")).alias("BUREAU_DAYS_CREDIT_MIN"),
        p(F.avg("b_days_credit")).alias("BUREAU_DAYS_CREDIT_MEAN"),
        p(F.max("b_overdue")).alias("BUREAU_OVERDUE_MAX"),
        p(F.avg("b_overdue")).alias("BUREAU_OVERDUE_MEAN"),
        p(_sum0("b_sum")).alias("BUREAU_CREDIT_SUM_TOTAL"),
        p(_sum0("b_debt")).alias("BUREAU_CREDIT_SUM_DEBT_TOTAL"),
        p(F.avg("b_delinquent")).alias("BUREAU_EVER_DELINQUENT_SHARE"),
    ]


def _previous_prepared(previous: DataFrame) -> DataFrame:
    return previous.select(
        S.KEY,
        F.lit(1).alias("p_row"),
        C.equals_flag("NAME_CONTRACT_STATUS", "Approved").alias("p_approved"),
        C.equals_flag("NAME_CONTRACT_STATUS", "Refused").alias("p_refused"),
        F.col("AMT_APPLICATION").alias("p_amt_application"),
        F.col("AMT_CREDIT").alias("p_amt_credit"),
        F.col("DAYS_DECISION").alias("p_days_decision"),
    )


def _previous_aggs() -> list[Column]:
    p = partial(_present, "p_row")
    return [
        p(F.count("p_row")).alias("PREV_APP_COUNT"),
        p(F.avg("p_approved")).alias("PREV_APPROVED_SHARE"),
        p(F.avg("p_refused")).alias("PREV_REFUSED_SHARE"),
        p(F.avg("p_amt_application")).alias("PREV_AMT_APPLICATION_MEAN"),
        p(F.avg("p_amt_credit")).alias("PREV_AMT_CREDIT_MEAN"),
        p(F.max("p_days_decision")).alias("PREV_DAYS_DECISION_MAX"),
    ]


def _pos_prepared(pos: DataFrame) -> DataFrame:
    return pos.select(
        S.KEY,
        F.lit(1).alias("pc_row"),
        F.col("SK_DPD").alias("pc_dpd"),
        F.col("SK_DPD_DEF").alias("pc_dpd_def"),
        F.col("CNT_INSTALMENT").alias("pc_cnt_instalment"),
    )


def _pos_aggs() -> list[Column]:
    p = partial(_present, "pc_row")
    return [
        p(F.max("pc_dpd")).alias("POS_DPD_MAX"),
        p(F.avg("pc_dpd")).alias("POS_DPD_MEAN"),
        p(F.max("pc_dpd_def")).alias("POS_DPD_DEF_MAX"),
        p(F.avg("pc_cnt_instalment")).alias("POS_CNT_INSTALMENT_MEAN"),
    ]


def _card_prepared(cards: DataFrame) -> DataFrame:
    return cards.select(
        S.KEY,
        F.lit(1).alias("cc_row"),
        F.col("AMT_BALANCE").alias("cc_balance"),
        C.safe_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL").alias("cc_utilization"),
        F.col("SK_DPD").alias("cc_dpd"),
    )


def _card_aggs() -> list[Column]:
    p = partial(_present, "cc_row")
    return [
        p(F.avg("cc_balance")).alias("CC_BALANCE_MEAN"),
        p(F.max("cc_balance")).alias("CC_BALANCE_MAX"),
        p(F.avg("cc_utilization")).alias("CC_UTILIZATION_MEAN"),
        p(F.max("cc_dpd")).alias("CC_DPD_MAX"),
    ]


def _instalment_prepared(instalments: DataFrame) -> DataFrame:
    return instalments.select(
        S.KEY,
        F.lit(1).alias("i_row"),
        F.col("AMT_INSTALMENT").alias("i_amt_instalment"),
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("i_days_late"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("i_shortfall"),
    )


def _instalment_aggs() -> list[Column]:
    p = partial(_present, "i_row")
    return [
        p(F.count("i_amt_instalment")).alias("INSTAL_COUNT"),
        p(F.avg("i_days_late")).alias("INSTAL_DAYS_LATE_MEAN"),
        p(F.max("i_days_late")).alias("INSTAL_DAYS_LATE_MAX"),
        p(F.avg("i_shortfall")).alias("INSTAL_SHORTFALL_MEAN"),
        p(_sum0("i_shortfall")).alias("INSTAL_SHORTFALL_SUM"),
    ]


def _rollup(prepared: DataFrame, aggs: Callable[[], list[Column]]) -> DataFrame:
    return prepared.groupBy(S.KEY).agg(*aggs())


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Nine per-applicant features of credits held at other lenders."""
    return _rollup(_bureau_prepared(bureau_with_balance(bureau, bureau_balance)), _bureau_aggs)


def previous_application_rollup(previous: DataFrame) -> DataFrame:
    """Count, approval and refusal shares, mean amounts, latest decision."""
    return _rollup(_previous_prepared(previous), _previous_aggs)


def pos_cash_rollup(pos: DataFrame) -> DataFrame:
    """Days-past-due statistics and mean term of cash-loan monthly records."""
    return _rollup(_pos_prepared(pos), _pos_aggs)


def credit_card_rollup(cards: DataFrame) -> DataFrame:
    """Card balance statistics, mean row utilisation, worst days past due."""
    return _rollup(_card_prepared(cards), _card_aggs)


def installment_rollup(instalments: DataFrame) -> DataFrame:
    """Instalment count, lateness and shortfall statistics."""
    return _rollup(_instalment_prepared(instalments), _instalment_aggs)


def instalment_aggregates() -> list[Column]:
    """Aggregates of :func:`installment_rollup` over prepared rows (for streams)."""
    return _instalment_aggs()


def instalment_prepared(instalments: DataFrame) -> DataFrame:
    return _instalment_prepared(instalments)


def history_features(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    previous: DataFrame,
    pos: DataFrame,
    cards: DataFrame,
    instalments: DataFrame,
) -> DataFrame:
    """SK_ID_CURR and the 28 history features, one row per applicant with any
    history; a feature is NULL when the applicant has no row in its table."""
    parts = [
        _bureau_prepared(bureau_with_balance(bureau, bureau_balance)),
        _previous_prepared(previous),
        _pos_prepared(pos),
        _card_prepared(cards),
        _instalment_prepared(instalments),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    aggs = _bureau_aggs() + _previous_aggs() + _pos_aggs() + _card_aggs() + _instalment_aggs()
    return union.groupBy(S.KEY).agg(*aggs).select(S.KEY, *S.HISTORY_FEATURES)


def applicant_feature_table(app_features: DataFrame, history: DataFrame) -> DataFrame:
    """Application features with the history features attached (NULL when the
    applicant has no history): 67 columns with TARGET."""
    return app_features.join(history, S.KEY, "left").select(
        *app_features.columns, *S.HISTORY_FEATURES
    )
