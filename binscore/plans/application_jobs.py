"""Jobs over the application table: scan, engineered features, profiles, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binscore import schema as S
from binscore.operators import features as FT
from binscore.operators import profile as PR
from binscore.operators.split import validation_flag, validation_thresholds
from binscore.plans.inputs import application_table
from binscore.sources.tables import scan_applications, scan_history


def scan_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 used application_train columns, typed, picked by name."""
    return scan_applications(spark, data_dir, "train")


def days_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and employment length in years per applicant."""
    return FT.days_to_years(scan_applications(spark, data_dir, "train"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment placeholder flag and cleaned employment days per applicant."""
    return FT.sentinel_to_null(scan_applications(spark, data_dir, "train"))


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit, annuity and income ratios per applicant."""
    return FT.affordability_ratios(scan_applications(spark, data_dir, "train"))


def ext_source_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and count of the present external scores."""
    return FT.ext_source_row_stats(scan_applications(spark, data_dir, "train"))


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column application feature table of application_train."""
    return application_table(spark, data_dir, "train")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of each outcome in application_train."""
    return PR.class_balance(scan_applications(spark, data_dir, "train").select(S.LABEL))


FEATURE_SUMMARY_COLUMNS = [S.LABEL, S.KEY, *S.RAW_NUMERIC, *S.ENGINEERED]


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric feature column."""
    return PR.feature_summary(application_table(spark, data_dir, "train"), FEATURE_SUMMARY_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, share: float = 0.2) -> DataFrame:
    """SK_ID_CURR, TARGET and the seeded 80/20 validation flag."""
    app = scan_applications(spark, data_dir, "train").select(S.KEY, S.LABEL)
    th = validation_thresholds(app, seed, share)
    return app.select(S.KEY, S.LABEL, validation_flag(th, seed).alias("is_validation"))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and refused flags of earlier applications."""
    return FT.status_flags(scan_history(spark, data_dir, "previous_application"))


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days late and amount short per instalment payment row."""
    return FT.payment_gaps(scan_history(spark, data_dir, "installments_payments"))


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance over limit per monthly card row."""
    return FT.card_utilization(scan_history(spark, data_dir, "credit_card_balance"))
