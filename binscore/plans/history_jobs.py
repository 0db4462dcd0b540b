"""Jobs over the credit-history tables: roll-ups, the stored feature table."""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from binscore import schema as S
from binscore.operators import history as H
from binscore.operators.arrears import loan_arrears
from binscore.operators.audit import checked_rows, clean_rows, fault_counts, faulty_rows
from binscore.operators.profile import missing_share as missing_share_op
from binscore.plans.inputs import HISTORY_TABLES, applicant_table, history_table
from binscore.session import job_dir, shared_dir
from binscore.sources.tables import read_columns, scan_history, table_path, write_table
from binscore.sources.versions import add_version

log = logging.getLogger(__name__)


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of status history and ever-in-arrears flag per bureau credit."""
    return H.bureau_balance_rollup(scan_history(spark, data_dir, "bureau_balance"))


def bureau_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bureau credit with its monthly-history roll-up."""
    wb = H.bureau_with_balance(
        scan_history(spark, data_dir, "bureau"), scan_history(spark, data_dir, "bureau_balance")
    )
    return wb.select("SK_ID_BUREAU", S.KEY, "BB_MONTHS_COUNT", "BB_EVER_DELINQUENT")


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine features per applicant of credits at other lenders."""
    return H.bureau_rollup(
        scan_history(spark, data_dir, "bureau"), scan_history(spark, data_dir, "bureau_balance")
    )


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications per applicant: count, shares, amounts, recency."""
    return H.previous_application_rollup(scan_history(spark, data_dir, "previous_application"))


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days-past-due statistics and mean term of cash loans per applicant."""
    return H.pos_cash_rollup(scan_history(spark, data_dir, "pos_cash_balance"))


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card balance statistics, utilisation and days past due per applicant."""
    return H.credit_card_rollup(scan_history(spark, data_dir, "credit_card_balance"))


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment count, lateness and shortfall per applicant."""
    return H.installment_rollup(scan_history(spark, data_dir, "installments_payments"))


def loan_arrears_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was overdue on each earlier loan on the day of the new application, and since when."""
    return loan_arrears(read_columns(spark, data_dir, "installments_payments", S.TABLE_TYPES["installments_payments"]))


def stored_table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Fixed location of a stored table built from ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}/{digest}"


def build_history_features(spark: SparkSession, data_dir: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Roll the six history tables up, store the result as the newest version below ``path``
    and report the percent missing per feature.

    Returns the stored table, read back, and the missing-share report, stored likewise.
    """
    path = path or stored_table_path(spark, "history_features", data_dir)
    stored = spark.read.parquet(add_version(history_table(spark, data_dir), path).folder)
    report = spark.read.parquet(add_version(missing_share_op(stored), f"{path}_missing_share").folder)
    for row in report.collect():
        log.info("missing %-32s %5.1f%%", row["feature"], row["pct_missing"])
    return stored, report


def history_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-applicant history feature table."""
    stored, _ = build_history_features(spark, data_dir)
    return stored


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per history feature, one decimal."""
    return missing_share_op(history_table(spark, data_dir))


def applicant_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application features of application_train with history attached (67 columns)."""
    return applicant_table(spark, data_dir, "train")


def history_tables_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set repeated and ownerless rows of the six history tables aside and count them.

    Monthly statuses belong to a credit of ``bureau``, all other rows to an applicant.
    Below ``out_dir``, ``clean/<table>`` holds what is left of each table with all its
    columns, and ``set_aside/<table>`` the other rows with the reason.
    """
    out_dir = out_dir or job_dir(spark, "history_audit")
    log.info("history audit: tables go to %s", out_dir)
    applicants = [spark.read.parquet(table_path(data_dir, f"application_{s}")) for s in ("train", "test")]
    credits = [spark.read.parquet(table_path(data_dir, "bureau"))]
    counts = []
    for name in HISTORY_TABLES:
        key, owners = ("SK_ID_BUREAU", credits) if name == "bureau_balance" else (S.KEY, applicants)
        write_table(checked_rows(spark.read.parquet(table_path(data_dir, name)), key, owners), f"{out_dir}/checked/{name}")
        checked = spark.read.parquet(f"{out_dir}/checked/{name}")
        write_table(clean_rows(checked), f"{out_dir}/clean/{name}")
        write_table(faulty_rows(checked), f"{out_dir}/set_aside/{name}")
        counts.append(fault_counts(checked, name))
    return reduce(DataFrame.unionByName, counts)
