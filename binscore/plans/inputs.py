"""Typed inputs of the jobs: application features, history features, applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binscore.operators.features import application_features
from binscore.operators.history import applicant_feature_table, history_features
from binscore.sources.tables import scan_applications, scan_history, table_path
from binscore.sources.versions import read_or_build

HISTORY_TABLES = [
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
]


def application_table(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The application feature table of ``application_{split}``."""
    return application_features(scan_applications(spark, data_dir, split))


def history_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: scan_history(spark, data_dir, name) for name in HISTORY_TABLES}


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """SK_ID_CURR and the 28 history features."""
    h = history_inputs(spark, data_dir)
    return history_features(
        h["bureau"],
        h["bureau_balance"],
        h["previous_application"],
        h["pos_cash_balance"],
        h["credit_card_balance"],
        h["installments_payments"],
    )


def stored_history(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The history features stored below ``path``; built anew when a history table changed."""
    sources = [table_path(data_dir, name, fmt) for name in HISTORY_TABLES for fmt in ("parquet", "csv")]
    return read_or_build(spark, path, lambda: history_table(spark, data_dir), sources)


def applicant_table(
    spark: SparkSession, data_dir: str, split: str = "train", history: DataFrame | None = None
) -> DataFrame:
    """Application features of ``split`` with history features attached: those
    given, or else built from the tables."""
    history = history if history is not None else history_table(spark, data_dir)
    return applicant_feature_table(application_table(spark, data_dir, split), history)
