"""Streaming jobs over the stored tables: each reads its table as a file stream,
processes what is there and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binscore.operators.scorecard import load_scorecard, save_scorecard
from binscore.plans import fixed_scorecard as FX
from binscore.session import job_dir
from binscore.sources.tables import table_path
from binscore.streaming import rollups as R
from binscore.streaming.scoring import score_stream, scored_table


def bureau_balance_rollup_stream(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per-credit status roll-up kept current over a bureau_balance stream.

    Given the same ``table_dir`` again, it takes in only what has arrived since.
    """
    base = table_dir or job_dir(spark, "bureau_balance_rollup_stream")
    return R.bureau_balance_rollup_stream(
        spark, table_path(data_dir, "bureau_balance"), f"{base}/table", f"{base}/checkpoint"
    )


def installment_rollup_stream(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per-applicant instalment roll-up kept current over a payment stream.

    Given the same ``table_dir`` again, it takes in only what has arrived since.
    """
    base = table_dir or job_dir(spark, "installment_rollup_stream")
    return R.installment_rollup_stream(
        spark, table_path(data_dir, "installments_payments"), f"{base}/table", f"{base}/checkpoint"
    )


def score_applications_stream(spark: SparkSession, data_dir: str, card_dir: str | None = None) -> DataFrame:
    """Scores and reasons appended for each application_test row as it arrives.

    ``card_dir`` holds the scorecard to use. Without it the six-feature scorecard is
    fitted and stored first.
    """
    base = job_dir(spark, "score_applications_stream")
    if card_dir is None:
        card_dir = f"{base}/scorecard"
        save_scorecard(FX.fixed_model(spark, data_dir).card, spark, card_dir)
    card = load_scorecard(spark, card_dir)
    score_stream(spark, table_path(data_dir, "application_test"), card, f"{base}/scores", f"{base}/checkpoint")
    return scored_table(spark, f"{base}/scores")
