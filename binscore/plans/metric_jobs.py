"""Metric jobs over a simple risk score and over feature drift.

The score is ``round(1 - EXT_SOURCE_2, 2)`` (half away from zero): the
external score inverted so that higher means riskier, rounded so that ties
are common. Rows without EXT_SOURCE_2 are dropped.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators import metrics as M
from binscore.operators.ordered import value_splits
from binscore.plans.inputs import application_table
from binscore.sources.tables import scan_applications


def external_risk_score(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``SK_ID_CURR, TARGET, score`` (and ``extra`` columns) for rows with EXT_SOURCE_2."""
    app = scan_applications(spark, data_dir, "train")
    return app.where(F.col("EXT_SOURCE_2").isNotNull()).select(
        S.KEY, S.LABEL, *extra, F.round(F.lit(1.0) - F.col("EXT_SOURCE_2"), 2).alias("score")
    )


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending mean-tie rank of the risk score per applicant."""
    return M.average_rank(external_risk_score(spark, data_dir))


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware AUC of the risk score."""
    return M.binary_metrics(external_risk_score(spark, data_dir)).select(
        "auc", F.col("n_bad").cast("long").alias("n_bad"), (F.col("n") - F.col("n_bad")).cast("long").alias("n_good")
    )


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of the risk score."""
    return M.binary_metrics(external_risk_score(spark, data_dir)).select("gini")


def ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov statistic of the risk score, tied blocks as one step."""
    return M.binary_metrics(external_risk_score(spark, data_dir)).select("ks")


def cumulative_good_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative bad and good shares per distinct score, riskiest first."""
    ladder = M.score_ladder(external_risk_score(spark, data_dir))
    return M.cumulative_good_bad(ladder).orderBy(F.desc("score"))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and KS of the risk score within each contract type."""
    scored = external_risk_score(spark, data_dir, ("NAME_CONTRACT_TYPE",)).withColumnRenamed(
        "NAME_CONTRACT_TYPE", "segment"
    )
    return M.binary_metrics(scored, group_cols=["segment"], strict=False).select(
        "segment", F.col("n").cast("long").alias("n"), F.col("n_bad").cast("long").alias("n_bad"), "auc", "ks"
    )


def auc_approx(spark: SparkSession, data_dir: str, n_buckets: int = 4096) -> DataFrame:
    """AUC from a histogram of the score over approximate-quantile buckets.

    Pairs in different buckets are ordered exactly; pairs inside a bucket
    count one half, unless both rows hold the bucket's lower split value,
    which is kept apart so that a heavy tie stays exact. The error is at most
    half the share of bad-good pairs sharing a bucket, about 1 / (2 n_buckets)
    for equal-frequency buckets. One approximate pass and one aggregation.
    """
    scored = external_risk_score(spark, data_dir)
    splits = value_splits(scored, ["score"], n_buckets)[0]
    b = Bucketizer(splits=splits, inputCol="score", outputCol="__b", handleInvalid="keep").transform(scored)
    lower = F.element_at(F.array(*[F.lit(float(s)) for s in splits]), F.col("__b").cast("int") + 1)
    keyed = b.select(
        S.LABEL, (F.col("__b") * 2 + F.when(F.col("score") == lower, 0).otherwise(1)).alias("score")
    )
    # The histogram has 2 * n_buckets rows at most, at any table size.
    m = M.binary_metrics(keyed, "score", rows_per_bucket=None)
    return m.select("auc", F.col("n_bad").cast("long").alias("n_bad"), (F.col("n") - F.col("n_bad")).cast("long").alias("n_good"))


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of EXT_SOURCE_2 from application_train to application_test."""
    train = scan_applications(spark, data_dir, "train")
    test = scan_applications(spark, data_dir, "test")
    return M.psi_table(train, test, ["EXT_SOURCE_2"]).select("psi", "n_bins")


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and stability band of the 26 numeric application candidates."""
    train = application_table(spark, data_dir, "train")
    test = application_table(spark, data_dir, "test")
    return M.psi_report(train, test, S.APPLICATION_NUMERIC_CANDIDATES)
