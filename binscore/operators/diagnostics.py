"""Model diagnostics: collinearity, agreement between models, coefficient gaps."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binscore.operators.model import LinearModel


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant
    or there are fewer than two rows."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def correlation_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, r`` for every pair a before b in ``features``.

    The d x d matrix comes from MLlib's distributed Gramian (one pass, d^2
    memory per task); a constant column gives NULL. Feed standardised
    columns: centring keeps the Gramian well conditioned.
    """
    spark = df.sparkSession
    feats = list(features)
    if len(feats) < 2:
        return spark.createDataFrame([], "feature_a string, feature_b string, r double")
    vec = VectorAssembler(inputCols=feats, outputCol="__v", handleInvalid="keep").transform(df)
    matrix = Correlation.corr(vec.select("__v"), "__v", "pearson").head()[0].toArray()
    rows = []
    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            r = float(matrix[i][j])
            rows.append((feats[i], feats[j], None if math.isnan(r) else r, i, j))
    t = spark.createDataFrame(rows, "feature_a string, feature_b string, r double, i int, j int")
    return t.orderBy("i", "j").select("feature_a", "feature_b", "r")


def top_correlated_pairs(pairs: DataFrame, features: Sequence[str], k: int = 10) -> DataFrame:
    """The k pairs with the largest |r|, NULL last, ties in pair order."""
    pos = {f: i for i, f in enumerate(features)}
    spark = pairs.sparkSession
    order = spark.createDataFrame(list(pos.items()), "f string, p int")
    ranked = (
        pairs.join(order.withColumnRenamed("f", "feature_a").withColumnRenamed("p", "pa"), "feature_a")
        .join(order.withColumnRenamed("f", "feature_b").withColumnRenamed("p", "pb"), "feature_b")
    )
    # The pair table has d * (d - 1) / 2 rows for d kept features: small.
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "pa", "pb")
    return (
        ranked.select("feature_a", "feature_b", "r", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .orderBy("rank")
        .select("rank", "feature_a", "feature_b", "r")
    )


def coefficient_gap(spark: SparkSession, a: LinearModel, b: LinearModel) -> DataFrame:
    """``feature, coef_a, coef_b, gap`` over the features of model a."""
    cb = b.coef_map()
    rows = [(f, float(w), float(cb[f]), abs(float(w) - float(cb[f]))) for f, w in zip(a.features, a.coef)]
    return spark.createDataFrame(rows, "feature string, coef_a double, coef_b double, gap double")


def top_coefficient_gaps(gaps: DataFrame, k: int = 8) -> DataFrame:
    """The k largest gaps, ties by feature name."""
    # One row per kept feature: small.
    w = Window.orderBy(F.desc("gap"), F.asc("feature"))
    return (
        gaps.select("*", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .orderBy("rank")
        .select("rank", "feature", "coef_a", "coef_b", "gap")
    )
