"""Table profiles: class balance, descriptive statistics, missing shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators.ordered import order_statistics


def class_balance(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """``label, n, total, share`` per label value present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # At most a handful of label values: the window over them is tiny.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col(label).cast("int").alias(label),
        "n",
        total.alias("total"),
        (F.col("n") / total.cast("double")).alias("share"),
    )


def feature_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, count, mean, std, min, p25, p50, p75, max`` per column.

    Moments and extremes come from one aggregation; the quartiles are exact
    (linear interpolation) from :func:`order_statistics`.
    """
    spark = df.sparkSession
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]
    long = df.select(F.inline(F.array(*entries)))
    moments = long.groupBy("feature").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    q = order_statistics(df, cols, [(1, 4), (2, 4), (3, 4)])
    quart = spark.createDataFrame(
        [(c, *q[c]) for c in cols if q[c]], "feature string, p25 double, p50 double, p75 double"
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, position int")
    return (
        names.join(moments, "feature", "left")
        .join(quart, "feature", "left")
        .select(
            "feature",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean",
            F.when(F.col("count") > 1, F.col("std")).alias("std"),
            "min",
            "p25",
            "p50",
            "p75",
            "max",
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def missing_share(df: DataFrame, exclude: Sequence[str] = (S.KEY,)) -> DataFrame:
    """``feature, pct_missing``: percent of NULL rows per column, one decimal,
    ties to even. One pass over the table."""
    cols = [c for c in df.columns if c not in exclude]
    row = df.agg(
        *[F.avg(F.col(c).isNull().cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    entries = [
        F.struct(F.lit(c).alias("feature"), F.bround(F.col(f"m{i}") * 100.0, 1).alias("pct_missing"))
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*entries)))
