"""Preprocessing fits: medians, modes, one-hot levels, moments, class weights.

Each fit is one aggregation that returns a small table (features x levels at
most); applying it is a projection with the fitted values as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators.ordered import order_statistics


def median_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, median``: exact median of non-null values (mean of the two
    middle ones for an even count); NULL when a column has no values."""
    med = order_statistics(df, cols, [(1, 2)])
    return df.sparkSession.createDataFrame(
        [(c, med[c][0] if med[c] else None) for c in cols], "feature string, median double"
    )


def mode_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, mode``: most frequent non-null text, ties to the smallest."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v")) for c in cols]
    counts = (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("v").isNotNull())
        .groupBy("feature", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    best = counts.groupBy("feature").agg(
        F.min_by("v", F.struct((-F.col("cnt")).alias("neg"), F.col("v").alias("v"))).alias("mode")
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, position int")
    return names.join(best, "feature", "left").orderBy("position").select("feature", "mode")


def fill_columns(values: dict[str, object], cols: Sequence[str]) -> list[Column]:
    """``coalesce(col, fitted value)`` for each column."""
    return [
        F.coalesce(F.col(c), F.lit(values.get(c))).alias(c) if values.get(c) is not None else F.col(c)
        for c in cols
    ]


def one_hot_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, level, slot``: training levels in code-point order, slot 0-based."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols]
    levels = df.select(F.inline(F.array(*entries))).where(F.col("level").isNotNull()).distinct()
    # One partition per feature holds only that feature's distinct levels.
    w = Window.partitionBy("feature").orderBy("level")
    return levels.select("feature", "level", (F.row_number().over(w) - 1).cast("int").alias("slot"))


def moments_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, mean, std``: training mean and population deviation, with a
    zero deviation replaced by 1."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]
    long = df.select(F.inline(F.array(*entries)))
    agg = long.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, position int")
    return (
        names.join(agg, "feature", "left")
        .orderBy("position")
        .select(
            "feature",
            "mean",
            F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("std"),
        )
    )


def standardized_columns(moments: dict[str, tuple[float, float]], cols: Sequence[str]) -> list[Column]:
    """``(x - mean) / std`` per column with the fitted moments as literals."""
    return [
        ((F.col(c) - F.lit(moments[c][0])) / F.lit(moments[c][1])).alias(c) for c in cols
    ]


def balanced_weights(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """``label, n_class, weight`` with weight n / (2 * n_class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # Two label values: the window over them is tiny.
    total = F.sum("n_class").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col(label).cast("int").alias(label),
        "n_class",
        (total / (F.lit(2.0) * F.col("n_class"))).alias("weight"),
    )


def weight_column(weights: dict[int, float], label: str = S.LABEL) -> Column:
    """Row weight from the class weights, as a literal map lookup."""
    w = F.lit(1.0)
    for cls, value in weights.items():
        w = F.when(F.col(label) == F.lit(cls), F.lit(float(value))).otherwise(w)
    return w
