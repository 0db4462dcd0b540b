"""Seeded, reproducible stratified train/validation split.

Within each class, applicants are ordered by the MD5 of ``"<seed>:<key>"`` and
the first ``ceil(share * class size)`` are validation. Ranking a whole class in
one window would sort most of the table in a single task; instead the hash's
leading hex digits cut each class into uniform buckets, bucket counts locate
the bucket that holds the cut-off rank, and only that bucket is sorted. The
result is one threshold hash per class, applied as a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators.ordered import order_statistics


def split_hash(key: str = S.KEY, seed: int = 42) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"`` (key in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def validation_thresholds(
    df: DataFrame,
    seed: int = 42,
    share: float = 0.2,
    key: str = S.KEY,
    label: str = S.LABEL,
    prefix_digits: int = 4,
) -> dict:
    """Per class value: the largest hash that is still in validation (None when
    the class gets no validation rows)."""
    h = split_hash(key, seed)
    hashed = df.select(F.col(label).alias("cls"), h.alias("h")).select(
        "cls", "h", F.conv(F.substring("h", 1, prefix_digits), 16, 10).cast("int").alias("bucket")
    )
    counts = hashed.groupBy("cls", "bucket").agg(F.count(F.lit(1)).alias("cnt"))
    below = Window.partitionBy("cls").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("cls")
    counts = counts.select(
        "cls",
        "bucket",
        "cnt",
        F.coalesce(F.sum("cnt").over(below), F.lit(0)).alias("off"),
        F.sum("cnt").over(whole).alias("n_class"),
    )
    # Zero-based rank of the last validation row of each class.
    target = F.ceil(F.col("n_class") * F.lit(share)).cast("long") - 1
    located = counts.where(
        (target >= 0) & (target >= F.col("off")) & (target < F.col("off") + F.col("cnt"))
    ).select("cls", "bucket", (target - F.col("off")).alias("local_rank"))
    order = Window.partitionBy("cls", "bucket").orderBy("h")
    picked = (
        hashed.join(located, ["cls", "bucket"])
        .select("cls", "h", "local_rank", (F.row_number().over(order) - 1).alias("rn"))
        .where(F.col("rn") == F.col("local_rank"))
        .select("cls", "h")
        .collect()
    )
    return {r["cls"]: r["h"] for r in picked}


def validation_flag(
    thresholds: dict, seed: int = 42, key: str = S.KEY, label: str = S.LABEL
) -> Column:
    """Boolean column: the row falls in validation under ``thresholds``."""
    h = split_hash(key, seed)
    flag = F.lit(False)
    for cls, top in thresholds.items():
        flag = F.when(F.col(label) == F.lit(cls), h <= F.lit(top)).otherwise(flag)
    return flag


def stratified_split(
    df: DataFrame, seed: int = 42, share: float = 0.2, key: str = S.KEY, label: str = S.LABEL
) -> DataFrame:
    """``df`` with a boolean ``is_validation`` column."""
    th = validation_thresholds(df, seed, share, key, label)
    return df.withColumn("is_validation", validation_flag(th, seed, key, label))


def stratified_folds(
    df: DataFrame, n_folds: int = 5, seed: int = 42, key: str = S.KEY, label: str = S.LABEL, prefix_digits: int = 4
) -> DataFrame:
    """``df`` with an int column ``fold`` from 1 to ``n_folds``, each class dealt out evenly.

    Rows are ranked within their class by the hash of :func:`split_hash`; the rank modulo
    ``n_folds`` gives the fold. A bucket of hashes is sorted by itself and starts at the
    number of rows in lower buckets, so that no task ranks a whole class. Rows without a
    label belong to no class and are left out.
    """
    hashed = df.where(F.col(label).isNotNull()).withColumn("__hash", split_hash(key, seed))
    hashed = hashed.withColumn("__bucket", F.substring("__hash", 1, prefix_digits))
    lower = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = hashed.groupBy(label, "__bucket").agg(F.count("*").alias("__n"))
    # At most 16^prefix_digits rows a class: a proven bound, so broadcast.
    starts = F.broadcast(counts.select(label, "__bucket", F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(label, "__bucket").orderBy("__hash"))
    rank = F.col("__start") + F.col("__place") - 1
    ranked = hashed.withColumn("__place", place).join(starts, [label, "__bucket"])
    return ranked.select(*df.columns, (rank % n_folds + 1).cast("int").alias("fold"))


def key_periods(df: DataFrame, n_periods: int = 5, key: str = S.KEY) -> DataFrame:
    """``df`` with an int column ``fold`` from 1 to ``n_periods``: equal parts in key order.

    Of n rows, that of rank r (from 0) is in part ``floor(n_periods * r / n) + 1``. Only the
    keys at which parts begin are looked up, so that nothing is sorted as a whole. Keys must
    be below 2^53.
    """
    n = df.where(F.col(key).isNotNull()).count()
    first_ranks = [-(-n * k // n_periods) for k in range(1, n_periods)]
    wanted = [(rank, max(n - 1, 1)) for rank in first_ranks if rank < n]
    starts = order_statistics(df, [key], wanted)[key] if wanted else []
    part = F.lit(1)
    for start in starts:
        part = part + (F.col(key) >= F.lit(int(start))).cast("int")
    return df.where(F.col(key).isNotNull()).withColumn("fold", part.cast("int"))
