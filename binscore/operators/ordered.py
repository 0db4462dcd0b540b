"""Running totals and exact order statistics over sorted values, without a global sort.

A window ordered over a whole column runs in a single task, and Spark's exact
``percentile`` keeps every value of a group in one buffer. Both break at scale.
Instead:

1. one aggregation counts the values of each column; the number of buckets is
   chosen so that a bucket holds about ``rows_per_bucket`` values, up to
   ``MAX_BUCKETS``, which bounds what reaches the driver at any table size;
2. with more than one bucket, one approximate pass (``approxQuantile``) gives
   the bucket splits, and ``Bucketizer`` assigns buckets by binary search on
   the JVM side;
3. values are reduced to one row per distinct value with map-side
   aggregation, so a value held by a third of all rows is one row;
4. a running total is the bucket's offset (from the small table of bucket
   totals) plus a running sum inside the bucket, a window partitioned by
   bucket.

Exact order statistics narrow the intervals that hold the wanted ranks, pass by pass,
until what is left to sort fits into a task.

At small sizes everything is one bucket and the plan is a plain window per
column; at large sizes the work spreads over up to ``MAX_BUCKETS`` buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")

# Values a single window task sorts at most (distinct values, after reduction).
DEFAULT_ROWS_PER_BUCKET = 2_000_000

# Buckets of one column at most; larger tables get larger buckets, whose sorts spill.
MAX_BUCKETS = 2048


# Parts into which one pass cuts an interval of values.
PARTS = 64


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys may be NULL)."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def value_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Non-null values per column, in one aggregation."""
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Distinct values per column, within a few percent, in one aggregation of small sketches."""
    row = df.agg(*[F.approx_count_distinct(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}


def bucket_count(counts: Mapping[str, int], rows_per_bucket: int) -> int:
    biggest = max(counts.values(), default=0)
    return min(MAX_BUCKETS, max(1, math.ceil(biggest / max(1, rows_per_bucket))))


def value_splits(
    df: DataFrame, cols: Sequence[str], n_buckets: int, rel_err: float | None = None
) -> list[list[float]]:
    """Strictly increasing bucket splits per column, from one approximate pass."""
    if n_buckets <= 1 or not cols:
        return [[-INF, INF] for _ in cols]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    err = rel_err if rel_err is not None else 1.0 / (4 * n_buckets)
    quantiles = df.approxQuantile(list(cols), probs, err)
    out = []
    for q in quantiles:
        inner = sorted({float(v) for v in q if v is not None and math.isfinite(v)})
        # Bucketizer needs three splits at least, also for a column without values.
        out.append([-INF, *(inner or [0.0]), INF])
    return out


def _plain(name: str) -> Column:
    """The value as a double; -0.0 becomes 0.0, so that the tie stays in one bucket."""
    return F.col(name).cast("double") + F.lit(0.0)


def bucketed_values(
    df: DataFrame,
    cols: Sequence[str],
    measures: Mapping[str, Column] | None = None,
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    n_buckets: int = 1,
) -> tuple[DataFrame, list[str]]:
    """One row per row and feature: group columns, feature, value, bucket and measures.

    ``cols`` are numeric columns of ``df``; the long result names them
    ``names`` (default: the column names). NULL values are dropped. The
    measure ``n`` (row count) is always present. A projection without shuffle.
    """
    names = list(names) if names is not None else list(cols)
    measures = dict(measures or {})
    measures.setdefault("n", F.lit(1))
    splits = value_splits(df, cols, n_buckets)
    bcols = [f"__bucket_{i}" for i in range(len(cols))]
    if all(len(s) == 2 for s in splits):
        bucketed = df.select("*", *[F.lit(0).alias(b) for b in bcols])
    else:
        dcols = [f"__value_{i}" for i in range(len(cols))]
        prepared = df.select("*", *[_plain(c).alias(d) for c, d in zip(cols, dcols)])
        bucketed = Bucketizer(
            splitsArray=splits, inputCols=dcols, outputCols=bcols, handleInvalid="keep"
        ).transform(prepared)
    entries = [
        F.struct(
            F.lit(name).alias("feature"),
            _plain(c).alias("value"),
            F.col(b).cast("int").alias("bucket"),
        )
        for name, c, b in zip(names, cols, bcols)
    ]
    long = bucketed.select(
        *group_cols,
        *[m.alias(f"__m_{k}") for k, m in measures.items()],
        F.inline(F.array(*entries)),
    ).where(F.col("value").isNotNull())
    return long, list(measures)


def _distinct(long: DataFrame, measures: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return long.groupBy(*keys).agg(*[F.sum(f"__m_{k}").alias(k) for k in measures])


def running_totals(
    df: DataFrame,
    cols: Sequence[str],
    measures: Mapping[str, Column] | None = None,
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per (group, feature, distinct value) in ascending order: each measure,
    ``cum_<m>`` its running sum up to and including the value, and ``tot_<m>``
    the total over the group and feature.

    Buckets hold ``rows_per_bucket`` distinct values; None skips the counting pass
    where a column is known to have few distinct values."""
    nb = 1 if rows_per_bucket is None else bucket_count(distinct_counts(df, cols), rows_per_bucket)
    long, ms = bucketed_values(df, cols, measures, group_cols, names, nb)
    part = [*group_cols, "feature"]
    distinct = _distinct(long, ms, [*part, "bucket", "value"])
    if nb == 1:
        upto = Window.partitionBy(*part).orderBy("value").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        whole = Window.partitionBy(*part)
        return distinct.select(
            *part,
            "value",
            *ms,
            *[F.sum(m).over(upto).alias(f"cum_{m}") for m in ms],
            *[F.sum(m).over(whole).alias(f"tot_{m}") for m in ms],
        )
    keys = [*part, "bucket"]
    totals = distinct.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in ms])
    below = Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    # At most groups x features x buckets rows.
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(m).over(below), F.lit(0)).alias(f"off_{m}") for m in ms],
        *[F.sum(m).over(whole).alias(f"tot_{m}") for m in ms],
    )
    inside = Window.partitionBy(*keys).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = distinct.select(*keys, "value", *ms, *[F.sum(m).over(inside).alias(f"__in_{m}") for m in ms])
    joined = join_on(local, offsets, keys)
    return joined.select(
        *part,
        "value",
        *ms,
        *[(F.col(f"off_{m}") + F.col(f"__in_{m}")).alias(f"cum_{m}") for m in ms],
        *[F.col(f"tot_{m}") for m in ms],
    )


@dataclass
class _Wanted:
    """Ranks wanted inside one closed interval of a column's values.

    ``below`` has, per set of rows, how many of its values lie below the interval;
    ``ranks`` are (set, zero-based rank) pairs.
    """

    column: str
    lo: float
    hi: float
    below: dict[str, int]
    ranks: set[tuple[str, int]]


def _narrowed(long: DataFrame, wanted: list[_Wanted], sets: Sequence[str]) -> list[tuple[_Wanted, int]]:
    """Cut each interval into parts and keep those that hold wanted ranks, with their rows.

    One pass over the rows; at most ``len(wanted) * (PARTS + 2)`` rows reach the driver.
    The ends of an interval are parts of their own, so that infinite or far values can't
    keep it wide, and each part shrinks to the values that it holds.
    """
    table = long.sparkSession.createDataFrame([(w.column, i, w.lo, w.hi) for i, w in enumerate(wanted)], "feature string, at int, lo double, hi double")
    part = F.when(F.col("value") == F.col("lo"), 0).when(F.col("value") == F.col("hi"), PARTS + 1).otherwise(F.coalesce(F.width_bucket("value", "lo", "hi", F.lit(PARTS)), F.lit(1)))
    # At most two ranks per position, column and set: a proven bound, so broadcast.
    inside = long.join(F.broadcast(table), "feature").where("value >= lo AND value <= hi")
    counts = inside.groupBy("at", part.alias("part")).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n"), *[F.sum(f"__in_{s}").alias(s) for s in sets]
    )
    found: dict[int, list] = {}
    for row in counts.collect():
        found.setdefault(row["at"], []).append(row)
    out = []
    for i, w in enumerate(wanted):
        below = dict(w.below)
        for row in sorted(found.get(i, []), key=lambda r: r["lo"]):
            held = {(s, r) for s, r in w.ranks if below[s] <= r < below[s] + row[s]}
            if held:
                out.append((_Wanted(w.column, row["lo"], row["hi"], dict(below), held), row["n"]))
            for s in sets:
                below[s] += row[s]
    return out


def order_statistics_by_set(
    df: DataFrame,
    cols: Sequence[str],
    positions: Sequence[tuple[int, int]],
    sets: Mapping[str, Column],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> dict[str, dict[str, list[float]]]:
    """Exact quantiles as by :func:`order_statistics`, for each of several sets of rows.

    ``sets`` gives each set's condition; sets may overlap, and all are served by the same
    passes over the rows. Intervals of values that hold a wanted rank are cut again and
    again until each has ``rows_per_bucket`` rows or a single value; only what lies in
    them is then sorted, each interval in a task of its own.
    """
    names = list(sets)
    flags = [F.coalesce(sets[s], F.lit(False)).cast("int").alias(f"__in_{s}") for s in names]
    entries = [F.struct(F.lit(c).alias("feature"), _plain(c).alias("value")) for c in cols]
    long = df.select(*flags, F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    ends = df.select(*flags, *[_plain(c).alias(f"v{i}") for i, c in enumerate(cols)]).agg(
        *[F.min(f"v{i}").alias(f"lo{i}") for i in range(len(cols))],
        *[F.max(f"v{i}").alias(f"hi{i}") for i in range(len(cols))],
        *[F.count(F.when(F.col(f"__in_{s}") == 1, F.col(f"v{i}"))).alias(f"n{i}_{k}") for i in range(len(cols)) for k, s in enumerate(names)],
        *[F.count(f"v{i}").alias(f"n{i}") for i in range(len(cols))],
    ).collect()[0]

    # The neighbouring ranks of each position and the share of the way between them.
    between: dict[tuple[str, str], list[tuple[int, int, float]]] = {}
    large, small = [], []
    for i, c in enumerate(cols):
        for k, s in enumerate(names):
            n = ends[f"n{i}_{k}"]
            steps = [(*divmod((n - 1) * q, of), of) for q, of in positions] if n else []
            between[c, s] = [(lo, lo + (rem > 0), rem / of) for lo, rem, of in steps]
        ranks = {(s, r) for s in names for lo, hi, _ in between[c, s] for r in (lo, hi)}
        if ranks:
            whole = _Wanted(c, ends[f"lo{i}"], ends[f"hi{i}"], dict.fromkeys(names, 0), ranks)
            (small if ends[f"n{i}"] <= rows_per_bucket else large).append(whole)
    value_at: dict[tuple[str, str, int], float] = {}
    while large:
        parts, large = _narrowed(long, large, names), []
        for w, n in parts:
            if w.lo == w.hi:
                value_at.update({(w.column, s, r): w.lo for s, r in w.ranks})
            else:
                (small if n <= rows_per_bucket else large).append(w)
    if small:
        value_at.update(_values_at(long, small, names))
    return {s: {c: [a + share * (b - a) if share else a for lo, hi, share in between[c, s] for a, b in [(value_at[c, s, lo], value_at[c, s, hi])]] for c in cols} for s in names}


def _values_at(long: DataFrame, wanted: list[_Wanted], sets: Sequence[str]) -> dict[tuple[str, str, int], float]:
    """The values at the wanted ranks, from the sorted distinct values of each interval."""
    spark = long.sparkSession
    intervals = spark.createDataFrame([(w.column, i, w.lo, w.hi) for i, w in enumerate(wanted)], "feature string, at int, lo double, hi double")
    ranks = spark.createDataFrame([(i, s, r - w.below[s]) for i, w in enumerate(wanted) for s, r in sorted(w.ranks)], "at int, set string, rank long")
    inside = long.join(F.broadcast(intervals), "feature").where("value >= lo AND value <= hi")
    distinct = inside.groupBy("at", "value").agg(*[F.sum(f"__in_{s}").alias(s) for s in sets])
    upto = Window.partitionBy("at").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = distinct.select("*", *[F.sum(s).over(upto).alias(f"__upto_{s}") for s in sets])
    ends = running.select("at", "value", F.inline(F.array(*[F.struct(F.lit(s).alias("set"), F.col(s).alias("n"), F.col(f"__upto_{s}").alias("end")) for s in sets])))
    hits = ends.join(F.broadcast(ranks), ["at", "set"]).where("rank >= end - n AND rank < end").select("at", "set", "rank", "value").collect()
    return {(wanted[h["at"]].column, h["set"], h["rank"] + wanted[h["at"]].below[h["set"]]): h["value"] for h in hits}


def order_statistics(
    df: DataFrame,
    cols: Sequence[str],
    positions: Sequence[tuple[int, int]],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> dict[str, list[float]]:
    """Exact linearly interpolated quantiles per column.

    For a column with n non-null values and each ``(i, k)`` in ``positions``:
    the value at position (n - 1) * i / k of the ascending values, as
    ``a + frac * (b - a)`` between the neighbouring order statistics. The
    position uses integer division, so it is exact. Columns without values
    map to an empty list.
    """
    return order_statistics_by_set(df, cols, positions, {"all": F.lit(True)}, rows_per_bucket)["all"]


def quantile_positions(n_quantiles: int) -> list[tuple[int, int]]:
    """Positions i / k for i = 0..k (the k + 1 equal-frequency edges)."""
    return [(i, n_quantiles) for i in range(n_quantiles + 1)]
