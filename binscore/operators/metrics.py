"""Validation metrics of a risk score: ranks, AUC, Gini, KS, cumulative shares, PSI.

A higher score means riskier; the label is 1 for bad (default). Tied scores
form one step. Everything runs on the per-distinct-score running totals of
:mod:`binscore.operators.ordered`, so no metric sorts the table in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions.bins import left_closed_bin
from binscore.operators.ordered import (
    DEFAULT_ROWS_PER_BUCKET,
    order_statistics,
    quantile_positions,
    running_totals,
)

PSI_FLOOR = 1e-4


def _label_measures(label: str) -> dict[str, Column]:
    y = F.col(label).cast("long")
    return {"bad": y, "good": F.lit(1) - y}


def score_ladder(
    df: DataFrame,
    score: str = "score",
    label: str = S.LABEL,
    group_cols: Sequence[str] = (),
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per (group, distinct score) ascending: ``bad, good, n``, running sums
    ``cum_bad, cum_good, cum_n`` up to and including the score, and the group
    totals ``tot_bad, tot_good, tot_n``. NULL scores are dropped."""
    rt = running_totals(
        df.where(F.col(score).isNotNull()),
        [score],
        _label_measures(label),
        group_cols,
        ["score"],
        rows_per_bucket,
    )
    return rt.drop("feature").withColumnRenamed("value", "score")


def _one_class_error() -> Column:
    return F.raise_error(F.lit("AUC and KS need both classes: only one label value is present"))


def _desc_share(m: str) -> Column:
    """Share of the total with score greater than or equal to this one."""
    above = F.col(f"tot_{m}") - F.col(f"cum_{m}") + F.col(m)
    return F.try_divide(above.cast("double"), F.col(f"tot_{m}").cast("double"))


def cumulative_good_bad(ladder: DataFrame) -> DataFrame:
    """Per distinct score: counts and the shares of bads and goods scoring at
    least that much."""
    return ladder.select(
        "score",
        "bad",
        "good",
        _desc_share("bad").alias("cum_bad_share"),
        _desc_share("good").alias("cum_good_share"),
    )


def average_rank(
    df: DataFrame, score: str = "score", key: str = S.KEY, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``key, score, rank``: 1-based ascending rank, ties share their mean rank."""
    scored = df.where(F.col(score).isNotNull()).select(key, F.col(score).cast("double").alias("score"))
    ranks = running_totals(scored, ["score"], None, (), ["score"], rows_per_bucket).select(
        F.col("value").alias("score"),
        ((F.col("cum_n") - F.col("n")) + (F.col("n") + 1) / F.lit(2.0)).alias("rank"),
    )
    # One row per distinct score: AQE broadcasts it when it is small and
    # splits skewed partitions of the row side when it is not.
    return scored.join(ranks, "score").select(key, "score", "rank")


def binary_metrics(
    df: DataFrame,
    score: str = "score",
    label: str = S.LABEL,
    group_cols: Sequence[str] = (),
    strict: bool = True,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``group..., n, n_bad, auc, gini, ks`` from a single ladder."""
    ladder = score_ladder(df, score, label, group_cols, rows_per_bucket)
    contrib = F.col("bad") * (F.col("cum_good") - F.col("good") / F.lit(2.0))
    gap = F.abs(_desc_share("bad") - _desc_share("good"))
    agg = ladder.groupBy(*group_cols).agg(
        F.sum(contrib.cast("double")).alias("num"),
        F.max(gap).alias("ks_raw"),
        F.first("tot_bad").alias("n_bad"),
        F.first("tot_good").alias("n_good"),
    )
    one_class = (F.col("n_bad") == 0) | (F.col("n_good") == 0)
    fail = _one_class_error() if strict else F.lit(None)
    auc = F.when(one_class, fail).otherwise(
        F.col("num") / (F.col("n_bad").cast("double") * F.col("n_good").cast("double"))
    ).cast("double")
    return agg.select(
        *group_cols,
        (F.col("n_bad") + F.col("n_good")).alias("n"),
        "n_bad",
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(one_class, fail).otherwise(F.col("ks_raw")).cast("double").alias("ks"),
    )


def psi_band(psi: Column) -> Column:
    """Stability band of a PSI value."""
    return F.when(psi < 0.1, "stable").when(psi <= 0.25, "moderate drift").when(
        psi.isNotNull(), "needs review"
    )


def psi_cuts(
    expected: DataFrame, cols: Sequence[str], n_bins: int = 10, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> dict[str, list[float] | None]:
    """Interior PSI cuts per column from the expected sample (None when it has
    no values). All distinct quantile edges but the first and last."""
    edges = order_statistics(expected, cols, quantile_positions(n_bins), rows_per_bucket)
    out: dict[str, list[float] | None] = {}
    for c in cols:
        out[c] = None if not edges[c] else sorted(set(edges[c]))[1:-1]
    return out


def psi_table(
    expected: DataFrame,
    actual: DataFrame,
    cols: Sequence[str],
    n_bins: int = 10,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``feature, psi, n_bins`` for each column, bins ``[lower, upper)`` from
    the expected sample's quantile edges; shares of exactly 0 become 1e-4."""
    cuts = psi_cuts(expected, cols, n_bins, rows_per_bucket)
    spark = expected.sparkSession

    def binned(df: DataFrame, side: int) -> DataFrame:
        entries = [
            F.struct(F.lit(c).alias("feature"), left_closed_bin(c, cuts[c] or []).alias("bin"))
            for c in cols
        ]
        return df.select(F.lit(side).alias("side"), F.inline(F.array(*entries))).where(
            F.col("bin").isNotNull()
        )

    # One aggregation; the result has at most features x bins x 2 rows.
    counts = (
        binned(expected, 0)
        .unionByName(binned(actual, 1))
        .groupBy("feature", "side", "bin")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .collect()
    )
    tally: dict[tuple[str, int, int], int] = {(r["feature"], r["side"], r["bin"]): r["cnt"] for r in counts}
    rows = []
    for c in cols:
        if cuts[c] is None:
            rows.append((c, None, None))
            continue
        bins = range(len(cuts[c]) + 1)
        e_tot = sum(tally.get((c, 0, b), 0) for b in bins)
        a_tot = sum(tally.get((c, 1, b), 0) for b in bins)
        if a_tot == 0 or e_tot == 0:
            rows.append((c, None, None))
            continue
        total = 0.0
        for b in bins:
            e = tally.get((c, 0, b), 0) / e_tot
            a = tally.get((c, 1, b), 0) / a_tot
            e = PSI_FLOOR if e == 0 else e
            a = PSI_FLOOR if a == 0 else a
            total += (a - e) * math.log(a / e)
        rows.append((c, total, len(bins)))
    return spark.createDataFrame(rows, "feature string, psi double, n_bins int")


def psi_report(expected: DataFrame, actual: DataFrame, cols: Sequence[str], n_bins: int = 10) -> DataFrame:
    """``feature, psi, n_bins, band``."""
    t = psi_table(expected, actual, cols, n_bins)
    return t.select("feature", "psi", "n_bins", psi_band(F.col("psi")).alias("band"))
