"""Binning, Weight of Evidence and Information Value.

Fitting makes two passes over the rows whatever the number of features:

1. exact equal-frequency edges for every numeric feature at once
   (:func:`binscore.operators.ordered.order_statistics`);
2. one projection that bins every feature, an ``inline`` into
   ``(feature, bin, label)`` and a single ``groupBy`` with map-side
   aggregation, so the shuffle carries only features x bins rows per task.

The fitted table (features x bins) is small and is kept on the driver;
applying it compiles into literal column expressions.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binscore import schema as S
from binscore.functions import sqltext as Q
from binscore.functions.bins import bin_label, label_sql, lookup_sql, right_closed_bin_sql
from binscore.operators.ordered import (
    DEFAULT_ROWS_PER_BUCKET,
    order_statistics,
    order_statistics_by_set,
    quantile_positions,
    value_counts,
)

EPSILON = 0.5
INF = float("inf")

WOE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("bin", T.StringType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("bad", T.LongType()),
        T.StructField("good", T.LongType()),
        T.StructField("woe", T.DoubleType()),
        T.StructField("iv_contrib", T.DoubleType()),
    ]
)

CUTS_SCHEMA = "feature string, cuts array<double>, n_bins int"


def cuts_from_edges(edges: Sequence[float]) -> list[float]:
    """Interior cuts from equal-frequency edges: de-duplicate, then drop the
    first and the last. Fewer than three distinct edges give no cuts."""
    distinct = sorted(set(edges))
    return distinct[1:-1] if len(distinct) >= 3 else []


def quantile_cuts(
    df: DataFrame, cols: Sequence[str], n_bins: int = 10, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> dict[str, list[float]]:
    """Exact de-duplicated cuts per column (no cuts for an all-NULL column)."""
    if not cols:
        return {}
    edges = order_statistics(df, cols, quantile_positions(n_bins), rows_per_bucket)
    return {c: cuts_from_edges(edges[c]) for c in cols}


def approx_quantile_cuts(
    df: DataFrame, cols: Sequence[str], n_bins: int = 10, accuracy: int = 10000
) -> dict[str, list[float]]:
    """Cuts from ``percentile_approx`` (rank error at most n / accuracy), with
    the exact minimum and maximum as outer edges; no shuffle of rows.

    An edge lies between the values at the two ranks around its position, so that
    small tables get the exact quantiles."""
    if not cols:
        return {}
    counts = value_counts(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        n = max(counts[c], 1)
        ranks = [(n - 1) * k // n_bins + side for k in range(1, n_bins) for side in (0, 1)]
        probs = [min((rank + 0.5) / n, 1.0) for rank in ranks]
        aggs += [
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.percentile_approx(x, probs, accuracy).alias(f"q{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        if row[f"lo{i}"] is None:
            out[c] = []
            continue
        shares = [(counts[c] - 1) * k % n_bins / n_bins for k in range(1, n_bins)]
        pairs = zip(row[f"q{i}"][::2], row[f"q{i}"][1::2], shares)
        edges = [row[f"lo{i}"], *[a + share * (b - a) for a, b, share in pairs], row[f"hi{i}"]]
        out[c] = cuts_from_edges([float(e) for e in edges])
    return out


def cuts_frame(spark: SparkSession, cuts: dict[str, list[float]]) -> DataFrame:
    return spark.createDataFrame(
        [(f, [float(x) for x in c], len(c) + 1) for f, c in cuts.items()], CUTS_SCHEMA
    )


@dataclass
class WoeFit:
    """Fitted bins and WoE of a set of candidates.

    ``cuts`` holds the numeric features' interior cuts; ``categorical`` the
    categorical features; ``rows`` one dict per observed bin with the
    columns of :data:`WOE_TABLE_SCHEMA`.
    """

    cuts: dict[str, list[float]]
    categorical: list[str]
    rows: list[dict] = field(default_factory=list)

    @property
    def candidates(self) -> list[str]:
        return list(self.cuts) + list(self.categorical)

    def feature_cuts(self, feature: str) -> list[float] | None:
        return self.cuts.get(feature) if feature in self.cuts else None

    def moments(self, feature: str) -> tuple[float, float]:
        """Mean and population deviation (1 if it is 0) of the WoE over the fitted rows."""
        bins = [(r["n"], r["woe"]) for r in self.rows if r["feature"] == feature]
        total = sum(n for n, _ in bins) or 1
        mean = math.fsum(n * w for n, w in bins) / total
        return mean, math.sqrt(math.fsum(n * (w - mean) ** 2 for n, w in bins) / total) or 1.0

    def label(self, feature: str) -> Column:
        """The bin label of ``feature``."""
        return bin_label(feature, self.feature_cuts(feature))

    def label_sql(self, feature: str) -> str:
        return label_sql(feature, self.feature_cuts(feature))

    def woe_map(self, feature: str) -> dict[str, float]:
        return {r["bin"]: r["woe"] for r in self.rows if r["feature"] == feature}

    def woe_sql(self, feature: str) -> str:
        return lookup_sql(self.label_sql(feature), self.woe_map(feature))

    def woe_column(self, feature: str) -> Column:
        """Training WoE of the row's bin; 0.0 for a bin unseen in training."""
        return F.expr(self.woe_sql(feature))

    def standardized_sql(self, features: Sequence[str]) -> str:
        """The standardised WoE of ``features`` as an array<double>; an unseen bin has WoE 0."""
        items = []
        for f in features:
            mean, std = self.moments(f)
            values = {b: (w - mean) / std for b, w in self.woe_map(f).items()}
            if f in self.cuts:
                # Numeric bins are numbered, so that a place in an array replaces a search by text.
                labels = [S.MISSING_LABEL, *map(str, range(len(self.cuts[f]) + 1))]
                places = ", ".join(Q.double(values.get(b, -mean / std)) for b in labels)
                items.append(f"element_at(array({places}), {right_closed_bin_sql(f, self.cuts[f])} + 2)")
            else:
                items.append(lookup_sql(self.label_sql(f), values, -mean / std))
        return f"CAST(array({', '.join(items)}) AS ARRAY<DOUBLE>)"

    def iv(self) -> dict[str, float]:
        out = {f: 0.0 for f in self.candidates}
        for r in self.rows:
            out[r["feature"]] += r["iv_contrib"]
        return out

    def n_bins(self) -> dict[str, int]:
        out = {f: 0 for f in self.candidates}
        for r in self.rows:
            out[r["feature"]] += 1
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [tuple(r[f.name] for f in WOE_TABLE_SCHEMA.fields) for r in self.rows], WOE_TABLE_SCHEMA
        )

    def iv_table(self, spark: SparkSession) -> DataFrame:
        """``feature, iv, n_bins, position`` in candidate order (position 0-based)."""
        iv, nb = self.iv(), self.n_bins()
        return spark.createDataFrame(
            [(f, iv[f], nb[f], i) for i, f in enumerate(self.candidates)],
            "feature string, iv double, n_bins int, position int",
        )


def bin_counts(
    df: DataFrame,
    cuts: dict[str, list[float]],
    categorical: Sequence[str],
    label: str = S.LABEL,
) -> DataFrame:
    """``feature, bin, n, bad`` for every observed bin, in one aggregation."""
    entries = [
        F.struct(F.lit(f).alias("feature"), bin_label(f, cuts[f]).alias("bin")) for f in cuts
    ] + [F.struct(F.lit(f).alias("feature"), bin_label(f, None).alias("bin")) for f in categorical]
    long = df.select(F.col(label).cast("long").alias("__y"), F.inline(F.array(*entries)))
    return long.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__y").alias("bad")
    )


def woe_from_counts(counts: DataFrame, epsilon: float = EPSILON, group: Sequence[str] = ()) -> DataFrame:
    """Add good, woe and iv_contrib to per-bin counts (small input), by ``group`` if given."""
    per_feature = Window.partitionBy(*group, "feature")
    good = F.col("n") - F.col("bad")
    k = F.count(F.lit(1)).over(per_feature)
    total_bad = F.sum("bad").over(per_feature)
    total_good = F.sum(good).over(per_feature)
    eps = F.lit(float(epsilon))
    dg = (good + eps) / (total_good + eps * k)
    db = (F.col("bad") + eps) / (total_bad + eps * k)
    return counts.select(
        *group,
        "feature",
        "bin",
        "n",
        "bad",
        good.alias("good"),
        F.ln(dg / db).alias("woe"),
        ((dg - db) * F.ln(dg / db)).alias("iv_contrib"),
    )


def _bounds(cuts: list[float], b: str) -> tuple[float | None, float | None]:
    if b == S.MISSING_LABEL:
        return None, None
    i = int(b)
    lower = cuts[i - 1] if i > 0 else -INF
    upper = cuts[i] if i < len(cuts) else INF
    return lower, upper


def fit_woe(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str = S.LABEL,
    n_bins: int = 10,
    epsilon: float = EPSILON,
    cuts: dict[str, list[float]] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> WoeFit:
    """Fit equal-frequency bins (numeric) or one bin per text (categorical),
    with a 'Missing' bin, and smoothed WoE, on the rows of ``df``."""
    if cuts is None:
        cuts = quantile_cuts(df, numeric, n_bins, rows_per_bucket)
    cuts = {f: cuts[f] for f in numeric}
    counts = woe_from_counts(bin_counts(df, cuts, categorical, label), epsilon)
    return _fitted([r.asDict() for r in counts.collect()], cuts, categorical)


def _fitted(counted: list[dict], cuts: dict[str, list[float]], categorical: Sequence[str]) -> WoeFit:
    """The fit with these bins, in candidate order and with their bounds."""
    rows = []
    for d in counted:
        if d["feature"] in cuts:
            d["lower"], d["upper"] = _bounds(cuts[d["feature"]], d["bin"])
        else:
            d["lower"], d["upper"] = None, None
        rows.append(d)
    order = {f: i for i, f in enumerate(list(cuts) + list(categorical))}

    def sort_key(d):
        b = d["bin"]
        numeric_bin = d["feature"] in cuts and b != S.MISSING_LABEL
        return (order[d["feature"]], b == S.MISSING_LABEL, int(b) if numeric_bin else 0, b)

    rows.sort(key=sort_key)
    return WoeFit(cuts=cuts, categorical=list(categorical), rows=rows)


def fit_woe_by_fold(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    n_folds: int,
    label: str = S.LABEL,
    fold: str = "fold",
    n_bins: int = 10,
    epsilon: float = EPSILON,
    models: Sequence[int] | None = None,
    learns_from: Callable[[Any, Any], Any] = operator.ne,
) -> dict[int, WoeFit]:
    """The fit of :func:`fit_woe` without each fold's rows, and at 0 that with all rows.

    Others than these ``models`` may be asked for; ``learns_from(fold, model)`` then says
    which folds count for which. All fits share two passes over the rows. Bins are counted
    by fold, once for each different list of cuts that a feature gets, and added up for
    each fit.
    """
    models = range(n_folds + 1) if models is None else models
    sets = {str(m): learns_from(F.col(fold), m) for m in models}
    edges = order_statistics_by_set(df, list(numeric), quantile_positions(n_bins), sets)
    cuts = {m: {f: cuts_from_edges(edges[str(m)][f]) for f in numeric} for m in models}
    binnings = {f: sorted({tuple(cuts[m][f]) for m in models}) for f in numeric}
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("binning"), bin_label(f, list(own)).alias("bin"))
        for f in numeric
        for i, own in enumerate(binnings[f])
    ] + [F.struct(F.lit(f).alias("feature"), F.lit(0).alias("binning"), bin_label(f, None).alias("bin")) for f in categorical]
    counts = (
        df.select(F.col(fold).alias("fold"), F.col(label).cast("long").alias("__y"), F.inline(F.array(*entries)))
        .groupBy("feature", "binning", "bin", "fold")
        .agg(F.count("*").alias("n"), F.sum("__y").alias("bad"))
    )
    used = [(m, f, binnings[f].index(tuple(cuts[m][f]))) for m in models for f in numeric] + [(m, f, 0) for m in models for f in categorical]
    wanted = F.broadcast(df.sparkSession.createDataFrame(used, "model int, feature string, binning int"))
    summed = (
        counts.join(wanted, ["feature", "binning"])
        .where(learns_from(F.col("fold"), F.col("model")))
        .groupBy("model", "feature", "bin")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    )
    rows: dict[int, list[dict]] = {m: [] for m in models}
    for r in woe_from_counts(summed, epsilon, ["model"]).collect():
        rows[r["model"]].append({c: r[c] for c in ("feature", "bin", "n", "bad", "good", "woe", "iv_contrib")})
    return {m: _fitted(rows[m], cuts[m], categorical) for m in models}


def iv_strength_label(iv: Column) -> Column:
    """Predictive strength from Information Value."""
    return (
        F.when(iv < 0.02, "useless")
        .when(iv < 0.1, "weak")
        .when(iv < 0.3, "medium")
        .when(iv < 0.5, "strong")
        .otherwise("suspiciously strong (check for leakage)")
    )


def ranked_iv(fit: WoeFit, spark: SparkSession) -> DataFrame:
    """``feature, iv, n_bins, strength, rank`` with rank 1 for the highest IV
    and ties in candidate order."""
    iv, nb = fit.iv(), fit.n_bins()
    ranked = select_features(fit, -INF)
    t = spark.createDataFrame(
        [(f, iv[f], nb[f], i + 1) for i, f in enumerate(ranked)],
        "feature string, iv double, n_bins int, rank int",
    )
    return t.select(
        "feature", "iv", "n_bins", iv_strength_label(F.col("iv")).alias("strength"), "rank"
    )


def select_features(fit: WoeFit, threshold: float) -> list[str]:
    """Features with IV >= threshold, highest IV first, ties in candidate order."""
    iv = fit.iv()
    order = {f: i for i, f in enumerate(fit.candidates)}
    kept = [f for f in fit.candidates if iv[f] >= threshold and not math.isnan(iv[f])]
    return sorted(kept, key=lambda f: (-iv[f], order[f]))


def woe_columns(fit: WoeFit, features: Sequence[str]) -> list[Column]:
    """One WoE column per feature, named after the feature."""
    return [fit.woe_column(f).alias(f) for f in features]


def woe_long(df: DataFrame, fit: WoeFit, features: Sequence[str], keep: Sequence[str] = (S.KEY,)) -> DataFrame:
    """``keep..., feature, woe``: one row per input row and feature."""
    entries = [F.struct(F.lit(f).alias("feature"), fit.woe_column(f).alias("woe")) for f in features]
    return df.select(*keep, F.inline(F.array(*entries)))
