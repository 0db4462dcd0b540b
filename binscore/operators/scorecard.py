"""Points scorecard: scaling, points per bin, scores and reason codes.

Scoring is a narrow projection: each feature's points are a literal map
lookup on its bin label, so scoring needs no join and no shuffle and works the
same on a batch or a streaming DataFrame. A stored scorecard holds all that
scoring needs: cuts, labels, points and scalars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binscore.functions import sqltext as Q
from binscore.functions.bins import lookup_sql
from binscore.operators.metrics import psi_band
from binscore.operators.model import LinearModel
from binscore.operators.woe import WoeFit

REASON_TYPE = T.ArrayType(
    T.StructType([T.StructField("feature", T.StringType()), T.StructField("points", T.DoubleType())])
)


@dataclass
class Scaling:
    factor: float
    offset: float
    base_points: float


def score_scaling(
    intercept: float, base_score: float = 600.0, base_odds: float = 20.0, pdo: float = 40.0
) -> Scaling:
    """factor = pdo / ln 2; offset = base_score - factor * ln(base_odds);
    base_points = offset - factor * intercept. The intercept is used as given,
    so a class-weighted fit gives scores that are not calibrated odds."""
    factor = pdo / math.log(2.0)
    offset = base_score - factor * math.log(base_odds)
    return Scaling(factor, offset, offset - factor * intercept)


@dataclass
class Scorecard:
    """Points per feature and bin of a WoE logistic model."""

    fit: WoeFit
    features: list[str]
    scaling: Scaling
    points: dict[str, dict[str, float]]
    lo: float = 300.0
    hi: float = 850.0

    def points_rows(self) -> list[tuple]:
        rows = []
        for f in self.features:
            woe = self.fit.woe_map(f)
            for r in self.fit.rows:
                if r["feature"] == f:
                    rows.append((f, r["bin"], woe[r["bin"]], self.points[f][r["bin"]]))
        return rows

    def points_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.points_rows(), "feature string, bin string, woe double, points double"
        )

    def scalars_table(self, spark: SparkSession) -> DataFrame:
        s = self.scaling
        return spark.createDataFrame(
            [(s.factor, s.offset, s.base_points)], "factor double, offset double, base_points double"
        )

    def contribution_sql(self, feature: str) -> str:
        """Points of the row's bin; 0 for a bin unseen in training."""
        return lookup_sql(self.fit.label_sql(feature), self.points[feature])

    def raw_score_sql(self) -> str:
        return " + ".join([Q.double(self.scaling.base_points)] + [f"({self.contribution_sql(f)})" for f in self.features])

    def raw_score(self) -> Column:
        return F.expr(self.raw_score_sql())

    def score(self) -> Column:
        r = f"({self.raw_score_sql()})"
        return F.expr(
            f"CASE WHEN {r} IS NULL THEN NULL ELSE least(greatest({r}, {Q.double(self.lo)}), {Q.double(self.hi)}) END"
        )

    def reasons(self, n: int = 3) -> Column:
        """The n lowest contributions as ``array<struct<feature, points>>``,
        sorted by raw points, ties in feature order."""
        items = ", ".join(
            f"named_struct('points', {self.contribution_sql(f)}, 'position', {i}, 'feature', {Q.string(f)})"
            for i, f in enumerate(self.features)
        )
        return F.expr(
            f"transform(slice(array_sort(array({items})), 1, {int(n)}), "
            "e -> named_struct('feature', e.feature, 'points', e.points))"
        ).cast(REASON_TYPE)


def score_rows(df: DataFrame, card: Scorecard, keep: Sequence[str], n_reasons: int = 3) -> DataFrame:
    """``keep..., score, raw_score, reasons`` for each row, with each bin looked up once."""
    items = ", ".join(
        f"named_struct('points', {card.contribution_sql(f)}, 'position', {i}, 'feature', {Q.string(f)})"
        for i, f in enumerate(card.features)
    )
    kept = [Q.ident(k) for k in keep]
    pointed = df.selectExpr(*kept, f"array({items}) AS __points")
    total = f"aggregate(__points, {Q.double(card.scaling.base_points)}, (total, e) -> total + e.points)"
    summed = pointed.selectExpr(*kept, f"{total} AS raw_score", "__points")
    return summed.selectExpr(
        *kept,
        f"least(greatest(raw_score, {Q.double(card.lo)}), {Q.double(card.hi)}) AS score",
        "raw_score",
        f"transform(slice(array_sort(__points), 1, {int(n_reasons)}), "
        "e -> named_struct('feature', e.feature, 'points', e.points)) AS reasons",
    ).withColumn("reasons", F.col("reasons").cast(REASON_TYPE))


def score_changes(before: DataFrame, after: DataFrame, card: Scorecard, key: str) -> DataFrame:
    """How the score of each ``key`` moved between two states of its features.

    ``top_feature`` is the feature whose points changed most, of equal ones the first in the
    scorecard, and null where none changed. Keys must be unique and in both tables.
    """
    contributions = f"array({', '.join(card.contribution_sql(f) for f in card.features)})"
    sides = [df.selectExpr(Q.ident(key), f"{contributions} AS {name}") for df, name in ((before, "__before"), (after, "__after"))]
    raw = {side: f"aggregate(__{side}, {Q.double(card.scaling.base_points)}, (total, p) -> total + p)" for side in ("before", "after")}
    moved = "array_max(zip_with(__after, __before, (a, b) -> abs(a - b)))"
    joined = sides[0].join(sides[1], key).selectExpr("*", f"{raw['before']} AS raw_before", f"{raw['after']} AS raw_after", f"{moved} AS __most")
    names = f"array({', '.join(map(Q.string, card.features))})"
    clipped = "least(greatest({0}, {1}), {2})"
    lo, hi = Q.double(card.lo), Q.double(card.hi)
    return joined.selectExpr(
        Q.ident(key),
        f"{clipped.format('raw_before', lo, hi)} AS score_before",
        f"{clipped.format('raw_after', lo, hi)} AS score_after",
        "raw_after - raw_before AS points_change",
        f"CASE WHEN __most > 0 THEN {names}[CAST(array_position(zip_with(__after, __before, (a, b) -> abs(a - b)), __most) AS INT) - 1] END AS top_feature",
    )


def save_scorecard(card: Scorecard, spark: SparkSession, folder: str) -> None:
    """Store ``card`` as the tables points_table, cuts and scalars below ``folder``,
    which must not hold them yet."""
    cuts = [(i, f, card.fit.cuts.get(f)) for i, f in enumerate(card.features)]
    card.points_table(spark).write.parquet(f"{folder}/points_table")
    spark.createDataFrame(cuts, "position int, feature string, cuts array<double>").write.parquet(f"{folder}/cuts")
    card.scalars_table(spark).selectExpr("*", f"{Q.double(card.lo)} AS lo", f"{Q.double(card.hi)} AS hi").write.parquet(f"{folder}/scalars")


def load_scorecard(spark: SparkSession, folder: str) -> Scorecard:
    """The scorecard that :func:`save_scorecard` stored; it scores as the original did."""
    cuts = {r["feature"]: r["cuts"] for r in spark.read.parquet(f"{folder}/cuts").orderBy("position").collect()}
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/points_table").collect()]
    scalars = spark.read.parquet(f"{folder}/scalars").collect()[0]
    points: dict[str, dict[str, float]] = {f: {} for f in cuts}
    for r in rows:
        points[r["feature"]][r["bin"]] = r["points"]
    fit = WoeFit(
        cuts={f: list(c) for f, c in cuts.items() if c is not None},
        categorical=[f for f, c in cuts.items() if c is None],
        rows=rows,
    )
    scaling = Scaling(scalars["factor"], scalars["offset"], scalars["base_points"])
    return Scorecard(fit, list(cuts), scaling, points, scalars["lo"], scalars["hi"])


def build_scorecard(
    fit: WoeFit,
    model: LinearModel,
    base_score: float = 600.0,
    base_odds: float = 20.0,
    pdo: float = 40.0,
    lo: float = 300.0,
    hi: float = 850.0,
) -> Scorecard:
    """Points = -factor * coef * woe per bin of each model feature (unrounded)."""
    scaling = score_scaling(model.intercept, base_score, base_odds, pdo)
    coef = model.coef_map()
    points = {
        f: {b: -scaling.factor * coef[f] * w for b, w in fit.woe_map(f).items()} for f in model.features
    }
    return Scorecard(fit, list(model.features), scaling, points, lo, hi)


def reason_rows(df: DataFrame, card: Scorecard, key: str, n: int = 3) -> DataFrame:
    """``key, rank, feature, points``: one row per applicant and reason."""
    return df.select(key, F.posexplode(card.reasons(n)).alias("pos", "r")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.feature").alias("feature"),
        F.col("r.points").alias("points"),
    )


def score_bands(
    scored: DataFrame,
    score: str = "score",
    probability: str = "probability",
    label: str = "TARGET",
    limits: Sequence[float] = (520, 560, 600, 640),
) -> DataFrame:
    """Per score band with rows: predicted and observed defaults, and what a cut-off there accepts.

    A limit belongs to the band above it. ``accepted_share`` and ``accepted_bad_rate`` are
    of all rows in this and higher bands. Rows without a score are left out.
    """
    text = [f"{x:g}" for x in limits]
    names = [f"<{text[0]}", *[f"{a}-{b}" for a, b in zip(text, text[1:])], f"{text[-1]}+"]
    band = F.expr(Q.count_below(Q.ident(score), list(limits), strict=False))
    rows = (
        scored.where(F.col(score).isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("n_bad"), F.avg(probability).alias("predicted"))
        .orderBy("band")
        .collect()
    )
    total, out = sum(r["n"] for r in rows), []
    for i, r in enumerate(rows):
        n, bad = sum(x["n"] for x in rows[i:]), sum(x["n_bad"] for x in rows[i:])
        out.append((names[r["band"]], r["n"], r["n_bad"], r["n_bad"] / r["n"], r["predicted"], n / total, bad / n))
    return scored.sparkSession.createDataFrame(
        out, "band string, n bigint, n_bad bigint, observed_rate double, predicted_rate double, accepted_share double, accepted_bad_rate double"
    )


def contribution_shift(card: Scorecard, fitted: WoeFit, new: DataFrame) -> DataFrame:
    """How far each feature moves the scores of ``new`` rows against those ``fitted`` on.

    Points are means over all rows of a side, so that the shifts add up to the difference
    in mean raw score. The population stability index is over the fitted bins, 'Missing'
    included, and one more bin for all values that no fitted row had; a share of 0 counts
    as 0.0001. The fitted side is known from the bins' counts, so only ``new`` is read.
    Without new rows, their columns are null.
    """
    spark = new.sparkSession
    bins = [(r["feature"], r["bin"], r["n"], card.points[r["feature"]][r["bin"]]) for r in fitted.rows if r["feature"] in card.points]
    known = spark.createDataFrame(bins, "feature string, bin string, n_fitted long, points double")
    entries = [F.struct(F.lit(f).alias("feature"), fitted.label(f).alias("bin")) for f in card.features]
    counts = new.select(F.inline(F.array(*entries))).groupBy("feature", "bin").agg(F.count("*").alias("n_new"))
    # All unseen values of a feature make one bin: its name is null.
    met = (
        known.join(counts, ["feature", "bin"], "full")
        .groupBy("feature", F.when(F.col("n_fitted").isNotNull(), F.col("bin")).alias("bin"))
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_fitted", "n_new", "points")])
    )
    whole = Window.partitionBy("feature")
    shares = {side: F.try_divide(F.col(f"n_{side}").cast("double"), F.sum(f"n_{side}").over(whole).cast("double")) for side in ("fitted", "new")}
    shared = met.select("feature", "points", *[share.alias(side) for side, share in shares.items()])
    e, a = (F.when(F.col(side) == 0, F.lit(1e-4)).otherwise(F.col(side)) for side in ("fitted", "new"))
    by_feature = shared.groupBy("feature").agg(
        F.sum(F.col("fitted") * F.col("points")).alias("mean_points_train"),
        F.sum(F.col("new") * F.col("points")).alias("mean_points_new"),
        F.sum((a - e) * F.ln(a / e)).alias("psi"),
    )
    order = spark.createDataFrame([(f, i) for i, f in enumerate(card.features)], "feature string, position int")
    return (
        order.join(by_feature, "feature", "left")
        .orderBy("position")
        .select("feature", "mean_points_train", "mean_points_new", (F.col("mean_points_new") - F.col("mean_points_train")).alias("points_shift"), "psi", psi_band(F.col("psi")).alias("band"))
    )
