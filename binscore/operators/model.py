"""Class-weighted L2 logistic regression and its loss.

The objective, with row weights s, n training rows and an unpenalised
intercept, is

    sum(s * logloss) / sum(s) + l2 / (2 n) * ||w||^2

Models with few inputs are fitted by Newton's method (:mod:`binscore.operators.newton`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import sqltext as Q
from binscore.functions.columns import sigmoid
from binscore.operators.newton import Fit, fit_side_by_side

LOG_EPS = 1e-12


@dataclass
class LinearModel:
    """Coefficients per feature, an intercept and the loss per iteration."""

    features: list[str]
    coef: list[float]
    intercept: float
    loss_history: list[float] = field(default_factory=list)

    def coef_map(self) -> dict[str, float]:
        return dict(zip(self.features, self.coef))

    def logit(self, cols: Sequence[Column] | None = None) -> Column:
        """``intercept + sum(coef * x)`` over the feature columns (or ``cols``)."""
        xs = cols if cols is not None else [F.col(f) for f in self.features]
        z = F.lit(float(self.intercept))
        for w, x in zip(self.coef, xs):
            z = z + F.lit(float(w)) * x.cast("double")
        return z

    def probability(self, cols: Sequence[Column] | None = None) -> Column:
        return sigmoid(self.logit(cols))

    def array_logit_sql(self, inputs: str) -> str:
        """The logit where the features are the entries of the array column ``inputs``."""
        coef = f"CAST(array({', '.join(map(Q.double, self.coef))}) AS ARRAY<DOUBLE>)"
        return f"aggregate(zip_with({inputs}, {coef}, (x, w) -> x * w), {Q.double(self.intercept)}, (z, t) -> z + t)"

    def frame(self, spark: SparkSession) -> DataFrame:
        """``feature, coef`` with a final '(intercept)' row."""
        rows = [(f, float(c)) for f, c in zip(self.features, self.coef)]
        rows.append((S.INTERCEPT, float(self.intercept)))
        return spark.createDataFrame(rows, "feature string, coef double")

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, float(v)) for i, v in enumerate(self.loss_history)], "iteration int, loss double"
        )


def _solved(fit: Fit, features: Sequence[str]) -> LinearModel:
    return LinearModel(list(features), [float(w) for w in fit.coef], fit.intercept, fit.loss_history)


def fit_penalties(
    df: DataFrame,
    features: Sequence[str],
    penalties: Sequence[float],
    label: str = S.LABEL,
    weight: str | None = None,
    n_rows: int | None = None,
    max_passes: int = 50,
    at_most_zero: bool = False,
) -> list[LinearModel]:
    """Fit the weighted logistic regression once for each L2 penalty, in the same passes.

    With ``at_most_zero``, no coefficient but the intercept may be positive.

    ``df`` should be persisted by the caller. Raises
    :class:`~binscore.operators.newton.NotConvergedError` when a gradient stays large.
    """
    n = df.count() if n_rows is None else n_rows
    inputs = F.array(*[F.col(f).cast("double") for f in features]) if features else F.array().cast("array<double>")
    rows = df.select(inputs.alias("__x"), label, *([weight] if weight else []))
    fits = [Fit("__x", len(features), l2, n, weight, at_most_zero) for l2 in penalties]
    fit_side_by_side(rows, fits, label, max_passes)
    return [_solved(fit, features) for fit in fits]


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str = S.LABEL,
    weight: str | None = None,
    l2: float = 1e-3,
    n_rows: int | None = None,
    max_passes: int = 50,
) -> LinearModel:
    """Fit the weighted L2 logistic regression on the rows of ``df``; see :func:`fit_penalties`."""
    return fit_penalties(df, features, [l2], label, weight, n_rows, max_passes)[0]


def logistic_loss(
    df: DataFrame,
    model: LinearModel,
    label: str = S.LABEL,
    weight: Column | None = None,
    l2: float = 1e-3,
) -> DataFrame:
    """``feature, coef, gradient, loss`` at the model's coefficients, one row per
    feature and a final '(intercept)' row. One aggregation over the rows."""
    s = (weight if weight is not None else F.lit(1.0)).cast("double")
    y = F.col(label).cast("double")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-model.logit()))
    ll = -(y * F.ln(p + LOG_EPS) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p + LOG_EPS))
    r = s * (p - y)
    aggs = [
        F.sum(s).alias("sw"),
        F.count(F.lit(1)).alias("n"),
        F.sum(s * ll).alias("sll"),
        F.sum(r).alias("g_b"),
    ] + [F.sum(r * F.col(f).cast("double")).alias(f"g{i}") for i, f in enumerate(model.features)]
    sums = df.agg(*aggs)
    penalty = sum(w * w for w in model.coef)
    loss = F.col("sll") / F.col("sw") + F.lit(float(l2)) / (2.0 * F.col("n")) * F.lit(float(penalty))
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(float(w)).alias("coef"),
            (F.col(f"g{i}") / F.col("sw") + F.lit(float(l2)) / F.col("n") * F.lit(float(w))).alias("gradient"),
        )
        for i, (f, w) in enumerate(zip(model.features, model.coef))
    ]
    entries.append(
        F.struct(
            F.lit(S.INTERCEPT).alias("feature"),
            F.lit(float(model.intercept)).alias("coef"),
            (F.col("g_b") / F.col("sw")).alias("gradient"),
        )
    )
    return sums.select(F.inline(F.array(*entries)), loss.alias("loss"))


def destandardize(model: LinearModel, moments: dict[str, tuple[float, float]]) -> LinearModel:
    """The same model on raw inputs: coef / std and
    intercept - sum(coef * mean / std)."""
    coef = [w / moments[f][1] for f, w in zip(model.features, model.coef)]
    shift = sum(w * moments[f][0] / moments[f][1] for f, w in zip(model.features, model.coef))
    return LinearModel(model.features, coef, model.intercept - shift, model.loss_history)


def calibration_shift(rows: DataFrame, logit: str, label: str = S.LABEL, tolerance: float = 1e-12) -> float:
    """The constant to add to every logit so that the mean probability is the share of bads.

    Newton steps inside a bracket that halves when a step leaves it, each over one
    aggregation of the rows. Raises :class:`ValueError` unless both classes occur.
    """
    counts = rows.agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("bad"), F.min(logit).alias("lo"), F.max(logit).alias("hi")).collect()[0]
    if not counts["bad"] or counts["bad"] == counts["n"]:
        raise ValueError("calibration needs rows of both classes")
    rate = counts["bad"] / counts["n"]
    middle = math.log(rate / (1 - rate))
    lo, hi = middle - counts["hi"] - 1, middle - counts["lo"] + 1
    shift = min(max(0.0, lo), hi)
    for _ in range(100):
        p = 1 / (1 + F.exp(-(F.col(logit) + F.lit(shift))))
        at = rows.agg(F.avg(p).alias("mean"), F.avg(p * (1 - p)).alias("slope")).collect()[0]
        gap = at["mean"] - rate
        if abs(gap) <= tolerance:
            break
        lo, hi = (lo, shift) if gap > 0 else (shift, hi)
        onward = shift - gap / at["slope"] if at["slope"] else math.inf
        shift = onward if lo < onward < hi else (lo + hi) / 2
    return shift
