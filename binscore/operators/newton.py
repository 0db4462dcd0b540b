"""Second-order fits of weighted L2 logistic regressions, several side by side.

Each pass over the rows sums, per model, the loss, its gradient and its matrix of second
derivatives: d x d numbers a task, which are added up before they reach the driver. A Newton step then solves for the next coefficients.
Convergence is quadratic, so that a fit takes about eight passes, and it is proven: a
model counts as fitted when its largest gradient entry is below the tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest gradient entry of a fitted model.
TOLERANCE = 1e-9


class NotConvergedError(RuntimeError):
    """The optimiser stopped before the gradient was small enough."""


@dataclass
class Fit:
    """One logistic model to fit: its inputs and, once fitted, its solution.

    ``inputs`` names an array<double> column with ``size`` entries. Rows count with the
    weight in column ``weight`` (None: 1); a weight of 0 leaves a row out. The loss is
    ``sum(weight * logloss) / sum(weight) + l2 / (2 n_rows) * ||coef||^2``. With
    ``at_most_zero``, no coefficient but the intercept may be positive.
    """

    inputs: str
    size: int
    l2: float
    n_rows: int
    weight: str | None = None
    at_most_zero: bool = False
    coef: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = 0.0
    loss_history: list[float] = field(default_factory=list)
    gradient: float = math.inf


def _sums(tried: list[tuple[str, str | None, np.ndarray]], label: str):
    """For mapInArrow: each task's sums of weight, loss, gradient and second derivatives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b) + 1) * len(b) + 2) for _, _, b in tried]
        for batch in batches:
            y = batch.column(label).to_numpy(zero_copy_only=False)
            n = len(y)
            for (inputs, weight, b), total in zip(tried, totals):
                x = np.ones((n, len(b)))
                x[:, :-1] = batch.column(inputs).flatten().to_numpy(zero_copy_only=False).reshape(n, len(b) - 1)
                s = np.ones(n) if weight is None else batch.column(weight).to_numpy(zero_copy_only=False)
                z = x @ b
                p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                total[0] += s.sum()
                total[1] += s @ (np.logaddexp(0, z) - y * z)
                total[2 : 2 + len(b)] += (s * (p - y)) @ x
                total[2 + len(b) :] += ((x * (s * p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(totals)])], names=["sums"])

    return run


def _bounded_minimum(curvature: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Where ``x' curvature x / 2 + slope' x`` is least, if only the last entry may be positive.

    Entries leave 0 one at a time, steepest first; one that would turn positive goes back.
    """
    x, inner = np.zeros(len(slope)), np.zeros(len(slope), dtype=bool)
    inner[-1] = True
    x[-1] = -slope[-1] / curvature[-1, -1]
    for _ in range(10 * len(slope)):
        descent = np.where(inner, -np.inf, curvature @ x + slope)
        steepest = int(np.argmax(descent))
        if descent[steepest] <= 1e-13:
            break
        inner[steepest] = True
        while True:
            y = np.zeros(len(slope))
            y[inner] = np.linalg.lstsq(curvature[np.ix_(inner, inner)], -slope[inner], rcond=1e-15)[0]
            over = inner & (y > 0)
            over[-1] = False
            if not over.any():
                x = y
                break
            x = x + np.min(x[over] / (x[over] - y[over])) * (y - x)
            back = inner & (x >= -1e-15)
            back[-1] = False
            x[back], inner[back] = 0.0, False
    return x


def fit_side_by_side(df: DataFrame, fits: Sequence[Fit], label: str, max_passes: int = 50, tolerance: float = TOLERANCE) -> None:
    """Solve all ``fits`` on the rows of ``df``, each pass over the rows serving all of them.

    ``df`` should be persisted by the caller; inputs must not be null. A step that makes a
    model's loss larger is halved. Raises :class:`NotConvergedError` when a gradient is not
    below ``tolerance`` after ``max_passes`` passes. Without rows, or where all weights are
    0, coefficients stay 0.
    """
    columns = {f.inputs for f in fits} | {f.weight for f in fits if f.weight}
    rows = df.select(F.col(label).cast("double").alias("__label"), *[F.col(c) for c in sorted(columns)])
    at = [np.zeros(f.size + 1) for f in fits]
    steps: list[np.ndarray | None] = [None] * len(fits)
    open_fits = list(range(len(fits)))
    for _ in range(max_passes):
        tried = [(fits[i].inputs, fits[i].weight, at[i] if steps[i] is None else at[i] + steps[i]) for i in open_fits]
        partial = rows.mapInArrow(_sums(tried, "__label"), "sums array<double>").select(F.posexplode("sums").alias("at", "part"))
        added = partial.groupBy("at").agg(F.sum("part").alias("total")).toArrow()
        sums = np.zeros(sum(2 + len(b) + len(b) ** 2 for _, _, b in tried))
        sums[added["at"].to_numpy()] = added["total"].to_numpy()
        still, start = [], 0
        for i, (_, _, b) in zip(open_fits, tried):
            fit, d = fits[i], len(b)
            own = sums[start : start + 2 + d + d * d]
            start += 2 + d + d * d
            if own[0] == 0:
                fit.coef, fit.intercept, fit.gradient = np.zeros(fit.size), 0.0, 0.0
                continue
            penalty = np.full(d, fit.l2 / max(fit.n_rows, 1))
            penalty[-1] = 0.0
            loss = own[1] / own[0] + 0.5 * penalty @ (b * b)
            if steps[i] is not None and not loss <= fit.loss_history[-1] + 1e-12:
                steps[i] = steps[i] / 2
                still.append(i)
                continue
            gradient = own[2 : 2 + d] / own[0] + penalty * b
            fit.loss_history.append(float(loss))
            # At a bound, a gradient that only pushes beyond it is no fault.
            held = (b == 0) & (gradient < 0) & (np.arange(d) < d - 1) if fit.at_most_zero else np.zeros(d, dtype=bool)
            fit.gradient = float(np.abs(gradient[~held]).max())
            fit.coef, fit.intercept, at[i] = b[:-1].copy(), float(b[-1]), b
            if fit.gradient > tolerance:
                curvature = own[2 + d :].reshape(d, d) / own[0] + np.diag(penalty)
                if fit.at_most_zero:
                    steps[i] = _bounded_minimum(curvature, gradient - curvature @ b) - b
                else:
                    steps[i] = -np.linalg.lstsq(curvature, gradient, rcond=1e-15)[0]
                still.append(i)
        open_fits = still
        if not open_fits:
            return
    worst = max(fits[i].gradient for i in open_fits)
    raise NotConvergedError(f"the largest gradient is still {worst:.3g} after {max_passes} passes over the rows")
