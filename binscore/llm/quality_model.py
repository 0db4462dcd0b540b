"""A quality classifier: a Gaussian-kernel ridge fit on document statistics, calibrated.

Random Fourier features turn the kernel into a linear model. Its normal equations are
sums over rows, so each partition adds up its own and only small matrices travel. The
same sums, kept apart by fold, give scores for rows that a fit hasn't seen; isotonic
regression on those turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from binscore.llm.statistics import FIELDS

FEATURES = 192
FOLDS = 4
BANDWIDTH = 3.0
RIDGE = 1e-3
#: Tasks that add up the partitions' sums before the driver does.
FAN_IN = 8
#: Scores are calibrated on this many steps between -0.5 and 1.5.
STEPS = 1000


def describe(counts: np.ndarray) -> np.ndarray:
    """Ratios of the counts in FIELDS, each roughly between -2 and 2; one row a text."""
    c = dict(zip(FIELDS, counts.T.astype(np.float64)))
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    columns = [
        np.log1p(c["n_words"]) / 4 - 1,
        np.minimum(c["word_chars"] / words / 5, 4) - 1,
        2 * np.sqrt(np.minimum(c["n_symbols"] / words, 1)),
        2 * np.sqrt(c["n_dup_lines"] / lines),
        2 * np.sqrt(c["n_repeat_words"] / words),
        2 * c["n_distinct_words"] / words - 1,
        2 * c["n_upper"] / chars,
        2 * np.sqrt(c["n_digits"] / chars),
        np.minimum(np.sqrt(c["n_marks"] / words), 2),
        np.minimum(2 * np.sqrt(c["n_stops"] / words), 2),
        # Longer texts repeat more of their words: what is left beyond that.
        np.log(np.maximum(c["n_distinct_words"], 1) / words**0.8),
    ]
    return np.stack(columns, axis=1)


def fourier_features(x: np.ndarray, seed: int) -> np.ndarray:
    """A constant and FEATURES cosines whose products approximate the Gaussian kernel."""
    rng = np.random.default_rng(seed)
    waves = rng.normal(size=(x.shape[1], FEATURES)) * BANDWIDTH / np.sqrt(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), np.cos(x @ waves + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)])


def _counts(statistics: pa.Array) -> np.ndarray:
    return np.stack([statistics.field(f).to_numpy(zero_copy_only=False) for f in FIELDS], axis=1)


def _sums(seed: int):
    """For mapInArrow over (statistics, label, fold): each fold's normal equations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            label, fold = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            z = fourier_features(describe(_counts(batch.column(0))), seed)
            for k in range(FOLDS):
                own = z[fold == k]
                total[k] += own.T @ np.column_stack([own, label[fold == k]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FOLDS * (FEATURES + 1) * (FEATURES + 2))
    for batch in batches:
        for sums in batch.column(0):
            total += np.frombuffer(sums.as_py())
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])


def _solve(sums: np.ndarray) -> np.ndarray:
    penalty = RIDGE * max(sums[0, 0], 1) * np.eye(len(sums))
    penalty[0, 0] = 1e-9
    return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])


def isotonic(scores: np.ndarray, totals: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to totals / counts, as points to interpolate.

    Neighbours that fall are pooled; each pool is a point at its mean score.
    """
    pools: list[list[float]] = []  # sum of labels, rows, sum of scores
    for s, t, n in zip(scores, totals, counts):
        pools.append([t, n, s * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[2] / p[1] for p in pools]), np.array([p[0] / p[1] for p in pools])


@dataclass(frozen=True)
class QualityModel:
    seed: int
    weights: np.ndarray
    points: np.ndarray
    levels: np.ndarray

    def score(self, statistics: Column) -> Column:
        """The probability that a text is good, from its text_statistics."""

        @arrow_udf(DoubleType())
        def calibrated(counts: pa.Array) -> pa.Array:
            raw = fourier_features(describe(_counts(counts)), self.seed) @ self.weights
            # A trace of the raw score keeps the order of texts within a pool.
            level = np.interp(raw, self.points, self.levels)
            return pa.array(np.clip(0.998 * level + 0.002 * np.clip((raw + 0.5) / 2, 0, 1), 0, 1))

        return calibrated(statistics)


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on ``labelled(key, statistics, label)``; labels are 0 or 1, nulls are left out.

    ``key`` only deals rows to folds. All rows are used; what reaches the driver is
    FAN_IN sums of fixed size and STEPS counts. Without any labelled row every text
    scores near 0.5.
    """
    fold = F.pmod(F.xxhash64("key", F.lit("fold")), F.lit(FOLDS)).cast("int")
    rows = labelled.filter("label IS NOT NULL").select("statistics", F.col("label").cast("double").alias("label"), fold.alias("fold"))
    parts = rows.mapInArrow(_sums(seed), "sums binary").repartition(FAN_IN).mapInArrow(_add, "sums binary").collect()
    sums = sum(np.frombuffer(r[0]) for r in parts).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    if not sums[:, 0, 0].sum():
        return QualityModel(seed, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    weights = _solve(sums.sum(axis=0))
    unseen = np.stack([_solve(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])

    @arrow_udf(DoubleType())
    def held_out_score(counts: pa.Array, fold: pa.Array) -> pa.Array:
        z = fourier_features(describe(_counts(counts)), seed)
        return pa.array(np.einsum("ij,ij->i", z, unseen[fold.to_numpy()]))

    step = F.floor((F.greatest(F.lit(-0.5), F.least(F.lit(1.5), held_out_score("statistics", "fold"))) + 0.5) / 2 * STEPS)
    counts = rows.select(step.alias("step"), "label").groupBy("step").agg(F.sum("label"), F.count("*")).orderBy("step").collect()
    steps, totals, rows_in = np.array(counts, dtype=np.float64).T
    return QualityModel(seed, weights, *isotonic((steps + 0.5) / STEPS * 2 - 0.5, totals, rows_in))
