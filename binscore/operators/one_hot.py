"""Logistic regression on numbers and one-hot encoded texts with any number of levels.

A text never becomes a column per level. A join with the level table gives its slot, from
which sparse vectors are made; a second join with the fitted coefficients scores it. Plans
therefore grow with the number of columns, not with the vocabulary, and Spark broadcasts a
level table only where it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions.columns import sigmoid
from binscore.operators.newton import Fit, NotConvergedError, fit_side_by_side
from binscore.operators.preprocess import one_hot_levels
from binscore.sources.tables import write_table

#: Up to this many inputs, second derivatives between all of them fit into a task.
DENSE_INPUTS = 1000
#: Largest Newton step left to any single coefficient of a model with more inputs.
STEP_TOLERANCE = 1e-3


def look_up_levels(df: DataFrame, levels: DataFrame, cols: Sequence[str], value: str, missing: float) -> DataFrame:
    """``df`` with each text in ``cols`` replaced by its ``value`` in ``levels``.

    ``levels`` has ``feature``, ``level`` and ``value``; null and unknown texts get ``missing``.
    """
    for c in cols:
        own = levels.where(F.col("feature") == c).select(F.col("level").alias("__level"), F.col(value).cast("double").alias("__value"))
        found = F.coalesce(F.col("__value"), F.lit(float(missing)))
        df = df.join(own, F.col(c).cast("string") == F.col("__level"), "left").withColumn(c, found).drop("__level", "__value")
    return df


@dataclass
class OneHotModel:
    """A fitted model; ``levels`` holds ``feature, level, coef`` for every training level."""

    numeric: list[str]
    categorical: list[str]
    coef: list[float]
    intercept: float
    levels: DataFrame

    def score(self, df: DataFrame, probability: str = "probability") -> DataFrame:
        """``df`` with the probability of label 1; texts come back as their coefficients.

        A null or unknown text counts as none of the levels. Numbers must not be null.
        """
        joined = look_up_levels(df, self.levels, self.categorical, "coef", 0.0)
        z = F.lit(self.intercept)
        for c, w in zip(self.numeric, self.coef):
            z = z + F.lit(w) * F.col(c)
        for c in self.categorical:
            z = z + F.col(c)
        return joined.withColumn(probability, sigmoid(z))


def fit_one_hot(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    folder: str,
    label: str = S.LABEL,
    weight: str = "weight",
    l2: float = 1.0,
    dense_inputs: int = DENSE_INPUTS,
) -> OneHotModel:
    """Fit the weighted L2 logistic regression on ``numeric`` and the levels of ``categorical``.

    Numbers should be standardised and not null. The level and coefficient tables are stored
    below ``folder``. Up to ``dense_inputs`` inputs the fit is Newton's method; beyond, L-BFGS
    on sparse vectors, followed by a check of every coefficient. Raises
    :class:`~binscore.operators.newton.NotConvergedError` when the solution isn't reached.
    """
    spark = train.sparkSession
    levels = spark.read.parquet(write_table(one_hot_levels(train, categorical), f"{folder}/levels"))
    found = {r["feature"]: r["n"] for r in levels.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    used = [c for c in categorical if c in found]
    start = dict(zip(used, np.cumsum([len(numeric), *[found[c] for c in used]]).tolist()))
    size = len(numeric) + sum(found.values())

    # An index past the last level stands for "none of them" and gives an empty vector.
    slots = look_up_levels(train.select(label, weight, *numeric, *used), levels, used, "slot", -1.0)
    for c in used:
        slots = slots.withColumn(c, F.when(F.col(c) < 0, float(found[c])).otherwise(F.col(c)))
    inputs = list(numeric)
    vectors = slots
    if used:
        hot = [f"__hot_{c}" for c in used]
        last = spark.createDataFrame([tuple(float(found[c] - 1) for c in used)], list(used))
        vectors = OneHotEncoder(inputCols=used, outputCols=hot, handleInvalid="keep").fit(last).transform(slots)
        inputs += hot
    vectors = VectorAssembler(inputCols=inputs, outputCol="__x").transform(vectors).select(label, weight, "__x", *numeric, *used)
    vectors = vectors.persist()
    n = vectors.count()
    if size <= dense_inputs:
        fit = Fit("__x", size, l2, n, weight)
        fit_side_by_side(vectors.select(label, weight, vector_to_array("__x").alias("__x")), [fit], label)
        coef, intercept = fit.coef, fit.intercept
    else:
        solver = LogisticRegression(featuresCol="__x", labelCol=label, weightCol=weight, regParam=l2 / n, standardization=False, maxIter=1000, tol=1e-12)
        solved = solver.fit(vectors)
        coef, intercept = solved.coefficients.toArray(), float(solved.intercept)
        scored = solved.transform(vectors).withColumn("__z", vector_to_array("rawPrediction")[1])
        left = _largest_step(scored, numeric, start, found, coef, label, weight, l2 / n)
        if not left <= STEP_TOLERANCE:
            raise NotConvergedError(f"a coefficient would still move by {left:.3g}")
    vectors.unpersist()

    positions = spark.createDataFrame(pa.table({"position": np.arange(size), "coef": np.asarray(coef, dtype=float)}))
    first = F.coalesce(*[F.when(F.col("feature") == c, F.lit(start[c])) for c in used]) if used else F.lit(0)
    named = levels.withColumn("position", (first + F.col("slot")).cast("long")).join(positions, "position").select("feature", "level", "coef")
    stored = spark.read.parquet(write_table(named, f"{folder}/level_coefficients"))
    return OneHotModel(list(numeric), list(categorical), [float(w) for w in coef[: len(numeric)]], intercept, stored)


def _largest_step(scored: DataFrame, numeric: Sequence[str], start: dict[str, int], found: dict[str, int], coef: np.ndarray, label: str, weight: str, penalty: float) -> float:
    """The largest Newton step that any coefficient, taken alone, would still make."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("__z")))
    terms = [F.struct(F.lit(i).cast("double").alias("at"), F.col(c).alias("x")) for i, c in enumerate(numeric)]
    terms += [F.struct((F.col(c) + F.lit(float(at))).alias("at"), (F.col(c) < found[c]).cast("double").alias("x")) for c, at in start.items()]
    terms.append(F.struct(F.lit(-1.0).alias("at"), F.lit(1.0).alias("x")))
    known = scored.select((F.col(weight) * (p - F.col(label))).alias("r"), (F.col(weight) * p * (1 - p)).alias("h"), F.col(weight).alias("s"), F.inline(F.array(*terms))).where("x != 0")
    sums = known.groupBy("at").agg(F.sum(F.col("r") * F.col("x")).alias("g"), F.sum(F.col("h") * F.col("x") ** 2).alias("h"), F.sum("s").alias("s")).toArrow()
    at, g, h, s = (sums[c].to_numpy() for c in ("at", "g", "h", "s"))
    total = s[at == -1][0]
    own = np.where(at < 0, 0.0, penalty)
    return float(np.max(np.abs((g / total + own * coef[at.astype(int)]) / (h / total + own))))
