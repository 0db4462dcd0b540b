"""A six-feature scorecard with fixed coefficients, fitted on all training rows.

WoE bins are fitted on every application_train row for EXT_SOURCE_2,
EXT_SOURCE_3, AGE_YEARS, CREDIT_INCOME_RATIO (numeric) and
NAME_EDUCATION_TYPE, OCCUPATION_TYPE (categorical). Every WoE gets
coefficient -1 and the intercept is ln(bad / good), i.e. a naive-Bayes style
model that needs no optimiser. It is the scorecard the scoring, reason and
monitoring jobs use, so their output is fully determined by the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from binscore import schema as S
from binscore.operators.model import LinearModel
from binscore.operators.scorecard import Scorecard, build_scorecard, score_rows
from binscore.operators.woe import WoeFit, fit_woe
from binscore.plans.inputs import application_table

NUMERIC = ["EXT_SOURCE_2", "EXT_SOURCE_3", "AGE_YEARS", "CREDIT_INCOME_RATIO"]
CATEGORICAL = ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"]
FEATURES = NUMERIC + CATEGORICAL


@dataclass
class FixedModel:
    fit: WoeFit
    model: LinearModel
    card: Scorecard
    n_bad: int
    n_good: int


def fit_fixed_model(train: DataFrame) -> FixedModel:
    """Fit the six WoE features on ``train`` and fix the coefficients."""
    fit = fit_woe(train, NUMERIC, CATEGORICAL, n_bins=10)
    # Every feature sees every fitted row, so the first feature's bins give
    # the class totals.
    first = [r for r in fit.rows if r["feature"] == FEATURES[0]]
    bad = sum(r["bad"] for r in first)
    good = sum(r["good"] for r in first)
    intercept = math.log(bad / good) if bad > 0 and good > 0 else 0.0
    model = LinearModel(list(FEATURES), [-1.0] * len(FEATURES), intercept)
    card = build_scorecard(fit, model)
    return FixedModel(fit, model, card, bad, good)


def fixed_model(spark: SparkSession, data_dir: str) -> FixedModel:
    train = application_table(spark, data_dir, "train").select(S.LABEL, *FEATURES)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    fm = fit_fixed_model(train)
    train.unpersist()
    return fm


def woe_inputs(fm: FixedModel) -> list:
    """The model's WoE columns, in feature order."""
    return [fm.fit.woe_column(f) for f in FEATURES]


def probability_columns(fm: FixedModel) -> list:
    xs = woe_inputs(fm)
    return [fm.model.logit(xs).alias("logit"), fm.model.probability(xs).alias("probability")]


def scored(df: DataFrame, fm: FixedModel, keep: list[str]) -> DataFrame:
    return score_rows(df, fm.card, keep)
