"""Jobs that test the full scorecard: folds, calibration by score band, shifts among new applicants."""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions.columns import sigmoid
from binscore.operators.metrics import binary_metrics, psi_table
from binscore.operators.model import LinearModel, calibration_shift, destandardize
from binscore.operators.newton import Fit, fit_side_by_side
from binscore.operators.preprocess import weight_column
from binscore.operators.scorecard import build_scorecard, contribution_shift, save_scorecard, score_bands, score_scaling
from binscore.operators.split import key_periods, stratified_folds
from binscore.operators.woe import WoeFit, fit_woe_by_fold, select_features
from binscore.plans.inputs import applicant_table, stored_history
from binscore.plans.model_jobs import full_encoding
from binscore.plans.woe_model import SPLIT_COL, fit_models, materialized
from binscore.session import job_dir

log = logging.getLogger(__name__)

PDO = 40.0


@dataclass
class FoldModel:
    """What was learnt without one fold (0: with all rows)."""

    fit: WoeFit
    kept: list[str]
    n_train: int
    model: LinearModel


def fold_models(
    folded: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    threshold: float,
    n_folds: int,
    l2: float = 1e-3,
    models: Sequence[int] | None = None,
    learns_from: Callable[[Any, Any], Any] = operator.ne,
) -> tuple[dict[int, FoldModel], DataFrame]:
    """A WoE logistic model without each fold and one with all rows (at 0), fitted side by side.

    ``models`` and ``learns_from`` ask for others, as in
    :func:`~binscore.operators.woe.fit_woe_by_fold`. Where the rows to learn from have one
    class only, all coefficients are 0.

    ``folded`` has the candidates, label and fold. The second result has fold, label and
    each model's logit ``z<model>`` of every row.
    """
    fits = fit_woe_by_fold(folded, numeric, categorical, n_folds, models=models, learns_from=learns_from)
    kept = {m: select_features(fit, threshold) for m, fit in fits.items()}
    classes = {r["fold"]: (r["n"], r["bad"]) for r in folded.groupBy("fold").agg(F.count("*").alias("n"), F.sum(F.col(S.LABEL).cast("long")).alias("bad")).collect()}
    columns, problems = [], {}
    for m, fit in fits.items():
        n, bad = (sum(c[i] for fold, c in classes.items() if learns_from(fold, m)) for i in (0, 1))
        balanced = {1: n / (2 * bad), 0: n / (2 * (n - bad))} if 0 < bad < n else {1: 0.0, 0: 0.0}
        weight = F.when(learns_from(F.col("fold"), F.lit(m)), weight_column(balanced)).otherwise(0.0)
        columns += [F.expr(fit.standardized_sql(kept[m])).alias(f"x{m}"), weight.alias(f"w{m}")]
        problems[m] = Fit(f"x{m}", len(kept[m]), l2, n, f"w{m}")
    encoded = folded.select("fold", S.LABEL, *columns).persist(StorageLevel.MEMORY_AND_DISK)
    fit_side_by_side(encoded, list(problems.values()), S.LABEL)
    fitted = {m: FoldModel(fits[m], kept[m], p.n_rows, LinearModel(kept[m], [float(w) for w in p.coef], p.intercept, p.loss_history)) for m, p in problems.items()}
    logits = []
    for m, own in fitted.items():
        logits.append(f"{own.model.array_logit_sql(f'x{m}')} AS z{m}")
    scored = materialized(encoded.selectExpr("fold", S.LABEL, *logits))
    encoded.unpersist()
    return fitted, scored


def cross_validation(
    table: DataFrame, numeric: Sequence[str], categorical: Sequence[str], threshold: float = 0.01, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Per fold: how well a model that never saw its rows ranks them, and how far their scores move.

    ``score_shift`` is the mean absolute difference, in points, from the model learnt from
    all rows. AUC and KS are null where a fold holds one class only.
    """
    spark = table.sparkSession
    folded = stratified_folds(table, n_folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    models, scored = fold_models(folded, numeric, categorical, threshold, n_folds)
    own = F.coalesce(*[F.when(F.col("fold") == m, F.col(f"z{m}")) for m in models if m])
    held_out = scored.select("fold", S.LABEL, sigmoid(own).alias("p"), F.abs(own - F.col("z0")).alias("moved"))
    metrics = {r["fold"]: r for r in binary_metrics(held_out, "p", S.LABEL, ["fold"], strict=False).collect()}
    moved = {r["fold"]: r for r in held_out.groupBy("fold").agg(F.count("*").alias("n"), F.avg("moved").alias("moved")).collect()}
    scored.unpersist()
    folded.unpersist()
    factor = PDO / math.log(2)
    rows = [
        (m, models[m].n_train, r["n"], len(models[m].kept), metrics[m]["auc"], metrics[m]["ks"], factor * r["moved"])
        for m, r in sorted(moved.items())
    ]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_validation bigint, n_kept int, val_auc double, val_ks double, score_shift double")


def scorecard_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the full model without each of five folds and test it on that fold."""
    return cross_validation(applicant_table(spark, data_dir, "train"), S.FULL_NUMERIC_CANDIDATES, S.FULL_CATEGORICAL_CANDIDATES)


def out_of_time(
    table: DataFrame, numeric: Sequence[str], categorical: Sequence[str], threshold: float = 0.01, n_periods: int = 5
) -> DataFrame:
    """How well models learnt from all earlier periods do in each period from the second on.

    Applicants count as having applied in the order of their keys. AUC and KS are null
    where the earlier periods or the tested one hold one class only; the stability index is
    null in the first case.
    """
    spark = table.sparkSession
    dated = key_periods(table, n_periods).persist(StorageLevel.MEMORY_AND_DISK)
    models, scored = fold_models(dated, numeric, categorical, threshold, n_periods, models=range(2, n_periods + 1), learns_from=operator.lt)
    own = F.coalesce(*[F.when(F.col("fold") == m, F.col(f"z{m}")) for m in models])
    tested = scored.where(F.col("fold") > 1).select("fold", S.LABEL, sigmoid(own).alias("p"))
    metrics = {r["fold"]: r for r in binary_metrics(tested, "p", S.LABEL, ["fold"], strict=False).collect()}
    rows = []
    for m, r in sorted(metrics.items()):
        earlier = [(b["n"], b["bad"]) for b in models[m].fit.rows if b["feature"] == models[m].fit.candidates[0]]
        n, bad = (sum(c) for c in zip(*earlier))
        auc, ks, psi = r["auc"], r["ks"], None
        if 0 < bad < n:
            p = scored.select("fold", sigmoid(F.col(f"z{m}")).alias("p"))
            psi = psi_table(p.where(F.col("fold") < m), p.where(F.col("fold") == m), ["p"]).collect()[0]["psi"]
        else:
            auc = ks = None
        rows.append((m, n, r["n"], len(models[m].kept), r["n_bad"] / r["n"], auc, ks, psi))
    scored.unpersist()
    dated.unpersist()
    return spark.createDataFrame(
        rows, "period int, n_train bigint, n_validation bigint, n_kept int, observed_rate double, val_auc double, val_ks double, psi double"
    )


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the full model on applicants who came later than those it learnt from."""
    return out_of_time(applicant_table(spark, data_dir, "train"), S.FULL_NUMERIC_CANDIDATES, S.FULL_CATEGORICAL_CANDIDATES)


def calibrated_score_bands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted and observed defaults of validation applicants per band of calibrated scores.

    Class weights make the full model's probabilities too high; a constant added to every
    logit brings their mean over training applicants to the default rate. 600 points then
    mean the training applicants' own odds. The calibrated scorecard is stored below
    ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "calibrated_scorecard")
    run = fit_models(full_encoding(spark, data_dir), l2_b=None)
    rows = materialized(run.standardized().select(S.LABEL, SPLIT_COL, run.model_a.logit().alias("logit")))
    train = rows.where(~F.col(SPLIT_COL))
    shift = calibration_shift(train, "logit")
    bad = train.where(F.col(S.LABEL) == 1).count()
    odds = (run.n_train - bad) / bad
    calibrated = replace(run.model_a, intercept=run.model_a.intercept + shift)
    save_scorecard(build_scorecard(run.fit, destandardize(calibrated, run.moments), base_odds=odds, pdo=PDO), spark, f"{out_dir}/scorecard")
    log.info("calibrated scorecard: logits move by %.6f, stored below %s", shift, out_dir)

    scaling = score_scaling(0.0, base_odds=odds, pdo=PDO)
    logit = F.col("logit") + F.lit(shift)
    scored = rows.where(SPLIT_COL).select(S.LABEL, (F.lit(scaling.offset) - F.lit(scaling.factor) * logit).alias("score"), sigmoid(logit).alias("probability"))
    bands = score_bands(scored, label=S.LABEL)
    rows.unpersist()
    run.release()
    return bands


def score_shift_by_feature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which features make new applicants score higher or lower than the full scorecard's training applicants.

    The scorecard and the history features are stored below ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "score_shift")
    history = stored_history(spark, data_dir, f"{out_dir}/history_features")
    run = fit_models(full_encoding(spark, data_dir, history), l2_b=None)
    card = build_scorecard(run.fit, destandardize(run.model_a, run.moments))
    save_scorecard(card, spark, f"{out_dir}/scorecard")
    run.release()
    return contribution_shift(card, run.fit, applicant_table(spark, data_dir, "test", history))
