"""Model jobs: preprocessing fits, the baseline model, the WoE model runs."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators import diagnostics as D
from binscore.operators import preprocess as P
from binscore.operators.metrics import binary_metrics
from binscore.operators.model import LinearModel, destandardize
from binscore.operators.one_hot import fit_one_hot
from binscore.operators.woe import ranked_iv
from binscore.plans import woe_model as WM
from binscore.plans.inputs import applicant_table, application_table
from binscore.session import job_dir
from binscore.sources.tables import write_table

log = logging.getLogger(__name__)


def _training_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return WM.with_split(application_table(spark, data_dir, "train")).where(~F.col(WM.SPLIT_COL))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median of each numeric baseline input."""
    return P.median_table(_training_applications(spark, data_dir), S.BASELINE_NUMERIC)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mode of each categorical feature, ties to the smallest text."""
    return P.mode_table(_training_applications(spark, data_dir), S.CATEGORICAL)


def _collect_map(df: DataFrame, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot level dictionary of the categoricals after mode filling."""
    train = _training_applications(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    modes = _collect_map(P.mode_table(train, S.CATEGORICAL), "feature", "mode")
    filled = train.select(*P.fill_columns(modes, S.CATEGORICAL))
    rows = P.one_hot_levels(filled, S.CATEGORICAL).orderBy("feature", "slot").collect()
    train.unpersist()
    return spark.createDataFrame(rows, "feature string, level string, slot int")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n / (2 n_class) on the training split."""
    return P.balanced_weights(_training_applications(spark, data_dir))


# --- baseline: impute, scale, one-hot, balanced logistic regression ---------


def baseline_predictions(spark: SparkSession, data_dir: str, l2: float = 1.0) -> DataFrame:
    """Fit the baseline model on the training part and score every applicant.

    Returns the key, label, split flag and ``probability``; the fitted level tables are
    stored in the session's shared folder.
    """
    table = WM.with_split(application_table(spark, data_dir, "train")).persist(StorageLevel.MEMORY_AND_DISK)
    train = table.where(~F.col(WM.SPLIT_COL))
    medians = _collect_map(P.median_table(train, S.BASELINE_NUMERIC), "feature", "median")
    modes = _collect_map(P.mode_table(train, S.CATEGORICAL), "feature", "mode")
    keep = [S.KEY, S.LABEL, WM.SPLIT_COL]
    filled = table.select(*keep, *P.fill_columns(medians, S.BASELINE_NUMERIC), *P.fill_columns(modes, S.CATEGORICAL))
    ftrain = filled.where(~F.col(WM.SPLIT_COL))
    moments = {r["feature"]: (r["mean"], r["std"]) for r in P.moments_table(ftrain, S.BASELINE_NUMERIC).collect()}
    weights = _collect_map(P.balanced_weights(ftrain), S.LABEL, "weight")
    design = filled.select(
        *keep, P.weight_column(weights).alias(WM.WEIGHT_COL), *P.standardized_columns(moments, S.BASELINE_NUMERIC), *S.CATEGORICAL
    )
    model = fit_one_hot(
        design.where(~F.col(WM.SPLIT_COL)), S.BASELINE_NUMERIC, S.CATEGORICAL, job_dir(spark, "baseline_model"), S.LABEL, WM.WEIGHT_COL, l2
    )
    table.unpersist()
    return model.score(design).select(*keep, "probability")


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline default probability of every validation applicant."""
    return baseline_predictions(spark, data_dir).where(F.col(WM.SPLIT_COL)).select(S.KEY, S.LABEL, "probability")


def baseline_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation AUC of the baseline model."""
    pred = WM.materialized(baseline_predictions(spark, data_dir))
    m = binary_metrics(pred, "probability", S.LABEL, group_cols=[WM.SPLIT_COL]).collect()
    pred.unpersist()
    by = {r[WM.SPLIT_COL]: r["auc"] for r in m}
    return spark.createDataFrame([(by.get(False), by.get(True))], "train_auc double, val_auc double")


# --- WoE logistic models -------------------------------------------------


def application_encoding(spark: SparkSession, data_dir: str) -> WM.WoeModelRun:
    return WM.fit_encoding(
        application_table(spark, data_dir, "train"),
        S.APPLICATION_NUMERIC_CANDIDATES,
        S.APPLICATION_CATEGORICAL_CANDIDATES,
        0.02,
    )


def full_encoding(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> WM.WoeModelRun:
    return WM.fit_encoding(
        applicant_table(spark, data_dir, "train", history),
        S.FULL_NUMERIC_CANDIDATES,
        S.FULL_CATEGORICAL_CANDIDATES,
        0.01,
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population deviation of each kept WoE feature."""
    run = full_encoding(spark, data_dir)
    rows = [(f, run.moments[f][0], run.moments[f][1]) for f in run.kept]
    run.release()
    return spark.createDataFrame(rows, "feature string, mean double, std double")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 (0.001) logistic model on standardised WoE."""
    run = WM.fit_models(full_encoding(spark, data_dir), 1e-3, None)
    out = run.model_a.frame(spark)
    history = write_table(run.model_a.history_frame(spark), f"{job_dir(spark, 'logistic-fit')}/loss_history")
    log.info("loss per iteration stored at %s", history)
    run.release()
    return out


def coefficient_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute coefficient differences between the l2 = 0.001 and l2 = 1 fits."""
    run = WM.fit_models(full_encoding(spark, data_dir))
    out = D.coefficient_gap(spark, run.model_a, run.model_b)
    run.release()
    return out


def top_coefficient_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight largest coefficient gaps."""
    return D.top_coefficient_gaps(coefficient_gap(spark, data_dir), 8)


def _training_correlations(run: WM.WoeModelRun, spark: SparkSession) -> DataFrame:
    std = run.standardized().where(~F.col(WM.SPLIT_COL))
    return D.correlation_pairs(std, run.kept)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of kept WoE features on training rows."""
    run = full_encoding(spark, data_dir)
    pairs = _training_correlations(run, spark)
    rows = pairs.collect()
    run.release()
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most strongly correlated kept-feature pairs."""
    run = full_encoding(spark, data_dir)
    top = D.top_correlated_pairs(_training_correlations(run, spark), run.kept, 10).collect()
    run.release()
    return spark.createDataFrame(top, "rank int, feature_a string, feature_b string, r double")


def destandardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A standardised model (coef -1 per kept feature, intercept 0) on raw WoE."""
    run = full_encoding(spark, data_dir)
    run.release()
    std_model = LinearModel(run.kept, [-1.0] * len(run.kept), 0.0)
    return destandardize(std_model, run.moments).frame(spark)


APPLICATION_RUN_SCHEMA = (
    "n_candidates int, n_kept int, val_auc double, val_gini double, val_ks double, "
    "psi_train_val double, prediction_correlation double, coef_gap_max double"
)


def application_woe_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE model on the 37 application candidates with validation metrics."""
    run = WM.fit_models(application_encoding(spark, data_dir))
    values = WM.validation_summary(run)
    values["n_candidates"] = len(run.fit.candidates)
    values["n_kept"] = len(run.kept)
    run.release()
    return WM.run_summary_frame(spark, values, APPLICATION_RUN_SCHEMA)


FULL_RUN_SCHEMA = (
    "n_candidates int, n_kept int, n_categorical_kept int, val_auc double, val_gini double, "
    "val_ks double, coef_gap_max double, coef_gap_mean double, prediction_correlation double"
)


def full_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, history: DataFrame | None = None
) -> tuple[WM.WoeModelRun, dict, str]:
    """Fit the full WoE model, save its artefacts and return the run, its
    summary and the folder the artefacts went to."""
    out_dir = out_dir or job_dir(spark, "full_woe_model")
    log.info("full model: artefacts go to %s", out_dir)
    run = WM.fit_models(full_encoding(spark, data_dir, history))
    values = WM.validation_summary(run)
    values["n_candidates"] = len(run.fit.candidates)
    values["n_kept"] = len(run.kept)
    values["n_categorical_kept"] = sum(1 for f in run.kept if f in run.fit.categorical)
    write_table(run.fit.table(spark), f"{out_dir}/woe_fits")
    write_table(
        spark.createDataFrame([(f, c) for f, c in run.fit.cuts.items()], "feature string, cuts array<double>"),
        f"{out_dir}/cuts",
    )
    write_table(ranked_iv(run.fit, spark), f"{out_dir}/iv_ranking")
    write_table(run.model_a.frame(spark), f"{out_dir}/coefficients")
    write_table(run.model_b.frame(spark), f"{out_dir}/coefficients_l2_1")
    write_table(run.model_a.history_frame(spark), f"{out_dir}/loss_history")
    write_table(
        spark.createDataFrame([(f, m, s) for f, (m, s) in run.moments.items()], "feature string, mean double, std double"),
        f"{out_dir}/moments",
    )
    top_pairs = D.top_correlated_pairs(_training_correlations(run, spark), run.kept, 10).collect()
    write_table(spark.createDataFrame(top_pairs, "rank int, feature_a string, feature_b string, r double"), f"{out_dir}/top_correlated_pairs")
    gaps = D.top_coefficient_gaps(D.coefficient_gap(spark, run.model_a, run.model_b), 8)
    write_table(gaps, f"{out_dir}/top_coefficient_gaps")
    return run, values, out_dir


def full_woe_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """WoE model on all 65 candidates with diagnostics; artefacts are saved below
    ``out_dir``, or a logged folder of the session's shared one."""
    run, values, _ = full_model(spark, data_dir, out_dir)
    run.release()
    return WM.run_summary_frame(spark, values, FULL_RUN_SCHEMA)


__all__ = [
    "application_woe_model_run",
    "balanced_weights",
    "baseline_model",
    "baseline_model_run",
    "coefficient_gap",
    "destandardize_job",
    "feature_correlations",
    "full_model",
    "full_woe_model_run",
    "impute_median",
    "impute_mode",
    "logistic_fit",
    "one_hot",
    "standardize",
    "top_coefficient_gaps",
    "top_correlated_pairs",
]
