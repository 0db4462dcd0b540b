"""Scorecard jobs: scaling, points, scores, reasons and score monitoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators import diagnostics as D
from binscore.operators.history import applicant_feature_table, history_features
from binscore.operators.history_update import new_rows_by_applicant, updated_features
from binscore.operators.metrics import binary_metrics, psi_band, psi_table
from binscore.operators.model import destandardize, logistic_loss
from binscore.operators.monotone import merge_monotone
from binscore.operators.preprocess import weight_column
from binscore.operators.scorecard import build_scorecard, load_scorecard, reason_rows, save_scorecard, score_changes, score_rows
from binscore.operators.split import validation_flag, validation_thresholds
from binscore.plans import fixed_scorecard as FX
from binscore.plans.inputs import HISTORY_TABLES, applicant_table, application_table, stored_history
from binscore.plans.model_jobs import full_encoding, full_model
from binscore.plans.woe_model import SPLIT_COL, Variant, fit_models, fit_variants, validation_by_variant
from binscore.session import job_dir
from binscore.sources.tables import write_table

log = logging.getLogger(__name__)


def score_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor, offset and base points of the fixed scorecard."""
    return FX.fixed_model(spark, data_dir).card.scalars_table(spark)


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per bin of each fixed-scorecard feature."""
    return FX.fixed_model(spark, data_dir).card.points_table(spark)


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clipped score of every application_train applicant."""
    fm = FX.fixed_model(spark, data_dir)
    app = application_table(spark, data_dir, "train")
    return app.select(S.KEY, fm.card.raw_score().alias("raw_score"), fm.card.score().alias("score"))


def reason_codes(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n features that cost each applicant the most points."""
    fm = FX.fixed_model(spark, data_dir)
    return reason_rows(application_table(spark, data_dir, "train"), fm.card, S.KEY, n)


def score_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score range and mean score per outcome."""
    fm = FX.fixed_model(spark, data_dir)
    s = application_table(spark, data_dir, "train").select(S.LABEL, fm.card.score().alias("score"))
    return _score_by_outcome(s)


def _score_by_outcome(s: DataFrame) -> DataFrame:
    return s.agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg(F.when(F.col(S.LABEL) == 0, F.col("score"))).alias("mean_score_good"),
        F.avg(F.when(F.col(S.LABEL) == 1, F.col("score"))).alias("mean_score_bad"),
    )


def _examples(scored: DataFrame) -> DataFrame:
    """The smallest-key validation applicant of each class, with score and reasons."""
    best = scored.groupBy(S.LABEL).agg(
        F.min_by(F.struct(S.KEY, "score", "reasons"), F.col(S.KEY)).alias("x")
    )
    return best.select(S.LABEL, "x.SK_ID_CURR", "x.score", "x.reasons").orderBy(S.LABEL)


def example_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation applicant of each outcome with score and reasons."""
    fm = FX.fixed_model(spark, data_dir)
    app = application_table(spark, data_dir, "train")
    th = validation_thresholds(app.select(S.KEY, S.LABEL))
    val = app.where(validation_flag(th))
    scored = val.select(S.LABEL, S.KEY, fm.card.score().alias("score"), fm.card.reasons(3).alias("reasons"))
    return _examples(scored)


def score_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-biserial correlation of the clipped score with default."""
    fm = FX.fixed_model(spark, data_dir)
    s = application_table(spark, data_dir, "train").select(S.LABEL, fm.card.score().alias("score"))
    return s.agg(F.count(F.lit(1)).alias("n"), D.pearson(F.col(S.LABEL).cast("double"), "score").alias("r"))


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of scores from application_train to application_test."""
    fm = FX.fixed_model(spark, data_dir)
    train = application_table(spark, data_dir, "train").select(fm.card.score().alias("score"))
    test = application_table(spark, data_dir, "test").select(fm.card.score().alias("score"))
    t = psi_table(train, test, ["score"])
    return t.select("psi", "n_bins", psi_band(F.col("psi")).alias("band"))


def predict_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit and default probability of every application_test applicant."""
    fm = FX.fixed_model(spark, data_dir)
    return application_table(spark, data_dir, "test").select(S.KEY, *FX.probability_columns(fm))


def logistic_loss_job(spark: SparkSession, data_dir: str, l2: float = 1e-3) -> DataFrame:
    """Weighted penalised log-loss and gradient of the fixed model on all
    application_train rows, with balanced weights from those rows."""
    fm = FX.fixed_model(spark, data_dir)
    n = fm.n_bad + fm.n_good
    weights = {1: n / (2.0 * fm.n_bad), 0: n / (2.0 * fm.n_good)}
    app = application_table(spark, data_dir, "train")
    x = app.select(S.LABEL, *[c.alias(f) for c, f in zip(FX.woe_inputs(fm), FX.FEATURES)])
    return logistic_loss(x, fm.model, S.LABEL, weight_column(weights), l2)


def model_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC, Gini, KS and train-to-validation PSI of the fixed model."""
    fm = FX.fixed_model(spark, data_dir)
    app = application_table(spark, data_dir, "train")
    th = validation_thresholds(app.select(S.KEY, S.LABEL))
    pred = app.select(
        S.LABEL, validation_flag(th).alias(SPLIT_COL), fm.model.probability(FX.woe_inputs(fm)).alias("p")
    )
    val = pred.where(F.col(SPLIT_COL))
    m = binary_metrics(val, "p", S.LABEL).collect()[0]
    psi = psi_table(pred.where(~F.col(SPLIT_COL)), val, ["p"]).collect()[0]["psi"]
    return spark.createDataFrame(
        [(m["auc"], m["gini"], m["ks"], psi)],
        "val_auc double, val_gini double, val_ks double, psi_train_val double",
    )


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the fixed model's probability with 1 - EXT_SOURCE_MEAN."""
    fm = FX.fixed_model(spark, data_dir)
    test = application_table(spark, data_dir, "test")
    ab = test.select(
        fm.model.probability(FX.woe_inputs(fm)).alias("a"),
        (F.lit(1.0) - F.col("EXT_SOURCE_MEAN")).alias("b"),
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return ab.agg(F.count(F.lit(1)).alias("n"), D.pearson("a", "b").alias("r"))


def score_applications_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, card_dir: str | None = None
) -> DataFrame:
    """Score every application_test applicant, with reasons, from a stored scorecard.

    ``card_dir`` holds the scorecard to use. Without it the six-feature scorecard is
    fitted and stored first. Scores are written as a table below ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "scored_applications")
    if card_dir is None:
        card_dir = f"{out_dir}/scorecard"
        save_scorecard(FX.fixed_model(spark, data_dir).card, spark, card_dir)
    log.info("scoring with %s, scores go to %s", card_dir, out_dir)
    scored = score_rows(application_table(spark, data_dir, "test"), load_scorecard(spark, card_dir), [S.KEY])
    write_table(scored, f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def scorecard_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full model as a points scorecard, scoring every validation applicant.

    The scorecard, history features, scores and the direction check are stored below
    ``out_dir``; the history tables are aggregated once.
    """
    out_dir = out_dir or job_dir(spark, "scorecard")
    history = stored_history(spark, data_dir, f"{out_dir}/history_features")
    run, _, _ = full_model(spark, data_dir, out_dir, history)
    card = build_scorecard(run.fit, destandardize(run.model_a, run.moments))
    run.release()
    save_scorecard(card, spark, f"{out_dir}/scorecard")
    table = applicant_table(spark, data_dir, "train", history)
    th = validation_thresholds(table.select(S.KEY, S.LABEL))
    val = score_rows(table.where(validation_flag(th)), card, [S.KEY, S.LABEL]).drop("raw_score")
    write_table(val, f"{out_dir}/validation_scores")
    scores = spark.read.parquet(f"{out_dir}/validation_scores")
    check = scores.agg(D.pearson(F.col(S.LABEL).cast("double"), "score").alias("r"))
    write_table(check.select("r", (F.col("r") < -0.2).alias("passed")), f"{out_dir}/direction_check")
    write_table(_score_by_outcome(scores), f"{out_dir}/score_by_outcome")
    write_table(_examples(scores), f"{out_dir}/examples")
    result = spark.read.parquet(f"{out_dir}/direction_check").collect()[0]
    if result["r"] is not None and not result["passed"]:
        log.warning("scorecard direction check failed: correlation %.4f is not below -0.2", result["r"])
    return scores


def new_applicant_scoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every new applicant with the full scorecard, read back from its stored copy.

    Fitting reads training applicants only. The probability is the score's own odds,
    which a class-weighted fit leaves uncalibrated. Scorecard, history features and
    scores are stored below ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "new_applicant_scoring")
    history = stored_history(spark, data_dir, f"{out_dir}/history_features")
    run = fit_models(full_encoding(spark, data_dir, history), l2_b=None)
    save_scorecard(build_scorecard(run.fit, destandardize(run.model_a, run.moments)), spark, f"{out_dir}/scorecard")
    run.release()

    card = load_scorecard(spark, f"{out_dir}/scorecard")
    scored = score_rows(applicant_table(spark, data_dir, "test", history), card, [S.KEY])
    odds = F.exp((F.col("raw_score") - card.scaling.offset) / card.scaling.factor)
    write_table(scored.select(S.KEY, "raw_score", "score", (1 / (1 + odds)).alias("probability"), "reasons"), f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def monotone_scorecard_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full scorecard with points that follow risk in one direction per feature.

    Numeric bins are merged until their default rates only rise or only fall, and no
    coefficient may reward risk, so that every reason given to a declined applicant makes
    sense. The scorecard is stored below ``out_dir``, with a table ``validation`` that
    compares its AUC and KS with those of the unconstrained model.
    """
    out_dir = out_dir or job_dir(spark, "monotone_scorecard")
    history = stored_history(spark, data_dir, f"{out_dir}/history_features")
    variants = {"unconstrained": Variant(), "monotone": Variant(merge_monotone, at_most_zero=True)}
    table = applicant_table(spark, data_dir, "train", history)
    runs, scored = fit_variants(table, S.FULL_NUMERIC_CANDIDATES, S.FULL_CATEGORICAL_CANDIDATES, 0.01, variants)
    reached = validation_by_variant(scored, list(runs))
    scored.unpersist()
    for name, r in reached.items():
        log.info("%s model: validation AUC %.4f, KS %.4f, PSI %.4f", name, r["val_auc"], r["val_ks"], r["psi_train_val"])
    compared = [(name, len(run.kept), reached[name]["val_auc"], reached[name]["val_ks"]) for name, run in runs.items()]
    write_table(spark.createDataFrame(compared, "model string, n_kept int, val_auc double, val_ks double"), f"{out_dir}/validation")
    run = runs["monotone"]
    card = build_scorecard(run.fit, destandardize(run.model_a, run.moments))
    save_scorecard(card, spark, f"{out_dir}/scorecard")
    log.info("monotone scorecard stored below %s", out_dir)
    bins = [
        (r["feature"], r["bin"], r["lower"], r["upper"], r["n"], r["bad"], r["woe"], card.points[r["feature"]][r["bin"]] + 0.0)
        for r in run.fit.rows
        if r["feature"] in card.points
    ]
    return spark.createDataFrame(bins, "feature string, bin string, lower double, upper double, n bigint, bad bigint, woe double, points double")


def store_history(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Store the history features of ``tables`` at ``path``, to be kept current by :func:`take_in_delivery`."""
    return write_table(history_features(*[tables[name] for name in HISTORY_TABLES]), path)


def take_in_delivery(
    spark: SparkSession, stored: str, earlier: dict[str, DataFrame], delivery: dict[str, DataFrame], applicants: DataFrame, card_dir: str, out_dir: str
) -> tuple[str, DataFrame]:
    """Bring stored history features up to date with new rows and rescore the applicants concerned.

    ``stored`` is the path of the features of the ``earlier`` rows, ``applicants`` the
    application features of those to score with the scorecard in ``card_dir``. Returns the
    path of the current features, which is ``stored`` itself when nothing new came, and one
    row per applicant with new rows: their number, the score before and after, the change of
    the unclipped score and the feature behind most of it.
    """
    tables = {name: earlier[name].unionByName(delivery[name]) if name in delivery else earlier[name] for name in HISTORY_TABLES}
    write_table(new_rows_by_applicant(delivery, tables["bureau"]), f"{out_dir}/concerned")
    concerned = spark.read.parquet(f"{out_dir}/concerned")
    before = spark.read.parquet(stored)
    current = stored if concerned.isEmpty() else write_table(updated_features(before, tables, concerned), f"{out_dir}/history_features")
    log.info("history features are at %s", current)

    scored = applicants.join(concerned, S.KEY, "left_semi")
    sides = [applicant_feature_table(scored, features) for features in (before, spark.read.parquet(current))]
    changes = score_changes(*sides, load_scorecard(spark, card_dir), S.KEY)
    rows = concerned.join(changes, S.KEY).select(S.KEY, "n_new_rows", "score_before", "score_after", "points_change", "top_feature")
    return current, spark.read.parquet(write_table(rows, f"{out_dir}/rescored"))
