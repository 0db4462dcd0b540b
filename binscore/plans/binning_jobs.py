"""Jobs that fit and apply bins and Weight of Evidence."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions.bins import category_label, right_closed_bin
from binscore.operators import woe as W
from binscore.plans.inputs import applicant_table, application_table
from binscore.plans.woe_model import SPLIT_COL, fit_encoding, with_split

APP_NUMERIC = S.APPLICATION_NUMERIC_CANDIDATES
APP_CATEGORICAL = S.APPLICATION_CATEGORICAL_CANDIDATES


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact de-duplicated decile cuts of the 26 numeric application candidates."""
    app = application_table(spark, data_dir, "train")
    return W.cuts_frame(spark, W.quantile_cuts(app, APP_NUMERIC, 10))


def quantile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cuts (rank error below 0.001 n), one pass."""
    app = application_table(spark, data_dir, "train")
    return W.cuts_frame(spark, W.approx_quantile_cuts(app, APP_NUMERIC, 10))


def numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed bin id per applicant and numeric candidate (-1 for NULL)."""
    app = application_table(spark, data_dir, "train")
    cuts = W.quantile_cuts(app, APP_NUMERIC, 10)
    entries = [
        F.struct(F.lit(f).alias("feature"), right_closed_bin(f, cuts[f]).alias("bin_id")) for f in APP_NUMERIC
    ]
    return app.select(S.KEY, F.inline(F.array(*entries)))


def categorical_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-text bin label per applicant and categorical candidate."""
    app = application_table(spark, data_dir, "train")
    entries = [F.struct(F.lit(f).alias("feature"), category_label(f).alias("label")) for f in APP_CATEGORICAL]
    return app.select(S.KEY, F.inline(F.array(*entries)))


def application_fit(spark: SparkSession, data_dir: str) -> W.WoeFit:
    """WoE fit of the 37 application candidates on all application_train rows."""
    app = application_table(spark, data_dir, "train").persist(StorageLevel.MEMORY_AND_DISK)
    fit = W.fit_woe(app, APP_NUMERIC, APP_CATEGORICAL)
    app.unpersist()
    return fit


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE and IV contribution of every bin of the 37 application candidates."""
    return application_fit(spark, data_dir).table(spark)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV and observed bin count of each application candidate."""
    return application_fit(spark, data_dir).iv_table(spark).select("feature", "iv", "n_bins")


def iv_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength label of each application candidate from its IV."""
    t = application_fit(spark, data_dir).iv_table(spark)
    return t.select("feature", "iv", W.iv_strength_label(F.col("iv")).alias("strength"))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training WoE of every application_test applicant's bin per candidate."""
    fit = application_fit(spark, data_dir)
    test = application_table(spark, data_dir, "test")
    return W.woe_long(test, fit, fit.candidates)


def _training_rows(table: DataFrame) -> DataFrame:
    """Training rows of ``table``, persisted: fitting reads them several times."""
    return with_split(table).where(~F.col(SPLIT_COL)).persist(StorageLevel.MEMORY_AND_DISK)


def full_training_fit(spark: SparkSession, data_dir: str) -> W.WoeFit:
    """WoE fit of all 65 candidates on the training split of the applicant table."""
    train = _training_rows(applicant_table(spark, data_dir, "train"))
    fit = W.fit_woe(train, S.FULL_NUMERIC_CANDIDATES, S.FULL_CATEGORICAL_CANDIDATES)
    train.unpersist()
    return fit


def woe_fit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE table of the 65 candidates, fitted on training rows only."""
    return full_training_fit(spark, data_dir).table(spark)


def iv_selection(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Candidates with training IV >= threshold, highest first."""
    fit = full_training_fit(spark, data_dir)
    iv = fit.iv()
    kept = W.select_features(fit, threshold)
    return spark.createDataFrame(
        [(f, iv[f], i + 1) for i, f in enumerate(kept)], "feature string, iv double, position int"
    )


def iv_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k candidates by training IV, with strength labels."""
    ranked = W.ranked_iv(full_training_fit(spark, data_dir), spark)
    return ranked.where(F.col("rank") <= k).orderBy("rank").select("rank", "feature", "iv", "strength")


def application_iv_report(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    """The 37 application candidates by training IV, strength and kept flag."""
    train = _training_rows(application_table(spark, data_dir, "train"))
    fit = W.fit_woe(train, APP_NUMERIC, APP_CATEGORICAL)
    train.unpersist()
    ranked = W.ranked_iv(fit, spark)
    return ranked.orderBy("rank").select(
        "feature",
        "iv",
        "n_bins",
        "strength",
        F.col("rank").alias("position"),
        (F.col("iv") >= F.lit(threshold)).alias("kept"),
    )


def woe_encode(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Training WoE of every applicant's kept features, with the split flag."""
    run = fit_encoding(
        applicant_table(spark, data_dir, "train"),
        S.FULL_NUMERIC_CANDIDATES,
        S.FULL_CATEGORICAL_CANDIDATES,
        threshold,
    )
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("woe")) for f in run.kept]
    out = run.encoded.select(S.KEY, SPLIT_COL, F.inline(F.array(*entries))) if run.kept else None
    if out is None:
        return spark.createDataFrame([], "SK_ID_CURR bigint, feature string, woe double, is_validation boolean")
    return out.select(S.KEY, "feature", "woe", SPLIT_COL)
