"""Folds, fold models, calibration, score bands and score shifts on small made-up tables."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from binscore.operators.model import calibration_shift, fit_logistic
from binscore.operators.preprocess import standardized_columns, weight_column
from binscore.operators.scorecard import build_scorecard, contribution_shift, score_bands
from binscore.operators.split import key_periods, stratified_folds
from binscore.operators.woe import fit_woe, fit_woe_by_fold, select_features, woe_columns
from binscore.plans.validation_jobs import cross_validation, fold_models, out_of_time


@pytest.fixture(scope="module")
def applicants(spark):
    return spark.range(600).selectExpr(
        "id AS SK_ID_CURR",
        "CAST(id * 7919 % 97 < 25 + id % 13 AS INT) AS TARGET",
        "IF(id % 17 = 0, NULL, id % 13 + id % 7 / 10D) AS amount",
        "CAST(id % 4 AS DOUBLE) AS grade",
        "IF(id % 11 = 0, NULL, concat('kind ', id * 31 % 5)) AS kind",
    ).persist()


def test_folds_deal_out_each_class_by_hash_rank(applicants):
    rows = stratified_folds(applicants, prefix_digits=1).select("SK_ID_CURR", "TARGET", "fold").collect()
    assert len(rows) == 600
    for target in (0, 1):
        ranked = sorted((r for r in rows if r.TARGET == target), key=lambda r: hashlib.md5(f"42:{r.SK_ID_CURR}".encode()).hexdigest())
        assert [r.fold for r in ranked] == [i % 5 + 1 for i in range(len(ranked))]


def test_held_out_rows_do_not_affect_their_model(applicants):
    folded = stratified_folds(applicants, 3).persist()
    by_fold = fit_woe_by_fold(folded, ["amount", "grade"], ["kind"], 3)
    models, scored = fold_models(folded, ["amount", "grade"], ["kind"], 0.001, 3)
    for m in range(4):
        train = folded.where(F.col("fold") != m)
        alone = fit_woe(train, ["amount", "grade"], ["kind"])
        assert by_fold[m].cuts == alone.cuts and by_fold[m].rows == alone.rows
        kept = select_features(alone, 0.001)
        moments = {f: alone.moments(f) for f in kept}
        n, bad = train.count(), train.where("TARGET = 1").count()
        rows = train.select("TARGET", *woe_columns(alone, kept)).select("TARGET", *standardized_columns(moments, kept))
        direct = fit_logistic(rows.withColumn("w", weight_column({1: n / (2 * bad), 0: n / (2 * (n - bad))})), kept, weight="w")
        assert models[m].kept == kept and models[m].n_train == n
        assert models[m].model.coef == pytest.approx(direct.coef, abs=1e-7)
        assert models[m].model.intercept == pytest.approx(direct.intercept, abs=1e-7)
    changed = folded.withColumn("amount", F.when(F.col("fold") == 2, 1e6).otherwise(F.col("amount")))
    again, _ = fold_models(changed, ["amount", "grade"], ["kind"], 0.001, 3)
    assert again[2].model.coef == pytest.approx(models[2].model.coef) and again[1].fit.cuts != models[1].fit.cuts
    assert scored.count() == 600


def test_cross_validation_counts_every_row_once(applicants):
    rows = cross_validation(applicants, ["amount", "grade"], ["kind"], 0.001).collect()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5] and sum(r.n_validation for r in rows) == 600
    assert all(r.n_train + r.n_validation == 600 and 0 < r.val_auc < 1 and r.score_shift > 0 for r in rows)


def test_calibration_meets_the_default_rate(spark):
    rows = spark.range(500).selectExpr("id % 40 / 4D - 2 + IF(id = 0, 500, 0) AS z", "CAST(id % 10 = 0 AS INT) AS TARGET")
    shift = calibration_shift(rows, "z")
    zs = [(r.z, r.TARGET) for r in rows.collect()]
    assert abs(math.fsum(1 / (1 + math.exp(-z - shift)) for z, _ in zs) / 500 - 0.1) < 1e-9
    with pytest.raises(ValueError, match="both classes"):
        calibration_shift(rows.where("TARGET = 0"), "z")


def test_a_limit_belongs_to_the_band_above(spark):
    rows = spark.createDataFrame([(519.9, 1, 0.5), (520.0, 0, 0.25), (559.0, 1, 0.75), (640.0, 0, 0.0), (None, 1, 1.0)], "score double, TARGET int, probability double")
    got = [tuple(r) for r in score_bands(rows).collect()]
    assert got == [("<520", 1, 1, 1.0, 0.5, 1.0, 0.5), ("520-560", 2, 1, 0.5, 0.5, 0.75, 1 / 3), ("640+", 1, 0, 0.0, 0.0, 0.25, 0.0)]
    assert score_bands(rows.limit(0)).count() == 0


def test_shifts_add_up_to_the_difference_in_mean_score(spark, applicants):
    fit = fit_woe(applicants, ["amount", "grade"], ["kind"])
    features = ["amount", "kind", "grade"]
    rows = applicants.select("TARGET", *woe_columns(fit, features))
    card = build_scorecard(fit, fit_logistic(rows, features))
    new = applicants.where("SK_ID_CURR % 3 = 0").withColumn("kind", F.when(F.col("SK_ID_CURR") % 2 == 0, F.concat(F.lit("new "), "SK_ID_CURR")).otherwise(F.col("kind")))
    got = contribution_shift(card, fit, new).collect()
    means = [t.agg(F.avg(card.raw_score())).collect()[0][0] for t in (applicants, new)]
    assert [r.feature for r in got] == features
    assert sum(r.points_shift for r in got) == pytest.approx(means[1] - means[0])

    shares = [{r.bin: r.n / t.count() for r in t.groupBy(fit.label("kind").alias("bin")).agg(F.count("*").alias("n")).collect()} for t in (applicants, new)]
    known = {b: (e, shares[1].get(b, 0)) for b, e in shares[0].items()}
    unseen = (0, sum(a for b, a in shares[1].items() if b not in shares[0]))
    psi = sum((a - e) * math.log(a / e) for e, a in ((e or 1e-4, a or 1e-4) for e, a in [*known.values(), unseen]))
    assert got[1].psi == pytest.approx(psi) and got[1].band == "needs review"
    assert [r.points_shift for r in contribution_shift(card, fit, new.limit(0)).collect()] == [None] * 3


def test_periods_follow_key_order(spark):
    for n in (0, 1, 3, 7, 50):
        rows = key_periods(spark.range(n).selectExpr("1000 - id * 3 AS SK_ID_CURR")).orderBy("SK_ID_CURR").collect()
        assert [r.fold for r in rows] == [5 * rank // n + 1 for rank in range(n)]


def test_later_applicants_never_change_an_earlier_period(applicants):
    before = out_of_time(applicants, ["amount", "grade"], ["kind"], 0.001).collect()
    assert [(r.period, r.n_train, r.n_validation) for r in before] == [(m, 120 * (m - 1), 120) for m in range(2, 6)]
    assert all(0 < r.val_auc < 1 and r.psi >= 0 for r in before)
    late = F.col("SK_ID_CURR") >= 360
    changed = applicants.withColumn("amount", F.when(late, 1e6).otherwise(F.col("amount"))).withColumn("TARGET", F.when(late, 1).otherwise(F.col("TARGET")))
    after = out_of_time(changed, ["amount", "grade"], ["kind"], 0.001).collect()
    for a, b in zip(before[:2], after[:2]):
        assert tuple(a) == pytest.approx(tuple(b))
    assert (after[2].val_auc, after[2].observed_rate) == (None, 1.0) and after[2].psi is not None


def test_periods_without_defaults_before_them_have_no_metrics(applicants):
    quiet = applicants.withColumn("TARGET", F.when(F.col("SK_ID_CURR") < 240, 0).otherwise(F.col("TARGET")))
    rows = out_of_time(quiet, ["amount", "grade"], ["kind"], 0.001).collect()
    assert [r.psi is None for r in rows] == [True, True, False, False] and rows[1].val_auc is None
