"""Small hand-worked cases for the operators, built in the tests themselves."""

import math

import pytest
from pyspark.sql import functions as F

from binscore.operators import features as FT
from binscore.operators import history as H
from binscore.operators import metrics as M
from binscore.operators.model import LinearModel, destandardize
from binscore.operators.ordered import order_statistics, quantile_positions, running_totals
from binscore.operators.preprocess import balanced_weights, median_table, mode_table, moments_table
from binscore.operators.scorecard import build_scorecard, reason_rows, score_scaling
from binscore.operators.woe import cuts_from_edges, fit_woe, quantile_cuts, select_features


def test_placeholder_and_years(spark):
    df = spark.createDataFrame([(1, -20000, 365243), (2, -10000, -1461), (3, -9000, None)], "SK_ID_CURR long, DAYS_BIRTH int, DAYS_EMPLOYED int")
    s = {r.SK_ID_CURR: r for r in FT.sentinel_to_null(df).collect()}
    assert [s[i].DAYS_EMPLOYED_ANOM for i in (1, 2, 3)] == [1, 0, 0]
    assert [s[i].DAYS_EMPLOYED_CLEAN for i in (1, 2, 3)] == [None, -1461, None]
    y = {r.SK_ID_CURR: r for r in FT.days_to_years(df).collect()}
    assert y[1].EMPLOYED_YEARS is None and y[3].EMPLOYED_YEARS is None
    assert y[2].EMPLOYED_YEARS == pytest.approx(4.0)


def test_ext_source_row_stats(spark):
    df = spark.createDataFrame(
        [(1, 0.2, 0.4, None), (2, 0.2, None, None), (3, None, None, None)],
        "SK_ID_CURR long, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double",
    )
    r = {x.SK_ID_CURR: x for x in FT.ext_source_row_stats(df).collect()}
    assert r[1].EXT_SOURCE_MEAN == pytest.approx(0.3) and r[1].EXT_SOURCE_STD == pytest.approx(0.141421, abs=1e-6)
    assert r[1].EXT_SOURCE_COUNT == 2
    assert r[2].EXT_SOURCE_MEAN == pytest.approx(0.2) and r[2].EXT_SOURCE_STD is None and r[2].EXT_SOURCE_COUNT == 1
    assert r[3].EXT_SOURCE_MEAN is None and r[3].EXT_SOURCE_STD is None and r[3].EXT_SOURCE_COUNT == 0


def test_bureau_rollup_sums_and_shares(spark):
    bureau = spark.createDataFrame(
        [(10, 1, "Active", -100, 0, 50.0, None), (11, 1, None, -50, 0, 20.0, None)],
        "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double",
    )
    bb = spark.createDataFrame([(10, "0"), (10, "2"), (99, "5")], "SK_ID_BUREAU long, STATUS string")
    r = H.bureau_rollup(bureau, bb).collect()[0]
    assert r.BUREAU_COUNT == 2 and r.BUREAU_CREDIT_SUM_DEBT_TOTAL == 0.0
    assert r.BUREAU_EVER_DELINQUENT_SHARE == 1.0 and r.BUREAU_ACTIVE_SHARE == 0.5


def test_history_features_no_history_is_null(spark):
    empty = {
        "bureau": "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double",
        "bb": "SK_ID_BUREAU long, STATUS string",
        "prev": "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, AMT_APPLICATION double, AMT_CREDIT double, DAYS_DECISION int",
        "pos": "SK_ID_CURR long, SK_DPD int, SK_DPD_DEF int, CNT_INSTALMENT double",
        "cc": "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, SK_DPD int",
    }
    inst = spark.createDataFrame(
        [(1, 7, 1, -10.0, None, 100.0, None)],
        "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    frames = {k: spark.createDataFrame([], v) for k, v in empty.items()}
    hf = H.history_features(frames["bureau"], frames["bb"], frames["prev"], frames["pos"], frames["cc"], inst)
    r = hf.collect()[0]
    assert r.SK_ID_CURR == 7 and r.INSTAL_COUNT == 1 and r.INSTAL_SHORTFALL_SUM == 0.0
    assert r.BUREAU_COUNT is None and r.PREV_APP_COUNT is None and r.CC_BALANCE_MEAN is None


def test_card_utilization_mean(spark):
    cards = spark.createDataFrame(
        [(1, 5, 0, 50.0, 100.0, 0), (1, 5, -1, 30.0, 0.0, 0), (1, 5, -2, 100.0, 400.0, 3)],
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, SK_DPD int",
    )
    r = H.credit_card_rollup(cards).collect()[0]
    assert r.CC_UTILIZATION_MEAN == pytest.approx(0.375) and r.CC_DPD_MAX == 3


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1])
def test_quantile_cuts_and_bins(spark, rows_per_bucket):
    df = spark.createDataFrame([(float(x), 1.0 if i >= 95 else 0.0) for i, x in enumerate(list(range(1, 6)) * 20)], "x double, z double")
    cuts = quantile_cuts(df.limit(5), ["x"], 4, rows_per_bucket)
    assert cuts["x"] == [2.0, 3.0, 4.0]
    assert quantile_cuts(df, ["z"], 10, rows_per_bucket)["z"] == []
    assert cuts_from_edges([1.0, 1.0, 2.0]) == []


def test_order_statistics_match_linear_interpolation(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    vals = np.round(rng.normal(size=500), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    for rpb in (1_000_000, 37):
        got = order_statistics(df, ["x"], quantile_positions(10), rpb)["x"]
        assert got == pytest.approx(list(np.quantile(vals, np.linspace(0, 1, 11))), abs=1e-12)


def test_running_totals_independent_of_buckets(spark):
    df = spark.createDataFrame([(float(i % 17), i % 2) for i in range(300)], "s double, y int")
    a = running_totals(df, ["s"], {"y": F.col("y")}, rows_per_bucket=10_000).orderBy("value").collect()
    b = running_totals(df, ["s"], {"y": F.col("y")}, rows_per_bucket=5).orderBy("value").collect()
    assert [(r.value, r.cum_n, r.cum_y) for r in a] == [(r.value, r.cum_n, r.cum_y) for r in b]
    assert a[-1].cum_n == 300


def test_woe_table_worked_example(spark):
    rows = [("A", 0)] * 3 + [("A", 1)] + [("B", 0)] + [("B", 1)] * 2 + [(None, 0)]
    df = spark.createDataFrame(rows, "c string, TARGET int")
    fit = fit_woe(df, [], ["c"])
    woe = fit.woe_map("c")
    assert woe["A"] == pytest.approx(0.479573, abs=1e-6)
    assert woe["B"] == pytest.approx(-0.878550, abs=1e-6)
    assert woe["Missing"] == pytest.approx(0.730888, abs=1e-6)
    assert fit.iv()["c"] == pytest.approx(0.471172, abs=1e-6)
    unseen = spark.createDataFrame([("Z",)], "c string").select(fit.woe_column("c").alias("w")).collect()[0].w
    assert unseen == 0.0
    model = LinearModel(["c"], [-1.0], 0.0)
    card = build_scorecard(fit, model)
    pts = card.points["c"]
    assert (pts["A"], pts["B"], pts["Missing"]) == pytest.approx((27.6751, -50.6992, 42.1779), abs=1e-4)


def test_score_scaling_defaults():
    s = score_scaling(0.0)
    assert s.factor == pytest.approx(57.707802, abs=1e-6) and s.offset == pytest.approx(427.122876, abs=1e-6)


def test_reason_order(spark):
    from binscore.operators.scorecard import Scaling, Scorecard
    from binscore.operators.woe import WoeFit

    fit = WoeFit(cuts={}, categorical=["f1", "f2", "f3", "f4"], rows=[])
    card = Scorecard(fit, ["f1", "f2", "f3", "f4"], Scaling(1.0, 0.0, 0.0), {"f1": {"a": 5.0}, "f2": {"a": -3.0}, "f3": {"a": -3.0}, "f4": {"a": 9.0}})
    df = spark.createDataFrame([(1, "a", "a", "a", "a")], "SK_ID_CURR long, f1 string, f2 string, f3 string, f4 string")
    got = [(r.rank, r.feature) for r in reason_rows(df, card, "SK_ID_CURR").orderBy("rank").collect()]
    assert got == [(1, "f2"), (2, "f3"), (3, "f1")]


def test_medians_modes_moments_weights(spark):
    df = spark.createDataFrame([(1.0, "b", 0), (2.0, "a", 0), (3.0, "b", 0), (4.0, "a", 1), (None, None, 0), (None, "c", 0), (None, "c", 1), (None, None, 1)], "x double, c string, TARGET int")
    assert median_table(df, ["x"]).collect()[0].median == 2.5
    assert mode_table(df, ["c"]).collect()[0]["mode"] == "a"
    m = moments_table(df.where("x is not null"), ["x"]).collect()[0]
    assert m.mean == 2.5 and m.std == pytest.approx(1.118034, abs=1e-6)
    w = {r.TARGET: r.weight for r in balanced_weights(df).collect()}
    assert w[0] == pytest.approx(0.8) and w[1] == pytest.approx(8 / 6)


def test_rank_auc_gini_ks(spark):
    df = spark.createDataFrame([(1, 0.1, 0), (2, 0.4, 0), (3, 0.4, 1), (4, 0.8, 1)], "SK_ID_CURR long, score double, TARGET int")
    ranks = {r.SK_ID_CURR: r.rank for r in M.average_rank(df).collect()}
    assert ranks == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}
    m = M.binary_metrics(df).collect()[0]
    assert (m.auc, m.gini, m.ks) == pytest.approx((0.875, 0.75, 0.5))
    flat = df.withColumn("score", F.lit(0.5))
    m = M.binary_metrics(flat).collect()[0]
    assert (m.auc, m.ks) == pytest.approx((0.5, 0.0))
    with pytest.raises(Exception):
        M.binary_metrics(df.where("TARGET = 1")).collect()


def test_psi_worked_example(spark):
    e = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    a1 = spark.createDataFrame([(float(x),) for x in (1, 1, 1, 4)], "v double")
    a2 = spark.createDataFrame([(float(x),) for x in (1, 1, 1, 1)], "v double")
    assert M.psi_table(e, a1, ["v"], n_bins=2).collect()[0].psi == pytest.approx(0.274653, abs=1e-6)
    assert M.psi_table(e, a2, ["v"], n_bins=2).collect()[0].psi == pytest.approx(4.604318, abs=1e-6)
    const = spark.createDataFrame([(2.0,)] * 4, "v double")
    r = M.psi_table(const, a1, ["v"]).collect()[0]
    assert r.psi == 0.0 and r.n_bins == 1


def test_destandardize_keeps_logit():
    model = LinearModel(["a", "b"], [0.5, -2.0], 0.3)
    raw = destandardize(model, {"a": (1.0, 2.0), "b": (-1.0, 0.5)})
    x = {"a": 3.0, "b": 0.25}
    z_std = 0.3 + 0.5 * (3.0 - 1.0) / 2.0 - 2.0 * (0.25 + 1.0) / 0.5
    z_raw = raw.intercept + sum(w * x[f] for f, w in zip(raw.features, raw.coef))
    assert math.isclose(z_std, z_raw)


def test_select_features_order():
    from binscore.operators.woe import WoeFit

    rows = [{"feature": f, "bin": "0", "iv_contrib": iv} for f, iv in [("a", 0.05), ("b", 0.2), ("c", 0.05), ("d", 0.001)]]
    fit = WoeFit(cuts={"a": [], "b": [], "c": []}, categorical=["d"], rows=rows)
    assert select_features(fit, 0.01) == ["b", "a", "c"]
