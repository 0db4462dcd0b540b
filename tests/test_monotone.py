"""Monotone bins against a search of all ways to pool, and coefficients held at zero against its conditions."""

import itertools
import random

import numpy as np
import pytest

from binscore.operators.monotone import merge_monotone, pooled_bins
from binscore.operators.newton import _bounded_minimum
from binscore.operators.model import fit_penalties
from binscore.operators.woe import WoeFit
from binscore.plans import woe_model as WM


def _best_pools(bins, rising):
    """The least-squares monotone fit by trying every way to cut the bins."""
    best = None
    for flags in itertools.product([0, 1], repeat=len(bins) - 1):
        starts = [0, *[i + 1 for i, f in enumerate(flags) if f], len(bins)]
        pools = [bins[a:b] for a, b in zip(starts, starts[1:])]
        rates = [sum(b["bad"] for b in p) / sum(b["n"] for b in p) for p in pools]
        if any(b <= a if rising else b >= a for a, b in zip(rates, rates[1:])):
            continue
        error = sum(b["n"] * (b["bad"] / b["n"] - rate) ** 2 for p, rate in zip(pools, rates) for b in p)
        if best is None or error < best[0] - 1e-12:
            best = (error, [len(p) for p in pools])
    return best[1]


def test_pools_are_the_least_squares_fit():
    draw = random.Random(7)
    for _ in range(200):
        bins = [{"n": n, "bad": draw.randint(0, n)} for n in (draw.randint(1, 6) for _ in range(draw.randint(1, 7)))]
        for rising in (True, False):
            assert [len(p) for p in pooled_bins(bins, rising)] == _best_pools(bins, rising)
    assert pooled_bins([], True) == []


def test_merged_bins_keep_missing_apart_and_join_cuts():
    inf = float("inf")
    bounds = [(-inf, 1.0), (1.0, 2.0), (2.0, 3.0), (3.0, inf)]
    rows = [{"feature": "x", "bin": str(i), "lower": lo, "upper": up, "n": 100, "bad": bad} for i, ((lo, up), bad) in enumerate(zip(bounds, (5, 20, 10, 40)))]
    rows.append({"feature": "x", "bin": "Missing", "lower": None, "upper": None, "n": 10, "bad": 9})
    got = merge_monotone(WoeFit({"x": [1.0, 2.0, 3.0]}, [], rows))
    assert got.cuts == {"x": [1.0, 3.0]}
    assert [(r["bin"], r["lower"], r["upper"], r["n"], r["bad"]) for r in got.rows] == [
        ("0", -inf, 1.0, 100, 5), ("1", 1.0, 3.0, 200, 30), ("2", 3.0, inf, 100, 40), ("Missing", None, None, 10, 9),
    ]


def test_bounded_minimum_meets_its_conditions():
    draw = np.random.default_rng(3)
    for d in range(1, 12):
        a = draw.normal(size=(d + 3, d))
        curvature, slope = a.T @ a, draw.normal(size=d)
        x = _bounded_minimum(curvature, slope)
        left = curvature @ x + slope
        assert (x[:-1] <= 0).all() and np.abs(left[x < 0]).max(initial=0) < 1e-9 and abs(left[-1]) < 1e-9
        assert (left[:-1][x[:-1] == 0] <= 1e-9).all()


def test_a_coefficient_that_would_be_positive_is_left_out(spark):
    rows = spark.range(500).selectExpr("CAST(id * 37 % 100 < 30 + id % 10 * 3 AS INT) AS TARGET", "id % 10 / 3D AS up", "-(id % 10) / 3D + id % 3 AS down").persist()
    held = fit_penalties(rows, ["up", "down"], [1e-3], at_most_zero=True)[0]
    alone = fit_penalties(rows, ["down"], [1e-3])[0]
    assert held.coef[0] == 0 and held.coef[1] == pytest.approx(alone.coef[0], abs=1e-7) and alone.coef[0] < 0


def test_variants_share_bins_and_passes_and_equal_models_fitted_alone(spark, monkeypatch):
    bad = "id * 37 % 100 < 20 + id % 10 * 5 - IF(id % 10 = 6, 25, 0)"
    table = spark.range(3000).selectExpr(
        "id AS SK_ID_CURR", f"CAST({bad} AS INT) AS TARGET", "IF(id % 11 = 0, NULL, id % 10 + id % 7 / 10D) AS amount",
        "id * 7 % 13 AS noise", "IF(id % 17 = 0, NULL, CONCAT('k', id * 37 % 100 DIV 30)) AS kind",
    ).persist()
    calls = []
    for name in ("fit_woe", "fit_side_by_side"):
        monkeypatch.setattr(WM, name, lambda *a, _name=name, _real=getattr(WM, name): calls.append(_name) or _real(*a))
    variants = {"free": WM.Variant(), "monotone": WM.Variant(merge_monotone, at_most_zero=True)}
    runs, scored = WM.fit_variants(table, ["amount", "noise"], ["kind"], 0.001, variants)
    assert calls == ["fit_woe", "fit_side_by_side"]
    reached = WM.validation_by_variant(scored, list(runs))

    alone = WM.fit_models(WM.fit_encoding(table, ["amount", "noise"], ["kind"], 0.001), l2_b=None)
    assert runs["free"].kept == alone.kept and runs["free"].weights == alone.weights
    assert runs["free"].model_a.coef == pytest.approx(alone.model_a.coef, abs=1e-6)
    assert reached["free"] == pytest.approx(WM.validation_summary(alone), abs=1e-6)

    merged = runs["monotone"]
    rates = [r["bad"] / r["n"] for r in merged.fit.rows if r["feature"] == "amount" and r["bin"] != "Missing"]
    assert rates in (sorted(rates), sorted(rates, reverse=True)) and len(rates) < len(alone.fit.cuts["amount"]) + 1
    assert max(merged.model_a.coef) <= 0 and 0.5 < reached["monotone"]["val_auc"] <= 1
    alone.release()
    scored.unpersist()
    table.unpersist()
