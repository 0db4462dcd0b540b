"""The weighted L2 logistic fit against an exact Newton solution of the same objective."""

import numpy as np
import pytest

from binscore.operators.model import fit_logistic, logistic_loss
from binscore.operators.newton import Fit, fit_side_by_side
from binscore.operators.preprocess import weight_column


def newton(X, y, s, l2):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.full(d + 1, l2 / n)
    reg[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (s * (p - y)) / s.sum() + reg * w
        H = (Xb * (s * p * (1 - p))[:, None]).T @ Xb / s.sum() + np.diag(reg)
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


@pytest.mark.parametrize("l2", [1e-3, 1.0])
def test_fit_matches_newton(spark, l2):
    # Synthetic classification data generated for this test.
    rng = np.random.default_rng(0)
    n, d = 3000, 5
    X = rng.normal(size=(n, d))
    y = (rng.random(n) < 1 / (1 + np.exp(-(X @ np.array([1.0, -0.5, 0.3, 0.0, 0.8]) - 2.0)))).astype(int)
    n_bad = y.sum()
    weights = {1: n / (2.0 * n_bad), 0: n / (2.0 * (n - n_bad))}
    s = np.where(y == 1, weights[1], weights[0])
    exact = newton(X, y, s, l2)
    names = [f"x{i}" for i in range(d)]
    df = spark.createDataFrame([(*map(float, row), int(t)) for row, t in zip(X, y)], [*names, "TARGET"])
    df = df.withColumn("w", weight_column(weights))
    model = fit_logistic(df, names, "TARGET", "w", l2, n)
    assert np.abs(np.array(model.coef) - exact[:-1]).max() < 1e-7
    assert abs(model.intercept - exact[-1]) < 1e-7
    assert model.loss_history and model.loss_history[-1] <= model.loss_history[0]
    assert len(model.loss_history) < 15
    grads = logistic_loss(df, model, "TARGET", weight_column(weights), l2).collect()
    assert max(abs(r.gradient) for r in grads) < 1e-7


def test_models_fitted_side_by_side_ignore_each_other(spark):
    rows = spark.range(400).selectExpr("CAST(id * 31 % 7 < 3 AS INT) AS TARGET", "array(id % 11 / 11D) AS x", "array(id % 5 / 5D, id % 3 / 3D) AS y", "CAST(id < 200 AS DOUBLE) AS first_half")
    together = [Fit("x", 1, 1.0, 400), Fit("y", 2, 1e-3, 200, "first_half")]
    fit_side_by_side(rows, together, "TARGET")
    alone = fit_logistic(rows.where("first_half = 1").selectExpr("TARGET", "y[0] AS a", "y[1] AS b"), ["a", "b"])
    assert together[1].coef == pytest.approx(alone.coef, abs=1e-7) and len(together[0].coef) == 1


def test_inputs_that_say_nothing_or_the_same_get_a_solution(spark):
    rows = spark.range(300).selectExpr("CAST(id % 4 = 0 AS INT) AS TARGET", "id % 9 / 9D AS a", "id % 9 / 9D AS copy", "0D AS constant")
    model = fit_logistic(rows, ["a", "copy", "constant"])
    assert model.coef[0] == pytest.approx(model.coef[1], abs=1e-4) and model.coef[2] == 0
    assert fit_logistic(rows.limit(0), ["a"]).coef == [0.0]
