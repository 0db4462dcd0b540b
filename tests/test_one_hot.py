"""One-hot models: small ones against a direct fit, large vocabularies by plan size and solution."""

import pytest
from pyspark.sql import functions as F

from binscore.operators.model import fit_logistic
from binscore.operators.one_hot import fit_one_hot


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(900).selectExpr(
        "CAST(id * 7919 % 97 < 25 + id % 13 * 3 AS INT) AS TARGET",
        "1D + id % 2 AS weight",
        "(id % 13 - 6) / 4D AS amount",
        "IF(id % 11 = 0, NULL, concat('kind ', id * 31 % 5)) AS kind",
        "IF(id % 3 = 0, 'often', concat('rare ', id % 40)) AS place",
        "CAST(NULL AS STRING) AS nothing",
    ).persist()


@pytest.mark.parametrize("dense_inputs", [1000, 0])
def test_both_solvers_agree_with_a_column_per_level(spark, rows, tmp_path, dense_inputs):
    model = fit_one_hot(rows, ["amount"], ["kind", "place", "nothing"], str(tmp_path), dense_inputs=dense_inputs)
    levels = [(r.feature, r.level, r.coef) for r in model.levels.orderBy("feature", "level").collect()]
    assert len(levels) == 5 + 41
    spread = rows.select("*", *[F.coalesce((F.col(f) == v).cast("double"), F.lit(0.0)).alias(f"c{i}") for i, (f, v, _) in enumerate(levels)])
    direct = fit_logistic(spread, ["amount", *[f"c{i}" for i in range(len(levels))]], weight="weight", l2=1.0)
    assert [*model.coef, *[c for _, _, c in levels]] == pytest.approx(direct.coef, abs=1e-4)
    assert model.intercept == pytest.approx(direct.intercept, abs=1e-4)

    new = spark.createDataFrame([(0.5, "kind 1", "unseen", None), (0.5, None, "often", "text")], "amount double, kind string, place string, nothing string")
    by_level = {(f, v): c for f, v, c in levels}
    logits = [model.intercept + 0.5 * model.coef[0] + by_level[key] for key in (("kind", "kind 1"), ("place", "often"))]
    got = sorted(r.z for r in model.score(new).select(F.expr("ln(probability / (1 - probability))").alias("z")).collect())
    assert got == pytest.approx(sorted(logits))


def test_plans_do_not_grow_with_the_vocabulary(spark, tmp_path):
    lengths = []
    for n_levels in (50, 50_000):
        rows = spark.range(100_000).selectExpr("CAST(id % 7 < 2 + id % 2 AS INT) AS TARGET", "1D AS weight", "id % 5 - 2D AS x", f"concat('level ', id % {n_levels}) AS name")
        model = fit_one_hot(rows, ["x"], ["name"], str(tmp_path / str(n_levels)))
        assert model.levels.count() == n_levels
        scored = model.score(rows)
        lengths.append(len(scored._jdf.queryExecution().optimizedPlan().toString()))
        # At the solution, an unpenalised intercept makes mean probability and label equal.
        means = scored.agg(F.avg("probability"), F.avg("TARGET")).collect()[0]
        assert means[0] == pytest.approx(means[1], abs=1e-6)
    assert abs(lengths[1] - lengths[0]) < 100
