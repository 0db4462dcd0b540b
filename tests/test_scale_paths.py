"""Code paths that only large tables take, forced on small ones."""

import pytest
from pyspark.sql import functions as F

from binscore.functions.bins import lookup_sql
from binscore.operators.model import fit_logistic
from binscore.operators.newton import NotConvergedError
from binscore.operators import ordered
from binscore.operators.ordered import order_statistics, order_statistics_by_set, running_totals


@pytest.fixture(scope="module")
def values(spark):
    columns = {"x": "CAST(id * 7 % 101 AS DOUBLE)", "same": "5.0D", "none": "CAST(NULL AS DOUBLE)", "zeros": "IF(id % 2 = 0, -0.0D, 0.0D)"}
    return spark.range(101).selectExpr(*[f"{sql} AS {name}" for name, sql in columns.items()])


def test_quantiles_do_not_depend_on_the_number_of_buckets(values):
    positions = [(i, 4) for i in range(5)]
    got = order_statistics(values, values.columns, positions, rows_per_bucket=10)
    assert got == {"x": [0.0, 25.0, 50.0, 75.0, 100.0], "same": [5.0] * 5, "none": [], "zeros": [0.0] * 5}


def test_running_totals_do_not_depend_on_the_number_of_buckets(values):
    rows = running_totals(values, values.columns, rows_per_bucket=10).collect()
    assert {(r.value, r.cum_n) for r in rows if r.feature == "x"} == {(float(v), v + 1) for v in range(101)}
    assert [(r.value, r.cum_n) for r in rows if r.feature in ("same", "zeros")] and len(rows) == 103


def test_lookup_of_many_levels(spark):
    levels = {f"level '{i}' \\ é": i / 7 for i in range(50_000)}
    table = spark.range(50_001).select("id", F.format_string("level '%d' \\ é", "id").alias("key"))
    got = table.withColumn("value", F.expr(lookup_sql("key", levels, -1.0))).collect()
    assert all(r.value == (r.id / 7 if r.id < 50_000 else -1.0) for r in got)


def test_a_fit_that_stops_early_is_an_error(spark):
    rows = spark.range(200).selectExpr("CAST(id % 2 AS DOUBLE) AS TARGET", "id / 200D + id % 2 AS a", "(id * 37 % 50) / 50D AS b")
    with pytest.raises(NotConvergedError):
        fit_logistic(rows, ["a", "b"], max_passes=1)
    assert fit_logistic(rows, ["a", "b"]).coef[0] > 0


def test_quantiles_of_far_and_infinite_values_and_of_several_sets(spark):
    xs = [float("-inf"), -1e300, -0.0, 0.0, 1e-300, 2e-300, *[5.0] * 40, 6.0, 7.0, 1e17, 1e17 + 16, float("inf")]
    rows = spark.createDataFrame([(x, i) for i, x in enumerate(xs)], "x double, i int")
    sets = {"even": F.col("i") % 2 == 0, "late": F.col("i") > 40, "no_row": F.lit(None).cast("boolean")}
    every_rank = {"even": range(0, len(xs), 2), "late": range(41, len(xs)), "no_row": []}
    for limit in (1, 7, 1000):
        for name, members in every_rank.items():
            n = len(members)
            got = order_statistics_by_set(rows, ["x"], [(r, n - 1) for r in range(n)], sets, limit)[name]["x"] if n else order_statistics_by_set(rows, ["x"], [(1, 2)], sets, limit)[name]["x"]
            assert got == [xs[i] for i in members]


def test_only_small_intervals_are_sorted(spark, monkeypatch):
    sorted_rows = []

    def counted(long, wanted, sets, values_at=ordered._values_at):
        sorted_rows.extend(long.where((F.col("feature") == w.column) & F.col("value").between(w.lo, w.hi)).count() for w in wanted)
        return values_at(long, wanted, sets)

    monkeypatch.setattr(ordered, "_values_at", counted)
    skewed = spark.range(5000).selectExpr("exp(id / 100D) AS x", "IF(id % 3 = 0, 1D, id) AS y")
    got = order_statistics(skewed, ["x", "y"], [(i, 10) for i in range(11)], rows_per_bucket=20)
    assert sorted_rows and max(sorted_rows) <= 20
    monkeypatch.undo()
    assert got == order_statistics(skewed, ["x", "y"], [(i, 10) for i in range(11)])
