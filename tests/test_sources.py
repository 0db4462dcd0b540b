"""Reading tables from CSV files, and what missing tables and columns raise."""

import pytest
from pyspark.errors import AnalysisException

from binscore.plans.binning_jobs import quantile_edges, quantile_edges_approx
from binscore.plans.history_jobs import history_features_build
from binscore.sources.tables import MissingColumnError, MissingTableError, read_columns, scan_applications, table_path, write_table
from binscore.sources.versions import add_version, latest_version, read_or_build

HISTORY = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments"]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_csv_tables_give_the_same_rows(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ["application_train", *HISTORY]:
        table = spark.read.parquet(table_path(source, name))
        table.write.option("header", True).option("escape", '"').csv(table_path(str(tmp_path), name, "csv"))
    assert (tmp_path / "POS_CASH_balance.csv").exists()
    assert _rows(scan_applications(spark, str(tmp_path))) == _rows(scan_applications(spark, source))
    names = history_features_build(spark, source).columns
    csv, parquet = (history_features_build(spark, d).toPandas().sort_values(names[0], ignore_index=True) for d in (str(tmp_path), source))
    assert len(csv) and ((csv - parquet).abs().fillna(0) < 1e-6).all(axis=None) and csv.isna().equals(parquet.isna())


def test_csv_nulls_and_whole_numbers(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b,c\n1.0,NA,"say ""x"", y"\n,2.5,\n')
    got = read_columns(spark, str(tmp_path), "t", {"a": "int", "b": "double", "c": "string"})
    assert [tuple(r) for r in got.collect()] == [(1, None, 'say "x", y'), (None, 2.5, None)]


def test_missing_inputs_are_named(spark, tmp_path):
    with pytest.raises(MissingTableError, match="absent"):
        read_columns(spark, str(tmp_path), "absent", {"a": "int"})
    (tmp_path / "t.csv").write_text("a\n1\n")
    with pytest.raises(MissingColumnError, match="other"):
        read_columns(spark, str(tmp_path), "t", {"other": "int"})


def test_approximate_edges_are_exact_on_a_small_table(spark, data_root):
    exact, approx = ({r.feature: r.cuts for r in job(spark, f"{data_root}/sf0.001").collect()} for job in (quantile_edges, quantile_edges_approx))
    assert exact.keys() == approx.keys()
    assert all(approx[f] == pytest.approx(exact[f]) for f in exact)


def test_a_stored_table_is_built_anew_only_when_its_sources_change(spark, tmp_path):
    source, stored, built = str(tmp_path / "in.parquet"), str(tmp_path / "out"), []

    def result():
        def build():
            built.append(1)
            return spark.read.parquet(source).selectExpr("sum(id) AS total")

        return read_or_build(spark, stored, build, [source, str(tmp_path / "absent.csv")]).collect()[0].total

    spark.range(4).write.parquet(source)
    assert [result(), result(), len(built)] == [6, 6, 1]
    spark.range(10, 11).write.mode("append").parquet(source)
    assert [result(), result(), len(built)] == [16, 16, 2]


def test_versions_follow_each_other_and_remove_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    assert latest_version(spark, path) is None
    first = add_version(spark.range(3), path, "a")
    second = add_version(spark.range(5), path, "b")
    # A folder that was written but never listed, as after a lost run.
    spark.range(9).write.parquet(f"{path}/lost")
    assert latest_version(spark, path) == second and latest_version(spark, path, "a") == first
    assert latest_version(spark, path, "c") is None
    assert [spark.read.parquet(v.folder).count() for v in (first, second)] == [3, 5]


def test_a_stored_table_is_never_replaced(spark, tmp_path):
    path = write_table(spark.range(3), str(tmp_path / "t"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3
