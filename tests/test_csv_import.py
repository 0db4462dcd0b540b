"""Importing CSV files: fields with line breaks, quotes and commas, nulls, types and profiles."""

import pytest

from binscore.sources.csv_import import column_profile, content_types, import_csv_tables
from binscore.sources.tables import NULL_TEXTS, MissingTableError, read_columns


def _write(path, rows):
    quoted = [",".join('"' + f.replace('"', '""') + '"' if set(f) & set(',"\n\r') else f for f in row) for row in rows]
    path.write_bytes("".join(line + "\n" for line in quoted).encode())


def test_fields_keep_line_breaks_commas_quotes_and_white_space(spark, tmp_path):
    # Made-up texts, each odd in a way of its own.
    texts = ['two\nlines', 'a, "b"\r\nc', '"', "  padded  ", "Größe   x", "\\", "plain", '""\n""', "'", "\ttab"]
    _write(tmp_path / "t.csv", [["text", "n"], *[[t, str(i)] for i, t in enumerate(texts)]])
    got = read_columns(spark, str(tmp_path), "t", {"n": "int", "text": "string"})
    assert [(r.n, r.text) for r in got.orderBy("n").collect()] == list(enumerate(texts))


def test_texts_that_mean_missing_become_null(spark, tmp_path):
    kept = ["Na", "none", "-", "0", "N/a", " NA"]
    _write(tmp_path / "t.csv", [["n", "text"], *[[str(i), t] for i, t in enumerate([*NULL_TEXTS, *kept])]])
    got = [r.text for r in read_columns(spark, str(tmp_path), "t", {"n": "int", "text": "string"}).orderBy("n").collect()]
    assert got == [None] * len(NULL_TEXTS) + kept


def test_profile_counts_rows_nulls_and_distinct_values(spark):
    rows = [(1, 0.0, "a"), (1, -0.0, "A"), (2, None, None), (2, 1.5, "a"), (2, 1.5, "a")]
    table = spark.createDataFrame(rows, "k bigint, x double, t string")
    expected = {("t", "k", "bigint", 5, 0, 2), ("t", "x", "double", 5, 1, 2), ("t", "t", "string", 5, 1, 2)}
    assert {tuple(r) for r in column_profile(table, "t").collect()} == expected
    assert {tuple(r)[3:] for r in column_profile(table.limit(0), "t").collect()} == {(0, 0, 0)}


def test_columns_without_a_declared_type_get_one_from_their_content(spark):
    raw = spark.createDataFrame([("1", "1.5", "x", None, "-2"), ("NA", "1e3", "2", "NaN", "7")], "a string, b string, c string, d string, e string")
    assert content_types(raw, raw.columns) == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "bigint"}


def test_import_finds_columns_by_name_and_names_an_absent_file(spark, tmp_path):
    _write(tmp_path / "bureau_balance.csv", [["STATUS", "NOTE", "MONTHS_BALANCE", "SK_ID_BUREAU"], ["C", "x\ny", "-1.0", "5000000001"], ["C", "x\ny", "-1.0", "5000000001"], ["", "NULL", "", "5000000002"]])
    profile = import_csv_tables(spark, str(tmp_path), str(tmp_path / "out"), ("bureau_balance",))
    assert {r.column_name: tuple(r)[2:] for r in profile.collect()} == {
        "SK_ID_BUREAU": ("bigint", 3, 0, 2),
        "STATUS": ("string", 3, 1, 1),
        "MONTHS_BALANCE": ("int", 3, 1, 1),
        "NOTE": ("string", 3, 1, 1),
    }
    stored = spark.read.parquet(str(tmp_path / "out" / "bureau_balance"))
    assert {r.NOTE for r in stored.collect()} == {"x\ny", None} and dict(stored.dtypes)["MONTHS_BALANCE"] == "int"
    with pytest.raises(MissingTableError, match="POS_CASH_balance.csv"):
        import_csv_tables(spark, str(tmp_path), str(tmp_path / "other"), ("bureau_balance", "pos_cash_balance"))
    assert not (tmp_path / "other").exists()
