"""Import of the published CSV files: typed tables and a profile of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import sqltext as Q
from binscore.sources.tables import NULL_TEXTS, MissingTableError, load_raw, read_columns, table_path, write_table


def content_types(raw: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest of bigint, double and string that holds all texts of each column.

    Texts that stand for missing values count for nothing; a column without others is
    a string. One aggregation over the rows.
    """
    if not columns:
        return {}
    nulls = ", ".join(map(Q.string, NULL_TEXTS))
    tests = []
    for i, name in enumerate(columns):
        c = Q.ident(name)
        held = f"{c} NOT IN ({nulls})"
        tests += [
            f"count_if({held}) AS n{i}",
            f"count_if({held} AND try_cast({c} AS DOUBLE) IS NULL) AS not_double{i}",
            f"count_if({held} AND NOT {c} RLIKE '^[+-]?[0-9]{{1,18}}$') AS not_whole{i}",
        ]
    row = raw.selectExpr(*tests).collect()[0]
    return {
        name: "string" if row[f"not_double{i}"] or not row[f"n{i}"] else "double" if row[f"not_whole{i}"] else "bigint"
        for i, name in enumerate(columns)
    }


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: its type, rows, nulls and exact number of distinct values.

    0 and -0 are one value. Equal values meet after each task has reduced its own to one
    row, so a value that fills a column is no burden; an empty table gives counts of 0.
    """
    entries = []
    for field in table.schema.fields:
        value = F.col(Q.ident(field.name))
        if field.dataType.typeName() == "double":
            value = value + F.lit(0.0)
        entries.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value")))
    values = table.select(F.inline(F.array(*entries))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    types = table.sparkSession.createDataFrame([(name, c, t) for c, t in table.dtypes], "table_name string, column_name string, data_type string")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct")]
    return types.join(counts, "column_name", "left").select("table_name", "column_name", "data_type", *numbers)


def import_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str, tables: tuple[str, ...] = tuple(S.TABLE_TYPES)) -> DataFrame:
    """Import the published CSV files of ``csv_dir`` as typed Parquet tables below ``out_dir``.

    Columns are found by the names in the header, in any order. Those of
    :data:`binscore.schema.TABLE_TYPES` get their declared types, others the type that
    their content allows. Text stays as it is, line breaks, quotes and white space
    included, but for the texts that mean a missing value
    (:data:`binscore.sources.tables.NULL_TEXTS`). Repeated rows stay. All files are
    looked for first: if one is absent, nothing is written and a
    :class:`MissingTableError` names it. Returns the profile of all columns.
    """
    found = {}
    for name in tables:
        path = table_path(csv_dir, name, "csv")
        raw = load_raw(spark, path, "csv")
        if raw is None:
            raise MissingTableError(f"file not found: {path}")
        found[name] = raw
    profiles = []
    for name, raw in found.items():
        declared = S.TABLE_TYPES.get(name, {})
        others = content_types(raw, [c for c in raw.columns if c not in declared])
        write_table(read_columns(spark, csv_dir, name, {**declared, **others}, "csv"), f"{out_dir}/{name}")
        profiles.append(column_profile(spark.read.parquet(f"{out_dir}/{name}"), name))
    return reduce(DataFrame.unionByName, profiles)
