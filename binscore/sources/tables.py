"""Reading lending tables by column name with declared types, and storing results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import sqltext as Q


#: Published CSV files whose names differ from their tables'.
CSV_NAMES = {"pos_cash_balance": "POS_CASH_balance"}

#: Field texts that stand for a missing value in CSV files.
NULL_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingTableError(FileNotFoundError):
    """A named input table does not exist."""


class MissingColumnError(KeyError):
    """A required column is absent from an input table."""


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    file = CSV_NAMES.get(name, name) if fmt == "csv" else name
    return f"{base_dir.rstrip('/')}/{file}.{fmt}"


def _has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether a line holds an odd number of quotes, so that a quoted field may go on below it."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def load_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """The table at ``path``, CSV columns as text; None if there is nothing.

    Only CSV files whose fields hold line breaks are read whole; others are split
    among tasks.
    """
    try:
        if fmt != "csv":
            return spark.read.format(fmt).load(path)
        whole = _has_line_breaks_in_fields(spark, path)
        return spark.read.csv(path, header=True, escape='"', multiLine=whole)
    except AnalysisException as exc:
        # Without a schema there are only traces of a write that was lost.
        if any(text in str(exc) for text in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def _clean(name: str, type_name: str, fmt: str) -> str:
    """Cast a column to its declared type; a floating NaN becomes NULL.

    CSV text that stands for a missing value is NULL, and whole numbers may be
    written with a fraction of zero.
    """
    c = Q.ident(name)
    if fmt == "csv":
        c = f"CASE WHEN {c} NOT IN ({', '.join(map(Q.string, NULL_TEXTS))}) THEN {c} END"
        if type_name in ("int", "long", "bigint"):
            c = f"CAST({c} AS DECIMAL(38, 6))"
    c = f"CAST({c} AS {type_name.upper()})"
    if type_name in ("double", "float"):
        return f"nanvl({c}, CAST(NULL AS DOUBLE)) AS {Q.ident(name)}"
    return f"{c} AS {Q.ident(name)}"


def read_columns(
    spark: SparkSession,
    base_dir: str,
    name: str,
    types: dict[str, str],
    fmt: str | None = None,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read table ``name`` under ``base_dir`` and select ``types`` by name.

    Columns are matched by name, never by position, and cast to the declared
    type; other columns are ignored, so Parquet reads only what is asked for.
    CSV input is read with its header as text and cast the same way, with the
    usual null tokens mapped to NULL. Without ``fmt``, Parquet is read where it
    exists and CSV otherwise. Raises :class:`MissingTableError` naming
    the table and :class:`MissingColumnError` naming the first absent column
    that is not listed in ``optional``.
    """
    for fmt in [fmt] if fmt else ["parquet", "csv"]:
        raw = load_raw(spark, table_path(base_dir, name, fmt), fmt)
        if raw is not None:
            break
    else:
        raise MissingTableError(f"table {name!r} not found in {base_dir}")
    present = set(raw.columns)
    cols = []
    for col_name, type_name in types.items():
        if col_name not in present:
            if col_name in optional:
                continue
            raise MissingColumnError(f"table {name!r} has no column {col_name!r}")
        cols.append(_clean(col_name, type_name, fmt))
    return raw.selectExpr(*cols)


def scan_applications(
    spark: SparkSession, base_dir: str, split: str = "train", fmt: str | None = None
) -> DataFrame:
    """The 30 used columns of ``application_{split}`` (29 without TARGET), typed."""
    types = dict(S.APPLICATION_TYPES)
    if split != "train":
        types.pop(S.LABEL)
    return read_columns(spark, base_dir, f"application_{split}", types, fmt)


def scan_history(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """The used columns of one history table, typed."""
    return read_columns(spark, base_dir, name, S.HISTORY_TYPES[name], fmt)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, which must be new: nothing is ever replaced."""
    df.write.parquet(path)
    return path


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A text that changes when a file below ``paths`` is added, removed or written anew.

    Only names, sizes and times are read, in one job; absent paths count as empty.
    """
    parts = []
    for path in paths:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            continue
        parts.append(files.select("path", "modificationTime", "length"))
    if not parts:
        return "none"
    seen = reduce(DataFrame.unionByName, parts).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")).collect()[0]
    return f"{seen['n']}-{(seen['h'] or 0) & (1 << 64) - 1:016x}"
