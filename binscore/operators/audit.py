"""Finding faulty rows of a table: exact repeats and rows whose owner is unknown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_rows(table: DataFrame, owner_key: str, owners: Sequence[DataFrame]) -> DataFrame:
    """The distinct rows of ``table`` with ``copies`` (long) and ``owned`` (boolean).

    Rows are equal when all columns are, nulls included. A row is owned when its
    ``owner_key`` occurs in a table of ``owners``; a null key has no owner. Repeats are
    counted before the shuffle, so a row repeated without end stays one row per task.
    """
    known = owners[0].select(owner_key)
    for other in owners[1:]:
        known = known.unionByName(other.select(owner_key))
    known = known.distinct().withColumn("owned", F.lit(True))
    rows = table.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    return rows.join(known, owner_key, "left").select(
        *table.columns, "copies", F.coalesce("owned", F.lit(False)).alias("owned")
    )


def clean_rows(checked: DataFrame) -> DataFrame:
    """One copy of each owned row, with the table's own columns."""
    return checked.where("owned").drop("copies", "owned")


def faulty_rows(checked: DataFrame) -> DataFrame:
    """The rows that :func:`clean_rows` leaves out, each with its ``reason``.

    An ownerless row is ``no owner``, also when it is repeated; the copies of an owned
    row beyond its first are ``repeat``.
    """
    extra = F.when(F.col("owned"), F.col("copies") - 1).otherwise(F.col("copies"))
    numbered = checked.withColumn("__extra", extra).where("__extra > 0")
    reason = F.when(F.col("owned"), "repeat").otherwise("no owner").alias("reason")
    columns = [c for c in checked.columns if c not in ("copies", "owned")]
    return numbered.select(*columns, reason, F.explode(F.sequence(F.lit(1), "__extra")).alias("__copy")).drop("__copy")


def fault_counts(checked: DataFrame, name: str) -> DataFrame:
    """One row: table_name, n_rows, n_repeats, n_orphans and n_clean; zeros for an empty table."""
    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return checked.agg(
        total(F.col("copies")).alias("n_rows"),
        total(F.col("copies") - 1).alias("n_repeats"),
        total(F.when(~F.col("owned"), F.col("copies"))).alias("n_orphans"),
        F.count_if("owned").alias("n_clean"),
    ).select(F.lit(name).alias("table_name"), "*")
