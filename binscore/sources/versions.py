"""Stored tables that get new versions, while nothing is replaced or removed.

Each version lies in a folder of its own and counts once it is listed, which is the last
thing written. A write that is lost leaves a folder that nobody reads, and whoever reads an
earlier version goes on undisturbed. Old folders are for the table's owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore.sources.tables import fingerprint, load_raw

LIST = "versions"


@dataclass(frozen=True)
class Version:
    """A listed version: its place in order, what it was made from, and its folder."""

    number: int
    state: str
    folder: str


def latest_version(spark: SparkSession, path: str, state: str | None = None) -> Version | None:
    """The newest version below ``path``, of those made from ``state`` if given."""
    listed = load_raw(spark, f"{path}/{LIST}", "parquet")
    if listed is None:
        return None
    if state is not None:
        listed = listed.where(F.col("state") == state)
    newest = listed.agg(F.max(F.struct("number", "state", "folder")).alias("v")).collect()[0]["v"]
    return newest and Version(newest["number"], newest["state"], f"{path}/{newest['folder']}")


def add_version(table: DataFrame, path: str, state: str = "") -> Version:
    """Store ``table`` as the newest version below ``path``."""
    spark, folder = table.sparkSession, uuid.uuid4().hex
    table.write.parquet(f"{path}/{folder}")
    before = latest_version(spark, path)
    number = before.number + 1 if before else 0
    # One row in one file: it is listed whole or not at all.
    row = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(state).alias("state"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(f"{path}/{LIST}")
    return Version(number, state, f"{path}/{folder}")


def read_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame], sources: Sequence[str]) -> DataFrame:
    """The table that ``build`` makes from the files ``sources``, stored below ``path``.

    It is built once for each state of the sources: while they don't change, the stored
    copy is read.
    """
    state = fingerprint(spark, sources)
    version = latest_version(spark, path, state) or add_version(build(), path, state)
    return spark.read.parquet(version.folder)
