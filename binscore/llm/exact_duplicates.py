"""Exact duplicates by content hash, with a byte comparison inside each group."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binscore.session import job_dir


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """For each row: key, keep_id, group_size, kept and text_sha256.

    Rows belong together if their normalised texts have the same bytes. They are
    grouped by a 128-bit hash; a group whose smallest and largest text differ holds
    a hash collision and is grouped again by the text itself. Both steps aggregate
    before they shuffle, so a text that a third of all rows share is one row per task.
    ``keep`` names which key of a group stays, the ``smallest`` or the ``largest``.
    Null texts count as empty, and empty texts as equal. Rows that repeat a kept key
    are all marked as kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select(F.col(key).alias("key"), normalise(F.col(text)).alias("body"))
    rows = rows.withColumn("hash", F.unhex(content_hash("body")))

    folder = job_dir(spark, "exact-duplicates")
    found = rows.groupBy("hash").agg(best("key").alias("keep_id"), F.count("*").alias("group_size"), F.min("body").alias("least"), F.max("body").alias("most"))
    found.select("hash", "keep_id", "group_size", F.sha2("least", 256).alias("text_sha256"), (F.col("least") != F.col("most")).alias("mixed")).write.parquet(folder)
    groups = spark.read.parquet(folder)

    columns = [F.col("key").alias(key), "keep_id", "group_size", (F.col("key") == F.col("keep_id")).alias("kept"), "text_sha256"]
    result = rows.select("key", "hash").join(groups.filter("NOT mixed"), "hash").select(*columns)
    collided = groups.filter("mixed").select("hash")
    if collided.isEmpty():
        return result
    again = rows.join(collided, "hash", "left_semi")
    texts = again.groupBy("body").agg(best("key").alias("keep_id"), F.count("*").alias("group_size"))
    return result.unionByName(again.join(texts, "body").withColumn("text_sha256", F.sha2("body", 256)).select(*columns))
