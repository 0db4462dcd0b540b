"""Spreading rows over weighted shards so that few move when shards are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows numbered by one task, about.
ROWS_PER_BUCKET = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key.

    Every shard draws a number from the key and its own index, exponentially
    distributed with its weight as the rate; the smallest draw wins. A shard's share
    follows its weight, and a new shard only takes rows, since no other draw changes.
    A shard of weight 0 gets nothing; a null key is a key like any other.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the column ``slot``.

    Shards are cut into buckets by a hash of the key. Bucket counts say at which
    number a bucket begins, so no task orders a whole shard. Rows of equal keys get
    numbers in any order.
    """
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(buckets)))
    counts = bucketed.groupBy(shard, "_bucket").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(W.partitionBy(shard).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1))
    begins = counts.select(shard, "_bucket", F.coalesce(before, F.lit(0)).alias("_begin"))
    own = F.row_number().over(W.partitionBy(shard, "_bucket").orderBy(key)) - 1
    numbered = bucketed.withColumn("_own", own).join(begins, [shard, "_bucket"])
    return numbered.withColumn(slot, F.col("_begin") + F.col("_own")).drop("_bucket", "_own", "_begin")


def shard_documents(documents: DataFrame, weights: Sequence[float], grown_weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus 1, null counting as empty; ``grown_shard``
    is where the row would be under ``grown_weights``. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown_weights).alias("grown_shard"),
    )
    placed = with_slots(rows, "shard", "key")
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
