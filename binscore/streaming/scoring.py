"""Scoring applications as they arrive, with a fixed scorecard.

Scoring is a stateless projection (literal lookups), so the stream needs no
state store: the Parquet file sink's commit log together with the checkpointed
source offsets gives each input row exactly one output row across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binscore import schema as S
from binscore.operators.features import application_features
from binscore.operators.scorecard import Scorecard, score_rows
from binscore.streaming.rollups import file_stream


def score_stream(
    spark: SparkSession,
    source: str,
    card: Scorecard,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Append score, raw score and reasons of every arriving application to
    the Parquet table at ``out_dir``."""
    cols = [c for c in S.APPLICATION_TYPES if c != S.LABEL]
    rows = file_stream(spark, source, cols, max_files_per_trigger)
    typed = rows.select(*[rows[c].cast(t).alias(c) for c, t in S.APPLICATION_TYPES.items() if c != S.LABEL])
    feats = application_features(typed)
    scored = score_rows(feats, card, [S.KEY])
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def scored_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
