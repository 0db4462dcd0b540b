"""From raw documents to packed training sequences, in stages that can be rerun.

Each stage takes (spark, documents, data_dir) and returns a table, which is stored
before the next one reads it. All but the last return the columns they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore.llm import pii, quality_rules
from binscore.llm.exact_duplicates import exact_duplicates
from binscore.llm.near_duplicates import near_duplicate_groups
from binscore.llm.packing import pack_documents
from binscore.llm.statistics import text_statistics
from binscore.session import job_dir


def keep_good_text(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    The rules' weights come from all documents given, so the texts are read twice.
    """
    counts = f"statistics_{uuid.uuid4().hex}"
    counted = documents.withColumn(counts, text_statistics(F.col("text")))
    votes = quality_rules.votes(counts)
    model = quality_rules.fit_votes(counted.select(votes.alias("votes")))
    return counted.filter(~quality_rules.fails_base(counts) & (model.posterior(votes) >= 0.5)).drop(counts)


def _numbered(spark: SparkSession, documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a number of their own for each row, and its column's name.

    A ``doc_id`` may be null or repeated, so it can't say which rows stay.
    """
    number, folder = f"row_{uuid.uuid4().hex}", job_dir(spark, "numbered-documents")
    documents.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder), number


def drop_exact_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the latest of documents that are equal but for the case of A-Z.

    That is the one with the largest ``doc_id``; one with a null id stays only if no
    equal one has an id. Of rows that repeat id and text, one stays.
    """
    rows, number = _numbered(spark, documents)
    keys = rows.select(F.struct("doc_id", number).alias("key"), "text")
    kept = exact_duplicates(keys, key="key", keep="largest").filter("kept").select(f"key.{number}")
    return rows.join(kept, number, "left_semi").select(documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without words.

    That is the one with the smallest ``doc_id``; null ids come last. Of rows that
    repeat an id, one stays if they are near duplicates, else each is judged by itself.
    """
    rows, number = _numbered(spark, documents)
    groups = near_duplicate_groups(rows, key=number).select(number, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    first = groups.join(rows.select(number, "doc_id"), number).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{number}"), number, "left_semi").select(documents.columns)


def redact_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count characters anew."""
    clean = documents.withColumn("text", pii.redacted(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences of 2048 tokens."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_text),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``; return the packed pieces.

    Every stage's result lies in the session's shared folder, so a lost executor costs
    at most the stage that runs.
    """
    folder = job_dir(spark, "corpus-pipeline")
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, table, data_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
