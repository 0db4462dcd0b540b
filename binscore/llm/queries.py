"""Jobs over a folder of corpus tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore.llm import bpe, class_model, exact_duplicates, near_duplicates, packing, pii, quality_model, quality_rules, sharding, warc
from binscore.llm.statistics import text_statistics
from binscore.session import job_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    Counts and ``base_sha256`` are of identifiers in plain sight; ``spans`` also lists
    disguised ones, ``n_disguised`` counts these.
    """
    found = _read(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("spans"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    plain = "filter(spans, s -> NOT s.disguised)"
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{kind}' AND NOT s.disguised)) AS LONG) AS n_{kind}" for kind in pii.KINDS]
    return found.selectExpr("doc_id", *counts, f"sha2({listed(plain)}, 256) AS base_sha256", f"{listed('spans')} AS spans", "CAST(size(filter(spans, s -> s.disguised)) AS LONG) AS n_disguised")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual byte-level BPE, decode it and digest both.

    The sizes of the pieces go along, and decoding checks that each piece is at its place.
    """
    coder = bpe.ByteLevelBpe(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    decoded = _read(spark, data_dir, "documents").select("doc_id", coder.round_trip(F.col("text")).alias("e")).select("doc_id", "e.*")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on two thirds of the labelled ones.

    Documents whose ``crc32(doc_id) mod 3`` is 1 are held out: their labels are not read.
    """
    folder = job_dir(spark, "quality-scores")
    _read(spark, data_dir, "documents").select("doc_id", text_statistics(F.col("text")).alias("statistics")).write.parquet(folder)
    documents = spark.read.parquet(folder).withColumn("held_out", F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1"))
    labels = _read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit_quality(documents.filter("NOT held_out").join(labels, "doc_id").withColumnRenamed("doc_id", "key"))
    scored = documents.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let quality rules vote on each document and keep those that are probably good."""
    folder = job_dir(spark, "quality-votes")
    _read(spark, data_dir, "documents").select("doc_id", text_statistics(F.col("text")).alias("s")).write.parquet(folder)
    voted = spark.read.parquet(folder).withColumn("votes", quality_rules.votes("s"))
    model = quality_rules.fit_votes(voted)
    judged = voted.withColumns({"base_failed": quality_rules.fails_base("s"), "p_good": model.posterior(F.col("votes"))})
    counts = [f"s.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 75 % of their five-word shingles, directly or in steps."""
    return near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept", "class_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the latest one stays."""
    return exact_duplicates.exact_duplicates(_read(spark, data_dir, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences of 2048 tokens as possible."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and report every record."""
    folder = job_dir(spark, "warc")
    warc.write_warc(_read(spark, data_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    chunks = warc.read_warc(spark, folder, with_data=False)
    last = F.greatest(F.ceil(F.col("payload_bytes") / warc.CHUNK_BYTES) - 1, F.lit(0))
    ends = chunks.filter((F.col("record_type") == "revisit") | (F.col("chunk") == last))
    return ends.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 16 equal shards by key, and say where a 17th would put them."""
    placed = sharding.shard_documents(_read(spark, data_dir, "documents"), [1.0] * 16, [1.0] * 17)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by a class-based language model of nine tenths of all documents.

    Documents whose ``crc32(doc_id) mod 10`` is 0 are held out: the model doesn't see them.
    """
    held_out = F.expr("coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 10 = 0, false)")
    documents = _read(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = class_model.fit_class_model(documents.where("NOT held_out"))
    scored = model.score(documents, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
