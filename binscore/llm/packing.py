"""Packing tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. The task that tokenises documents also
packs their pieces by best fit. Sequences that come out nearly full are final. The
others go up a tree: each becomes one item of its own length, items of many tasks
meet in fewer, and best fit runs again, until one task saw all that was left or
nothing fits together any more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscore.llm.bpe import Vocabulary
from binscore.llm.textblocks import text_blocks
from binscore.session import job_dir

#: Sequences with at most this share of free space are final.
NEARLY_FULL = 1 / 256
#: Items that one task packs at a time.
ITEMS = 100_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each item: longest first, into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    free, used = 0, 0  # bit s of free: a bin with s places free exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[space].pop()
            if not open_bins[space]:
                free ^= 1 << space
        else:
            space, target, used = capacity, used, used + 1
        bins[item], offsets[item] = target, capacity - space
        if left := space - length:
            open_bins[left].append(target)
            free |= 1 << left
    return bins, offsets


def _pack(lengths: np.ndarray, capacity: int, step: int, seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """best_fit with ids that no other task or step gives out, and each item's bin's fill."""
    bins, offsets = best_fit(lengths, capacity)
    fill = np.bincount(bins, weights=lengths).astype(np.int64) if len(bins) else np.zeros(0, np.int64)
    first = (((step << 20) | TaskContext.get().partitionId()) << 32) + seen
    return bins + first, offsets, fill[bins], seen + len(fill)


def _pieces(vocabulary, separator: int, capacity: int):
    """For mapInArrow over (key, text): the packed pieces of all documents."""

    def cut(keys: list[int | None], ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int | None, int, int, int, int]]:
        for key, a, b in zip(keys, ends[:-1].tolist(), ends[1:].tolist()):
            own = np.append(ids[a:b], separator).astype("<u4")
            start, stop = 0, len(own) % capacity or capacity
            for piece in range(-(-len(own) // capacity)):
                yield key, piece, start, stop - start, zlib.crc32(own[start:stop])
                start, stop = stop, stop + capacity

    def packed(rows: list[tuple], seen: int) -> tuple[pa.RecordBatch, int]:
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]  # keys may be null
        bins, offsets, fill, seen = _pack(columns[3].to_numpy(), capacity, 0, seen)
        names = ["key", "piece", "start", "length", "ids_crc32", "bin", "offset", "fill"]
        return pa.RecordBatch.from_arrays([*columns, *map(pa.array, (bins, offsets, fill))], names=names), seen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, rows, seen = vocabulary.coder(), [], 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, data, offsets in text_blocks(batch.column(1)):
                ids, ends, _, _ = coder.encode_block(data, offsets)
                rows += cut(keys[row : row + len(ends) - 1], ids, ends)
                if len(rows) >= ITEMS:
                    done, seen = packed(rows, seen)
                    yield done
                    rows = []
        if rows:
            yield packed(rows, seen)[0]

    return run


def _merge(capacity: int, step: int):
    """For mapInArrow over (bin, fill): where each bin goes as an item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pa.Table.from_batches(batches, pa.schema([("bin", pa.int64()), ("fill", pa.int64())]))
        if items.num_rows:
            bins, offsets, fill, _ = _pack(items["fill"].to_numpy(), capacity, step, 0)
            yield pa.RecordBatch.from_arrays([items["bin"].combine_chunks(), pa.array(bins), pa.array(offsets), pa.array(fill)], names=["bin", "to", "shift", "fill"])

    return run


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = 2048, separator: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each piece: key, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids by the ranks in ``ranks_path`` and then ``separator``;
    a null or empty text is the separator alone. One longer than ``capacity`` is cut
    so that all pieces but the first are full. ``ids_crc32`` is over the ids as little-
    endian unsigned 32-bit numbers. Sequences are filled without gaps from offset 0.
    Keys are integers; rows with a null or repeated key are packed each. Other columns are
    ignored. Intermediate tables lie in the session's shared folder.
    """
    spark = documents.sparkSession
    shared = job_dir(spark, "packing")
    vocabulary = Vocabulary(spark, ranks_path)
    schema = "key long, piece long, start long, length long, ids_crc32 long, bin long, offset long, fill long"
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    source.mapInArrow(_pieces(vocabulary, separator, capacity), schema).write.parquet(f"{shared}/pieces")
    pieces = spark.read.parquet(f"{shared}/pieces")

    least = int(capacity * (1 - NEARLY_FULL))
    under = pieces.filter(F.col("fill") < least).select("bin", "fill").distinct()
    moves, step = None, 0
    while items := under.count():
        step += 1
        tasks = -(-items // ITEMS)
        merged = under.repartition(tasks, F.xxhash64("bin", F.lit(step))).mapInArrow(_merge(capacity, step), "bin long, to long, shift long, fill long")
        merged.write.parquet(f"{shared}/merged-{step}")
        merged = spark.read.parquet(f"{shared}/merged-{step}")
        if moves is None:
            moves = merged.select("bin", "to", "shift")
        else:
            onward = merged.select(F.col("bin").alias("to"), F.col("to").alias("last"), F.col("shift").alias("more"))
            moves = moves.join(onward, "to", "left").select("bin", F.coalesce("last", "to").alias("to"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        under = merged.filter(F.col("fill") < least).select(F.col("to").alias("bin"), "fill").distinct()
        if tasks == 1 or under.count() > 0.99 * items:
            break
    placed = pieces.join(moves, "bin", "left") if moves is not None else pieces.withColumns({"to": F.col("bin"), "shift": F.lit(0)})
    return placed.select(
        F.col("key").alias(key),
        F.col("piece").cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        F.coalesce("to", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
