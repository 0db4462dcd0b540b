"""Near-duplicate texts: groups linked by a Jaccard similarity of word shingles.

1. Each text becomes its set of word shingles. Texts with the same set form a class;
   one member stands for it from here on, so copies cost nothing further.
2. A HyperMinHash sketch holds, for each of its buckets, the smallest hash as a count
   of leading zeros and a few mantissa bits. Every bucket has a hash function of its
   own, so that short texts fill all of them.
3. Bands of registers are the keys under which similar texts meet. The smallest id
   under a key is its leader; texts that share any leader make up a cell. Members of
   one key always share its leader, so no candidate pair is lost by this, and a text
   is in few cells although it has many keys.
4. Cells are compared inside tasks: first the sketches, by a Jaccard estimate that is
   corrected for chance collisions, then the full sets. Only a spanning forest of the
   links leaves a task. A large cell is dealt out as pairs of blocks, so that its work
   spreads over tasks of bounded size.
5. Linked classes are joined to groups (:mod:`binscore.llm.components`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from binscore.llm import textblocks as B
from binscore.llm.bitfilter import BitFilter
from binscore.llm.components import connected_components
from binscore.session import job_dir

WORDS = 5
#: 32 bands of 4 registers find a pair at similarity 0.75 with probability 1 - 5e-6.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Estimates this far (five standard errors) below the threshold are not verified.
MARGIN = 5 * np.sqrt(0.75 * 0.25 / REGISTERS)
#: Shingles in one block of a large cell.
BLOCK_SHINGLES = 1 << 17

_MULTIPLIERS = B.mix(np.arange(101, 101 + REGISTERS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: each text's distinct shingles, ascending.

    A-Z are lower-cased. A text with fewer words than a shingle has all of them as one.
    """
    n = len(offsets) - 1
    starts = B.word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    words = B.span_hashes(data, starts, B.LOWER_WORDS)
    keys, at = B.windows(words, bounds, WORDS)
    owner = B.text_of(at, bounds)
    counts = np.diff(bounds)
    for text in np.flatnonzero((counts > 0) & (counts < WORDS)):
        key = np.uint64(counts[text])
        for word in words[bounds[text] : bounds[text + 1]]:
            key = B.mix(np.array([key ^ word]))[0]
        keys, owner = np.append(keys, key), np.append(owner, text)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[fresh], np.concatenate(([0], np.cumsum(np.bincount(owner[fresh], minlength=n))))


def sketches(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers of each non-empty set, one row of ``REGISTERS`` each."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((REGISTERS, len(heads)), dtype=np.uint16)
    if not len(heads):
        return out.T
    product = np.empty_like(keys)
    for k, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(keys, multiplier, out=product)
        least = np.minimum.reduceat(product, heads)
        # Of x = 2^-zeros * (1 + mantissa), keep the zeros and the mantissa's first bits.
        mantissa, exponent = np.frexp(np.maximum(least >> np.uint64(11), 1).astype(np.float64))
        kept = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
        out[k] = ((53 - exponent).astype(np.uint16) << MANTISSA_BITS) | kept
    return np.ascontiguousarray(out.T)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates from registers; equal ones by chance are subtracted."""
    chance = 2.0 ** -(MANTISSA_BITS + 1)
    return ((many == one).mean(axis=1) - chance) / (1 - chance)


_PROFILE = StructType([StructField("n_shingles", LongType()), StructField("set_key", ArrayType(LongType())), StructField("bands", ArrayType(LongType()))])


@arrow_udf(_PROFILE)
def _profile(texts: pa.Array) -> pa.Array:
    counts, set_keys, bands = [], [], []
    for _, data, offsets in B.text_blocks(texts):
        keys, bounds = shingle_sets(data, offsets)
        size = np.diff(bounds)
        counts.append(size)
        ends = [np.concatenate(([np.uint64(0)], np.cumsum(B.mix(keys ^ np.uint64(salt)))))[bounds] for salt in (1, 2)]
        set_keys.append(np.stack([np.diff(e) for e in ends], axis=1))
        own = np.zeros((len(size), BANDS), dtype=np.uint64)
        own[size > 0] = B.mix(sketches(keys, bounds).view(np.uint64) ^ _MULTIPLIERS[:BANDS])
        bands.append(own)
    if not counts:
        return pa.array([], pa.struct([("n_shingles", pa.int64()), ("set_key", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))]))
    lists = []
    for parts, width in ((set_keys, 2), (bands, BANDS)):
        flat = np.concatenate(parts).view(np.int64).ravel()
        lists.append(pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), pa.array(flat)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), *lists], names=["n_shingles", "set_key", "bands"])


def _links(texts: list[np.ndarray], left: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among texts.

    ``left`` marks those of the first block; with two blocks, only pairs across them.
    """
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    keys, bounds = shingle_sets(np.concatenate(texts), offsets)
    registers, size = sketches(keys, bounds), np.diff(bounds)
    codes = np.unique(keys, return_inverse=True)[1]
    marked = np.zeros(len(keys) + 1, dtype=bool)
    across = not left.all()
    group = np.arange(len(texts))
    for i in np.flatnonzero(left):
        others = np.flatnonzero(~left) if across else np.arange(i + 1, len(texts))
        others = others[group[others] != group[i]]
        others = others[np.minimum(size[others], size[i]) >= threshold * np.maximum(size[others], size[i])]
        others = others[estimate(registers[i], registers[others]) >= threshold - MARGIN]
        if not len(others):
            continue
        own = codes[bounds[i] : bounds[i + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[codes[bounds[j] : bounds[j + 1]]]) for j in others])
        marked[own] = False
        linked = others[100 * shared >= round(100 * threshold) * (size[i] + size[others] - shared)]
        for j in linked:
            if group[j] != group[i]:
                yield int(i), int(j)
                group[group == group[j]] = group[i]


def _compare_cells(threshold: float):
    """For mapInArrow over rows sorted by (cell, low, high): the links of each part."""

    def part_links(cell: list[tuple[int, bool, bytes]]) -> tuple[list[int], list[int]]:
        cell.sort(key=lambda row: row[0])
        texts = [np.frombuffer(text, dtype=np.uint8) for _, _, text in cell]
        found = list(_links(texts, np.array([left for _, left, _ in cell]), threshold))
        return [cell[i][0] for i, _ in found], [cell[j][0] for _, j in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, out = None, [], ([], [])

        def flush(limit: int) -> Iterator[pa.RecordBatch]:
            if len(out[0]) > limit:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], names=["a", "b"])
                out[0].clear()
                out[1].clear()

        for batch in batches:
            for cell, low, high, left, node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (cell, low, high) != now:
                    if len(rows) > 1:
                        for side, found in zip(out, part_links(rows)):
                            side += found
                        yield from flush(10_000)
                    now, rows = (cell, low, high), []
                rows.append((node, left, text))
        if len(rows) > 1:
            for side, found in zip(out, part_links(rows)):
                side += found
        yield from flush(0)

    return run


def _cells(nodes: DataFrame, folder: str) -> DataFrame:
    """(node, cell, low, high, left): where each text is to be compared.

    ``nodes`` has node, n_shingles and bands. Few keys have several texts, so the others
    are left out before texts meet their leaders.
    """
    single = nodes.select("node", F.explode("bands").alias("key"))
    single.groupBy("key").agg(F.min("node").alias("cell"), F.count("*").alias("n")).filter("n > 1").drop("n").write.parquet(f"{folder}/leaders")
    leaders = nodes.sparkSession.read.parquet(f"{folder}/leaders")
    shared = BitFilter(leaders, F.col("key"))
    keys = nodes.select("node", "n_shingles", F.explode(shared.among("bands")).alias("key"))
    members = keys.join(leaders, "key").groupBy("cell", "node").agg(F.first("n_shingles").alias("n_shingles"))
    sizes = members.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A block meets itself and each other block once; in a meeting of two, left marks the lower.
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    return (
        members.join(sizes, "cell")
        .withColumn("own", own)
        .select("node", "cell", "own", F.explode(meetings).alias("m"))
        .select("node", "cell", "m.low", "m.high", (F.col("own") == F.col("m.low")).alias("left"))
    )


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """For each document: key, n_shingles, class_id, component_id and kept.

    ``class_id`` is the smallest key with the same shingle set, ``component_id`` the
    smallest key reachable over links, and ``kept`` marks the one document of each
    group that has this key. Links join texts whose sets have a Jaccard similarity of
    at least ``threshold``. Null or wordless texts have no shingles and no links. Keys
    are integers; each row of a repeated key gets a row. Rows with a null key are compared
    with nothing and kept. Other columns are ignored.
    Intermediate tables lie in the session's shared folder.
    """
    spark = documents.sparkSession
    shared = job_dir(spark, "near-duplicates")
    source = documents.select(F.col(key).alias("node"), F.col(text).alias("text"))
    source.select("node", _profile("text").alias("p")).select("node", "p.*").write.parquet(f"{shared}/profiles")
    profiles = spark.read.parquet(f"{shared}/profiles")

    classes = profiles.filter("n_shingles > 0").groupBy("set_key").agg(F.min("node").alias("class_id"))
    named = profiles.join(classes, "set_key", "left").withColumn("class_id", F.coalesce("class_id", "node"))
    _cells(named.filter("n_shingles > 0 AND node = class_id"), shared).write.parquet(f"{shared}/cells")
    cells = spark.read.parquet(f"{shared}/cells")

    # Most texts are in no cell: they are left out before the others are sent to theirs.
    compared = source.where(BitFilter(cells, F.xxhash64("node")).may_hold(F.xxhash64("node")))
    members = cells.join(compared, "node").select("cell", "low", "high", "left", "node", F.col("text").cast("binary").alias("text"))
    parts = members.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    links = parts.mapInArrow(_compare_cells(threshold), "a long, b long")
    groups = connected_components(links, f"{shared}/components")

    component = F.coalesce("component_id", "class_id")
    return named.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        F.col("node").alias(key), "n_shingles", "class_id", component.alias("component_id"), F.coalesce(component == F.col("node"), F.lit(True)).alias("kept")
    )
