"""A trie of conversations: which turns many of them begin with, and what sharing them saves.

1. A conversation becomes its prefix keys: for each number of turns, a hash of the turns
   so far. Equal conversations form a class with a count and a digest of its members.
2. A Z-fast trie holds compacted nodes: branchings and ends. A node's handle is the prefix
   whose length is the two-fattest number on the node's edge, and a table finds nodes by
   their handles' keys. So the node at which a conversation leaves the trie is found by a
   fat binary search, in steps that grow with the logarithm of its length.
3. Classes are inserted in batches. A first, bounded batch grows a skeleton; every class
   is located in it, and those that leave it by the same turn make up a batch that a task
   inserts into a trie of its own. While a batch is too large for a task, some of its
   members join the skeleton first.
4. Edges are expanded into one node per turn, with sums over their subtrees. What hangs off
   the skeleton is added up per place, and the skeleton is expanded with these sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from binscore.llm.textblocks import mix
from binscore.session import job_dir

#: Distinct conversations that a task inserts at a time, in tables of up to 2000 times as many.
BATCH = 10_000
#: Turns by which a seed reaches below the place where its batch left the skeleton.
SEED_TURNS = 32

NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NAMES = [part.split()[0] for part in NODE.split(", ")]


def two_fattest(low: int, high: int) -> int:
    """The number in ``low + 1 .. high`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """A compacted node: the first ``length`` turns of a conversation, below a parent."""

    __slots__ = ("keys", "words", "length", "parent", "children")

    def __init__(self, keys: list[int], words: list[int], length: int, parent: _Node | None):
        self.keys, self.words, self.length, self.parent = keys, words, length, parent
        self.children: dict[int, _Node] = {}


class ZFastTrie:
    """Compacted nodes below a root of ``base`` turns, found by their handles."""

    def __init__(self, base: int = 0):
        self.root = _Node([], [], base, None)
        self._handles: dict[tuple[int, int], _Node] = {}

    def _handle(self, node: _Node) -> tuple[int, int]:
        length = two_fattest(node.parent.length, node.length)
        return length, node.keys[length - 1]

    def exit(self, keys: list[int]) -> tuple[_Node, int]:
        """The node on whose edge a conversation leaves the trie, and the turns that they share."""
        node, low, high = self.root, self.root.length, len(keys)
        while low < high:
            length = two_fattest(low, high)
            found = self._handles.get((length, keys[length - 1]))
            if found is None:
                high = length - 1
                continue
            node = found
            if node.length > len(keys) or node.keys[node.length - 1] != keys[node.length - 1]:
                break
            low = node.length
        else:
            if len(keys) > node.length:
                node = node.children.get(keys[node.length], node)
        low, high = (node.parent.length if node.parent else node.length), min(node.length, len(keys))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle - 1] == keys[middle - 1] else (low, middle - 1)
        return node, low

    def insert(self, keys: list[int], words: list[int]) -> None:
        node, shared = self.exit(keys)
        if shared < node.length:
            upper = _Node(node.keys, node.words, shared, node.parent)
            del self._handles[self._handle(node)]
            upper.parent.children[node.keys[upper.parent.length]] = upper
            upper.children[node.keys[shared]] = node
            node.parent = upper
            self._handles[self._handle(node)] = node
            self._handles[self._handle(upper)] = upper
            node = upper
        if shared < len(keys):
            leaf = _Node(keys, words, len(keys), node)
            node.children[keys[shared]] = leaf
            self._handles[self._handle(leaf)] = leaf

    def expanded(self, attached: dict[tuple[int, int], tuple]) -> Iterator[tuple[tuple, int]]:
        """A row of :data:`NODE` for each turn on each edge, and its prefix key.

        ``attached`` has, by length and prefix key, what belongs to a place from outside:
        (members, smallest key, children, leaves, saved tokens, digest of those that end).
        The root comes last; the parent of the turns right below it is left open.
        """
        order, stack = [], [self.root]
        while stack:
            order.append(stack.pop())
            stack.extend(order[-1].children.values())
        sums: dict[int, tuple] = {}
        for node in reversed(order):
            below = [sums.pop(id(child)) for child in node.children.values()]
            top = node.parent.length if node.parent else node.length - 1
            pending: list[tuple] = [p for child in below for p in child[4]]
            for depth in range(node.length, top, -1):
                key = node.keys[depth - 1] if node.parent else 0
                extra = attached.get((depth, key), (0, None, 0, 0, 0, None))
                n = sum(b[0] for b in below) + extra[0]
                first = min(c for c in (*[b[1] for b in below], extra[1]) if c is not None)
                children = len(below) + extra[2]
                leaves = sum(b[2] for b in below) + extra[3] if children else 1
                saved = sum(b[3] for b in below) + extra[4] + (n - 1) * (node.words[depth - 1] if node.parent else 0)
                for (conv, at, counts, own) in pending:
                    yield (conv, at, first, *counts), own
                pending = [(first, depth, (n, children, leaves, saved, extra[5] or NO_ENDS), key)]
                below = [(n, first, leaves, saved, pending)]
            sums[id(node)] = below[0]
        for conv, at, counts, own in pending:
            yield (conv, at, None, *counts), own


_PREFIXES = StructType([StructField(n, t) for n, t in (("keys", ArrayType(LongType())), ("words", ArrayType(LongType())), ("whole", LongType()), ("check", LongType()))])


@arrow_udf(_PREFIXES)
def _prefixes(turns: pa.Array) -> pa.Array:
    """Prefix keys and words per turn of each conversation, and two hashes of the whole."""
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in turns]))).astype(np.int64) if len(turns) else np.zeros(1, np.int64)
    flat = turns.flatten()
    place = np.arange(len(flat), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    keys = []
    for name in ("one", "two"):
        turn = np.asarray(flat.field(name)).view(np.uint64) ^ mix(place + np.uint64(1))
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(turn))))
        keys.append(mix(total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))).view(np.int64))
    last = np.maximum(bounds[1:] - 1, 0)
    wholes = [np.where(np.diff(bounds) > 0, k[last], 0) if len(k) else np.zeros(len(turns), np.int64) for k in keys]
    lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x)) for x in (keys[0], np.asarray(flat.field("words")))]
    return pa.StructArray.from_arrays([*lists, *map(pa.array, wholes)], names=["keys", "words", "whole", "check"])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (whole, check, conv_id) in order: smallest member, members and their digest."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for _, own in groupby(rows, key=lambda row: row[:2]):
        first = next(own)[2]
        digest, n = hashlib.sha256(str(first).encode()), 1
        for _, _, conv in own:
            digest.update(f",{conv}".encode())
            n += 1
        out.append((first, n, digest.hexdigest()))
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["conv_id", "n", "ends"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["conv_id", "n", "ends"])


def _locate(skeleton: list[tuple[list[int], list[int]]]):
    """A column function: the turns shared with the skeleton, their key, and the next turn's."""

    @arrow_udf(StructType([StructField(n, LongType()) for n in ("shared", "place", "batch")]))
    def located(keys: pa.Array) -> pa.Array:
        trie = _grown(skeleton)
        rows = []
        for own in keys.to_pylist():
            _, shared = trie.exit(own)
            rows.append((shared, own[shared - 1] if shared else 0, own[shared] if shared < len(own) else None))
        columns = list(zip(*rows)) or [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["shared", "place", "batch"])

    return located


def _grown(seeds: Iterable[tuple[list[int], list[int]]], base: int = 0) -> ZFastTrie:
    trie = ZFastTrie(base)
    for keys, words in seeds:
        trie.insert(keys, words)
    return trie


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From classes in order of (shared, batch): the nodes that each batch adds to the skeleton."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    names = [*_NAMES, "shared", "place"]
    kinds = [pa.string() if n == "ends_sha256" else pa.int64() for n in names]
    out: list[tuple] = []
    for (shared, _), own in groupby(rows, key=lambda row: row[:2]):
        members = list(own)
        trie = _grown(((keys, words) for *_, keys, words in members), shared)
        ends = {(len(keys), keys[-1]): (n, conv, 0, 0, 0, digest) for _, _, _, conv, n, digest, keys, _ in members}
        for node, _ in trie.expanded(ends):
            if node[1] > shared:
                top = node[1] == shared + 1
                out.append((*node[:2], None if top else node[2], *node[3:], shared if top else None, members[0][2] if top else None))
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def prefix_trie(turns: DataFrame, keys: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", batch: int = BATCH) -> DataFrame:
    """One row per node: each distinct beginning of conversations, from none of their turns on.

    ``conv_id`` is the smallest member, that is, conversation that begins so; ``depth`` the
    number of turns; ``parent_conv_id`` the parent's ``conv_id`` (null at the root);
    ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` the childless nodes of
    the subtree, itself included; ``saved_tokens`` sums up, over the subtree, the words of
    each node's last turn times its members but one; ``ends_sha256`` is the SHA-256 of the
    decimal keys, ascending and joined by commas, of members that end here.

    Turns are equal when role and text are; nulls count as empty. They are in order of
    ``turn``, null first, and ties in that of a hash of role and text. Keys are integers;
    rows without one belong to no conversation and are left out. ``keys`` may name further
    conversations, without turns. Without conversations there are no nodes. Other columns
    are ignored. A conversation's prefix keys have to fit into a task (32 bytes a turn), its
    texts don't. Intermediate tables lie in the session's shared folder.
    """
    spark, folder = turns.sparkSession, job_dir(turns.sparkSession, "prefix-trie")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    one = F.struct(F.col(turn).alias("turn"), F.xxhash64(*said).alias("one"), F.xxhash64(F.lit(1), *said).alias("two"), words.alias("words"))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), one.alias("turn"))
    if keys is not None:
        rows = rows.unionByName(keys.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    sequences = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    hashed = F.transform("turns", lambda t: F.struct(t.one.alias("one"), t.two.alias("two"), t.words.alias("words")))
    known = stored(sequences.select("conv_id", _prefixes(hashed).alias("p")).select("conv_id", "p.*"), "conversations")
    members = known.select("whole", "check", "conv_id").repartition("whole", "check").sortWithinPartitions("whole", "check", "conv_id")
    classes = stored(members.mapInArrow(_classes, "conv_id long, n long, ends string").join(known.select("conv_id", "keys", "words"), "conv_id"), "classes")

    limit = max(batch, classes.count() // 2000)
    skeleton: list[tuple[list[int], list[int]]] = []
    for step in range(1, 1 << 30):
        located = stored(classes.withColumn("at", _locate(skeleton)("keys")).select("*", "at.*").drop("at"), f"located-{step}")
        large = located.where("batch IS NOT NULL").groupBy("shared", "batch").agg(F.count("*").alias("size")).where(F.col("size") > limit)
        # About eight seeds for each batch's worth of conversations: at most some 16,000.
        chosen = F.pmod(F.xxhash64("conv_id", F.lit(step)), F.lit(limit)) < 8
        cut = [F.slice(c, 1, F.col("shared") + SEED_TURNS).alias(c) for c in ("keys", "words")]
        if large.isEmpty():
            break
        seeds = located.where(chosen).join(F.broadcast(large), ["shared", "batch"], "left_semi").select(*cut).collect()
        skeleton += [(list(s["keys"]), list(s["words"])) for s in seeds]

    inner = located.where("batch IS NOT NULL").select("shared", "batch", "place", "conv_id", "n", "ends", "keys", "words")
    grown = inner.repartition("shared", "batch").sortWithinPartitions("shared", "batch").mapInArrow(_subtrees, f"{NODE}, shared long, place long")
    nodes = stored(grown, "nodes")

    hanging = nodes.where("place IS NOT NULL").select("shared", "place", "n_convs", "conv_id", F.lit(1).alias("children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    ending = located.where("batch IS NULL").select("shared", "place", F.col("n").alias("n_convs"), "conv_id", F.lit(0).alias("children"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends")
    # At most one row for each turn of the skeleton.
    sums = hanging.unionByName(ending).groupBy("shared", "place").agg(
        F.sum("n_convs"), F.min("conv_id"), F.sum("children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("ends")
    )
    attached = {(r[0], r[1]): tuple(r)[2:] for r in sums.collect()}
    if not attached:
        return spark.createDataFrame([], NODE)
    upper = [(*node, place) for node, place in _grown(skeleton).expanded(attached)]
    trunk = spark.createDataFrame(upper, f"{NODE}, place long")
    above = F.broadcast(trunk.select(F.col("depth").alias("shared"), "place", F.col("conv_id").alias("above")))
    lower = nodes.join(above, ["shared", "place"], "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return lower.select(_NAMES).unionByName(trunk.select(_NAMES))
