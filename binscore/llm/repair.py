"""Repair of damaged conversations by the cheapest edits, with an audit of each edit.

A conversation should read as an optional system turn and then pairs of a user and an
assistant turn. Each turn is reduced to a symbol for its role and fault. What a turn does
to the cheapest repair is a min-plus transition between four states: nothing yet, after a
system, a user or an assistant turn. Equal symbols in a row make a run; its transition is
a product of cached powers of two of the symbol's own, so that a run costs the logarithm
of its length. The cheapest edits are then unrolled from the front, block by block.

A conversation's symbols take one byte a turn. Its texts are never gathered: they stream
past the audit in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from binscore.session import job_dir

#: Costs of the edits, and of a turn that stays although its text breaks off.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)
#: A symbol's number is 4 * fault + role: faults are 1 truncated, 2 blank, 3 duplicate;
#: a role is the place of its first letter here, or 3.
ROLES = "sua"
#: The state that a new user or assistant turn leads to.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: States in which a system, user or assistant turn may follow, and where it leads.
_KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
#: Cost of ending in each state: a pair may be open, or missing after a system turn.
_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


def _edits(symbol: int) -> Iterator[tuple[str, int, dict[int, int]]]:
    """The edits that use up a turn: letter, cost and moves between states."""
    fault, role = divmod(symbol, 4)
    yield "D", DELETE, {s: s for s in range(4)}
    if fault < 2:
        yield "K", KEEP + fault * TRUNCATED, _KEPT[role]
        yield "R", REROLE + fault * TRUNCATED, _NEXT


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> tuple[Costs, ...]:
    """The min-plus transition of 2^k turns with this symbol, insertions before each included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in range(4)) for j in range(4)) for i in range(4))
    cost = [[min((c for _, c, moves in _edits(symbol) if moves.get(i) == j), default=1 << 40) for j in range(4)] for i in range(4)]
    for _ in range(2):
        cost = [[min(cost[i][j], INSERT + cost[_NEXT[i]][j]) for j in range(4)] for i in range(4)]
    return tuple(map(tuple, cost))


@lru_cache(maxsize=1 << 16)
def _before(symbol: int, k: int, after: Costs) -> tuple[int, Costs]:
    """What the rest costs from each state before a block of 2^k turns: least, and beyond it."""
    power = _power(symbol, k)
    costs = [min(power[i][j] + after[j] for j in range(4)) for i in range(4)]
    return min(costs), tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def _unrolled(symbol: int, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of a block, and the state they lead to."""
    if k:
        left, state = _unrolled(symbol, k - 1, state, _before(symbol, k - 1, after)[1])
        right, state = _unrolled(symbol, k - 1, state, after)
        return left + right, state
    power, audit = _power(symbol, 0), ""
    while True:
        rest = min(power[state][j] + after[j] for j in range(4))
        steps = {letter: moves[state] for letter, cost, moves in _edits(symbol) if state in moves and cost + after[moves[state]] == rest}
        if "D" not in steps and INSERT + min(power[_NEXT[state]][j] + after[j] for j in range(4)) == rest:
            audit, state = audit + "I", _NEXT[state]
            continue
        letter = min(steps)
        return audit + letter, steps[letter]


@lru_cache(maxsize=1 << 14)
def cheapest_repair(symbols: bytes) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) of the cheapest repair, ties ASCII-least."""
    blocks = []
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        blocks += [(symbol, k) for k in reversed(range(length.bit_length())) if length >> k & 1]
    total, after, ahead = 0, _END, []
    for symbol, k in reversed(blocks):
        ahead.append(after)
        least, after = _before(symbol, k, after)
        total += least
    total += after[START]
    state, audit = START, []
    for (symbol, k), after in zip(blocks, reversed(ahead)):
        edits, state = _unrolled(symbol, k, state, after)
        audit.append(edits)
    return total, "".join(audit) + "I" * (_END[state] // INSERT)


_LEGAL = {(0, 1), (1, 2), (2, 1)}


@lru_cache(maxsize=1 << 14)
def _report(text: str) -> tuple[int, int, int, int, int, str]:
    symbols = bytes(b - 65 for b in text.encode())
    faults = [sum(text.count(chr(65 + 4 * fault + role)) for role in range(4)) for fault in (2, 3, 1)]
    illegal = sum((a % 4, b % 4) not in _LEGAL for a, b in zip(symbols, symbols[1:]))
    return *faults, illegal, *cheapest_repair(symbols)


_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


@arrow_udf(StructType([*[StructField(c, LongType()) for c in _COUNTS], StructField("audit", StringType())]))
def _reports(symbols: pa.Array) -> pa.Array:
    *counts, audits = list(zip(*map(_report, symbols.to_pylist()))) or [()] * 6
    return pa.StructArray.from_arrays([*[pa.array(c, pa.int64()) for c in counts], pa.array(audits, pa.string())], names=[*_COUNTS, "audit"])


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn that is left."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        else:
            state = _NEXT[state]
            role = "user" if state == USER else "assistant"
        yield edit, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str, str]]]]:
    """Each conversation's key and repaired turns, from rows in order with the audit first."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[0]):
        audit = next(own)[1]
        yield key, _repaired(audit, ((role, text) for _, _, role, text in own))


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    names = ["key", "place", "edit", "role", "text"]
    size = 0
    for key, turns in _conversations(batches):
        for place, turn in enumerate(turns):
            out.append((key, place, *turn))
            size += len(turn[2])
            if len(out) >= 10_000 or size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
                out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for key, turns in _conversations(batches):
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(turns):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        out.append((key, digest.hexdigest()))
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["key", "digest"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["key", "digest"])


class ConversationRepair:
    """Audits and repaired turns of all conversations in a table of turns.

    Turns are ordered by ``turn`` (null first), then by role and text. Null roles and texts
    count as empty. A turn's first fault counts: blank (nothing but white space), duplicate
    (role and text occur earlier in the conversation) or truncated (the last character that
    isn't white space is no ``.``, ``!`` or ``?``). Blank and duplicate turns are always
    deleted. Roles are told apart by their first letter. Conversation keys are integers;
    rows with a null key make up one conversation. Other columns are ignored. Intermediate
    tables lie in the session's shared folder.
    """

    def __init__(self, turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        spark, self._key, folder = turns.sparkSession, key, job_dir(turns.sparkSession, "conversation-repair")
        source = turns.select(F.col(key).cast("long").alias("key"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
        ordered = source.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
        ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
        self._turns = spark.read.parquet(f"{folder}/ordered")

        space = r"[\x20\x09-\x0D]"
        initial = F.expr(f"CASE substr(role, 1, 1) {' '.join(f"WHEN '{r}' THEN {i}" for i, r in enumerate(ROLES))} ELSE 3 END")
        own = self._turns.select(
            "key", "turn", "at", initial.alias("role"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"),
            F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 2).when(~F.col("text").rlike(rf"[.!?]{space}*\z"), 1).otherwise(0).alias("fault"),
        )
        first = F.min("at").over(W.partitionBy("key", "content"))
        fault = F.when((F.col("fault") != 2) & (F.col("at") != first), 3).otherwise(F.col("fault"))
        symbols = own.select("key", "turn", "at", F.char(F.lit(65) + 4 * fault + F.col("role")).alias("symbol"))
        # Pieces of bounded size are joined, so that a conversation costs a byte a turn.
        piece = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))), lambda x: x.symbol), "")
        pieces = symbols.groupBy("key", F.shiftright("at", 16).alias("block")).agg(piece.alias("piece"))
        whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "piece"))), lambda x: x.piece), "")
        gaps = own.groupBy("key", "turn").agg(F.lit(1).alias("one")).groupBy("key").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
        found = pieces.groupBy("key").agg(whole.alias("symbols")).select("key", _reports("symbols").alias("r"))
        found.select("key", "r.*").join(gaps.withColumnRenamed("key", "other"), F.col("key").eqNullSafe(F.col("other"))).drop("other").write.parquet(f"{folder}/audits")
        self._audits = spark.read.parquet(f"{folder}/audits")

    def _in_order(self) -> DataFrame:
        heads = self._audits.select("key", F.lit(-1).cast("long").alias("at"), F.col("audit").alias("role"), F.lit("").alias("text"))
        rows = self._turns.select("key", "at", "role", "text").unionByName(heads)
        return rows.repartition("key").sortWithinPartitions("key", "at").select("key", F.when(F.col("at") < 0, F.col("role")).alias("audit"), "role", "text")

    def audits(self) -> DataFrame:
        """Per conversation: gaps in its turn numbers, faults, illegal neighbours, cost and audit.

        The audit has a letter for each edit, in order: Delete, Insert, Keep or Rerole.
        """
        return self._audits.withColumnRenamed("key", self._key).select(self._key, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def repaired(self) -> DataFrame:
        """The repaired turns: key, place (from 0), edit, role and text."""
        kinds = "key long, place long, edit string, role string, text string"
        return self._in_order().mapInArrow(_turns, kinds).withColumnRenamed("key", self._key)

    def digests(self) -> DataFrame:
        """Per conversation, the SHA-256 of its repaired ``role:text`` lines, joined by newlines."""
        return self._in_order().mapInArrow(_digests, "key long, digest string").withColumnRenamed("key", self._key)
