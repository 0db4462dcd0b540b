"""Byte-level BPE: texts to token ids and back.

Texts are split into pieces (contractions; runs of letters, numbers or other marks,
each with one leading space; white space) without a regular expression. Every
character gets a class, looked up by code point, and a class is a function from the
scanner's state before the character to the state after it. Composing functions is
associative, so a whole block of texts is scanned in parallel: compose the functions
of each stretch, run once over the stretches, then fill in every state. The states
say where pieces begin. Pieces are merged by rank, through a cache.
"""

from __future__ import annotations

import base64
import uuid
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from binscore.llm.textblocks import CHAR_START, text_blocks

#: Pieces kept with their ids by each Python worker; the cache starts anew beyond it.
CACHE_PIECES = 200_000

# Character classes. White space is told apart by what follows: a space or another
# white-space character right before a visible one, or one within or at the end of
# white space. CONTRACT1 and CONTRACT2 are apostrophes before s, t, m, d and re, ve, ll.
LETTER, NUMBER, OTHER, SPACE_LAST, BLANK_LAST, BLANK, CONTRACT1, CONTRACT2 = range(8)
# States: a new piece must begin; in letters, numbers, others; after a space that joins
# the next piece; in white space; one or two letters of a contraction left.
NEW, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, LEFT1, LEFT2 = range(8)
_STATES = 8
_FIRST = 8  # added to the class of a text's first character: it forgets the state


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(state after, whether a piece begins) for each class and state before."""
    after = np.zeros((2 * _FIRST, _STATES), dtype=np.uint8)
    begins = np.ones((2 * _FIRST, _STATES), dtype=bool)
    after[LETTER], begins[LETTER, [IN_LETTERS, AFTER_SPACE, LEFT1, LEFT2]] = IN_LETTERS, False
    after[LETTER, LEFT1], after[LETTER, LEFT2] = NEW, LEFT1
    after[NUMBER], begins[NUMBER, [IN_NUMBERS, AFTER_SPACE]] = IN_NUMBERS, False
    after[SPACE_LAST] = AFTER_SPACE
    after[BLANK_LAST] = NEW
    after[BLANK], begins[BLANK, IN_BLANKS] = IN_BLANKS, False
    for kind, then in ((OTHER, IN_OTHERS), (CONTRACT1, LEFT1), (CONTRACT2, LEFT2)):
        after[kind] = then
        after[kind, [IN_OTHERS, AFTER_SPACE]], begins[kind, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS, False
    after[_FIRST:] = after[:_FIRST, [NEW]]
    return after, begins


_AFTER, _BEGINS = _automaton()
_STRETCH = 256


def _matching(pattern: str) -> np.ndarray:
    """The code points that tiktoken's regular expressions match by ``pattern``."""
    every = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    single_bytes = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    found = single_bytes.decode_bytes(single_bytes.encode_ordinary(every))
    return np.frombuffer(found.decode().encode("utf-32-le"), dtype=np.uint32)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, BLANK or OTHER for every code point, as the installed tiktoken has them."""
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        table[_matching(pattern)] = kind
    return table


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The class of each character, given what follows it in its text."""
    kind = _classes()[points]
    last = np.zeros(len(points), dtype=bool)
    last[firsts[1:] - 1] = True
    last[-1] = True
    blank = kind == BLANK
    before_visible = ~last
    before_visible[:-1] &= ~blank[1:]
    out = kind.copy()
    turn = blank & before_visible
    out[turn] = np.where(points[turn] == 32, SPACE_LAST, BLANK_LAST)
    for i in np.flatnonzero(points == 39):
        if last[i]:
            continue
        one = points[i + 1]
        two = chr(one) + ("" if last[i + 1] else chr(points[i + 2])) if one < 128 else ""
        if two[:1] in ("s", "t", "m", "d"):
            out[i] = CONTRACT1
        elif two in ("re", "ve", "ll"):
            out[i] = CONTRACT2
    out[firsts] += _FIRST
    return out


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of many texts; ``firsts`` begins each text."""
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    rows = -(-n // _STRETCH)
    symbols = np.zeros(rows * _STRETCH, dtype=np.uint8)
    symbols[:n] = _symbols(points, firsts)
    columns = np.ascontiguousarray(symbols.reshape(rows, _STRETCH).T)
    table = _AFTER.ravel()
    whole = np.tile(np.arange(_STATES, dtype=np.uint8), (rows, 1))
    for column in columns:  # the composed function of each stretch
        whole = table[(column.astype(np.int16) * _STATES)[:, None] + whole]
    state = np.zeros(rows, dtype=np.uint8)
    for k, function in enumerate(whole[:-1].tolist()):
        state[k + 1] = function[state[k]]
    begins = np.empty((_STRETCH, rows), dtype=bool)
    for k, column in enumerate(columns):
        place = column.astype(np.int16) * _STATES + state
        begins[k] = _BEGINS.ravel()[place]
        state = table[place]
    return np.flatnonzero(begins.T.ravel()[:n])


def packed_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces' numbers of characters as bytes, and where each piece's bytes begin.

    A byte of 255 goes on in the next one, so that nearly every piece takes one byte.
    """
    ends = np.concatenate(([0], np.cumsum(sizes // 255 + 1)))
    out = np.full(ends[-1], 255, dtype=np.uint8)
    out[ends[1:] - 1] = sizes % 255
    return out, ends


def unpacked_starts(sizes: bytes) -> np.ndarray:
    """The characters at which pieces begin, and the end of the last, from :func:`packed_sizes`."""
    packed = np.frombuffer(sizes or b"", dtype=np.uint8)
    return np.concatenate(([0], np.cumsum(packed, dtype=np.int64)[packed < 255]))


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCoder:
    """Encodes blocks of texts and decodes ids, by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.cache: dict[str, list[int]] = {}

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """Merges a piece that is already cut out: its pattern takes the whole of it."""
        return tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def merge(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; those of earlier blocks are remembered."""
        cache, merge = self.cache, self.merger.encode_ordinary
        if len(cache) > CACHE_PIECES:
            cache.clear()
        out = []
        for piece in pieces:
            ids = cache.get(piece)
            if ids is None:
                ids = cache[piece] = merge(piece)
            out.append(ids)
        return out

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, bounds of each text's ids, sizes, bounds of each text's sizes)``.

        The sizes are those of the text's pieces, as in :func:`packed_sizes`.
        """
        if not len(data):
            none = np.zeros(len(offsets), np.int64)
            return np.zeros(0, np.int32), none, np.zeros(0, np.uint8), none
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        at = np.append(np.flatnonzero(CHAR_START[data]), len(data))
        heads = np.searchsorted(at, offsets)
        starts = piece_starts(points, np.unique(heads[:-1][np.diff(heads) > 0]))
        bounds = np.searchsorted(starts, heads)
        edges = at[np.append(starts, len(points))].astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data)))
        # Equal pieces are merged once a block; taking their lists lays the ids end to end.
        coded = pieces.dictionary_encode()
        merged = pa.array(self.merge(coded.dictionary.to_pylist()), pa.list_(pa.int32())).take(coded.indices)
        ends = merged.offsets.to_numpy()
        sizes, places = packed_sizes(np.diff(starts, append=len(points)))
        return merged.values.to_numpy()[ends[0] : ends[-1]], ends[bounds] - ends[0], sizes, places[bounds]

    def decode(self, ids: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
        """Where the bytes of each id begin, and all bytes end to end."""
        taken = self.tokens.take(ids)
        _, ends, data = taken.buffers()
        return np.frombuffer(ends, dtype=np.int64)[: len(ids) + 1], data


class Vocabulary:
    """The ranks in a ``.tiktoken`` file, read on the driver and broadcast once.

    Their size doesn't depend on the data.
    """

    _coders: dict[str, BytePairCoder] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.name = f"{path} {uuid.uuid4()}"
        self.ranks = spark.sparkContext.broadcast(read_ranks(path))

    def coder(self) -> BytePairCoder:
        """In a task: the coder, with its cache, that this Python worker keeps."""
        if self.name not in self._coders:
            self._coders.clear()
            self._coders[self.name] = BytePairCoder(self.ranks.value)
        return self._coders[self.name]


_IDS = pa.list_(pa.int32())


def _joined(parts: list[tuple[np.ndarray, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """One array of lists or binaries from the (values, bounds) of consecutive blocks."""
    if not parts:
        return pa.array([], kind)
    ends, total = [np.zeros(1, np.int64)], 0
    for values, bounds in parts:
        ends.append(bounds[1:] + total)
        total += len(values)
    bounds, values = np.concatenate(ends).astype(np.int32), np.concatenate([v for v, _ in parts])
    if pa.types.is_binary(kind):
        return pa.BinaryArray.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _decoded(coder: BytePairCoder, ids: pa.ListArray, sizes: pa.BinaryArray | None = None) -> pa.Array:
    """The bytes of each list of ids, checked against the ``sizes`` of its pieces if given."""
    tokens, data = coder.decode(ids.flatten())
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    rows = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    ends = tokens[rows]
    if sizes is not None:
        text = np.frombuffer(data, dtype=np.uint8) if ends[-1] else np.zeros(0, np.uint8)
        for k, (a, b, own) in enumerate(zip(ends[:-1], ends[1:], sizes)):
            chars = np.flatnonzero(CHAR_START[text[a:b]])
            places = unpacked_starts(own.as_py())
            begins = np.zeros(b - a, dtype=bool)
            begins[tokens[rows[k] : rows[k + 1]] - a] = True
            if places[-1] != len(chars) or not begins[chars[places[:-1]]].all():
                raise ValueError("the ids of a text don't fit its pieces")
    out = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), data])
    return pc.if_else(pc.is_valid(ids), out, None) if ids.null_count else out


class ByteLevelBpe:
    """Columns that encode and decode texts by the ranks in a ``.tiktoken`` file."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        vocabulary = Vocabulary(spark, ranks_path)
        encoded = StructType([StructField("ids", ArrayType(IntegerType())), StructField("sizes", BinaryType())])

        @arrow_udf(encoded)
        def encode(texts: pa.Array) -> pa.Array:
            coder = vocabulary.coder()
            parts = [coder.encode_block(data, offsets) for _, data, offsets in text_blocks(texts)]
            return pa.StructArray.from_arrays([_joined([p[:2] for p in parts], _IDS), _joined([p[2:] for p in parts], pa.binary())], names=["ids", "sizes"])

        @arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]))
        def round_trip(texts: pa.Array) -> pa.Array:
            coder = vocabulary.coder()
            parts = [coder.encode_block(data, offsets) for _, data, offsets in text_blocks(texts)]
            ids, sizes = _joined([p[:2] for p in parts], _IDS), _joined([p[2:] for p in parts], pa.binary())
            return pa.StructArray.from_arrays([ids, _decoded(coder, ids, sizes)], names=["ids", "decoded"])

        @arrow_udf(ArrayType(IntegerType()))
        def encode_ids(texts: pa.Array) -> pa.Array:
            coder = vocabulary.coder()
            return _joined([coder.encode_block(data, offsets)[:2] for _, data, offsets in text_blocks(texts)], _IDS)

        @arrow_udf(BinaryType())
        def decode(ids: pa.Array) -> pa.Array:
            return _decoded(vocabulary.coder(), ids)

        @arrow_udf(BinaryType())
        def decode_pieces(ids: pa.Array, sizes: pa.Array) -> pa.Array:
            return _decoded(vocabulary.coder(), ids, sizes)

        # Else Spark puts encoding into decoding and runs it twice.
        self._encode, self._encode_ids = encode.asNondeterministic(), encode_ids.asNondeterministic()
        self._decode, self._decode_pieces, self._round_trip = decode, decode_pieces, round_trip.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """A struct of ``ids`` and ``sizes``, from which :func:`unpacked_starts` tells where pieces begin.

        A null or empty text has none. Special-token strings are ordinary text.
        """
        return self._encode(text)

    def encode_ids(self, text: Column) -> Column:
        """The ids alone, for which a task needs less memory."""
        return self._encode_ids(text)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``ids`` and the bytes ``decoded`` from them, piece by piece at its place.

        Decoding where the ids are made takes half the Python workers of two columns.
        """
        return self._round_trip(text)

    def decode(self, ids: Column, sizes: Column | None = None) -> Column:
        """The bytes that the ids stand for; null for null. An unknown id is an error.

        With the ``sizes`` that :meth:`encode` gave, each piece must begin at its place
        again: ids that don't fit, as where some were lost, are an error too.
        """
        return self._decode(ids) if sizes is None else self._decode_pieces(ids, sizes)
