"""Counts that describe the quality of a text, computed over whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from binscore.llm import textblocks as B

#: All are counts; characters are code points.
FIELDS = (
    "n_chars",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_stops",
)
SCHEMA = StructType([StructField(f, LongType()) for f in FIELDS])

WINDOW = 5


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode("ascii"))] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?;:()[]{}=+/\\\"'_~^@")
_STOPS = _bytes(".,")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(keys), dtype=bool)
    again = again[np.concatenate(([True], again[1:] != again[:-1]))]
    place = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    return again[place] == keys


def _distinct(keys: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys per text; the keys of different texts differ."""
    _, first = np.unique(keys, return_index=True)
    return np.bincount(texts[first], minlength=n)


def block_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of :data:`FIELDS` for each text of a block."""
    n = len(offsets) - 1
    salts = B.mix(np.arange(1, n + 1, dtype=np.uint64))
    starts = B.word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    owner = B.text_of(starts, offsets) if len(starts) else np.zeros(0, np.int64)
    words = B.span_hashes(data, starts, B.EXACT_WORDS)
    chars = B.CHAR_START[data]
    out = {
        "n_chars": B.count_in(np.flatnonzero(chars), offsets),
        "n_words": np.diff(bounds),
        "word_chars": B.count_in(np.flatnonzero(chars & ~B.SPACE[data]), offsets),
        "n_distinct_words": _distinct(words ^ salts[owner], owner, n),
    }
    for name, table in (("n_symbols", _SYMBOLS), ("n_upper", _UPPER), ("n_digits", _DIGITS), ("n_marks", _MARKS), ("n_stops", _STOPS)):
        out[name] = B.count_in(np.flatnonzero(table[data]), offsets)

    # Lines that hold a word; each after the first with the same bytes is a duplicate.
    heads = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(data == 10) + 1)))
    heads = heads[heads < len(data)]
    full = np.diff(np.searchsorted(starts, np.append(heads, len(data)))) > 0
    lines = B.span_hashes(data, heads, B.LINES)[full]
    of = B.text_of(heads[full], offsets)
    out["n_lines"] = np.bincount(of, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - _distinct(lines ^ salts[of], of, n)

    # Words that lie in a window found at least twice in their text.
    keys, at = B.windows(words, bounds, WINDOW)
    again = at[_repeated(keys ^ salts[owner[at]])]
    depth = np.zeros(len(words) + WINDOW + 1, dtype=np.int64)
    depth[again] += 1
    depth[again + WINDOW] -= 1
    out["n_repeat_words"] = B.count_in(np.flatnonzero(np.cumsum(depth)[: len(words)]), bounds)
    return out


@arrow_udf(SCHEMA)
def _statistics(texts: pa.Array) -> pa.Array:
    parts = [block_statistics(data, offsets) for _, data, offsets in B.text_blocks(texts)]
    columns = [np.concatenate([p[f] for p in parts]) if parts else np.zeros(0) for f in FIELDS]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=list(FIELDS))


def text_statistics(text: Column) -> Column:
    """A struct of the counts in :data:`FIELDS` for each text.

    A null or empty text has zeros throughout. ``n_dup_lines`` counts lines with a
    word that equal an earlier line of the text; ``n_repeat_words`` counts words in
    five-word windows that occur at least twice in it, the first included. Equality
    is by 64-bit hash. Texts are processed whole, in blocks of bounded size.
    """
    return _statistics(text)
