"""Whole texts as byte arrays: words, lines and their hashes, without per-word Python.

Functions work on blocks: many texts laid end to end in one ``uint8`` array of
their UTF-8, with ``offsets`` marking where each begins. Words are maximal runs of
bytes other than space, tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are laid out until a block holds this many bytes; a longer text is its own block.
BLOCK_BYTES = 2 << 20

_CHUNK = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: First byte of each character (UTF-8 continuation bytes are 10xxxxxx).
CHAR_START = (np.arange(256) & 0xC0) != 0x80


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, _CHUNK)
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_INVERSES = _powers(_INVERSE, _CHUNK)

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Byte values for words as written, for words with A-Z lower-cased, and for lines.
EXACT_WORDS = np.where(SPACE, np.uint64(0), _BYTE_VALUES)
LOWER_WORDS = EXACT_WORDS.copy()
LOWER_WORDS[65:91] = EXACT_WORDS[97:123]
LINES = _BYTE_VALUES.copy()
LINES[10] = 0


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into ``(first row, bytes, offsets)`` blocks.

    Null texts become empty ones. Nothing is copied but texts that stand among nulls.
    """
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        own = offsets[row : stop + 1]
        yield row, raw[own[0] : own[-1]], own - own[0]
        row = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span from one start to the next.

    ``values`` gives each byte its value; bytes of value 0 don't count. Long inputs
    are summed in chunks, so memory stays near one byte per byte of text.
    """
    sums = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return sums
    for n, low in enumerate(range(0, len(data), _CHUNK)):
        part = values[data[low : low + _CHUNK]]
        part *= _POWERS[: len(part)]
        first = max(int(np.searchsorted(starts, low, side="right")) - 1, 0)
        last = int(np.searchsorted(starts, low + len(part), side="left"))
        if last > first:
            cuts = np.maximum(starts[first:last] - low, 0)
            shift = np.uint64(pow(_MULTIPLIER, n * _CHUNK, 1 << 64))
            sums[first:last] += np.add.reduceat(part, cuts) * shift
    far = np.array([pow(_INVERSE, n * _CHUNK, 1 << 64) for n in range(len(data) // _CHUNK + 1)], dtype=np.uint64)
    return mix(sums * _INVERSES[starts % _CHUNK] * far[starts // _CHUNK])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which words begin; no word runs over the end of its text."""
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = word[heads]
    return np.flatnonzero(begins)


def count_in(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted ``positions`` lie in each text."""
    return np.diff(np.searchsorted(positions, offsets))


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where each begins.

    ``words`` holds word hashes, ``bounds`` the first word of each text and the end.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += words[k : k + n]
    whole = np.ones(len(words) + 1, dtype=bool)
    full = np.diff(bounds) > 0
    for k in range(1, size):
        whole[np.maximum(bounds[1:] - k, bounds[:-1])[full]] = False
    at = np.flatnonzero(whole[:n])
    return mix(total[at]), at


def text_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the text in which each position lies."""
    return np.searchsorted(bounds, positions, side="right") - 1
