"""Token ids against the tokenizer library, round trips and packing."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from binscore.llm.bpe import BytePairCoder, ByteLevelBpe, _decoded, packed_sizes, read_ranks, unpacked_starts
from binscore.llm.packing import best_fit, pack_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, ranks_path, library):
    pick = random.Random(5)
    texts = ["", None, "x'll'd ''s 'rx  's\n's", "a" * 3000, "漢字　 12½Ⅷ 'r", " \n\n x", "<|endoftext|>", "same", "same"]
    texts += ["".join(pick.choice(" '\n\tsrevldt1a!é漢") for _ in range(pick.randint(0, 40))) for _ in range(2000)]
    coder = ByteLevelBpe(spark, ranks_path)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    encoded = rows.select("id", coder.encode(F.col("text")).alias("e"))
    for r in encoded.select("id", "e.ids", "e.sizes", coder.decode(F.col("e.ids"), F.col("e.sizes")).alias("back")).collect():
        text = texts[r.id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.back).decode() == text
        starts = unpacked_starts(r.sizes)
        pieces = [text[a:b] for a, b in zip(starts, starts[1:])]
        assert "".join(pieces) == text and [i for p in pieces for i in library.encode_ordinary(p)] == r.ids


def test_ids_that_do_not_fit_their_pieces_are_an_error(ranks_path):
    coder = BytePairCoder(read_ranks(ranks_path))
    text = "é one two"
    ids, sizes = coder.merger.encode_ordinary("é") + coder.merger.encode_ordinary(" one") + coder.merger.encode_ordinary(" two"), bytes([1, 4, 4])
    assert _decoded(coder, pa.array([None, ids, []]), pa.array([None, sizes, b""])).to_pylist() == [None, text.encode(), b""]
    for bad, own in ((ids[1:], sizes), (ids[:1], sizes), ([], sizes), (ids, bytes([2, 3, 4])), (ids, b"")):
        with pytest.raises(ValueError, match="don't fit"):
            _decoded(coder, pa.array([bad], pa.list_(pa.int32())), pa.array([own]))


def test_sizes_of_long_pieces_take_more_bytes():
    sizes = np.array([1, 254, 255, 256, 3000, 510, 2])
    packed, begins = packed_sizes(sizes)
    assert unpacked_starts(packed.tobytes()).tolist() == [0, *np.cumsum(sizes)]
    assert begins.tolist() == [0, *np.cumsum([1, 1, 2, 2, 12, 3, 1])]


def test_every_kind_of_character_splits_as_in_the_library(spark, ranks_path, library):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000][::5]
    texts = ["".join(f"{c}'s" for c in points[i : i + 1000]) for i in range(0, len(points), 1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = rows.select("id", ByteLevelBpe(spark, ranks_path).encode_ids(F.col("text")).alias("ids")).collect()
    assert all(r.ids == library.encode_ordinary(texts[r.id]) for r in got)


def test_best_fit_never_overfills():
    lengths = np.random.default_rng(3).integers(1, 101, 2000)
    bins, offsets = best_fit(lengths, 100)
    for b in np.unique(bins):
        own = sorted(zip(offsets[bins == b], lengths[bins == b]))
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist() and sum(n for _, n in own) <= 100
    assert len(np.unique(bins)) <= 1.02 * lengths.sum() / 100 + 1


def test_packed_pieces_cover_each_document(spark, ranks_path, library):
    texts = [None, "", "one two", "one two", " ".join(str(n) for n in range(300)), "word " * 63]
    # Rows of this table have a column named like one of the result.
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    got = pack_documents(rows, ranks_path, capacity=64).collect()
    for i, text in enumerate(texts):
        ids, at = np.array([*library.encode_ordinary(text or ""), 0], dtype="<u4"), 0
        for n, p in enumerate(sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (n, at, zlib.crc32(ids[at : at + p.length])) and (n == 0 or p.length == 64)
            at += p.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert pack_documents(rows.filter("doc_id < 0"), ranks_path).collect() == []
