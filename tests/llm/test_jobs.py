"""Corpus jobs over a folder of small tables, against plain computation.

All texts, addresses and pages are made up for the tests.
"""

import base64
import hashlib
import os
import zlib
from collections import Counter

import pytest
import tiktoken

from binscore.llm import queries
from binscore.llm.bpe import read_ranks

PROSE = "the ferry left the harbour late and " + " ".join(f"passenger{k} found seat{k} near" for k in range(20))
TEXTS = {
    1: PROSE,
    2: PROSE.upper(),
    3: PROSE + " the end",
    4: None,
    5: "",
    6: "write to anna@example.org or 10.0.0.1",
    7: "wrîte tö anna@example.org (at) 漢字 's",
    8: "one\ntwo\none\n",
}
PAGES = {1: "<p>a</p>", 2: "<p>ä</p>", 3: "<p>a</p>", 4: None, 5: ""}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # The extra column is named like one of several results.
    spark.createDataFrame([(k, t, -1) for k, t in TEXTS.items()], "doc_id long, text string, size int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, f"http://example.org/{k}", t) for k, t in PAGES.items()], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(k, int(k < 4)) for k in TEXTS], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def _by_key(rows, key="doc_id"):
    found = {r[key]: r for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def _sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_personal_data_digests(spark, folder):
    got = _by_key(queries.personal_data_spans(spark, folder))
    assert got.keys() == TEXTS.keys()
    assert (got[6].n_email, got[6].n_ip, got[6].n_card, got[6].n_phone, got[6].spans) == (1, 1, 0, 0, "email:9:25,ip:29:37")
    assert got[6].base_sha256 == _sha256(got[6].spans) and got[4].base_sha256 == _sha256("") and got[4].spans == ""


def test_token_digests(spark, folder):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = _by_key(queries.token_round_trip(spark, folder))
    for key, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        assert tuple(got[key]) == (key, len(ids), _sha256(",".join(map(str, ids))), _sha256(text or ""))


def test_duplicate_groups(spark, folder):
    exact = _by_key(queries.exact_duplicate_documents(spark, folder))
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in exact.items() if r.group_size > 1} == {
        1: (2, 2, False), 2: (2, 2, True), 4: (5, 2, False), 5: (5, 2, True)
    }
    assert exact[2].text_sha256 == _sha256(PROSE)
    near = _by_key(queries.near_duplicate_documents(spark, folder))
    assert {k: r.component_id for k, r in near.items()} == {k: 1 if k < 4 else k for k in TEXTS}
    assert near[1].n_shingles == len(set(zip(*[PROSE.split()[k:] for k in range(5)]))) and near[4].n_shingles == 0 and near[8].n_shingles == 1


def test_archived_pages(spark, folder):
    def digest(text):
        return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()

    got = _by_key(queries.archived_pages(spark, folder), "page_id")
    revisits = {3: 1, 5: 4}
    for key, html in PAGES.items():
        kind = "revisit" if key in revisits else "response"
        assert tuple(got[key]) == (key, len((html or "").encode()), digest(html), kind, revisits.get(key))


def test_shards_number_their_rows(spark, folder):
    got = _by_key(queries.document_shards(spark, folder))
    for key, text in TEXTS.items():
        data = (text or "").encode()
        assert (got[key]["size"], got[key].text_crc32, got[key].law) == (len(data) + 1, zlib.crc32(data), "key")
        assert got[key].grown_shard in (got[key].shard, 16)
    for shard, n in Counter(r.shard for r in got.values()).items():
        assert sorted(r.slot for r in got.values() if r.shard == shard) == list(range(n))


def test_scores_and_votes_cover_every_document(spark, folder):
    scores = _by_key(queries.quality_scores(spark, folder))
    assert {k: r.held_out for k, r in scores.items()} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scores.values())
    votes = _by_key(queries.quality_votes(spark, folder))
    assert (votes[8].n_words, votes[8].word_chars, votes[8].n_dup_lines) == (3, 9, 1)
    assert {k for k, r in votes.items() if not r.base_failed} == {1, 2, 3} and not any(r.kept for r in votes.values() if r.base_failed)
