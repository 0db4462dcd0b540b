"""Round trips of archives and conversations, and the laws of sharding."""

import base64
import hashlib
import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from binscore.llm import chat, sharding, warc
from binscore.session import job_dir


def test_archives_read_back_whole_payloads(spark, monkeypatch):
    # Made up: a payload that imitates a record's end, equal ones, and a long one.
    pages = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "\r\n\r\nWARC/1.1\r\n", 5: "", 6: "ab" * 1_500_000, 7: "<p>é</p>"}
    rows = spark.createDataFrame([(k, "http://a/\n b" if k % 2 else None, v, 0) for k, v in pages.items()], "page_id long, url string, html string, size int")
    folder = job_dir(spark, "test-warc")
    warc.write_warc(rows, folder, date="2024-01-01T00:00:00Z")
    found = {}
    for r in sorted(warc.read_warc(spark, folder).collect(), key=lambda r: (r.page_id, r.chunk)):
        data, *_ = found.get(r.page_id, (b"",))
        found[r.page_id] = (data + bytes(r.data), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
    for page, html in pages.items():
        body = (html or "").encode()
        first = min(k for k, v in pages.items() if (v or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert found[page] == ((body, "response", None) if first == page else (b"", "revisit", first)) + (len(body), digest)


def test_the_smallest_draw_wins_every_key(spark):
    weights = [1.0, 3.0, 0.0, 0.5]

    def draw(key, shard):
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        top = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 11
        return -math.log((top + 0.5) / 2**53) / weights[shard]

    got = spark.range(-500, 500).select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    assert all(r.shard == min((0, 1, 3), key=lambda s: draw(r.id, s)) for r in got)


def test_shards_follow_weights_and_only_the_new_one_gains(spark):
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "é").alias("text"), F.lit(0).alias("shard"))
    got = sharding.shard_documents(rows, [1, 1, 2, 0], [1, 1, 2, 0, 1]).collect()
    share = Counter(r.shard for r in got)
    assert abs(share[2] - 4000) < 250 and abs(share[0] - 2000) < 200 and share[3] == 0
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    assert {r.size for r in got} == {1, 3}
    for shard, n in share.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_slots_over_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 100)
    rows = spark.range(1000).selectExpr("id % 700 AS key", "CAST(id % 3 AS INT) AS shard")
    got = sharding.with_slots(rows, "shard", "key").collect()
    for shard in range(3):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))


def test_conversations_without_an_id_are_one_conversation(spark):
    # Turns made up for the test.
    rows = spark.createDataFrame([(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "yes")], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(rows).collect()}
    assert got == {None: (2, 5), 1: (1, 0)}


def test_conversations_survive_control_strings(spark):
    # Made up: texts and a role that imitate the template's own marks.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<\\|x<||"), (1, 2, "assistant", None),
        (2, 5, "a\n%0A<|b", ""), (3, None, None, None), (4, 0, "assistant", "same"), (4, 0, "assistant", "same"),
    ]
    turns += [(5, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(37)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    for conv in range(1, 6):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said, loss = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_the_best_branch_of_a_tree_is_formatted(spark):
    replies = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "thanks", 0.8)]
    table = spark.createDataFrame(replies, "tree int, node int, parent int, role string, text string, score double")
    best = chat.format_conversations(table).collect()
    assert [r.leaf for r in best] == [4] and "good" in best[0].formatted and "poor" not in best[0].formatted
    (start, end), = best[0].loss_spans
    assert best[0].formatted[start:end] == "good"
    assert {r.leaf for r in chat.format_conversations(table, branches=5).collect()} == {2, 4}


def test_replies_in_a_circle_are_an_error(spark):
    replies = spark.createDataFrame([(1, 1, 3), (1, 2, 1), (1, 3, 2), (2, 1, None), (2, 2, 1)], "tree int, node int, parent int")
    with pytest.raises(ValueError, match="circle"):
        chat.reply_paths(replies)
    assert chat.reply_paths(replies.where("tree = 2")).count() == 2
