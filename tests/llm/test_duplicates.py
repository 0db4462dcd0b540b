"""Exact and near duplicates against brute force, on texts that the tests build."""

import random

import pytest
from pyspark.sql import functions as F

from binscore.llm import near_duplicates
from binscore.llm.components import connected_components
from binscore.llm.exact_duplicates import exact_duplicates
from binscore.session import job_dir


@pytest.mark.parametrize("content_hash", [F.md5, lambda body: F.lpad(F.hex(F.length(body) % 2), 32, "0")])
def test_exact_groups_survive_hash_collisions(spark, content_hash):
    texts = ["Same", "same", None, "", "É", "é", "other", "SAME"]
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id int, text string, kept boolean")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows, keep="largest", content_hash=content_hash).collect()}
    want = {0: (7, 3), 1: (7, 3), 2: (3, 2), 3: (3, 2), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 3)}
    assert got == {i: (*v, v[0] == i) for i, v in want.items()}
    assert exact_duplicates(rows.limit(0)).collect() == []


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("block", [1 << 17, 400])
def test_near_groups_match_brute_force(spark, monkeypatch, block):
    # A small block deals one cell out to many tasks.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    pick = random.Random(4)
    base = [f"w{n}" for n in range(60)]
    texts = {0: None, 1: "", 2: "two words", 3: "TWO words", 4: "two words more"}
    for i in range(5, 90):
        words = list(base) if i % 4 else [f"v{i}x{n}" for n in range(30)]
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = f"new{pick.random()}"
        texts[i] = " ".join(words)
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id int, text string, class_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert got == brute_groups(texts)


def test_near_groups_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (102, 102)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), job_dir(spark, "test")).collect()
    assert {r.node: r.component_id for r in got} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}
