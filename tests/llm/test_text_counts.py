"""Statistics, votes and scores of small texts that the tests build."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from binscore.llm import quality_model, quality_rules
from binscore.llm.statistics import text_statistics

WORD = re.compile(r"[^ \t-\r]+")


def brute_counts(text):
    words = WORD.findall(text)
    windows = list(zip(*[words[k:] for k in range(5)]))
    often, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(k, k + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), len(set(words)))


TEXTS = [None, "", " \n\t", "one", "a b c d e a b c d e", "x\nx\n\n \nx \n", "é ü ß # é\n" * 3, "Word " * 12, "tail", "long " * 70_000 + "end"]


def test_statistics_match_plain_counting(spark):
    # Extra columns, one of them named like a count, are left alone.
    rows = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "id int, text string, n_words int")
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words")
    got = rows.select("id", text_statistics(F.col("text")).alias("s")).select("id", *[f"s.{f}" for f in fields]).collect()
    assert {r.id: tuple(r)[1:] for r in got} == {i: brute_counts(t or "") for i, t in enumerate(TEXTS)}


def _varied(i):
    return " ".join(f"w{i}x{k}" if k % 3 else "the" for k in range(60))


def test_votes_reject_junk_and_keep_prose(spark):
    junk = [" ".join(f"w{i}x{k}###" for k in range(60)) for i in range(10)]
    rows = [(i, _varied(i)) for i in range(50)] + [(100 + i, t) for i, t in enumerate(junk)] + [(200, None), (201, "too short")]
    counted = spark.createDataFrame(rows, "id int, text string").select("id", text_statistics(F.col("text")).alias("s")).withColumn("votes", quality_rules.votes("s"))
    model = quality_rules.fit_votes(counted)
    kept = {r.id for r in counted.filter((model.posterior(F.col("votes")) >= 0.5) & ~quality_rules.fails_base("s")).collect()}
    assert kept == set(range(50))


def test_word_salad_is_voted_bad_at_any_length(spark):
    pick = random.Random(6)
    rows = [(n, " ".join(f"w{pick.randrange(300)}" for _ in range(n))) for n in (1_999, 2_000, 20_000)]
    rows += [(-n, " ".join(f"w{k % int(12 * n**0.5)}" for k in range(n))) for n in (2_500, 20_000)]
    counted = spark.createDataFrame(rows, "id int, text string").select("id", text_statistics(F.col("text")).alias("s"))
    rule = next(k for k, r in enumerate(quality_rules.RULES) if r.name == "vocabulary")
    got = {r.id: r.vote for r in counted.select("id", quality_rules.votes("s")[rule].alias("vote")).collect()}
    assert got == {1_999: -1, 2_000: -1, 20_000: -1, -2_500: 0, -20_000: 0}


def test_votes_of_an_empty_corpus(spark):
    empty = spark.createDataFrame([], "votes array<int>")
    model = quality_rules.fit_votes(empty)
    assert len(model.weights) == len(quality_rules.RULES)


def test_quality_scores_separate_unseen_texts(spark):
    rows = []
    for i in range(240):
        good = i % 3 > 0
        text = _varied(i) if good else " ".join([f"w{i}###"] * (20 + i % 9))
        rows.append((i, text, int(good) if i < 160 else None, int(good)))
    rows.append((999, None, None, 0))
    table = spark.createDataFrame(rows, "key int, text string, label int, truth int").withColumn("statistics", text_statistics(F.col("text")))
    model = quality_model.fit_quality(table.select("key", "statistics", "label"))
    scored = table.filter("label IS NULL").select("truth", model.score(F.col("statistics")).alias("score"), "key").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == bool(r.truth) for r in scored if r.key != 999)
    unfitted = quality_model.fit_quality(table.filter("key < 0").select("key", "statistics", "label"))
    assert abs(table.select(unfitted.score(F.col("statistics")).alias("p")).first().p - 0.5) < 0.01


def test_isotonic_pools_falling_neighbours():
    import numpy as np

    points, levels = quality_model.isotonic(np.array([0.0, 1, 2, 3]), np.array([0.0, 2, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert levels.tolist() == [0, 0.375, 1] and points.tolist() == [0, 1.5, 3]
