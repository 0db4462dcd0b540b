"""The class-based language model against plain counts, and on unseen text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from binscore.llm.class_model import CLASSES, exchange, fit_class_model, likelihood


def test_exchange_never_makes_the_text_less_likely():
    rng = np.random.default_rng(2)
    n, k = 30, 4
    text = rng.integers(0, n, 400)
    counts = Counter(zip(text[:-1].tolist(), text[1:].tolist()))
    classes = np.concatenate(([k, k + 1], np.arange(n - 2) % k))

    def pairs():
        out = np.zeros((k + 2, k + 2))
        for (a, b), m in counts.items():
            out[classes[a], classes[b]] += m
        return out

    now = pairs()
    for _ in range(3):
        for word in range(2, n):
            near = [(b, m, True) for (a, b), m in counts.items() if a == word] + [(a, m, False) for (a, b), m in counts.items() if b == word]
            before, start = likelihood(now), int(classes[word])
            exchange(word, *[np.array(x) for x in zip(*near)], classes, now)
            assert np.array_equal(now, pairs()) and likelihood(now) >= before - 1e-9
            best = int(classes[word])
            for other in range(k):  # no other class would have been better
                classes[word] = other
                assert likelihood(pairs()) <= likelihood(now) + 1e-6
            classes[word] = best
            assert start < k


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts in two "languages" that share no words, so that classes tell something.
    rng = random.Random(4)
    rows = []
    for i in range(300):
        words = [f"{'XY'[i % 2]}{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(40))]
        rows.append((i, " ".join(words), i % 5 == 0))
    rows += [(300, None, True), (301, "", True), (302, "  unseen\twords\n", True), (302, "x1 " * 5000, True)]
    return spark.createDataFrame(rows, "id long, text string, n_tokens boolean").repartition(3).persist()


@pytest.mark.parametrize("frequent", [{}, {"clustered": 0.01, "at_hand": 0.005}])
def test_scores(documents, frequent):
    model = fit_class_model(documents.where("NOT n_tokens"), **frequent)
    got = model.score(documents, ["id"]).join(documents.select("id", "text", F.col("n_tokens").alias("held_out")).dropDuplicates(["id"]), "id").collect()
    texts = {(r.id, r.text): r.n_tokens for r in documents.collect()}
    train = Counter(w for (_, t), held in texts.items() if not held for w in [*t.lower().split(), None])
    n, v = sum(train.values()), len(train)
    assert (model.n_tokens, model.n_words) == (n, v) and len(got) == 304
    for r in got:
        if r.id == 302:
            continue
        words = [*(r.text or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in train for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    unseen = [r for r in got if r.held_out and r.id < 300]
    assert sum(r.score for r in unseen) > 0.98 * sum(r.base_score for r in unseen)  # both are negative
    assert np.allclose((10**model.log_next).sum(1), 1)


def test_word_probabilities_of_a_class_add_up_to_one(documents):
    model = fit_class_model(documents.where("NOT n_tokens"), clustered=0.01)
    for kind in range(CLASSES):
        inside = model.classes == kind
        assert not inside.any() or np.isclose((10 ** model.log_in_class[inside]).sum(), 1)
    rare = model.classes == CLASSES
    assert np.isclose((10 ** model.log_in_class[rare]).sum() + 0.1 / model.rare_total, 1)


def test_no_training_text(documents):
    got = fit_class_model(documents.limit(0)).score(documents, ["id"]).collect()
    assert len(got) == 304 and all(r.base_score == pytest.approx(0) and r.n_known == 0 for r in got)
