"""A class-based bigram language model: how likely is a text, given the rest of the corpus.

A text's words, A-Z lower-cased, and an end token follow each other with the probability of
the next word's class after the last one's, times that of the word within its class.

1. All words of the training texts are counted. Counts are summed in each task first.
2. Words that make up at least ``CLUSTERED`` of the text get a class by exchange: each is
   moved to the class that makes the training text likeliest, until nothing moves. Tasks
   exchange their own words against the classes of the last round. Other words share a
   class; within it each keeps its own count.
3. Texts are scored in one pass, with the frequent words' counts at hand. The others, none
   of which is frequent, are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from binscore.llm import textblocks as B
from binscore.session import job_dir

#: Shares of all tokens: words above the first are clustered, those above the second are
#: looked up in memory. Their inverses bound how many words these can be.
CLUSTERED, AT_HAND = 2.0**-17, 2.0**-20
CLASSES, ROUNDS = 32, 8
#: Added to each word's count, for one unknown word as well; and the weight, in tokens, of
#: the classes' overall shares in each transition.
ADDED, PRIOR = 0.1, 10.0

END = np.uint64(0)
RARE_WORD, END_WORD = 0, 1
#: Words that a task exchanges, more or less.
WORDS_PER_TASK = 1000
#: Counts that a task holds before it hands them on.
HELD = 1 << 21


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and an end token, and where each text's begin."""
    starts = B.word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    words = B.span_hashes(data, starts, B.LOWER_WORDS)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _counts(codes: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """For mapInArrow over texts: how often each code occurs, summed within the task."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, place = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
        return values, np.bincount(place, np.concatenate([n for _, n in parts]), len(values)).astype(np.int64)

    def batch(values: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for texts in batches:
            for _, data, offsets in B.text_blocks(texts.column(0)):
                parts.append(np.unique(codes(data, offsets), return_counts=True))
                if sum(len(v) for v, _ in parts) > HELD:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > HELD // 2:
                        yield batch(*parts.pop())
        if parts:
            yield batch(*merged(parts))

    return run


def _find(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(words), -1)
    place = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[place] == words, place, -1)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(pairs: np.ndarray) -> float:
    """The part of the training text's log probability that depends on the classes."""
    return float(_xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum() - _xlogx(pairs.sum(1)).sum())


def exchange(word: int, others: np.ndarray, n: np.ndarray, ahead: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> None:
    """Move a word to its best class; updates ``classes`` and the class ``pairs`` counts.

    ``others`` are the words next to it, ``n`` times each, after it where ``ahead``.
    """
    k, old, size = len(pairs) - 2, classes[word], len(pairs)
    itself = n[(others == word) & ahead].sum()
    apart = others != word
    after, before = (np.bincount(classes[others[side]], n[side], size) for side in (apart & ahead, apart & ~ahead))

    def move(to: int, sign: int) -> None:
        pairs[to] += sign * after
        pairs[:, to] += sign * before
        pairs[to, to] += sign * itself

    move(old, -1)
    rows, columns = pairs[:k], pairs[:, :k].T
    gain = np.zeros(k)
    for side, more in ((rows, after), (columns, before)):
        met = np.flatnonzero(more)
        gain += (_xlogx(side[:, met] + more[met]) - _xlogx(side[:, met])).sum(1)
    own = np.arange(k)
    now = pairs[own, own]
    gain += _xlogx(now + after[:k] + before[:k] + itself) + _xlogx(now) - _xlogx(now + after[:k]) - _xlogx(now + before[:k])
    # Totals with the word's neighbours back in their classes, whatever its own will be.
    for total, more in ((rows.sum(1) + before[:k], after.sum() + itself), (columns.sum(1) + after[:k], before.sum() + itself)):
        gain -= _xlogx(total + more) - _xlogx(total)
    best = int(np.argmax(gain))
    if gain[best] <= gain[old] + 1e-9:
        best = old
    move(best, 1)
    classes[word] = best


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Words, the ends of their neighbours' lists, and the neighbours, counts and sides."""
    word, near = batch.column(0).to_numpy(), batch.column(1)
    ends = np.cumsum([len(x) for x in near]) if len(near) else np.zeros(0, np.int64)
    flat = near.flatten()
    return word, ends, *[flat.field(f).to_numpy(zero_copy_only=False) for f in ("other", "n", "ahead")]


def _exchanged(classes: np.ndarray, pairs: np.ndarray):
    """For mapInArrow over words and their neighbours: each word's new class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = classes.copy(), pairs.copy()
        for batch in batches:
            word, ends, other, n, ahead = _rows(batch)
            for w, a, b in zip(word.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                if w > END_WORD:
                    exchange(w, other[a:b], n[a:b], ahead[a:b], own, counts)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(own[word])], names=["word", "class"])

    return run


def _class_pairs(classes: np.ndarray, size: int):
    """For mapInArrow over words and their neighbours: how often class follows class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            word, ends, other, n, ahead = _rows(batch)
            first = np.repeat(classes[word], np.diff(ends, prepend=0))
            total += np.bincount((first * size + classes[other])[ahead], n[ahead], size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64))], names=["at", "n"])

    return run


@dataclass
class ClassModel:
    """Word counts (as a table, and the frequent ones in memory), classes and transitions.

    Arrays are in order of ``keys``, the frequent words' hashes. ``log_next`` has log10 of
    the probability of a class after another, the last two being rare words and the end.
    """

    words: DataFrame
    n_tokens: int
    n_words: int
    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    log_next: np.ndarray
    log_in_class: np.ndarray
    rare_total: float

    def score(self, documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
        """``keep..., n_tokens, n_known, base_score, score`` for each document.

        ``score`` is log10 of the text's probability, ``base_score`` the same from word
        counts alone; ``n_known`` counts tokens that the training texts have. A null or
        empty text is an end token alone. Rows that repeat are scored each.
        """
        spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "class-model-scores")
        source = documents.select(F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"), F.struct(*keep).alias("kept"))
        found = source.select("row", "kept", _scored(self)("text").alias("s"))
        found.select("row", "kept", "s.*").write.parquet(folder)
        scored = spark.read.parquet(folder)
        # Each of these words is rare by definition, so that no key of the join is hot.
        rare = scored.select("row", F.explode("rare").alias("code")).join(self.words, "code", "left")
        sums = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))).alias("log_counts"), F.count("n").alias("known"))
        looked_up = F.coalesce("log_counts", F.lit(0.0))
        base_total, rare_total = (F.log10(F.lit(float(x))) if x > 0 else F.lit(0.0) for x in (self.n_tokens + ADDED * (self.n_words + 1), self.rare_total))
        return scored.join(sums, "row", "left").select(
            "kept.*",
            "n_tokens",
            (F.col("n_at_hand") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (F.col("log_base") + looked_up - F.col("n_tokens") * base_total).alias("base_score"),
            (F.col("log_classes") + looked_up - F.size("rare") * rare_total).alias("score"),
        )


def _scored(model: ClassModel):
    rare_class = len(model.log_next) - 2
    keys, counts, classes, log_next, log_in_class = model.keys, model.counts, model.classes, model.log_next, model.log_in_class
    log_counts = np.log10(counts + ADDED)
    fields = (("n_tokens", LongType()), ("n_at_hand", LongType()), ("log_base", DoubleType()), ("log_classes", DoubleType()), ("rare", ArrayType(LongType())))

    @arrow_udf(StructType([StructField(n, t) for n, t in fields]))
    def scored(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]]
        for _, data, offsets in B.text_blocks(texts):
            words, bounds = tokens(data, offsets)
            place = _find(keys, words)
            held = place >= 0
            kind = np.where(words == END, rare_class + 1, rare_class)
            kind[held] = classes[place[held]]
            previous = np.concatenate(([rare_class + 1], kind[:-1]))  # a text follows an end
            base, within = np.zeros(len(words)), np.zeros(len(words))
            base[held], within[held] = log_counts[place[held]], log_in_class[place[held]]
            within += log_next[previous, kind]
            heads = bounds[:-1]
            known = np.add.reduceat(held.astype(np.int64), heads)
            sizes = np.diff(bounds)
            for column, own in zip(columns, (sizes, known, np.add.reduceat(base, heads), np.add.reduceat(within, heads), sizes - known, words[~held])):
                column.append(own)
        n, known, base, within, missing, rare = map(np.concatenate, columns)
        ends = np.concatenate(([0], np.cumsum(missing))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rare.view(np.int64)))
        return pa.StructArray.from_arrays([*map(pa.array, (n, known, base, within)), lists], names=[n for n, _ in fields])

    return scored


def fit_class_model(texts: DataFrame, text: str = "text", clustered: float = CLUSTERED, at_hand: float = AT_HAND, n_classes: int = CLASSES, rounds: int = ROUNDS) -> ClassModel:
    """Learn the model from all words of all ``texts``; null texts are empty.

    Without any text, every word is unknown and has probability 1.
    """
    spark, folder = texts.sparkSession, job_dir(texts.sparkSession, "class-model")
    source = texts.select(F.col(text).cast("string").alias("text"))

    def counted(codes, name: str) -> DataFrame:
        source.mapInArrow(_counts(codes), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = counted(lambda data, offsets: tokens(data, offsets)[0], "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).collect()[0]
    # At most 1 / at_hand words.
    frequent = words.where((F.col("n") >= F.lit(at_hand * total["tokens"])) | (F.col("code") == 0)).toArrow()
    keys, counts = frequent["code"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]

    chosen = np.flatnonzero((counts >= clustered * total["tokens"]) & (keys != END))
    numbers = np.full(len(keys) + 1, RARE_WORD)  # the last one is for words not at hand
    numbers[chosen] = np.arange(2, 2 + len(chosen))
    numbers[:-1][keys == END] = END_WORD

    def neighbours(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        own = numbers[_find(keys, tokens(data, offsets)[0])]
        return np.concatenate(([END_WORD], own[:-1])) << 32 | own

    size = n_classes + 2
    classes = np.full(2 + len(chosen), n_classes)
    classes[END_WORD] = n_classes + 1
    # To begin with, words of similar frequency are in different classes.
    classes[2 + np.argsort(-counts[chosen], kind="stable")] = np.arange(len(chosen)) % n_classes

    both = F.inline(F.array(*[F.struct(a.alias("word"), F.struct(b.alias("other"), F.col("n"), F.lit(ahead).alias("ahead")).alias("near")) for a, b, ahead in ((F.shiftright("code", 32), F.col("code").bitwiseAND(0xFFFFFFFF), True), (F.col("code").bitwiseAND(0xFFFFFFFF), F.shiftright("code", 32), False))]))
    counted(neighbours, "pairs").select("n", "code").select(both).groupBy("word").agg(F.collect_list("near").alias("near")).repartition(1 + len(chosen) // WORDS_PER_TASK, "word").write.parquet(f"{folder}/neighbours")
    near = spark.read.parquet(f"{folder}/neighbours")

    def class_pairs(classes: np.ndarray) -> np.ndarray:
        sums = near.mapInArrow(_class_pairs(classes, size), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        pairs = np.zeros(size * size)
        pairs[sums["at"].to_numpy()] = sums["n"].to_numpy()
        return pairs.reshape(size, size)

    pairs = class_pairs(classes)
    for _ in range(rounds if len(chosen) else 0):
        moved = near.mapInArrow(_exchanged(classes, pairs), "word long, class long").toArrow()
        onward = classes.copy()
        onward[moved["word"].to_numpy()] = moved["class"].to_numpy()
        after = class_pairs(onward)
        gain = likelihood(after) - likelihood(pairs)
        if gain <= 0:
            break
        classes, pairs = onward, after
        if gain < 1e-3 * total["tokens"]:
            break

    into = pairs.sum(0)
    share = (into + 1) / (into + 1).sum()
    log_next = np.log10((pairs + PRIOR * share) / (pairs.sum(1, keepdims=True) + PRIOR))
    kinds = classes[numbers[:-1]]
    # Rare words in all: their counts, and a bit more for each and for one unknown word.
    n_rare_words = total["words"] - len(chosen) - int((keys == END).sum())
    rare_total = float(into[n_classes] + ADDED * (n_rare_words + 1))
    in_rare = kinds == n_classes
    log_in_class = np.log10(np.where(in_rare, (counts + ADDED) / rare_total, counts / np.maximum(into[kinds], 1)))
    if not total["tokens"]:
        log_next, rare_total = np.zeros((size, size)), ADDED
    return ClassModel(words, total["tokens"], total["words"], keys, counts, kinds, log_next, log_in_class, rare_total)
