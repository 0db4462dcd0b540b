"""The prefix trie against a count of all beginnings, on small made-up conversations."""

import hashlib
import random

import pytest

from binscore.llm import prefix_trie as P


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)

    def below(node):
        return [other for other in members if other[: len(node)] == node]

    def digest(node):
        return hashlib.sha256(",".join(str(c) for c in sorted(c for c in members[node] if len(conversations[c]) == len(node))).encode()).hexdigest()

    children = {node: sum(len(other) == len(node) + 1 for other in below(node)) for node in members}
    return {
        (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            children[node],
            sum(not children[other] for other in below(node)),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below(node) if other),
            digest(node),
        )
        for node, convs in members.items()
    }


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert P.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_exit_nodes_are_found():
    rng = random.Random(3)
    for _ in range(200):
        # Prefix keys of random sequences over two symbols: the prefixes' own hashes.
        lists = [[rng.randrange(2) for _ in range(rng.randrange(12))] for _ in range(12)]
        keyed = [[hash(tuple(x[: i + 1])) for i in range(len(x))] for x in lists]
        trie = P.ZFastTrie()
        for i, keys in enumerate(keyed):
            shared = max((sum(a == b for a, b in zip(keys, other)) for other in keyed[:i]), default=0)
            assert trie.exit(keys)[1] == shared
            trie.insert(keys, keys)
            assert trie.exit(keys)[1] == len(keys)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(11)
    said = [("user", "hello there"), ("user", ""), ("assistant", "hello there"), ("", "a b c")]
    out = {c: [said[min(rng.randrange(6), 3)] for _ in range(rng.randrange(7))] for c in range(-3, 220)}
    out |= {1000 + c: [("system", "the same start of many")] * 3 + [("user", f"question {c % 40}")] * (c % 3) for c in range(90)}
    return out | {5000: [("user", "on and on")] * 90, 5001: [("user", "on and on")] * 70 + [("user", "stop")]}


@pytest.mark.parametrize("batch", [P.BATCH, 6])
def test_nodes_equal_brute_force(spark, conversations, batch):
    rows = [(c, i, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no key", "")], "conv_id long, turn long, role string, text string, keys string")
    keys = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = P.prefix_trie(turns.repartition(4), keys, batch=batch).collect()
    assert {tuple(r) for r in got} == brute_force(conversations) and len(got) == len(set(got))


def test_no_conversations(spark):
    assert P.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
