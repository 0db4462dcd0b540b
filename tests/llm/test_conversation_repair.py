"""Conversation repair against all possible edits, on small made-up conversations."""

import hashlib
import random
from functools import lru_cache

import pytest

from binscore.llm.repair import ConversationRepair, cheapest_repair


def brute_force(symbols: bytes) -> tuple[int, str]:
    """The cheapest edits by trying all, the ASCII-least of equally cheap ones."""

    @lru_cache(None)
    def best(at: int, roles: str, inserts: int) -> tuple[int, str]:
        # Of the roles so far, only the last one and whether there is one matter.
        found = [(0, "")] if at == len(symbols) and roles in ("", "a") else []
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
        new = allowed.replace("s", "")
        if inserts < 2:
            cost, rest = best(at, new, inserts + 1)
            found.append((cost + 5, "I" + rest))
        if at < len(symbols):
            fault, role = divmod(symbols[at], 4)
            cost, rest = best(at + 1, roles, 0)
            found.append((cost + 2, "D" + rest))
            if fault < 2:
                cost, rest = best(at + 1, new, 0)
                found.append((cost + 1 + 5 * fault, "R" + rest))
                if role < 3 and "sua"[role] in allowed:
                    cost, rest = best(at + 1, "sua"[role], 0)
                    found.append((cost + 5 * fault, "K" + rest))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def test_cheapest_repair_equals_brute_force():
    rng = random.Random(5)
    for length in [*range(6), *[rng.randrange(5, 40) for _ in range(600)]]:
        symbols = bytes(s for _ in range(length) for s in [rng.randrange(16)] * rng.choice([1, 1, 1, 2, 9]))[:60]
        assert cheapest_repair(symbols) == brute_force(symbols), symbols


def test_a_very_long_run():
    cost, audit = cheapest_repair(bytes([1]) * 1_000_001)  # user turns only
    assert len(audit) == 1_000_001 and cost == 500_000 + 2


# Made up for the test: damaged conversations.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hi."),
    (1, 1, "user", "Hi."),
    (1, 5, "assistant", "Hello!\n"),
    (1, 6, "user", "And so"),
    (2, None, None, "What?"),
    (2, 3, "assistant", None),
    (3, 2, "user", " \t"),
    (4, 1, "user", "Where?"),
    (None, 1, "user", "No key."),
    (None, 2, "assistant", "None."),
]


@pytest.fixture(scope="module")
def repair(spark):
    rows = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    return ConversationRepair(rows.repartition(3))


def test_reports(repair):
    got = {r.conv_id: tuple(r)[1:] for r in repair.audits().collect()}
    assert got == {
        1: (3, 0, 1, 1, 1, 4, "KKDKD"),
        2: (0, 1, 0, 0, 1, 4, "DD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns_and_digests(repair):
    rows = sorted(repair.repaired().where("conv_id = 1").collect(), key=lambda r: r.place)
    lines = [f"{r.role}:{r.text}" for r in rows]
    assert lines == ["system:Be kind.", "user:Hi.", "assistant:Hello!\n"]
    digests = {r.conv_id: r.digest for r in repair.digests().collect()}
    assert digests[1] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest() and len(digests) == 5


def test_a_table_without_rows(spark):
    repair = ConversationRepair(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert repair.audits().count() == repair.repaired().count() == repair.digests().count() == 0
