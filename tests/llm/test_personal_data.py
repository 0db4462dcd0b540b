"""Identifiers in plain sight against plain patterns, and disguised ones.

All names, addresses and numbers are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from binscore.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def brute(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def test_plain_identifiers_match_patterns():
    pick = random.Random(2)
    for _ in range(20_000):
        text = "".join(pick.choice("a@.-0123 +()b%") for _ in range(50))
        assert pii.detect(text) == brute(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("mail john dot smith at example dot com now", "email", "john dot smith at example dot com"),
        ("to j.doe (at) example [dot] org.", "email", "j.doe (at) example [dot] org"),
        ("jоhn@examрle.com", "email", "jоhn@examрle.com"),
        ("call plus one five five five zero one zero four four four four ok", "phone", "plus one five five five zero one zero four four four four"),
        ("four one one one, one one one one, one one one one, one one one one", "card", "four one one one, one one one one, one one one one, one one one one"),
        ("at １９２.168.0.1 x", "ip", "１９２.168.0.1"),
        ("at 192 dot 168 dot 100 dot 200 3 times", "ip", "192 dot 168 dot 100 dot 200"),
        ("card 4111 1111 1111 111 one ok", "card", "4111 1111 1111 111 one"),
        ("à +33\xa06\xa012\xa034\xa056\xa078.", "phone", "+33\xa06\xa012\xa034\xa056\xa078"),
        ("carte 4111\xa01111\xa01111\xa01111", "card", "4111\xa01111\xa01111\xa01111"),
        ("电话＋４９１７１５５５１２３４号", "phone", "＋４９１７１５５５１２３４"),
        ("卡４１１１１１１１１１１１１１１１的", "card", "４１１１１１１１１１１１１１１１"),
        ("地址１９２.168.0.1です", "ip", "１９２.168.0.1"),
        ("邮箱ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ谢谢", "email", "ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("是one nine two dot one six eight dot one dot one吗", "ip", "one nine two dot one six eight dot one dot one"),
        ("to anna at host dot se now", "email", "anna at host dot se"),
        ("to a.b.c.d.e.f.g.h (at) example (dot) org.", "email", "a.b.c.d.e.f.g.h (at) example (dot) org"),
        ("at 192[.]168[.]1[.]1, 4 times", "ip", "192[.]168[.]1[.]1"),
        ("at 192(dot)168(dot)1(dot)1 x", "ip", "192(dot)168(dot)1(dot)1"),
        ("at one nine two [dot] one six eight [dot] one [dot] one.", "ip", "one nine two [dot] one six eight [dot] one [dot] one"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, found):
    assert [(k, text[a:b]) for k, a, b, hidden in pii.find(text) if hidden] == [(kind, found)]


@pytest.mark.parametrize("text", ["look at this dot on the wall", "one two three four five", "+1 (848) 555-1373 Un an", "he was at home. dot", "1.2.3.Здесь", "x１.２.３.４", ""])
def test_ordinary_text_has_no_disguise(text):
    assert not [s for s in pii.find(text) if s[3]]


@pytest.mark.parametrize("part", ["a dot ", "a_dot_", "a_at_", "a.", "a (dot) ", "1 dot ", "one "])
def test_long_runs_take_linear_time(part):
    begin = time.process_time()
    pii.find(part * 20_000)
    assert time.process_time() - begin < 5


def test_columns(spark):
    rows = spark.createDataFrame([(1, "a@b.org, 1.2.3.4"), (2, None), (3, ""), (4, "x " * 200_000 + "a@b.org")], "id int, text string")
    got = {r.id: r for r in rows.select("id", pii.personal_data(F.col("text")).alias("s"), pii.redacted(F.col("text")).alias("t")).collect()}
    assert [tuple(s) for s in got[1].s] == [("email", 0, 7, False), ("ip", 9, 16, False)] and got[1].t == "<email>, <ip>"
    assert (got[2].s, got[2].t, got[3].s, got[3].t) == ([], None, [], "") and got[4].s[0].start == 400_000
