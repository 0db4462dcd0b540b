"""Personal data in text, also where its writer disguised it.

Plain identifiers are found in the text as it stands. A text with signs of disguise
then runs through a chain of transducers, each of which rewrites it and keeps, for
every character of its output, the source characters that it stands for:

1. look-alike letters and digits of other alphabets become ASCII, invisible
   characters vanish;
2. "[.]", "(dot)" and the like between digits become ".", spelled-out digits and
   "plus" become digits and "+";
3. "(at)", "[dot]", "name at host dot org" and the like become "@" and ".".

What the same detectors find in the result is mapped back to source characters.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each host leftwards, so that long runs without "@" are read only once.
    done = 0
    for host in _HOST.finditer(text):
        at = host.start()
        start = done + len(text[done:at].rstrip(_LOCAL))
        if start < at:
            yield start, host.end()
            done = host.end()


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(map(int, "".join(str(2 * int(d)) for d in digits[-2::-2])))
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if len(digits) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield m.span()


_DETECTORS = dict(zip(KINDS, (_emails, _ips, _cards, _phones)))


def detect(text: str) -> list[tuple[str, int, int]]:
    """Identifiers in plain sight as (kind, start, end), by kind and then start."""
    return [(kind, a, b) for kind, find in _DETECTORS.items() for a, b in find(text)]


class Traced:
    """A rewritten text; character i stands for source characters starts[i] to ends[i]."""

    def __init__(self, text: str, starts: list[int], ends: list[int]):
        self.text, self.starts, self.ends = text, starts, ends

    @classmethod
    def of(cls, text: str) -> Traced:
        return cls(text, list(range(len(text))), list(range(1, len(text) + 1)))

    def rewrite(self, pattern: re.Pattern, parts: Callable[[re.Match], list[tuple[str, int, int]]]) -> Traced:
        """Replace each match by the (character, start, end) parts given for it."""
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            text.append(self.text[done : m.start()])
            starts += self.starts[done : m.start()]
            ends += self.ends[done : m.start()]
            for char, a, b in parts(m):
                text.append(char)
                starts.append(self.starts[a])
                ends.append(self.ends[b - 1])
            done = m.end()
        if not done:
            return self
        text.append(self.text[done:])
        return Traced("".join(text), starts + self.starts[done:], ends + self.ends[done:])


#: Letters of other alphabets that look like the ASCII letters below them.
_ALIKE = (
    "АВЕЅЗІЈКМНОРСТУХаеіјорсухѕһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρϲıɡɑ",
    "ABES3IJKMHOPCTYXaeijopcyxshdqwABEZHIKMNOPTYXovpciga",
)
_DASHES_DOTS = ("‐‑‒–—−﹣․。．｡﹒＠﹫＋    ", "-------.....@@+    ")
_INVISIBLE = re.compile("[­​-‏⁠-⁤︎️﻿]")


class _Lookalikes(dict):
    """For str.translate: full-width, mathematical and foreign digits and letters."""

    def __missing__(self, point: int) -> int:
        out = point
        if point > 255:
            char = chr(point)
            plain = unicodedata.normalize("NFKC", char)
            digit = unicodedata.digit(char, None)
            if len(plain) == 1 and plain.isascii():
                out = ord(plain)
            elif digit is not None:
                out = 48 + digit
        self[point] = out
        return out


_PLAIN = _Lookalikes(str.maketrans(*_ALIKE) | str.maketrans(*_DASHES_DOTS))

#: Digits 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
} | {"oh": "0"}
_WORD = "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True))
#: Only these go on with a word; Chinese, for one, writes its characters right beside it.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_GAP = r"(?:[ \t]*[,;/-]?[ \t]*|[ \t]*\n[ \t]*)"
_DOT_WORD = r"(?:dot|point|punkt|punto)"
_DOT = r"[ \t]*(?:[\[({<][ \t]*(?:dot|\.|punkt|punto|point)[ \t]*[\])}>]|_dot_)[ \t]*"
_NUMBER_DOT = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])", re.IGNORECASE)
_DIGIT = rf"(?:(?:{_WORD})(?![{_LATIN}])|[0-9]+)"
_SPELLED = re.compile(
    rf"(?<![{_LATIN}0-9])(?:(?:plus[ \t]+|\+[ \t]*)(?={_DIGIT}))?{_DIGIT}(?:(?:{_GAP}|[ \t]+{_DOT_WORD}[ \t]+|[ \t]*[.()][ \t]*|{_DOT}){_DIGIT})+", re.IGNORECASE
)
_SPELLED_PART = re.compile(rf"(?P<plus>plus|\+)|(?P<dot>{_DOT_WORD}|\.)|(?P<word>{_WORD})|(?P<digits>[0-9]+)", re.IGNORECASE)
_BREAK = re.compile(r"[,;/\n]")
_HAS_WORD = re.compile(rf"(?<![{_LATIN}0-9])(?:{_WORD}|plus|{_DOT_WORD})(?![{_LATIN}0-9])", re.IGNORECASE)


def _digits(m: re.Match) -> list[tuple[str, int, int]]:
    if not _HAS_WORD.search(m[0]):
        return [(c, m.start() + i, m.start() + i + 1) for i, c in enumerate(m[0])]
    out, last = [], None
    for p in _SPELLED_PART.finditer(m.string, m.start(), m.end()):
        kind, a, b = p.lastgroup, *p.span()
        if last and last.end() < a and {kind, last.lastgroup} <= {"word", "digits"}:
            # Single digits run together; groups of digits and what commas part stay apart.
            groups = any(q.lastgroup == "digits" and len(q[0]) > 1 for q in (last, p))
            if groups or _BREAK.search(m.string, last.end(), a):
                out.append((" ", last.end(), a))
        if kind == "digits":
            out += [(c, a + i, a + i + 1) for i, c in enumerate(p[0])]
        else:
            out.append(({"plus": "+", "dot": "."}.get(kind) or _DIGIT_WORDS[p[0].lower()], a, b))
        last = p
    return out


_AT = r"[ \t]*(?:[\[({<][ \t]*(?:at|@|ät|arroba|arobase)[ \t]*[\])}>]|_at_)[ \t]*"
# "_dot_" within a label always parts it, so that a long text has one reading only.
_LABEL = r"(?:[A-Za-z0-9%+-]++|_(?!dot_[A-Za-z0-9_%+-]))+"
_SPOKEN_DOT = r"[ \t]+(?:dot|punkt|punto|point)[ \t]+"
#: Last labels of hosts that are taken as such when spoken, as in "name at host dot org".
_ENDINGS = "|".join(
    (
        "com org net edu gov info biz dev app test example "
        "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz "
        "ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr "
        "ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp "
        "ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz "
        "na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw "
        "sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz "
        "ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"
    ).split()
)
_ANY_DOT = rf"(?:{_DOT}|{_SPOKEN_DOT}|\.)"
_MAIL = re.compile(
    rf"(?<![A-Za-z0-9_%+.-])(?:{_LABEL}(?:{_ANY_DOT}{_LABEL})*"
    rf"(?:(?:{_AT}|[ \t]*@[ \t]*)[A-Za-z0-9-]+(?:{_ANY_DOT}[A-Za-z0-9-]+)*{_ANY_DOT}[A-Za-z]{{2,24}}"
    rf"|[ \t]+(?:at|arroba|arobase)[ \t]+[A-Za-z0-9-]+(?:{_ANY_DOT}[A-Za-z0-9-]+)*(?:{_DOT}|{_SPOKEN_DOT})(?:{_ENDINGS}))(?![{_LATIN}0-9])"
    # Many labels without an at sign are passed over at once, not tried from each label.
    rf"|(?P<other>{_LABEL}(?:{_ANY_DOT}{_LABEL}){{6,}}+))",
    re.IGNORECASE,
)
_MAIL_PART = re.compile(rf"(?P<at>{_AT}|[ \t]*@[ \t]*|[ \t]+(?:at|arroba|arobase)[ \t]+)|(?P<dot>{_ANY_DOT})|(?P<char>[^ \t])", re.IGNORECASE)


def _mail(m: re.Match) -> list[tuple[str, int, int]]:
    if m["other"]:
        return [(c, m.start() + i, m.start() + i + 1) for i, c in enumerate(m[0])]
    marks = {"at": "@", "dot": "."}
    return [(marks.get(p.lastgroup, p[0]), *p.span()) for p in _MAIL_PART.finditer(m.string, m.start(), m.end())]


#: A text without any of these has nothing to undo.
_FOREIGN = re.compile("[^\x00-\xff]|[\xa0\xad]")
_SIGN = re.compile(r"[\[({<_][ \t]*(?:at|@|ät|arroba|arobase|dot|\.|punkt|punto|point)[ \t]*[\])}>_]|[ \t](?:dot|punkt|punto|point)[ \t]|[ \t]@|@[ \t]", re.IGNORECASE)


def undisguise(text: str) -> Traced | None:
    """The text with disguises undone, or None where there are none."""
    out = None
    if _FOREIGN.search(text):
        out = Traced.of(text)
        out.text = text.translate(_PLAIN)
        out = out.rewrite(_INVISIBLE, lambda m: [])
        if out.text == text:
            out = None
    now = out.text if out else text
    signs = _SIGN.search(now)
    if signs:
        out = (out or Traced.of(text)).rewrite(_NUMBER_DOT, lambda m: [(".", *m.span())])
        now = out.text
    if _HAS_WORD.search(now) and any(_HAS_WORD.search(m[0]) for m in _SPELLED.finditer(now)):
        out = (out or Traced.of(text)).rewrite(_SPELLED, _digits)
        now = out.text
    if signs:
        out = (out or Traced.of(text)).rewrite(_MAIL, _mail)
    return out


def _goes_on(text: str, edge: int, beside: int) -> bool:
    """Whether an identifier that ends at ``edge`` is cut out of a word or number.

    ``beside`` is the next character outside. Only what is ASCII once normalised goes on
    with an identifier, but a look-alike letter amid its own alphabet is just a letter.
    """
    if not (0 <= beside < len(text) and text[edge].isalnum() and text[beside].isalnum()):
        return False
    if text[beside].translate(_PLAIN).isascii():
        return True
    alphabets = {unicodedata.name(text[i], "").partition(" ")[0] for i in (edge, beside)}
    return text[edge] in _ALIKE[0] and len(alphabets) == 1


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text as (kind, start, end, disguised), by kind and start.

    Plain ones always stay as found. A disguised one is added if it doesn't begin or
    end inside a word and covers characters that no plain one covers; a number must
    not touch a plain one at all, since words such as "un" often follow numbers.
    """
    plain = detect(text)
    found = [(*span, False) for span in plain]
    traced = undisguise(text)
    if traced:
        covered = sorted((a, b) for _, a, b in plain)
        for kind, a, b in detect(traced.text):
            start, end = traced.starts[a], traced.ends[b - 1]
            inside = _goes_on(text, start, start - 1) or _goes_on(text, end - 1, end)
            whole = kind == "email"
            if not inside and not any((x <= start and end <= y) if whole else (x < end and start < y) for x, y in covered):
                found.append((kind, start, end, True))
        found.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return found


_SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("disguised", BooleanType())])


@arrow_udf(ArrayType(_SPAN))
def _spans(texts: pa.Array) -> pa.Array:
    kinds, starts, ends, disguised, bounds = [], [], [], [], [0]
    for text in texts:
        for kind, a, b, hidden in find(text.as_py() or ""):
            kinds.append(kind)
            starts.append(a)
            ends.append(b)
            disguised.append(hidden)
        bounds.append(len(kinds))
    spans = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(disguised, pa.bool_())],
        names=["kind", "start", "end", "disguised"],
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


@arrow_udf(StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t.as_py()) if t.is_valid else None for t in texts], pa.string())


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind, as in ``<email>``.

    Of overlapping ones the union is replaced, named for the one that begins first.
    """
    out, done = [], 0
    for kind, a, b, _ in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join([*out, text[done:]]) if out else text


def personal_data(text: Column) -> Column:
    """An array of spans (kind, start, end, disguised); code points, end exclusive.

    Kinds are email, ip, card and phone. A null or empty text has none.
    """
    return _spans(text)


def redacted(text: Column) -> Column:
    """The text with personal data replaced by its kind; null stays null."""
    return _redacted(text)
