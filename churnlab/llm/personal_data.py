"""Personal data in texts, plain or disguised, with its exact place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern. A transducer then
rewrites disguises (look-alike letters, invisible characters, "[at]" and "(dot)", spelled digits) and
notes which source characters each rewritten piece came from. The same detectors run over the
rewritten text, and their spans are mapped back to the source.

Null and empty texts have no spans. Positions are code points, ends exclusive. Every pattern runs in
time linear in the text, also on very long runs of letters or digits.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_rows, read

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

ADDRESS_RUN = re.compile(r"[A-Za-z0-9._%+@-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses lie within runs of address characters; each @ is tried once."""
    if "@" not in text:
        return
    for run in ADDRESS_RUN.finditer(text):
        word, begin = run[0], 0
        while (at := word.find("@", begin)) >= 0:
            domain = DOMAIN.match(word, at + 1) if at > begin else None
            if domain:
                yield run.start() + begin, run.start() + domain.end()
            begin = domain.end() if domain else at + 1


def detect(text: str) -> list[Span]:
    """Plain identifiers, leftmost and non-overlapping within each kind."""
    found = [(s, 0, e) for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


#: Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwABEKMHOPCTXIJSaovpABEZHIKMNOPTYX"))
#: Full-width forms of the printable ASCII characters follow them at a fixed distance.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
#: Soft hyphen, zero-width characters, word joiner, byte order mark.
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}

_digit = "(?:" + "|".join(DIGIT_WORDS) + ")"
_odd = "[" + INVISIBLE + "".join(map(re.escape, LOOKALIKES)) + "]"
DISGUISE = re.compile(
    rf"(?P<odd>{_odd})"
    r"|(?P<at>\x20?[\[({<]\x20?(?:at|@)\x20?[\])}>]\x20?|\x20at\x20(?=[a-z0-9-]+(?:\x20dot\x20|\.)[a-z]{2}))"
    r"|(?P<dot>\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?|(?<=[a-z0-9])\x20dot\x20(?=[a-z]{2}))"
    rf"|\b(?P<digit>{_digit})\b(?:[\x20-](?={_digit}\b))?"
    rf"|(?P<plus>\bplus\x20(?={_digit}\b|[0-9]))",
    re.IGNORECASE,
)


def rewrite(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text without disguises, and its pieces: place in it, place in the source, source length.

    A kept piece is as long in both texts; a rewritten piece is at most one character long.
    """
    out, at, source, length = [], [], [], []
    size = done = 0

    def add(piece: str, begin: int, end: int) -> None:
        nonlocal size
        if piece:
            out.append(piece), at.append(size), source.append(begin), length.append(end - begin)
            size += len(piece)

    for m in DISGUISE.finditer(text):
        add(text[done : m.start()], done, m.start())
        kind = m.lastgroup
        new = {"at": "@", "dot": ".", "plus": "+"}.get(kind)
        if kind == "digit":
            new = DIGIT_WORDS[m["digit"].lower()]
        elif kind == "odd":
            new = LOOKALIKES.get(m[0], "")
        add(new, m.start(), m.end())
        done = m.end()
    add(text[done:], done, len(text))
    return "".join(out), at, source, length


def detect_all(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and those found under a disguise."""
    plain = detect(text)
    new, at, source, length = rewrite(text)
    if new == text:
        return plain, plain
    spans = set(plain)
    for start, kind, end in detect(new):
        i, j = bisect_right(at, start) - 1, bisect_right(at, end - 1) - 1
        last = at[j + 1] - at[j] if j + 1 < len(at) else len(new) - at[j]
        begin = source[i] + (start - at[i] if length[i] > 1 or at[i] == start else 0)
        stop = source[j] + (end - at[j] if last == length[j] else length[j])
        if not any(k == kind and s < stop and begin < e for s, k, e in plain):
            spans.add((begin, kind, stop))
    return plain, sorted(spans)


def label(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def redact(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets."""
    out, done = [], 0
    for start, kind, end in detect_all(text)[1]:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, the count of plain spans by kind, their digest, and all spans as text."""

    def rows(columns: list[list]) -> Iterator[tuple]:
        for name, body in zip(*columns):
            plain, spans = detect_all(body or "")
            counts = [sum(k == i for _, k, _ in plain) for i in range(len(KINDS))]
            yield name, *counts, hashlib.sha256(label(plain).encode()).hexdigest(), label(spans)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs, [key, text], f"{key} {kind}, {counts}, base_sha256 string, spans string", rows)


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with identifiers masked in ``text``; null stays null."""

    @F.pandas_udf("string")
    def masked(column):
        return column.map(redact, na_action="ignore")

    return docs.withColumn(text, masked(text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read(spark, data_dir, "documents"))
