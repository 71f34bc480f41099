"""Benchmark questions that occur in documents, also with other numbers, names or units.

Numbers, capitalised words and units become typed placeholders. Windows of the resulting templates are
joined by hash. Where windows of one question line up in a document, the fillers are compared: a
re-parameterised copy replaces each name or unit by one other throughout, chance matches do not. A filler
that breaks this counts like a changed word: its windows are not found, the others are. Numbers may be equal
by chance, so each is replaced for itself.

Windows with too few literal words are joined on their exact words instead. Other numbers or names never
match those, so the share found is also taken over the templates alone, and the larger one counts.
Questions shorter than a window are one window. Null and empty texts match nothing. Repeated documents and questions match each for itself.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_groups, map_rows, read, saved
from churnlab.llm.shingles import mixed, runs

WINDOW = 8
LITERALS = 4
SHARE = 0.5
#: Benchmark windows searched in one pass over the documents: 16 MB of hashes.
PASS = 2_000_000

MARKS = ".,;:!?()[]\"'“”"
NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
).split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams ounce ounces pound pounds ton tons "
    "ml litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars euro euros cent cents percent degrees watt watts volt volts"
).split()
KINDS = dict.fromkeys(NUMBER_WORDS, "<number>") | dict.fromkeys(UNITS, "<unit>")


def placeholder(word: str) -> str:
    """The word in lower case without marks around it, or its placeholder."""
    bare = word.strip(MARKS)
    if NUMBER.fullmatch(bare):
        return "<number>"
    low = bare.lower()
    if low in KINDS:
        return KINDS[low]
    return "<name>" if len(bare) > 1 and bare[0].isupper() and bare[1:].islower() else low


class Templates:
    """Hashes of words and template words, remembered from text to text; the lowest bit marks placeholders."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.exact: dict[str, int] = {}

    def codes(self, words: list[str], exact: bool = False) -> np.ndarray:
        """One hash per word, with ``exact`` of the word itself also where a placeholder stands for it."""
        known = self.exact if exact else self.known
        codes = list(map(known.get, words))
        if None in codes:
            if len(known) > 1_000_000:
                known.clear()
            for i, word in enumerate(words):
                if codes[i] is None:
                    name = placeholder(word)
                    slot = name.startswith("<")
                    name = "=" + word.strip(MARKS) if exact and slot else name
                    code = zlib.crc32(name.encode()) << 32 | zlib.adler32(name.encode()[::-1])
                    known[word] = codes[i] = code & ~1 | slot
        return np.array(codes, np.uint64)

    def windows(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Per window its hash, and whether it has enough literal words to be a template."""
        if len(words) < size or not size:
            return np.empty(0, np.uint64), np.empty(0, bool)
        codes = self.codes(words)
        slots = np.concatenate([[0], np.cumsum(codes & np.uint64(1)).astype(np.int64)])
        template = size - (slots[size:] - slots[:-size]) >= min(LITERALS, size)
        hashes = runs(mixed(codes), size)
        if not template.all():
            hashes = np.where(template, hashes, runs(mixed(self.codes(words, exact=True)), size))
        return hashes, template


def fillers(words: list[str]) -> list[str]:
    return [w.strip(MARKS) for w in words if placeholder(w).startswith("<")]


def question_windows(benchmark: DataFrame) -> DataFrame:
    """Per question and window: its size, hash, place, the places of its fillers in the question, the
    fillers, whether it is a template, and how many templates and windows the question has."""

    def rows(columns: list[list]) -> Iterator[tuple]:
        templates = Templates()
        for item, text in zip(*columns):
            words = (text or "").split()
            size = min(WINDOW, len(words))
            hashes, template = templates.windows(words, size)
            counts = int(template.sum()), len(template)
            slots = [i for i, w in enumerate(words) if placeholder(w).startswith("<")]
            for i, (h, t) in enumerate(zip(hashes.view(np.int64).tolist(), template.tolist())):
                own = [k for k in slots if i <= k < i + size]
                yield item, size, h, i, own, fillers(words[i : i + size]), t, *counts

    schema = (
        "item_id long, size int, window long, item_at long, item_slots array<int>, item_fillers array<string>, "
        "template boolean, n_templates int, n_windows int"
    )
    return map_rows(benchmark, ["item_id", "text"], schema, rows)


def matching_windows(docs: DataFrame, wanted: dict[int, np.ndarray]) -> DataFrame:
    """The documents' windows whose hash is among the sorted hashes ``wanted`` by window size."""

    def rows(columns: list[list]) -> Iterator[tuple]:
        templates = Templates()
        for key, text in zip(*columns):
            words = (text or "").split()
            for size, hashes in wanted.items():
                own, _ = templates.windows(words, size)
                found = np.flatnonzero(hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own)
                for i, h in zip(found.tolist(), own[found].view(np.int64).tolist()):
                    yield key, size, h, i, fillers(words[i : i + size])

    return map_rows(docs, ["doc_id", "text"], "doc_id long, size int, window long, at long, fillers array<string>", rows)


def consistent(own: list[list[str]], other: list[list[str]], places: list[int], slots: list[list[int]]) -> set[int]:
    """Places of the windows whose fillers are the question's ``own`` or its usual replacements."""
    pairs = {slot: pair for at, x, y in zip(slots, own, other) for slot, pair in zip(at, zip(x, y))}
    times = defaultdict(Counter)
    for _, (x, y) in sorted(pairs.items()):
        times[x][y] += 1
    usual = {x: found.most_common(1)[0][0] for x, found in times.items()}
    return {
        at
        for at, x, y in zip(places, own, other)
        if x == y or all(usual[a] == b or placeholder(a) == "<number>" for a, b in zip(x, y))
    }


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Pairs of document and question: ``share`` of the question's windows found with consistent fillers,
    and whether all fillers are the question's own (``verbatim``)."""
    questions = saved(question_windows(benchmark), "questions")
    passes = questions.count() // PASS + 1
    hits = None
    for number in range(passes):
        part = questions.where(F.pmod("window", F.lit(passes)) == number).select("size", "window").distinct().toArrow()
        sizes, windows = part["size"].to_numpy(), part["window"].to_numpy().view(np.uint64)
        part = matching_windows(docs, {int(n): np.sort(windows[sizes == n]) for n in np.unique(sizes)})
        hits = part if hits is None else hits.union(part)
    lined_up = saved(hits, "windows").join(questions, ["size", "window"])
    lined_up = lined_up.withColumn("shift", F.col("at") - F.col("item_at")).drop("size", "window", "at")

    def rows(key: tuple, columns: dict[str, list]) -> Iterator[tuple]:
        own, other = columns["item_fillers"], columns["fillers"]
        places = consistent(own, other, columns["item_at"], columns["item_slots"])
        if places:
            templates = places.intersection(at for at, t in zip(columns["item_at"], columns["template"]) if t)
            counts = columns["n_templates"][0], columns["n_windows"][0]
            yield *key[:2], list(places), list(templates), *counts, own == other

    def found(places: str, count: str) -> Column:
        return F.try_divide(F.size(F.array_distinct(F.flatten(F.collect_list(places)))), F.max(count))

    schema = (
        "doc_id long, item_id long, places array<int>, templates array<int>, n_templates int, n_windows int, "
        "verbatim boolean"
    )
    return (
        map_groups(lined_up, ["doc_id", "item_id", "shift"], schema, rows)
        .groupBy("doc_id", "item_id")
        .agg(
            F.greatest(found("places", "n_windows"), found("templates", "n_templates")).alias("share"),
            F.min("verbatim").alias("verbatim"),
        )
        .where(F.col("share") >= share)
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark question."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in any document."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
