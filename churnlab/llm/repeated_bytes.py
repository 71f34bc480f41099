"""Removal of repeated substrings: every byte covered by a 100-byte string that also starts earlier.

1. Anchors. Each 100-byte window names one of its 40-byte strings, the leftmost with the smallest hash. Equal
   windows name equal anchors, so they meet when anchors are joined. Neighbouring windows mostly share
   their anchor, which leaves about one row per 31 bytes.
2. Runs of windows that equal an earlier run as a whole are repeats; no text is needed for them. What is left
   are first runs whose anchor also occurs in other surroundings, at the borders of copied passages.
3. For those the bytes are fetched. Each task splits them into shards, builds the Burrows-Wheeler transform of
   each and merges the transforms: the interleave of their rows is refined one character per pass. Rows
   that no pass of the first 100 separates start with the same 100 bytes, and the earliest of them stays.

Texts count as UTF-8, null as empty; matches never cross documents. Rows that repeat an id with the same text
are one document. Anchors are streamed in order, so a very common one costs time but no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_rows, read, saved, stream_rows
from churnlab.llm.shingles import BYTE, mixed

LENGTH = 100
ANCHOR = 40
BLOCK = 1 << 19


def string_hashes(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """A hash of the string of each size that starts at each byte, from hashes of powers of two."""
    power, hashes, factor = 1, BYTE[data], np.array([0x9E3779B97F4A7C15], np.uint64)
    parts = {size: (np.zeros(len(data), np.uint64), 0) for size in sizes}
    while power <= max(sizes):
        for size in sizes:
            if size & power:
                total, done = parts[size]
                n = max(len(data) - done - power + 1, 0)
                parts[size] = total[:n] * factor + mixed(hashes[done : done + n]), done + power
        n = max(len(hashes) - power, 0)
        hashes = hashes[:n] * factor + hashes[power : power + n]
        hashes = hashes ^ (hashes >> np.uint64(29))
        factor = factor * factor
        power *= 2
    return [mixed(parts[size][0]) for size in sizes]


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: anchor hash, hash of the whole run, first start, length."""
    found = []
    for begin in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        part = data[begin : begin + BLOCK + LENGTH - 1]
        anchors, windows = string_hashes(part, [ANCHOR, LENGTH])
        named = smallest(anchors, LENGTH - ANCHOR + 1)
        left = anchors[: len(named) - 1] == named[:-1]  # the anchor starts the window, so the next one loses it
        first = np.flatnonzero(np.concatenate([[True], left | (named[1:] != named[:-1])]))
        sizes = np.diff(np.append(first, len(named)))
        whole = mixed(windows[first] * np.uint64(3) + mixed(windows[first + sizes - 1] + sizes.astype(np.uint64)))
        found.append((named[first], whole, first + begin, sizes))
    if not found:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def all_runs(docs: DataFrame) -> DataFrame:
    def rows(columns: list[list]) -> Iterator[tuple]:
        for key, text in zip(*columns):
            anchor, whole, start, n = window_runs(np.frombuffer((text or "").encode(), np.uint8))
            if len(anchor):
                yield key, anchor.view(np.int64), whole.view(np.int64), start, n

    schema = "doc_id long, anchor array<long>, whole array<long>, start array<int>, n array<int>"
    found = map_rows(docs, ["doc_id", "text"], schema, rows, batch=1000)
    return found.select("doc_id", F.inline(F.arrays_zip("anchor", "whole", "start", "n")))


def sorted_out(runs: DataFrame) -> DataFrame:
    """Of the runs whose anchor occurs more than once: ``repeat`` is true where the whole run occurred
    before, false for first runs whose anchor also has other surroundings."""
    names = ["anchor", "whole", "doc_id", "start", "n"]
    ordered = runs.select(*names).repartition("anchor").sortWithinPartitions("anchor", "whole", "doc_id", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, told = None, False  # the last first run, and whether it has been passed on
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if not len(columns[0]):
                continue
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            anchor, whole, doc, start, _ = columns
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
            first = np.flatnonzero(new)
            own = first[np.cumsum(new) - 1]
            repeat = (doc != doc[own]) | (start != start[own])
            same = anchor[first[1:]] == anchor[first[:-1]]
            other = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if told:
                other[0] = False
            told = bool(other[-1]) or (told and len(first) == 1)
            held = [c[first[-1:]] for c in columns]
            out = np.concatenate([np.flatnonzero(repeat), first[other]])
            found = [pa.array(columns[i][out]) for i in (0, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([*found, pa.array(repeat[out])], ["anchor", "doc_id", "start", "n", "repeat"])

    return ordered.mapInArrow(run, "anchor long, doc_id long, start int, n int, repeat boolean")


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotations of ``text`` in order, and the two bytes before each: its transform, two bytes at a time."""
    n = len(text)
    rank = np.zeros(n, np.int64)
    for i in range(7):
        rank = rank << 8 | np.roll(text, -i)
    width = 7
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == n - 1:
            return order, np.roll(text, 2)[order].astype(np.uint16) << 8 | np.roll(text, 1)[order]
        rank = rank << 32 | np.roll(rank, -width)
        width *= 2


def merged(first: np.ndarray, second: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Merge two texts' rotations by refining the interleave of their transforms.

    Every pass takes the rows in their present order and deals them out by the two bytes before them,
    which sorts them by two bytes more. Returned are places in the joined texts, and for each the number
    of its interval: rows of one interval share their first ``length`` bytes.
    """
    (rows_a, before_a), (rows_b, before_b) = transform(first), transform(second)
    before, n = np.concatenate([before_a, before_b]), len(first)
    from_b = np.arange(n + len(second)) >= n
    row = np.arange(len(from_b))
    interval = np.zeros(len(from_b), np.int32)
    for _ in range(length // 2):
        bytes_before = before[row]
        order = np.argsort(bytes_before, kind="stable")
        bytes_before, interval, from_b = bytes_before[order], interval[order], from_b[order]
        new = (bytes_before[1:] != bytes_before[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(new, dtype=np.int32)])
        seen = np.cumsum(from_b)
        row = np.where(from_b, n - 1 + seen, np.arange(len(from_b)) - seen)
    return np.concatenate([rows_a, rows_b + n])[row], interval


def repeated_windows(strings: list[bytes], order: np.ndarray) -> list[np.ndarray]:
    """Per string, which of its windows of 100 bytes occur in a string of smaller ``order``, or earlier in it.

    The bytes 255 and 254 end strings and shards; UTF-8 holds neither.
    """
    half = (len(strings) + 1) // 2
    shards = [np.frombuffer(b"\xff".join(part) + b"\xff\xfe", np.uint8) for part in (strings[:half], strings[half:])]
    place, interval = merged(*shards)
    sizes = np.array([len(s) + 1 for s in strings])
    sizes[half - 1] += 1
    begin = np.cumsum(sizes) - sizes
    string = np.repeat(np.arange(len(strings)), sizes)
    string = np.concatenate([string, np.full(len(place) - len(string), len(strings) - 1)])[place]
    offset = place - begin[string]
    valid = offset <= sizes[string] - 1 - (string == half - 1) - LENGTH
    string, offset, interval = string[valid], offset[valid], interval[valid]
    age = order[string] << 16 | offset
    edges = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]])) if len(interval) else interval
    earliest = np.repeat(np.minimum.reduceat(age, edges), np.diff(np.append(edges, len(age)))) if len(age) else age
    found = np.zeros(int(sizes.sum()), bool)
    found[begin[string] + offset] = age > earliest
    return [found[b : b + len(s)] for b, s in zip(begin, strings)]


def border_repeats(runs: DataFrame, docs: DataFrame, size: int = 1 << 21) -> DataFrame:
    """Repeated windows within runs that are not repeated as a whole: document, first start, number."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    texts = wanted.join(docs.select("doc_id", "text"), "doc_id")

    def cut(columns: list[list]) -> Iterator[tuple]:
        for key, text, found in zip(*columns):
            data = text.encode()
            for r in found:
                yield r["anchor"], key, r["start"], data[r["start"] : r["start"] + r["n"] + LENGTH - 1]

    pieces = map_rows(texts, ["doc_id", "text", "runs"], "anchor long, doc_id long, start int, bytes binary", cut)

    def compared(held: list[tuple]) -> Iterator[tuple]:
        _, docs_held, starts, strings = zip(*held)
        keys = sorted(set(zip(docs_held, starts)))
        age = {key: i for i, key in enumerate(keys)}
        order = np.array([age[key] for key in zip(docs_held, starts)])
        for doc, start, found in zip(docs_held, starts, repeated_windows(strings, order)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).view(np.int8))).tolist()
            for a, b in zip(edges[::2], edges[1::2]):
                yield doc, start + a, b - a

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        held, total = [], 0
        for batch in batches:
            for row in zip(*batch):
                if total >= size and row[0] != held[-1][0]:
                    yield from compared(held)
                    held, total = [], 0
                held.append(row)
                total += len(row[3])
        if len(held) > 1:
            yield from compared(held)

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return stream_rows(ordered, pieces.columns, "doc_id long, start int, n int", run, 20_000)


def repeats(docs: DataFrame) -> DataFrame:
    """Starts of all 100-byte strings that occurred before, as runs: document, first start, number."""
    found = saved(sorted_out(all_runs(docs)), "runs")
    border = border_repeats(found.where("not repeat"), docs)
    return found.where("repeat").select("doc_id", "start", "n").union(border)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row: bytes before, bytes and spans removed, and ``kept``, the bytes that stay."""
    runs = repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    texts = docs.select("doc_id", "text").join(saved(runs, "repeats"), "doc_id", "left")

    def rows(columns: list[list]) -> Iterator[tuple]:
        for key, text, found in zip(*columns):
            data = (text or "").encode()
            kept, spans, removed, done = [], 0, 0, -1
            for r in sorted(found or (), key=lambda r: r["start"]):
                begin, end = r["start"], r["start"] + r["n"] + LENGTH - 1
                if begin > done:
                    kept.append(data[max(done, 0) : begin])
                    spans += 1
                removed += max(end - max(begin, done), 0)
                done = max(done, end)
            yield key, len(data), removed, spans, b"".join([*kept, data[max(done, 0) :]])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_rows(texts, ["doc_id", "text", "runs"], schema, rows, batch=1000)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated-substring removal leaves of every document, as a digest."""
    result = without_repeats(read(spark, data_dir, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
