"""Best-fit packing of tokenised documents into training sequences.

Which lengths share a sequence is decided on the histogram of piece lengths alone, which has at most
``capacity`` entries however many documents there are. The configuration linear program (how often to
use each multiset of lengths that fits a sequence) is solved by multiplicative weights: each round a
knapsack over the current prices finds the most valuable configuration, and the lengths it holds become
cheaper. Use counts are rounded down and the pieces left over are filled in best-fit order. Spark then
numbers the pieces of each length and looks up where the n-th of them goes.

A null text counts as empty; every document ends with the id 1, so even an empty one has one token.
Repeated rows are packed each for itself.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.corpus import read, saved
from churnlab.llm.tokens import word_tokenizer

CAPACITY = 4096
END = np.array([1], "<u4").tobytes()
#: Pieces numbered by one window; their share of a length is counted first.
SHARE = 50_000


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Pieces of at most ``capacity`` tokens per document, with the checksum of their ids."""
    schema = pa.schema(
        [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            ids, ends = tokenizer.encode(batch.column(1))
            data, ends = memoryview(ids).cast("B"), ends.tolist()
            owner, out = [], []
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                size = b - a + 1
                for piece, start in enumerate(range(0, size, capacity)):
                    crc = zlib.crc32(data[4 * (a + start) : 4 * min(a + start + capacity, b)])
                    if start + capacity >= size:
                        crc = zlib.crc32(END, crc)
                    owner.append(row)
                    out.append((piece, start, min(capacity, size - start), crc))
            if out:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*out), schema)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *columns], names=[key, *schema.names]
                )

    out = T.StructType([docs.schema[key]]).add("piece", "integer").add("start", "long").add("length", "long")
    return docs.select(key, "text").mapInArrow(run, out.add("ids_crc32", "long"))


def best_configuration(lengths: np.ndarray, prices: np.ndarray, most: np.ndarray, capacity: int) -> Counter:
    """The most valuable multiset of lengths that fits: a knapsack by dynamic programming."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        gains = value[room - lengths[:fits]] + prices[:fits]
        best = int(gains.argmax())
        value[room], choice[room] = gains[best], best
    found, room = Counter(), capacity
    while room >= lengths[0] and choice[room] >= 0:
        found[int(choice[room])] += 1
        room -= int(lengths[choice[room]])
    return Counter({i: min(n, int(most[i])) for i, n in found.items()})


def fill(config: Counter, lengths: np.ndarray, left: np.ndarray, capacity: int) -> Counter:
    """Add to a configuration the longest pieces left that still fit, until none does."""
    room = capacity - sum(n * int(lengths[i]) for i, n in config.items())
    open_lengths = np.flatnonzero(left)
    while len(open_lengths := open_lengths[: np.searchsorted(lengths[open_lengths], room, "right")]):
        i = int(open_lengths[-1])
        n = min(int(left[i]) - config[i], room // int(lengths[i]))
        if n > 0:
            config[i] += n
            room -= n * int(lengths[i])
        open_lengths = open_lengths[:-1]
    return config


def configurations(histogram: dict[int, int], capacity: int, rounds: int = 60) -> list[tuple[int, dict[int, int]]]:
    """How often to use each configuration, as (times, {length: pieces}); covers the histogram exactly."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[n] for n in lengths.tolist()])
    prices = lengths / capacity
    use = -(-int((left * lengths).sum()) // capacity)
    found: dict[tuple, int] = Counter()
    demand = left / use
    for _ in range(rounds):
        config = fill(best_configuration(lengths, prices, left, capacity), lengths, left, capacity)
        found[tuple(sorted(config.items()))] += 1
        for i, n in config.items():
            prices[i] *= 0.9 ** min(n / demand[i], 20)
    plan = []

    def apply(config: dict[int, int], times: int) -> None:
        if times > 0:
            plan.append((times, {int(lengths[i]): n for i, n in config.items()}))
            for i, n in config.items():
                left[i] -= n * times

    for config, n in sorted(found.items(), key=lambda x: -x[1]):
        apply(dict(config), min([use * n // rounds, *(int(left[i]) // k for i, k in config)]))
    while left.any():
        config = fill(Counter(), lengths, left, capacity)
        apply(config, min(int(left[i]) // n for i, n in config.items()))
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Per length and configuration: length, first rank, pieces per sequence, first sequence, offset."""
    rows, used, sequence = [], Counter(), 0
    for times, config in plan:
        offset = 0
        for length, n in config.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; ``pieces`` is read three times, so pass a stored table."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(configurations(histogram, capacity))
    shares = sum(histogram.values()) // SHARE + 1
    share = F.pmod(F.xxhash64(key, "piece"), F.lit(shares)).cast("int")
    dealt = pieces.withColumn("_share", share)
    counts = dealt.groupBy("length", "_share").count()
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_share").orderBy(key, "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(first, ["length", "_share"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            at = table[np.searchsorted(order, length << 44 | rank, "right") - 1]
            sequence, slot = np.divmod(rank - at[:, 1], at[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(at[:, 3] + sequence), pa.array(at[:, 4] + slot * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = T.StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    numbered = ranked.select(*pieces.columns, (F.col("_first") + F.col("_rank")).cast("long").alias("_rank"))
    return numbered.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its sequence and offset."""
    return pack(saved(tokenised_pieces(docs, tokenizer_file, capacity), "pieces"), capacity=capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, data_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
