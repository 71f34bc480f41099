"""Secrets in texts: three fixed patterns, and a battery of randomness tests for other tokens.

The battery infers the encoding of each long token and tests it for an even use of the alphabet
(chi-squared), for the number of runs above and below the alphabet's middle, and for serial
correlation. The combined p-value is that of a uniformly random string, so it spreads evenly over
0 to 1 for keys and is near 0 for ordinary text. Short tokens say little, so the cutoff is chosen
per length class: the lowest at which the estimated share of non-random tokens among the accepted
ones stays below a limit. Built-in functions only.

Null and empty texts have no spans. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import read, saved

#: Pattern, group whose length counts, and its least length, by kind.
BASE: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings in the order they are tried: name, pattern of the whole token, alphabet.
ENCODINGS = [
    ("hex", r"[0-9a-f]+|[0-9A-F]+", DIGITS + LOWER[:6]),
    ("base32", r"[A-Z2-7]+", UPPER + "234567"),
    ("upper36", r"[A-Z0-9]+", UPPER + DIGITS),
    ("lower36", r"[a-z0-9]+", LOWER + DIGITS),
    ("base64", r"[A-Za-z0-9+/_-]+", UPPER + LOWER + DIGITS + "+/"),
]
BINS = 20


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches as structs of start, end, length of ``group``, and text.

    The gaps between matches come from splitting at the pattern, so starts are running sums.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(
        F.arrays_zip(found.alias("m"), sized.alias("g")),
        F.slice(F.split(text, pattern), 1, F.size(found)),
        lambda x, gap: F.struct(
            F.length(gap).alias("gap"), x["m"].alias("m"), F.length(x["g"]).alias("n")
        ),
    )
    kind = "array<struct<start:int,end:int,n:int,m:string>>"
    run = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.length(x["m"])).alias("at"),
            F.array_append(
                done["out"],
                F.struct(
                    (done["at"] + x["gap"]).alias("start"),
                    (done["at"] + x["gap"] + F.length(x["m"])).alias("end"),
                    x["n"].alias("n"),
                    x["m"].alias("m"),
                ),
            ).cast(kind).alias("out"),
        ),
        lambda done: done["out"],
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), run).otherwise(F.array().cast(kind))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0)), F.lit(-700.0))))


def randomness(token: Column, alphabet: str) -> Column:
    """p-value of the three tests, combined by Fisher's method, for a random string over ``alphabet``."""
    a = len(alphabet)
    n = F.length(token).cast("double")
    chars = F.split(token, "")
    letters = F.array(*[F.lit(c) for c in alphabet])
    squares = F.aggregate(
        F.transform(letters, lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))),
        F.lit(0.0),
        lambda s, x: s + x,
    )
    even = (squares * a / n - n - (a - 1)) / F.sqrt(2.0 * (a - 1) * (1 - 1 / n))
    centred = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - (a + 1) / 2)
    pairs = F.zip_with(
        F.slice(centred, 2, F.size(chars)),
        F.slice(centred, 1, F.size(chars) - 1),
        lambda x, y: F.struct(x.alias("x"), y.alias("y")),
    )
    runs = F.aggregate(
        pairs, F.lit(0.0), lambda s, p: s + F.when((p["x"] > 0) != (p["y"] > 0), 1.0).otherwise(0.0)
    )
    turned = (runs - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["x"] * p["y"])
    serial = product / (F.sqrt(n - 1) * ((a * a - 1) / 12))
    logs = -(F.log(_tail(even)) + F.log(2 * _tail(F.abs(turned))) + F.log(2 * _tail(F.abs(serial))))
    return F.exp(-logs) * (1 + logs + logs * logs / 2)


def tested(token: Column) -> Column:
    """The p-value under the first encoding that fits the token."""
    plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    p = F.lit(None).cast("double")
    for _, pattern, alphabet in reversed(ENCODINGS):
        same_case = F.lower(plain) if pattern.startswith("[0-9a-f]") else plain
        p = F.when(F.regexp_like(plain, F.lit(f"^(?:{pattern})$")), randomness(same_case, alphabet)).otherwise(p)
    return p


def _at_least(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda x: x["n"] >= least)


def length_class(n: Column) -> Column:
    """Tokens of similar length share a cutoff: steps of 4 characters up to 64, then one class."""
    return F.least(F.floor(n / 4), F.lit(16)).cast("int")


def cutoffs(tokens: DataFrame, false_share: float = 0.1) -> dict[int, float]:
    """Least accepted p-value per length class, from the p-values of all tokens.

    Random tokens spread evenly over 0 to 1, so twice those above one half estimates how many there
    are; what lies above a cutoff beyond their share is taken as false. The counts hold at most
    17 x 20 rows whatever the corpus.
    """
    counts: dict[int, list[int]] = {}
    binned = tokens.groupBy(
        length_class(F.col("n")).alias("c"), F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("b")
    ).count()
    for c, b, n in binned.collect():
        counts.setdefault(c, [0] * BINS)[b] = n
    out = {}
    for c, bins in counts.items():
        random = 2 * sum(bins[BINS // 2 :])
        for b in range(BINS):
            accepted = sum(bins[b:])
            if accepted and accepted - random * (1 - b / BINS) <= false_share * accepted:
                out[c] = b / BINS
                break
    return out


def find_secrets(docs: DataFrame, keys: list[str], text: str = "text", false_share: float = 0.1) -> DataFrame:
    """Per row of ``docs``: ``keys`` and the spans of every kind, as arrays ``assign``, ``access``,
    ``hex`` and ``random`` of structs with start and end.

    Texts are read once; the small tables of spans and tokens are written before the cutoffs are set.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*keys, body.alias("_text"))
    found = rows.select(
        *keys,
        *[
            _at_least(matches(F.col("_text"), pattern, group), least).alias(kind)
            for kind, (pattern, group, least) in BASE.items()
        ],
        F.filter(
            matches(F.col("_text"), TOKEN),
            lambda x: F.regexp_like(x["m"], F.lit("[0-9]")) & F.regexp_like(x["m"], F.lit("[A-Za-z]")),
        ).alias("random"),
    )
    def bounds(x: Column) -> list[Column]:
        return [x["start"].alias("start"), x["end"].alias("end")]

    kept = saved(
        found.select(
            *keys,
            *[F.transform(kind, lambda x: F.struct(*bounds(x))).alias(kind) for kind in BASE],
            F.transform(
                "random", lambda x: F.struct(*bounds(x), x["n"].alias("n"), tested(x["m"]).alias("p"))
            ).alias("random"),
        ),
        "secrets",
    )
    least = cutoffs(kept.select(F.inline("random")), false_share)
    allowed = F.array(*[F.lit(least.get(c, 2.0)) for c in range(17)])
    return kept.withColumn(
        "random",
        F.transform(
            F.filter("random", lambda x: x["p"] >= F.get(allowed, length_class(x["n"]))),
            lambda x: F.struct(*bounds(x)),
        ),
    )


def joined(kinds: list[str]) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, by start, then in the order of ``kinds``."""

    def ranked(kind: str, rank: int) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"].alias("s"), F.lit(rank).alias("k"), x["end"].alias("e")))

    spans = F.concat(*[ranked(kind, rank) for rank, kind in enumerate(kinds)])
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.array_join(
        F.transform(F.sort_array(spans), lambda x: F.concat_ws(":", F.get(names, x["k"]), x["s"], x["e"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern spans, and all spans."""
    found = find_secrets(read(spark, data_dir, "documents"), ["doc_id"])
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(joined(list(BASE)), 256).alias("base_sha256"),
        joined([*BASE, "random"]).alias("spans"),
    )
