"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one failure bit
per rule, so that policies (sets of rules that reject) can change later without reading texts
again, and the effect of each rule is an aggregation over the bits. Built-in functions only.

Null and empty texts have no words; they fail the rule on few words. Repeated rows are judged
each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import read

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_exclamations", "n_upper",
]

#: Rule name and failing condition over the measurements; the position is the rule's bit.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("exclamations", "10 * n_exclamations > n_words"),
    ("capitals", "10 * n_upper > 3 * word_chars"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
]

#: Rules that reject, by policy version. New versions are added, old ones stay.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "2": [name for name, _ in RULES],
}


def mask(policy: str) -> int:
    """The bits of the rules that reject under ``policy``."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _covered(positions: Column, width: int) -> Column:
    """Words covered by windows of ``width`` words at the given ascending positions."""
    steps = F.zip_with(
        F.slice(positions, 2, F.size(positions)),
        F.slice(positions, 1, F.greatest(F.size(positions) - 1, F.lit(0))),
        lambda after, at: F.least(after - at, F.lit(width)),
    )
    return F.aggregate(steps, F.lit(width).cast("long"), lambda total, x: total + x)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements. ``docs`` must not hold columns named as the measurements.

    Repeated words are found by hashing every window. Only texts in which a hash occurs twice sort
    their windows to find where.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.translate(body, SPACE, "")
    rows = docs.withColumns(
        {
            "_words": F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
            "_lines": F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACE, "") != ""),
            "word_chars": F.length(bare).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
            "n_exclamations": (F.length(body) - F.length(F.translate(body, "!", ""))).cast("long"),
            "n_upper": F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long"),
        }
    )
    rows = rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(
                F.size("_words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("_words", i, WINDOW)),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        }
    )
    rows = rows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    again = F.filter(
        F.transform(
            "_sorted",
            lambda x, i: F.when(
                (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"]), x["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    rows = rows.withColumn("_again", F.when(F.col("_sorted").isNotNull(), F.sort_array(again)))
    rows = rows.withColumn(
        "n_repeat_words",
        F.when(F.size("_again") > 0, _covered(F.col("_again"), WINDOW)).otherwise(F.lit(0).cast("long")),
    )
    return rows.drop("_words", "_lines", "_windows", "_sorted", "_again")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``fail_bits``, one bit per rule that the text fails."""
    bits = F.lit(0).cast("long")
    for i, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, text).withColumn("fail_bits", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule rejects."""
    failed = F.col("fail_bits").bitwiseAND(F.lit(mask(policy)).cast("long"))
    bit = {name: F.lit(1 << i).cast("long") for i, (name, _) in enumerate(RULES)}
    counts = rows.agg(
        *[F.count(F.when(failed.bitwiseAND(bit[r]) != 0, 1)).alias(f"fails_{r}") for r in POLICIES[policy]],
        *[F.count(F.when(failed == bit[r], 1)).alias(f"only_{r}") for r in POLICIES[policy]],
    )
    each = [F.struct(F.lit(r).alias("rule"), F.col(f"fails_{r}"), F.col(f"only_{r}")) for r in POLICIES[policy]]
    named = F.array(*[e.cast("struct<rule:string,n_failed:bigint,n_only:bigint>") for e in each])
    return counts.select(F.inline(named))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger row per document, with the verdicts of the base policy and of the current one."""
    rows = ledger(read(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", *MEASURES, "fail_bits", (~passes("base")).alias("base_failed"), passes("2").alias("kept")
    )
