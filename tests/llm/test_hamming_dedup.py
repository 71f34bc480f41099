"""Near-duplicate groups against a comparison of all pairs. The texts are made up for the tests."""

import random
import re

from churnlab.llm import hamming_dedup as dedup


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^ \t\n\x0b\f\r]+", lower)
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {doc_id: doc_id for doc_id in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if g == high else g for doc_id, g in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in texts}


def groups_of(spark, texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, label string")
    rows = dedup.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    template = draw.choices(words, k=120)
    texts = {0: None, 1: "", 2: " \n ", 3: "One two", 4: "one TWO", 5: "É two", 6: "é two", 7: "w " * 40_000, 8: "w w w"}
    for doc_id in range(10, 260):
        copy = list(template)
        for place in draw.sample(range(120), draw.randrange(14)):
            copy[place] = draw.choice(words)
        texts[doc_id] = " ".join(copy)
    for doc_id in range(260, 300):
        texts[doc_id] = " ".join(draw.choices(words, k=draw.randrange(1, 60)))
    expected = plain_groups(texts)
    assert len({group for _, group in expected.values()}) > 60
    assert groups_of(spark, texts) == expected


def test_signatures_within_the_radius_share_a_key(spark):
    radius = dedup.radius_for(0.85)
    assert dedup.SYMBOLS >= 2 * (radius // 2 + 1) > radius
    assert dedup.radius_for(0.85, 0.99) < radius > dedup.radius_for(0.95)


def test_no_documents(spark):
    assert dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
