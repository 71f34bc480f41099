"""Packing, archives, similarity, decontamination, passages and repeated bytes against brute force."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from churnlab.llm import decontamination, ngram_join, packing, repeated_bytes, web_archive
from churnlab.llm.corpus import work_folder


def prose(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Ünïcode Σ's 12, <|endoftext|>!", "x " * 5000, *(" ".join(prose(i, 40 * i)) for i in range(20))]
    rows = packing.pack_documents(frame(spark, texts), path, capacity=512).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 512))
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 512 and len(filled) <= -(-sum(filled.values()) // 512) + 1


def test_archives_round_trip_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nx", "<p>a</p>"]
    pages = [(i, f"http://www.example.com/{i % 2}?q= {i}", h) for i, h in enumerate(html)] + [(6, None, "last")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_folder(spark, "archive")
    index = web_archive.build_index(web_archive.write_archives(pages, folder, "2024-01-01T00:00:00Z"), folder)
    keys = pages.select(web_archive.capture_key(pages.url, pages.page_id).alias("key"))
    rows = {r["page_id"]: r for r in web_archive.fetch(keys, index).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: 0, 6: None}
    assert bytes(rows[4]["payload"]).decode() == html[4] and rows[3]["payload_bytes"] == len(html[0])
    assert web_archive.fetch(spark.createDataFrame([("com,nowhere)/ 1",)], "key string"), index).count() == 0


def test_links_match_all_pairs(spark):
    base = prose(1, 120)
    edited = [[*base[:k], "new", *base[k + 1 :]] for k in (0, 30, 60, 90)]
    texts = [None, "", "a b", "a b", *map(" ".join, [base, *edited, base, base[:60], prose(2, 100)])]
    grams = [frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))) for w in ((t or "").split() for t in texts)]
    rows = {r["doc_id"]: r for r in ngram_join.similar_texts(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(grams):
        others = {g for g in grams if g and g != own and len(g & own) >= 0.8 * len(g | own)}
        assert rows[i]["links"] == len(others)
    assert [rows[i]["class_id"] for i in range(len(texts))] == [0, 1, 2, 2, 4, 4, 4, 4, 4, 4, 10, 11]


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, None), (3, None), (4, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3, 4]


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMPARED", 4)
    base = prose(3, 200)
    texts = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 200, 10)]
    rows = ngram_join.similar_texts(frame(spark, texts)).collect()
    assert {(r["class_id"], r["links"]) for r in rows} == {(0, len(texts) - 1)}


def test_reparameterised_questions_are_found(spark):
    ask = "Then {a} bought {n} apples and later gave {m} of them to her brother {b} so how many apples remain for {a} now"
    texts = [
        "Well " + ask.format(a="Anna", b="Tom", n=12, m=5) + " and so on",
        ask.format(a="Anna", b="Tom", n=12, m=5).replace("for Anna", "for Tom"),
        " ".join(prose(5, 300)),
        None,
    ]
    benchmark = [(7, ask.format(a="Mary", b="Jack", n=30, m=7)), (8, None), (9, " ".join(prose(6, 30)))]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontamination.contaminated(frame(spark, texts), benchmark, share=0.9).collect()
    assert [(r["doc_id"], r["item_id"], r["verbatim"]) for r in found] == [(0, 7, False)]
    assert decontamination.clean_documents(frame(spark, texts), benchmark.limit(0)).count() == 4


def test_questions_with_one_odd_filler_are_found(spark):
    # Made-up questions: a name changed in one of two places, and two numbers that are equal by chance.
    names = "Today {a} sold seven red pens to a friend and kept the rest in a box that {b} had bought"
    numbers = "a farmer has {} apples and {} pears so how many fruits are there in all"
    texts = [names.format(a="Anna", b="Mary"), numbers.format(6, 7), numbers.format(5, 6), numbers.format(5, 5)]
    benchmark = [(1, names.format(a="Anna", b="Anna")), (2, numbers.format(5, 5))]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontamination.contaminated(frame(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in found) == [
        (0, 1, False),
        (1, 2, False),
        (2, 2, False),
        (3, 2, True),
    ]


def test_questions_with_few_literal_words_are_found_verbatim(spark):
    asked = ["What is 15 % of 80?", "Tom, Ann and Bob ran 5, 7 and 9 miles."]  # made up
    texts = [f"he asked: {asked[0]} and left", f"then {asked[1]} so", "What is 16 % of 80?", "Tom, Ann and Bob"]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = decontamination.contaminated(frame(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"], r["verbatim"]) for r in found) == [(0, 0, 1, True), (1, 1, 1, True)]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_of_repeated_strings_go(spark, seed):
    rnd = random.Random(seed)
    parts = [" ".join(prose(i, 60)) for i in range(6)] + ["ab" * 120, "é" * 90]
    texts = [None, "", *("".join(rnd.choices(parts, k=3))[rnd.randint(0, 90) :] for _ in range(25))]
    rows = {r["doc_id"]: r for r in repeated_bytes.without_repeats(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        assert rows[i]["kept"] == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert rows[i]["n_removed"] == gone.sum()
