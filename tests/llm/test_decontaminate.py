"""Benchmark leaks against plain BM25 scores and planted items."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from ledgerline.llm import decontaminate as leaks
from tests.llm.builders import SCHEMA, documents, prose

ITEMS = [(i, f"{prose(100 + i, 8 + i % 30)}? {prose(200 + i, 4 + i % 5)}.") for i in range(150)]


def test_search_equals_plain_bm25():
    index = leaks.ItemIndex(ITEMS)
    split = [leaks.words_of(text.split()) for _, text in ITEMS]
    mean = sum(map(len, split)) / len(split)
    frequency = Counter(w for words in split for w in set(words))

    def score(query, words):
        return sum(math.log(1 + (len(split) - frequency[w] + .5) / (frequency[w] + .5)) * words.count(w) * 2.2
                   / (words.count(w) + 1.2 * (.25 + .75 * len(words) / mean)) for w in set(query) & set(words))

    for seed in range(40):
        query = prose(seed, 30).split() + split[seed][:len(split[seed]) * (seed % 5) // 4]
        terms = np.unique([index.terms[w] for w in query])
        found = {index.ids[place]: value for place, value in index.search(terms[terms > 0], 0.3)}
        plain = {i: score(query, words) / score(words, words) for i, words in enumerate(split)}
        assert set(found) == {i for i, s in plain.items() if s >= 0.3}
        assert all(abs(found[i] - plain[i]) < 1e-9 for i in found)


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    texts = [prose(i, 400) for i in range(30)]
    texts += [f"{prose(i, 37 * i)} {ITEMS[i][1].upper()} {prose(i + 1, 90)}" for i in range(30)]
    texts += [ITEMS[3][1], ITEMS[4][1].split("?")[0] + " " + prose(9, 50), "", None]
    items = spark.createDataFrame([*ITEMS, (None, "x"), (999, None), (998, "")], "item_id long, text string")
    found = leaks.benchmark_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(30 + i, i) for i in range(30)} | {(60, 3)}


def test_odd_rows(spark):
    empty, no_items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks.benchmark_leaks(empty, items).count() == 0
    assert leaks.benchmark_leaks(documents(spark, ["a b"]), no_items).count() == 0
    rows = [(None, ITEMS[5][1], None, None, 0), (7, ITEMS[5][1], None, None, 0), (7, ITEMS[5][1], None, None, 0)]
    found = leaks.benchmark_leaks(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as item_id"), items)
    assert sorted(str((r.doc_id, r.item_id)) for r in found.collect()) == ["(7, 5)", "(7, 5)", "(None, 5)"]
