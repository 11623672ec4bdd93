"""Hard negatives against a brute-force search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, is_anchor):
    """The expected result, by scoring every row against every anchor."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for own, vector, label in usable:
        if not is_anchor(own):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, v, other in usable if i != own)
        for less, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [(i, -s) for s, i, same in scores if not same and 30 * -less <= 100 * -s <= 90 * -less]
            found += [(own, positive, rank, i, -less, s) for rank, (i, s) in enumerate(fits[:10], 1)]
    return sorted(found)


def float32(values):
    return [float(x) for x in np.float32(values)]


def vectors(count, seed, size=8, labels=3):
    """Random vectors around a few centres, a third of them copies of one vector."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.5) for _ in range(size)] for _ in range(5)]
    return [(i, float32(centres[0] if i % 3 == 0 else [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]),
             rng.randrange(labels)) for i in range(count)]


def result(spark, rows, every=20):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % every == 0).collect()))


def test_matches_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", (300, 400))
    rows = vectors(1500, seed=1)
    expected = plain_negatives(rows, lambda i: i % 20 == 0)
    assert len(expected) > 1000
    assert result(spark, rows) == expected


def test_tree_search_matches_brute_force_and_skips_boxes():
    rng = np.random.default_rng(2)
    centres = rng.integers(-400, 400, (40, 4))
    points = (centres[rng.integers(0, 40, 20_000)] + rng.integers(-9, 9, (20_000, 4))).astype(float)
    labels = rng.integers(0, 3, 20_000)
    tree = hard_negatives.PackedTree(np.arange(20_000), labels, points)
    assert len(tree.levels) == 2
    seen = []
    tree.vectors = type("Counted", (), {"__getitem__": lambda self, rows: seen.append(rows) or points_in_order[rows]})()
    points_in_order = points[tree.ids]
    for own in range(0, 20_000, 400):
        scores = points @ points[own]
        ranges = [(-(1 << 62), 1 << 62), (int(scores.max() * 0.3), int(scores.max() * 0.5))]
        for same in (True, False):
            found = tree.search(own, labels[own], points[own], same, ranges, 10)
            for (low, high), best in zip(ranges, found):
                fits = np.flatnonzero(((labels == labels[own]) == same) & (scores >= low) & (scores <= high)
                                      & (np.arange(20_000) != own))
                assert best == sorted((-scores[i], i) for i in fits)[:10]
    assert len(seen) < 0.7 * 100 * len(tree.starts)


def test_odd_rows(spark):
    assert result(spark, []) == []
    rows = vectors(60, seed=3) + [(100, None, 1), (101, [], 1), (102, [0.5, None], 1), (103, [float("nan")] * 8, 1),
                                  (104, [float("inf")] * 8, 1), (105, [0.5] * 8, None), (106, [0.9, 0.8], 2),
                                  (107, [4000.0] * 8, 0), (120, [-4000.0] * 8, 0), (140, [0.0] * 8, 0)]
    expected = plain_negatives(rows, lambda i: i % 20 == 0)
    assert result(spark, [*rows, rows[0], rows[5], (None, [0.5] * 8, 1)]) == expected
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as shard", "2 as score", "3 as ranges", "4 as rank")
    again = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, again.collect())) == expected
