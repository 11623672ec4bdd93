"""Chunked running totals and forward fills equal their whole-key versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.operators import sequences


def test_running_total_across_chunks_with_a_hot_key(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}", i, rnd.randint(-5, 50))
            for i in range(500)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = sequences.running_total(df, ["k"], ["o"], "v", F.floor(F.col("o") / 7), "total")
    running, want = {}, {}
    for k, o, v in rows:
        running[k] = running.get(k, 0) + v
        want[o] = running[k]
    assert {r.o: r.total for r in out.collect()} == want


def test_fill_forward_across_empty_chunks(spark):
    rows = [("a", 0, 1), ("a", 1, None), ("a", 50, None), ("a", 51, 7), ("a", 90, None),
            ("b", 3, None), ("b", 4, 2), ("b", 200, None)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = sequences.fill_forward(df, ["k"], ["o"], "v", F.floor(F.col("o") / 10), "f")
    got = {(r.k, r.o): r.f for r in out.collect()}
    assert got == {("a", 0): 1, ("a", 1): 1, ("a", 50): 1, ("a", 51): 7, ("a", 90): 7,
                   ("b", 3): None, ("b", 4): 2, ("b", 200): 2}
