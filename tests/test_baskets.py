"""Pairs of items in common baskets, huge baskets included."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ledgerline.operators import baskets


def purchases(spark, rows):
    return spark.createDataFrame(rows, "customerId string, storeId string, date timestamp_ntz, item string")


def test_split_baskets_count_every_pair_once(spark):
    day = dt.datetime(2024, 3, 4, 10)
    held = {("a", "s"): range(60), ("b", "s"): range(40, 75), ("c", "t"): [1, 50], ("d", "t"): [7]}
    rows = [(c, s, day, f"i{n}") for (c, s), items in held.items() for n in items] * 2
    together = Counter(p for items in held.values() for p in combinations(sorted(f"i{n}" for n in items), 2))
    found = baskets.pair_counts(baskets.basket_items(purchases(spark, rows)), block_items=8)
    assert {(r.item, r.companion): r.together for r in found.collect()} == together


def test_a_huge_basket_is_spread_over_many_keys(spark):
    items = spark.range(1000).select(F.lit("a").alias("customerId"), F.lit("s").alias("storeId"),
                                     F.lit(dt.datetime(2024, 3, 4)).alias("date"), F.format_string("i%05d", "id").alias("item"))
    found = baskets.bought_together(items)
    rows = {(r.item, r["rank"]): (r.companion, r.together) for r in found.where("item < 'i00003'").collect()}
    assert rows[("i00000", 1)] == ("i00001", 1) and rows[("i00002", 5)] == ("i00005", 1)
    assert len(rows) == 15
