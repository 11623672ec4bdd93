"""Gains of share sales against a plain first-in, first-out queue."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

from ledgerline.operators import gains
from ledgerline.plans import trades as plans
from tests.builders import at
from tests.compare import diff, spark_rows


def queue_gains(trades) -> Counter:
    rows, held = Counter(), defaultdict(deque)
    for t in sorted(trades, key=lambda t: (t.eventTime, t.offset, t.partition, t.purchase, t.shares, t.price)):
        lots, left, lot = held[t.customerId, t.symbol], t.shares, 0
        if t.shares > 0 and t.purchase:
            lots.append([t.shares, t.eventTime, t.price])
        while left > 0 and not t.purchase:
            lot += 1
            count, bought_at, price = lots[0] if lots else (left, None, None)
            used = min(left, count)
            left -= used
            if lots:
                lots[0][0] -= used
                if not lots[0][0]:
                    lots.popleft()
            cost = None if price is None else used * price
            rows[t.partition, t.offset, lot, t.customerId, t.symbol, t.eventTime, bought_at, used, used * t.price, cost,
                 None if cost is None else used * t.price - cost] += 1
    return rows


def compare(trades, found):
    got, want = spark_rows(found), queue_gains(trades.collect())
    normal = Counter()
    for row, count in want.items():
        normal[tuple(v.normalize() if hasattr(v, "normalize") and v == v.to_integral() else v for v in row)] += count
    assert got == normal, diff(got, normal)
    return got


def test_chunks_of_any_width_match_a_queue(spark):
    rng = random.Random(3)
    rows = [(n % 3, n // 3, at(rng.randrange(400)), rng.choice("ab"), rng.choice("xxy"), rng.random() < 0.55,
             rng.choice([0, -2, 1, 3, 7, 40]), rng.randrange(1, 50)) for n in range(400)]
    rows += rows[:25]  # repeated records count again
    trades = spark.createDataFrame(rows, "partition int, offset long, eventTime timestamp, customerId string, symbol string, "
                                         "purchase boolean, shares int, price int").withColumn(
        "price", plans.F.col("price").cast("decimal(18,4)"))
    for seconds, shares in ((3600, gains.CHUNK_SHARES), (7, 5)):
        found = gains.priced_gains(gains.match_ranges(gains.share_ranges(trades, seconds), shares))
        assert any(row[6] is None for row in compare(trades, found))


def test_whole_logs_match_a_queue(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        compare(plans.decode_trades(spark, data_dir), plans.realized_gains(spark, data_dir))
