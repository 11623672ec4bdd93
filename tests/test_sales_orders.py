"""Beer sale repair, routing and conversion; order events."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerline.operators import decode, orders, sales
from tests.builders import log_frame

EPOCH = dt.datetime(1970, 1, 1)


def ms(n):
    return EPOCH + dt.timedelta(milliseconds=n)


def sale(rate, total=100, cases=1, kind="ipa"):
    return json.dumps({"currency": rate, "totalSale": total, "numberCases": cases, "beeType": kind})


def test_routes_and_conversion(spark):
    log = log_frame(spark, [(0, 0, ms(1000), "PO-1", sale(1.00)), (0, 1, ms(2000), None, sale(1.9)),
                            (0, 2, ms(3000), "PO-3", '{"currency":"EUR","totalSale":1,"numberCases":1,"beeType":"x"}')])
    routed = {r.offset: r for r in sales.route_sales(decode.decode_beer_sales(log)).collect()}
    assert set(routed) == {0, 1}
    assert routed[0].route == "domestic" and routed[0].totalSale == Decimal(100)
    assert routed[1].route == "international" and routed[1].totalSale == Decimal(190)
    assert routed[1].currency == Decimal(1) and routed[1].key is None


def test_negative_times_take_the_previous_valid_time(spark):
    log = log_frame(spark, [(0, 0, ms(-1), None, sale(1)), (0, 1, ms(1000), None, sale(1)),
                            (0, 2, ms(-1), None, sale(1)), (0, 3, ms(-1), None, sale(1)),
                            (0, 4, ms(3000), None, sale(1))])
    repaired = {r.offset: r.eventTime for r in sales.repair_timestamps(log).collect()}
    assert repaired == {1: ms(1000), 2: ms(1000), 3: ms(1000), 4: ms(3000)}
    assert [r.offset for r in sales.unrepairable_records(log).collect()] == [0]


def test_repair_across_offset_chunks_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows, last, want = [], {}, {}
    for p in range(3):
        for o in range(0, 400, rnd.choice([1, 2, 3])):
            valid = rnd.random() > 0.4
            t = ms(o * 10 + p) if valid else ms(-1)
            rows.append((p, o, t, None, sale(1)))
            if valid:
                last[p] = t
            if p in last:
                want[(p, o)] = last[p]
    got = sales.with_repaired_time(log_frame(spark, rows), chunk_offsets=16).where("eventTime is not null")
    assert {(r.partition, r.offset): r.eventTime for r in got.collect()} == want


def test_order_events_join_items_without_separator(spark):
    req = spark.createDataFrame([(EPOCH, 1, [1, 23]), (EPOCH, 2, [12, 3]), (EPOCH, 3, [])],
                                "received_at timestamp, customerId bigint, items array<bigint>")
    assert [r.value for r in orders.order_events(req).collect()] == ["123", "123", ""]
    assert {r.id for r in orders.order_events(req).collect()} == {"1"}


def test_named_rates_make_euro_and_pound_one_currency(spark):
    row = spark.range(1).select(sales.currency_rate("dollars").alias("d"), sales.currency_rate("euros").alias("e"),
                                sales.currency_rate("pounds").alias("p")).collect()[0]
    assert row.d == Decimal(1) and row.e == row.p == Decimal("1.9")
