"""Property checks over generated inputs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import decode, encode, purchases as P, sales, trades as Tr
from tests.builders import T, iso, log_frame, purchase, trade, trade_row

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
prices = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("99999"), places=4)


@SETTINGS
@given(st.lists(st.tuples(texts, texts, prices, st.integers(-3, 40),
                          st.integers(0, 10 ** 9)), min_size=1, max_size=15))
def test_encode_then_decode_gives_the_masked_rows(spark, rows):
    # Invented purchases; only the round trip is checked.
    logs = []
    for i, (customer, item, price, qty, micros) in enumerate(rows):
        date = T + dt.timedelta(microseconds=micros)
        payload = json.dumps(purchase(customer, item=item, quantity=qty, date=iso(date))).replace(
            '"price": 1000', f'"price": {price}')
        logs.append((0, i, T, json.dumps({"customerId": customer, "date": iso(date)}), payload))
    masked = P.masked_columns(P.mask_purchases(decode.decode_purchases(log_frame(spark, logs))))
    relog = encode.encode_masked_purchases(masked).selectExpr(
        "partition", "offset", "timestamp'2024-01-01 00:00:00' AS timestamp", "key", "value")
    assert sorted(P.masked_columns(decode.decode_purchases(relog)).collect()) == sorted(masked.collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["A", "B"]),
                          st.integers(0, 400)), min_size=1, max_size=40))
def test_session_counts_add_up_to_the_trades(spark, events):
    rows = [trade_row(i, trade(sym, "ind", cust, 1), T + dt.timedelta(seconds=s))
            for i, (cust, sym, s) in enumerate(events)]
    sessions = Tr.trade_sessions(decode.decode_trades(log_frame(spark, rows)), chunk_seconds=30).collect()
    assert sum(r["count"] for r in sessions) == len(events)
    by_group = {}
    for r in sessions:
        by_group.setdefault((r.customerId, r.symbol), []).append((r.sessionStart, r.sessionEnd))
    for spans in by_group.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert (s2 - e1).total_seconds() > 20


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1", "1.0", "1.00", "1.9", "1.1", "0.5"]),
                          st.decimals(min_value=0, max_value=10 ** 6, places=2)), min_size=1, max_size=20))
def test_routes_are_disjoint_and_cover_the_sales(spark, items):
    rows = [(0, i, T, None, json.dumps({"currency": 0, "totalSale": 0, "numberCases": 1, "beeType": "x"})
             .replace('"currency": 0', f'"currency": {rate}').replace('"totalSale": 0', f'"totalSale": {total}'))
            for i, (rate, total) in enumerate(items)]
    routed = sales.route_sales(decode.decode_beer_sales(log_frame(spark, rows))).collect()
    assert sorted(r.offset for r in routed) == list(range(len(items)))
    for r in routed:
        rate, total = items[r.offset]
        if Decimal(rate) == 1:
            assert r.route == "domestic" and r.totalSale == Decimal(total)
        else:
            assert r.route == "international" and r.totalSale == Decimal(total) * Decimal(rate)
            assert r.currency == 1


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["steel", "banks", "Steel"]), st.one_of(st.none(), texts),
                          texts), min_size=1, max_size=15))
def test_news_changes_round_trip_with_tombstones(spark, changes):
    # Invented news changes; None stands for a deletion.
    rows = [(0, i, T, key, None if body is None else json.dumps({"industry": industry, "news": body},
                                                                 ensure_ascii=False))
            for i, (key, body, industry) in enumerate(changes)]
    news = decode.decode_news(log_frame(spark, rows))
    encoded = encode.encode_news_changes(news).selectExpr(
        "partition", "offset", "timestamp'2024-01-01 00:00:00' AS timestamp", "key", "value")
    back = decode.decode_news(encoded).drop("timestamp")
    assert sorted(back.collect()) == sorted(news.drop("timestamp").collect())
    assert news.count() == len(changes)
