"""Trade operators on the demo trades and on boundary cases."""

from __future__ import annotations

import json

import pytest

from ledgerline.operators import decode, tables, trades as Tr
from tests.builders import at, log_frame, trade, trade_row

DEMO = [  # symbol, industry, customer, shares, offsets
    ("ABC", "industry", "id", 5, [0, 11, 13]),
    ("CBA", "industry", "id", 5, [1, 2, 12, 14]),
    ("XZV", "industry", "id", 5, [3, 4, 5, 6, 7]),
    ("XZVAA", "industry", "id", 1, [8]),
    ("XZVBB", "industry2", "id2", 2, [9]),
    ("XZVCC", "industry2", "id2", 5, [10]),
]


@pytest.fixture(scope="module")
def demo(spark):
    rows = [trade_row(o, trade(s, i, c, n), at(o * 0.1)) for s, i, c, n, offs in DEMO for o in offs]
    trades = decode.decode_trades(log_frame(spark, rows))
    news = decode.decode_news(log_frame(spark, [
        (0, 0, at(-2), "industry", json.dumps({"industry": "industry", "news": "crolla tutto"})),
        (0, 1, at(-1), "industry", json.dumps({"industry": "industry", "news": "crolla tutto"}))]))
    names = tables.latest_customer_names(decode.decode_customer_names(log_frame(spark, [
        (0, 0, at(-5), "id", "marco"), (0, 1, at(-5), "id2", "paolo")])))
    return trades, news, names


def test_demo_volumes_and_ranks(demo):
    trades, _, _ = demo
    volumes = {r.symbol: r.shares for r in Tr.share_volume(trades).collect()}
    assert volumes == {"ABC": 15, "CBA": 20, "XZV": 25, "XZVAA": 1, "XZVBB": 2, "XZVCC": 5}
    top = {r.industry: [e.symbol for e in r.top] for r in Tr.top_symbols(Tr.share_volume(trades)).collect()}
    assert top == {"industry": ["XZV", "CBA", "ABC", "XZVAA"], "industry2": ["XZVCC", "XZVBB"]}
    literal = [r.symbol for r in Tr.top_symbols_as_written(Tr.share_volume(trades)).orderBy("rank").collect()]
    assert literal == ["XZVAA", "XZVBB", "XZVCC", "ABC", "CBA"]


def test_demo_messages(demo):
    trades, news, names = demo
    sessions = Tr.trade_sessions(trades)
    counts = {r.symbol: r["count"] for r in sessions.collect()}
    assert counts == {"ABC": 3, "CBA": 4, "XZV": 5, "XZVAA": 1, "XZVBB": 1, "XZVCC": 1}
    cust = {r.symbol: r.message for r in Tr.customer_session_messages(sessions, names).collect()}
    assert cust["ABC"] == "customer marco with summary TransactionSummary(id,ABC,industry,3,,)"
    msgs = {r.symbol: r.message for r in Tr.news_session_messages(sessions, news).collect()}
    assert msgs["ABC"] == "3 shares purchased ABC related news FinancialNews(industry,crolla tutto)"
    assert msgs["XZVBB"] == "1 shares purchased XZVBB related news null"


def test_unknown_customer_keeps_its_row(spark, demo):
    trades, _, _ = demo
    empty = spark.createDataFrame([], "customerId string, name string")
    out = Tr.customer_session_messages(Tr.trade_sessions(trades), empty).collect()
    assert len(out) == 6 and all(r.message.startswith("customer null with") for r in out)


def test_first_seen_industry_and_sells_add(spark):
    rows = [trade_row(0, trade("S", "a", "c", 5, purchase=True), at(0)),
            trade_row(1, trade("S", "b", "c", 3), at(1))]
    vol = Tr.share_volume(decode.decode_trades(log_frame(spark, rows))).collect()
    assert [(r.shares, r.industry) for r in vol] == [(8, "a")]


def _sessions(spark, seconds, **kw):
    rows = [trade_row(i, trade("S", "a", "c", 1), at(s)) for i, s in enumerate(seconds)]
    out = Tr.trade_sessions(decode.decode_trades(log_frame(spark, rows)), **kw).collect()
    return sorted(r["count"] for r in out)


def test_session_gap_is_inclusive(spark):
    assert _sessions(spark, [0, 20, 40.001]) == [1, 2]


def test_late_trade_merges_sessions(spark):
    assert _sessions(spark, [0, 40, 20]) == [3]


def test_sessions_split_by_hour_match_whole_group_sessions(spark):
    # Trades every 9 s to 31 s around tiny 60 s chunks, so sessions cross chunk
    # borders many times; the chunked plan must equal plain sessionization.
    import random
    rnd = random.Random(7)
    t, seconds = 0.0, []
    for _ in range(300):
        t += rnd.choice([0, 3, 9, 19, 20, 21, 31, 45])
        seconds.append(t)
    got = _sessions(spark, seconds, chunk_seconds=60)
    assert _sessions(spark, seconds, chunk_seconds=15) == got
    ordered, want, count = sorted(seconds), [], 1
    for a, b in zip(ordered, ordered[1:]):
        if b - a > 20:
            want.append(count)
            count = 0
        count += 1
    want.append(count)
    assert got == sorted(want)


def test_top_five_tie_goes_to_the_smaller_symbol(spark):
    rows = [trade_row(i, trade(sym, "ind", "c", 10), at(i)) for i, sym in enumerate("GFEDCBA")]
    top = Tr.top_symbols(Tr.share_volume(decode.decode_trades(log_frame(spark, rows)))).collect()
    assert [e.symbol for e in top[0].top] == ["A", "B", "C", "D", "E"]


def test_news_as_of_session_end_follows_deletions(spark):
    news = decode.decode_news(log_frame(spark, [
        (0, 0, at(10), "ind", json.dumps({"industry": "ind", "news": "n1"})),
        (0, 1, at(30), "ind", None)]))
    sessions = spark.createDataFrame(
        [("c", s, "ind", at(e), at(e), 1) for s, e in [("A", 5), ("B", 10), ("C", 35)]],
        "customerId string, symbol string, industry string, sessionStart timestamp, "
        "sessionEnd timestamp, count bigint")
    got = {r.symbol: r.news for r in Tr.with_news_as_of(sessions, news, chunk_seconds=7).collect()}
    assert got == {"A": None, "B": "n1", "C": None}


def test_latest_by_key_drops_deleted_keys(spark):
    changes = decode.decode_customer_names(log_frame(spark, [
        (0, 0, at(0), "k", "a"), (0, 1, at(1), "k", "b"), (0, 2, at(2), "k", None),
        (1, 0, at(0), "j", ""), (1, 5, at(5), "j", None), (1, 9, at(9), "j", "back")]))
    assert {r.customerId: r.name for r in tables.latest_customer_names(changes).collect()} == {"j": "back"}


def test_top_five_after_every_trade_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    symbols = [f"S{i}" for i in range(9)]
    home = {s: ("a" if i % 3 else "b") for i, s in enumerate(symbols)}
    rows, trades_in_order = [], []
    for o in range(120):
        sym = rnd.choice(symbols)
        shares = rnd.choice([0, 1, 5, 20, 100])
        # Some trades give the symbol another industry; its first-seen one counts.
        industry = home[sym] if rnd.random() > 0.1 else "other"
        p = rnd.randint(0, 1)
        rows.append(trade_row(o, trade(sym, industry, "c", shares), at(o), partition=p))
        trades_in_order.append((o, p, sym, shares, industry))
    trades = decode.decode_trades(log_frame(spark, rows))
    got = {(r.partition, r.offset): (r.industry, [(e.symbol, e.shares) for e in r.top])
           for r in Tr.top_symbols_updates(trades, chunk_offsets=16).collect()}
    first, totals, want = {}, {}, {}
    for o, p, sym, shares, industry in trades_in_order:
        first.setdefault(sym, industry)
        totals[sym] = totals.get(sym, 0) + shares
        ind = first[sym]
        ranked = sorted(((s, v) for s, v in totals.items() if first[s] == ind), key=lambda kv: (-kv[1], kv[0]))
        want[(p, o)] = (ind, ranked[:5])
    assert got == want


def test_last_update_per_industry_is_the_final_top_five(spark, sf001):
    from pyspark.sql import functions as F
    from ledgerline.plans import trades as plans
    updates = plans.top_symbols_updates(spark, sf001)
    last = (updates.groupBy("industry")
            .agg(F.max_by("top", F.struct("offset", "partition")).alias("top")).collect())
    final = {r.industry: [tuple(e) for e in r.top] for r in plans.top_symbols(spark, sf001).collect()}
    assert {r.industry: [tuple(e) for e in r.top] for r in last} == final
    assert updates.count() == plans.decode_trades(spark, sf001).count()
