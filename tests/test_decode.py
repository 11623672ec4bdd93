"""Strict decoding: what is accepted, what is quarantined and why."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.operators import decode, encode, purchases as P
from tests.builders import at, iso, log_frame, purchase, purchase_row, trade, trade_row, T


def _split(spark, rows, check=decode.check_purchases):
    checked = check(log_frame(spark, rows)).collect()
    return {r.offset: r.reason for r in checked}


def test_purchase_rejects_name_the_problem(spark):
    good = purchase()
    numeric_date = dict(good, date=1709833221000)
    quoted_qty = dict(good, quantity="2")
    missing = {k: v for k, v in good.items() if k != "storeId"}
    null_price = dict(good, price=None)
    huge_qty = dict(good, quantity=3000000000)
    rows = [purchase_row(0, json.dumps(good)[:-5]),
            purchase_row(1, numeric_date), purchase_row(2, quoted_qty),
            purchase_row(3, missing), purchase_row(4, null_price), purchase_row(5, huge_qty),
            purchase_row(6, None), purchase_row(7, "[1, 2]")]
    reasons = _split(spark, rows)
    assert reasons == {0: "broken JSON", 1: "date is not a local date-time string",
                       2: "quantity is not an integer within 32 bits", 3: "missing storeId",
                       4: "null price", 5: "quantity is not an integer within 32 bits",
                       6: "null value", 7: "not a JSON object"}


def test_extra_fields_and_short_dates_are_accepted(spark):
    rows = [purchase_row(0, dict(purchase(), loyaltyTier="gold")),
            purchase_row(1, purchase(date="2024-01-01T10:15")),
            purchase_row(2, purchase(date="2024-01-01T10:15:30.123456789"))]
    decoded = {r.offset: r for r in decode.decode_purchases(log_frame(spark, rows)).collect()}
    assert set(decoded) == {0, 1, 2}
    assert decoded[1].date.isoformat() == "2024-01-01T10:15:00"
    assert decoded[2].date.microsecond == 123456


def test_price_rounds_half_up_and_text_is_kept(spark):
    rows = [purchase_row(0, purchase(price=1.23455, customer=" Ünï  ", department="Coffee "))]
    row = decode.decode_purchases(log_frame(spark, rows)).collect()[0]
    assert row.price == Decimal("1.2346")
    assert row.customerId == " Ünï  " and row.department == "Coffee "


def test_key_fields_are_null_when_key_is_absent_or_malformed(spark):
    rows = [(0, 0, at(0), None, json.dumps(purchase())),
            (0, 1, at(1), '{"customerId": 7, "date": "2024-01-01T12:00"}', json.dumps(purchase()))]
    out = {r.offset: r for r in decode.decode_purchases(log_frame(spark, rows)).collect()}
    assert out[0].keyCustomerId is None and out[0].keyDate is None
    assert out[1].keyCustomerId is None and out[1].keyDate == T


def test_encode_then_decode_is_identity(spark):
    rows = [purchase_row(i, purchase(price=p, date=d)) for i, (p, d) in enumerate(
        [(12.5, "2024-01-01T10:15"), (3.3333, "2024-01-01T10:15:30.5"), (1000, iso(T))])]
    masked = P.masked_columns(P.mask_purchases(decode.decode_purchases(log_frame(spark, rows))))
    encoded = encode.encode_masked_purchases(masked)
    relog = encoded.selectExpr("partition", "offset", "timestamp'2024-01-01 00:00:00' AS timestamp", "key", "value")
    back = P.masked_columns(decode.decode_purchases(relog))
    assert sorted(back.collect()) == sorted(masked.collect())


def test_trades_reject_wrong_kinds(spark):
    good = trade("ABC", "industry", "id", 5)
    rows = [trade_row(0, good, at(0)), trade_row(1, dict(good, purchase="false"), at(1)),
            trade_row(2, dict(good, shares=2 ** 31), at(2)), trade_row(3, dict(good, price="1.0"), at(3))]
    reasons = _split(spark, rows, decode.check_trades)
    assert reasons[0] is None
    assert all(reasons[i] is not None for i in (1, 2, 3))


def test_trade_encoding_round_trips(spark):
    rows = [trade_row(i, trade("S%d" % i, "ind", "c", 10 + i, price=1.5 + i), at(i)) for i in range(3)]
    trades = decode.decode_trades(log_frame(spark, rows))
    enc = encode.encode_trade_records(trades).selectExpr(
        "partition", "offset", "timestamp'2024-01-01 00:00:00' AS timestamp", "key", "value")
    back = decode.decode_trades(enc).drop("eventTime")
    assert sorted(back.collect()) == sorted(trades.drop("eventTime").collect())


def test_news_deletions_stay_tombstones(spark):
    rows = [(0, 0, at(0), "steel", json.dumps({"industry": "Steel", "news": "up €"})),
            (0, 1, at(1), "steel", None),
            (0, 2, at(2), "steel", '{"industry": "steel"}')]
    news = decode.decode_news(log_frame(spark, rows))
    assert [(r.offset, r.deleted, r.newsIndustry) for r in news.orderBy("offset").collect()] == [
        (0, False, "Steel"), (1, True, None)]
    enc = encode.encode_news_changes(news).orderBy("offset").collect()
    assert enc[1].value is None and json.loads(enc[0].value) == {"industry": "Steel", "news": "up €"}


def test_order_requests(spark):
    rows = [(at(0), '{"customerId":123,"items":[1,2,3]}'), (at(1), '{"customerId":1,"items":[]}'),
            (at(2), '{ "customerId" : 5 ,\n "items" : [1, 23], "x": 1}'),
            (at(3), '{"customerId":"5","items":[1]}'), (at(4), '{"customerId":5,"items":[1.5]}'),
            (at(5), '{"customerId":5}'), (at(6), '{"customerId":5,"items":null}'), (at(7), '{oops')]
    df = spark.createDataFrame(rows, "received_at timestamp, body string")
    ok = decode.decode_order_requests(df).orderBy("received_at").collect()
    assert [r.items for r in ok] == [[1, 2, 3], [], [1, 23]]
    assert decode.order_request_rejects(df).count() == 5


@pytest.mark.parametrize("extra", [" x", "{}", ',{"a":1}', "}", "]", '],"', ' "'])
def test_text_after_the_object_is_rejected(spark, extra):
    body = '{"customerId":1,"items":[1]}'
    rows = [(None, body), (None, body + extra), (None, f" {body}\n")]
    requests = spark.createDataFrame(rows, schemas.ORDER_REQUEST_LOG)
    assert decode.decode_order_requests(requests).count() == 2
    assert [r.body for r in decode.order_request_rejects(requests).collect()] == [body + extra]


def test_generated_code_is_small_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes, however often they run."""
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    log = log_frame(spark, [purchase_row(0, purchase())])
    for checked in (decode.check_purchases(log), decode.decode_purchases(log)):
        code = debug.codegenString(checked._jdf.queryExecution().executedPlan())
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000


def test_rejects_and_wanted_purchases_share_a_table(spark):
    rows = [purchase_row(0, purchase(price=1.5, quantity=1)), purchase_row(1, purchase(price=500, quantity=1)),
            purchase_row(2, "{")]
    kept = decode.rejected_or(decode.check_purchases(log_frame(spark, rows)), P.spend() > 100, decode.PURCHASE_ROW)
    assert {r.offset: (r.value, r.reason) for r in kept.collect()} == {1: (None, None), 2: ("{", "broken JSON")}
    assert [r.price for r in decode.accepted(kept, decode.PURCHASE_ROW).collect()] == [500]
    assert [r.value for r in decode.rejected(kept, decode.REJECT_ROW).collect()] == ["{"]
