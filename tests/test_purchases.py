"""Purchase operators on the demo purchases and on boundary cases."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from ledgerline.operators import decode, purchases as P
from tests.builders import at, log_frame, purchase, purchase_row, T

DEMO = [  # offset, customer, department, employee, price, date
    (0, "id", "Coffee", "emploeeId", 1000, T),
    (1, "id", "Coffee", "emploeeId", 1000, T),
    (2, "id3", "Electronics", "emploeeId", 1000, T),
    (3, "id3", "Electronics", "emploeeId", 2000, T),
    (4, "id5", "department", "emploeeId", 10, T),
    (5, "id5", "department", "emploeeId", 10, T),
    (6, "id4", "Electronics", "0000", 1000, T),
    (7, "id2", "Coffee", "emploeeId", 100, T),
    (8, "id2", "Electronics", "emploeeId", 1000, at(-1)),
]


@pytest.fixture(scope="module")
def demo_masked(spark):
    rows = [purchase_row(o, purchase(c, d, e, p, date=t), timestamp=at(o)) for o, c, d, e, p, t in DEMO]
    return P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))


def test_demo_feeds(demo_masked):
    masked = demo_masked.collect()
    assert len(masked) == 7
    assert {r.cardNumber for r in masked} == {"XXXXXXX"}
    branches = P.department_branches(demo_masked).collect()
    assert sorted(r.branch for r in branches) == ["coffee"] * 3 + ["electronics"] * 4
    audit = P.employee_audit(P.employee_purchases(demo_masked)).collect()
    assert [(r.date, r.employeeId, r.item) for r in audit] == [(T, "0000", "book")]


def test_demo_correlation_keeps_coffee_time_first(demo_masked):
    pairs = P.correlate_purchases(P.department_branches(demo_masked)).collect()
    assert [(r.customerId, r.totalAmount, r.firstPurchaseTime, r.secondPurchaseTime) for r in pairs] == [
        ("id2", Decimal("2200.0000"), T, at(-1))]


def test_demo_rewards_follow_arrival_not_event_time(demo_masked):
    want = {0: 2000, 1: 4000, 2: 2000, 3: 6000, 6: 2000, 7: 200, 8: 2200}
    rows = {r.offset: r.totalRewardPoints for r in P.running_rewards(demo_masked, chunk_seconds=1).collect()}
    assert rows == want


def test_demo_balances(spark, demo_masked):
    known = spark.createDataFrame([("id5",), ("id",)], "customerId string")
    balances = {r.customerId: r.points for r in P.reward_balances(demo_masked, known).collect()}
    assert balances["id"] == 4000 and balances["id5"] == 0


def test_transactions_carry_customer_as_item(spark):
    rows = [purchase_row(0, purchase("id", "department", price=1000, quantity=2))]
    out = P.to_transactions(decode.decode_purchases(log_frame(spark, rows))).collect()
    assert [(r.item, r.price) for r in out] == [("id", Decimal("1000.0000"))]


def test_spend_threshold_is_strict(spark):
    exactly_100 = json.dumps(purchase(quantity=1)).replace('"price": 1000', '"price": 100.00')
    rows = [purchase_row(0, exactly_100),
            purchase_row(1, purchase(price=100.01, quantity=1)),
            purchase_row(2, purchase(price=100, quantity=1))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows))).collect()
    assert [r.offset for r in masked] == [1]


def test_flagged_employee_under_threshold_is_not_audited(spark):
    rows = [purchase_row(0, purchase(employee="0000", price=50, quantity=1))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    assert P.employee_audit(P.employee_purchases(masked)).count() == 0


def test_lower_case_department_goes_to_no_branch(spark):
    rows = [purchase_row(0, purchase(department="coffee"))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    assert masked.count() == 1
    assert P.department_branches(masked).count() == 0


def test_rewards_truncate_each_purchase_and_use_64_bits(spark):
    rows = [purchase_row(0, purchase(price=100.99, quantity=1)),
            purchase_row(1, purchase(price=100.99, quantity=1)),
            purchase_row(2, purchase("big", price=2000000000, quantity=1)),
            purchase_row(3, purchase("big", price=2000000000, quantity=1))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    totals = {r.offset: r.totalRewardPoints for r in P.running_rewards(masked).collect()}
    assert totals == {0: 100, 1: 200, 2: 2000000000, 3: 4000000000}


def test_correlation_window_is_inclusive_to_the_millisecond(spark):
    rows = [purchase_row(0, purchase("c", "Coffee", date=T)),
            purchase_row(1, purchase("c", "Electronics", date=at(-25))),
            purchase_row(2, purchase("c", "Electronics", date=at(25))),
            purchase_row(3, purchase("c", "Electronics", date=at(25.001)))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    pairs = P.correlate_purchases(P.department_branches(masked)).collect()
    assert sorted(r.electronicsOffset for r in pairs) == [1, 2]


def test_correlation_emits_every_pair(spark):
    rows = [purchase_row(0, purchase("c", "Coffee", date=T)),
            purchase_row(1, purchase("c", "Coffee", date=at(3))),
            purchase_row(2, purchase("c", "Electronics", date=at(5))),
            purchase_row(3, purchase("c", "Electronics", date=at(9)))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    assert P.correlate_purchases(P.department_branches(masked)).count() == 4


def test_correlation_matches_brute_force_on_a_hot_customer(spark):
    # One customer with many purchases spread over bucket borders.
    rows = []
    for i in range(60):
        dept = "Coffee" if i % 3 else "Electronics"
        rows.append(purchase_row(i, purchase("hot", dept, date=at(i * 7.3))))
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    branches = P.department_branches(masked)
    got = sorted((r.coffeeOffset, r.electronicsOffset)
                 for r in P.correlate_purchases(branches).collect())
    assert got == sorted((r.coffeeOffset, r.electronicsOffset)
                         for r in P.correlate_purchases(branches).collect())
    times = {i: round(i * 7.3 * 1000) for i in range(60)}
    want = sorted((c, e) for c in range(60) if c % 3 for e in range(60) if not e % 3
                  if abs(times[e] - times[c]) <= 25000)
    assert got == want


def test_audit_keeps_the_last_write_per_date(spark):
    rows = [purchase_row(0, purchase(employee="0000", item="first"), timestamp=at(0)),
            purchase_row(1, purchase(employee="0000", item="second"), timestamp=at(1))]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    audit = P.employee_audit(P.employee_purchases(masked)).collect()
    assert [(r.date, r.item) for r in audit] == [(T, "second")]


def test_event_time_is_cut_to_milliseconds(spark):
    rows = [purchase_row(0, purchase(date="2024-01-01T12:00:00.123999"), timestamp=at(1))]
    out = P.purchase_event_time(decode.decode_purchases(log_frame(spark, rows))).collect()[0]
    assert out.eventTime == at(0.123)
    assert out.lateness == 877
