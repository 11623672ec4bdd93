"""Each side output a flow writes equals its own query."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans import orders, purchases, sales, trades


def rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return Counter(tuple(r) for r in df.collect())


def test_purchase_flow_outputs(spark, sf001):
    paths = purchases.run_purchase_flow(spark, sf001)
    read = spark.read.parquet
    for name, query in [("purchase_rejects", purchases.purchase_rejects),
                        ("employee_audit", purchases.employee_audit),
                        ("correlated_purchases", purchases.correlated_purchases),
                        ("purchase_patterns", purchases.purchase_patterns),
                        ("reward_balances", purchases.reward_balances),
                        ("running_rewards", purchases.running_rewards)]:
        want = query(spark, sf001)
        assert rows(read(paths[name]), want.columns) == rows(want), name
    want = purchases.department_branches(spark, sf001)
    assert rows(read(paths["department_branches"]), want.columns) == rows(want)
    want = purchases.encode_masked_purchases(spark, sf001)
    assert rows(read(paths["masked_log"]), want.columns) == rows(want)
    transactions = read(paths["transactions_log"])
    want = purchases.purchase_transactions(spark, sf001)
    decoded = transactions.select("partition", "offset",
                                  F.get_json_object("value", "$.item").alias("item"),
                                  F.get_json_object("value", "$.price").cast("decimal(18,4)").alias("price"))
    assert rows(decoded) == rows(want)


def test_trade_flow_outputs(spark, sf001):
    paths = trades.run_trade_flow(spark, sf001)
    read = spark.read.parquet
    for name, query in [("trade_rejects", trades.trade_rejects),
                        ("share_volume_updates", trades.share_volume_updates),
                        ("trade_sessions", trades.trade_sessions),
                        ("session_summaries_by_industry", trades.session_summaries_by_industry),
                        ("customer_session_messages", trades.customer_session_messages),
                        ("news_session_messages", trades.news_session_messages)]:
        want = query(spark, sf001)
        assert rows(read(paths[name]), want.columns) == rows(want), name
    got = {r.industry: [tuple(e) for e in r.top] for r in read(paths["top_symbols"]).collect()}
    want = {r.industry: [tuple(e) for e in r.top] for r in trades.top_symbols(spark, sf001).collect()}
    assert got == want


def test_beer_flow_outputs(spark, sf001):
    paths = sales.run_beer_sales_flow(spark, sf001)
    read = spark.read.parquet
    want = sales.route_beer_sales(spark, sf001)
    assert rows(read(paths["domestic"]), want.columns) == rows(want.where(F.col("route") == "domestic"))
    assert rows(read(paths["international"]), want.columns) == rows(
        want.where(F.col("route") == "international"))
    rejects = sales.beer_sale_rejects(spark, sf001)
    assert rows(read(paths["rejects"]), rejects.columns) == rows(rejects)
    errors = sales.beer_time_errors(spark, sf001)
    assert rows(read(paths["time_errors"]), errors.columns) == rows(errors)


def test_order_event_log_round_trip(spark, sf001, tmp_path):
    paths = orders.write_event_log(spark, sf001, str(tmp_path / "orders"))
    log = spark.read.parquet(paths["event_log"])
    assert rows(log) == rows(orders.encode_order_events(spark, sf001))
    assert rows(orders.read_event_log(spark, paths["event_log"])) == rows(
        orders.order_events(spark, sf001).select(F.lit("event").alias("key"), "id", "value"))
    rejects = orders.order_request_rejects(spark, sf001)
    assert rows(spark.read.parquet(paths["rejects"]), rejects.columns) == rows(rejects)


def test_published_logs_keep_a_key_in_one_partition(spark, sf001, tmp_path):
    for publish, name, query in [(trades.publish_trade_records, "stock", trades.encode_trade_records),
                                 (trades.publish_news_changes, "news", trades.encode_news_changes)]:
        path = str(tmp_path / name)
        publish(spark, sf001, path)
        log = spark.read.parquet(path)
        assert log.count() == query(spark, sf001).count()
        spread = log.groupBy("key").agg(F.countDistinct("partition").alias("n"))
        assert spread.where(F.col("n") > 1).count() == 0
    path = str(tmp_path / "by_customer")
    purchases.write_purchases_by_customer(spark, sf001, path)
    assert spark.read.parquet(path).count() == purchases.cluster_purchases_by_customer(spark, sf001).count()
