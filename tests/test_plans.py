"""Batch queries plan as JVM-side operators with keyed shuffles."""

from __future__ import annotations

import pytest

from tests.test_against_sql import QUERIES

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]
WRITES_OUTPUTS = {"purchase_flow", "trade_flow", "beer_sales_flow", "order_event_flow", "order_event_readback"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITES_OUTPUTS))
def test_no_python_or_cross_product(spark, sf001, name):
    plan = physical_plan(QUERIES[name](spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_single_partition_window_only_after_a_limit(spark, sf001):
    from ledgerline.plans import trades
    plan = trades.top_symbols_as_written(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_point_lookup_pushes_the_filter_and_prunes_columns(spark, sf001, tmp_path):
    from ledgerline.plans import trades
    path = str(tmp_path / "volumes")
    trades.share_volume(spark, sf001).write.parquet(path)
    plan = physical_plan(trades.volumes_by_symbol(spark, path, ["QJC"]).select("symbol", "shares"))
    assert "EqualTo(symbol,QJC)" in plan
    assert "ReadSchema: struct<symbol:string,shares:bigint>" in plan


@pytest.mark.parametrize("name", ["decode_purchases", "masked_purchases", "reward_balances",
                                  "purchase_rejects", "decode_trades", "route_beer_sales"])
def test_each_payload_is_parsed_once(spark, sf001, name):
    plan = physical_plan(QUERIES[name](spark, sf001))
    assert plan.count("parseJson(concat([, value") == 1, plan


def test_running_rewards_reads_the_log_at_most_twice(spark, sf001, tmp_path):
    from ledgerline.plans import purchases
    log = spark.read.parquet(f"{sf001}/purchase_log.parquet")
    log.repartition(12).write.parquet(str(tmp_path / "purchase_log.parquet"))
    plan = physical_plan(purchases.running_rewards(spark, str(tmp_path)))
    assert 1 <= plan.count("FileScan parquet") <= 2, plan
