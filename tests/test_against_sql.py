"""Every query with a SQL statement of its result matches DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from ledgerline.plans import logs, orders, purchases, reference_sql, sales, trades
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import TABLES

QUERIES = {
    "decode_purchases": purchases.decode_purchases,
    "purchase_rejects": purchases.purchase_rejects,
    "masked_purchases": purchases.masked_purchases,
    "purchase_flow": purchases.purchase_flow,
    "employee_purchases": purchases.employee_purchases,
    "employee_audit": purchases.employee_audit,
    "department_branches": purchases.department_branches,
    "correlated_purchases": purchases.correlated_purchases,
    "purchase_patterns": purchases.purchase_patterns,
    "running_rewards": purchases.running_rewards,
    "reward_balances": purchases.reward_balances,
    "purchase_transactions": purchases.purchase_transactions,
    "purchase_event_time": purchases.purchase_event_time,
    "purchase_log_resume": purchases.purchase_log_resume,
    "decode_trades": trades.decode_trades,
    "trade_rejects": trades.trade_rejects,
    "decode_news": trades.decode_news,
    "news_rejects": trades.news_rejects,
    "decode_customer_names": trades.decode_customer_names,
    "latest_news_by_industry": trades.latest_news_by_industry,
    "latest_customer_names": trades.latest_customer_names,
    "share_volume": trades.share_volume,
    "trade_flow": trades.trade_flow,
    "share_volume_updates": trades.share_volume_updates,
    "top_symbols": trades.top_symbols,
    "top_symbols_as_written": trades.top_symbols_as_written,
    "industry_share_volume": trades.industry_share_volume,
    "volume_snapshot": trades.volume_snapshot,
    "trade_sessions": trades.trade_sessions,
    "session_summaries_by_industry": trades.session_summaries_by_industry,
    "customer_session_messages": trades.customer_session_messages,
    "news_session_messages": trades.news_session_messages,
    "enriched_trade_sessions": trades.enriched_trade_sessions,
    "bought_together": purchases.bought_together,
    "trade_price_bars": trades.trade_price_bars,
    "customer_portfolios": trades.customer_portfolios,
    "news_trading_response": trades.news_trading_response,
    "sales_report": purchases.sales_report,
    "erase_deleted_customers": purchases.erase_deleted_customers,
    "log_health_report": logs.log_health_report,
    "producer_retries": logs.records_without_retries,
    "compact_changelogs": logs.compact_changelogs,
    "beer_sales_from_latest": sales.sales_from_latest,
    "decode_beer_sales": sales.decode_beer_sales,
    "beer_sale_rejects": sales.beer_sale_rejects,
    "repair_beer_timestamps": sales.repair_beer_timestamps,
    "convert_beer_currency": sales.convert_beer_currency,
    "route_beer_sales": sales.route_beer_sales,
    "beer_sales_flow": sales.beer_sales_flow,
    "decode_order_requests": orders.decode_order_requests,
    "order_events": orders.order_events,
    "order_event_readback": orders.order_event_readback,
    "order_event_flow": orders.order_event_flow,
}


def test_every_sql_statement_has_a_query():
    assert set(reference_sql.ALL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    result = QUERIES[name](spark, data_dir)
    got = spark_rows(result)
    want = duckdb_rows(reference_sql.ALL[name], data_dir, TABLES, result.columns)
    if folder != "odd":
        assert sum(want.values()) > 0, "the SQL result is empty"
    assert got == want, diff(got, want)
