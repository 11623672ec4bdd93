"""Upkeep of the logs themselves: health, producer retries and compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import times
from ledgerline.operators import decode, health, retries, tables
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import ENVELOPE_COLUMNS, read_log, table_path
from ledgerline.streaming.sinks import publish, read_published

# The earliest moment that lookups in the compacted changelogs ask for.
COMPACT_BEFORE = "2024-03-18 00:00:00"


def _named(parts: dict[str, DataFrame]) -> DataFrame:
    """The tables of several logs in one, with the log's name first."""
    return reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("log"), "*") for name, part in parts.items()])


def log_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, usable, deleted, rejected, repeated and late ones per log partition."""
    checks = {"purchase_log": decode.check_purchases, "trade_log": decode.check_trades, "news_log": decode.check_news,
              "customer_log": lambda log: log.withColumn("reason", F.lit(None)), "beer_log": decode.check_beer_sales}
    return _named({name: health.health_report(check(read_log(spark, table_path(data_dir, name))),
                                              deletes=name in ("news_log", "customer_log"))
                   for name, check in checks.items()})


def records_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and trade records that no producer sent again.

    For logs at rest; ``streaming.retries`` does the same while they grow."""
    return _named({name: retries.without_retries(read_log(spark, table_path(data_dir, name))).select(*ENVELOPE_COLUMNS)
                   for name in ("purchase_log", "trade_log")})


def compact_changelogs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       since: str = COMPACT_BEFORE) -> DataFrame:
    """Publish the news and customer changelogs without what lookups from ``since`` on no longer need.

    Each compacted log appears as a new version in one step. Readers that
    started on the version before keep it.
    """
    out = out_dir or new_work_dir(spark, "changelogs")
    news = decode.accepted(decode.check_news(read_log(spark, table_path(data_dir, "news_log"))), ENVELOPE_COLUMNS)
    for name, changes in (("news_log", news), ("customer_log", read_log(spark, table_path(data_dir, "customer_log")))):
        publish(tables.compact_changelog(changes, "key", times.utc_instant(since)), f"{out}/{name}")
    return _named({name: read_published(spark, f"{out}/{name}") for name in ("news_log", "customer_log")})
