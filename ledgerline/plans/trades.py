"""Trade job: queries over the trade, customer and news logs, and the whole
flow that writes every trade output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import decode, encode, gains, tables, trades as T
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import read_log, table_path, write_log

# Moment at which the volume snapshot is taken.
SNAPSHOT_AT = "2024-03-18 00:00:00"


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "trade_log"))


def _trades(spark, data_dir):
    return decode.decode_trades(trade_log(spark, data_dir))


def _news(spark, data_dir):
    return decode.decode_news(read_log(spark, table_path(data_dir, "news_log")))


def _names(spark, data_dir):
    customers = decode.decode_customer_names(read_log(spark, table_path(data_dir, "customer_log")))
    return tables.latest_customer_names(customers)


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trades(spark, data_dir)


def trade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.trade_rejects(trade_log(spark, data_dir))


def decode_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return _news(spark, data_dir)


def news_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """News changes whose value is neither a deletion nor a well-formed
    FinancialNews, kept with their raw key and value and a reason."""
    return decode.news_rejects(read_log(spark, table_path(data_dir, "news_log")))


def decode_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_customer_names(read_log(spark, table_path(data_dir, "customer_log")))


def latest_news_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.latest_news_by_industry(_news(spark, data_dir))


def latest_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _names(spark, data_dir)


def share_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total shares per symbol with its first-seen industry."""
    return T.share_volume(_trades(spark, data_dir))


def share_volume_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.share_volume_updates(_trades(spark, data_dir))


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most traded symbols of each industry."""
    return T.top_symbols(T.share_volume(_trades(spark, data_dir)))


def top_symbols_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each industry's top five after every trade.

    The decoded trades are stored first, since the ranking passes over them
    several times."""
    path = new_work_dir(spark, "trades")
    _trades(spark, data_dir).write.parquet(path)
    return T.top_symbols_updates(spark.read.parquet(path))


def top_symbols_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_symbols_as_written(T.share_volume(_trades(spark, data_dir)))


def industry_share_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.industry_share_volume(T.share_volume(_trades(spark, data_dir)))


def volume_snapshot(spark: SparkSession, data_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    return T.volume_snapshot(_trades(spark, data_dir), at)


def trade_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade counts per customer, symbol and industry over 20 s sessions."""
    return T.trade_sessions(_trades(spark, data_dir))


def session_summaries_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.summaries_by_industry(T.trade_sessions(_trades(spark, data_dir)))


def customer_session_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.customer_session_messages(T.trade_sessions(_trades(spark, data_dir)),
                                       _names(spark, data_dir))


def news_session_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.news_session_messages(T.trade_sessions(_trades(spark, data_dir)),
                                   _news(spark, data_dir))


def enriched_trade_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.enriched_trade_sessions(T.trade_sessions(_trades(spark, data_dir)),
                                     _names(spark, data_dir), _news(spark, data_dir))


def trade_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price bars of every symbol."""
    return T.price_bars(_trades(spark, data_dir))


def customer_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's holdings with their cost and present value."""
    return T.customer_portfolios(_trades(spark, data_dir), _names(spark, data_dir))


def news_trading_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading in an industry around each of its news items."""
    return T.news_trading_response(_news(spark, data_dir), _trades(spark, data_dir))


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each sale of shares earned against the oldest shares bought.

    The share ranges are written once, since they are matched in several passes.
    """
    ranges, path = gains.share_ranges(_trades(spark, data_dir)), new_work_dir(spark, "share-ranges")
    ranges.write.parquet(path)
    return gains.priced_gains(gains.match_ranges(spark.read.schema(ranges.schema).parquet(path)))


def _published(spark: SparkSession, log_dir: str) -> DataFrame:
    """Records of a published log under the position they were read from."""
    records = spark.read.schema("sourcePartition int, offset bigint, key string, value string").parquet(log_dir)
    return records.withColumnRenamed("sourcePartition", "partition")


def encode_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the decoded trades as a stock log and return its records."""
    log_dir = new_work_dir(spark, "stock-log")
    publish_trade_records(spark, data_dir, log_dir)
    return _published(spark, log_dir)


def encode_news_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the news changes as a changelog and return its records."""
    log_dir = new_work_dir(spark, "news-changelog")
    publish_news_changes(spark, data_dir, log_dir)
    return _published(spark, log_dir)


def publish_trade_records(spark: SparkSession, data_dir: str, out_dir: str, partitions: int = 6) -> None:
    """Append the decoded trades to a stock log, every trade of a symbol in
    the same log partition."""
    records = encode.encode_trade_records(_trades(spark, data_dir))
    write_log(records.withColumnRenamed("partition", "sourcePartition"), out_dir,
              cluster_by="key", partitions=partitions)


def publish_news_changes(spark: SparkSession, data_dir: str, out_dir: str, partitions: int = 3) -> None:
    """Append the news changes to a changelog, every change of an industry in
    the same log partition; deletions stay null tombstones."""
    changes = encode.encode_news_changes(_news(spark, data_dir))
    write_log(changes.withColumnRenamed("partition", "sourcePartition"), out_dir,
              cluster_by="key", partitions=partitions)


# ------------------------------------------------------------------- flow

def run_trade_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Run the whole trade job and return the folder of each output.

    Trades are decoded once and stored; volumes, rankings, sessions and both
    message feeds read the stored trades, and the messages read the stored
    sessions, so no decode or sessionization runs twice.
    """
    out = out_dir or new_work_dir(spark, "trade-flow")
    paths = {name: f"{out}/{name}" for name in [
        "checked", "trade_rejects", "share_volume", "share_volume_updates", "top_symbols",
        "trade_sessions", "session_summaries_by_industry", "customer_session_messages", "news_session_messages"]}
    staged = decode.for_staging(decode.check_trades(trade_log(spark, data_dir)))
    staged.write.mode("overwrite").partitionBy("valid").parquet(paths["checked"])
    checked = spark.read.parquet(paths["checked"])
    rejects = decode.rejected(checked.where(F.col("valid") == 0), decode.REJECT_ROW)
    rejects.write.mode("overwrite").parquet(paths["trade_rejects"])
    trades = decode.accepted(checked.where(F.col("valid") == 1), decode.TRADE_ROW)
    T.share_volume(trades).write.mode("overwrite").parquet(paths["share_volume"])
    volumes = spark.read.parquet(paths["share_volume"])
    T.share_volume_updates(trades).write.mode("overwrite").parquet(paths["share_volume_updates"])
    T.top_symbols(volumes).write.mode("overwrite").parquet(paths["top_symbols"])
    T.trade_sessions(trades).write.mode("overwrite").parquet(paths["trade_sessions"])
    sessions = spark.read.parquet(paths["trade_sessions"])
    T.summaries_by_industry(sessions).write.mode("overwrite").parquet(paths["session_summaries_by_industry"])
    T.customer_session_messages(sessions, _names(spark, data_dir)).write.mode("overwrite").parquet(
        paths["customer_session_messages"])
    T.news_session_messages(sessions, _news(spark, data_dir)).write.mode("overwrite").parquet(
        paths["news_session_messages"])
    return paths


def trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade job and return the share volumes as written."""
    paths = run_trade_flow(spark, data_dir)
    return spark.read.parquet(paths["share_volume"]).select("symbol", "shares", "industry")


def volumes_by_symbol(spark: SparkSession, volumes_path: str, symbols: list[str]) -> DataFrame:
    """Point lookup of stored volumes; the filter reaches the Parquet scan."""
    return spark.read.parquet(volumes_path).where(F.col("symbol").isin(symbols))
