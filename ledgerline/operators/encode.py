"""Encoding typed rows back into keyed JSON records.

Values are written with ``to_json`` so they stay on the JVM. Local
date-times are printed with microseconds, which the strict decoders accept,
so decoding an encoded row gives the row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.orders import EVENT_KEY

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def rekey(df: DataFrame, key) -> DataFrame:
    """Replace the record key with ``key`` (a column or column name) as text.

    A narrow projection: the rows stay where they are, and a later write or
    aggregation on the key does any repartitioning."""
    expr = F.col(key) if isinstance(key, str) else key
    return df.withColumn("key", expr.cast("string"))


def to_json(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def encode_masked_purchases(masked: DataFrame) -> DataFrame:
    """Purchase records keyed by {customerId, date} of the original key."""
    key_ok = F.col("keyCustomerId").isNotNull() & F.col("keyDate").isNotNull()
    key = F.when(key_ok, to_json(F.col("keyCustomerId").alias("customerId"),
                                 F.col("keyDate").alias("date")))
    return masked.select("partition", "offset", key.alias("key"),
                         to_json(*schemas.PURCHASE_COLUMNS).alias("value"))


def encode_transactions(purchases: DataFrame) -> DataFrame:
    """Transaction records keyed by the purchase's {customerId, date}, valued
    {item, price} as :func:`ledgerline.operators.purchases.to_transactions`
    builds them (``item`` holds the customer id)."""
    key = to_json(F.col("customerId"), F.col("date"))
    value = to_json(F.col("customerId").alias("item"), F.col("price"))
    return purchases.select("partition", "offset", key.alias("key"), value.alias("value"))


def encode_trade_records(trades: DataFrame) -> DataFrame:
    """Trades keyed by symbol, valued with the eight Stock fields."""
    return trades.select("partition", "offset", F.col("symbol").alias("key"),
                         to_json(*schemas.STOCK_COLUMNS).alias("value"))


def encode_news_changes(news: DataFrame) -> DataFrame:
    """News changes keyed by industry; a deletion stays a null tombstone."""
    value = F.when(~F.col("deleted"), to_json(F.col("newsIndustry").alias("industry"), F.col("news")))
    return news.select("partition", "offset", F.col("industryKey").alias("key"), value.alias("value"))


def encode_order_events(events: DataFrame, key: str = EVENT_KEY) -> DataFrame:
    """Order-created events as JSON under a constant key."""
    return events.select("received_at", F.lit(key).alias("key"), to_json("id", "value").alias("value"))
