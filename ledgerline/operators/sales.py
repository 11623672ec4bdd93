"""Beer sale operators: record-time repair, currency conversion and routing.

A currency is its bare conversion rate to dollars, so two currencies with the
same rate are the same currency and any rate equal to 1 is domestic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import sequences

# Conversion rates to dollars of the currencies the sales producer knows.
CURRENCY_RATES = {"dollars": 1.0, "euros": 1.9, "pounds": 1.9}

DOMESTIC = "domestic"
INTERNATIONAL = "international"
# Exact type of a DECIMAL(18,4) sale times a DECIMAL(12,6) rate.
CONVERTED_TYPE = "decimal(31,10)"


def currency_rate(name: str) -> F.Column:
    """The conversion rate of a named currency, as the rate column holds it."""
    return F.lit(CURRENCY_RATES[name]).cast("decimal(12,6)")


def valid_record_time() -> F.Column:
    """Record times at or after 1970-01-01T00:00:00 UTC are valid."""
    return F.col("timestamp") >= F.timestamp_micros(F.lit(0))


def with_repaired_time(log: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Add ``eventTime``: the record time when it is at or after the epoch,
    else that of the nearest earlier record (lower offset) of the same log
    partition with a valid time; null when there is none.

    The carry-forward runs per (log partition, offset range), each range
    seeded with the last valid time before it, so a log with few partitions
    still spreads over many tasks.
    """
    staged = log.withColumn("_valid_time", F.when(valid_record_time(), F.col("timestamp")))
    return (sequences.fill_forward(staged, by=["partition"], order=["offset"], value="_valid_time",
                                   chunk=sequences.offset_chunk(F.col("offset"), chunk_offsets),
                                   out="eventTime")
            .drop("_valid_time"))


def repair_timestamps(log: DataFrame) -> DataFrame:
    """Records with a usable event time; see :func:`with_repaired_time`."""
    return (with_repaired_time(log).where(F.col("eventTime").isNotNull())
            .select("partition", "offset", "timestamp", "eventTime"))


def unrepairable_records(log: DataFrame) -> DataFrame:
    """Records with an invalid time and no earlier valid one: errors."""
    return (with_repaired_time(log).where(F.col("eventTime").isNull())
            .select("partition", "offset", "timestamp", "key", "value"))


def is_domestic() -> F.Column:
    return F.col("currency") == F.lit(1)


def convert_currency(sales: DataFrame) -> DataFrame:
    """International sales become dollars at their rate (exact, no rounding
    to cents) with rate 1; domestic ones pass unchanged. The result type of
    ``totalSale`` is the exact product type DECIMAL(31,10)."""
    converted = F.col("totalSale") * F.col("currency")
    return (sales
            .withColumn("totalSale", F.when(is_domestic(), F.col("totalSale").cast(CONVERTED_TYPE))
                        .otherwise(converted))
            .withColumn("currency", F.when(is_domestic(), F.col("currency"))
                        .otherwise(F.lit(1).cast("decimal(12,6)"))))


def route_sales(sales: DataFrame) -> DataFrame:
    """Route on the rate before conversion, then convert."""
    routed = sales.withColumn("route", F.when(is_domestic(), F.lit(DOMESTIC)).otherwise(F.lit(INTERNATIONAL)))
    return convert_currency(routed)


ROUTED_ROW = ["partition", "offset", "route", "key", "eventTime", "currency", "totalSale",
              "numberCases", "beeType"]
