"""Order job: validate requests, publish order-created events, read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import decode, encode, orders as O
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import read_request_log, table_path


def order_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_request_log(spark, table_path(data_dir, "order_request_log"))


def decode_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_order_requests(order_request_log(spark, data_dir))


def order_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.order_request_rejects(order_request_log(spark, data_dir))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_events(decode.decode_order_requests(order_request_log(spark, data_dir)))


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.encode_order_events(order_events(spark, data_dir))


def write_event_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Check the requests once, store the rejects and append the encoded
    events to the event log."""
    paths = {name: f"{out_dir}/{name}" for name in ["checked", "rejects", "event_log"]}
    decode.check_order_requests(order_request_log(spark, data_dir)).write.mode(
        "overwrite").parquet(paths["checked"])
    checked = spark.read.parquet(paths["checked"])
    decode.rejected(checked, decode.ORDER_REJECT_ROW).write.mode("overwrite").parquet(paths["rejects"])
    events = O.order_events(decode.accepted(checked, decode.ORDER_REQUEST_ROW))
    encode.encode_order_events(events).write.mode("append").parquet(paths["event_log"])
    return paths


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an order-created event log from its start and decode strictly."""
    return decode.decode_order_events(spark.read.parquet(path))


def order_event_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events of the request log, then read the log back."""
    paths = write_event_log(spark, data_dir, new_work_dir(spark, "order-events"))
    return read_event_log(spark, paths["event_log"])


def order_event_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole order job: validate, publish, read back."""
    return order_event_readback(spark, data_dir)
