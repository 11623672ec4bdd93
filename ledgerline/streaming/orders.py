"""The order job as a continuous query: requests in, order-created events out.

Each micro-batch checks its requests once, stores the rejects and appends
the encoded events to the event log, both addressed by ``batch_id`` so a
replay after a restart neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import decode, encode, orders as O
from ledgerline.sources.logs import read_request_log_stream
from ledgerline.streaming import sinks


def outputs(out_dir: str) -> dict[str, str]:
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in ["event_log", "rejects"]}


def _order_batch(out: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = decode.check_order_requests(batch).persist()
        try:
            sinks.write_batch_once(decode.rejected(checked, decode.ORDER_REJECT_ROW), out["rejects"], batch_id)
            events = O.order_events(decode.accepted(checked, decode.ORDER_REQUEST_ROW))
            sinks.write_batch_once(encode.encode_order_events(events), out["event_log"], batch_id)
        finally:
            checked.unpersist()
    return handle


def start_order_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1, available_now: bool = True):
    out = outputs(out_dir)
    requests = read_request_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (requests.writeStream.foreachBatch(_order_batch(out))
              .option("checkpointLocation", f"{checkpoint_dir}/orders"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events written so far, with their receive time."""
    return sinks.read_batches(spark, outputs(out_dir)["event_log"]).drop("batch")
