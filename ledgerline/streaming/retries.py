"""Dropping producer retries from a log while it grows.

A retry can follow in a later batch than the record it repeats. Each batch
therefore leaves the contents it saw, reduced to one row per content and time
slot and filed by hour, and reads those of its own hours. The result does not
depend on how the log is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import retries as R
from ledgerline.sources.logs import ENVELOPE_COLUMNS, read_log_stream
from ledgerline.streaming import sinks

SEEN = "partition int, content binary, slot bigint, earliest bigint, latest bigint, batch int, hour bigint"


def _hour(slot_offset: int = 0):
    return F.floor((F.col("slot") + slot_offset) * R.SPAN_SECONDS / 3600)


def by_hour(ranges: DataFrame) -> DataFrame:
    """Slot ranges with their hour, each hour in as few tasks as its size needs.

    Dealt out by content, every task would write a small file for every hour,
    and later batches would have to open them all.
    """
    return ranges.withColumn("hour", _hour()).hint("rebalance", "hour")


def _retry_batch(out_dir: str):
    records_dir, seen_dir = f"{out_dir}/records", f"{out_dir}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sinks.is_complete(spark, seen_dir, batch_id):
            return
        held: list[DataFrame] = []

        def measured(frame: DataFrame) -> DataFrame:
            """Keep a table and find its size, so that a small one is sent to the records it is joined with."""
            held.append(frame.persist())
            frame.count()
            return frame

        try:
            found = R.contents(batch).persist()
            held.append(found)
            seen = []
            if any(b < batch_id for b in sinks.completed_batches(spark, seen_dir)):
                # One number per hour that the batch touches.
                hours = found.select(F.explode(F.array(_hour(-1), _hour(1))).alias("hour")).distinct().collect()
                seen = [sinks.read_batches(spark, seen_dir, SEEN).where(
                    (F.col("batch") < batch_id) & F.col("hour").isin([r.hour for r in hours]))]
            twice = measured(R.held_twice(found, *seen))
            suspects = measured(found.join(twice, R.CONTENT, "left_semi"))
            repeats = R.repeats_within(suspects)
            for earlier in seen:
                repeats = repeats.unionByName(R.repeats_of(suspects, earlier.join(twice, R.CONTENT, "left_semi")))
            kept = batch.select(*ENVELOPE_COLUMNS).join(measured(repeats), ["partition", "offset"], "left_anti")
            sinks.write_batch_once(kept, records_dir, batch_id)
            sinks.write_batch_once(by_hour(R.slot_ranges(found)), seen_dir, batch_id, ["hour"])
        finally:
            for frame in held:
                frame.unpersist()
    return handle


def start_retry_filter(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1, available_now: bool = True):
    """Follow a log and write it again without retries; ``source`` stays as it is.

    Batches must follow each log partition in offset order.
    """
    log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = log.writeStream.foreachBatch(_retry_batch(out_dir)).option("checkpointLocation", f"{checkpoint_dir}/retries")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/records").select(*ENVELOPE_COLUMNS)
