"""The beer sale job as a continuous query with carried per-partition state.

Each micro-batch repairs invalid record times with the nearest earlier
valid time of the same log partition. The last valid time of every log
partition is carried from batch to batch in a small table addressed by
``batch_id`` (one row per log partition), so the repair continues across
batch boundaries and restarts. Outputs are written once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import decode, sales as S, sequences
from ledgerline.sources.logs import read_log_stream
from ledgerline.streaming import positions, sinks


def outputs(out_dir: str) -> dict[str, str]:
    names = [S.DOMESTIC, S.INTERNATIONAL, "rejects", "time_errors", "last_valid_time", "start_positions"]
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


def _carried_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    previous = sinks.batch_path(root, batch_id - 1)
    if batch_id > 0 and sinks.path_exists(spark, f"{previous}/_SUCCESS"):
        return spark.read.schema("partition int, time timestamp").parquet(previous)
    return None


def _sales_batch(out: dict[str, str], chunk_offsets: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _carried_state(spark, out["last_valid_time"], batch_id)
        staged = (decode.check_beer_sales(batch)
                  .withColumn("_valid_time", F.when(S.valid_record_time(), F.col("timestamp"))))
        checked = sequences.fill_forward(staged, ["partition"], ["offset"], "_valid_time",
                                         sequences.offset_chunk(F.col("offset"), chunk_offsets), "_in_batch")
        if state is not None:
            # At most one row per log partition: its size is bounded by the log's partition count.
            seed = F.broadcast(state.select(F.col("partition").alias("_p"), F.col("time").alias("_carried")))
            checked = (checked.join(seed, F.col("partition") == F.col("_p"), "left").drop("_p")
                       .withColumn("eventTime", F.coalesce("_in_batch", "_carried")))
        else:
            checked = checked.withColumn("eventTime", F.col("_in_batch"))
        checked = checked.persist()
        try:
            errors = checked.where(F.col("eventTime").isNull()).select(
                "partition", "offset", "timestamp", "key", "value")
            sinks.write_batch_once(errors, out["time_errors"], batch_id)
            sinks.write_batch_once(decode.rejected(checked, decode.REJECT_ROW), out["rejects"], batch_id)
            usable = checked.where(F.col("reason").isNull() & F.col("eventTime").isNotNull())
            routed = S.route_sales(usable).select(*S.ROUTED_ROW).persist()
            for route in (S.DOMESTIC, S.INTERNATIONAL):
                sinks.write_batch_once(routed.where(F.col("route") == route), out[route], batch_id)
            routed.unpersist()
            last = (checked.where(F.col("_valid_time").isNotNull())
                    .groupBy("partition").agg(F.max_by("_valid_time", "offset").alias("time")))
            if state is not None:
                last = (state.select("partition", "time").join(last.withColumnRenamed("time", "_new"),
                                                               "partition", "full")
                        .select("partition", F.coalesce("_new", "time").alias("time")))
            sinks.write_batch_once(last, out["last_valid_time"], batch_id)
        finally:
            checked.unpersist()
    return handle


def start_beer_sales_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = 1, available_now: bool = True,
                            chunk_offsets: int = 1 << 20, from_latest: bool = False, latest_at: str | None = None):
    """Route the sales of a log as they arrive.

    ``from_latest`` begins behind the newest record of the first start, or of
    the moment ``latest_at`` (UTC date-time text). Earlier records don't count
    then, not even to repair an invalid record time.
    """
    out = outputs(out_dir)
    if from_latest:
        log = positions.read_new_records(spark, source, out["start_positions"], latest_at, max_files_per_trigger)
    else:
        log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (log.writeStream.foreachBatch(_sales_batch(out, chunk_offsets))
              .option("checkpointLocation", f"{checkpoint_dir}/beer-sales"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_routed_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Domestic and international sales of all batches."""
    out = outputs(out_dir)
    return (sinks.read_batches(spark, out[S.DOMESTIC])
            .unionByName(sinks.read_batches(spark, out[S.INTERNATIONAL])).select(*S.ROUTED_ROW))
