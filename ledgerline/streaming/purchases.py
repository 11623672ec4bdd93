"""The purchase job as continuous queries.

Stage one reads the raw purchase log once per micro-batch and, inside
``foreachBatch``, checks the batch once, then writes the rejects, the masked
feed, the patterns and the department feeds, and upserts the employee audit.
Every write is addressed by ``batch_id`` (see :mod:`ledgerline.streaming.sinks`),
so a replayed batch changes nothing.

Stage two follows the masked feed, which stage one publishes as a file log.
Running reward totals continue from a table of balances, which other jobs can
query by customer. The coffee/electronics correlation is a stream-stream join
bounded by watermarks; it writes through the file sink, whose commit log makes
it exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import times
from ledgerline.operators import decode, purchases as P
from ledgerline.sources.logs import read_log_stream
from ledgerline.streaming import sinks

SNAPSHOT_EVERY = 50
AUDIT_SCHEMA = ("date timestamp_ntz, employeeId string, item string, "
                "arrival struct<timestamp: timestamp, partition: int, offset: bigint>")
BALANCE_SCHEMA = "customerId string, points bigint"
MASKED_FEED = "masked"


def outputs(out_dir: str) -> dict[str, str]:
    names = ["rejects", MASKED_FEED, "patterns", "branches", "audit", "rewards", "balances", "correlated"]
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


def _latest_flagged(flagged: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("employeeId", "item", "arrival"), F.col("arrival"))
    return flagged.groupBy("date").agg(latest.alias("_r")).select("date", "_r.employeeId", "_r.item", "_r.arrival")


def _audit_state(spark: SparkSession, audit_root: str, up_to_batch: int | None = None) -> DataFrame:
    return _latest_flagged(sinks.state_log(spark, f"{audit_root}/changes", AUDIT_SCHEMA,
                                           f"{audit_root}/snapshots", up_to_batch))


def upsert_audit(flagged: DataFrame, audit_root: str, batch_id: int,
                 snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Merge a batch of flagged purchases into the audit table.

    The batch's latest purchase per date is added as one change batch, and
    nothing written before is touched. Each row keeps its arrival position, so
    the result does not depend on batch boundaries.
    """
    incoming = flagged.withColumn("arrival", F.struct("timestamp", "partition", "offset"))
    sinks.write_batch_once(_latest_flagged(incoming), f"{audit_root}/changes", batch_id)
    sinks.write_snapshot_if_due(_audit_state(flagged.sparkSession, audit_root, batch_id),
                                f"{audit_root}/snapshots", batch_id, snapshot_every)


def read_audit(spark: SparkSession, audit_root: str) -> DataFrame:
    """The latest flagged purchase per date; empty when none was flagged."""
    return _audit_state(spark, audit_root).select("date", "employeeId", "item")


def _purchase_batch(out: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only what the outputs hold is kept in memory: rejects and purchases above the minimum spend.
        checked = decode.rejected_or(decode.check_purchases(batch), P.spend() > P.MIN_SPEND, decode.PURCHASE_ROW).persist()
        try:
            sinks.write_batch_once(decode.rejected(checked, decode.REJECT_ROW), out["rejects"], batch_id)
            masked = P.mask_purchases(decode.accepted(checked, decode.PURCHASE_ROW))
            sinks.write_batch_once(masked, out[MASKED_FEED], batch_id)
            sinks.write_batch_once(P.purchase_patterns(masked), out["patterns"], batch_id)
            sinks.write_batch_once(P.department_branches(masked).select(*P.BRANCH_ROW),
                                   out["branches"], batch_id)
            upsert_audit(P.employee_purchases(masked), out["audit"], batch_id)
        finally:
            checked.unpersist()
    return handle


def start_purchase_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = 1, available_now: bool = True):
    """Stage one: one read of the raw log feeding every stateless output."""
    out = outputs(out_dir)
    log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (log.writeStream.foreachBatch(_purchase_batch(out))
              .option("checkpointLocation", f"{checkpoint_dir}/purchases"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def masked_feed_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """Follow the masked feed that stage one publishes.

    Each trigger takes every new file, so a stage-one batch, whose files
    split its rows arbitrarily, is always consumed whole and the arrival
    order inside it can be restored by sorting.
    """
    root = outputs(out_dir)[MASKED_FEED]
    schema = spark.read.parquet(root).schema
    return spark.readStream.schema(schema).parquet(root)


def reward_balances(spark: SparkSession, balances_root: str, up_to_batch: int | None = None) -> DataFrame:
    """(customerId, points): what each customer has earned so far."""
    earned = sinks.state_log(spark, f"{balances_root}/changes", BALANCE_SCHEMA, f"{balances_root}/snapshots",
                             up_to_batch)
    return earned.groupBy("customerId").agg(F.sum("points").alias("points"))


def _reward_batch(out: dict[str, str], snapshot_every: int):
    def handle(masked: DataFrame, batch_id: int) -> None:
        spark, balances = masked.sparkSession, out["balances"]
        before = reward_balances(spark, balances, batch_id - 1).withColumnRenamed("customerId", "_customer")
        rewards = P.running_rewards(masked)
        total = F.col("totalRewardPoints") + F.coalesce("points", F.lit(0))
        sinks.write_batch_once(
            rewards.join(before, F.col("customerId").eqNullSafe(F.col("_customer")), "left")
            .withColumn("totalRewardPoints", total).select(*rewards.columns), out["rewards"], batch_id)
        written = spark.read.parquet(sinks.batch_path(out["rewards"], batch_id))
        sinks.write_batch_once(written.groupBy("customerId").agg(F.sum("currentRewardPoints").alias("points")),
                               f"{balances}/changes", batch_id)
        sinks.write_snapshot_if_due(reward_balances(spark, balances, batch_id), f"{balances}/snapshots",
                                    batch_id, snapshot_every)
    return handle


def start_reward_stream(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                        snapshot_every: int = SNAPSHOT_EVERY):
    """Running totals per customer, continuing from the stored balances.

    Within a batch the totals are chunked by time as in the batch query, so a
    hot customer's purchases are summed by many tasks.
    """
    writer = (masked_feed_stream(spark, out_dir).writeStream
              .foreachBatch(_reward_batch(outputs(out_dir), snapshot_every))
              .option("checkpointLocation", f"{checkpoint_dir}/rewards"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def correlated_purchases_stream(masked: DataFrame, within: str = P.CORRELATION_WINDOW,
                                lateness: str = "1 day") -> DataFrame:
    """Stream-stream interval join of coffee and electronics purchases.

    Both sides carry a watermark of ``lateness`` on the payload event time,
    which lets Spark drop join state older than the bound. The join key is
    (customer, time bucket), as in the batch join, so a customer with many
    purchases has its join state spread over many buckets and tasks.
    """
    width_us = int(round(times.parse_interval_seconds(within) * 1_000_000))
    branches = (P.purchase_event_millis(P.department_branches(masked))
                .withColumn("_t", F.unix_micros("eventTime")))
    own, covering = P.band_buckets(F.col("_t"), width_us)
    coffee = (branches.where((F.col("branch") == "coffee") & F.col("branchKey").isNotNull())
              .select(F.col("branchKey").alias("c_key"), own.alias("c_bucket"),
                      F.col("eventTime").alias("c_time"),
                      F.col("partition").alias("coffeePartition"), F.col("offset").alias("coffeeOffset"),
                      F.col("customerId").alias("c_customer"), P.spend().alias("c_amount"),
                      F.col("date").alias("firstPurchaseTime"))
              .withWatermark("c_time", lateness))
    electronics = (branches.where((F.col("branch") == "electronics") & F.col("branchKey").isNotNull())
                   .select(F.col("branchKey").alias("e_key"), F.explode(covering).alias("e_bucket"),
                           F.col("eventTime").alias("e_time"),
                           F.col("partition").alias("electronicsPartition"),
                           F.col("offset").alias("electronicsOffset"), P.spend().alias("e_amount"),
                           F.col("date").alias("secondPurchaseTime"))
                   .withWatermark("e_time", lateness))
    window = F.expr(f"INTERVAL {int(round(times.parse_interval_seconds(within) * 1000))} MILLISECONDS")
    cond = ((F.col("c_key") == F.col("e_key")) & (F.col("c_bucket") == F.col("e_bucket"))
            & (F.col("e_time") >= F.col("c_time") - window)
            & (F.col("e_time") <= F.col("c_time") + window))
    return coffee.join(electronics, cond, "inner").select(
        "coffeePartition", "coffeeOffset", "electronicsPartition", "electronicsOffset",
        F.col("c_customer").alias("customerId"),
        (F.col("c_amount") + F.col("e_amount")).alias("totalAmount"),
        "firstPurchaseTime", "secondPurchaseTime")


def start_file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_reward_and_correlation_streams(spark: SparkSession, out_dir: str, checkpoint_dir: str,
                                         available_now: bool = True):
    """Stage two: stateful queries over the masked feed."""
    out = outputs(out_dir)
    pairs = correlated_purchases_stream(masked_feed_stream(spark, out_dir))
    return [start_reward_stream(spark, out_dir, checkpoint_dir, available_now),
            start_file_sink(pairs, out["correlated"], f"{checkpoint_dir}/correlated", available_now)]


def read_batch_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return sinks.read_batches(spark, outputs(out_dir)[name]).drop("batch")
