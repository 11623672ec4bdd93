"""Log layout: co-locating a customer's records and resuming from positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_fields as J
from ledgerline.functions import times

BUCKETS = 8


def customer_of_key(key: F.Column) -> F.Column:
    """customerId text of a JSON purchase key, null when absent or not text."""
    variant = J.parse_json(key)
    path = "$.customerId"
    return F.when(J.json_kind(variant, path) == "STRING", F.try_variant_get(variant, path, "string"))


def with_customer_bucket(log: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add ``bucket`` in [0, buckets): the hash of the key's customerId, so a
    customer's records share a bucket whatever their dates; records whose
    key has no customer are placed by the whole key text."""
    placement = F.coalesce(customer_of_key(F.col("key")), F.col("key"))
    return (log.withColumn("_cluster_key", placement)
            .withColumn("bucket", F.pmod(F.xxhash64("_cluster_key"), F.lit(buckets)).cast("int")))


def cluster_by_customer(log: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    return with_customer_bucket(log, buckets).select("partition", "offset", "bucket")


def write_clustered(log: DataFrame, path: str, buckets: int = BUCKETS, files: int | None = None) -> None:
    """Write the log split into ``bucket=`` folders, each ordered by customer
    and arrival.

    The rows are range-partitioned on (bucket, customer, arrival), so one
    hot customer is cut into consecutive ranges written by several tasks
    rather than one; within a bucket folder the files, read in name order,
    keep each customer's records in arrival order.
    """
    n = files or log.sparkSession.sparkContext.defaultParallelism
    order = ["bucket", "_cluster_key", "timestamp", "partition", "offset"]
    (with_customer_bucket(log, buckets)
     .repartitionByRange(n, *order)
     .sortWithinPartitions(*order)
     .drop("_cluster_key")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def committed_positions(log: DataFrame, stop) -> DataFrame:
    """Committed position per log partition: the largest offset among its
    records stamped before ``stop`` (UTC date-time text). One partially
    aggregated group-by."""
    before = F.col("timestamp") < times.utc_instant(stop)
    return (log.groupBy("partition")
            .agg(F.max(F.when(before, F.col("offset"))).alias("committed")))


def resume_after(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records after the committed position of their partition (all of them
    when nothing is committed). ``positions`` has one row per partition, so
    its size is bounded by the log's partition count."""
    pos = positions.select(F.col("partition").alias("_p"), "committed")
    return (log.join(F.broadcast(pos), F.col("partition") == F.col("_p"), "left")
            .where(F.col("committed").isNull() | (F.col("offset") > F.col("committed")))
            .select("partition", "offset", "timestamp", "key", "value"))
