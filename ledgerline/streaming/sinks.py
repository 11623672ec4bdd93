"""Batch-addressed sinks that make ``foreachBatch`` outputs exactly once.

Structured Streaming replays a micro-batch with the same ``batch_id`` and
the same input after a failure. Each output of a batch is written to a hidden
folder and moved to its own ``batch=<id>`` folder when complete, so queries
that follow the table never see half a batch. A replay skips batches whose
folder exists, so it neither duplicates nor changes any row.
Readers see a table of all batch folders, with ``batch`` as a partition
column for pruning and ordering.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as an object of it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _file_system(spark, path)
    return files.exists(location)


def is_complete(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, f"{batch_path(root, batch_id)}/_SUCCESS")


def write_batch_once(df: DataFrame, root: str, batch_id: int,
                     partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of the table at ``root`` unless that
    batch is already complete. Returns whether it wrote.

    An attempt that dies leaves its hidden folder behind; no reader looks there."""
    spark, path = df.sparkSession, batch_path(root, batch_id)
    if is_complete(spark, root, batch_id):
        return False
    pending = f"{root.rstrip('/')}/_pending/{batch_id}-{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(pending)
    files, source = _file_system(spark, pending)
    if not files.rename(source, _file_system(spark, path)[1]):
        raise OSError(f"could not move the finished batch to {path}")
    return True


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All completed batches of a batch-addressed table, with ``batch``."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def completed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the completed batches of a batch-addressed table (a listing of
    its folder, not a scan of its rows)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    ids = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next whole version of the table at ``root`` and return its number.

    Versions appear in one step and old ones stay, so readers always see a whole table."""
    version = max(completed_batches(df.sparkSession, root), default=-1) + 1
    write_batch_once(df, root, version)
    return version


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a table written by :func:`publish`."""
    return spark.read.parquet(batch_path(root, completed_batches(spark, root)[-1]))


def state_log(spark: SparkSession, updates_root: str, schema: str, snapshots_root: str | None = None,
              up_to_batch: int | None = None) -> DataFrame:
    """The latest snapshot and the change batches after it, with ``batch``.

    Reading this does not grow with the number of batches, as long as the job
    writes snapshots. Without any batch the table is empty."""
    def done(root: str | None) -> list[int]:
        return [b for b in completed_batches(spark, root) if up_to_batch is None or b <= up_to_batch] if root else []

    snapshot = done(snapshots_root)[-1:]
    newer = [b for b in done(updates_root) if not snapshot or b > snapshot[0]]
    log = spark.createDataFrame([], f"{schema}, batch int")
    for root, batches in ((snapshots_root, snapshot), (updates_root, newer)):
        if batches:
            log = log.unionByName(spark.read.schema(schema).option("basePath", root)
                                  .parquet(*[batch_path(root, b) for b in batches]))
    return log


def write_snapshot_if_due(state: DataFrame, root: str, batch_id: int, every: int) -> None:
    if batch_id > 0 and batch_id % every == 0:
        write_batch_once(state, root, batch_id)
