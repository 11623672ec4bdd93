"""Following a log from its end instead of from its first record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import times
from ledgerline.sources.logs import read_log, read_log_stream
from ledgerline.streaming.sinks import batch_path, write_batch_once


def latest_positions(log: DataFrame, before: str | None = None) -> DataFrame:
    """(partition, committed): the largest offset of each log partition.

    With ``before`` (UTC date-time text), the position the log had reached by
    then. Record times before 1970 are invalid and don't count for that.
    """
    records = log if before is None else log.where(
        (F.col("timestamp") >= F.timestamp_micros(F.lit(0))) & (F.col("timestamp") < times.utc_instant(before)))
    return records.groupBy("partition").agg(F.max("offset").alias("committed"))


def is_newer(positions: dict[int, int]) -> Column:
    """Whether a record lies behind the position of its log partition, or has none.

    A plain comparison with one constant per log partition, which reaches the
    Parquet scan: files and row groups that end before it are not read.
    """
    newer = ~F.col("partition").isin(list(positions))
    for partition, offset in sorted(positions.items()):
        newer = newer | ((F.col("partition") == partition) & (F.col("offset") > offset))
    return newer


def read_new_records(spark: SparkSession, source: str, positions_dir: str, before: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a file log, leaving out what it held at the first start.

    The positions of that moment, or of ``before``, are stored in
    ``positions_dir``. A restart keeps them and goes on from the stream's own
    checkpoint, so it misses nothing that arrived in between.
    """
    write_batch_once(latest_positions(read_log(spark, source), before), positions_dir, 0)
    # One row per log partition.
    stored = spark.read.schema("partition int, committed bigint").parquet(batch_path(positions_dir, 0)).collect()
    log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return log.where(is_newer({r.partition: r.committed for r in stored}))
