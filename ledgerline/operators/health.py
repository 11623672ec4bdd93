"""What a log holds: usable, rejected, deleted, repeated and late records per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import sequences


def health_report(checked: DataFrame, deletes: bool, chunk_offsets: int = 1 << 20) -> DataFrame:
    """One row per log partition.

    ``checked`` has the envelope and ``reason``, null for usable records. With
    ``deletes``, a null value deletes its key and is neither usable nor
    rejected. Repeats have the key and value of a record at a lower offset.
    ``maxLateness`` says by how many milliseconds a record's time lies behind
    that of an earlier record at most; invalid times before 1970 don't count.
    Each partition is split into ranges of offsets, so one large partition is
    read by many tasks.
    """
    deleted = F.col("value").isNull() & F.lit(deletes)
    content = F.sha2(F.to_json(F.struct("key", "value")), 256)
    marked = checked.select(
        "partition", "offset", F.when(F.col("timestamp") >= F.timestamp_micros(F.lit(0)), F.unix_micros("timestamp")).alias("micros"),
        content.alias("content"), deleted.alias("deleted"), (F.col("reason").isNull() & ~deleted).alias("accepted"))
    counts = (marked.groupBy("partition", "content").agg(
        F.count("*").alias("records"), F.count_if("accepted").alias("accepted"),
        F.count_if("deleted").alias("deletions"), F.max("offset").alias("lastOffset"))
        .groupBy("partition").agg(*[F.sum(c).alias(c) for c in ("records", "accepted", "deletions")],
                                  F.sum(F.col("records") - 1).alias("repeats"), F.max("lastOffset").alias("lastOffset")))
    ahead = sequences.highest_before(marked.select("partition", "offset", "micros"), ["partition"], ["offset"], "micros",
                                     sequences.offset_chunk(F.col("offset"), chunk_offsets), "highest")
    late = ahead.groupBy("partition").agg(F.max(F.col("highest") - F.col("micros")).alias("late"))
    return counts.join(late, "partition").select(
        "partition", "records", "accepted", "deletions",
        (F.col("records") - F.col("accepted") - F.col("deletions")).alias("rejected"), "repeats", "lastOffset",
        F.expr("greatest(coalesce(late, 0), 0) div 1000").alias("maxLateness"))
