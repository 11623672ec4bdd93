"""Records that a producer sent again after a failure.

A retry repeats an earlier record of its log partition, key and value alike,
at nearly the same time. Equal records further apart are separate facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import times

SPAN_SECONDS = 120
CONTENT = ["partition", "content"]
SLOT = [*CONTENT, "slot"]


def contents(log: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """(partition, offset, micros, content, slot): what retries are told by.

    ``content`` is a digest of key and value; absent ones are left out of the
    JSON text, so null differs from any text. ``slot`` numbers the stretch of
    time, one span long, that holds the record.
    """
    micros = F.unix_micros("timestamp")
    return log.select("partition", "offset", micros.alias("micros"),
                      F.unhex(F.sha2(F.to_json(F.struct("key", "value")), 256)).alias("content"),
                      times.floor_div(micros, span_seconds * 1_000_000).alias("slot"))


def held_twice(*records: DataFrame) -> DataFrame:
    """(partition, content) of what occurs more than once in all ``records``; nothing else can be a retry or have one."""
    keys = reduce(DataFrame.unionByName, [r.select(*CONTENT) for r in records])
    return keys.groupBy(*CONTENT).agg(F.count("*").alias("_count")).where("_count > 1").drop("_count")


def slot_ranges(records: DataFrame) -> DataFrame:
    """The earliest and latest time of each content in each slot."""
    return records.groupBy(*SLOT).agg(F.min("micros").alias("earliest"), F.max("micros").alias("latest"))


def repeats_of(records: DataFrame, seen: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """(partition, offset) of records that repeat one of ``seen``, the slot ranges of earlier records."""
    span = span_seconds * 1_000_000
    near = seen.select("partition", "content", "earliest", "latest", F.explode(F.array(
        F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"))
    return (records.join(near, SLOT)
            .where((F.col("earliest") <= F.col("micros") + span) & (F.col("latest") >= F.col("micros") - span))
            .select("partition", "offset"))


def repeats_within(records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """(partition, offset) of records that repeat one at a lower offset among ``records``.

    Equal records in one slot are always within the span, so only the first of
    a slot can be no retry. It alone is compared with the records of the slots
    before and after. Each record thus meets three others at most, however
    often its content repeats.
    """
    span = span_seconds * 1_000_000
    firsts = records.groupBy(*SLOT).agg(F.min(F.struct("offset", "micros")).alias("first"),
                                        F.max("offset").alias("last_offset"))
    later = (records.join(firsts.where(F.col("first.offset") < F.col("last_offset")), SLOT)
             .where(F.col("offset") > F.col("first.offset")).select("partition", "offset"))
    beside = firsts.select("partition", "content", "first", F.explode(F.array(
        F.col("slot") - 1, F.col("slot") + 1)).alias("slot"))
    across = (records.join(beside, SLOT)
              .where((F.col("offset") < F.col("first.offset")) & (F.abs(F.col("micros") - F.col("first.micros")) <= span))
              .select("partition", F.col("first.offset").alias("offset")))
    return later.unionByName(across)


def without_retries(log: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The records of a whole log that are not retries. Only digests are shuffled, not the records."""
    return log.join(repeats_within(contents(log, span_seconds), span_seconds), ["partition", "offset"], "left_anti")
