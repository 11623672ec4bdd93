"""Ordered per-key computations that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one customer, symbol or log partition holds a large share of
the data, that task holds it all. The helpers here cut each key's sequence
into chunks by a monotone function of the order (a time bucket or an offset
range):

1. the rows are windowed per (key, chunk), so one key spreads over many tasks;
2. a small per-(key, chunk) summary is aggregated with partial aggregation;
3. a window over the summary, one row per chunk, carries the state from
   chunk to chunk, and the result is joined back as each chunk's seed.

Every key is chunked in the same way, whatever the size of the data. Joins
with the summary are left to adaptive execution, which broadcasts it only when
its measured size is below the threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import times

_CHUNK = "_chunk"


def _join_seed(df: DataFrame, seed: DataFrame, by: list[str]) -> DataFrame:
    keys = [*by, _CHUNK]
    renamed = seed.select(*[F.col(k).alias(f"_seed_{k}") for k in keys],
                          *[c for c in seed.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_seed_{k}")) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"_seed_{k}" for k in keys])


def running_total(df: DataFrame, by: list[str], order: list[str | Column],
                  value: str | Column, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and
    including this one in ``order``. ``chunk`` must not decrease along
    ``order`` within a key."""
    staged = df.withColumns({_CHUNK: chunk, "_v": F.col(value) if isinstance(value, str) else value})
    sums = staged.groupBy(*by, _CHUNK).agg(F.sum("_v").alias("_chunk_sum"))
    before = Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    seed = sums.select(*by, _CHUNK, F.sum("_chunk_sum").over(before).alias("_seed"))
    within = (Window.partitionBy(*by, _CHUNK).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_join_seed(staged, seed, by)
            .withColumn(out, F.coalesce(F.col("_seed"), F.lit(0)) + F.sum("_v").over(within))
            .drop(_CHUNK, "_v", "_seed"))


def fill_forward(df: DataFrame, by: list[str], order: list[str], value: str,
                 chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key at or before this
    row in ``order`` (null when there is none). ``value`` may be a struct,
    which lets a carried "deleted" marker replace an earlier value."""
    staged = df.withColumn(_CHUNK, chunk)
    last_in_chunk = F.max(F.when(F.col(value).isNotNull(),
                                 F.struct(*[F.col(c) for c in order], F.col(value).alias("_val"))))
    summary = staged.groupBy(*by, _CHUNK).agg(last_in_chunk.alias("_last"))
    before = Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    seed = summary.select(*by, _CHUNK,
                          F.last(F.col("_last._val"), ignorenulls=True).over(before).alias("_seed"))
    within = (Window.partitionBy(*by, _CHUNK).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_join_seed(staged, seed, by)
            .withColumn(out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within),
                                        F.col("_seed")))
            .drop(_CHUNK, "_seed"))


def highest_before(df: DataFrame, by: list[str], order: list[str], value: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the key's earlier rows in
    ``order``, this one left out (null for the first)."""
    staged = df.withColumn(_CHUNK, chunk)
    summary = staged.groupBy(*by, _CHUNK).agg(F.max(value).alias("_highest"))
    before = Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    seed = summary.select(*by, _CHUNK, F.max("_highest").over(before).alias("_seed"))
    within = Window.partitionBy(*by, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (_join_seed(staged, seed, by)
            .withColumn(out, F.greatest("_seed", F.max(value).over(within))).drop(_CHUNK, "_seed"))


def offset_chunk(offset: Column, width: int = 1 << 20) -> Column:
    """Chunk index of a log offset: consecutive ranges of ``width`` offsets."""
    return times.floor_div(offset, width)
