"""The top-five change stream: each industry's top five after every trade.

After each trade (in arrival order: offset, then log partition) the traded
symbol's volume changes, so the top five of its first-seen industry may
change. Built-in window functions cannot keep a ranking over a running set,
so this is the one batch operator with Python in its data path, and it is
kept small:

1. Running totals per trade come from ``share_volume_updates`` (chunked).
2. For each (symbol, offset chunk) the total at the chunk's end is one
   aggregate row. It holds until the next chunk in which the symbol trades.
3. A chunk of an industry needs the starting totals of the symbols that trade
   in it, and of the others only the five largest, since those stand still.
4. Trades are grouped by (industry, chunk) and cogrouped with these totals.
   Each group keeps its symbols ranked and moves only the traded one.

A hot industry is thus spread over its chunks, and no group holds more than
one chunk of trades and the totals of the symbols in it.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The group function runs in Python workers; ship it by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_N = 5
UPDATE_SCHEMA = ("partition int, offset bigint, industry string, "
                 "top array<struct<symbol: string, shares: bigint, industry: string>>")


def _starting_totals(updates: DataFrame) -> DataFrame:
    """(industry, _chunk, symbol, shares) that can matter within each chunk."""
    ends = (updates.groupBy("industry", "symbol", "_chunk")
            .agg(F.max_by("shares", F.struct("offset", "partition")).alias("shares")))
    last = ends.groupBy("industry").agg(F.max("_chunk").alias("_last"))
    following = F.lead("_chunk").over(Window.partitionBy("industry", "symbol").orderBy("_chunk"))
    held = ends.withColumn("_next", following).join(last, "industry")
    trading = held.where("_next is not null").select("industry", F.col("_next").alias("_chunk"), "symbol", "shares")
    first, until = F.col("_chunk") + 1, F.coalesce(F.col("_next") - 1, F.col("_last"))
    idle = held.select("industry", "symbol", "shares",
                       F.explode(F.when(first <= until, F.sequence(first, until))).alias("_chunk"))
    rank = F.row_number().over(Window.partitionBy("industry", "_chunk").orderBy(F.col("shares").desc(), "symbol"))
    # New column identities, since the result meets the updates it came from.
    return (trading.unionByName(idle.withColumn("_rank", rank).where(F.col("_rank") <= TOP_N).drop("_rank"))
            .toDF("industry", "_chunk", "symbol", "shares"))


def _replay(trades: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
    """Top five of the industry after each trade of one chunk."""
    if trades.empty:
        return pd.DataFrame(columns=["partition", "offset", "industry", "top"])
    totals = {symbol: int(shares) for symbol, shares in zip(before["symbol"], before["shares"])}
    ranked = sorted((-shares, symbol) for symbol, shares in totals.items())
    trades = trades.sort_values(["offset", "partition"], kind="stable")
    industry = trades["industry"].iloc[0]
    tops, first, top = [], None, None
    for symbol, shares in zip(trades["symbol"], trades["shares"]):
        if symbol in totals:
            del ranked[bisect_left(ranked, (-totals[symbol], symbol))]
        totals[symbol] = int(shares)
        insort(ranked, (-totals[symbol], symbol))
        if ranked[:TOP_N] != first:  # most trades leave the top as it is, and share one list
            first = ranked[:TOP_N]
            top = [{"symbol": s, "shares": -v, "industry": industry} for v, s in first]
        tops.append(top)
    return pd.DataFrame({"partition": trades["partition"].astype("int32").to_numpy(),
                         "offset": trades["offset"].astype("int64").to_numpy(),
                         "industry": industry, "top": tops})


def top_symbols_updates(updates: DataFrame, chunk: F.Column) -> DataFrame:
    """``updates``: per-trade running totals (partition, offset, symbol,
    shares, industry) as from ``share_volume_updates``; ``chunk``: a
    non-decreasing function of the offset."""
    staged = updates.withColumn("_chunk", chunk)
    return (staged.groupBy("industry", "_chunk")
            .cogroup(_starting_totals(staged).groupBy("industry", "_chunk"))
            .applyInPandas(_replay, UPDATE_SCHEMA))
