"""What sales of shares earned, set against the oldest shares bought (first in, first out).

Shares are numbered in the order in which a customer bought them. A buy is then
a range of numbers, and so is what a sale takes from earlier buys; where the
ranges overlap, the sale draws on the buy. Shares that a sale takes beyond all
buys were held before the log began and have no number.

Both steps are ordered work per customer and symbol, cut into chunks: of time
while the ranges are found, and of share numbers while they are matched. A chunk
of numbers holds at most one buy and one sale per share, whatever the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import times
from ledgerline.operators import sequences

HOLDING = ["customerId", "symbol"]
# The last three only order records that repeat a log position.
TRADE_ORDER = ["eventTime", "offset", "partition", "purchase", "shares", "price"]
CHUNK_SHARES = 1 << 20


def share_ranges(trades: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Trades with the share numbers [``start``, ``stop``) that they bought or sold.

    ``buys`` counts the buys so far, and ``unnumbered`` the shares of a sale
    that were held before the log began.
    """
    shares = F.col("shares").cast("decimal(38,0)")
    bought = F.when(F.col("purchase"), shares).otherwise(0)
    change = F.when(F.col("purchase"), shares).otherwise(-shares)
    within = Window.partitionBy(*HOLDING, "chunk").orderBy(*TRADE_ORDER)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (trades.where("shares > 0").select("partition", *HOLDING, "offset", "eventTime", "purchase", "shares", "price")
              .withColumn("chunk", times.time_bucket(F.col("eventTime"), chunk_seconds))
              .withColumns({"bought": F.sum(bought).over(so_far), "balance": F.sum(change).over(so_far),
                            "buys": F.count(F.when(F.col("purchase"), 1)).over(so_far)})
              .withColumn("lowest", F.min("balance").over(within.rowsBetween(Window.unboundedPreceding, -1))))
    sums = staged.groupBy(*HOLDING, "chunk").agg(
        F.max("bought").alias("bought"), F.max("buys").alias("buys"), F.sum(change).alias("balance"),
        F.min("balance").alias("lowest"))
    before = Window.partitionBy(*HOLDING).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (sums.withColumns({f"{name}0": F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("bought", "buys", "balance")})
             .withColumn("lowest0", F.min(F.col("balance0") + F.col("lowest")).over(before))
             .select(*HOLDING, "chunk", "bought0", "buys0", "balance0", "lowest0"))
    # The balance falls below zero by the shares that were held before.
    zero = F.lit(0).cast("decimal(38,0)")
    held_before = -F.least(zero, "lowest0", F.col("balance0") + F.col("lowest"))
    balance, total = F.col("balance0") + F.col("balance"), F.col("bought0") + F.col("bought")
    unnumbered = F.greatest(zero, -balance - F.col("held_before"))
    stop = F.when(F.col("purchase"), total).otherwise(total - balance - F.col("held_before") - unnumbered)
    return (staged.join(seeds, [*HOLDING, "chunk"]).withColumn("held_before", held_before)
            .select("partition", "offset", *HOLDING, "eventTime", "purchase", "price", "shares",
                    (F.col("buys0") + F.col("buys")).alias("buys"), unnumbered.cast("bigint").alias("unnumbered"),
                    stop.alias("stop"))
            .withColumn("start", F.col("stop") - F.col("shares") + F.when(F.col("purchase"), 0).otherwise(F.col("unnumbered"))))


def match_ranges(ranges: DataFrame, chunk_shares: int = CHUNK_SHARES) -> DataFrame:
    """One row per sale and buy it draws on, and a last one for shares held before.

    Along the share numbers, each buy and each sale begins where the one before
    it ended. So the latest of both that began is what overlaps.
    """
    chunk = F.floor(F.col("start") / chunk_shares)
    order = ["start", "sale", "stop"]
    lot = F.struct(F.col("buys").alias("number"), "eventTime", "price", "stop")
    placed = ranges.withColumn("sale", ~F.col("purchase")).withColumn("bought", F.when(F.col("purchase"), lot))
    lots = sequences.fill_forward(placed, HOLDING, order, "bought", chunk, "lot")
    drawn = F.struct("partition", "offset", "eventTime", "price", "stop", F.col("lot.number").alias("first"))
    both = sequences.fill_forward(lots.withColumn("sold", F.when(F.col("sale"), drawn)), HOLDING, order, "sold", chunk, "drawn")

    overlap = F.struct(
        F.col("drawn.partition").alias("partition"), F.col("drawn.offset").alias("offset"),
        (F.col("lot.number") - F.col("drawn.first") + 1).cast("int").alias("lot"),
        F.col("drawn.eventTime").alias("soldAt"), F.col("lot.eventTime").alias("boughtAt"),
        F.when(F.col("drawn").isNotNull(), F.least("lot.stop", "drawn.stop") - F.col("start")).cast("bigint").alias("shares"),
        F.col("drawn.price").alias("salePrice"), F.col("lot.price").alias("buyPrice"))
    lots_drawn = F.when(F.col("stop") > F.col("start"), F.col("buys") - F.col("lot.number") + 1).otherwise(0)
    older = F.struct(
        "partition", "offset", (lots_drawn + 1).cast("int").alias("lot"), F.col("eventTime").alias("soldAt"),
        F.lit(None).cast("timestamp").alias("boughtAt"),
        F.when(F.col("sale"), F.col("unnumbered")).otherwise(0).alias("shares"),
        F.col("price").alias("salePrice"), F.lit(None).cast(ranges.schema["price"].dataType).alias("buyPrice"))
    return both.select(*HOLDING, F.inline(F.array(overlap, older))).where("shares > 0")


def priced_gains(matched: DataFrame) -> DataFrame:
    """Exact proceeds, cost and gain of every matched row."""
    def amount(price: str):
        return (F.col("shares") * F.col(price)).cast("decimal(38,4)")

    return matched.select("partition", "offset", "lot", *HOLDING, "soldAt", "boughtAt", "shares",
                          amount("salePrice").alias("proceeds"), amount("buyPrice").alias("cost"),
                          (amount("salePrice") - amount("buyPrice")).cast("decimal(38,4)").alias("gain"))
