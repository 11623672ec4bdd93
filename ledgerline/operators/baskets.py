"""Items that customers buy together.

A basket is what one customer bought in one store on one day. Baskets are split
into blocks of items and every pair of blocks is counted by itself, so the
pairs of a huge basket are spread over many tasks and none is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASKET = ["customerId", "storeId", "day"]
BLOCK_ITEMS = 256


def basket_items(purchases: DataFrame) -> DataFrame:
    """The distinct items of every basket."""
    return purchases.select("customerId", "storeId", F.to_date("date").alias("day"), "item").distinct()


def pair_counts(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item, companion, together) for every two items in a common basket, item < companion."""
    sizes = items.groupBy(*BASKET).agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    blocks = items.join(sizes, BASKET).withColumn("own", own).select(
        *BASKET, "item", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # Every item goes to the pairs of its block with each block; a pair of blocks is one join key.
    placed = blocks.select(*BASKET, "item", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    left = placed.where("own = low")
    right = placed.where("own = high").select(*BASKET, "low", "high", F.col("item").alias("companion"))
    return (left.join(right, [*BASKET, "low", "high"])
            .where((F.col("low") < F.col("high")) | (F.col("item") < F.col("companion")))
            .groupBy(F.least("item", "companion").alias("item"), F.greatest("item", "companion").alias("companion"))
            .agg(F.count("*").alias("together")))


def bought_together(purchases: DataFrame, count: int = 5) -> DataFrame:
    """For each item the ``count`` items that share most baskets with it, ties by name.

    ``baskets`` counts the baskets that hold the item.
    """
    items = basket_items(purchases)
    pairs = pair_counts(items)
    both = pairs.select(F.inline(F.array(
        F.struct("item", "companion", "together"),
        F.struct(F.col("companion").alias("item"), F.col("item").alias("companion"), "together"))))
    order = Window.partitionBy("item").orderBy(F.desc("together"), "companion")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    baskets = items.groupBy("item").agg(F.count("*").alias("baskets"))
    return ranked.join(baskets, "item").select("item", "rank", "companion", "together", "baskets")
