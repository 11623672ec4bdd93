"""Changelog tables: collapse a stream of keyed changes to the latest value.

A changelog row carries a key, a ``deleted`` flag and the value columns. The
latest row per key in the given order wins; when it is a deletion the key
has no row. This is one ``groupBy`` with ``max_by``, which aggregates
partially before the shuffle, so a key with many changes costs no more than
a key with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_ORDER = ["offset", "partition"]


def latest_by_key(changes: DataFrame, key: str | list[str], values: list[str],
                  order: list[str] = LOG_ORDER, deleted: str = "deleted",
                  keep: list[str] | None = None) -> DataFrame:
    """Latest live row per key; keys whose latest change is a deletion vanish."""
    keys = [key] if isinstance(key, str) else list(key)
    carried = [deleted, *values, *(keep or [])]
    last = F.max_by(F.struct(*carried), F.struct(*[F.col(c) for c in order]))
    return (changes.groupBy(*keys).agg(last.alias("_last"))
            .where(~F.col(f"_last.{deleted}"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in [*values, *(keep or [])]]))


def latest_news_by_industry(news: DataFrame) -> DataFrame:
    """Current news per industry key from decoded news changes."""
    return latest_by_key(news, "industryKey", ["newsIndustry", "news"], keep=["offset"])


def latest_customer_names(customers: DataFrame) -> DataFrame:
    """Current name per customer from decoded customer changes."""
    return latest_by_key(customers, "customerId", ["name"])


def compact_changelog(changes: DataFrame, key: str, since: Column) -> DataFrame:
    """The changes that lookups at or after ``since`` can still need.

    Per key these are all changes from then on, the one current at that moment
    (latest by time, then offset, then partition) and the last in log order,
    which decides the key's latest value. Each record stays once. Older changes
    are reduced by partial aggregation, so a key with a long history is never
    gathered.
    """
    row = F.struct(*changes.columns)
    older = F.col("timestamp") < since
    recent = changes.where(~older).dropDuplicates(["partition", "offset"])
    current = F.max_by(F.when(older, row), F.when(older, F.struct("timestamp", "offset", "partition")))
    last = F.max_by(row, F.struct("offset", "partition"))
    kept = (changes.groupBy(key).agg(current.alias("current"), last.alias("last"))
            .select(F.array_distinct(F.filter(F.array("current", "last"), lambda r: r["timestamp"] < since)).alias("kept")))
    return recent.unionByName(kept.select(F.inline("kept")))
