"""Stored intermediate tables and batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 2000


def bound_batches(spark: SparkSession) -> None:
    """Hand fewer rows at once to Python workers, since texts are long.

    A smaller limit that the session already has stays.
    """
    if int(spark.conf.get(BATCH_ROWS)) > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, so lost executors never cost more than one step.
    Joins of stored tables shuffle both sides, which lets adaptive execution
    split a hot key.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Regroup a partition sorted by ``key`` into frames that never split a key.

    A frame holds about ``rows`` rows, or one key's rows when those are more.
    """
    held: list[pd.DataFrame] = []
    count = 0
    for frame in frames:
        held.append(frame)
        count += len(frame)
        last = frame[key].to_numpy()
        if count < rows or last[0] == last[-1]:
            continue
        cut = int(np.searchsorted(last, last[-1]))
        held[-1] = frame.iloc[:cut]
        yield pd.concat(held, ignore_index=True)
        held, count = [frame.iloc[cut:]], len(frame) - cut
    if count:
        yield pd.concat(held, ignore_index=True)


def exact_copies(docs: DataFrame, name: str) -> DataFrame:
    """(copy_id, first_id) for every document whose text a smaller id also has.

    A null text counts as empty. Rows without an id are left out.
    """
    digests = stored(docs.where("doc_id is not null").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), f"{name}-digests")
    firsts = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                                  F.max("doc_id").alias("last_id"))
                    .where("first_id < last_id").drop("last_id"), f"{name}-firsts")
    return (digests.join(firsts, "digest").where("doc_id > first_id")
            .select(F.col("doc_id").alias("copy_id"), "first_id").distinct())
