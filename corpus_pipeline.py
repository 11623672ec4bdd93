"""From raw documents to token ids: the training-text pipeline.

Every stage takes (spark, docs, data_dir) and returns what it keeps of
``docs``; all but the last return the columns of the documents table. ``run``
writes each stage's result to the shared work folder before the next reads it.
Rows without a doc_id pass the stages that decide by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontaminate, language, personal_data, simhash
from ledgerline.llm.tables import read_documents, stored


def label_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language from its text; documents without any letters go.

    Where no language could be learnt or told, ``lang`` is ``language.UNKNOWN``.
    """
    model = language.train(docs)
    found = docs.withColumn("_found", language.language_of(F.col("text"), model, spark))
    return (found.where(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = stored(ids.select(F.col("doc_id").alias("_gone")).where("_gone is not null").distinct(), "gone")
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, decontaminate.benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks())


STAGES = [
    ("language", label_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
