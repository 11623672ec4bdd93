"""Reading and writing keyed record logs.

A log is a table of envelope rows ``(partition, offset, timestamp, key,
value)``: exactly what a Kafka source yields once key and value are cast to
text. Logs live as Parquet folders, so the same job reads a batch snapshot
with ``spark.read`` or follows new files with ``spark.readStream``. A Kafka
topic can be read the same way by passing ``fmt="kafka"`` and its options;
the projection below then turns its binary key and value into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas

ENVELOPE_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_log(spark: SparkSession, path: str, fmt: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole log as a batch DataFrame of envelope rows."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(schemas.LOG_ENVELOPE)
    return _envelope(reader.load(path))


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Follow a log as a streaming DataFrame of envelope rows.

    For a file log, each trigger takes up to ``max_files_per_trigger`` new
    files; for Kafka pass ``startingOffsets`` and friends in ``options``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(schemas.LOG_ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _envelope(reader.load(path))


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log of received HTTP request bodies."""
    return spark.read.schema(schemas.ORDER_REQUEST_LOG).parquet(path)


def read_request_log_stream(spark: SparkSession, path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ORDER_REQUEST_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_log(df: DataFrame, path: str, mode: str = "append", cluster_by: str | None = None,
              partitions: int | None = None, files: int | None = None) -> None:
    """Append records to a file log.

    ``cluster_by`` names a column whose equal values must land in the same
    log partition (the symbol of a trade, the industry of a news change); the
    ``partition`` column that is written is a hash of it. Each log partition is
    cut into consecutive ranges of offsets, so several tasks write a hot one,
    and its files, read in name order, keep the order of the records.
    """
    out = df
    if cluster_by is not None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        order = ["partition", "offset" if "offset" in df.columns else cluster_by]
        out = (df.withColumn("partition", F.pmod(F.hash(F.col(cluster_by)), F.lit(partitions or cores)).cast("int"))
               .repartitionByRange(files or max(partitions or cores, cores), *order).sortWithinPartitions(*order))
    out.write.mode(mode).parquet(path)
