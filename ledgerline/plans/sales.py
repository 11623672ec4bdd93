"""Beer sale job: time repair, routing by currency and the two sales logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import decode, sales as S
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import read_log, table_path
from ledgerline.streaming.positions import is_newer, latest_positions

# Moment at which a job is taken to have begun following the log from its end.
START_AT = "2024-03-18 00:00:00"


def beer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "beer_log"))


def decode_beer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_beer_sales(beer_log(spark, data_dir))


def beer_sale_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beer sale records that fail strict decoding, with a reason."""
    return decode.beer_sale_rejects(beer_log(spark, data_dir))


def beer_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beer sale records with an invalid time and no earlier valid time in
    their log partition: the errors the time repair reports."""
    return S.unrepairable_records(beer_log(spark, data_dir))


def repair_beer_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.repair_timestamps(beer_log(spark, data_dir))


def convert_beer_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.convert_currency(decode.decode_beer_sales(beer_log(spark, data_dir))).select(
        "partition", "offset", "currency", "totalSale", "numberCases", "beeType")


def routed_sales(log: DataFrame) -> DataFrame:
    """Check every record once, repair times over all of them (valid or not),
    then keep accepted sales with a usable time and route them."""
    checked = S.with_repaired_time(decode.check_beer_sales(log))
    usable = checked.where(F.col("reason").isNull() & F.col("eventTime").isNotNull())
    return S.route_sales(usable).select(*S.ROUTED_ROW)


def route_beer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_sales(beer_log(spark, data_dir))


def sales_from_latest(spark: SparkSession, data_dir: str, start: str = START_AT) -> DataFrame:
    """Routed sales behind the newest position that the log had at ``start``.

    What a job leaves that began to follow the log at that moment."""
    log = beer_log(spark, data_dir)
    # One row per log partition.
    reached = {r.partition: r.committed for r in latest_positions(log, start).collect()}
    return routed_sales(log.where(is_newer(reached)))


def run_beer_sales_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Run the beer sale job: one checked and time-repaired table, then the
    time errors, the rejects and both sales logs from it."""
    out = out_dir or new_work_dir(spark, "beer-sales-flow")
    paths = {name: f"{out}/{name}" for name in
             ["checked", "time_errors", "rejects", "domestic", "international"]}
    repaired = S.with_repaired_time(decode.check_beer_sales(beer_log(spark, data_dir)))
    # Time errors keep their raw record too, so they count as not valid here;
    # the record key is part of the routed output and is kept on every row.
    no_time = F.when(F.col("eventTime").isNull(), F.lit("no valid time"))
    staged = decode.for_staging(repaired.withColumn("reason", F.coalesce(F.col("reason"), no_time)),
                                raw=("value",))
    staged.write.mode("overwrite").partitionBy("valid").parquet(paths["checked"])
    checked = spark.read.parquet(paths["checked"])
    (checked.where(F.col("eventTime").isNull())
     .select("partition", "offset", "timestamp", "key", "value")
     .write.mode("overwrite").parquet(paths["time_errors"]))
    (checked.where((F.col("valid") == 0) & (F.col("reason") != "no valid time"))
     .select(*decode.REJECT_ROW).write.mode("overwrite").parquet(paths["rejects"]))
    usable = checked.where(F.col("valid") == 1)
    routed = S.route_sales(usable).select(*S.ROUTED_ROW)
    for route in (S.DOMESTIC, S.INTERNATIONAL):
        routed.where(F.col("route") == route).write.mode("overwrite").parquet(paths[route])
    return paths


def beer_sales_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the beer sale job and return both sales logs together."""
    paths = run_beer_sales_flow(spark, data_dir)
    return spark.read.parquet(paths[S.DOMESTIC], paths[S.INTERNATIONAL]).select(*S.ROUTED_ROW)
