"""Purchase job: queries over a purchase log and the whole flow that writes
every purchase output.

Each query function takes ``(spark, data_dir)``, reads the ``purchase_log``
table of that folder (and ``customer_log`` where named) and returns a lazy
DataFrame. :func:`run_purchase_flow` reads the log once, decodes it, stores
the masked feed and derives every side output from that stored feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import baskets, decode, encode, erasure, layout, purchases as P
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import read_log, table_path

# Stop time used when showing a restart from committed positions.
RESUME_STOP = "2024-03-18 00:00:00"


def purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "purchase_log"))


def _masked(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mask_purchases(decode.decode_purchases(purchase_log(spark, data_dir)))


def decode_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases, strictly validated, with the envelope."""
    return decode.decode_purchases(purchase_log(spark, data_dir))


def purchase_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase records that fail strict decoding, with a reason."""
    return decode.purchase_rejects(purchase_log(spark, data_dir))


def masked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases above the minimum spend with the card number masked."""
    return P.masked_columns(_masked(spark, data_dir))


def employee_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked purchases of the flagged employee id, with all their columns."""
    return P.masked_columns(P.employee_purchases(_masked(spark, data_dir)))


def employee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged purchases upserted by purchase date; the last one wins."""
    return P.employee_audit(P.employee_purchases(_masked(spark, data_dir)))


def department_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked purchases re-keyed by customer, split into coffee and electronics."""
    return P.department_branches(_masked(spark, data_dir)).select(*P.BRANCH_ROW)


def correlated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coffee and electronics purchases of one customer within 25 seconds."""
    return P.correlate_purchases(P.department_branches(_masked(spark, data_dir)))


def purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.purchase_patterns(_masked(spark, data_dir))


def running_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward points with each customer's running total in arrival order."""
    return P.running_rewards(_masked(spark, data_dir))


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_log(spark, table_path(data_dir, "customer_log"))
    return customers.select(F.col("key").alias("customerId"))


def reward_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point balance of every known customer; zero for those without purchases."""
    return P.reward_balances(_masked(spark, data_dir), known_customers(spark, data_dir))


def purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction records of every valid purchase, unfiltered and unmasked."""
    return P.to_transactions(decode.decode_purchases(purchase_log(spark, data_dir)))


def purchase_event_time(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return P.purchase_event_time(decode.decode_purchases(purchase_log(spark, data_dir)), zone)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items most often bought with each item."""
    return baskets.bought_together(decode.decode_purchases(purchase_log(spark, data_dir)))


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day, store and department, with subtotals and a grand total."""
    return P.sales_report(decode.decode_purchases(purchase_log(spark, data_dir)))


def write_erased_purchases(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the purchase table again without what identifies deleted customers."""
    customers = decode.decode_customer_names(read_log(spark, table_path(data_dir, "customer_log")))
    erasure.erase_customers(decode.decode_purchases(purchase_log(spark, data_dir)),
                            erasure.deleted_customers(customers)).write.parquet(out_dir)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rewritten purchase table, in which deleted customers cannot be identified."""
    out_dir = new_work_dir(spark, "erased-purchases")
    write_erased_purchases(spark, data_dir, out_dir)
    return spark.read.parquet(out_dir)


def write_purchases_by_customer(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the purchase log split into eight customer buckets, each ordered
    by customer and arrival."""
    layout.write_clustered(purchase_log(spark, data_dir), out_dir)


def cluster_purchases_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log by customer and return the bucket of every record."""
    out_dir = new_work_dir(spark, "purchases-by-customer")
    write_purchases_by_customer(spark, data_dir, out_dir)
    return spark.read.schema("partition int, offset bigint, bucket int").parquet(out_dir)


def purchase_log_resume(spark: SparkSession, data_dir: str, stop: str = RESUME_STOP) -> DataFrame:
    """Records a reader restarted after ``stop`` returns: everything after
    each partition's committed position."""
    log = purchase_log(spark, data_dir)
    return layout.resume_after(log, layout.committed_positions(log, stop))


def encode_masked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.encode_masked_purchases(P.masked_columns(_masked(spark, data_dir)))


# ------------------------------------------------------------------- flow

def run_purchase_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      log: DataFrame | None = None) -> dict[str, str]:
    """Run the whole purchase job and return the folder of each output.

    The log is read and decoded once; the decoded rows are written, so the
    rejects and the masked feed come from that stored table rather than
    from a second decode. Every later output reads the stored masked feed.
    """
    out = out_dir or new_work_dir(spark, "purchase-flow")
    src = log if log is not None else purchase_log(spark, data_dir)
    paths = {name: f"{out}/{name}" for name in [
        "checked", "purchase_rejects", "masked", "masked_log", "employee_audit",
        "department_branches", "correlated_purchases", "purchase_patterns",
        "running_rewards", "reward_balances", "transactions_log"]}
    staged = decode.for_staging(decode.check_purchases(src))
    staged.write.mode("overwrite").partitionBy("valid").parquet(paths["checked"])
    checked = spark.read.parquet(paths["checked"])
    rejects = decode.rejected(checked.where(F.col("valid") == 0), decode.REJECT_ROW)
    rejects.write.mode("overwrite").parquet(paths["purchase_rejects"])
    accepted = decode.accepted(checked.where(F.col("valid") == 1), decode.PURCHASE_ROW)
    encode.encode_transactions(accepted).write.mode("overwrite").parquet(paths["transactions_log"])
    masked_feed = P.mask_purchases(accepted)
    masked_feed.write.mode("overwrite").parquet(paths["masked"])
    masked = spark.read.parquet(paths["masked"])
    encode.encode_masked_purchases(masked).write.mode("overwrite").parquet(paths["masked_log"])
    P.employee_audit(P.employee_purchases(masked)).write.mode("overwrite").parquet(paths["employee_audit"])
    branches = P.department_branches(masked).select(*P.BRANCH_ROW)
    branches.write.mode("overwrite").partitionBy("branch").parquet(paths["department_branches"])
    stored_branches = spark.read.parquet(paths["department_branches"])
    P.correlate_purchases(stored_branches).write.mode("overwrite").parquet(paths["correlated_purchases"])
    P.purchase_patterns(masked).write.mode("overwrite").parquet(paths["purchase_patterns"])
    P.running_rewards(masked).write.mode("overwrite").parquet(paths["running_rewards"])
    P.reward_balances(masked, known_customers(spark, data_dir)).write.mode("overwrite").parquet(
        paths["reward_balances"])
    return paths


def balances_of(spark: SparkSession, balances_path: str, customers: list[str]) -> DataFrame:
    """Point lookup of stored reward balances; the filter reaches the Parquet scan."""
    return spark.read.parquet(balances_path).where(F.col("customerId").isin(customers))


def purchase_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the purchase job and return its masked feed as written."""
    paths = run_purchase_flow(spark, data_dir)
    return spark.read.parquet(paths["masked"]).select(*P.MASKED_ROW)
