"""Purchase operators: spend filter, card masking, employee audit, department
routing, coffee/electronics correlation, patterns, rewards and transactions.

All take the typed purchases of :func:`ledgerline.operators.decode.decode_purchases`
(or the masked feed derived from it). Arrival order of purchases is record
timestamp, then log partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import times
from ledgerline.operators import sequences

MIN_SPEND = 100
CARD_MASK = "XXXXXXX"
FLAGGED_EMPLOYEE = "0000"
BRANCHES = ("Coffee", "Electronics")
CORRELATION_WINDOW = "25 seconds"
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

MASKED_ROW = ["partition", "offset", "keyCustomerId", "keyDate", *schemas.PURCHASE_COLUMNS]


def spend():
    """price * quantity as an exact DECIMAL(29,4)."""
    return F.col("price") * F.col("quantity")


def filter_min_spend(purchases: DataFrame, threshold=MIN_SPEND) -> DataFrame:
    """Keep purchases whose spend is strictly above ``threshold``."""
    return purchases.where(spend() > F.lit(threshold))


def mask_card(purchases: DataFrame, mask: str = CARD_MASK) -> DataFrame:
    """Replace the whole card number; no digit survives."""
    return purchases.withColumn("cardNumber", F.lit(mask))


def mask_purchases(purchases: DataFrame, threshold=MIN_SPEND) -> DataFrame:
    """The shared feed of the purchase job: spend filter, then masking.

    Keeps the envelope's timestamp so arrival order stays available to the
    operators downstream.
    """
    return mask_card(filter_min_spend(purchases, threshold))


def masked_columns(masked: DataFrame) -> DataFrame:
    return masked.select(*MASKED_ROW)


def employee_purchases(masked: DataFrame, employee_id: str = FLAGGED_EMPLOYEE) -> DataFrame:
    """Fraud feed: purchases rung up by the flagged employee (exact text)."""
    return masked.where(F.col("employeeId") == F.lit(employee_id))


def employee_audit(flagged: DataFrame, key: str = "date") -> DataFrame:
    """Audit table keyed by ``key`` (the purchase date by default).

    A later purchase with the same key replaces an earlier one: the row kept
    is the last in arrival order. One aggregation with partial aggregation,
    so a date shared by many purchases is reduced before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.max_by(F.struct("employeeId", "item"), order)
    return (flagged.groupBy(key).agg(latest.alias("_row"))
            .select(key, "_row.employeeId", "_row.item"))


def department_branches(masked: DataFrame, branches=BRANCHES,
                        key: str = "keyCustomerId") -> DataFrame:
    """Re-key by the key's customer and route each purchase to the branch of
    its department (exact text); purchases of other departments go nowhere.

    The route is one ``CASE`` over a single scan, not one scan per branch.
    """
    route = None
    for name in branches:
        cond = F.col("department") == F.lit(name)
        route = F.when(cond, F.lit(name.lower())) if route is None else route.when(cond, F.lit(name.lower()))
    return (masked.withColumn("branch", route)
            .where(F.col("branch").isNotNull())
            .withColumn("branchKey", F.col(key)))


BRANCH_ROW = ["partition", "offset", "branch", "branchKey", *schemas.PURCHASE_COLUMNS]


def purchase_event_millis(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``eventTime``: the payload date read in ``zone``, cut to ms."""
    return df.withColumn("eventTime", times.cut_to_millis(times.local_to_instant(F.col("date"), zone)))


BAND_BUCKET_WINDOWS = 4


def band_buckets(t_us: F.Column, width_us: int) -> tuple[F.Column, F.Column]:
    """Time buckets for a band join of half-width ``width_us``.

    Buckets are ``BAND_BUCKET_WINDOWS`` windows wide. One side takes its own
    bucket; the other is copied into the distinct buckets that its interval
    [t - width, t + width] touches. That interval is narrower than a bucket,
    so it touches at most two (1.5 on average), and every pair within the
    band shares exactly one bucket."""
    size = BAND_BUCKET_WINDOWS * width_us
    own = times.floor_div(t_us, size)
    covering = F.array_distinct(F.array(times.floor_div(t_us - F.lit(width_us), size),
                                        times.floor_div(t_us + F.lit(width_us), size)))
    return own, covering


def correlate_purchases(branches: DataFrame, within: str | int = CORRELATION_WINDOW,
                        zone: str = "UTC") -> DataFrame:
    """Pairs (coffee c, electronics e) of one customer whose event times are at
    most ``within`` apart, both bounds inclusive.

    A band join on customer alone is quadratic in each customer's purchases,
    and one customer can hold a large share of them. Purchases therefore join
    on (customer, time bucket): see :func:`band_buckets`. Each join group then
    spans four windows, not a customer's whole history.
    """
    width = times.parse_interval_seconds(within)
    width_us = int(round(width * 1_000_000))
    timed = (purchase_event_millis(branches, zone).where(F.col("branchKey").isNotNull())
             .withColumn("_t", F.unix_micros("eventTime")))
    own, covering = band_buckets(F.col("_t"), width_us)
    coffee = (timed.where(F.col("branch") == "coffee")
              .select(F.col("branchKey").alias("c_key"), own.alias("c_bucket"),
                      F.col("_t").alias("c_t"), F.col("partition").alias("coffeePartition"),
                      F.col("offset").alias("coffeeOffset"), F.col("customerId").alias("c_customer"),
                      (F.col("price") * F.col("quantity")).alias("c_amount"),
                      F.col("date").alias("firstPurchaseTime")))
    electronics = (timed.where(F.col("branch") == "electronics")
                   .select(F.col("branchKey").alias("e_key"), F.explode(covering).alias("e_bucket"),
                           F.col("_t").alias("e_t"), F.col("partition").alias("electronicsPartition"),
                           F.col("offset").alias("electronicsOffset"),
                           (F.col("price") * F.col("quantity")).alias("e_amount"),
                           F.col("date").alias("secondPurchaseTime")))
    cond = ((F.col("c_key") == F.col("e_key")) & (F.col("c_bucket") == F.col("e_bucket"))
            & (F.abs(F.col("e_t") - F.col("c_t")) <= F.lit(width_us)))
    return coffee.join(electronics, cond, "inner").select(
        "coffeePartition", "coffeeOffset", "electronicsPartition", "electronicsOffset",
        F.col("c_customer").alias("customerId"),
        (F.col("c_amount") + F.col("e_amount")).alias("totalAmount"),
        "firstPurchaseTime", "secondPurchaseTime",
    )


def purchase_patterns(masked: DataFrame) -> DataFrame:
    """Zip code, item, amount and time of each purchase."""
    return masked.select("partition", "offset", "zipCode", F.col("item").alias("items"),
                         spend().alias("amount"), F.col("date").alias("dateTime"))


def reward_points(masked: DataFrame) -> DataFrame:
    """Per purchase: spend and the points it earns (spend truncated to zero)."""
    return (masked.withColumn("purchaseTotal", spend())
            .withColumn("currentRewardPoints", F.col("purchaseTotal").cast("bigint")))


def running_rewards(masked: DataFrame, chunk_seconds: int = 6 * 3600) -> DataFrame:
    """Reward rows with each customer's running point total in arrival order.

    The running sum is split by time of arrival (see
    :mod:`ledgerline.operators.sequences`), so a customer with a large share
    of all purchases is summed by many tasks.
    """
    points = reward_points(masked)
    totals = sequences.running_total(
        points, by=["customerId"], order=ARRIVAL_ORDER, value="currentRewardPoints",
        chunk=times.time_bucket(F.col("timestamp"), chunk_seconds), out="totalRewardPoints")
    return totals.select("partition", "offset", "customerId", "purchaseTotal",
                         F.col("totalRewardPoints").cast("bigint").alias("totalRewardPoints"),
                         "currentRewardPoints",
                         F.lit(0).cast("int").alias("daysFromLastPurchase"))


def reward_balances(masked: DataFrame, known_customers: DataFrame | None = None) -> DataFrame:
    """Current points per customer; a known customer without purchases has 0.

    The sum of a customer's points equals its last running total, so this is
    one partially aggregated ``groupBy`` rather than a second window.
    """
    earned = reward_points(masked).select("customerId", F.col("currentRewardPoints").alias("points"))
    if known_customers is not None:
        earned = earned.unionByName(
            known_customers.select("customerId", F.lit(0).cast("bigint").alias("points")))
    return earned.groupBy("customerId").agg(F.sum("points").cast("bigint").alias("points"))


def to_transactions(purchases: DataFrame, item_from: str = "customerId") -> DataFrame:
    """Transaction records as the producer emits them: ``item`` carries the
    purchase's ``item_from`` column (its customer id) and ``price`` the unit
    price."""
    return purchases.select("partition", "offset", F.col(item_from).alias("item"), "price")


def purchase_event_time(purchases: DataFrame, zone: str = "UTC") -> DataFrame:
    """Event time from the payload date, and how late the record arrived."""
    timed = purchase_event_millis(purchases, zone)
    return timed.select("partition", "offset", "eventTime",
                        (F.unix_millis("timestamp") - F.unix_millis("eventTime")).alias("lateness"))


def sales_report(purchases: DataFrame) -> DataFrame:
    """Purchases, items, revenue and customers per day, store and department, with subtotals.

    Subtotals have null in the columns they sum over. A customer's purchases in
    one department are added up first, so the subtotals are made from fewer
    rows and each customer counts once in every one of them.
    """
    revenue = F.sum(F.col("price") * F.col("quantity"))
    by_customer = purchases.groupBy(F.to_date("date").alias("day"), "storeId", "department", "customerId").agg(
        F.count("*").alias("purchases"), F.sum(F.col("quantity").cast("bigint")).alias("items"),
        revenue.cast("decimal(38,4)").alias("revenue"))
    return by_customer.rollup("day", "storeId", "department").agg(
        F.sum("purchases").alias("purchases"), F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.countDistinct("customerId").alias("customers"))
