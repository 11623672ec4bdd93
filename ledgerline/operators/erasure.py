"""Removal of what identifies deleted customers from stored purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.tables import LOG_ORDER

IDENTIFYING = ["customerId", "keyCustomerId", "firstName", "lastName", "zipCode", "cardNumber"]


def deleted_customers(customers: DataFrame) -> DataFrame:
    """(customerId) of customers whose last change is a deletion."""
    last = F.max_by("deleted", F.struct(*LOG_ORDER))
    return customers.where("customerId is not null").groupBy("customerId").agg(last.alias("gone")).where("gone").select("customerId")


def erase_customers(purchases: DataFrame, deleted: DataFrame) -> DataFrame:
    """Purchases without the identifying values of deleted customers.

    A purchase is theirs if either its payload or its key names them. Every
    purchase stays, with what was sold, where and for how much.
    """
    found = purchases
    for column in ("customerId", "keyCustomerId"):
        found = found.join(deleted.select(F.col("customerId").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
    theirs = F.col("_customerId").isNotNull() | F.col("_keyCustomerId").isNotNull()
    return found.select(*[F.when(~theirs, F.col(c)).alias(c) if c in IDENTIFYING else c for c in purchases.columns])
