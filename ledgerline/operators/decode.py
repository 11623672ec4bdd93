"""Strict decoding of raw logs into typed tables, with a quarantine.

Each ``check_*`` function keeps every input row and adds the typed payload
columns plus ``reason``: null for an accepted record, otherwise a short text
naming the first problem found. ``decode_*`` keeps the accepted rows and
``*_rejects`` the others, so the two outputs of one log are disjoint and
together cover it. Jobs that need both should check once, write the result,
and split the written table.

A record is accepted when its value is a JSON object holding every field of
its record, none null, each of the right JSON kind; extra fields are
ignored. Text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import json_fields as J

_WHOLE = "_whole"
_FIELDS = "_fields"


def _with_fields(df: DataFrame, raw: str, fields: list[J.Field]) -> DataFrame:
    """Parse ``raw`` once, split the object into per-field variants and
    project each field's kind and typed value."""
    tagged = F.col("_tagged")
    parsed = (df.withColumn("_tagged", J.tagged_json(F.col(raw)))
              .withColumns({_WHOLE: F.coalesce(J.is_whole(tagged, F.col(raw)), F.lit(False)),
                            _FIELDS: J.object_fields(tagged, [f.name for f in fields])}).drop("_tagged"))
    return _with_kinds(parsed, fields)


def _with_checked_fields(df: DataFrame, raw: str, fields: list[J.Field]) -> tuple[DataFrame, list[Column], Column]:
    """``df`` with its parsed fields, their typed columns and the first problem among them.

    The number of the unacceptable field and its kind are projections of their
    own. With a ``CASE`` of texts for every field, the code that Spark generates
    for a record is more than the JVM compiles, and every row is interpreted.
    """
    kinds, values = ([F.col(f"_{part}_{field.name}") for field in fields] for part in ("kind", "value"))
    parsed = (_with_fields(df, raw, fields).withColumn("_misfit", J.first_misfit(kinds, values, fields))
              .withColumn("_misfit_kind", F.when(F.col("_misfit").isNotNull(),
                                                 F.try_element_at(F.array(*kinds), F.col("_misfit")))))
    return (parsed, [value.alias(field.name) for value, field in zip(values, fields)],
            J.problem_text(F.col("_misfit"), F.col("_misfit_kind"), fields))


def _with_kinds(parsed: DataFrame, fields: list[J.Field]) -> DataFrame:
    """Project each field's JSON kind and typed value as its own column.

    Catalyst does not merge this projection into the next one, because the
    next one references these non-trivial expressions several times."""
    cols = []
    for field in fields:
        field_variant = F.col(_FIELDS)[field.name]
        cols.append(J.json_kind(field_variant).alias(f"_kind_{field.name}"))
        cols.append(J.field_value(field_variant, field).alias(f"_value_{field.name}"))
    return parsed.select("*", *cols)


def _payload_reason(raw: Column, field_problem: Column, null_reason: str = "null value") -> Column:
    return (F.when(raw.isNull(), F.lit(null_reason))
            .when(~F.col(_WHOLE), F.lit("broken JSON"))
            .when(F.col(_FIELDS).isNull(), F.lit("not a JSON object"))
            .otherwise(field_problem))


def _with_key_fields(log: DataFrame) -> DataFrame:
    """Add customerId and date of the purchase key, each null unless well-formed.

    The steps are projections of their own, so that a key is parsed once."""
    tagged = F.col("_tagged_key")
    parts = J.object_fields(tagged, [f.name for f in schemas.PURCHASE_KEY])
    parsed = log.withColumn("_tagged_key", J.tagged_json(F.col("key"))).withColumn(
        "_key", F.when(J.is_whole(tagged, F.col("key")), parts)).drop("_tagged_key")
    read = parsed.withColumns({
        f"{part}_{field.name}": made for field in schemas.PURCHASE_KEY
        for part, made in (("_kind", J.json_kind(F.col("_key")[field.name])),
                           ("_value", J.field_value(F.col("_key")[field.name], field)))})
    return read.select("partition", "offset", "timestamp", "key", "value", *[
        F.when(J.field_fits(F.col(f"_kind_{f.name}"), F.col(f"_value_{f.name}"), f), F.col(f"_value_{f.name}")).alias(alias)
        for f, alias in zip(schemas.PURCHASE_KEY, ["keyCustomerId", "keyDate"])])


# ---------------------------------------------------------------- purchases

PURCHASE_ROW = ["partition", "offset", "timestamp", "keyCustomerId", "keyDate",
                *schemas.PURCHASE_COLUMNS]
REJECT_ROW = ["partition", "offset", "timestamp", "key", "value", "reason"]


def check_purchases(log: DataFrame) -> DataFrame:
    """Every purchase log row with its typed key and payload and a reason."""
    parsed, values, problem = _with_checked_fields(_with_key_fields(log), "value", schemas.PURCHASE)
    return parsed.select(
        "partition", "offset", "timestamp", "key", "value",
        "keyCustomerId", "keyDate",
        *values,
        _payload_reason(F.col("value"), problem).alias("reason"),
    )


def decode_purchases(log: DataFrame) -> DataFrame:
    """Typed purchases: one row per well-formed purchase record."""
    return accepted(check_purchases(log), PURCHASE_ROW)


def purchase_rejects(log: DataFrame) -> DataFrame:
    """Purchase records that fail strict decoding, raw key and value kept."""
    return rejected(check_purchases(log), REJECT_ROW)


def _keep(checked: DataFrame, condition: Column, columns: list[str | Column]) -> DataFrame:
    """Rows of ``checked`` meeting ``condition``, projected to ``columns``.

    A plain ``where`` would be pushed below the check's projection with the
    whole check inlined into the predicate once per reference, re-parsing
    the payload dozens of times per row. Emitting the kept rows through an
    ``inline`` generator keeps the check computed once, in one projection.
    Every output column comes out of the generator, so filters applied
    downstream (the spend threshold, say) also stay above it instead of being
    pushed down with the field parsing inlined into them.
    """
    kept = F.when(condition, F.array(F.struct(*columns)))
    return checked.select(F.inline(kept))


def for_staging(checked: DataFrame, raw: tuple[str, ...] = ("key", "value", "body")) -> DataFrame:
    """Shape a checked table for storage: the raw key and value are kept only
    on rejected rows (accepted rows carry their typed fields), and ``valid``
    (1 or 0, which partition discovery reads back as a number) is added for
    ``partitionBy``, so readers of either side prune the other."""
    bad = F.col("reason").isNotNull()
    out = checked
    for c in [c for c in raw if c in checked.columns]:
        out = out.withColumn(c, F.when(bad, F.col(c)))
    return out.withColumn("valid", F.when(bad, 0).otherwise(1))


def accepted(checked: DataFrame, columns: list[str]) -> DataFrame:
    return _keep(checked, F.col("reason").isNull(), columns)


def rejected(checked: DataFrame, columns: list[str]) -> DataFrame:
    return _keep(checked, F.col("reason").isNotNull(), columns)


def rejected_or(checked: DataFrame, wanted: Column, columns: list[str]) -> DataFrame:
    """Rejected rows, and the accepted ones that are ``wanted``, in one table for
    :func:`accepted` and :func:`rejected`; accepted rows go without their raw key and value."""
    bad = F.col("reason").isNotNull()
    raw = [F.when(bad, F.col(c)).alias(c) for c in ("key", "value")]
    return _keep(checked, bad | wanted, [*columns, *raw, "reason"])


# ------------------------------------------------------------------- trades

TRADE_ROW = ["partition", "offset", "eventTime", *schemas.STOCK_COLUMNS]


def check_trades(log: DataFrame) -> DataFrame:
    """Every trade log row with its typed Stock payload and a reason.

    The event time of a trade is the record timestamp, not the order date.
    """
    parsed, values, problem = _with_checked_fields(log, "value", schemas.STOCK)
    return parsed.select(
        "partition", "offset", "timestamp", "key", "value",
        F.col("timestamp").alias("eventTime"),
        *values,
        _payload_reason(F.col("value"), problem).alias("reason"),
    )


def decode_trades(log: DataFrame) -> DataFrame:
    return accepted(check_trades(log), TRADE_ROW)


def trade_rejects(log: DataFrame) -> DataFrame:
    return rejected(check_trades(log), REJECT_ROW)


# --------------------------------------------------------------------- news

NEWS_ROW = ["partition", "offset", "timestamp", "industryKey", "deleted", "newsIndustry", "news"]


def check_news(log: DataFrame) -> DataFrame:
    """Every news changelog row; a null value is a deletion, not a reject."""
    parsed, values, problem = _with_checked_fields(log, "value", schemas.FINANCIAL_NEWS)
    deleted = F.col("value").isNull()
    industry, news = values
    return parsed.select(
        "partition", "offset", "timestamp", "key", "value",
        F.col("key").alias("industryKey"),
        deleted.alias("deleted"),
        F.when(~deleted, industry).alias("newsIndustry"),
        F.when(~deleted, news).alias("news"),
        F.when(~deleted, _payload_reason(F.col("value"), problem)).alias("reason"),
    )


def decode_news(log: DataFrame) -> DataFrame:
    """News changes with deletions as explicit rows; malformed ones dropped."""
    return accepted(check_news(log), NEWS_ROW)


def news_rejects(log: DataFrame) -> DataFrame:
    return rejected(check_news(log), REJECT_ROW)


# ---------------------------------------------------------------- customers

CUSTOMER_ROW = ["partition", "offset", "timestamp", "customerId", "name", "deleted"]


def decode_customer_names(log: DataFrame) -> DataFrame:
    """Customer changelog: the value is the plain-text name; null deletes."""
    return log.select(
        "partition", "offset", "timestamp",
        F.col("key").alias("customerId"),
        F.col("value").alias("name"),
        F.col("value").isNull().alias("deleted"),
    )


# --------------------------------------------------------------- beer sales

BEER_ROW = ["partition", "offset", "timestamp", "key", "currency", "totalSale",
            "numberCases", "beeType"]


def check_beer_sales(log: DataFrame) -> DataFrame:
    """Every beer sale row; the currency is read as its bare conversion rate."""
    parsed, values, problem = _with_checked_fields(log, "value", schemas.BEER_PURCHASE)
    return parsed.select(
        "partition", "offset", "timestamp", "key", "value", *values,
        _payload_reason(F.col("value"), problem).alias("reason"),
    )


def decode_beer_sales(log: DataFrame) -> DataFrame:
    return accepted(check_beer_sales(log), BEER_ROW)


def beer_sale_rejects(log: DataFrame) -> DataFrame:
    return rejected(check_beer_sales(log), REJECT_ROW)


# ----------------------------------------------------------- order requests

ORDER_REQUEST_ROW = ["received_at", "customerId", "items"]
ORDER_REJECT_ROW = ["received_at", "body", "reason"]


def check_order_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Every request with its decoded customerId and items and a reason.

    A valid body is a JSON object with ``customerId`` an integer within 64
    bits and ``items`` an array (possibly empty) of such integers.
    """
    customer = J.int64("customerId")
    parsed = _with_fields(requests, body, [customer, J.Field("items", "array", "array<bigint>")])
    c_variant = F.col(_FIELDS)["customerId"]
    c_kind = J.json_kind(c_variant)
    c_value = J.field_value(c_variant, customer)
    i_variant = F.col(_FIELDS)["items"]
    i_kind = J.json_kind(i_variant)
    elements = F.try_variant_get(i_variant, "$", "array<variant>")
    all_integral = F.forall(elements, lambda e: F.schema_of_variant(e) == "BIGINT")
    items = F.try_variant_get(i_variant, "$", "array<bigint>")
    items_problem = (F.when(i_kind.isNull(), F.lit("missing items"))
                     .when(i_kind == "VOID", F.lit("null items"))
                     .when(~i_kind.startswith("ARRAY"), F.lit("items is not an array"))
                     .when(~all_integral | items.isNull(),
                           F.lit("items holds a value that is not a 64-bit integer")))
    problem = F.coalesce(J.problem_text(J.first_misfit([c_kind], [c_value], [customer]), c_kind, [customer]), items_problem)
    return parsed.select(
        "received_at", F.col(body).alias("body"),
        c_value.alias("customerId"), items.alias("items"),
        _payload_reason(F.col(body), problem, "null body").alias("reason"),
    )


def decode_order_requests(requests: DataFrame) -> DataFrame:
    return accepted(check_order_requests(requests), ORDER_REQUEST_ROW)


def order_request_rejects(requests: DataFrame) -> DataFrame:
    return rejected(check_order_requests(requests), ORDER_REJECT_ROW)


# ------------------------------------------------------ order-created events

def decode_order_events(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode an order-created event log; a record that is not an object with
    string fields ``id`` and ``value`` raises when the plan runs. Columns in
    ``keep`` are carried along."""
    parsed, values, problem = _with_checked_fields(log, "value", schemas.CREATED_ORDER)
    reason = _payload_reason(F.col("value"), problem)
    return parsed.select(
        *keep, "key",
        F.when(reason.isNull(), values[0])
         .otherwise(F.raise_error(F.concat(F.lit("undecodable order event: "), reason)))
         .alias("id"),
        values[1],
    )
