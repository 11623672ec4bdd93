"""Record layouts of the workload.

Field names are the wire contract of the JSON payloads, including their
spelling (``beeType``). Every field of a record is required.
"""

from __future__ import annotations

from ledgerline.functions import json_fields as J

# Money carries four decimals; products keep their exact decimal types.
MONEY = (18, 4)
RATE = (12, 6)

PURCHASE = [
    J.text("firstName"), J.text("lastName"), J.text("customerId"), J.text("item"),
    J.text("zipCode"), J.local_datetime("date"), J.text("cardNumber"),
    J.text("department"), J.text("employeeId"), J.int32("quantity"),
    J.decimal("price", *MONEY), J.text("storeId"),
]
PURCHASE_KEY = [J.text("customerId"), J.local_datetime("date")]

STOCK = [
    J.text("symbol"), J.text("sector"), J.text("industry"), J.int32("shares"),
    J.decimal("price", *MONEY), J.text("customerId"), J.local_datetime("date"),
    J.boolean("purchase"),
]

FINANCIAL_NEWS = [J.text("industry"), J.text("news")]

BEER_PURCHASE = [
    J.decimal("currency", *RATE), J.decimal("totalSale", *MONEY),
    J.int32("numberCases"), J.text("beeType"),
]

CREATED_ORDER = [J.text("id"), J.text("value")]

PURCHASE_COLUMNS = [f.name for f in PURCHASE]
STOCK_COLUMNS = [f.name for f in STOCK]

# Raw log row as the log tables store it (and as a Kafka source yields it
# once key and value are cast to text).
LOG_ENVELOPE = "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"
ORDER_REQUEST_LOG = "received_at TIMESTAMP, body STRING"

TOP_ENTRY = "struct<symbol: string, shares: bigint, industry: string>"
