"""DuckDB SQL stating what each query returns, used to check the Spark jobs.

Each constant is one standalone statement over the raw tables registered as
views under their own names (``purchase_log``, ``trade_log``, ...). The SQL
is written with DuckDB's own JSON functions, independently of the Spark
code, and deliberately in the most direct form: whole-group windows and
plain joins, since at test scale clarity matters more than parallelism.
Column names and order match the Spark queries.
"""

from __future__ import annotations

from ledgerline import schemas
from ledgerline.functions import json_fields as J

# Local date-time shape accepted in payloads (DuckDB regular expression).
_DATETIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def _text(doc: str, name: str) -> str:
    return f"json_extract_string({doc}, '$.\"{name}\"')"


def _kind(doc: str, name: str) -> str:
    return f"json_type({doc}, '$.\"{name}\"')"


def _value_sql(doc: str, field: J.Field) -> str:
    raw = _text(doc, field.name)
    if field.kind == J.TEXT:
        return raw
    if field.kind == J.INT:
        return f"TRY_CAST({raw} AS INTEGER)"
    if field.kind == J.LONG:
        return f"TRY_CAST({raw} AS BIGINT)"
    if field.kind == J.DEC:
        return f"TRY_CAST({raw} AS {field.spark_type.upper()})"
    if field.kind == J.BOOL:
        return f"TRY_CAST({raw} AS BOOLEAN)"
    if field.kind == J.TIME:
        return f"CASE WHEN regexp_full_match({raw}, '{_DATETIME_RE}') THEN TRY_CAST({raw} AS TIMESTAMP) END"
    raise ValueError(field.kind)


def _ok_sql(doc: str, field: J.Field) -> str:
    kind = _kind(doc, field.name)
    value = _value_sql(doc, field)
    if field.kind == J.TEXT:
        return f"{kind} = 'VARCHAR'"
    if field.kind in (J.INT, J.LONG):
        return f"({kind} IN ('BIGINT', 'UBIGINT') AND {value} IS NOT NULL)"
    if field.kind == J.DEC:
        return f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND {value} IS NOT NULL)"
    if field.kind == J.BOOL:
        return f"{kind} = 'BOOLEAN'"
    return f"({kind} = 'VARCHAR' AND {value} IS NOT NULL)"


def _wrong_text(field: J.Field) -> str:
    name = field.name
    return {
        J.TEXT: f"{name} is not a string",
        J.INT: f"{name} is not an integer within 32 bits",
        J.LONG: f"{name} is not an integer within 64 bits",
        J.DEC: f"{name} is not a number that fits {field.spark_type}",
        J.BOOL: f"{name} is not a boolean",
        J.TIME: f"{name} is not a local date-time string",
    }[field.kind]


def _reason_sql(raw: str, doc: str, fields: list[J.Field], null_reason: str = "null value") -> str:
    branches = [f"WHEN {raw} IS NULL THEN '{null_reason}'",
                f"WHEN NOT json_valid({raw}) THEN 'broken JSON'",
                f"WHEN json_type({doc}) <> 'OBJECT' THEN 'not a JSON object'"]
    for f in fields:
        branches.append(f"WHEN {_kind(doc, f.name)} IS NULL THEN 'missing {f.name}'")
        branches.append(f"WHEN {_kind(doc, f.name)} = 'NULL' THEN 'null {f.name}'")
        branches.append(f"WHEN NOT {_ok_sql(doc, f)} THEN '{_wrong_text(f)}'")
    return "CASE " + " ".join(branches) + " END"


def _checked_log(table: str, fields: list[J.Field], extra: str = "") -> str:
    """SELECT over a log with typed fields and a reason column."""
    doc = "j"
    values = ", ".join(f"{_value_sql(doc, f)} AS \"{f.name}\"" for f in fields)
    return f"""
      SELECT l.*, {values}, {_reason_sql('l.value', doc, fields)} AS reason {extra}
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM {table}) l"""


def _key_sql() -> str:
    doc = "CASE WHEN json_valid(l.key) THEN l.key::JSON END"
    cust, date = schemas.PURCHASE_KEY
    return (f", CASE WHEN {_ok_sql(doc, cust)} THEN {_value_sql(doc, cust)} END AS keyCustomerId"
            f", CASE WHEN {_ok_sql(doc, date)} THEN {_value_sql(doc, date)} END AS keyDate")


_P = ", ".join(f'"{c}"' for c in schemas.PURCHASE_COLUMNS)
_S = ", ".join(f'"{c}"' for c in schemas.STOCK_COLUMNS)

CHECKED_PURCHASES = _checked_log("purchase_log", schemas.PURCHASE, _key_sql())
CHECKED_TRADES = _checked_log("trade_log", schemas.STOCK)
CHECKED_BEER = _checked_log("beer_log", schemas.BEER_PURCHASE)

DECODED_PURCHASES_CTE = f"""
  decoded AS (SELECT partition, "offset", "timestamp", keyCustomerId, keyDate, {_P}
              FROM ({CHECKED_PURCHASES}) c WHERE reason IS NULL)"""
MASKED_CTE = DECODED_PURCHASES_CTE + """,
  masked AS (SELECT * REPLACE ('XXXXXXX' AS cardNumber) FROM decoded WHERE price * quantity > 100)"""
TRADES_CTE = f"""
  trades AS (SELECT partition, "offset", "timestamp" AS eventTime, {_S}
             FROM ({CHECKED_TRADES}) c WHERE reason IS NULL)"""
VOLUMES_CTE = TRADES_CTE + """,
  firsts AS (SELECT symbol, industry, row_number() OVER (PARTITION BY symbol ORDER BY "offset", partition) AS rn
             FROM trades),
  volumes AS (SELECT t.symbol, CAST(sum(t.shares) AS BIGINT) AS shares, f.industry
              FROM trades t JOIN firsts f ON f.symbol = t.symbol AND f.rn = 1
              GROUP BY t.symbol, f.industry)"""
SESSIONS_CTE = TRADES_CTE + """,
  marked AS (SELECT customerId, symbol, industry, eventTime,
                    CASE WHEN lag(eventTime) OVER w IS NULL
                           OR eventTime - lag(eventTime) OVER w > INTERVAL 20 SECOND THEN 1 ELSE 0 END AS brk
             FROM trades WINDOW w AS (PARTITION BY customerId, symbol, industry ORDER BY eventTime)),
  numbered AS (SELECT *, sum(brk) OVER (PARTITION BY customerId, symbol, industry ORDER BY eventTime
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
               FROM marked),
  sessions AS (SELECT customerId, symbol, industry, min(eventTime) AS sessionStart,
                      max(eventTime) AS sessionEnd, CAST(count(*) AS BIGINT) AS count
               FROM numbered GROUP BY customerId, symbol, industry, sid)"""
NEWS_CTE = f"""
  news_checked AS ({_checked_log('news_log', schemas.FINANCIAL_NEWS)}),
  news AS (SELECT partition, "offset", "timestamp", key AS industryKey, value IS NULL AS deleted,
                  CASE WHEN value IS NOT NULL THEN industry END AS newsIndustry,
                  CASE WHEN value IS NOT NULL THEN news END AS news
           FROM news_checked WHERE value IS NULL OR reason IS NULL)"""
NAMES_CTE = """
  name_changes AS (SELECT key AS customerId, value AS name, value IS NULL AS deleted,
                          row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
                   FROM customer_log),
  names AS (SELECT customerId, name FROM name_changes WHERE rn = 1 AND NOT deleted)"""
AS_OF_CTE = """
  as_of AS (SELECT s.customerId, s.symbol, s.industry, s.sessionStart, n.deleted, n.newsIndustry, n.news,
                   row_number() OVER (PARTITION BY s.customerId, s.symbol, s.industry, s.sessionStart
                                      ORDER BY n."timestamp" DESC, n."offset" DESC, n.partition DESC) AS rn
            FROM sessions s JOIN news n ON n.industryKey = s.industry AND n."timestamp" <= s.sessionEnd),
  current_news AS (SELECT customerId, symbol, industry, sessionStart,
                          CASE WHEN NOT deleted THEN newsIndustry END AS newsIndustry,
                          CASE WHEN NOT deleted THEN news END AS news
                   FROM as_of WHERE rn = 1)"""
BEER_REPAIRED_CTE = f"""
  beer_checked AS ({CHECKED_BEER}),
  repaired AS (SELECT *, last_value(CASE WHEN "timestamp" >= TIMESTAMPTZ '1970-01-01 00:00:00+00'
                                          THEN "timestamp" END IGNORE NULLS)
                           OVER (PARTITION BY partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eventTime
               FROM beer_checked)"""
ORDERS_CTE = """
  req AS (SELECT received_at, body, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM order_request_log),
  req_checked AS (
    SELECT received_at, body,
           TRY_CAST(json_extract_string(j, '$.customerId') AS BIGINT) AS customerId,
           CASE WHEN json_type(j, '$.items') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(j, '$.items[*]'),
                        lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)
                THEN list_transform(json_extract(j, '$.items[*]'), lambda x: CAST(x::VARCHAR AS BIGINT)) END AS items,
           j IS NOT NULL AND json_type(j) = 'OBJECT'
             AND json_type(j, '$.customerId') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$.customerId') AS BIGINT) IS NOT NULL AS customer_ok
    FROM req),
  requests AS (SELECT received_at, customerId, items FROM req_checked WHERE customer_ok AND items IS NOT NULL)"""

_MASKED_COLS = f'partition, "offset", keyCustomerId, keyDate, {_P}'

DECODE_PURCHASES_SQL = f"WITH {DECODED_PURCHASES_CTE} SELECT * FROM decoded"
PURCHASE_REJECTS_SQL = f"""SELECT partition, "offset", "timestamp", key, value, reason
  FROM ({CHECKED_PURCHASES}) c WHERE reason IS NOT NULL"""
MASKED_PURCHASES_SQL = f"WITH {MASKED_CTE} SELECT {_MASKED_COLS} FROM masked"
EMPLOYEE_PURCHASES_SQL = f"""WITH {MASKED_CTE}
  SELECT {_MASKED_COLS} FROM masked WHERE employeeId = '0000'"""
EMPLOYEE_AUDIT_SQL = f"""WITH {MASKED_CTE},
  ranked AS (SELECT date, employeeId, item,
                    row_number() OVER (PARTITION BY date ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
             FROM masked WHERE employeeId = '0000')
  SELECT date, employeeId, item FROM ranked WHERE rn = 1"""
_BRANCHES_CTE = MASKED_CTE + f""",
  branches AS (SELECT partition, "offset",
                      CASE department WHEN 'Coffee' THEN 'coffee' ELSE 'electronics' END AS branch,
                      keyCustomerId AS branchKey, {_P}
               FROM masked WHERE department IN ('Coffee', 'Electronics'))"""
DEPARTMENT_BRANCHES_SQL = f"WITH {_BRANCHES_CTE} SELECT * FROM branches"
CORRELATED_PURCHASES_SQL = f"""WITH {_BRANCHES_CTE},
  timed AS (SELECT *, epoch_us(date) // 1000 AS ms FROM branches WHERE branchKey IS NOT NULL)
  SELECT c.partition AS coffeePartition, c."offset" AS coffeeOffset,
         e.partition AS electronicsPartition, e."offset" AS electronicsOffset,
         c.customerId, c.price * c.quantity + e.price * e.quantity AS totalAmount,
         c.date AS firstPurchaseTime, e.date AS secondPurchaseTime
  FROM timed c JOIN timed e ON c.branchKey = e.branchKey AND abs(e.ms - c.ms) <= 25000
  WHERE c.branch = 'coffee' AND e.branch = 'electronics'"""
PURCHASE_PATTERNS_SQL = f"""WITH {MASKED_CTE}
  SELECT partition, "offset", zipCode, item AS items, price * quantity AS amount, date AS dateTime FROM masked"""
RUNNING_REWARDS_SQL = f"""WITH {MASKED_CTE},
  points AS (SELECT *, price * quantity AS purchaseTotal, CAST(trunc(price * quantity) AS BIGINT) AS pts FROM masked)
  SELECT partition, "offset", customerId, purchaseTotal,
         CAST(sum(pts) OVER (PARTITION BY customerId ORDER BY "timestamp", partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS totalRewardPoints,
         pts AS currentRewardPoints, 0 AS daysFromLastPurchase
  FROM points"""
REWARD_BALANCES_SQL = f"""WITH {MASKED_CTE},
  customers AS (SELECT key AS customerId FROM customer_log UNION SELECT customerId FROM masked),
  earned AS (SELECT customerId, sum(CAST(trunc(price * quantity) AS BIGINT)) AS pts FROM masked GROUP BY customerId)
  SELECT c.customerId, CAST(coalesce(e.pts, 0) AS BIGINT) AS points
  FROM customers c LEFT JOIN earned e ON e.customerId = c.customerId"""
PURCHASE_TRANSACTIONS_SQL = f"""WITH {DECODED_PURCHASES_CTE}
  SELECT partition, "offset", customerId AS item, price FROM decoded"""
PURCHASE_EVENT_TIME_SQL = f"""WITH {DECODED_PURCHASES_CTE}
  SELECT partition, "offset", make_timestamp((epoch_us(date) // 1000) * 1000) AS eventTime,
         epoch_ms("timestamp") - epoch_us(date) // 1000 AS lateness
  FROM decoded"""
PURCHASE_LOG_RESUME_SQL = """
  WITH committed AS (SELECT partition, max(CASE WHEN "timestamp" < TIMESTAMPTZ '2024-03-18 00:00:00+00'
                                               THEN "offset" END) AS pos
                     FROM purchase_log GROUP BY partition)
  SELECT l.partition, l."offset", l."timestamp", l.key, l.value
  FROM purchase_log l JOIN committed c ON c.partition = l.partition
  WHERE c.pos IS NULL OR l."offset" > c.pos"""

DECODE_TRADES_SQL = f"WITH {TRADES_CTE} SELECT * FROM trades"
TRADE_REJECTS_SQL = f"""SELECT partition, "offset", "timestamp", key, value, reason
  FROM ({CHECKED_TRADES}) c WHERE reason IS NOT NULL"""
DECODE_NEWS_SQL = f"WITH {NEWS_CTE} SELECT * FROM news"
NEWS_REJECTS_SQL = f"""WITH {NEWS_CTE}
  SELECT partition, "offset", "timestamp", key, value, reason FROM news_checked
  WHERE value IS NOT NULL AND reason IS NOT NULL"""
DECODE_CUSTOMER_NAMES_SQL = """
  SELECT partition, "offset", "timestamp", key AS customerId, value AS name, value IS NULL AS deleted
  FROM customer_log"""
LATEST_NEWS_BY_INDUSTRY_SQL = f"""WITH {NEWS_CTE},
  ranked AS (SELECT *, row_number() OVER (PARTITION BY industryKey ORDER BY "offset" DESC, partition DESC) AS rn
             FROM news)
  SELECT industryKey, newsIndustry, news, "offset" FROM ranked WHERE rn = 1 AND NOT deleted"""
LATEST_CUSTOMER_NAMES_SQL = f"WITH {NAMES_CTE} SELECT customerId, name FROM names"
SHARE_VOLUME_SQL = f"WITH {VOLUMES_CTE} SELECT symbol, shares, industry FROM volumes"
SHARE_VOLUME_UPDATES_SQL = f"""WITH {VOLUMES_CTE}
  SELECT t.partition, t."offset", t.symbol,
         CAST(sum(t.shares) OVER (PARTITION BY t.symbol ORDER BY t."offset", t.partition
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS shares,
         v.industry
  FROM trades t JOIN volumes v ON v.symbol = t.symbol"""
TOP_SYMBOLS_SQL = f"""WITH {VOLUMES_CTE},
  ranked AS (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol ASC) AS rk FROM volumes)
  SELECT industry, list({{'symbol': symbol, 'shares': shares, 'industry': industry}} ORDER BY rk) AS top
  FROM ranked WHERE rk <= 5 GROUP BY industry"""
TOP_SYMBOLS_AS_WRITTEN_SQL = f"""WITH {VOLUMES_CTE},
  ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY shares ASC, symbol ASC) AS INTEGER) AS rank FROM volumes)
  SELECT rank, symbol, shares, industry FROM ranked WHERE rank <= 5"""
INDUSTRY_SHARE_VOLUME_SQL = f"""WITH {VOLUMES_CTE}
  SELECT industry, CAST(count(*) AS BIGINT) AS symbols, CAST(sum(shares) AS BIGINT) AS shares
  FROM volumes GROUP BY industry"""
VOLUME_SNAPSHOT_SQL = f"""WITH {TRADES_CTE},
  early AS (SELECT * FROM trades WHERE eventTime < TIMESTAMPTZ '2024-03-18 00:00:00+00'),
  firsts AS (SELECT symbol, industry, row_number() OVER (PARTITION BY symbol ORDER BY "offset", partition) AS rn
             FROM early)
  SELECT e.symbol, CAST(sum(e.shares) AS BIGINT) AS shares, f.industry
  FROM early e JOIN firsts f ON f.symbol = e.symbol AND f.rn = 1 GROUP BY e.symbol, f.industry"""
TRADE_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM sessions"
SESSION_SUMMARIES_BY_INDUSTRY_SQL = f"""WITH {SESSIONS_CTE}
  SELECT industry AS key, sessionStart,
         {{'customerId': customerId, 'symbol': symbol, 'industry': industry, 'count': count,
           'customerName': '', 'companyName': ''}} AS summary
  FROM sessions"""
CUSTOMER_SESSION_MESSAGES_SQL = f"""WITH {SESSIONS_CTE}, {NAMES_CTE}
  SELECT s.customerId, s.symbol, s.industry, s.sessionStart, s.count, n.name AS customerName,
         'customer ' || coalesce(n.name, 'null') || ' with summary TransactionSummary(' || s.customerId || ','
           || s.symbol || ',' || s.industry || ',' || s.count || ',,)' AS message
  FROM sessions s LEFT JOIN names n ON n.customerId = s.customerId"""
NEWS_SESSION_MESSAGES_SQL = f"""WITH {SESSIONS_CTE}, {NEWS_CTE}, {AS_OF_CTE}
  SELECT s.customerId, s.symbol, s.industry, s.sessionStart, s.count, c.newsIndustry, c.news,
         s.count || ' shares purchased ' || s.symbol || ' related news '
           || CASE WHEN c.newsIndustry IS NULL THEN 'null'
                   ELSE 'FinancialNews(' || c.newsIndustry || ',' || c.news || ')' END AS message
  FROM sessions s LEFT JOIN current_news c
    ON c.customerId = s.customerId AND c.symbol = s.symbol AND c.industry = s.industry
   AND c.sessionStart = s.sessionStart"""
ENRICHED_TRADE_SESSIONS_SQL = f"""WITH {SESSIONS_CTE}, {NEWS_CTE}, {AS_OF_CTE}, {NAMES_CTE}
  SELECT s.customerId, s.symbol, s.industry, s.sessionStart, s.sessionEnd, s.count, n.name AS customerName,
         c.newsIndustry, c.news
  FROM sessions s
  LEFT JOIN names n ON n.customerId = s.customerId
  LEFT JOIN current_news c
    ON c.customerId = s.customerId AND c.symbol = s.symbol AND c.industry = s.industry
   AND c.sessionStart = s.sessionStart"""

DECODE_BEER_SALES_SQL = f"""SELECT partition, "offset", "timestamp", key, currency, totalSale, numberCases, beeType
  FROM ({CHECKED_BEER}) c WHERE reason IS NULL"""
BEER_SALE_REJECTS_SQL = f"""SELECT partition, "offset", "timestamp", key, value, reason
  FROM ({CHECKED_BEER}) c WHERE reason IS NOT NULL"""
BEER_TIME_ERRORS_SQL = f"""WITH {BEER_REPAIRED_CTE}
  SELECT partition, "offset", "timestamp", key, value FROM repaired WHERE eventTime IS NULL"""
REPAIR_BEER_TIMESTAMPS_SQL = f"""WITH {BEER_REPAIRED_CTE}
  SELECT partition, "offset", "timestamp", eventTime FROM repaired WHERE eventTime IS NOT NULL"""
CONVERT_BEER_CURRENCY_SQL = f"""
  SELECT partition, "offset",
         CASE WHEN currency = 1 THEN currency ELSE CAST(1 AS DECIMAL(12,6)) END AS currency,
         CASE WHEN currency = 1 THEN totalSale ELSE totalSale * currency END AS totalSale,
         numberCases, beeType
  FROM ({CHECKED_BEER}) c WHERE reason IS NULL"""
ROUTE_BEER_SALES_SQL = f"""WITH {BEER_REPAIRED_CTE}
  SELECT partition, "offset", CASE WHEN currency = 1 THEN 'domestic' ELSE 'international' END AS route,
         key, eventTime,
         CASE WHEN currency = 1 THEN currency ELSE CAST(1 AS DECIMAL(12,6)) END AS currency,
         CASE WHEN currency = 1 THEN totalSale ELSE totalSale * currency END AS totalSale,
         numberCases, beeType
  FROM repaired WHERE reason IS NULL AND eventTime IS NOT NULL"""


# The log from the newest position at a given moment on; it hides the whole log from what follows.
_BEER_FROM_LATEST_CTE = """
  starts AS (SELECT partition, max("offset") AS start FROM main.beer_log
             WHERE "timestamp" >= TIMESTAMPTZ '1970-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-18 00:00:00+00'
             GROUP BY partition),
  newer AS (SELECT l.* FROM main.beer_log l LEFT JOIN starts s USING (partition) WHERE start IS NULL OR "offset" > start)"""
BEER_SALES_FROM_LATEST_SQL = ROUTE_BEER_SALES_SQL.replace("FROM beer_log", "FROM newer").replace(
    "WITH", f"WITH {_BEER_FROM_LATEST_CTE},", 1)

BOUGHT_TOGETHER_SQL = f"""WITH {DECODED_PURCHASES_CTE},
  held AS (SELECT DISTINCT customerId, storeId, CAST(date AS DATE) AS day, item FROM decoded),
  pairs AS (SELECT a.item, b.item AS companion, count(*) AS together
            FROM held a JOIN held b USING (customerId, storeId, day) WHERE a.item <> b.item GROUP BY ALL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY together DESC, companion) AS rank FROM pairs)
  SELECT item, rank, companion, together, (SELECT count(*) FROM held h WHERE h.item = r.item) AS baskets
  FROM ranked r WHERE rank <= 5"""
TRADE_PRICE_BARS_SQL = f"""WITH {TRADES_CTE},
  placed AS (SELECT *, date_trunc('hour', eventTime) AS barStart FROM trades),
  bars AS (SELECT symbol, barStart, arg_min(price, (eventTime, "offset", partition)) AS open, max(price) AS high,
                  min(price) AS low, arg_max(price, (eventTime, "offset", partition)) AS close, count(*) AS trades,
                  sum(shares) AS shares, sum(CAST(price AS DECIMAL(28,4)) * shares) AS paid
           FROM placed GROUP BY symbol, barStart)
  SELECT symbol, barStart, open, high, low, close, lag(close) OVER (PARTITION BY symbol ORDER BY barStart) AS previousClose,
         trades, shares, CASE WHEN shares <> 0 THEN CAST(CAST(paid AS VARCHAR) AS DOUBLE) / shares END AS averagePrice
  FROM bars"""
CUSTOMER_PORTFOLIOS_SQL = f"""WITH {TRADES_CTE}, {NAMES_CTE},
  priced AS (SELECT symbol, arg_max(price, (eventTime, "offset", partition)) AS lastPrice FROM trades GROUP BY symbol),
  held AS (SELECT customerId, symbol, sum(CASE WHEN purchase THEN shares ELSE 0 END) AS bought,
                  sum(CASE WHEN purchase THEN 0 ELSE shares END) AS sold,
                  sum(CASE WHEN purchase THEN 1 ELSE -1 END * CAST(price AS DECIMAL(28,4)) * shares) AS netPaid
           FROM trades GROUP BY customerId, symbol)
  SELECT h.customerId, h.symbol, n.name AS customerName, bought, sold, bought - sold AS position, netPaid, lastPrice,
         (bought - sold) * CAST(lastPrice AS DECIMAL(28,4)) AS marketValue,
         (bought - sold) * CAST(lastPrice AS DECIMAL(28,4)) - netPaid AS gain
  FROM held h JOIN priced USING (symbol) LEFT JOIN names n ON n.customerId = h.customerId"""
NEWS_TRADING_RESPONSE_SQL = f"""WITH {TRADES_CTE}, {NEWS_CTE},
  items AS (SELECT *, row_number() OVER () AS item FROM news WHERE NOT deleted)
  SELECT n.partition, n."offset", n."timestamp", n.industryKey AS industry,
         count(*) FILTER (t.eventTime < n."timestamp") AS tradesBefore,
         coalesce(sum(t.shares) FILTER (t.eventTime < n."timestamp"), 0) AS sharesBefore,
         count(*) FILTER (t.eventTime >= n."timestamp") AS tradesAfter,
         coalesce(sum(t.shares) FILTER (t.eventTime >= n."timestamp"), 0) AS sharesAfter
  FROM items n LEFT JOIN trades t ON t.industry = n.industryKey AND t.eventTime >= n."timestamp" - INTERVAL 1 HOUR
                                     AND t.eventTime < n."timestamp" + INTERVAL 1 HOUR
  GROUP BY n.item, n.partition, n."offset", n."timestamp", n.industryKey"""
SALES_REPORT_SQL = f"""WITH {DECODED_PURCHASES_CTE}
  SELECT CAST(date AS DATE) AS day, storeId, department, count(*) AS purchases, sum(quantity) AS items,
         sum(CAST(price AS DECIMAL(28,4)) * quantity) AS revenue, count(DISTINCT customerId) AS customers
  FROM decoded GROUP BY ROLLUP (CAST(date AS DATE), storeId, department)"""
_ERASED = ["customerId", "keyCustomerId", "firstName", "lastName", "zipCode", "cardNumber"]
ERASE_DELETED_CUSTOMERS_SQL = f"""WITH {DECODED_PURCHASES_CTE},
  gone AS (SELECT key FROM customer_log GROUP BY key HAVING arg_max(value IS NULL, ("offset", partition))),
  marked AS (SELECT *, coalesce(customerId IN (SELECT key FROM gone WHERE key IS NOT NULL), false)
                       OR coalesce(keyCustomerId IN (SELECT key FROM gone WHERE key IS NOT NULL), false) AS erased FROM decoded)
  SELECT * REPLACE ({", ".join(f"CASE WHEN NOT erased THEN {c} END AS {c}" for c in _ERASED)}) FROM marked"""

_CHECKED_LOGS = {"purchase_log": CHECKED_PURCHASES, "trade_log": CHECKED_TRADES, "beer_log": CHECKED_BEER,
                 "news_log": _checked_log("news_log", schemas.FINANCIAL_NEWS),
                 "customer_log": "SELECT *, CASE WHEN value IS NULL THEN 'null value' END AS reason FROM customer_log"}
_HEALTH_CTE = " UNION ALL ".join(
    f"""SELECT '{log}' AS log, partition, "offset", "timestamp", key, value, reason IS NULL AS accepted,
        value IS NULL AND {log in ('news_log', 'customer_log')} AS deleted FROM ({checked}) c"""
    for log, checked in _CHECKED_LOGS.items())
LOG_HEALTH_REPORT_SQL = f"""WITH records AS ({_HEALTH_CTE}),
  marked AS (SELECT *, "offset" > min("offset") OVER (PARTITION BY log, partition, key, value) AS repeated,
                    CASE WHEN "timestamp" >= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN epoch_us("timestamp") END AS us
             FROM records),
  timed AS (SELECT *, max(us) OVER (PARTITION BY log, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us AS late FROM marked)
  SELECT log, partition, count(*) AS records, count(*) FILTER (accepted) AS accepted, count(*) FILTER (deleted) AS deletions,
         count(*) FILTER (NOT accepted AND NOT deleted) AS rejected, count(*) FILTER (repeated) AS repeats,
         max("offset") AS lastOffset, greatest(coalesce(max(late), 0), 0) // 1000 AS maxLateness
  FROM timed GROUP BY log, partition"""
RECORDS_WITHOUT_RETRIES_SQL = " UNION ALL ".join(
    f"""SELECT '{log}' AS log, partition, "offset", "timestamp", key, value
  FROM (SELECT *, min("offset") OVER (PARTITION BY partition, key, value ORDER BY "timestamp"
                  RANGE BETWEEN INTERVAL 2 MINUTE PRECEDING AND INTERVAL 2 MINUTE FOLLOWING) AS first FROM {log}) q
  WHERE "offset" = first""" for log in ("purchase_log", "trade_log"))
_COMPACTED = """SELECT DISTINCT '{log}' AS log, partition, "offset", "timestamp", key, value
  FROM (SELECT *, "timestamp" < TIMESTAMPTZ '2024-03-18 00:00:00+00' AS older,
               row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS latest,
               row_number() OVER (PARTITION BY key, "timestamp" < TIMESTAMPTZ '2024-03-18 00:00:00+00'
                                  ORDER BY "timestamp" DESC, "offset" DESC, partition DESC) AS newest
        FROM ({changes}) c) q WHERE NOT older OR latest = 1 OR newest = 1"""
COMPACT_CHANGELOGS_SQL = " UNION ALL ".join([
    _COMPACTED.format(log="news_log", changes=f"""SELECT partition, "offset", "timestamp", key, value
      FROM ({_CHECKED_LOGS['news_log']}) n WHERE reason IS NULL OR value IS NULL"""),
    _COMPACTED.format(log="customer_log", changes="SELECT * FROM customer_log")])

DECODE_ORDER_REQUESTS_SQL = f"WITH {ORDERS_CTE} SELECT received_at, customerId, items FROM requests"
ORDER_EVENTS_SQL = f"""WITH {ORDERS_CTE}
  SELECT received_at, '1' AS id, array_to_string(list_transform(items, lambda x: CAST(x AS VARCHAR)), '') AS value
  FROM requests"""
ORDER_EVENT_READBACK_SQL = f"""WITH {ORDERS_CTE}
  SELECT 'event' AS key, '1' AS id,
         array_to_string(list_transform(items, lambda x: CAST(x AS VARCHAR)), '') AS value
  FROM requests"""

ALL: dict[str, str] = {
    "decode_purchases": DECODE_PURCHASES_SQL,
    "purchase_rejects": PURCHASE_REJECTS_SQL,
    "masked_purchases": MASKED_PURCHASES_SQL,
    "purchase_flow": MASKED_PURCHASES_SQL,
    "employee_purchases": EMPLOYEE_PURCHASES_SQL,
    "employee_audit": EMPLOYEE_AUDIT_SQL,
    "department_branches": DEPARTMENT_BRANCHES_SQL,
    "correlated_purchases": CORRELATED_PURCHASES_SQL,
    "purchase_patterns": PURCHASE_PATTERNS_SQL,
    "running_rewards": RUNNING_REWARDS_SQL,
    "reward_balances": REWARD_BALANCES_SQL,
    "purchase_transactions": PURCHASE_TRANSACTIONS_SQL,
    "purchase_event_time": PURCHASE_EVENT_TIME_SQL,
    "purchase_log_resume": PURCHASE_LOG_RESUME_SQL,
    "decode_trades": DECODE_TRADES_SQL,
    "trade_rejects": TRADE_REJECTS_SQL,
    "decode_news": DECODE_NEWS_SQL,
    "news_rejects": NEWS_REJECTS_SQL,
    "decode_customer_names": DECODE_CUSTOMER_NAMES_SQL,
    "latest_news_by_industry": LATEST_NEWS_BY_INDUSTRY_SQL,
    "latest_customer_names": LATEST_CUSTOMER_NAMES_SQL,
    "share_volume": SHARE_VOLUME_SQL,
    "trade_flow": SHARE_VOLUME_SQL,
    "share_volume_updates": SHARE_VOLUME_UPDATES_SQL,
    "top_symbols": TOP_SYMBOLS_SQL,
    "top_symbols_as_written": TOP_SYMBOLS_AS_WRITTEN_SQL,
    "industry_share_volume": INDUSTRY_SHARE_VOLUME_SQL,
    "volume_snapshot": VOLUME_SNAPSHOT_SQL,
    "trade_sessions": TRADE_SESSIONS_SQL,
    "session_summaries_by_industry": SESSION_SUMMARIES_BY_INDUSTRY_SQL,
    "customer_session_messages": CUSTOMER_SESSION_MESSAGES_SQL,
    "news_session_messages": NEWS_SESSION_MESSAGES_SQL,
    "enriched_trade_sessions": ENRICHED_TRADE_SESSIONS_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "trade_price_bars": TRADE_PRICE_BARS_SQL,
    "customer_portfolios": CUSTOMER_PORTFOLIOS_SQL,
    "news_trading_response": NEWS_TRADING_RESPONSE_SQL,
    "sales_report": SALES_REPORT_SQL,
    "erase_deleted_customers": ERASE_DELETED_CUSTOMERS_SQL,
    "log_health_report": LOG_HEALTH_REPORT_SQL,
    "producer_retries": RECORDS_WITHOUT_RETRIES_SQL,
    "compact_changelogs": COMPACT_CHANGELOGS_SQL,
    "beer_sales_from_latest": BEER_SALES_FROM_LATEST_SQL,
    "decode_beer_sales": DECODE_BEER_SALES_SQL,
    "beer_sale_rejects": BEER_SALE_REJECTS_SQL,
    "repair_beer_timestamps": REPAIR_BEER_TIMESTAMPS_SQL,
    "convert_beer_currency": CONVERT_BEER_CURRENCY_SQL,
    "route_beer_sales": ROUTE_BEER_SALES_SQL,
    "beer_sales_flow": ROUTE_BEER_SALES_SQL,
    "decode_order_requests": DECODE_ORDER_REQUESTS_SQL,
    "order_events": ORDER_EVENTS_SQL,
    "order_event_readback": ORDER_EVENT_READBACK_SQL,
    "order_event_flow": ORDER_EVENT_READBACK_SQL,
}
