"""Trade operators: share volumes, rankings, sessions and enrichment.

All take decoded trades (:func:`ledgerline.operators.decode.decode_trades`).
A symbol's arrival order is by offset, then log partition; a trade's event
time is its record timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import times
from ledgerline.operators import sequences

SYMBOL_ORDER = ["offset", "partition"]
SESSION_GROUP = ["customerId", "symbol", "industry"]
SESSION_GAP = "20 seconds"
TOP_N = 5


def to_share_volume(trades: DataFrame) -> DataFrame:
    return trades.select("symbol", "shares", "industry", *SYMBOL_ORDER)


def share_volume(trades: DataFrame) -> DataFrame:
    """All-time shares per symbol (buys and sells alike, 64-bit) and the
    industry of the symbol's first trade. Partially aggregated, so a hot
    symbol is reduced on the map side."""
    first = F.min_by(F.col("industry"), F.struct(*[F.col(c) for c in SYMBOL_ORDER]))
    return trades.groupBy("symbol").agg(
        F.sum(F.col("shares").cast("bigint")).alias("shares"), first.alias("industry"))


def share_volume_updates(trades: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """A symbol's new total after each of its trades, with its first-seen
    industry. The running sum is chunked by offset range so a hot symbol is
    spread over many tasks."""
    running = sequences.running_total(
        trades.select("partition", "offset", "symbol", F.col("shares").cast("bigint").alias("shares")),
        by=["symbol"], order=SYMBOL_ORDER, value="shares",
        chunk=sequences.offset_chunk(F.col("offset"), chunk_offsets), out="total")
    first = trades.groupBy("symbol").agg(
        F.min_by(F.col("industry"), F.struct(*[F.col(c) for c in SYMBOL_ORDER])).alias("industry"))
    return (running.join(first, "symbol")
            .select("partition", "offset", "symbol", F.col("total").cast("bigint").alias("shares"),
                    "industry"))


def top_symbols(volumes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest volumes of each industry as an ordered array.

    Ties go to the smaller symbol in binary order. ``row_number`` filtered
    by a constant plans as a group limit, which keeps only ``n`` rows per
    industry before the final sort.
    """
    rank = F.row_number().over(Window.partitionBy("industry")
                               .orderBy(F.col("shares").desc(), F.col("symbol").asc()))
    ranked = volumes.withColumn("_rank", rank).where(F.col("_rank") <= n)
    entry = F.struct(F.col("_rank"), F.col("symbol"), F.col("shares"), F.col("industry"))
    return (ranked.groupBy("industry")
            .agg(F.sort_array(F.collect_list(entry)).alias("_ranked"))
            .select("industry", F.transform("_ranked", lambda e: F.struct(
                e["symbol"].alias("symbol"), e["shares"].alias("shares"),
                e["industry"].alias("industry"))).alias("top")))


def top_symbols_updates(trades: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Each industry's top five after every trade: one row per trade with
    the top five of the traded symbol's first-seen industry. See
    :mod:`ledgerline.operators.top_updates`. A chunk spans this many offsets
    of every log partition and is replayed in one worker's memory."""
    from ledgerline.operators import top_updates
    updates = share_volume_updates(trades, chunk_offsets)
    return top_updates.top_symbols_updates(
        updates, sequences.offset_chunk(F.col("offset"), chunk_offsets))


def top_symbols_as_written(volumes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` smallest volumes over all industries, ties by symbol: the
    ranking a single shared ascending queue produces. Planned as a top-k
    (each task keeps ``n`` rows), never a global sort."""
    smallest = volumes.orderBy(F.col("shares").asc(), F.col("symbol").asc()).limit(n)
    return smallest.select(
        F.row_number().over(Window.orderBy(F.col("shares").asc(), F.col("symbol").asc()))
        .cast("int").alias("rank"), "symbol", "shares", "industry")


def industry_share_volume(volumes: DataFrame) -> DataFrame:
    """Symbols and total volume per first-seen industry."""
    return volumes.groupBy("industry").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("shares").cast("bigint").alias("shares"))


def volume_snapshot(trades: DataFrame, at) -> DataFrame:
    """Volumes as a running job shows them at ``at`` (UTC date-time text):
    only trades whose event time is before it count."""
    return share_volume(trades.where(F.col("eventTime") < times.utc_instant(at)))


def trade_sessions(trades: DataFrame, gap: str | int = SESSION_GAP,
                   chunk_seconds: int = 6 * 3600) -> DataFrame:
    """Trade counts per (customer, symbol, industry) session.

    A session ends where two consecutive event times of its group are more
    than ``gap`` apart; exactly ``gap`` continues it. Groups are sessionized
    per chunk of event time, so a large one is spread over many tasks. Only a
    session that starts or ends within ``gap`` of its chunk's border can go on
    beyond it; those few are merged in a second, small pass.
    The result equals sessionizing each whole group.
    """
    gap_us = int(round(times.parse_interval_seconds(gap) * 1_000_000))
    chunk_us = chunk_seconds * 1_000_000
    g = SESSION_GROUP
    with_us = trades.select(*g, F.unix_micros("eventTime").alias("_us"))
    timed = with_us.withColumn("_chunk", times.floor_div(F.col("_us"), chunk_us))
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy("_us")
    starts = F.when(F.lag("_us").over(in_chunk).isNull()
                    | (F.col("_us") - F.lag("_us").over(in_chunk) > F.lit(gap_us)), 1).otherwise(0)
    local = (timed.withColumn("_sid", F.sum(starts).over(
                in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy(*g, "_chunk", "_sid")
             .agg(F.min("_us").alias("_start"), F.max("_us").alias("_end"),
                  F.count(F.lit(1)).alias("count")))
    edge = ((F.col("_start") - F.col("_chunk") * chunk_us <= gap_us)
            | ((F.col("_chunk") + 1) * chunk_us - F.col("_end") <= gap_us))
    interior = local.where(~edge).select(*g, "_start", "_end", "count")
    by_start = Window.partitionBy(*g).orderBy("_start")
    merged = (local.where(edge)
              .withColumn("_new", F.when(F.lag("_end").over(by_start).isNull()
                                         | (F.col("_start") - F.lag("_end").over(by_start) > F.lit(gap_us)), 1)
                          .otherwise(0))
              .withColumn("_gid", F.sum("_new").over(
                  by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(*g, "_gid")
              .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                   F.sum("count").alias("count"))
              .select(*g, "_start", "_end", "count"))
    return interior.unionByName(merged).select(
        *g, F.timestamp_micros("_start").alias("sessionStart"),
        F.timestamp_micros("_end").alias("sessionEnd"),
        F.col("count").cast("bigint").alias("count"))


def summaries_by_industry(sessions: DataFrame) -> DataFrame:
    """Final session summaries re-keyed by industry, names left empty."""
    return sessions.select(
        F.col("industry").alias("key"), "sessionStart",
        F.struct("customerId", "symbol", "industry", "count",
                 F.lit("").alias("customerName"), F.lit("").alias("companyName")).alias("summary"))


def with_customer_names(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """Left lookup of the customer's current name (``names``: customerId,
    name as from :func:`tables.latest_customer_names`). The name table is
    joined by key; adaptive execution broadcasts it when it is measured to
    be small and otherwise uses a shuffled join with skew splitting."""
    lookup = names.select(F.col("customerId").alias("_cid"), F.col("name").alias("customerName"))
    return (sessions.join(lookup, F.col("customerId") == F.col("_cid"), "left").drop("_cid"))


def customer_message(df: DataFrame) -> DataFrame:
    return df.withColumn("message", F.format_string(
        "customer %s with summary TransactionSummary(%s,%s,%s,%d,,)",
        "customerName", "customerId", "symbol", "industry", "count"))


def customer_session_messages(sessions: DataFrame, names: DataFrame) -> DataFrame:
    return customer_message(with_customer_names(sessions, names)).select(
        "customerId", "symbol", "industry", "sessionStart", "count", "customerName", "message")


def with_news_as_of(sessions: DataFrame, news: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Add the industry news current at each session's last trade.

    As-of join: the latest decoded news change of the same industry key with
    timestamp at or before ``sessionEnd`` (ties: greater offset, then
    partition). A deletion there means no news. Sessions and news changes
    are unioned and the last change is carried forward per (industry, hour),
    each hour seeded with the state at its start, so neither the few
    industries nor a long time span puts much work in one task.
    """
    change = F.struct(F.col("deleted"), F.col("newsIndustry"), F.col("news"))
    news_rows = news.select(
        F.col("industryKey").alias("industry"), F.col("timestamp").alias("_t"),
        F.lit(0).alias("_kind"), F.col("offset").alias("_offset"),
        F.col("partition").alias("_partition"), change.alias("_change"))
    session_rows = sessions.withColumn("_t", F.col("sessionEnd")).withColumn("_kind", F.lit(1))
    both = session_rows.unionByName(news_rows, allowMissingColumns=True)
    filled = sequences.fill_forward(
        both, by=["industry"], order=["_t", "_kind", "_offset", "_partition"], value="_change",
        chunk=times.time_bucket(F.col("_t"), chunk_seconds), out="_current")
    live = ~F.col("_current.deleted")
    return (filled.where(F.col("_kind") == 1)
            .withColumn("newsIndustry", F.when(live, F.col("_current.newsIndustry")))
            .withColumn("news", F.when(live, F.col("_current.news")))
            .drop("_t", "_kind", "_offset", "_partition", "_change", "_current"))


def news_message(df: DataFrame) -> DataFrame:
    related = F.when(F.col("newsIndustry").isNotNull(), F.format_string(
        "FinancialNews(%s,%s)", "newsIndustry", "news")).otherwise(F.lit("null"))
    return df.withColumn("message", F.concat(
        F.col("count").cast("string"), F.lit(" shares purchased "), F.col("symbol"),
        F.lit(" related news "), related))


def news_session_messages(sessions: DataFrame, news: DataFrame) -> DataFrame:
    return news_message(with_news_as_of(sessions, news)).select(
        "customerId", "symbol", "industry", "sessionStart", "count", "newsIndustry", "news", "message")


def enriched_trade_sessions(sessions: DataFrame, names: DataFrame, news: DataFrame) -> DataFrame:
    """Sessions with both the customer's name and the industry news."""
    return with_news_as_of(with_customer_names(sessions, names), news).select(
        "customerId", "symbol", "industry", "sessionStart", "sessionEnd", "count",
        "customerName", "newsIndustry", "news")


def price_bars(trades: DataFrame, bar: str = "1 hour") -> DataFrame:
    """Opening, highest, lowest and closing price, volume and average price per symbol and bar.

    A trade counts in the bar of its event time, however late it arrived. One
    partially aggregated group-by makes the bars. The previous close is then
    carried over bars without trades, so only the bars are sorted by symbol.
    """
    when = F.struct("eventTime", "offset", "partition")
    paid = F.sum(F.col("price") * F.col("shares"))
    bars = trades.groupBy("symbol", F.window("eventTime", bar)["start"].alias("barStart")).agg(
        F.min_by("price", when).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", when).alias("close"), F.count("*").alias("trades"),
        F.sum(F.col("shares").cast("bigint")).alias("shares"), paid.cast("double").alias("_paid"))
    before = Window.partitionBy("symbol").orderBy("barStart")
    return bars.select("symbol", "barStart", "open", "high", "low", "close", F.lag("close").over(before).alias("previousClose"),
                       "trades", "shares", F.when(F.col("shares") != 0, F.col("_paid") / F.col("shares")).alias("averagePrice"))


def customer_portfolios(trades: DataFrame, names: DataFrame) -> DataFrame:
    """What each customer holds in each symbol, what it cost and what it is worth at the latest price.

    A position is negative if more was sold than bought, since holdings before
    the log are unknown. Amounts are exact.
    """
    def total(value: Column, bought: bool) -> Column:
        return F.sum(F.when(F.col("purchase") == bought, value).otherwise(0))

    shares, amount = F.col("shares").cast("bigint"), F.col("price") * F.col("shares")
    held = trades.groupBy("customerId", "symbol").agg(
        total(shares, True).alias("bought"), total(shares, False).alias("sold"),
        (total(amount, True) - total(amount, False)).cast("decimal(38,4)").alias("netPaid"))
    latest = trades.groupBy("symbol").agg(
        F.max_by("price", F.struct("eventTime", "offset", "partition")).alias("lastPrice"))
    position = F.col("bought") - F.col("sold")
    valued = (held.join(latest, "symbol").withColumn("position", position)
              .withColumn("marketValue", (F.col("position") * F.col("lastPrice")).cast("decimal(38,4)")))
    return with_customer_names(valued, names).select(
        "customerId", "symbol", "customerName", "bought", "sold", "position", "netPaid", "lastPrice", "marketValue",
        (F.col("marketValue") - F.col("netPaid")).cast("decimal(38,4)").alias("gain"))


def news_trading_response(news: DataFrame, trades: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Trades and shares of an industry in the hour before and the hour after each of its news items.

    Time is cut into buckets as long as the span, so each hour is the end of one
    bucket and the start of the next. Running sums within the buckets, read where
    an hour begins and ends, give its totals. No trade is paired with a news
    item, so many items in a busy hour cost no more than a few.
    """
    amounts = ["trades", "shares"]
    moments = news.where(~F.col("deleted")).select(F.col("industryKey").alias("industry"), "timestamp").distinct()
    # Where a span begins, what is left of its bucket counts; where it ends, what came so far.
    edges = F.array(*[F.struct(F.timestamp_micros(F.unix_micros("timestamp") + shift * span_seconds * times.MICROS_PER_SECOND)
                               .alias("at"), F.lit(shift).alias("shift")) for shift in (-1, 0, 1)])
    points = moments.select("industry", "timestamp", F.inline(edges))
    traded = trades.groupBy("industry", F.col("eventTime").alias("at")).agg(
        F.count("*").alias("trades"), F.sum(F.col("shares").cast("bigint")).alias("shares"))
    rows = (points.unionByName(traded, allowMissingColumns=True)
            .withColumn("bucket", times.time_bucket(F.col("at"), span_seconds)))
    whole = Window.partitionBy("industry", "bucket")
    # An edge comes before the trades of its own moment: spans include their start and exclude their end.
    earlier = whole.orderBy("at", F.col("shift").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def sums(name: str) -> dict[str, Column]:
        so_far, total = F.coalesce(F.sum(name).over(earlier), F.lit(0)), F.coalesce(F.sum(name).over(whole), F.lit(0))
        return {f"{name}_so_far": so_far, f"{name}_left": total - so_far}

    def added(name: str, start: int) -> Column:
        return F.sum(F.when(F.col("shift") == start, F.col(f"{name}_left"))
                     .when(F.col("shift") == start + 1, F.col(f"{name}_so_far")).otherwise(0))

    found = (rows.withColumns({k: v for name in amounts for k, v in sums(name).items()}).where("shift is not null")
             .groupBy("industry", "timestamp").agg(
                 *[added(name, start).alias(f"{name}{when}") for when, start in (("Before", -1), ("After", 0)) for name in amounts]))
    return (news.where(~F.col("deleted")).withColumnRenamed("industryKey", "industry").join(found, ["industry", "timestamp"], "left")
            .select("partition", "offset", "timestamp", "industry",
                    *[F.coalesce(f"{name}{when}", F.lit(0)).alias(f"{name}{when}") for when in ("Before", "After") for name in amounts]))
