"""The trade job as continuous queries.

Volumes: a streaming aggregation per symbol (sum of shares and first-seen
industry) in update mode. Each micro-batch hands its changed totals to
``foreachBatch``, which appends them to a volume change log addressed by
``batch_id``, then ranks the latest totals of all symbols again, so a symbol
that fell out can return and a new leader enters with its full total.
Replayed batches are skipped, so each trade counts once. Every
``snapshot_every`` batches the current totals are also written as a
snapshot, and readers start from the latest snapshot.

Sessions: ``session_window`` with a 20 second gap on record time and a
15 minute watermark, in append mode, so each session is emitted once it is
final. Messages: a query over the session output enriches each new batch of
final sessions with the customer names and industry news as they are when
the batch runs. Two further queries follow those changelogs and store them
decoded, names reduced to the latest change of each customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import decode, tables, trades as T
from ledgerline.sources.logs import read_log_stream
from ledgerline.streaming import sinks


SNAPSHOT_EVERY = 50
TOP_SCHEMA = "industry string, top array<struct<symbol: string, shares: bigint, industry: string>>"
VOLUME_SCHEMA = "symbol string, shares bigint, industry string"
NAME_SCHEMA = "customerId string, partition int, offset bigint, deleted boolean, name string"
NEWS_SCHEMA = ("partition int, offset bigint, timestamp timestamp, industryKey string, deleted boolean, "
               "newsIndustry string, news string")


def outputs(out_dir: str) -> dict[str, str]:
    names = ["volume_updates", "volume_snapshots", "top_symbols", "sessions", "customer_messages",
             "news_messages", "rejects",
             "name_changes", "name_snapshots", "news_changes", "news_snapshots"]
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


def volume_stream(trades: DataFrame) -> DataFrame:
    """Running volume per symbol, for update-mode output."""
    first = F.min_by(F.col("industry"), F.struct("offset", "partition"))
    return trades.groupBy("symbol").agg(F.sum(F.col("shares").cast("bigint")).alias("shares"),
                                        first.alias("industry"))


def current_volumes(spark: SparkSession, updates_root: str, up_to_batch: int | None = None,
                    snapshots_root: str | None = None) -> DataFrame:
    """Latest total and first-seen industry per symbol: what a running job shows now.

    Reads the latest snapshot at or before ``up_to_batch`` (when
    ``snapshots_root`` has one) and only the change batches after it, so the
    read does not grow with the number of batches."""
    log = sinks.state_log(spark, updates_root, VOLUME_SCHEMA, snapshots_root, up_to_batch)
    latest = F.max_by(F.struct("shares", "industry"), F.col("batch"))
    return log.groupBy("symbol").agg(latest.alias("_r")).select("symbol", "_r.shares", "_r.industry")


def _volume_batch(out: dict[str, str], snapshot_every: int):
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if not sinks.write_batch_once(changed, out["volume_updates"], batch_id) and sinks.is_complete(
                spark, out["top_symbols"], batch_id):
            return
        # All industries are ranked again: a symbol can leave one when an
        # earlier trade of it arrives late, and volumes have one row per symbol.
        volumes = current_volumes(spark, out["volume_updates"], up_to_batch=batch_id,
                                  snapshots_root=out["volume_snapshots"])
        sinks.write_snapshot_if_due(volumes, out["volume_snapshots"], batch_id, snapshot_every)
        sinks.write_batch_once(T.top_symbols(volumes), out["top_symbols"], batch_id)
    return handle


def _reject_batch(out: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_once(decode.trade_rejects(batch), out["rejects"], batch_id)
    return handle


def start_volume_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1, available_now: bool = True,
                        snapshot_every: int = SNAPSHOT_EVERY):
    """Volumes and maintained top five of changed industries, exactly once."""
    out = outputs(out_dir)
    trades = decode.decode_trades(read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = (volume_stream(trades).writeStream.outputMode("update")
              .foreachBatch(_volume_batch(out, snapshot_every))
              .option("checkpointLocation", f"{checkpoint_dir}/volumes"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_reject_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1, available_now: bool = True):
    out = outputs(out_dir)
    log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (log.writeStream.foreachBatch(_reject_batch(out))
              .option("checkpointLocation", f"{checkpoint_dir}/rejects"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def session_stream(trades: DataFrame, gap: str = T.SESSION_GAP, lateness: str = "15 minutes") -> DataFrame:
    """Final sessions per (customer, symbol, industry) on record time."""
    window = F.session_window("eventTime", gap)
    return (trades.withWatermark("eventTime", lateness)
            .groupBy(*T.SESSION_GROUP, window)
            .agg(F.min("eventTime").alias("sessionStart"), F.max("eventTime").alias("sessionEnd"),
                 F.count(F.lit(1)).alias("count"))
            .select(*T.SESSION_GROUP, "sessionStart", "sessionEnd", "count"))


def start_session_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = 1, available_now: bool = True,
                         lateness: str = "15 minutes"):
    out = outputs(out_dir)
    trades = decode.decode_trades(read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = (session_stream(trades, lateness=lateness).writeStream.format("parquet")
              .option("path", out["sessions"]).option("checkpointLocation", f"{checkpoint_dir}/sessions")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _name_batch(out: dict[str, str], snapshot_every: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = F.max_by(F.struct("partition", "offset", "deleted", "name"), F.struct(*tables.LOG_ORDER))

        def last_changes(changes: DataFrame) -> DataFrame:
            return changes.groupBy("customerId").agg(latest.alias("_r")).select("customerId", "_r.*")

        sinks.write_batch_once(last_changes(decode.decode_customer_names(batch)), out["name_changes"], batch_id)
        sinks.write_snapshot_if_due(last_changes(_name_changes(batch.sparkSession, out, batch_id)),
                                    out["name_snapshots"], batch_id, snapshot_every)
    return handle


def _name_changes(spark: SparkSession, out: dict[str, str], up_to_batch: int | None = None) -> DataFrame:
    return sinks.state_log(spark, out["name_changes"], NAME_SCHEMA, out["name_snapshots"], up_to_batch)


def _news_batch(out: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_once(decode.decode_news(batch), out["news_changes"], batch_id)
    return handle


def start_lookup_streams(spark: SparkSession, customer_source: str, news_source: str, out_dir: str,
                         checkpoint_dir: str, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY):
    """Keep the customer names and the decoded news that messages look up."""
    out, started = outputs(out_dir), []
    for name, source, handle in (("names", customer_source, _name_batch(out, snapshot_every)),
                                 ("news", news_source, _news_batch(out))):
        writer = (read_log_stream(spark, source).writeStream.foreachBatch(handle)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return started


def news_during(sessions: DataFrame, news: DataFrame) -> DataFrame:
    """The news changes that can be current at the end of one of the sessions.

    Of the changes before the first end, only each industry's last one can.
    """
    ends = sessions.agg(F.min("sessionEnd").alias("first"), F.max("sessionEnd").alias("last")).first()
    last = F.max_by(F.struct(*news.columns), F.struct("timestamp", "offset", "partition"))
    before = news.where(F.col("timestamp") <= F.lit(ends["first"])).groupBy("industryKey").agg(last.alias("_r"))
    return before.select("_r.*").unionByName(
        news.where((F.col("timestamp") > F.lit(ends["first"])) & (F.col("timestamp") <= F.lit(ends["last"]))))


def news_changes(spark: SparkSession, out: dict[str, str]) -> DataFrame:
    """The decoded news changes that sessions not yet enriched can need."""
    return sinks.state_log(spark, out["news_changes"], NEWS_SCHEMA, out["news_snapshots"]).drop("batch")


def _compact_news(spark: SparkSession, out: dict[str, str], sessions: DataFrame, every: int) -> None:
    """Replace the news changes by a compacted snapshot after every so many batches of them.

    Sessions are final in the order of their ends. Later ones therefore need
    the news of an earlier moment than the last end no more. Readers of the
    changes before stay on their files.
    """
    batches = sinks.completed_batches(spark, out["news_changes"])
    compacted = sinks.completed_batches(spark, out["news_snapshots"])
    if not batches or batches[-1] - (compacted[-1] if compacted else -1) < every:
        return
    last = sessions.agg(F.max("sessionEnd").alias("end")).first()["end"]
    if last is not None:
        kept = tables.compact_changelog(news_changes(spark, out), "industryKey", F.lit(last))
        sinks.write_batch_once(kept, out["news_snapshots"], batches[-1])


def _message_batch(out: dict[str, str], compact_every: int):
    def handle(sessions: DataFrame, batch_id: int) -> None:
        spark = sessions.sparkSession
        names = tables.latest_customer_names(_name_changes(spark, out))
        news = news_changes(spark, out)
        sessions = sessions.persist()
        try:
            sinks.write_batch_once(T.customer_session_messages(sessions, names),
                                   out["customer_messages"], batch_id)
            sinks.write_batch_once(T.news_session_messages(sessions, news_during(sessions, news)),
                                   out["news_messages"], batch_id)
            _compact_news(spark, out, sessions, compact_every)
        finally:
            sessions.unpersist()
    return handle


def start_message_stream(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                         compact_every: int = SNAPSHOT_EVERY):
    """Enrich each new batch of final sessions from the tables of
    :func:`start_lookup_streams` as they are then."""
    out = outputs(out_dir)
    schema = "customerId string, symbol string, industry string, sessionStart timestamp, " \
             "sessionEnd timestamp, count bigint"
    sessions = spark.readStream.schema(schema).parquet(out["sessions"])
    writer = (sessions.writeStream.foreachBatch(_message_batch(out, compact_every))
              .option("checkpointLocation", f"{checkpoint_dir}/messages"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_top_symbols(spark: SparkSession, top_root: str) -> DataFrame:
    """The current top five per industry: those of the last batch; empty before the first."""
    batches = sinks.completed_batches(spark, top_root)
    if not batches:
        return spark.createDataFrame([], TOP_SCHEMA)
    return spark.read.schema(TOP_SCHEMA).parquet(sinks.batch_path(top_root, batches[-1]))


def read_volume_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Current volumes straight from the state store of the running volume
    query (Spark's ``statestore`` reader over its checkpoint): symbol, total
    and first-seen industry as of the last committed batch."""
    state = spark.read.format("statestore").load(f"{checkpoint_dir}/volumes")
    # The state value holds the aggregation buffers in the order of the
    # aggregates: the running sum first, then the first-seen industry.
    buffers = state.select("value.*").columns
    return state.select(F.col("key.symbol").alias("symbol"),
                        F.col(f"value.`{buffers[0]}`").cast("bigint").alias("shares"),
                        F.col(f"value.`{buffers[1]}`").alias("industry"))
