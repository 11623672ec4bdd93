"""The change stream of live session counts.

A query in append mode reports a session once nothing can change it any more.
Here every trade reports at once: the new bounds and count of the session it is
in, and the withdrawal of each session that it extended or merged. Applying all
changes in order leaves the final sessions.

The open sessions are kept as state. A session closes once the watermark passes
its end, and its state goes. Most groups have few trades, so a call per
(customer, symbol, industry) would cost far more than the trades themselves.
Groups are therefore spread over ``BUCKETS`` buckets, each with one state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions import times
from ledgerline.operators import decode, trades as T
from ledgerline.sources.logs import read_log_stream
from ledgerline.streaming import sinks

CHANGE = ("partition int, offset bigint, customerId string, symbol string, industry string, "
          "sessionStart timestamp, sessionEnd timestamp, count bigint")
STATE = ("customers array<string>, symbols array<string>, industries array<string>, "
         "starts array<bigint>, ends array<bigint>, counts array<bigint>")
BUCKETS = 256
PLACE = ["partition", "offset", "micros"]


def apply_trade(sessions: list[tuple[int, int, int]], at: int, gap: int) -> tuple[list, list]:
    """The open sessions after a trade, and the changes: withdrawn sessions, then the trade's own.

    A session is (start, end, count), a withdrawn one (start, end, None).
    Sessions at most ``gap`` away join the trade's.
    """
    joined = [s for s in sessions if s[0] - gap <= at <= s[1] + gap]
    now = (min([at, *(s[0] for s in joined)]), max([at, *(s[1] for s in joined)]), 1 + sum(s[2] for s in joined))
    withdrawn = [(start, end, None) for start, end, _ in joined if (start, end) != now[:2]]
    return [s for s in sessions if s not in joined] + [now], [*withdrawn, now]


def session_changes(trades: DataFrame, gap: str = T.SESSION_GAP, lateness: str = "15 minutes") -> DataFrame:
    """Changes of the sessions after every trade of a stream of decoded trades.

    Trades of a batch are taken by offset, then log partition. Those whose
    session would have closed already are late and left out, by the same rule
    as for the final sessions.
    """
    gap_us = int(times.parse_interval_seconds(gap) * 1_000_000)

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions: dict[tuple, list[tuple[int, int, int]]] = {}
        for *group, start, end, count in zip(*state.get) if state.exists else ():
            sessions.setdefault(tuple(group), []).append((start, end, count))
        changes = []
        if not state.hasTimedOut:
            trades = pd.concat(list(frames)).sort_values(["offset", "partition"])
            for partition, offset, at, *names in zip(*(trades[c].tolist() for c in PLACE + T.SESSION_GROUP)):
                group = tuple(names)
                sessions[group], changed = apply_trade(sessions.get(group, []), at, gap_us)
                changes += [(partition, offset, *group, *change) for change in changed]
        closed = state.getCurrentWatermarkMs() * 1000
        left = [(*group, *s) for group, held in sessions.items() for s in held if s[1] > closed]
        if left:
            state.update(tuple(list(column) for column in zip(*left)))
            state.setTimeoutTimestamp(max(1, min(s[-2] for s in left) // 1000 - 1, closed // 1000))
        elif state.exists:
            state.remove()
        if changes:
            yield pd.DataFrame(changes, columns=["partition", "offset", *T.SESSION_GROUP, "start", "end", "count"]).astype(
                {"count": "Int64"})

    # A session ends one gap after its last trade, so a trade is late one gap after the lateness.
    allowed = f"{int(times.parse_interval_seconds(lateness) * 1000) + gap_us // 1000} milliseconds"
    changed = (trades.withColumn("micros", F.unix_micros("eventTime")).withWatermark("eventTime", allowed)
               .select(*T.SESSION_GROUP, *PLACE, "eventTime",
                       F.pmod(F.xxhash64(*T.SESSION_GROUP), F.lit(BUCKETS)).alias("bucket"))
               .groupBy("bucket")
               .applyInPandasWithState(run, "partition int, offset bigint, customerId string, symbol string, "
                                            "industry string, start bigint, end bigint, count bigint",
                                       STATE, "update", GroupStateTimeout.EventTimeTimeout))
    return changed.select("partition", "offset", *T.SESSION_GROUP, F.timestamp_micros("start").alias("sessionStart"),
                          F.timestamp_micros("end").alias("sessionEnd"), "count")


def start_session_change_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = 1, available_now: bool = True,
                                lateness: str = "15 minutes"):
    """Write the changes of every batch once to ``session_changes`` below ``out_dir``."""
    def handle(changes: DataFrame, batch_id: int) -> None:
        sinks.write_batch_once(changes, f"{out_dir}/session_changes", batch_id)

    trades = decode.decode_trades(read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = (session_changes(trades, lateness=lateness).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{checkpoint_dir}/session-changes"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_session_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/session_changes", f"{CHANGE}, batch int").drop("batch")


def sessions_after(changes: DataFrame) -> DataFrame:
    """The sessions that all changes together leave.

    The last change of a session's bounds decides: a count, or its withdrawal.
    A trade's own count comes after its withdrawals, which have other bounds.
    """
    bounds = [*T.SESSION_GROUP, "sessionStart", "sessionEnd"]
    last = F.max_by(F.struct("count"), F.struct("offset", "partition"))
    return (changes.groupBy(*bounds).agg(last["count"].alias("count")).where("count is not null"))
