"""Replaying a micro-batch changes nothing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline.operators import decode, purchases as P, trades as T
from ledgerline.streaming import purchases as SP
from ledgerline.streaming import sinks
from ledgerline.streaming import trades as ST
from ledgerline.streaming.positions import read_new_records
from tests.builders import at, log_frame, purchase, purchase_row


def test_a_batch_is_written_once(spark, tmp_path):
    root = str(tmp_path / "out")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert sinks.write_batch_once(first, root, 7)
    replay = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    assert not sinks.write_batch_once(replay, root, 7)
    assert sorted(tuple(r) for r in sinks.read_batches(spark, root).collect()) == [(1, "a", 7), (2, "b", 7)]


def test_audit_upsert_is_idempotent_and_order_free(spark, tmp_path):
    root = str(tmp_path / "audit")
    day = dt.datetime(2024, 3, 4, 10, 0)
    schema = "date timestamp_ntz, employeeId string, item string, timestamp timestamp, partition int, offset long"
    early = spark.createDataFrame([(day, "0000", "first", day, 0, 1)], schema)
    late = spark.createDataFrame([(day, "0000", "second", day + dt.timedelta(seconds=5), 0, 2),
                                  (day + dt.timedelta(days=1), "0000", "other", day, 1, 9)], schema)
    assert SP.read_audit(spark, root).count() == 0
    SP.upsert_audit(late.limit(0), root, 0, snapshot_every=2)
    assert SP.read_audit(spark, root).count() == 0
    late.write.parquet(f"{root}/changes/_pending/1-died")
    for batch, flagged in enumerate([late, late, early, early], start=1):
        SP.upsert_audit(flagged, root, min(batch, 3), snapshot_every=2)
    got = sorted((r.date, r.item) for r in SP.read_audit(spark, root).collect())
    assert got == [(day, "second"), (day + dt.timedelta(days=1), "other")]


def test_reward_totals_continue_from_the_stored_balances(spark, tmp_path):
    rows = [purchase_row(i, purchase(f"c{i % 2}", price=1000 + i), at(i * 7200)) for i in range(12)]
    masked = P.mask_purchases(decode.decode_purchases(log_frame(spark, rows)))
    out = SP.outputs(str(tmp_path))
    handle = SP._reward_batch(out, snapshot_every=2)
    for batch in (0, 1, 1, 2, 3):
        handle(masked.where(F.floor(F.col("offset") / 3) == batch), batch)
    got = SP.read_batch_output(spark, str(tmp_path), "rewards")
    want = P.running_rewards(masked)
    assert got.count() == 12 and sorted(got.select(*want.columns).collect()) == sorted(want.collect())
    balances = SP.reward_balances(spark, out["balances"])
    assert sorted(map(tuple, balances.collect())) == sorted(map(tuple, P.reward_balances(masked).collect()))
    assert balances.where("customerId = 'c1'").count() == 1


def test_only_news_around_the_sessions_is_joined(spark):
    news = decode.decode_news(log_frame(spark, [
        (0, i, at(i * 10), industry, None if i % 5 == 4 else json.dumps({"industry": industry, "news": f"n{i}"}))
        for i, industry in enumerate(["steel", "wood", "steel"] * 6)]))
    sessions = spark.createDataFrame([("c", "S", k, at(t), at(t), 1) for k in ("steel", "wood") for t in (95, 100, 120)],
                                     "customerId string, symbol string, industry string, sessionStart timestamp, "
                                     "sessionEnd timestamp, count bigint")
    near = ST.news_during(sessions, news)
    assert near.count() < 6
    assert sorted(T.news_session_messages(sessions, near).collect()) == sorted(
        T.news_session_messages(sessions, news).collect())
    assert ST.news_during(sessions.limit(0), news).count() == 0


def test_a_log_followed_from_its_end(spark, tmp_path):
    source, seen = str(tmp_path / "log"), str(tmp_path / "seen")

    def run():
        new = read_new_records(spark, source, str(tmp_path / "positions"))
        (new.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
         .trigger(availableNow=True).start(seen).awaitTermination())
        return sorted(r.offset for r in spark.read.schema("offset long").parquet(seen).collect())

    for offsets, want in ((range(3), []), (range(3, 5), [3, 4]), (range(5, 6), [3, 4, 5])):
        log_frame(spark, [(0, o, at(o), "k", "v") for o in offsets]).write.mode("append").parquet(source)
        assert run() == want


def test_empty_batches_read_back_as_an_empty_table(spark, tmp_path):
    root = str(tmp_path / "empty")
    empty = spark.createDataFrame([], "id int, v string")
    assert sinks.write_batch_once(empty, root, 0)
    assert sinks.completed_batches(spark, root) == [0]
    assert sinks.read_batches(spark, root).count() == 0


def test_a_died_attempt_leaves_no_rows(spark, tmp_path):
    root = tmp_path / "out"
    frame = spark.createDataFrame([(1, "a")], "id int, v string")
    frame.write.parquet(str(root / "_pending" / "3-died"))
    assert sinks.completed_batches(spark, str(root)) == []
    assert sinks.write_batch_once(frame, str(root), 3)
    assert [tuple(r) for r in sinks.read_batches(spark, str(root)).collect()] == [(1, "a", 3)]


def test_a_symbol_leaves_its_industry_when_an_earlier_trade_arrives(spark, tmp_path):
    out = ST.outputs(str(tmp_path))
    handle = ST._volume_batch(out, snapshot_every=2)
    schema = "symbol string, shares long, industry string"
    handle(spark.createDataFrame([("AAA", 10, "steel")], schema), 0)
    handle(spark.createDataFrame([("AAA", 17, "Steel")], schema), 1)
    for batch in (2, 3):
        handle(spark.createDataFrame([("BBB", batch, "wood")], schema), batch)
        volumes = ST.current_volumes(spark, out["volume_updates"], snapshots_root=out["volume_snapshots"])
        assert sorted(map(tuple, volumes.collect())) == [("AAA", 17, "Steel"), ("BBB", batch, "wood")]
        top = ST.latest_top_symbols(spark, out["top_symbols"]).collect()
        assert sorted((r.industry, r.top[0].symbol) for r in top) == [("Steel", "AAA"), ("wood", "BBB")]
