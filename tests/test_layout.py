"""Clustered log layout, resume positions and clustered log appends."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators import decode, encode, layout
from ledgerline.sources.logs import write_log
from tests.builders import at, log_frame, purchase, purchase_row, trade, trade_row


def _log(spark):
    rows = [purchase_row(i, purchase(f"c{i % 3}", date=at(i)), timestamp=at(100 - i), partition=i % 2)
            for i in range(30)]
    rows.append((0, 99, at(0), None, json.dumps(purchase("zz"))))
    rows.append((1, 98, at(0), "not json", json.dumps(purchase("zz"))))
    return log_frame(spark, rows)


def test_customer_records_share_a_bucket(spark):
    buckets = layout.cluster_by_customer(_log(spark)).collect()
    assert len(buckets) == 32 and all(0 <= r.bucket < 8 for r in buckets)
    by_customer = {}
    for r in buckets:
        if r.offset < 30:
            by_customer.setdefault(r.offset % 3, set()).add(r.bucket)
    assert all(len(b) == 1 for b in by_customer.values())


def test_clustered_files_keep_arrival_order_within_a_customer(spark):
    out = tempfile.mkdtemp(prefix="clustered-") + "/log"
    layout.write_clustered(_log(spark), out, files=4)
    for folder in sorted(os.listdir(out)):
        if not folder.startswith("bucket="):
            continue
        files = sorted(f for f in os.listdir(f"{out}/{folder}") if f.endswith(".parquet"))
        rows = []
        for f in files:
            rows += spark.read.parquet(f"{out}/{folder}/{f}").collect()
        seen = {}
        for r in rows:
            c = layout_customer(r.key)
            seen.setdefault(c, []).append((r.timestamp, r.partition, r.offset))
        for order in seen.values():
            assert order == sorted(order)


def layout_customer(key):
    try:
        return json.loads(key)["customerId"]
    except (TypeError, ValueError):
        return key


def test_resume_after_committed_positions(spark):
    log = _log(spark)
    positions = layout.committed_positions(log, "2024-01-01 12:01:20")
    resumed = {(r.partition, r.offset) for r in layout.resume_after(log, positions).collect()}
    committed = {r.partition: r.committed for r in positions.collect()}
    everything = {(r.partition, r.offset) for r in log.collect()}
    assert resumed == {(p, o) for p, o in everything if committed[p] is None or o > committed[p]}


def test_trade_records_of_a_symbol_share_a_partition(spark):
    rows = [trade_row(i, trade(f"S{i % 5}", "ind", "c", 1), at(i)) for i in range(40)]
    encoded = encode.encode_trade_records(decode.decode_trades(log_frame(spark, rows)))
    out = tempfile.mkdtemp(prefix="tradelog-") + "/log"
    write_log(encoded.drop("partition"), out, cluster_by="key", partitions=3)
    back = spark.read.parquet(out)
    per_symbol = back.groupBy("key").agg(F.countDistinct("partition").alias("n")).collect()
    assert back.count() == 40 and all(r.n == 1 for r in per_symbol)


def test_several_tasks_write_a_hot_symbol_in_order(spark):
    rows = [(i, "hot" if i % 3 else f"S{i}", "v") for i in range(600)]
    out = tempfile.mkdtemp(prefix="hotlog-") + "/log"
    write_log(spark.createDataFrame(rows, "offset long, key string, value string").repartition(5), out,
              cluster_by="key", partitions=2, files=8)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    parts = [[r.offset for r in spark.read.parquet(f"{out}/{f}").where("key = 'hot'").collect()] for f in files]
    assert sum(map(bool, parts)) >= 3
    assert [o for part in parts for o in part] == [i for i in range(600) if i % 3]


def test_tap_and_rekey_leave_rows_unchanged(spark, capsys):
    from ledgerline.sources.tap import tap
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert tap(df, "label").collect() == df.collect()
    assert "label" in capsys.readouterr().out
    rekeyed = encode.rekey(df, F.col("v") * 10)
    assert [r.key for r in rekeyed.orderBy("v").collect()] == ["10", "20"]


def test_cluster_conf_scales_with_cores_and_input():
    from ledgerline.session import cluster_conf
    assert cluster_conf(8000)["spark.sql.shuffle.partitions"] == "32000"
    assert int(cluster_conf(100, 100 << 40)["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_instants_do_not_depend_on_the_session_zone(spark, sf001):
    from ledgerline.plans import purchases, sales, trades
    queries = [trades.volume_snapshot, purchases.purchase_log_resume, sales.repair_beer_timestamps,
               purchases.purchase_event_time]
    in_utc = [sorted(q(spark, sf001).collect()) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = [sorted(q(spark, sf001).collect()) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
