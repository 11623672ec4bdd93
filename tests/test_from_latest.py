"""The beer sale job started at the end of a running log."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerline.sources.logs import read_log
from ledgerline.streaming import positions, sales
from tests.builders import at, log_frame


def sale(partition, offset, time):
    value = json.dumps({"currency": 1, "totalSale": 10 + offset, "numberCases": 2, "beeType": "PORTER"})
    return partition, offset, time, f"PO-{partition}-{offset}", value


def run(spark, tmp_path, **options):
    sales.start_beer_sales_stream(spark, str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "checkpoints"),
                                  max_files_per_trigger=None, **options).awaitTermination()


def found(spark, tmp_path):
    return sorted((r.partition, r.offset) for r in sales.read_routed_sales(spark, str(tmp_path / "out")).collect())


def add(spark, tmp_path, rows):
    log_frame(spark, rows).write.mode("append").parquet(str(tmp_path / "log"))


def test_sales_after_the_first_start_come_once_over_restarts(spark, tmp_path):
    add(spark, tmp_path, [sale(0, o, at(o)) for o in range(5)] + [sale(1, 7, at(7))])
    run(spark, tmp_path, from_latest=True)
    assert found(spark, tmp_path) == []
    add(spark, tmp_path, [sale(0, 5, at(20)), sale(2, 0, at(21))])
    run(spark, tmp_path, from_latest=True)
    assert found(spark, tmp_path) == [(0, 5), (2, 0)]
    # These arrive while the job is stopped; the newest position has moved on meanwhile.
    add(spark, tmp_path, [sale(0, 6, at(30)), sale(1, 9, at(31))])
    add(spark, tmp_path, [sale(0, 8, at(40))])
    run(spark, tmp_path, from_latest=True)
    run(spark, tmp_path, from_latest=True)
    assert found(spark, tmp_path) == [(0, 5), (0, 6), (0, 8), (1, 9), (2, 0)]


def test_start_at_a_moment_ignores_invalid_times_and_repairs_from_later_records_only(spark, tmp_path):
    invalid = at(-3_000_000_000)
    rows = [sale(0, 1, at(1)), sale(0, 2, at(5)), sale(0, 3, invalid), sale(0, 4, at(9)), sale(0, 5, invalid)]
    add(spark, tmp_path, rows)
    run(spark, tmp_path, from_latest=True, latest_at="2024-01-01 12:00:06")
    assert found(spark, tmp_path) == [(0, 4), (0, 5)]
    errors = spark.read.parquet(sales.outputs(str(tmp_path / "out"))["time_errors"]).collect()
    assert [r.offset for r in errors] == [3]


def test_positions_reach_the_scan(spark, tmp_path):
    add(spark, tmp_path, [sale(0, o, at(o)) for o in range(5)])
    log = read_log(spark, str(tmp_path / "log"))
    newer = log.where(positions.is_newer({0: 3}))
    assert [r.offset for r in newer.collect()] == [4]
    plan = newer._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan
    assert positions.latest_positions(log.where(F.lit(False))).count() == 0
