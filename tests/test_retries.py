"""Producer retries against a record-by-record version, at rest and while the log grows."""

from __future__ import annotations

import random

from ledgerline.operators import retries
from ledgerline.streaming import retries as stream
from tests.builders import at, log_frame


def records(seed, count=400):
    rng = random.Random(seed)
    return [(rng.randrange(2), offset, at(offset * 4 + rng.choice([0, 0, -119, -120, -121, 500])),
             rng.choice([None, "k"]), rng.choice([None, "null", "v1", "v2", f"v{offset}"])) for offset in range(count)]


def originals(rows):
    """Offsets of records without an equal one at a lower offset within two minutes."""
    return {r[1] for r in rows if not any(
        e[0] == r[0] and e[1] < r[1] and e[3:] == r[3:] and abs((e[2] - r[2]).total_seconds()) <= 120 for e in rows)}


def test_a_whole_log_and_its_own_result(spark):
    rows = records(1)
    clean = retries.without_retries(log_frame(spark, rows))
    assert {r.offset for r in clean.collect()} == originals(rows)
    assert retries.without_retries(clean).count() == len(originals(rows))
    assert retries.without_retries(log_frame(spark, [])).count() == 0


def test_only_contents_that_occur_again_are_compared(spark):
    rows = [(0, 1, at(0), "k", "a"), (0, 2, at(900), "k", "a"), (1, 3, at(0), "k", "a"), (0, 4, at(0), None, "b")]
    first, second = (retries.contents(log_frame(spark, part)) for part in (rows, [(0, 5, at(9), None, "b")]))
    alone = first.join(retries.held_twice(first), retries.CONTENT)
    assert sorted(r.offset for r in alone.collect()) == [1, 2]
    both = first.join(retries.held_twice(first, retries.slot_ranges(second)), retries.CONTENT)
    assert sorted(r.offset for r in both.collect()) == [1, 2, 4]


def test_batches_and_restarts_do_not_matter(spark, tmp_path):
    rows = records(2, 300)
    for first, last in ((0, 90), (90, 100), (100, 300)):
        log_frame(spark, rows[first:last]).write.mode("append").parquet(str(tmp_path / "log"))
        stream.start_retry_filter(spark, str(tmp_path / "log"), str(tmp_path), str(tmp_path / "checkpoints"),
                                  max_files_per_trigger=None).awaitTermination()
    found = [r.offset for r in stream.read_clean_log(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found)) and set(found) == originals(rows)


def test_what_was_seen_is_filed_in_one_file_per_hour(spark, tmp_path):
    rows = [(offset % 2, offset, at(offset * 60), None, f"v{offset}") for offset in range(600)]
    log_frame(spark, rows).repartition(4).write.parquet(str(tmp_path / "log"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        stream.start_retry_filter(spark, str(tmp_path / "log"), str(tmp_path), str(tmp_path / "checkpoints"),
                                  max_files_per_trigger=None).awaitTermination()
    finally:
        spark.conf.unset(coalesce)
    hours = list((tmp_path / "seen" / "batch=0").glob("hour=*"))
    assert len(hours) >= 10 and all(len(list(hour.glob("*.parquet"))) == 1 for hour in hours)
    assert spark.read.parquet(str(tmp_path / "seen")).count() == len(rows)
