"""The news that live messages look up stays small, however long the job runs."""

from __future__ import annotations

from ledgerline.operators import decode
from ledgerline.streaming import sinks, trades as ST
from tests.builders import at, log_frame


def test_rows_read_stay_level_and_messages_right(spark, tmp_path):
    out = ST.outputs(str(tmp_path))
    handle = ST._message_batch(out, compact_every=3)
    sinks.write_batch_once(spark.createDataFrame([], f"{ST.NAME_SCHEMA}"), out["name_changes"], 0)
    read = []
    for batch in range(9):
        changes = [(0, 10 * batch + i, at(100 * batch + i), "food", f'{{"industry": "food", "news": "n{batch}.{i}"}}')
                   for i in range(10)]
        sinks.write_batch_once(decode.decode_news(log_frame(spark, changes)), out["news_changes"], batch)
        read.append(ST.news_changes(spark, out).count())
        session = [("c", "S", "food", at(100 * batch + 2), at(100 * batch + 4), 3)]
        handle(spark.createDataFrame(session, "customerId string, symbol string, industry string, "
                                              "sessionStart timestamp, sessionEnd timestamp, count bigint"), batch)
    assert max(read) <= 40
    messages = sinks.read_batches(spark, out["news_messages"]).orderBy("batch").collect()
    assert [m.news for m in messages] == [f"n{batch}.4" for batch in range(9)]
