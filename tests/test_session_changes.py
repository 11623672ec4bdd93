"""Session changes leave the sessions of the batch query, across batches and restarts."""

from __future__ import annotations

import random
from collections import Counter

from ledgerline.operators import decode, trades as T
from ledgerline.streaming import session_changes as C
from tests.builders import at, log_frame, trade, trade_row


def test_a_trade_between_two_sessions_merges_them():
    sessions, changes = C.apply_trade([(0, 10, 2), (45, 50, 1), (90, 90, 1)], 28, 20)
    assert sorted(sessions) == [(0, 50, 4), (90, 90, 1)]
    assert changes == [(0, 10, None), (45, 50, None), (0, 50, 4)]
    assert C.apply_trade([(0, 50, 4)], 30, 20)[1] == [(0, 50, 5)]


def brute_changes(rows, gap=20):
    """Changes by replaying every trade over all sessions of its group."""
    sessions, changes = {}, Counter()
    for partition, offset, group, time in rows:
        held = sessions.setdefault(group, [])
        near = [s for s in held if s[0] - gap <= time <= s[1] + gap]
        now = (min([time] + [s[0] for s in near]), max([time] + [s[1] for s in near]), 1 + sum(s[2] for s in near))
        changes.update((partition, offset, *group, at(s[0]), at(s[1]), None) for s in near if s[:2] != now[:2])
        changes[(partition, offset, *group, at(now[0]), at(now[1]), now[2])] += 1
        sessions[group] = [s for s in held if s not in near] + [now]
    return changes


def test_changes_over_restarts_match_brute_force(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for offset in range(240):
        group = (rng.choice("ab"), rng.choice(["S", "T"]), "food")
        rows.append((offset % 2, offset // 2, group, offset * 3 + rng.choice([0, 0, 0, -200, 7])))
    log = str(tmp_path / "log")
    for first in range(0, 240, 80):
        part = [trade_row(o, trade(g[1], g[2], g[0], 5), at(t), p) for p, o, g, t in rows[first:first + 80]]
        log_frame(spark, part).write.mode("append").parquet(log)
        C.start_session_change_stream(spark, log, str(tmp_path), str(tmp_path / "checkpoints"),
                                      max_files_per_trigger=None).awaitTermination()
    changes = C.read_session_changes(spark, str(tmp_path))
    assert Counter(map(tuple, changes.collect())) == brute_changes(
        sorted(rows, key=lambda r: (r[1], r[0])))
    want = T.trade_sessions(decode.decode_trades(spark.read.parquet(log)))
    assert Counter(map(tuple, C.sessions_after(changes).collect())) == Counter(map(tuple, want.collect()))


def test_closed_sessions_leave_the_state_and_late_trades_change_nothing(spark, tmp_path):
    log = str(tmp_path / "log")
    for batch in ([(1, 0), (2, 10)], [(3, 5000)], [(4, 15), (5, 5010)]):
        log_frame(spark, [trade_row(o, trade("S", "food", "a", 5), at(t)) for o, t in batch]).write.mode(
            "append").parquet(log)
        C.start_session_change_stream(spark, log, str(tmp_path), str(tmp_path / "checkpoints")).awaitTermination()
    changes = C.read_session_changes(spark, str(tmp_path)).collect()
    assert {r.offset for r in changes} == {1, 2, 3, 5}
    state = spark.read.format("statestore").load(str(tmp_path / "checkpoints" / "session-changes"))
    assert state.count() == 1


def test_many_groups_share_few_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "BUCKETS", 2, raising=False)
    log, rows = str(tmp_path / "log"), [(0, n, (f"c{n % 30}", "S", "food"), n % 30 + n // 30 * 15) for n in range(90)]
    for part in (rows[:40], rows[40:]):
        log_frame(spark, [trade_row(o, trade(g[1], g[2], g[0], 5), at(t), p) for p, o, g, t in part]).write.mode(
            "append").parquet(log)
        C.start_session_change_stream(spark, log, str(tmp_path), str(tmp_path / "checkpoints"),
                                      max_files_per_trigger=None).awaitTermination()
    assert Counter(map(tuple, C.read_session_changes(spark, str(tmp_path)).collect())) == brute_changes(rows)
    state = spark.read.format("statestore").load(str(tmp_path / "checkpoints" / "session-changes"))
    assert 1 <= state.count() <= 2
