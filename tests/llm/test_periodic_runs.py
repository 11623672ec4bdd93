"""Periodic runs and collapsed texts against a brute-force version."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from ledgerline.llm import periodic_runs
from tests.llm.builders import SCHEMA, documents, prose


def plain_runs(words):
    """Runs by comparing every word with the one q later, for every q."""
    smallest = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    smallest.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in smallest.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randrange(100))]
    for _ in range(rng.randrange(4)):
        if words:
            a = rng.randrange(len(words))
            period = 1 + rng.randrange(1 + (len(words) - a) // 3)
            for i in range(a, rng.randrange(a, len(words))):
                words[i] = words[a + (i - a) % period]
    return words


def test_runs_match_brute_force():
    rng = random.Random(11)
    found = 0
    for _ in range(1500):
        words = looping_words(rng)
        runs = plain_runs(words)
        found += len(runs)
        assert periodic_runs.find_runs(np.array(words, np.int64)) == runs
    assert found > 500


def test_a_long_loop_takes_one_run():
    words = np.arange(300_000) % 70_000
    assert periodic_runs.find_runs(words) == [(0, 300_000, 70_000)]
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_report_and_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{w}" for w in looping_words(rng)) for _ in range(60)]
    texts += [prose(1, 200) + " buy now" * 5 + "\n" + prose(2, 90), "a\tb \n a b a b a  b", None, "", " \n", "é" * 9]
    report = {r.doc_id: r for r in periodic_runs.run_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {x for s, n, q in runs for x in range(s + q, s + n)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = report[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        kept = " ".join(w for x, w in enumerate(words) if x not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_odd_rows(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "x " * 8, None, None, 16), (1, "x " * 8, None, None, 16), (None, None, "runs", "start", None)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as runs", "2 as collapsed", "3 as start")
    found = sorted(str((r.doc_id, r.n_runs, r.length)) for r in periodic_runs.run_report(frame).collect())
    assert found == ["(1, 1, 8)", "(1, 1, 8)", "(None, 0, None)"]
