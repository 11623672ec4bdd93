"""Stretches of text that repeat themselves, such as a phrase printed over and over.

A run is a stretch of words with period ``q``: words ``q`` apart are equal. It
is found through its squares, two copies of ``q`` words side by side. Words
arrive in order, and every completed block of 2, 4, 8, ... words becomes a
catcher: it waits for its own words to appear again between half and one block
length later. A dyadic hash of the last words advances these comparisons, one
step for each appended word and block size. All catchers of a size advance
together over the words of a text, in one numpy step. Whatever they catch is
compared word by word, and squares that overlap at the same period merge into
one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
MIX = np.uint64(0x9E3779B97F4A7C15)
TURN = np.uint64(32)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two stretches side by side, from the hashes of both."""
    names = left * MIX + right
    names ^= names >> TURN
    names *= MIX
    names ^= names >> TURN
    return names


def _caught(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) wherever a block of ``2 * size`` words appears again ``period`` words later.

    ``names`` holds the hash of the ``2 * size`` words from each position on.
    Catchers start at every multiple of ``size``; periods go from ``size`` to
    ``2 * size - 1``.
    """
    later = names[size:]
    waiting = np.repeat(names[::size], size)[:len(later)]
    place = np.flatnonzero(waiting == later)
    start = place - place % size
    return start, place + size - start


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    def equal(first: np.ndarray, second: np.ndarray, step: int) -> int:
        done, width = 0, 64
        while done < len(first):
            part = first[::step][done:done + width] != second[::step][done:done + width]
            if part.any():
                return done + int(part.argmax())
            done, width = done + width, 4 * width
        return len(first)

    right = equal(words[at:len(words) - period], words[at + period:], 1)
    left = equal(words[:at], words[period:at + period], -1)
    return at - left, at + right + period


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    ``words`` are numbers, equal for equal words. A run has at least
    ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods, its period is the
    smallest one, and no neighbouring word continues it.

    Periods of a run and multiples of them give the same stretch. Block sizes
    go up, so the smallest period is found first, and what a block catches
    within a known run is such a multiple.
    """
    runs: list[tuple[int, int, int]] = []
    names = words.astype(np.uint64)
    size = 1
    while LEAST_REPEATS * size <= len(words):
        names = _joined(names[:-size], names[size:])
        start, period = _caught(names, size)
        if len(start) and runs:
            runs.sort()
            known = np.searchsorted([r[0] for r in runs], start, "right")
            reach = np.maximum.accumulate([0, *(r[0] + r[1] for r in runs)])
            new = reach[known] < start + period + 2 * size
            start, period = start[new], period[new]
        if len(start):
            order = np.lexsort((start, period))
            last, end = 0, 0
            for at, step in zip(start[order].tolist(), period[order].tolist()):
                if step == last and at + step < end:
                    continue
                first, end = _stretch(words, at, step)
                last = step
                if end - first >= max(LEAST_WORDS, LEAST_REPEATS * step):
                    runs.append((first, end - first, step))
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions: of each run, its first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs(doc_id, text)``.

    ``runs`` lists start, length and period in words, by start and period.
    ``collapsed`` is the text with the first period of each run only, its words
    joined by single spaces. Words are separated by ASCII white space. A null
    or empty text has no runs and collapses to the empty text; rows with equal
    or null ids are handled one by one.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, texts = [], []
            for text in frame["text"]:
                words = (text or b"").split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(collapse(words, runs) if runs else words).decode())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "runs": found, "collapsed": texts})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _longest(runs: Column) -> Column:
    """The run with the greatest length; of equal ones the first, then that with the smaller period."""
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    return F.struct(best["start"].alias("start"), (-best["less"]).alias("length"), best["period"].alias("period"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, per document.

    ``exponent_milli`` says how many periods the longest run has, in
    thousandths. Without runs the four columns of the longest run are null.
    """
    longest = F.col("longest")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (periodic_runs(docs).withColumn("longest", _longest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
