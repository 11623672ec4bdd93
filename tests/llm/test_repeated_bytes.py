"""Removal of repeated bytes against a search over every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from ledgerline.llm import repeated_bytes as repeats
from tests.llm.builders import SCHEMA, documents, edited, prose


def plain(texts: dict[int, bytes]) -> dict[int, tuple[int, int, str]]:
    first: dict[bytes, int] = {}
    for doc_id in sorted(texts, reverse=True):
        for i in range(len(texts[doc_id]) - 49):
            first[texts[doc_id][i:i + 50]] = doc_id
    found = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[doc_id] = (int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return found


def result(frame):
    rows = repeats.without_repeats(frame).collect()
    return {r.doc_id: (sum(s.stop - s.first for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
            for r in rows}


def test_every_repeated_string_goes_and_nothing_else(spark, monkeypatch):
    rng = random.Random(2)
    base = [prose(i, 200) for i in range(15)]
    texts = base + [edited(t, i, i) for i, t in enumerate(base)] + base[:3]
    for size in (49, 50, 51, 70, 120):
        for _ in range(4):
            source = rng.choice(base)
            at = rng.randrange(len(source) - size)
            texts.append(prose(rng.randrange(10 ** 6), 20) + source[at:at + size] + prose(rng.randrange(10 ** 6), 9))
    texts += ["ab" * 60, "ab" * 45, "a" * 49, "a" * 50, "a" * 51, "é" * 25, "é" * 30, "", None, "a" * 49]
    rng.shuffle(texts)
    frame = documents(spark, texts)
    assert result(frame) == plain({i: (t or "").encode() for i, t in enumerate(texts)})


def test_suffix_ranks_order_suffixes():
    text = bytes(random.Random(1).choices(b"ab", k=3000)) + 4 * bytes(range(97, 107)) * 6
    data, starts = np.frombuffer(text, np.uint8), np.arange(0, len(text) - repeats.LENGTH + 1)
    again, ranks = repeats.suffix_ranks(data, starts)
    suffixes = [text[i:i + repeats.LENGTH] for i in starts]
    number = {suffix: i for i, suffix in enumerate(sorted({suffixes[i] for i in again}))}
    assert [number[suffixes[i]] for i in again] == ranks.tolist()
    counts = Counter(suffixes)
    assert {i for i in starts if counts[suffixes[i]] > 1} <= set(again.tolist())
    assert len(again) < len(starts)


def test_seed_hashes_do_not_depend_on_the_place():
    data = np.frombuffer(random.Random(1).randbytes(200_000), np.uint8)
    whole = repeats.seed_hashes(data)
    assert len(whole) == len(data) - repeats.SEED + 1
    for start in (1, 65_519, 65_521, 131_000, 199_000):
        assert (repeats.seed_hashes(data[start:]) == whole[start:]).all()


def test_odd_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    long = prose(1, 40)
    rows = [(1, long, None, None, 1), (1, long, None, None, 1), (None, long, None, None, 1), (5, long, None, None, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as cuts", "2 as runs", "3 as seed")
    found = sorted((str(r.doc_id), len(r.kept)) for r in repeats.without_repeats(frame).collect())
    assert found == [("1", len(long)), ("1", len(long)), ("5", 0), ("None", len(long))]


def test_packed_seeds_keep_every_place_and_fill_only_zeros():
    seeds = repeats.spread_keys(np.arange(6), np.arange(6))
    firsts, settled = np.array([0, 1, 32_767, 32_768, 70_000, 2 ** 31 - 1], np.int32), np.array([True, False] * 3)
    keys, more = repeats.packed(seeds, firsts, settled)
    assert (keys & repeats.SEED_ALONE == seeds).all() and more.tolist()[:3] == [0, 0, 0]
    for found, expected in zip(repeats.unpacked(keys, more), (seeds, firsts, settled)):
        assert found.tolist() == expected.tolist()


def test_repeats_late_in_long_texts(spark):
    passage = prose(3, 30)
    texts = [prose(1, 12_000, 10 ** 9) + passage, passage + prose(2, 9_000, 10 ** 9) + passage, passage + "."]
    assert len(texts[1]) > 1 << 16
    expected = plain({i: t.encode() for i, t in enumerate(texts)})
    assert [expected[i][1] for i in range(3)] == [0, 2, 1]
    assert result(documents(spark, texts)) == expected
