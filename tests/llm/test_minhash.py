"""One-permutation MinHash against exact shingle sets and a plain neighbour order."""

from __future__ import annotations

import hashlib

from ledgerline.llm import minhash
from tests.llm.builders import SCHEMA, documents, edited, prose


def jaccard(a: str, b: str) -> float:
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y)


def test_likeness_follows_the_exact_share_of_shingles():
    words = minhash.WordHashes()
    errors = []
    for seed in range(60):
        size = [20, 100, 800][seed % 3]
        a = prose(seed, size)
        b = edited(a, seed, seed % 12 * size // 100)
        estimate = minhash.likeness(minhash.fingerprint(words.of(a)), minhash.fingerprint(words.of(b)))
        errors.append(estimate - jaccard(a, b))
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.25


def test_every_document_meets_its_edited_text_and_its_successor(spark):
    texts = [prose(i, 5 + 13 * i) for i in range(40)] + ["", None, "é", "a b", prose(3, 44), "x" * 5000]
    ids = [7 * i % 97 for i in range(len(texts))]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in zip(ids, texts)], SCHEMA)
    found = {r.doc_id: r for r in minhash.edit_resistance(frame.selectExpr("*", "1 as part")).collect()}
    ordered = sorted(zip(ids, [t or "" for t in texts]))
    assert sorted(found) == [i for i, _ in ordered]
    words = minhash.WordHashes()
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        new = text[:len(text) - cut] + after[:cut]
        row = found[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert bytes.fromhex(row.fingerprint) == minhash.fingerprint(words.of(text))
        assert bytes.fromhex(row.edited_fingerprint) == minhash.fingerprint(words.of(new))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_odd_rows(spark):
    assert minhash.edit_resistance(spark.createDataFrame([], SCHEMA)).count() == 0
    one = minhash.edit_resistance(documents(spark, ["a b c d e f g h"])).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    twice = spark.createDataFrame([(1, "a b", None, None, 3)] * 2 + [(None, None, None, None, None)], SCHEMA)
    assert sorted(str(r.doc_id) for r in minhash.edit_resistance(twice).collect()) == ["1", "1", "None"]
