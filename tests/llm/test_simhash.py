"""SimHash fingerprints, the grid join and the components, against brute force."""

from __future__ import annotations

import random

import xxhash

from ledgerline.llm import simhash
from ledgerline.llm.components import connected_components
from tests.llm.builders import SCHEMA, documents, edited, prose


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ")
             .replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return component


def test_fingerprints_and_components_match_brute_force(spark):
    texts = [prose(i, 300) for i in range(12)]
    texts += [edited(t, i, 1 + i % 9) for i, t in enumerate(texts * 4)]
    texts += texts[:3] + ["", None, "One  TWO", "one two", "É x y z", "  \n\t "]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in found.items()} == groups(prints, links)


def test_close_pairs_finds_every_pair_up_to_the_limit(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1, 1 << 63, 3 << 62}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints.add(base)
        for bits in range(1, 7):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    for limit in (3, 4):
        found = {(r.a, r.b) for r in simhash.close_pairs(frame, limit).collect()}
        assert found == {(a, b) for a in signed for b in signed
                         if a < b and (signed[a] ^ signed[b]).bit_count() <= limit}


def test_pairs_of_many_close_fingerprints_grow_with_their_number(spark):
    rng = random.Random(8)
    prints = {0x0123456789ABCDE ^ sum(1 << b for b in rng.sample(range(63), bits))
              for bits in (2, 2, 2, 2, 7, 9) for _ in range(300)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    found = [(r.a, r.b) for r in simhash.close_pairs(frame, 4).collect()]
    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert set(found) <= set(every)
    assert 10 * len(found) < len(every)
    assert groups(prints, found) == groups(prints, every)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (7, 9)]
    frame = spark.createDataFrame(chain + hub, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{1000 + i: 1000 for i in range(300)}, 7: 7, 9: 7}


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    rows = [(3, "a b c d e", None, None, 9), (3, "a b c d e", None, None, 9), (None, "a b c d e", "x", "y", 1),
            (None, "nobody else has this", None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as print", "2 as component_id")
    found = simhash.near_duplicates(frame).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in found) == ["(3, 3)", "(3, 3)", "(None, 3)", "(None, None)"]
