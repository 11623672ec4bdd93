"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Every text gets a 64-bit fingerprint of its word shingles. To find the
fingerprints that differ in few bits, each is mapped to the bit counts of its
32 two-bit segments. The Manhattan distance of two such vectors never exceeds
the number of differing bits. The vector is cut into bands, so that a pair
within the limit has distance two or less in at least one band. Each side is
filed under its own cell of the band and all cells at distance one, where the
two meet, and the exact bit distance decides. Where many fingerprints meet, as
those of lightly edited copies do, only as many pairs are kept as connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import read_documents, stored, whole_groups

HASH_SEED = 42
SEGMENTS = 32
CROWDED = 16  # fingerprints in a cell beyond which not every pair is listed
ROWS_AT_ONCE = 100_000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a text as a signed 64-bit number; zero when it has no words.

    Words are separated by ASCII white space and lower-cased in A-Z. A text
    with fewer words than a shingle is hashed as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [words[i:] for i in range(shingle_words)]
    joined = list(map(b" ".join, zip(*shingles))) or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(joined), SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(x, HASH_SEED) for x in joined[at:at + SHINGLES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(joined)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, print) of every row; a null text counts as empty."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "print": pd.Series(
                [fingerprint(x, shingle_words) for x in frame["text"]], dtype="int64")})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, print long")


def _bands(max_bits: int) -> list[range]:
    """The fewest bands of segments of which one must be within distance two."""
    count = max_bits // 3 + 1
    edges = [SEGMENTS * i // count for i in range(count + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def _mask(band: range) -> int:
    return _signed(sum(3 << (2 * i) for i in band))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(counts: Column, band: range) -> Column:
    """The cell of a vector in a band and those that differ by one bit in one segment.

    A segment holds 0, 1 or 2 as two binary digits: changing the lower turns 0
    into 1 and back, changing both turns 1 into 2 and back. Segments outside
    the band hold 3, so that no two bands share a cell.
    """
    own = counts.bitwiseOR(F.lit(~_mask(band)))
    cells = [own]
    for segment in band:
        count = F.shiftrightunsigned(counts, 2 * segment).bitwiseAND(F.lit(3))
        for digits, other in ((1, 2), (3, 0)):
            cells.append(F.when(count != other, own.bitwiseXOR(F.lit(_signed(digits << (2 * segment))))))
    return F.array_compact(F.array(*cells))


def _segment_counts(bits: Column) -> Column:
    """The number of ones in each two-bit segment, kept in the segment's place."""
    even = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(bits, 1)
    return F.shiftleft(upper.bitwiseAND(bits).bitwiseAND(even), 1).bitwiseOR(
        upper.bitwiseXOR(bits).bitwiseAND(even))


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of differing bits; numpy would count those of a negative number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def connecting_pairs(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs that connect all fingerprints which any close pairs connect, fewer than there are fingerprints."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _apart(left, one) <= max_bits
            found, left = left[near], left[~near]
            reached.extend(found)
            yield np.full(len(found), one), found


def pairs_in_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs of each cell; ``cells`` ascend. Of a crowded cell only pairs that connect the same fingerprints."""
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    sizes = np.diff(starts, append=len(cells))
    for number in np.flatnonzero(sizes > CROWDED):
        yield from connecting_pairs(prints[starts[number]:starts[number] + sizes[number]], max_bits)
    few = np.repeat((sizes > 1) & (sizes <= CROWDED), sizes)
    cells, prints = cells[few], prints[few]
    for apart in range(1, CROWDED):
        at = np.flatnonzero(cells[apart:] == cells[:-apart])
        if not len(at):
            break
        at = at[_apart(prints[at], prints[at + apart]) <= max_bits]
        yield prints[at], prints[at + apart]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    Where more than ``CROWDED`` fingerprints meet, some pairs are left out, but
    the others connect the same fingerprints. The pairs so grow with the
    fingerprints, not with their square.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, "cell", ROWS_AT_ONCE):
            for a, b in pairs_in_cells(group["cell"].to_numpy(), group["print"].to_numpy(), max_bits):
                apart = a != b
                yield pd.DataFrame({"a": np.minimum(a, b)[apart], "b": np.maximum(a, b)[apart]})

    cells = F.concat(*[_cells(F.col("counts"), band) for band in _bands(max_bits)])
    filed = (prints.select("print", _segment_counts(F.col("print")).alias("counts"))
             .select("print", F.explode(cells).alias("cell")))
    return (filed.repartition("cell").sortWithinPartitions("cell", "print")
            .mapInPandas(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Documents with
    equal fingerprints are linked once, through their fingerprint. Rows with a
    null doc_id keep their fingerprint and get the component of their
    fingerprint, if a document with an id has it.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-firsts")
    pairs = close_pairs(firsts, max_bits)
    linked = stored(connected_components(pairs), "fingerprint-groups")
    labelled = stored(firsts.join(linked.withColumnRenamed("node", "print").hint("merge"), "print", "left")
                      .select("print", "first_id", F.coalesce("component", "print").alias("component")),
                      "fingerprint-labels")
    smallest = stored(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
                      "component-firsts")
    components = stored(labelled.join(smallest.hint("merge"), "component").select("print", "component_id"),
                        "component-ids")
    return marked.join(components.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir))
