"""Document fingerprints by one-permutation MinHash with optimal densification.

Every word shingle is hashed once. The hash names one of the bins and a value,
and a bin keeps its smallest value. An empty bin takes the value of a full
one, found by hashing the bin's number and the attempt, the same way for every
document. The fingerprint stores the lowest bits of each bin; agreement by
chance is taken out of the estimated likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents, stored

BINS = 256
STORED_BITS = 4  # two bins per byte
SHINGLE_WORDS = 5
WORDS_KEPT = 300_000
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * _MIX[0]
    values = values ^ (values >> np.uint64(33))
    values = values * _MIX[1]
    return values ^ (values >> np.uint64(33))


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        """Hashes of the lower-cased words of a text, in order."""
        words = text.lower().encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(runs)]
    return mix(runs)


def _densify(bins: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Fill empty bins from full ones chosen by a hash of bin and attempt."""
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempts = np.arange(attempt, attempt + 64, dtype=np.uint64)
        chosen = (mix(empty.astype(np.uint64)[:, None] * np.uint64(1 << 32) + attempts + np.uint64(1))
                  % np.uint64(len(bins))).astype(np.int64)
        hits = full[chosen]
        found = hits.any(1)
        first = chosen[np.arange(len(empty)), hits.argmax(1)]
        bins[empty[found]] = bins[first[found]]
        empty, attempt = empty[~found], attempt + 64
    return bins


def fingerprint(words: np.ndarray) -> bytes:
    """The lowest bits of every bin, two bins per byte; no bytes for a text without words."""
    if not len(words):
        return b""
    hashes = np.sort(shingle_hashes(words, SHINGLE_WORDS))
    bin_of = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bin_of, prepend=-1))
    bins, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    bins[bin_of[first]], full[bin_of[first]] = mix(hashes[first]), True
    low = (_densify(bins, full) & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8)
    return (low[::2] << STORED_BITS | low[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles, from 0 to 1.

    Unrelated bins agree in one of 2^bits cases, which is taken out. Two texts
    without words are alike; one with and one without words are not.
    """
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    agree = float(((differ >> STORED_BITS) == 0).sum() + ((differ & ((1 << STORED_BITS) - 1)) == 0).sum()) / BINS
    chance = 2.0 ** -STORED_BITS
    return max(0.0, (agree - chance) / (1 - chance))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) in hexadecimal of every row; a null text counts as empty."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"),
                                "fingerprint": [fingerprint(words.of(x or "")).hex() for x in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint string")


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _compare(words: WordHashes, doc_id, text: str, print_: bytes, after: str, print_after: bytes) -> tuple:
    cut = len(text) // 4
    edited = text[:len(text) - cut] + after[:cut]
    print_edited = fingerprint(words.of(edited))
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), print_.hex(),
            print_edited.hex(), likeness(print_, print_edited), likeness(print_, print_after))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How far each document's fingerprint follows an edit and its next neighbour.

    The edited text has its last quarter replaced by the start of the next
    document in ascending doc_id order; the last document is followed by the
    first. Null ids come first, a null text counts as empty, and rows of equal
    id are ordered by text. Returns one row per input row with the fields of
    ``_RESULT``: the fingerprints and the likeness of the document's to the
    edited text's and to the next document's.

    Documents are compared within ranges of ids. The last document of a range
    needs the first one of the next, so those two texts of each range are
    stored and compared in a second, small step.
    """
    def within(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, last = WordHashes(), TaskContext.get().partitionId(), None
        for frame in frames:
            rows, edges = [], []
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                doc_id = None if doc_id is pd.NA else doc_id
                print_ = fingerprint(words.of(text))
                if last is None:
                    edges.append((part, 0, doc_id, text))
                else:
                    rows.append(_compare(words, *last, text, print_))
                last = (doc_id, text, print_)
            yield _frame(rows, edges)
        if last is not None:
            yield _frame([], [(part, 1, *last[:2])])

    def _frame(rows: list[tuple], edges: list[tuple]) -> pd.DataFrame:
        result = pd.DataFrame([(*r, None, None, None) for r in rows] + [(e[2], *[None] * 6, e[0], e[1], e[3]) for e in edges],
                              columns=[c.split()[0] for c in _RESULT.split(", ")] + ["part", "edge", "edge_text"])
        return result.astype({"doc_id": "Int64", "n_chars": "Int64", "part": "Int64", "edge": "Int64"})

    def across(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for frame in frames:
            yield pd.DataFrame([_compare(words, None if doc_id is pd.NA else doc_id, text, fingerprint(words.of(text)),
                                         after, fingerprint(words.of(after)))
                                for doc_id, text, after in zip(frame["doc_id"].astype("Int64"), frame["edge_text"],
                                                               frame["after"])],
                               columns=[c.split()[0] for c in _RESULT.split(", ")]).astype({"doc_id": "Int64"})

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    found = stored(ordered.mapInPandas(within, f"{_RESULT}, part long, edge long, edge_text string"), "fingerprints")
    edges = found.where("part is not null").select("part", "edge", "doc_id", "edge_text")
    heads = edges.where("edge = 0")
    order = Window.orderBy("part")  # one row per range of ids, without texts
    numbered = heads.select("part", (F.row_number().over(order) - 1).alias("place"))
    count = numbered.count()
    following = numbered.select("part", ((F.col("place") + 1) % max(1, count)).alias("place")).join(
        numbered.withColumnRenamed("part", "next_part"), "place").select("part", "next_part")
    pairs = (edges.where("edge = 1").join(following, "part")
             .join(heads.select(F.col("part").alias("next_part"), F.col("edge_text").alias("after")), "next_part")
             .select("doc_id", "edge_text", "after"))
    return (found.where("part is null").drop("part", "edge", "edge_text")
            .unionByName(pairs.mapInPandas(across, _RESULT)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return edit_resistance(read_documents(spark, data_dir))
