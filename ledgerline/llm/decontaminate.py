"""Benchmark leaks in training text, found by BM25 and checked by overlap.

The test items form an inverted index. Every text is cut into overlapping
passages, and each passage is a query for all items that score above a
threshold. Scores are relative to the item's score against itself, so one
threshold serves all items. Postings are kept in blocks with their largest
weight; a passage whose summed upper bounds stay below the threshold is
skipped, and within a passage only items in blocks that can reach it are
scored. A hit counts as a leak when both halves of the item, question and
answer, overlap with the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents

K1, B = 1.2, 0.75
THRESHOLD = 0.6  # share of the item's score against itself
OVERLAP = 0.8
SHINGLE_WORDS = 5
WORDS_KEPT = 300_000
BLOCK_ITEMS = 8  # items per block; items of like length share one, which keeps the bounds tight
ROUNDING = 1e-6  # keeps rounded bounds from hiding an item
INDEX_BYTES = 1 << 18  # items are indexed in parts of at most this much text


MARKS = "\"'.,;:!?()[]{}*#$%&"


def words_of(raw: list[str]) -> list[str]:
    """Words without marks at their ends; those of marks alone are left out."""
    return [word for w in raw if (word := w.strip(MARKS))]


class Terms(dict):
    """Numbers of the indexed words; zero for all others."""

    def __missing__(self, word: str) -> int:
        number = self.get(word.strip(MARKS), 0)
        if len(self) < WORDS_KEPT:
            self[word] = number
        return number


def question_and_answer(text: str) -> tuple[str, str]:
    """Cut an item after its last question mark, or before its last sentence.

    An item of one sentence is cut in the middle.
    """
    text = text.strip()
    cut = text.rfind("?") + 1
    if not 0 < cut < len(text):
        cut = max(text.rstrip(".!? \n").rfind(mark) for mark in (". ", ".\n", "! ", "!\n")) + 1
    if not 0 < cut < len(text):
        words = text.split()
        return " ".join(words[:len(words) // 2]), " ".join(words[len(words) // 2:])
    return text[:cut], text[cut:]


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    size = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


class ItemIndex:
    """BM25 index of test items, with block maxima for skipping."""

    def __init__(self, items: list[tuple[int, str]]):
        items = sorted(items, key=lambda item: len(item[1].split()))
        self.ids = [item_id for item_id, _ in items]
        split = [words_of(text.lower().split()) for _, text in items]
        self.halves = [[_shingles(words_of(half.lower().split())) for half in question_and_answer(text)] for _, text in items]
        mean = sum(map(len, split)) / max(1, len(split))
        frequency = Counter(word for words in split for word in set(words))
        idf = {w: math.log(1 + (len(split) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
        postings: dict[str, list[tuple[int, float]]] = {w: [] for w in frequency}
        for item, words in enumerate(split):
            size = K1 * (1 - B + B * len(words) / mean) if mean else 1
            weights = {w: idf[w] * n * (K1 + 1) / (n + size) for w, n in Counter(words).items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((item, weight / own))
        self.terms = Terms((word, number) for number, word in enumerate(postings, 1))
        self.items = [np.zeros(0, np.int64), *(np.array([i for i, _ in p]) for p in postings.values())]
        self.weights = [np.zeros(0), *(np.array([x for _, x in p]) for p in postings.values())]
        blocks = -(-len(items) // BLOCK_ITEMS)
        self.block_best = np.zeros((len(postings) + 1, blocks))
        for term, (found, weights) in enumerate(zip(self.items, self.weights)):
            np.maximum.at(self.block_best[term], found // BLOCK_ITEMS, weights)
        # Blocks whose longest item falls between the same powers of two share passages.
        longest = [len(split[min(len(items), (block + 1) * BLOCK_ITEMS) - 1]) for block in range(blocks)]
        self.classes = []
        for _, same in groupby(range(blocks), key=lambda block: longest[block].bit_length()):
            numbers = list(same)
            self.classes.append((slice(numbers[0], numbers[-1] + 1), max(1, longest[numbers[-1]])))

    def search(self, terms: np.ndarray, threshold: float, blocks: slice = slice(None)) -> Iterator[tuple[int, float]]:
        """Items of the blocks that score at least the threshold for a set of distinct terms."""
        reached = np.zeros(self.block_best.shape[1], bool)
        reached[blocks] = self.block_best[terms, blocks].sum(0) >= threshold - ROUNDING
        if not reached.any():
            return
        items = np.concatenate([self.items[t] for t in terms])
        weights = np.concatenate([self.weights[t] for t in terms])
        scored = reached[items // BLOCK_ITEMS]
        scores = np.bincount(items[scored], weights[scored])
        for item in np.flatnonzero(scores >= threshold):
            yield int(item), float(scores[item])

    def leaks(self, text: str, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """item -> (score, question overlap, answer overlap) for the leaks of one text."""
        words = text.lower().split()
        terms = np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words))
        known = np.flatnonzero(terms)
        sums = np.zeros((len(known) + 1, self.block_best.shape[1]))
        np.cumsum(self.block_best[terms[known]], axis=0, out=sums[1:])
        found: dict[int, tuple[float, float, float]] = {}
        for blocks, longest in self.classes:
            # Any run of words as long as the longest item lies within one passage.
            step = (longest + 1) // 2
            starts = np.arange(0, max(1, len(terms) - longest + step), step)
            ends = np.minimum(starts + longest + step, len(terms))
            bounds = sums[np.searchsorted(known, ends), blocks] - sums[np.searchsorted(known, starts), blocks]
            for passage in np.flatnonzero((bounds >= threshold - ROUNDING).any(1)):
                asked = np.unique(terms[starts[passage]:ends[passage]])
                shingles = None
                for item, score in self.search(asked[asked > 0], threshold, blocks):
                    if shingles is None:
                        plain = words_of(words[starts[passage]:ends[passage]])
                        shingles = {n: {tuple(plain[i:i + n]) for i in range(len(plain) - n + 1)}
                                    for n in range(1, SHINGLE_WORDS + 1)}
                    shares = [len([s for s in half if s in shingles[len(s)]]) / len(half) if half else 1.0
                              for half in self.halves[item]]
                    if min(shares) >= overlap and score > found.get(item, (0.0,))[0]:
                        found[item] = (score, *shares)
        return found


def _parts(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in parts of bounded size, each indexed on its own."""
    part, size = [], 0
    for row in items.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        if part and size + len(row.text) > INDEX_BYTES:
            yield part
            part, size = [], 0
        part.append((row.item_id, row.text))
        size += len(row.text)
    if part:
        yield part


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                    overlap: float = OVERLAP) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap), one row per leak.

    A leak has a passage of the document that scores at least ``threshold``
    of the item's own score and holds at least ``overlap`` of the shingles of
    its question and of its answer. Null or empty texts and items give no
    rows; repeated rows give repeated leaks.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def search(part: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(part)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared.value)
            for frame in frames:
                rows = [(doc_id, index.ids[item], *found)
                        for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"])
                        for item, found in index.leaks(text, threshold, overlap).items()]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

        return docs.where("text is not null").select("doc_id", "text").mapInPandas(run, schema)

    found = spark.createDataFrame([], schema)
    for part in _parts(items):
        found = found.unionByName(search(part))
    return found


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
