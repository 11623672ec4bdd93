"""Removal of byte strings that an earlier document already holds.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts
in a document with a smaller id. Few strings repeat, so the work has two steps.

1. Every window of ``LENGTH`` bytes has a minimizer: the seed of ``SEED``
   bytes in it with the smallest hash. Equal windows have equal minimizers, so
   only windows whose minimizer occurs in several documents need a closer look.
2. The texts around those minimizers are sorted by suffix, to the depth of
   ``LENGTH`` bytes. With equal suffixes ordered by document, the previous
   smaller document of a suffix is the first of its run, which gives the
   longest-previous-factor array as far as it is needed: where a factor of
   ``LENGTH`` bytes has an earlier copy.

Whole copies of an earlier text are found by digest and take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.minhash import mix
from ledgerline.llm.tables import exact_copies, read_documents, stored, whole_groups

LENGTH = 50
SEED = 20
SPAN = LENGTH - SEED + 1  # seeds in a window
_BASE = 0x9E3779B97F4A7C15
_POWERS = 1 << 16
SEED_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # a false match only costs a closer look, and zeros travel free
SEED_ALONE = int(SEED_BITS.view(np.int64))
SLOT_BITS = 22
ROWS_AT_ONCE = 50_000
DOCUMENTS_AT_ONCE = 4000


def _power_table() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(_POWERS, _BASE, np.uint64))
        down = np.cumprod(np.full(_POWERS, pow(_BASE, -1, 1 << 64), np.uint64))
    return up, down


def seed_hashes(data: np.ndarray, powers: tuple[np.ndarray, np.ndarray] = _power_table()) -> np.ndarray:
    """A hash of the ``SEED`` bytes from every position on."""
    parts = []
    for at in range(0, len(data) - SEED + 1, _POWERS - SEED):
        piece = data[at:at + _POWERS].astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * powers[0][:len(piece)])])
        count = min(len(piece) - SEED + 1, _POWERS - SEED)
        parts.append(mix((sums[SEED:SEED + count] - sums[:count]) * powers[1][:count]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def minimizers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, windows) of every run of windows with one minimizer.

    The seed's place within ``SPAN`` fits the lowest bits of its hash, where it
    also breaks ties; windows are compared as a whole later.
    """
    hashes = seed_hashes(data)
    if len(hashes) < SPAN:
        return hashes[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64(63)
    least = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < SPAN:
        least = np.minimum(least[:width - SPAN], least[SPAN - width:])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first] & SEED_BITS, first, np.diff(first, append=len(least))


def suffix_ranks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those ``starts`` whose ``LENGTH`` bytes may occur again, and their ranks in suffix order.

    Equal ranks mean equal bytes. A count of hashes first leaves out nearly all
    suffixes that no other one equals.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    places = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    keys = [np.ascontiguousarray(words[starts + at]).view(">u8").ravel().astype(np.uint64) for at in places]
    hashes = keys[0]
    for key in keys[1:]:
        hashes = hashes * np.uint64(_BASE) + key
    slots = (mix(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    again = np.bincount(slots, minlength=1 << SLOT_BITS)[slots] > 1
    keys = [key[again] for key in keys]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return np.flatnonzero(again), ranks


def earlier_factors(ranks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has a suffix of the same rank."""
    order = np.lexsort((docs, ranks))
    new = np.concatenate([[True], ranks[order][1:] != ranks[order][:-1]])
    first = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.zeros(len(order), bool)
    found[order] = docs[order] > first
    return found


def spread_keys(doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Evenly spread keys for rows that need no group any more."""
    return (mix(doc_ids.astype(np.uint64) * np.uint64(_BASE) + places.astype(np.uint64)) & SEED_BITS).view(np.int64)


def packed(seeds: np.ndarray, firsts: np.ndarray, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds with the place and a mark in their zeros, and the part of the place that does not fit.

    That part is zero except in long texts. What differs from row to row so lies
    side by side, which makes the rows compress much better in a shuffle.
    """
    firsts = firsts.astype(np.int64)
    return seeds | settled.astype(np.int64) << 15 | firsts & 0x7FFF, (firsts >> 15).astype(np.int32)


def unpacked(seeds: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (seeds, firsts, settled) of ``packed``."""
    return seeds & SEED_ALONE, (more.astype(np.int64) << 15 | seeds & 0x7FFF).astype(np.int32), (seeds & 0x8000) > 0


def _by_seed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole groups of equal seeds of a partition sorted by packed seeds, unpacked."""
    def rows() -> Iterator[pd.DataFrame]:
        for frame in frames:
            seed, first, settled = unpacked(frame["seed"].to_numpy(), frame["more"].to_numpy())
            yield frame.drop(columns="more").assign(seed=seed, first=first, settled=settled)

    return whole_groups(rows(), "seed", ROWS_AT_ONCE)


def _dealt_by_seed(rows: DataFrame) -> DataFrame:
    return rows.repartition(F.col("seed").bitwiseAND(F.lit(SEED_ALONE))).sortWithinPartitions("seed")


def _shared_seeds(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): the runs of windows whose minimizer other documents share.

    What a batch of documents shares among itself is settled there: one row per
    seed goes on to its group, the others travel under spread keys. A seed held
    by very many documents so sends one row per batch.
    """
    def seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), DOCUMENTS_AT_ONCE):
                part = frame.iloc[at:at + DOCUMENTS_AT_ONCE]
                found = [minimizers(np.frombuffer(text, np.uint8)) for text in part["text"]]
                seed = np.concatenate([f[0] for f in found]).view(np.int64)
                doc = np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found])
                first = np.concatenate([f[1] for f in found]).astype(np.int32)
                order = np.argsort(seed, kind="stable")
                new, settled = np.zeros((2, len(seed)), bool)
                new[order], settled[order] = _in_several(seed[order], doc[order])
                seed, more = packed(np.where(settled & ~new, spread_keys(doc, first), seed), first, settled)
                yield pd.DataFrame({"seed": seed, "doc_id": doc, "more": more})

    def shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _by_seed(frames):
            several = _in_several(group["seed"].to_numpy(), group["doc_id"].to_numpy())[1]
            yield group[several | group["settled"].to_numpy()][["doc_id", "first"]]

    return (_dealt_by_seed(docs.mapInPandas(seeds, "seed long, doc_id long, more int"))
            .mapInPandas(shared, "doc_id long, first int")
            .groupBy("doc_id").agg(F.collect_list("first").alias("runs")))


def _in_several(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: whether a row starts its key, and whether the key has several documents."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    starts = np.flatnonzero(new)
    if not len(starts):
        return new, new
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return new, np.repeat(several, np.diff(starts, append=len(keys)))


def _numbered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct snippet, and the document of each row."""
    return pd.factorize(rows["bytes"])[0], rows["doc_id"].to_numpy()


def _held_before(snippet: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same snippet."""
    if not len(doc):
        return np.zeros(0, bool)
    smallest = np.full(snippet.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, snippet, doc)
    return doc > smallest[snippet]


def _repeats(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, cuts): the spans of bytes that strings of smaller documents cover.

    As with the seeds, equal snippets of one batch are settled there: all but
    the smallest document's go.
    """
    def snippets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), DOCUMENTS_AT_ONCE):
                parts = []
                for doc_id, text, runs in frame.iloc[at:at + DOCUMENTS_AT_ONCE].itertuples(index=False, name=None):
                    seed, first, windows = minimizers(np.frombuffer(text, np.uint8))
                    keep = np.isin(first, runs)
                    first, stop = first[keep], (first + windows)[keep] + LENGTH - 1
                    parts.append(pd.DataFrame({"seed": seed[keep].view(np.int64), "doc_id": doc_id,
                                               "first": first.astype(np.int32), "stop": stop.astype(np.int32),
                                               "bytes": [text[a:b] for a, b in zip(first, stop)]}))
                rows = pd.concat(parts)
                settled = _held_before(*_numbered(rows))
                first = rows.pop("first").to_numpy()
                rows["seed"], rows["more"] = packed(np.where(settled, spread_keys(rows["doc_id"].to_numpy(), first),
                                                             rows["seed"]), first, settled)
                rows["bytes"] = rows["bytes"].mask(settled, None)
                rows["stop"] = rows["stop"].where(settled, 0)  # the bytes tell it
                yield rows

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _by_seed(frames):
            settled = group["settled"]
            yield group.loc[settled, ["doc_id", "first", "stop"]]
            group = group[~settled]
            group = group.assign(stop=group["first"] + group["bytes"].str.len())
            snippet, doc = _numbered(group)
            before = _held_before(snippet, doc)
            yield group.loc[before, ["doc_id", "first", "stop"]]
            # Only seeds with different snippets left need a look at single strings.
            group, snippet = group[~before], snippet[~before]
            group = group[_in_several(group["seed"].to_numpy(), snippet)[1]]
            if not len(group):
                continue
            sizes = group["bytes"].str.len().to_numpy()
            data = np.frombuffer(b"".join(group["bytes"]), np.uint8)
            row = np.repeat(np.arange(len(group)), sizes)
            offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = offset <= sizes[row] - LENGTH
            row, offset = row[window], offset[window]
            again, ranks = suffix_ranks(data, np.flatnonzero(window))
            row, offset = row[again], offset[again]
            found = earlier_factors(ranks, group["doc_id"].to_numpy()[row])
            row, offset = row[found], offset[found]
            if not len(row):
                continue
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)])
            last = np.concatenate([new[1:], [True]])
            base = group["first"].to_numpy()[row]
            yield pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[row[new]], "first": (base + offset)[new],
                                "stop": (base + offset)[last] + LENGTH})

    found = docs.join(shared, "doc_id").select("doc_id", "text", "runs")
    return (_dealt_by_seed(found.mapInPandas(snippets, "seed long, doc_id long, more int, stop int, bytes binary"))
            .mapInPandas(compare, "doc_id long, first int, stop int")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "stop"))).alias("cuts")))


def merged(cuts) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    spans: list[tuple[int, int]] = []
    for first, stop in cuts:
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((first, stop))
    return spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) of every row of ``docs(doc_id, text)``.

    ``kept`` holds the bytes left after removal, ``spans`` the removed runs as
    (first, stop). Strings are judged on the input, not on what is left. A null
    text counts as empty. Rows without an id stay whole and remove nothing;
    rows that repeat an id are taken for repeats of one document.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    copies = stored(exact_copies(docs, "repeats").select(F.col("copy_id").alias("doc_id")), "copies")
    known = texts.where("doc_id is not null")
    originals = known.join(copies, "doc_id", "left_anti")
    cuts = _repeats(originals, _shared_seeds(originals))
    none = F.array().cast("array<struct<first: int, stop: int>>")
    whole = F.when(F.length("text") >= LENGTH, F.array(F.struct(F.lit(0).alias("first"), F.length("text").alias("stop"))))
    every = (originals.join(cuts, "doc_id", "left").select("doc_id", "text", F.coalesce("cuts", none).alias("cuts"))
             .unionByName(known.join(copies, "doc_id", "left_semi").withColumn("cuts", F.coalesce(whole, none)))
             .unionByName(texts.where("doc_id is null").withColumn("cuts", none)))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [merged((c["first"], c["stop"]) for c in cuts) for cuts in frame["cuts"]]
            kept = [b"".join(text[a:b] for a, b in zip([0, *(s[1] for s in gone)], [*(s[0] for s in gone), len(text)]))
                    for text, gone in zip(frame["text"], spans)]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_bytes": frame["text"].str.len(), "kept": kept,
                                "spans": [[{"first": a, "stop": b} for a, b in gone] for gone in spans]})

    return every.mapInPandas(keep, "doc_id long, n_bytes long, kept binary, spans array<struct<first: long, stop: long>>")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of earlier ones."""
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
