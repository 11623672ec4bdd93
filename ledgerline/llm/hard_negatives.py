"""Hard negatives for contrastive training: other-label vectors that score close to a positive.

The vectors are dealt into shards. Each shard packs its vectors into an R-tree
by sort-tile-recursive packing: sorted by one coordinate and cut into slabs,
each slab by the next coordinate, until a tile fills a leaf. The bounding box
of a node bounds every coordinate, and so the inner product of an anchor with
anything inside. A queue opens the box with the highest bound first and drops
boxes outside every wanted score range or below the worst of enough finds.

Anchors travel to the shards as rows and are read in batches after the shard's
vectors, so a task holds one shard and one batch, however many anchors there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

SCALE = 256
LARGEST = float(1 << 20)
LEAF_ROWS = 256
FANOUT = 16
SHARD_ROWS = (1 << 11, 1 << 16)
MOST_SHARDS = 1024
EVERY_SCORE = (-(1 << 62), 1 << 62)


def _tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: np.ndarray) -> Iterator[np.ndarray]:
    """Sort-tile-recursive packing of some rows into leaves of at most ``LEAF_ROWS``."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not len(coordinates):
        yield from (rows[i:i + LEAF_ROWS] for i in range(0, len(rows), LEAF_ROWS))
        return
    levels = min(len(coordinates), leaves.bit_length() - 1)
    slabs = int(np.ceil(leaves ** (1 / levels)))
    width = -(-leaves // slabs) * LEAF_ROWS
    ordered = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    for i in range(0, len(ordered), width):
        yield from _tiles(vectors, ordered[i:i + width], coordinates[1:])


class PackedTree:
    """An R-tree over integer vectors with ids and labels.

    Every label is packed by itself, rare labels together, and a box knows its
    smallest and largest label. Levels go from the leaves up; a node's children
    are the next ``FANOUT`` nodes of the level below.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_label = np.argsort(labels, kind="stable")
        spread = np.argsort(-vectors.std(axis=0), kind="stable") if len(ids) else np.zeros(0, int)
        borders = np.flatnonzero(np.diff(labels[by_label])) + 1
        cuts = [0]
        for border in borders.tolist():
            if border - cuts[-1] >= LEAF_ROWS // 2:
                cuts.append(border)
        leaves = [t for a, b in zip(cuts, [*cuts[1:], len(ids)]) for t in _tiles(vectors, by_label[a:b], spread)]
        order = np.concatenate(leaves) if leaves else by_label
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.cumsum([0, *map(len, leaves)])
        self.levels = []
        if not leaves:
            return
        at = self.starts[:-1]
        boxes = tuple(f.reduceat(x, at, axis=0) for x in (self.vectors, self.labels) for f in (np.minimum, np.maximum))
        self.levels.append(boxes)
        while len(boxes[0]) > FANOUT:
            at = np.arange(0, len(boxes[0]), FANOUT)
            boxes = tuple(f.reduceat(x, at, axis=0) for x, f in zip(boxes, (np.minimum, np.maximum) * 2))
            self.levels.append(boxes)

    def search(self, own_id: int, label: int, vector: np.ndarray, same_label: bool,
               ranges: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
        """For each score range, the first ``count`` (-score, id) in it, highest scores first, then smaller ids.

        Only rows with the anchor's label, or only those with another one, and never the anchor itself.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in ranges]
        floors = [low for low, _ in ranges]
        above, below = np.maximum(vector, 0), np.minimum(vector, 0)
        queue: list[tuple[int, int, int, int]] = []

        def offer(level: int, first: int, last: int) -> None:
            low, high, low_label, high_label = (x[first:last] for x in self.levels[level])
            most = (high @ above + low @ below).tolist()
            least = (low @ above + high @ below).tolist()
            fits = (low_label <= label) & (label <= high_label) if same_label else (low_label != label) | (high_label != label)
            for i in np.flatnonzero(fits).tolist():
                heapq.heappush(queue, (-most[i], level, first + i, least[i]))

        if self.levels:
            offer(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            most, level, node, least = heapq.heappop(queue)
            if -most < min(floors):
                break
            if not any(-most >= floor and least <= high for floor, (_, high) in zip(floors, ranges)):
                continue
            if level:
                offer(level - 1, node * FANOUT, (node + 1) * FANOUT)
                continue
            rows = slice(self.starts[node], self.starts[node + 1])
            scores = self.vectors[rows] @ vector
            near = np.flatnonzero(scores >= min(floors))
            near = near[((self.labels[rows][near] == label) == same_label) & (self.ids[rows][near] != own_id)]
            if not len(near):
                continue
            found = list(zip((-scores[near]).tolist(), self.ids[rows][near].tolist()))
            for i, (low, high) in enumerate(ranges):
                new = [x for x in found if floors[i] <= -x[0] <= high]
                if new:
                    best[i] = heapq.nsmallest(count, best[i] + new)
                    floors[i] = -best[i][-1][0] if len(best[i]) == count else low
        return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    lengths = vectors.map(len).to_numpy()
    filled = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = np.concatenate([*vectors, []])
    return filled


def _search_shards(vectors: DataFrame, anchors: DataFrame, shards: int, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, range, vec_id, score): the finds of every anchor in every shard.

    ``anchors(vec_id, label, vector, ranges)`` asks for ``count`` finds in each of its score ranges.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, tree, exact = None, [], None, 0
        for frame in frames:
            asks = frame["ranges"].notna().to_numpy()
            cuts = np.flatnonzero((np.diff(frame["shard"]) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(frame)]):
                part = frame.iloc[a:b]
                if part["shard"].iloc[0] != shard:
                    shard, held, tree = part["shard"].iloc[0], [], None
                if not asks[a]:
                    held.append(part)
                    continue
                if tree is None:
                    rows = pd.concat(held) if held else frame.iloc[:0]
                    matrix, held = _matrix(rows["vector"]), []
                    # Doubles hold sums below 2^53 exactly and are faster.
                    exact = (1 << 53) // (1 + int(np.abs(matrix).max(initial=0)) * max(1, matrix.shape[1]))
                    tree = PackedTree(rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64),
                                      matrix.astype(np.float64) if exact > SCALE * LARGEST else matrix)
                width = tree.vectors.shape[1]
                asked = _matrix(part["vector"])[:, :width]
                asked = np.pad(asked, ((0, 0), (0, width - asked.shape[1]))).astype(tree.vectors.dtype)
                found = [(own, i, vec_id, -int(less)) for own, label, vector, ranges in zip(
                             part["vec_id"].tolist(), part["label"].tolist(), asked, part["ranges"])
                         for i, best in enumerate(tree.search(own, label, vector, same_label,
                                                              [(r["low"], r["high"]) for r in ranges], count))
                         for less, vec_id in best]
                yield pd.DataFrame(found, columns=["anchor_id", "range", "vec_id", "score"])

    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           "vec_id", "label", "vector", "ranges")
    rows = vectors.select("shard", "vec_id", "label", "vector", F.lit(None).alias("ranges")).unionByName(asked)
    return (rows.repartition(shards, "shard").sortWithinPartitions("shard", F.col("ranges").isNotNull())
            .mapInPandas(run, "anchor_id long, range int, vec_id long, score long"))


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` finds per anchor and range over all shards, with their rank."""
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest_percent: int = 30, highest_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchor`` tells which rows are
    anchors. Components are scaled by 256 and rounded down, so scores, their
    inner products, are exact. The positives of an anchor are the other rows of
    its label that score highest. Each one's negatives are the highest scores
    of other labels that lie between the two percentages of the positive's.
    Ties go to the smaller id.

    Rows without an id or label, without a vector or with a component that is
    null, not finite or 2^20 and more take no part. Missing components of
    shorter vectors count as zero. Of rows with the same id, the one with the
    smallest label, then vector, counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    clean = stored(vectors.withColumn("_anchor", F.coalesce(anchor, F.lit(False)))
                   .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
                   .select(F.col("vec_id").cast("long"), F.struct(
                       F.col("label").cast("long").alias("label"), scaled.alias("vector"), "_anchor").alias("row"))
                   .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "scaled-vectors")
    total = clean.count()
    shard_rows = min(max(total // MOST_SHARDS, SHARD_ROWS[0]), SHARD_ROWS[1])
    shards = max(1, -(-total // shard_rows))
    dealt = clean.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    anchors = clean.where("_anchor")

    everything = F.array(F.struct(F.lit(EVERY_SCORE[0]).alias("low"), F.lit(EVERY_SCORE[1]).alias("high")))
    found = _search_shards(dealt, anchors.withColumn("ranges", everything), shards, True, positives)
    nearest = stored(_first(found, positives).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")), "positives")

    ranges = F.transform("positives", lambda p: F.struct(
        F.ceil(p["score"] * lowest_percent / 100).alias("low"), F.floor(p["score"] * highest_percent / 100).alias("high")))
    asked = anchors.join(nearest, anchors["vec_id"] == nearest["anchor_id"]).withColumn("ranges", ranges)
    found = _first(_search_shards(dealt, asked, shards, False, negatives), negatives)
    positive = F.get("positives", F.col("range"))
    return found.join(nearest, "anchor_id").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
