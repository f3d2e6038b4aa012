"""Hard negatives: rows of another label that are nearly as close to an anchor
as its positives.

Vectors are searched through R-trees packed by sort-tile-recursion.  A box holds
the least and greatest value of each coordinate, which bounds the inner product
of an anchor with every vector inside.  Each anchor takes boxes from a queue,
highest bound first, and leaves out those that can't hold a better result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import read_table, stored

#: Rows of a tree, anchors that search it together, and rows of a box.
TREE_ROWS, ANCHORS_AT_ONCE, BOX_ROWS = 32_768, 4_096, 512
_FANOUT = 8


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Rows that take part, with components as whole numbers (``v``).

    Rows without id or label, or whose vector is null or has a null or
    non-finite component, take no part.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing coordinates of shorter ones are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The number type in which a hundred times an inner product is exact:
    floating point where it suffices, else Python's whole numbers."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return np.float64 if 100 * most < 1 << 53 else object


def pack(coordinates: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in groups of at most ``size``, tiled coordinate by coordinate.

    Rows are sorted by the first coordinate and cut into slabs, each slab by the
    next coordinate, and so on, with as many slabs as make even tiles.
    """
    def tile(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        if len(rows) <= size:
            return [rows]
        axes_left = max(min(coordinates.shape[1], 4) - axis, 1)
        slabs = max(int(np.ceil((len(rows) / size) ** (1 / axes_left))), 2)
        order = rows[np.argsort(coordinates[rows, min(axis, coordinates.shape[1] - 1)],
                                kind="stable")]
        return [t for part in np.array_split(order, slabs) if len(part)
                for t in tile(part, axis + 1)]

    return tile(np.arange(len(coordinates)), 0)


@dataclass
class Tree:
    """Boxes level by level, the root's children last."""

    rows: list[np.ndarray]  # of each lowest box
    levels: list[tuple[np.ndarray, np.ndarray]]  # least and greatest coordinates, labels first


def build_tree(labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Pack rows, by label and then by coordinates, into boxes of boxes."""
    points = np.column_stack([labels, vectors])
    boxes = []
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        boxes += [own[t] for t in pack(vectors[own], BOX_ROWS)]
    levels = [(np.array([points[b].min(0) for b in boxes]), np.array([points[b].max(0) for b in boxes]))]
    while len(levels[-1][0]) > _FANOUT:
        starts = np.arange(0, len(levels[-1][0]), _FANOUT)
        levels.append((np.minimum.reduceat(levels[-1][0], starts),
                       np.maximum.reduceat(levels[-1][1], starts)))
    return Tree(boxes, levels)


def best_first(tree: Tree, anchors: np.ndarray, number: type,
               wanted: Callable[[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
               visit: Callable[[int, np.ndarray], None]) -> None:
    """Let every anchor visit the boxes that can hold results, best ones first.

    ``wanted(i, lower, upper, first_label, last_label)`` tells which boxes
    anchor ``i`` still needs, given bounds of their inner products; ``visit(i,
    rows)`` takes the rows of a lowest box.
    """
    up, down = np.maximum(anchors, 0).astype(number), np.minimum(anchors, 0).astype(number)
    bounds = []
    for low, high in tree.levels:
        lo, hi = low[:, 1:].T.astype(number), high[:, 1:].T.astype(number)
        bounds.append((up @ lo + down @ hi, up @ hi + down @ lo, low[:, 0], high[:, 0]))
    for i in range(len(anchors)):
        top = len(bounds) - 1
        queue: list[tuple] = []

        def push(level: int, nodes: np.ndarray) -> None:
            lower, upper, first, last = bounds[level]
            keep = nodes[wanted(i, lower[i, nodes], upper[i, nodes], first[nodes], last[nodes])]
            for node in keep:
                heapq.heappush(queue, (-upper[i, node], level, int(node)))

        push(top, np.arange(len(bounds[top][2])))
        while queue:
            _, level, node = heapq.heappop(queue)
            lower, upper, first, last = bounds[level]
            one = slice(node, node + 1)
            if not wanted(i, lower[i, one], upper[i, one], first[one], last[one])[0]:
                continue  # results found since it was queued are better
            if level == 0:
                visit(i, tree.rows[node])
            else:
                below = len(bounds[level - 1][2])
                push(level - 1, np.arange(node * _FANOUT, min((node + 1) * _FANOUT, below)))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _search(anchors: pd.DataFrame, rows: pd.DataFrame, most: int,
            windows: bool) -> pd.DataFrame:
    """Best rows of one tree for each anchor.

    Without windows: of the anchor's label, but not itself.  With them: of
    another label, for each of the anchor's positives (``scores``).
    """
    width = max(map(len, [*anchors["v"], *rows["v"]]), default=0)
    q, v = _matrix(anchors["v"], width), _matrix(rows["v"], width)
    number = exact_type(q, v)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    # Each anchor's windows of scores, as bounds of 100 times the score.
    ranges = [np.unique(np.array(s, np.int64)) for s in anchors["scores"]] if windows else \
        [np.zeros(1, np.int64)] * len(anchors)
    ranges = [r[r >= 0] if windows else r for r in ranges]  # below 0 a window is empty
    found = [[(np.empty(0, np.int64), np.empty(0, np.int64))] * len(r) for r in ranges]
    worst = [np.full(len(r), -(1 << 62)) for r in ranges]  # the k-th score so far
    tree, fast = build_tree(labels, v), v.astype(number)
    fast_q = q.astype(number)

    def wanted(i, lower, upper, first, last):
        if not windows:
            return (first <= own_labels[i]) & (last >= own_labels[i]) & (upper >= worst[i][0])
        other = (first != own_labels[i]) | (last != own_labels[i])
        upper, lower = upper[:, None], lower[:, None]
        fits = (upper >= worst[i]) & (100 * upper >= 50 * ranges[i]) & (
            100 * lower <= 95 * ranges[i])
        return other & fits.any(1)

    def visit(i, box):
        scores = (fast[box] @ fast_q[i]).astype(np.int64)
        ok = labels[box] != own_labels[i] if windows else (
            (labels[box] == own_labels[i]) & (ids[box] != own_ids[i]))
        for w, score in enumerate(ranges[i]):
            take = ok & (scores >= worst[i][w])
            if windows:
                take &= (100 * scores >= 50 * score) & (100 * scores <= 95 * score)
            if not take.any():
                continue
            s = np.concatenate([found[i][w][0], scores[take]])
            d = np.concatenate([found[i][w][1], ids[box][take]])
            best = _best(s, d, most)
            found[i][w] = s[best], d[best]
            if len(best) == most:
                worst[i][w] = s[best[-1]]

    best_first(tree, q, number, wanted, visit)
    parts = [(own_ids[i], ranges[i][w], s, d) for i in range(len(anchors))
             for w, hits in enumerate(found[i]) for s, d in zip(*hits)]
    return pd.DataFrame(parts, columns=["anchor_id", "window", "score", "vec_id"])


_FOUND = "anchor_id long, window long, score long, vec_id long"


def _search_all(anchors: DataFrame, n_blocks: int, trees: DataFrame, n_trees: int, most: int,
                windows: bool) -> DataFrame:
    """Search every tree with every block of anchors and keep the best rows.

    A pair of a tree and a block of anchors is a group of bounded size.
    """
    asked = anchors.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    held = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    hits = asked.groupBy("tree", "block").cogroup(held.groupBy("tree", "block")).applyInPandas(
        lambda a, r: _search(a, r, most, windows), _FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(embeddings: DataFrame, anchors: str = "vec_id % 50 = 0", positives: int = 5,
                   negatives: int = 3) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives whose
    score is 50 to 95 % of the positive's.

    Scores are inner products of components in 256ths, rounded down.  Positives
    are the anchor's closest rows of its label, negatives have another label;
    ties go to the smaller id.  An anchor without positives, and a positive with
    a score below zero or without negatives in range, gives no rows.  Rows with
    nulls or non-finite numbers take no part, coordinates that a shorter vector
    lacks count as 0, and extra columns are ignored.
    """
    rows = stored(scaled_vectors(embeddings), "vectors")
    # Of equal vectors with one label, only those with the smallest ids can be
    # among the best rows of any anchor (one may be the anchor itself).
    copies = Window.partitionBy("v", "label").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    n_trees = max(-(-rows.count() // TREE_ROWS), 1)
    near = [F.coalesce(F.get("v", F.lit(i)), F.lit(0)) for i in range(2)]
    trees = stored(distinct.repartitionByRange(n_trees, "label", *near, "vec_id").withColumn(
        "tree", F.spark_partition_id()), "trees")
    n_trees = (trees.agg(F.max("tree")).first()[0] or 0) + 1
    asking = rows.where(anchors)
    n_blocks = max(-(-asking.count() // ANCHORS_AT_ONCE), 1)
    asking = stored(asking.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))),
                    "anchors")
    closest = stored(_search_all(asking, n_blocks, trees, n_trees, positives, False).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    scores = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("positive_score").alias("scores"))
    found = _search_all(asking.join(scores, "vec_id"), n_blocks, trees, n_trees, negatives, True)
    return closest.join(found.withColumnRenamed("window", "positive_score"),
                        ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives among a folder's embeddings.

    To make positives of another label likely, as wrong labels would, rows whose
    id is divisible by 7 first get the next of the ten labels.
    """
    embeddings = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings.withColumn("label", moved))
