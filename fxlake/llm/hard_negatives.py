"""Hard negatives for contrastive training, mined with cover trees.

An anchor's hard negatives are rows of another label whose inner product with
it lies in a window just below that of a positive.  One added component makes
all candidates equally long, so that inner products become distances.  Each
block of candidates is packed into a cover tree: every level picks centres
farthest first, which keeps them apart by at least the radius that covers
their members.  Going down, the radii bound the inner products below a node;
nodes outside an anchor's windows are left out, and the remaining leaves are
read best first and compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.tables import stored

#: Candidates of a tree, and anchors that one task searches it for.
TREE_ROWS = 1 << 14
TASK_ANCHORS = 1 << 12
#: Centres of a node, and rows that a leaf holds.
FAN = 32
LEAF_ROWS = 256
#: Anchors compared at once.
BATCH_ANCHORS = 1 << 8
#: Beyond every inner product.
ANY_SCORE = 1 << 62
FOUND = "anchor bigint, key bigint, id bigint, score bigint"


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of one array."""
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


class CoverTree:
    """A cover tree over one block of vectors; nodes are listed level by level, and leaves hold neighbouring rows."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors ** 2).sum(1)
        self.longest = squares.max(initial=0.0)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - squares))])
        centre, radius, parent, leaves, self.levels = [0], [np.linalg.norm(lifted - lifted[0], axis=1).max()], [0], {}, [(0, 1)]
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            split = []
            for node, members in waiting:
                if len(members) <= LEAF_ROWS or radius[node] == 0:
                    leaves[node] = members
                    continue
                points = lifted[members]
                near, owner, centres = np.linalg.norm(points - lifted[centre[node]], axis=1), np.zeros(len(members), int), [centre[node]]
                while len(centres) < FAN and near.max() > 0:
                    far = int(near.argmax())
                    away = np.linalg.norm(points - points[far], axis=1)
                    closer = away < near
                    near[closer], owner[closer] = away[closer], len(centres)
                    centres.append(int(members[far]))
                for child, at in enumerate(centres):
                    mine = owner == child
                    if mine.any():
                        split.append((len(centre), members[mine]))
                        centre.append(at)
                        radius.append(near[mine].max())
                        parent.append(node)
            if split:
                self.levels.append((split[0][0], len(centre)))
            waiting = split
        self.centres, self.radius, self.parent = vectors[centre], np.array(radius), np.array(parent)
        self.leaves, self.rows = np.array(list(leaves)), np.concatenate(list(leaves.values()))
        self.ends = np.cumsum([0] + [len(members) for members in leaves.values()])
        self.vectors = vectors[self.rows]

    def bounds(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each leaf may hold with each anchor.

        The greatest is minus infinity where a node above the leaf lies outside
        the anchor's range from ``low`` to ``high``.
        """
        total = ((anchors ** 2).sum(1) + self.longest)[:, None]
        slack = 1e-6 + 1e-9 * total  # covers rounding
        least, most = np.zeros((len(anchors), len(self.radius))), np.full((len(anchors), len(self.radius)), -np.inf)
        alive = np.ones(most.shape, bool)
        for start, end in self.levels:
            above = alive[:, self.parent[start:end]]
            some = np.flatnonzero(above.any(0))
            nodes = start + some
            away = np.sqrt(np.maximum(0, total - 2 * (anchors @ self.centres[nodes].T)))
            least[:, nodes] = (total - (away + self.radius[nodes]) ** 2) / 2 - slack
            reach = (total - np.maximum(0, away - self.radius[nodes]) ** 2) / 2 + slack
            alive[:, start:end] = False
            alive[:, nodes] = above[:, some] & (reach >= low[:, None]) & (least[:, nodes] <= high[:, None])
            most[:, nodes] = np.where(alive[:, nodes], reach, -np.inf)
        return least[:, self.leaves], most[:, self.leaves]

    def best(self, ids: np.ndarray, labels: np.ndarray, same_label: bool, anchors: np.ndarray, own: np.ndarray, own_labels: np.ndarray,
             lows: np.ndarray, highs: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best rows of each window (a column of ``lows`` and ``highs``) of each anchor, as
        records of anchor, window, id and score; ties go to the smaller id.

        Each anchor reads its leaves best first, in steps of doubling length;
        anchors that read the same leaf are compared with it together.
        """
        ids, labels, width = ids[self.rows], labels[self.rows], lows.shape[1]
        least, most = self.bounds(anchors, lows.min(1), highs.max(1))
        order, worst = np.argsort(-most, axis=1, kind="stable"), lows.astype(float)
        best, at, step = np.zeros((4, 0), np.int64), 0, 1
        while at < order.shape[1]:
            turn = np.zeros(most.shape, bool)
            np.put_along_axis(turn, order[:, at:at + step], True, 1)
            turn &= ((most[:, :, None] >= worst[:, None]) & (least[:, :, None] <= highs[:, None])).any(2)
            found = [best]
            for leaf in np.flatnonzero(turn.any(0)):
                who, start, end = np.flatnonzero(turn[:, leaf]), self.ends[leaf], self.ends[leaf + 1]
                scores = anchors[who] @ self.vectors[start:end].T
                a, r = np.nonzero((scores >= worst.min(1)[who, None]) & (scores <= highs.max(1)[who, None]))
                score, a, r = scores[a, r], who[a], r + start
                fits = ((labels[r] == own_labels[a]) == same_label) & (ids[r] != own[a])
                score, a, r = score[fits], a[fits], r[fits]
                for w in range(width):
                    inside = (score >= worst[a, w]) & (score <= highs[a, w])
                    found.append(np.array([a[inside], np.full(inside.sum(), w), ids[r[inside]], score[inside]]).astype(np.int64))
            best = np.concatenate(found, axis=1)
            best = best[:, np.lexsort((best[2], -best[3], best[1], best[0]))]
            window = best[0] * width + best[1]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            last = best[:, rank == k - 1]
            worst[last[0], last[1]] = last[3]
            best = best[:, rank < k]
            at, step = at + step, 2 * step
        return best


def search(rows: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each window of each anchor: ``anchor``, ``key``, ``id``, ``score`` and ``rank``.

    Every block of rows meets every share of the anchors in a task of its own.
    """
    blocks = max(1, math.ceil(rows.count() / TREE_ROWS))
    shares = max(1, math.ceil(asked.count() / TASK_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    size = F.size("vector").alias("dims")
    held = rows.select("id", "label", "vector", size, deal(blocks).alias("block"), every(shares).alias("share"))
    met = asked.select(F.col("id").alias("own"), F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), "anchor", "windows", size,
                       deal(shares).alias("share"), every(blocks).alias("block"))

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(asked) and len(rows):
            tree = CoverTree(matrix(rows["vector"]))
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for start in range(0, len(asked), BATCH_ANCHORS):
                part = asked.slice(start, BATCH_ANCHORS)
                windows = part["windows"].to_pylist()
                width = max(map(len, windows))
                # windows that an anchor lacks hold no score
                low, high, key = (np.array([[w[side] for w in ws] + [none] * (width - len(ws)) for ws in windows], np.int64)
                                  for side, none in (("low", ANY_SCORE), ("high", -ANY_SCORE), ("key", 0)))
                anchor, window, row, score = tree.best(ids, labels, same_label, matrix(part["own_vector"]), part["own"].to_numpy(),
                                                       part["own_label"].to_numpy(), low, high, k)
                found.append(np.array([part["anchor"].to_numpy()[anchor], key[anchor, window], row, score]))
        return pa.table(dict(zip(("anchor", "key", "id", "score"), np.concatenate(found, axis=1))))

    keys = ("block", "share", "dims")
    found = met.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, FOUND)
    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of each anchor: rows of another label that score from ``low`` to ``high`` percent of a positive.

    Both tables have ``id``, ``label`` and ``vector`` (array<bigint>, without nulls).
    The positives are the best rows of the anchor's own label.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id, and
    fewer rows than asked for are all returned.  Rows never match rows of
    their own id, and only vectors of equal length are compared.  Equal anchors count once, anchors that
    share only an id are each searched.  Rows without id or label take no part.
    A positive score below 0 leaves no window.
    """
    complete = "id is not null and label is not null and vector is not null"
    rows = rows.where(complete).select("id", "label", "vector")
    anchors = anchors.where(complete).select("id", "label", "vector").distinct().withColumn("anchor", F.xxhash64("id", "label", "vector"))
    all_scores = F.expr(f"array(named_struct('key', 0L, 'low', {-ANY_SCORE}L, 'high', {ANY_SCORE}L))")
    near = search(rows, anchors.withColumn("windows", all_scores), True, positives)
    near = stored(near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").cast("bigint").alias("key")), "positives")
    window = F.struct("key", F.expr(f"({low} * positive_score + 99) div 100").alias("low"), F.expr(f"{high} * positive_score div 100").alias("high"))
    windows = near.where("positive_score >= 0").select("anchor", window.alias("w")).where("w.low <= w.high").groupBy("anchor").agg(
        F.collect_list("w").alias("windows"))  # at most one per positive
    far = search(rows, anchors.join(windows, "anchor"), False, negatives)
    return far.select("anchor", "key", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near, ["anchor", "key"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
