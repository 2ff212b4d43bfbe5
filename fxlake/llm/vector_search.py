"""Exact search for the largest inner products with M-trees.

Adding one component makes all vectors equally long, which turns the largest
inner product into the smallest distance, a metric.  Each task packs its vectors into a
tree of pages: a routing vector with a covering radius, and the members in the order of their
distance to it.  A search visits pages by their best possible score and stops
when none can still improve the result.  Inside a page the stored distances
leave, by the triangle inequality, one run of members to compare.  Every block
of queries meets every tree, and the best results of all trees are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.tables import stored

TREE_VECTORS = 1 << 14
PAGE_VECTORS = 512
QUERY_BLOCK = 1 << 9
TREE = "tree bigint, ids binary, vectors binary, dims int"
BLOCK = "block bigint, ids binary, vectors binary, dims int"


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def blocks(vectors: DataFrame, rows: int, schema: str) -> DataFrame:
    """Blocks of up to ``rows`` vectors (``id``, ``vector`` array<bigint>) of equal length as one row each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        def row(dims: int, part: list) -> pa.RecordBatch:
            ids, values = zip(*part)
            key = hash((ids[0], len(ids), dims)) & (1 << 62) - 1
            return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                                               pa.array([np.array(values, np.int64).tobytes()], pa.binary()), pa.array([dims], pa.int32())],
                                              names=[f.split()[0] for f in schema.split(", ")])
        for batch in batches:
            for vector_id, vector in zip(batch[0].to_pylist(), batch[1]):
                values = vector.values.to_numpy()
                part = held.setdefault(len(values), [])
                part.append((vector_id, values))
                if len(part) == rows:
                    yield row(len(values), held.pop(len(values)))
        for dims, part in held.items():
            yield row(dims, part)

    return vectors.select("id", "vector").mapInArrow(pack, schema)


class MTree:
    """An M-tree over one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = (self.vectors ** 2).sum(1)
        self.longest = squares.max(initial=0.0)
        lifted = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.pages: list[tuple[np.ndarray, float, np.ndarray, np.ndarray]] = []
        self._split(lifted, np.arange(len(ids)))

    def _split(self, lifted: np.ndarray, members: np.ndarray) -> None:
        """Halve the members between two far ones until they fit a page."""
        if len(members) > PAGE_VECTORS:
            distance = lambda i: np.linalg.norm(lifted[members] - lifted[i], axis=1)
            far = members[distance(members[0]).argmax()]
            order = np.argsort(distance(far), kind="stable")
            self._split(lifted, members[order[:len(order) // 2]])
            self._split(lifted, members[order[len(order) // 2:]])
        elif len(members):
            centre = lifted[members].mean(0)
            to_centre = np.linalg.norm(lifted[members] - centre, axis=1)
            order = np.argsort(to_centre, kind="stable")
            self.pages.append((centre, to_centre.max(), to_centre[order], members[order]))

    def search(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; ties go to the smaller id."""
        square = query @ query
        centres = np.array([p[0] for p in self.pages])
        away = np.sqrt(np.maximum(0, ((centres[:, :-1] - query) ** 2).sum(1) + centres[:, -1] ** 2))
        nearest = np.maximum(0, away - [p[1] for p in self.pages])
        ids, scores, worst = np.zeros(0, np.int64), np.zeros(0), -np.inf
        for page in np.argsort(nearest, kind="stable"):
            # a distance beyond this cannot reach the worst score kept; the slack covers rounding
            limit = np.inf if worst == -np.inf else np.sqrt(max(0.0, square + self.longest - 2 * worst)) * (1 + 1e-9) + 1e-6
            if nearest[page] > limit:
                break
            to_centre, members = self.pages[page][2:]
            run = members[np.searchsorted(to_centre, away[page] - limit):np.searchsorted(to_centre, away[page] + limit, "right")]
            run = run[self.ids[run] != query_id]
            ids, scores = np.concatenate([ids, self.ids[run]]), np.concatenate([scores, self.vectors[run] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            worst = scores[-1] if len(scores) == k else -np.inf
        return ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` largest inner products of each query.

    Both tables have ``id`` and ``vector`` (array<bigint>, without nulls);
    only vectors of equal length are compared.  A query never finds rows with
    its own id.  Fewer than ``k`` candidates are all returned.
    """
    trees = stored(blocks(vectors, TREE_VECTORS, TREE), "trees")
    n_trees = trees.count()
    slot = lambda name: F.pmod(F.col(name), F.lit(max(1, n_trees)))
    asked = blocks(queries, QUERY_BLOCK, BLOCK).withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(0, n_trees - 1)).cast("bigint"))))
    held = trees.select(slot("tree").alias("slot"), "dims", F.col("ids").alias("tree_ids"), F.col("vectors").alias("tree_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for dims, ids, values, tree_ids, tree_values in zip(*(c.to_pylist() for c in batch.columns)):
                if tree_ids != last:
                    last, tree = tree_ids, MTree(np.frombuffer(tree_ids, np.int64), np.frombuffer(tree_values, np.int64).reshape(-1, dims))
                found = [(q, *tree.search(v, q, k)) for q, v in zip(np.frombuffer(ids, np.int64).tolist(), np.frombuffer(values, np.int64).reshape(-1, dims).astype(np.float64))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))],
                    names=["query_id", "id", "score"])

    pairs = asked.join(held, ["slot", "dims"]).select("dims", "ids", "vectors", "tree_ids", "tree_vectors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(search, "query_id bigint, id bigint, score bigint").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "id", "score")
