"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so that two short lists of
centroids span a fine grid of cells.  A query visits the cells in the order of
the summed distance of its halves to theirs, taken from a heap, and
the vectors it finds there are ranked by their exact distance.  How far it must go is
measured when the centroids are fitted: the share of all rows that holds the
wanted part of the true neighbours.  Every row is indexed; cells are dealt to blocks by
their sizes, and a large cell is spread over several.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Centroids of each half; their square is the number of cells.
CENTROIDS = 64
#: Vectors that the centroids are fitted on, and how many of them try out the search.
SAMPLE_ROWS = 1 << 13
TRIALS = 256
#: Part of the true neighbours that the cells visited hold in these trials.
RECALL = 0.97
BLOCK_ROWS = 1 << 13
TASK_QUERIES = 1 << 12


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between two sets of points."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1))


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of up to ``k`` clusters of the points."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = squared(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    """Centroids of both halves and the share of all rows that a query reads."""

    first: np.ndarray
    second: np.ndarray
    share: float = 1.0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to their centroids."""
        cut = self.first.shape[1]
        return squared(vectors[:, :cut], self.first), squared(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = self.halves(vectors)
        return one.argmin(1) * len(self.second) + two.argmin(1)

    def visit(self, one: np.ndarray, two: np.ndarray) -> Iterator[int]:
        """All cells, nearest first, for the distances of a query's halves."""
        rows, columns = np.argsort(one, kind="stable").tolist(), np.argsort(two, kind="stable").tolist()
        a, b = np.sort(one).tolist(), np.sort(two).tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(b) + columns[j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def nearest_cells(self, one: np.ndarray, two: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
        """A mark for each cell that the query visits until they hold ``rows`` rows."""
        marks, seen = np.zeros(len(sizes), bool), 0
        for cell in self.visit(one, two):
            marks[cell] = True
            seen += sizes[cell]
            if seen >= rows:
                break
        return marks


def fit(sample: np.ndarray, k: int) -> MultiIndex:
    """Centroids of a sample, and the share of it that has to be read to find ``RECALL`` of the ``k`` nearest."""
    cut = sample.shape[1] // 2
    index = MultiIndex(centroids(sample[:, :cut], CENTROIDS), centroids(sample[:, cut:], CENTROIDS))
    if len(sample) <= k + 1:
        return index
    cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=len(index.first) * len(index.second))
    trials = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
    needed = []
    for trial, one, two in zip(trials, *index.halves(sample[trials])):
        away = ((sample - sample[trial]) ** 2).sum(1)
        away[trial] = np.inf
        order = np.fromiter(index.visit(one, two), int)
        read = np.empty(len(sizes))
        read[order] = np.cumsum(sizes[order])
        needed += read[cells[np.argpartition(away, k)[:k]]].tolist()
    index.share = float(np.quantile(needed, RECALL)) / len(sample)
    return index


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``distance`` of the nearest rows found for each query.

    Both tables have ``id`` and ``vector`` (array<double>, without nulls);
    distances are Euclidean, and ties go to the smaller id.  A query never finds
    rows with its own id, and only vectors of equal length are compared.  Fewer than ``k`` candidates are all
    returned.  Equal queries count once.  Rows without id take no part.
    """
    usable = "id is not null and size(vector) > 0"
    vectors, queries = vectors.where(usable).select("id", "vector"), queries.where(usable).select("id", "vector").distinct()
    lengths = [row[0] for row in queries.select(F.size("vector")).distinct().collect()]
    parts = [_nearest(vectors.where(F.size("vector") == n), queries.where(F.size("vector") == n), k) for n in lengths]
    return reduce(DataFrame.union, parts) if parts else _ranked(queries.selectExpr("id as query", "id as query_id", "id", "0D as distance"), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def _nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    sample = vectors.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    if not len(sample):
        return _ranked(queries.selectExpr("id as query", "id as query_id", "id", "0D as distance").limit(0), k)
    as_rows = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    index = fit(as_rows(sample.combine_chunks()), k)
    n_cells = len(index.first) * len(index.second)

    @F.arrow_udf("int")
    def cell_of(vector: pa.Array) -> pa.Array:
        return pa.array(index.cells(as_rows(vector)), pa.int32())

    indexed = vectors.withColumn("cell", cell_of("vector"))
    sizes = np.zeros(n_cells, np.int64)
    for row in indexed.groupBy("cell").count().collect():  # at most one row per cell
        sizes[row["cell"]] = row["count"]
    ends = np.cumsum(sizes)
    # a cell's rows lie in the blocks from its first to its last one
    first, last = (ends - sizes) // BLOCK_ROWS, np.maximum(ends - sizes, ends - 1) // BLOCK_ROWS
    total, shares = int(ends[-1]), max(1, math.ceil(queries.count() / TASK_QUERIES))
    wanted = max(math.ceil(index.share * total), k + 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, marks = [], []
            for one, two in zip(*index.halves(as_rows(batch["vector"]))) if len(batch) else ():
                seen = index.nearest_cells(one, two, sizes, wanted)
                full = np.flatnonzero(seen & (sizes > 0))
                blocks.append(np.unique(np.concatenate([first[full], last[full], *(np.arange(first[c], last[c]) for c in full[last[full] - first[full] > 1])])))
                marks.append(np.packbits(seen).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(blocks, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                                             names=["id", "vector", "blocks", "marks"])

    routed = queries.mapInArrow(route, "id bigint, vector array<double>, blocks array<bigint>, marks binary")
    asked = routed.select("id", "vector", "marks", F.explode("blocks").alias("block"), F.pmod(F.xxhash64("id", "vector"), F.lit(shares)).alias("share"),
                          F.xxhash64("id", "vector").alias("query"))
    spans = F.broadcast(vectors.sparkSession.createDataFrame(  # one row per cell
        [(int(c), int(first[c]), int(last[c] - first[c] + 1)) for c in np.flatnonzero(sizes)], "cell int, first bigint, blocks bigint"))
    held = indexed.join(spans, "cell").select("id", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("id", "vector"), F.col("blocks"))).alias("block"),
                                              F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share"))

    def rerank(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query": [], "query_id": [], "id": [], "distance": []}
        if len(asked) and len(rows):
            ids, cells, points = rows["id"].to_numpy(), rows["cell"].to_numpy(), as_rows(rows["vector"].combine_chunks())
            for query, query_id, marks, vector in zip(*(asked[c].to_pylist() for c in ("query", "id", "marks")), as_rows(asked["vector"].combine_chunks())):
                seen = np.unpackbits(np.frombuffer(marks, np.uint8), count=n_cells).astype(bool)
                at = np.flatnonzero(seen[cells] & (ids != query_id))
                away = np.sqrt(((points[at] - vector) ** 2).sum(1))
                if len(at) > k:
                    near = away <= np.partition(away, k - 1)[k - 1]
                    at, away = at[near], away[near]
                best = np.lexsort((ids[at], away))[:k]
                for name, values in zip(out, ([query] * len(best), [query_id] * len(best), ids[at[best]].tolist(), away[best].tolist())):
                    out[name] += values
        return pa.table({name: pa.array(values, pa.float64() if name == "distance" else pa.int64()) for name, values in out.items()})

    found = asked.groupBy("block", "share").cogroup(held.groupBy("block", "share")).applyInArrow(
        rerank, "query bigint, query_id bigint, id bigint, distance double")
    return _ranked(found, k)
