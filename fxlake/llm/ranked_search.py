"""Ranked word search over documents with tries of frequent terms.

Documents are reduced to the terms that items ask for, each with its count, in
the order of their frequency in the corpus.  Documents that start with the same frequent
terms share a path of a trie (an FP-tree).  Every node knows the greatest count
of each term and the smallest length factor below it, which bounds any score
there.  For each item the trie is searched depth first, the most promising
branch first, and branches that cannot reach its best results are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.tables import stored

#: ASCII letters in lower case, digits and all bytes of other characters are parts of terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Items are searched together as long as they have at most so many terms; more items take more passes.
PASS_TERMS = 1 << 14
TRIE_DOCS = 1 << 14
PAGE_DOCS = 128


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(FOLDED).split()


def weight(n_docs: int, df: int) -> int:
    """How much a term tells that ``df`` of ``n_docs`` documents have."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, number of terms ``n``, and the numbers and counts of those in the vocabulary, for documents with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # at most PASS_TERMS terms, or those of one item

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            ids, sizes, found, counts = [], [], [], []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary())):
                words = terms(text.as_py())
                if words:
                    known = [(numbers[t], n) for t, n in Counter(words).items() if t in numbers]
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found.append([t for t, _ in known])
                    counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<bigint>")


class TermTrie:
    """Documents in pages below a trie of their terms, with bounds of every term's score at every node.

    ``terms`` are numbered from the most frequent one on; ``starts`` says where
    each document's terms begin in ``terms`` and ``counts``.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        order = np.lexsort((terms, owner))
        self.children, pages = self._grow(starts, terms[order])
        self.page_of = {node: n for n, (node, _) in enumerate(pages)}
        docs = np.concatenate([members for _, members in pages])
        self.ids, self.ends = ids[docs], np.cumsum([0] + [len(members) for _, members in pages])
        place = np.empty(len(ids), np.int64)
        place[docs] = np.arange(len(ids))
        page = np.repeat(np.arange(len(pages)), np.diff(self.ends))
        # greatest counts and smallest factors, from the pages up
        most, least = np.zeros((len(self.children), len(weights)), np.int64), np.full(len(self.children), np.iinfo(np.int64).max)
        nodes = np.array([node for node, _ in pages])
        np.maximum.at(most, (nodes[page[place[owner]]], terms), counts)
        np.minimum.at(least, nodes[page], factors[docs])
        for node in range(len(self.children) - 1, -1, -1):
            for child in self.children[node]:
                np.maximum(most[node], most[child], out=most[node])
                least[node] = min(least[node], least[child])
        self.bounds = weights * self.saturated(most, least[:, None])
        # scores by term and place, with the run of every page
        by_term = np.lexsort((place[owner], terms))
        self.places = place[owner][by_term]
        self.scores = (weights[terms] * self.saturated(counts, factors[owner]))[by_term]
        keys = terms[by_term].astype(np.int64) * len(ids) + self.places
        self.runs = np.searchsorted(keys, np.arange(len(weights))[:, None] * len(ids) + self.ends)

    @staticmethod
    def saturated(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 8 * factors)

    @staticmethod
    def _grow(starts: np.ndarray, terms: np.ndarray) -> tuple[list[list[int]], list[tuple[int, np.ndarray]]]:
        """Children of every node, and the documents of those that are pages; children follow their parents."""
        children, pages = [[]], []
        waiting = [(0, np.arange(len(starts) - 1), 0)]
        while waiting:
            node, members, depth = waiting.pop()
            if len(members) <= PAGE_DOCS:
                pages.append((node, members))
                continue
            while True:  # follow the path that all share
                at = starts[members] + depth
                step = np.where(at < starts[members + 1], terms[np.minimum(at, len(terms) - 1)] if len(terms) else -1, -1)
                if step.min() < step.max() or step[0] < 0:
                    break
                depth += 1
            order = np.argsort(step, kind="stable")
            members, step = members[order], step[order]
            groups = np.split(members, np.flatnonzero(np.diff(step)) + 1)
            if step[-1] < 0:  # nothing tells them apart
                groups = np.split(members, range(PAGE_DOCS, len(members), PAGE_DOCS))
            small: list[np.ndarray] = []

            def add(part: np.ndarray) -> None:
                children[node].append(len(children))
                waiting.append((len(children), part, depth + 1))
                children.append([])

            for group in groups:  # small neighbours share a page
                if small and sum(map(len, small)) + len(group) > PAGE_DOCS:
                    add(np.concatenate(small))
                    small = []
                if len(group) > PAGE_DOCS:
                    add(group)
                else:
                    small.append(group)
            if small:
                add(np.concatenate(small))
        return children, pages

    def search(self, asked: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given results and the documents here; ties go to the smaller id."""
        bounds = self.bounds[:, asked].sum(1).tolist()
        worst = int(scores[-1]) if len(scores) == k else 1
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] < worst:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            page = self.page_of[node]
            start, end = self.ends[page], self.ends[page + 1]
            total = np.zeros(end - start, np.int64)
            for a, b in self.runs[asked, page:page + 2].tolist():
                total[self.places[a:b] - start] += self.scores[a:b]
            good = np.flatnonzero(total >= worst)
            if len(good):
                ids, scores = np.concatenate([ids, self.ids[start + good]]), np.concatenate([scores, total[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                worst = int(scores[-1]) if len(scores) == k else 1
        return ids, scores


def search(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for every item.

    Only scores above 0 count; equal ones are ranked by id.  Items that share an
    id are one item with the terms of all; without terms it finds nothing.
    Rows without an id take no part, and documents that share one are each ranked.
    """
    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, t) for i, body in zip(batch[0].to_pylist(), batch[1].cast(pa.binary())) for t in set(terms(body.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in pairs], pa.int64()), pa.array([t for _, t in pairs], pa.binary())], names=["item", "term"])

    read = lambda df, key: df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), text)
    asked = stored(read(items, item_id).mapInArrow(item_terms, "item bigint, term binary").distinct(), "item-terms")
    corpus = read(docs, doc_id)
    passes = max(1, math.ceil(asked.count() / PASS_TERMS))
    found = [_search_pass(asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == n), corpus, k) for n in range(passes)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def _search_pass(asked: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for the items of one pass."""
    wanted: dict[int, list[bytes]] = {}
    for row in asked.collect():  # about PASS_TERMS rows
        wanted.setdefault(row["item"], []).append(bytes(row["term"]))
    vocabulary = {term: n for n, term in enumerate(sorted({t for ts in wanted.values() for t in ts}))}
    vectors = stored(term_vectors(corpus, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per term
        df[row["term"]] = row["count"]
    by_frequency = np.argsort(-df, kind="stable")
    number = np.empty(len(df), np.int64)
    number[by_frequency] = np.arange(len(df))
    weights = np.array([weight(n_docs, int(n)) for n in df[by_frequency]], np.int64)
    items = [(item, number[[vocabulary[t] for t in ts]]) for item, ts in wanted.items()]
    shared = corpus.sparkSession.sparkContext.broadcast((items, number, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, number, weights = shared.value
        found = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in items}

        def take(part: pa.Table) -> None:
            part = part.combine_chunks()
            lists, counts = part["terms"].combine_chunks(), part["counts"].combine_chunks()
            starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            factors = 10 + 90 * part["n"].to_numpy() * n_docs // n_terms
            trie = TermTrie(part["id"].to_numpy(), factors, starts, number[lists.flatten().to_numpy()], counts.flatten().to_numpy(), weights)
            for item, asked in items:
                found[item] = trie.search(asked, k, *found[item])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= TRIE_DOCS:
                take(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            take(pa.Table.from_batches(held))
        out = [(item, i, s) for item, (ids, scores) in found.items() for i, s in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*out)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(best, "item bigint, id bigint, score bigint")
