"""The vector and word searches against comparing every row."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import hard_negatives, multi_index, ranked_search


@pytest.fixture
def vectors():
    """Clustered vectors with ties, many copies of one, and a zero vector."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 40, (12, 6))
    points = np.round(centres[rng.integers(0, 12, 900)] + rng.normal(0, 9, (900, 6))).astype(int)
    points[100:400] = points[100]
    points[7] = 0
    return points


def test_hard_negatives_equal_comparing_all(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    labels = np.random.default_rng(6).integers(0, 3, len(vectors))
    rows = [(i, int(l), v.tolist()) for i, (l, v) in enumerate(zip(labels, vectors))]
    odd = [(None, 1, [1] * 6), (5000, None, [1] * 6), (5001, 1, None), (5050, 2, [3, 4])]
    table = spark.createDataFrame(rows + odd + rows[50:51], "id bigint, label bigint, vector array<bigint>").repartition(4)
    found = {tuple(r) for r in hard_negatives.mine(table, table.where("id % 50 = 0")).collect()}
    ids, wanted = np.arange(len(vectors)), set()
    for a in ids[::50]:
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            wanted |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(inside[:3], 1)}
    assert found == wanted and len(found) > 100


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "id bigint, label bigint, vector array<bigint>")
    assert hard_negatives.mine(table, table).count() == 0


def test_cover_tree_drops_leaves_outside_the_window():
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 50, (40, 5))
    tree = hard_negatives.CoverTree(np.round(centres[rng.integers(0, 40, 8000)] + rng.normal(0, 1, (8000, 5))))
    anchor = tree.vectors[:1]
    scores = tree.vectors @ anchor[0]
    low, high = 0.85 * scores.max(), 0.9 * scores.max()
    least, most = tree.bounds(anchor, np.array([low]), np.array([high]))
    kept = np.repeat(most[0] > -np.inf, np.diff(tree.ends))
    assert kept[(scores >= low) & (scores <= high)].all() and kept.sum() < 4000
    for leaf in np.flatnonzero(most[0] > -np.inf):
        held = scores[tree.ends[leaf]:tree.ends[leaf + 1]]
        assert least[0, leaf] <= held.min() and held.max() <= most[0, leaf]


def recall(spark, points: np.ndarray) -> float:
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    table = spark.createDataFrame(rows + [(None, [0.0] * 8), (9000, None), (9100, [1.0]), (9200, [])], "id bigint, vector array<double>").repartition(4)
    found: dict[int, list] = {}
    for r in multi_index.nearest(table, table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["distance"]))
    ids, hits = np.arange(len(points)), 0
    assert set(found) == set(ids[::20])
    for q in ids[::20]:
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        away[q] = np.inf
        best = np.lexsort((ids, away))[:10]
        assert len(found[q]) == 10 and all(math.isclose(d, away[i], abs_tol=1e-12) for i, d in found[q])
        assert found[q] == sorted(found[q], key=lambda x: (x[1], x[0]))
        hits += len({i for i, _ in found[q]} & set(best.tolist()))
    return hits / 10 / len(found)


def test_multi_index_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", 500)
    monkeypatch.setattr(multi_index, "SAMPLE_ROWS", 1000)
    rng = np.random.default_rng(8)
    scattered = rng.normal(size=(3000, 8))
    clustered = rng.normal(0, 9, (30, 8))[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 8))
    clustered[:1000] = clustered[0]
    assert recall(spark, scattered) >= 0.9
    assert recall(spark, clustered) >= 0.9


def test_multi_index_visits_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(9)
    one, two = rng.random(5), rng.random(7)
    order = list(multi_index.MultiIndex(np.zeros((5, 1)), np.zeros((7, 1))).visit(one, two))
    sums = (one[:, None] + two).ravel()
    assert sorted(order) == list(range(35)) and np.all(np.diff(sums[order]) >= 0)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def best_documents(items, docs, k=10):
    counted = [(i, term_counts(t)) for i, t in docs if i is not None]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms, df = len(counted), sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in term_counts(text)}
        scores = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * n * n_docs // n_terms))) for t, w in weights.items()), i) for i, c, n in counted]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("pass_terms", [1 << 14, 20])
def test_ranked_documents_equal_scoring_all(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(ranked_search, "TRIE_DOCS", 400)
    monkeypatch.setattr(ranked_search, "PAGE_DOCS", 16)
    rng = np.random.default_rng(10)
    words = np.array([f"W{n}" for n in range(300)] + ["é漢", "Ünder_score", "a.b"])
    odds = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=odds / odds.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(1500)]
    docs += [(2000 + i, docs[3][1]) for i in range(300)] + [(3000, None), (3001, ""), (3002, " .;"), (3003, "w1 " * 5000), (None, "w7"), (3, docs[3][1])]
    items = [(i, text(12)) for i in range(8)] + [(50, None), (51, "unheard"), (52, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("x")).withColumn("rank", F.lit(1)).repartition(3)
    found = ranked_search.search(spark.createDataFrame(items, "item_id bigint, text string"), table)
    assert sorted(map(tuple, found.collect())) == best_documents(items, docs)


def test_ranked_documents_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.search(some, none).count() == 0
    assert ranked_search.search(some.limit(0), some.withColumnRenamed("item_id", "doc_id")).count() == 0
