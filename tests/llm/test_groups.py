"""Groups of near copies are found without comparing all pairs of them."""

from __future__ import annotations

import random

from fxlake.llm import ngram_join


def test_one_large_group_of_near_copies(spark, monkeypatch):
    """Made-up copies of one text, each with other words changed, some too many to be near."""
    rng, word = random.Random(6), lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    text, compared = [word() for _ in range(300)], []
    docs = [text]
    for _ in range(700):
        near = list(text)
        for at in rng.sample(range(300), rng.randint(4, 14)):
            near[at] = word()
        docs.append(near)
    docs += [[word() for _ in range(40)] + text[:120] for _ in range(200)]  # a passage that unlike texts share

    def overlap(pairs, sets, keep=ngram_join.overlap):
        compared.append(pairs.count())
        return keep(pairs, sets)

    monkeypatch.setattr(ngram_join, "overlap", overlap)
    rows = [(n, " ".join(words)) for n, words in enumerate(docs)]
    rng.shuffle(rows)
    got = {r["id"]: r["component_id"] for r in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()}

    sets = [set(zip(*(words[k:] for k in range(5)))) for words in docs]
    parent = list(range(len(docs)))

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a in range(len(docs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert got == {n: root(n) for n in range(len(docs))}
    assert sum(compared) < 10 * len(docs)
