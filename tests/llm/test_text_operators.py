"""The text operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxlake.llm import (bpe, ngram_join, quality_classifier, quality_rules, queries, reply_trees, source_mixing,
                        token_counts, token_files, vector_search)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, one long word, control strings, mixed scripts."""
    rng = random.Random(3)
    letters = "abst'rev LL  \n\t\x85\xa0\x1c!?.019éß漢🙂"
    short = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 20))) for _ in range(300)]
    return [None, "", " \n ", "ab" * 4000, "=" * 3000, "a <|endoftext|> b<|endoftext|>", words(1, 3000), *short]


def test_lookahead_covers_a_chain_of_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"c", b"a"), (b"d", b"c")]) == 3
    assert bpe.sufficient_lookahead([]) == 1


def test_bpe_equals_the_library_and_decodes_back(spark, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    ids = docs.withColumn("ids", bpe.encode(F.col("text"), path))
    rows = ids.select("id", "ids", bpe.decode(F.col("ids"), path).alias("back"), token_counts.count_tokens(F.col("text"), path).alias("n")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["back"] == text and row["n"] == len(row["ids"])


def test_partial_characters_decode_as_replacement(vocabulary):
    coder = bpe.load(vocabulary("byte_bpe_50k.json"))
    ids = coder.encode("漢")[:-1]
    assert coder.decode(ids) == "�"


def test_chunk_maps_compose_in_any_split(vocabulary, monkeypatch):
    counter = token_counts.transducer(vocabulary("byte_bpe_50k.json"))
    whole = [counter.count(t or "") for t in odd_texts()[7:]]
    for size in (1, 3, 7):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
        assert [counter.count(t or "") for t in odd_texts()[7:]] == whole


def test_search_equals_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE_VECTORS", 8)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 8, (400, 6))).astype(int)
    vectors[50:90] = vectors[50]  # ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2])], "id bigint, vector array<bigint>").repartition(3)
    found = vector_search.top_k(table, table.where("id % 20 = 0"), 5).collect()
    want = set()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found} == want
    assert vector_search.top_k(table.limit(0), table, 5).count() == 0


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    assert [r.id for r in table.where(vector_search.usable(F.col("v"))).collect()] == [1]


def test_quality_measurements_by_hand(spark):
    repeated = words(5, 8)
    docs = spark.createDataFrame([(1, f"{repeated} x\n{repeated} x", "a"), (2, None, "b"), (3, "", "c"), (4, words(6, 40) + " #$ |", "d")],
                                 "doc_id int, text string, quality string")
    rows = {r["doc_id"]: r["quality"] for r in quality_rules.ledger(docs).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].n_dup_lines) == (18, 18, 1)
    assert rows[2].n_words == rows[3].n_words == 0 and rows[2].failures == quality_rules.mask(("few_words",))
    assert (rows[4].n_words, rows[4].n_symbols, rows[4].failures) == (42, 3, 0)
    assert quality_rules.repeated_words("a b c d e f g h a b c d e f g h".split()) == 16


def test_ablation_counts_rows_by_rule(spark):
    rows = spark.createDataFrame([(b,) for b in (0, 1, 1, 2, 3)], "failures bigint").select(F.struct("failures").alias("quality"))
    got = {r["rule"]: (r["rejects"], r["rejects_alone"]) for r in quality_rules.ablation(rows, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_passages": (2, 1)}


def test_chat_formatting_reads_back(spark):
    """Made-up turns with markers of the format in their texts."""
    marked = "\\### </turn> ok\n</turn>\n<turn>user\n\\\\</turn>\\"
    rows = [("a", 1, None, "user", marked, 0.0), ("a", 2, 1, "assistant", "no", 1.0), ("a", 3, 1, "assistant", marked, 2.0),
            ("a", 4, 3, None, None, None), ("b", 1, 9, "assistant", "alone", None)]
    messages = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    chats = reply_trees.conversations(messages, branches=None)
    read = chats.select("tree", "branch", reply_trees.read_turns(F.col("formatted")).alias("turns"),
                        reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    got = {(r.tree, r.branch): ([tuple(t) for t in r.turns], r.loss) for r in read}
    assert got == {("a", 1): ([("user", marked), ("assistant", marked), ("", "")], marked),
                   ("a", 2): ([("user", marked), ("assistant", "no")], "no"), ("b", 1): ([("assistant", "alone")], "alone")}
    circle = spark.createDataFrame([("c", 1, 2), ("c", 2, 1), ("c", 3, 1)], "tree string, node int, parent int")
    with pytest.raises(ValueError):
        reply_trees.root_to_leaf_paths(circle)


def near_copies() -> list[tuple]:
    rng, rows = random.Random(4), []
    for group in range(30):
        base = words(100 + group % 25, rng.randint(1, 300)).split()
        for _ in range(rng.randint(1, 24)):
            copy = [w if rng.random() > 0.03 else "new" + w for w in base]
            rows.append((len(rows), " ".join(copy)))
    shared = words(77, 60)
    rows += [(len(rows) + i, words(500 + i, 30) + " " + shared) for i in range(40)]
    return rows + [(5000, None), (5001, ""), (5002, "One two"), (5003, "one  TWO"), (5004, rows[0][1])]


def test_join_finds_the_links_of_all_pairs(spark):
    rows = near_copies()
    sets = {}
    for doc, text in rows:
        found = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[doc] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    least = {doc: doc for doc in sets}

    def top(doc):
        while least[doc] != doc:
            doc = least[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                least[y] = x
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["id"], r["n_shingles"], r["component_id"]) for r in got} == {(d, len(s), top(d)) for d, s in sets.items()}


def test_shortages_go_to_siblings_first():
    sizes = {("x", "a"): 10.0, ("x", "b"): 100.0, ("y", "c"): 100.0}
    assert source_mixing.leaf_budgets(sizes, {}, 100, 1) == {("x", "a"): 10, ("x", "b"): 40, ("y", "c"): 50}
    assert source_mixing.leaf_budgets(sizes, {("x",): 0.0}, 150, 1) == {("x", "a"): 0, ("x", "b"): 0, ("y", "c"): 100}
    assert source_mixing.leaf_budgets({}, {}, 10, 1) == {}


def test_mixture_meets_its_budgets(spark):
    rows = [(i, "word" * 10, None if i % 4 else "rare", f"s{i % 2}", 1, "") for i in range(400)] + [(900, None, "rare", "s0", 0, ""), (900, "", "rare", "s0", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = source_mixing.mix(docs, [docs["lang"]], {}, epochs=2)
    assert mixed.columns == docs.columns
    counts = {r["lang"]: r["n"] for r in mixed.where("length(text) > 0").groupBy("lang").agg(F.count("doc_id").alias("n")).collect()}
    assert counts == {"rare": 200, None: 200}
    assert mixed.where("doc_id = 900").count() == 2
    assert source_mixing.mix(docs.limit(0), [docs["lang"]], {}).count() == 0


def test_mixture_counts_real_tokens(spark, vocabulary):
    path = vocabulary(queries.BYTE_TOKENIZER)
    texts = {"en": "the house and the people of the city " * 3, "xx": "ñqzü çxw " * 12}
    docs = spark.createDataFrame([(i, texts[lang], lang, "", 1, "") for lang in texts for i in range(300)], DOCS)
    mixed = source_mixing.mix(docs, [docs["lang"]], {}, share=0.2, tokenizer=path)
    counts = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.count("doc_id").alias("n")).collect()}
    tokens = {lang: len(Tokenizer.from_file(path).encode(text).ids) for lang, text in texts.items()}
    budget = 0.2 * 300 * sum(tokens.values()) / 2
    assert counts == {lang: -int(-budget // n) for lang, n in tokens.items()}


def test_token_files_read_back(spark, vocabulary, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), odd_texts()
    docs = spark.createDataFrame([(i * 3 % len(texts) + len(texts) * (i * 3 // len(texts)), t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(5)
    folder = f"file://{tmp_path}/tokens"
    manifest = token_files.write_tokens(docs, folder, path, 1, length=64)
    got = {r["doc_id"]: r for r in token_files.read_documents(manifest, folder).collect()}
    stream = [t for f in manifest.orderBy("part").collect() for b in token_files.read_sequences(folder, f["tokens_path"])
              for ids, mask in zip(b["tokens"].to_pylist(), b["mask"].to_pylist()) for t, m in zip(ids, mask) if m]
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        assert (got[row["doc_id"]]["start"], got[row["doc_id"]]["n_tokens"]) == (start, len(ids))
        assert stream[start:start + len(ids)] == ids
        start += len(ids)
    assert start == len(stream)


def test_pair_terms_equal_the_double_sum():
    rng = np.random.default_rng(0)
    model = quality_classifier.Model(0.1, rng.normal(0, 1, 9), rng.normal(0, 0.3, (9, 4)))
    index, value = np.array([0, 3, 8]), np.array([1.0, 0.5, 2.0])
    pairs = sum(model.vectors[index[i]] @ model.vectors[index[j]] * value[i] * value[j] for i in range(3) for j in range(i))
    want = 1 / (1 + np.exp(-(0.1 + model.weights[index] @ value + pairs)))
    assert np.isclose(model.score(index, value), want)
    assert quality_classifier.fit([], np.array([])).score(index, value) == 0.5


def test_scores_tell_held_out_documents_apart(spark, sf001):
    scored = queries.quality_scores(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93
