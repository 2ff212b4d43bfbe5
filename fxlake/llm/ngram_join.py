"""Exact Jaccard join on word shingles with token-combination prefixes.

Shingles are ordered from rare to frequent.  Two similar sets must share
shingles near the start of that order, so only a prefix of each set is indexed:
rare shingles one by one, frequent ones, which many unrelated texts share,
only in pairs.  Frequent shingles fall into groups by their hash; the prefix is
extended until two similar sets must share a rare shingle or two of a group.
Shingles that one text alone has fill prefixes without being indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fxlake.llm.bpe import Memo
from fxlake.llm.groups import linked_groups
from fxlake.llm.tables import stored

SHINGLE = 5
PERCENT = 75
#: Texts that share a shingle before it is indexed in pairs only.
FREQUENT = 16
#: Shingle hashes are counted in this many parts, each with a bitmap of classes.
PARTS, PART_BITS = 1 << 10, 1 << 17
SINGLE_ONLY = 64
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
WORD_HASHES = Memo(xxh3_64_intdigest)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; of the whole text if it has fewer words."""
    words = np.fromiter(map(WORD_HASHES.__getitem__, (text or "").encode().lower().split()), np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    sums = sum(words[k:len(words) - size + 1 + k] * FACTORS[k] for k in range(size)) + np.uint64(size)
    return np.unique((sums ^ (sums >> np.uint64(29))) * FACTORS[0])


def most_missing(n: int) -> int:
    """Shingles of a set of ``n`` that a similar set can lack."""
    return n - -(-PERCENT * n // 100)


def place(hashes: np.ndarray) -> np.ndarray:
    """A shingle's bit in the class bitmaps."""
    return (hashes >> np.uint64(64 - 27)).astype(np.int64)


def shingle_classes(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the shingles in two or more rows, and in FREQUENT or more.

    Their size is fixed.  Shingles that meet in one bit share the higher class, the same in
    every set, which costs index entries but no links.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(shingles(t.as_py()) for t in batch[0])]), return_counts=True)
            found = np.repeat(found, np.minimum(counts, FREQUENT))
            keys = (found >> np.uint64(22)).astype(np.uint32)
            ends = np.searchsorted(found >> np.uint64(54), np.arange(PARTS + 1))
            yield pa.RecordBatch.from_pydict({"part": pa.array(np.arange(PARTS, dtype=np.int32)),
                                              "keys": [keys[a:b].tobytes() for a, b in zip(ends, ends[1:])]})

    def classes(key: tuple, rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32), return_counts=True)
        maps = []
        for least in (2, FREQUENT):
            bits = np.zeros(PART_BITS, bool)
            bits[keys[counts >= least] >> 15] = True
            maps.append(np.packbits(bits).tobytes())
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "shared": [maps[0]], "frequent": [maps[1]]})

    dealt = docs.select(text).mapInArrow(deal, "part int, keys binary").where(F.length("keys") > 0)
    parts = dealt.groupBy("part").applyInArrow(classes, "part int, shared binary, frequent binary").collect()  # PARTS rows of fixed size
    shared, frequent = (np.zeros((PARTS, PART_BITS // 8), np.uint8) for _ in range(2))
    for row in parts:
        shared[row["part"]] = np.frombuffer(row["shared"], np.uint8)
        frequent[row["part"]] = np.frombuffer(row["frequent"], np.uint8)
    return shared.ravel(), frequent.ravel()


def index_keys(tokens: np.ndarray, classes: np.ndarray) -> list[int]:
    """Index keys of a set: equal for one key at least of any two similar sets.

    ``classes`` is 0 for shingles of this text alone, 1 for rare and 2 for
    frequent ones.  Groups of frequent shingles depend on the size of the larger
    set of a pair, so a set is indexed for each range of sizes it can meet.
    """
    n = len(tokens)
    need = most_missing(n) + 1
    single, frequent = np.concatenate([tokens[classes == 0], tokens[classes == 1]]), tokens[classes == 2]
    alone = int((classes == 0).sum())
    keys = set(single[alone:need].tolist())
    need -= len(single)
    if need <= 0:
        return list(keys)
    for band in {n.bit_length(), (100 * n // PERCENT).bit_length()}:
        if 1 << band <= SINGLE_ONLY:
            keys.update(frequent[:need].tolist())
            continue
        group = frequent % np.uint64((1 << band) // 8)
        again = np.ones(len(frequent), bool)
        again[np.unique(group, return_index=True)[1]] = False
        length = int(np.searchsorted(np.cumsum(again), need)) + 1
        members: dict[int, list[int]] = {}
        for g, token in zip(group[:length].tolist(), frequent[:length].tolist()):
            members.setdefault(g, []).append(token)
        keys.update((a * 0x9E3779B97F4A7C15 + b * 31 + band) & (1 << 64) - 1 for m in members.values() for a, b in combinations(m, 2))
    return list(keys)


def overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with the sizes of their sets and the number of shingles in ``both``."""
    @F.arrow_udf("bigint")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        read = lambda s: np.frombuffer(s.as_py(), np.uint64)
        return pa.array([len(np.intersect1d(read(a), read(b), assume_unique=True)) for a, b in zip(left, right)], pa.int64())

    side = lambda name: sets.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"), F.col("size").alias(f"{name}_size"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_size", "b_size", common("a_tokens", "b_tokens").alias("both"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) for every row.

    Two texts link when their sets of five-word shingles, ASCII letters in lower
    case, have a Jaccard similarity of 0.75 or more.  A shorter text is one
    shingle; texts without words link with nothing.  Rows with the same id
    keep a row each; an id that is null is never the smallest.
    """
    shared, frequent = shingle_classes(docs, text)
    context = docs.sparkSession.sparkContext
    maps = context.broadcast((shared, frequent))  # two bitmaps of fixed size

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent = maps.value
        bit = lambda bits, at: bits[at >> 3] >> (7 - (at & 7)) & 1
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch[0].to_pylist(), batch[1]):
                tokens = shingles(body.as_py())
                at = place(tokens)
                classes = bit(shared, at) + bit(frequent, at)
                keys = index_keys(tokens, classes) if len(tokens) else []
                node = int.from_bytes(xxh3_128_digest(tokens.tobytes())[:8], "little", signed=True) if len(tokens) else None
                rows.append((doc_id, len(tokens), int((classes > 0).sum()), node, np.array(keys, np.uint64).view(np.int64), tokens.tobytes() if keys else None))
            if rows:
                ids, sizes, common, nodes, keys, sets = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(common, pa.int64()), pa.array(nodes, pa.int64()),
                                                  pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                                                 names=["id", "n_shingles", "shared", "node", "keys", "tokens"])

    schema = "id bigint, n_shingles bigint, shared bigint, node bigint, keys array<bigint>, tokens binary"
    rows = stored(docs.select(F.col(id_column).cast("bigint"), F.col(text)).mapInArrow(index, schema), "shingle-index")
    sets = stored(rows.where("tokens is not null").groupBy("node").agg(
        F.first("keys").alias("keys"), F.first("tokens").alias("tokens"), F.first("n_shingles").alias("size"), F.first("shared").alias("shared")), "shingle-sets")
    buckets = sets.select(F.explode("keys").alias("key"), F.col("node").alias("id"), "size", "shared")
    groups = linked_groups(buckets, lambda pairs: overlap(pairs, sets), PERCENT)
    least = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("least")).join(
        groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = least.join(least.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "component_id")
    return rows.select("id", "n_shingles", "node").join(named, "node", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
