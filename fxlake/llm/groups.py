"""Connected groups of records from shared bucket keys, without all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import stored

#: Hubs that the sets of a bucket are compared with before the rest meets in pairs.
ROUNDS = 3


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of an edge (``a``, ``b``).

    Each pass points the larger neighbours of every record at its smallest
    neighbour, then the smaller ones; groups shrink to stars in a number of
    passes that grows with the logarithm of their size.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least.select("a", "m")).distinct(), "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now


def linked_groups(buckets: DataFrame, overlap: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Connected groups of the sets that share a bucket and whose Jaccard similarity reaches ``percent``.

    ``buckets`` has ``key``, ``id``, the set's ``size`` and how many of its
    members other sets may ``shared`` have too; ``overlap`` takes distinct pairs (``a``, ``b``) and adds
    ``a_size``, ``b_size`` and the number of members in ``both``.

    In each round the sets of a bucket are compared with its hub alone, the one with the smallest part of
    its own, which of many near copies is the one they were copied from.  One
    minus the similarity is a metric, so a set that the hub misses can only link with one it holds if their
    distances to the hub are close; only such pairs are compared.  The sets missed go to the next round.
    What then remains is compared in pairs, so no link is lost.  Pairs are also ruled
    out where what each set has alone keeps them apart.
    Returns ``id`` and ``component`` for records in groups of two or more.
    """
    most = 1 - percent / 100
    near = 100 * F.col("both") >= percent * (F.col("a_size") + F.col("b_size") - F.col("both"))
    away = 1 - F.col("both") / (F.col("a_size") + F.col("b_size") - F.col("both"))

    def pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        """Links among the pairs of a bucket that may reach the similarity."""
        other = right.select(*[F.col(c).alias(f"{c}_2") for c in right.columns])
        common = F.least("shared", "shared_2")
        able = 100 * common >= percent * (F.col("size") + F.col("size_2") - common)
        met = left.join(other, (F.col("key") == F.col("key_2")) & (F.col("id") != F.col("id_2")) & condition & able)
        return stored(overlap(met.select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct()).where(near).select("a", "b"), "edges")

    members, edges = stored(buckets.select("key", "id", "size", "shared"), "buckets"), []
    own = F.struct(((F.col("size") - F.col("shared")) / F.col("size")).alias("own"), "id")
    for _ in range(ROUNDS):
        hubs = members.groupBy("key").agg(F.min(own).alias("hub"), F.count("id").alias("n")).where("n > 1").select("key", F.col("hub.id").alias("hub"))
        met = members.join(hubs, "key").where("id <> hub")
        seen = stored(overlap(met.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()).select(
            F.col("a").alias("id"), F.col("b").alias("hub"), near.alias("near"), away.alias("away")), "hub-distances")
        edges.append(seen.where("near").select(F.col("id").alias("a"), F.col("hub").alias("b")))
        met = stored(met.join(seen, ["id", "hub"]), "buckets")
        missed = met.where("not near")
        edges.append(pairs(missed.where(F.col("away") <= 2 * most + 1e-9), met.where("near"), F.col("away") - F.col("away_2") <= most + 1e-9))
        members = missed.select("key", "id", "size", "shared")
        if members.isEmpty():
            break
    edges.append(pairs(members, members, F.col("id") < F.col("id_2")))
    return components(reduce(DataFrame.union, edges))
