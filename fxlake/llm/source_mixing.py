"""Mixing sources to target weights by hierarchical token budgets.

Sources sit at the leaves of a tree (domain, language, source).  The total
budget flows down the tree in proportion to the weights.  A leaf can give at
most its tokens times the allowed epochs; what it falls short of goes to its
siblings first and only then to branches further up.  Each leaf then gives a
prefix of its documents in a seeded order, epoch after epoch, until its budget
is met.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.tables import free_name, stored, text_key
from fxlake.llm.token_counts import count_tokens

BUCKETS = 1 << 12


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes of a text, counting a begun four; 0 for null."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("bigint")


def split_budget(budget: float, children: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """Share ``budget`` by weight among children given as (weight, most they can take).

    What a full child leaves over is shared again among the others.
    """
    shares = dict.fromkeys(children, 0.0)
    open_ = {k for k, (weight, most) in children.items() if weight > 0 and most > 0}
    while open_ and budget > 1e-9:
        total = sum(children[k][0] for k in open_)
        full = {k for k in open_ if budget * children[k][0] / total >= children[k][1] - shares[k]}
        if not full:
            for k in open_:
                shares[k] += budget * children[k][0] / total
            break
        for k in full:
            budget -= children[k][1] - shares[k]
            shares[k] = children[k][1]
        open_ -= full
    return shares


def leaf_budgets(sizes: Mapping[tuple, float], weights: Mapping[tuple, float], total: float, epochs: float) -> dict[tuple, float]:
    """Tokens that each leaf should give.

    ``sizes`` has the tokens of each leaf by its path; ``weights`` the weight of
    any node by its path, 1 where it is not listed.
    """
    most: dict[tuple, float] = {}
    for path, size in sizes.items():
        for depth in range(len(path) + 1):
            most[path[:depth]] = most.get(path[:depth], 0.0) + size * epochs * all(
                weights.get(path[:d], 1.0) > 0 for d in range(depth + 1, len(path) + 1))
    budgets = {(): min(total, most.get((), 0.0))}
    for depth in range(max(map(len, sizes), default=0)):
        groups: dict[tuple, dict] = {}
        for path in most:
            if len(path) == depth + 1:
                groups.setdefault(path[:-1], {})[path] = (weights.get(path, 1.0), most[path])
        for parent, children in groups.items():
            budgets |= split_budget(budgets.get(parent, 0.0), children)
    return {path: budgets.get(path, 0.0) for path in sizes}


def mix(docs: DataFrame, path: list[Column], weights: Mapping[tuple, float], share: float = 1.0, epochs: float = 1,
        text: str = "text", seed: int = 0, tokenizer: str | None = None) -> DataFrame:
    """The documents of ``docs`` that bring its sources to their target weights.

    ``path`` gives each row's place in the tree, top first; a null part counts
    as the text ``none``.  Tokens are those of the vocabulary file ``tokenizer``;
    without one they are estimated from bytes, which languages need in different
    numbers for a token.  The budget is ``share`` of the tokens of all rows.  A
    document is taken while those before it have not met its leaf's budget, so
    the last one may go beyond it.  A leaf whose budget exceeds its tokens gives
    documents again, up to ``epochs`` times.  Empty texts cost nothing and stay
    once wherever their leaf has any budget.
    Columns stay as they are; repeated rows count each time.  The number of
    leaves must fit in the driver's memory, the documents need not.
    """
    leaf, size, at, epoch = (free_name(docs, n) for n in ("mix_leaf", "mix_size", "mix_at", "mix_epoch"))
    parts = [F.coalesce(p.cast("string"), F.lit("none")) for p in path]
    order = F.xxhash64(F.lit(seed), text_key(F.col(text)), *[F.col(c) for c in docs.columns if c != text])
    placed = docs.withColumns({leaf: F.array(*parts), at: order})
    tokens = count_tokens(F.col(text), tokenizer) if tokenizer else estimated_tokens(F.col(text))
    sized = stored(placed.select(leaf, at, tokens.alias(size)), "mix-tokens")
    bucket = F.shiftrightunsigned(F.col(at), 64 - int(math.log2(BUCKETS)))
    counts = stored(sized.groupBy(leaf, bucket.alias("bucket")).agg(F.sum(size).alias("size")), "mix-sizes")
    sizes = {tuple(r[leaf]): float(r["size"]) for r in counts.groupBy(leaf).agg(F.sum("size").alias("size")).collect()}
    budgets = leaf_budgets(sizes, weights, share * sum(sizes.values()), epochs)
    spark = docs.sparkSession
    rows = [(list(p), int(budgets[p] // s) if s else 0, float(budgets[p] % s) if s else 0.0, budgets[p] > 0 or not s)
            for p, s in sizes.items()]
    plan = spark.createDataFrame(rows, f"{leaf} array<string>, whole bigint, rest double, used boolean")
    # how much of a leaf lies before each bucket of its order; only the bucket where the budget ends is looked at row by row
    before = F.coalesce(F.sum("size").over(Window.partitionBy(leaf).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marks = counts.withColumn("before", before).join(plan, leaf)
    ends = stored(marks.where("before < rest and before + size >= rest").select(leaf, F.col("bucket").alias("end"), (F.col("rest") - F.col("before")).alias("left")), "mix-ends")
    last = sized.select(leaf, at, size, bucket.alias("end")).join(F.broadcast(ends), [leaf, "end"])  # one row a leaf
    upto = F.sum(size).over(Window.partitionBy(leaf).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = last.groupBy(leaf, at).agg(F.sum(size).alias(size), F.first("left").alias("left")).withColumn("upto", upto).where(
        F.col("upto") >= F.col("left")).groupBy(leaf).agg(F.min(at).alias("cut"))
    limits = plan.join(cuts, leaf, "left").select(leaf, "whole", "used", "cut")
    unsigned = lambda c: c.bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))
    times = F.col("whole") + F.when(unsigned(F.col(at)) <= unsigned(F.col("cut")), 1).otherwise(0)
    times = F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.col("used").cast("bigint")).otherwise(times)
    return placed.join(F.broadcast(limits), leaf).withColumn(epoch, times.cast("int")).where(F.col(epoch) > 0).withColumn(
        epoch, F.explode(F.sequence(F.lit(1), F.col(epoch)))).select(*docs.columns)
