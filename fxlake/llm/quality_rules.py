"""Text quality rules as a ledger of failure bits.

Every text is measured once and every rule judged once; the ledger keeps the
measurements and one bit for each failed rule.  A policy is a named set of
rules, so a new policy or the effect of leaving a rule out needs only bitwise
work on the ledger, not another pass over the texts.
"""

from __future__ import annotations

import re
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WORD = re.compile(r"[^ \t-\r]+")
SPACE_CHARS = " \t\n\v\f\r"
SYMBOL_CHARS = "#*$%&|<>"
WINDOW = 8
MEASURES = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of eight words that the text has twice or more",
    "n_upper_words": "words written in capitals, of two letters or more",
    "n_stutter_words": "words that equal the word before",
}

# Rules in the order of their bits; never reorder, append new ones.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
    "shouting": lambda m: 100 * m["n_upper_words"] > 60 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "stutter": lambda m: 100 * m["n_stutter_words"] > 40 * m["n_words"],
}
# Rule sets by version.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "long_words", "repeated_lines"),
    "v2": tuple(RULES),
}


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    if len(words) <= window:
        return 0
    grams = lambda: zip(*(islice(words, k, None) for k in range(window)))
    hashes = np.fromiter(map(hash, grams()), np.int64, len(words) - window + 1)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    seen: dict[tuple, int] = {}
    inside = np.zeros(len(words), bool)
    for i in np.flatnonzero(np.isin(hashes, twice)).tolist():
        first = seen.setdefault(tuple(words[i:i + window]), i)
        if first != i:
            inside[first:first + window] = inside[i:i + window] = True
    return int(inside.sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), len(text) - sum(map(text.count, SPACE_CHARS)), sum(map(text.count, SYMBOL_CHARS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            sum(1 for w in words if w.isupper() and len(w) > 1), sum(map(eq, words, words[1:])))


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measurements(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(MEASURES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: every measurement and ``failures``,
    a bit for each failed rule.

    A null text counts as empty and fails only rules that an empty text fails.
    Rows are kept as they come, repeated ones too.  A column named
    ``quality`` is replaced.
    """
    measured = docs.withColumn("quality", measurements(F.col(text)))
    failures = F.lit(0).cast("bigint")
    for bit, rule in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(rule(F.col("quality")), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return measured.withColumn("quality", F.col("quality").withField("failures", failures))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def passes(policy: str, failures: Column | None = None) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    bits = F.col("quality.failures") if failures is None else failures
    return bits.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("bigint")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows it rejects, and rows that pass without it.

    Columns ``rule``, ``rejects``, ``rejects_alone``.  The ledger is reduced to
    one count for each set of failure bits first.
    """
    spark: SparkSession = rows.sparkSession
    chosen = mask(POLICIES[policy])
    bits = spark.createDataFrame(pd.DataFrame({"rule": POLICIES[policy], "bit": [mask((r,)) for r in POLICIES[policy]]}))
    counts = rows.groupBy(F.col("quality.failures").bitwiseAND(F.lit(chosen).cast("bigint")).alias("failures")).count()
    hit = F.col("failures").bitwiseAND(F.col("bit")) != 0
    pairs = counts.where("failures != 0").join(F.broadcast(bits), hit)  # one row a rule
    return bits.join(pairs.groupBy("rule").agg(
        F.sum("count").alias("rejects"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejects_alone")),
        "rule", "left").select("rule", F.coalesce("rejects", F.lit(0)).alias("rejects"),
                               F.coalesce("rejects_alone", F.lit(0)).alias("rejects_alone"))
