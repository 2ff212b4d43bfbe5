"""A factorisation machine that scores text quality.

A text is described by its hashed words, statistics of its structure and its
length.  Besides a weight each feature has a short vector; the products of all
pairs of vectors add interactions between features, and the identity
sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i x_i v_i|^2 - sum_i |x_i v_i|^2) / 2
gives them in time linear in the number of features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType
from xxhash import xxh32_intdigest

from fxlake.llm.bpe import Memo
from fxlake.llm.quality_rules import WORD, measure

WORD_FEATURES = 1 << 15
#: Labelled texts to fit on, chosen by the hash of their ids; all if there are fewer.
FIT_ROWS = 6000
FACTORS = 8
SHARES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
N_FEATURES = WORD_FEATURES + 64


class Model(NamedTuple):
    """Bias, a weight and a vector for each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of the positive label for one text's features."""
        v = self.vectors[index] * value[:, None]
        pairs = (v.sum(0) ** 2 - (v ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[index] @ value + pairs, -30, 30))))


WORD_SLOTS = Memo(lambda word: xxh32_intdigest(word.lower()) % WORD_FEATURES)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features; an empty text has only structure features."""
    slots = np.fromiter(map(WORD_SLOTS.__getitem__, WORD.findall(text)), np.int64)
    index, counts = np.unique(slots, return_counts=True)
    value = np.sqrt(counts)
    value /= max(1.0, np.sqrt(counts.sum()))
    n_words, _, symbols, lines, dup_lines, repeated, upper, stutter = measure(text)
    words = max(1, n_words)
    shares = (symbols / words, dup_lines / max(1, lines), repeated / words, upper / words, stutter / words, text.count("!") / words)
    steps = [k * (len(SHARES) + 1) + np.searchsorted(SHARES, s) for k, s in enumerate(shares)]
    steps.append(48 + min(15, int(np.log2(1 + n_words))))  # length
    return (np.concatenate([index, WORD_FEATURES + np.array(steps)]),
            np.concatenate([value, np.full(len(steps), 0.5)]).astype(np.float32))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, rate: float = 0.1, seed: int = 7) -> Model:
    """Fit by stochastic gradient steps with per-feature step sizes (AdaGrad).

    Without labels of both kinds the model scores every text with the share of
    positive labels, a half where there are none.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, vectors = np.zeros(N_FEATURES), rng.normal(0, 0.02, (N_FEATURES, FACTORS))
    model = Model(float(np.log(share / (1 - share))), weights, vectors)
    if len(set(labels.tolist())) < 2:
        return model._replace(vectors=np.zeros_like(vectors))
    seen_w, seen_v = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, FACTORS), 1e-2)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            index, value = rows[i]
            error = model.score(index, value) - labels[i]
            v, x = vectors[index], value[:, None]
            step_w = error * value + 1e-5 * weights[index]
            step_v = error * x * ((v * x).sum(0) - v * x) + 1e-4 * v
            seen_w[index] += step_w ** 2
            seen_v[index] += step_v ** 2
            weights[index] -= rate * step_w / np.sqrt(seen_w[index])
            vectors[index] -= rate * step_v / np.sqrt(seen_v[index])
    return Model(model.bias, weights.astype(np.float32), vectors.astype(np.float32))


@F.arrow_udf(StructType([StructField("index", ArrayType(IntegerType())), StructField("value", ArrayType(FloatType()))]))
def _features(texts: pa.Array) -> pa.Array:
    found = [features(t.as_py() or "") for t in texts]
    return pa.StructArray.from_arrays([pa.array([i for i, _ in found], pa.list_(pa.int32())),
                                       pa.array([v for _, v in found], pa.list_(pa.float32()))], names=["index", "value"])


def train(labels: DataFrame, docs: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit a model on ``rows`` labelled texts at most, the first by the hash of their ids.

    ``labels`` has ``doc_id`` and ``label``, ``docs`` has ``doc_id`` and
    ``text``.  Rows without a label or a document are left out; null texts
    count as empty.
    """
    chosen = labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("double"), F.xxhash64("doc_id").alias("at"))
    chosen = chosen.orderBy("at", "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("at", "label", _features("text").alias("f"))
    found = sorted(sample.collect(), key=lambda r: (r["at"], r["label"]))
    pairs = [(np.array(r["f"]["index"], np.int64), np.array(r["f"]["value"], np.float32)) for r in found]
    return fit(pairs, np.array([r["label"] for r in found]))


def score(text: Column, model: Model) -> Column:
    """Score of each text between 0 and 1; null texts count as empty."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(*features(t.as_py() or "")) for t in texts], pa.float64())

    return scores(text)
