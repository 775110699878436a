"""Quality classification with supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three bytes has
a learned vector, found by hashing. A document is the average of its vectors,
and a softmax layer turns that into class probabilities. Vectors and layer are
trained together by stochastic gradient descent on labelled documents.

Since the layer is linear, a fitted model is reduced to one number per bucket,
and scoring a document is one table lookup per word, pair and byte run.

Null and empty texts have no vectors and score the share of good documents
among the training texts. Repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.words import NON_SPACE, annotate, byte_grams, find_words, mix

BITS = 16
SIZE = 3 << BITS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three rows of buckets (words, pairs, byte runs), each with its texts' first positions."""
    words = find_words(texts, NON_SPACE)
    shift = np.uint64(64 - BITS)
    single = (words.hashes >> shift).astype(np.int32)
    # The difference of two hashes is the same for every immediately repeated word, so repetition is one feature.
    step = np.zeros_like(words.hashes)
    step[1:] = words.hashes[1:] - words.hashes[:-1]
    step[words.first[:-1][words.counts > 0]] = 1
    pair = (mix(step) >> shift).astype(np.int32) + (1 << BITS)
    runs = np.minimum(byte_grams(words.data, words.offsets, 3, BITS), (1 << BITS) - 1) + (2 << BITS)
    return (single, words.first), (pair, words.first), (runs, words.offsets)


def _means(table: np.ndarray, kinds) -> np.ndarray:
    """The average of a table's entries over all features of each text; nan without any."""
    total, count = 0.0, 0
    for buckets, first in kinds:
        sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
        total = total + sums[first[1:]] - sums[first[:-1]]
        count = count + np.diff(first)
    with np.errstate(invalid="ignore", divide="ignore"):
        return total / count


@dataclass
class Model:
    table: np.ndarray
    bias: float
    share: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        odds = _means(self.table, features(texts)) + self.bias
        return np.where(np.isnan(odds), self.share, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: pa.Array, good: np.ndarray, dim: int = 8, updates: int = 160, batch: int = 128,
        rate: float = 0.1, seed: int = 7) -> Model:
    """Trains vectors and softmax layer. With labels of one kind only, every text scores that kind's share."""
    good = np.asarray(good, dtype=np.int64)
    share = float(good.mean()) if len(good) else 0.5
    kinds = features(texts)
    docs = []
    for k in range(len(good)):
        found, times = np.unique(np.concatenate([b[f[k]:f[k + 1]] for b, f in kinds]), return_counts=True)
        if len(found):
            docs.append((found, (times / times.sum()), good[k]))
    if not docs or share in (0.0, 1.0):
        odds = np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -20, 20)
        return Model(np.zeros(SIZE, np.float32), float(odds), share)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (SIZE, dim))
    layer, bias = rng.normal(0, 1, (dim, 2)), np.log([1 - share, share])
    pace = np.full(SIZE, 1e-6)
    pace_layer = np.full(dim, 1e-6)
    for _ in range(-(-updates * batch // len(docs))):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            part = [docs[k] for k in order[at:at + batch]]
            index = np.concatenate([d[0] for d in part])
            weight = np.concatenate([d[1] for d in part])
            sizes = np.array([len(d[0]) for d in part])
            heads = np.cumsum(sizes) - sizes
            mean = np.add.reduceat(vectors[index] * weight[:, None], heads)
            logits = mean @ layer + bias
            soft = np.exp(logits - logits.max(axis=1, keepdims=True))
            soft /= soft.sum(axis=1, keepdims=True)
            soft[np.arange(len(part)), [d[2] for d in part]] -= 1
            soft /= len(part)
            back = soft @ layer.T
            touched, slot = np.unique(index, return_inverse=True)
            grad = np.stack([np.bincount(slot, np.repeat(back[:, j], sizes) * weight) for j in range(dim)], axis=1)
            pace[touched] += (grad * grad).mean(axis=1)
            step = mean.T @ soft
            pace_layer += (step * step).mean(axis=1)
            vectors[touched] -= rate * 10 * grad / np.sqrt(pace[touched])[:, None]
            layer -= rate * step / np.sqrt(pace_layer)[:, None]
            bias = bias - rate * soft.sum(axis=0)
    side = layer[:, 1] - layer[:, 0]
    return Model((vectors @ side).astype(np.float32), float(bias[1] - bias[0]), share)


def score(docs: DataFrame, model: Model, text: str = "text", carry=None) -> DataFrame:
    """Adds ``score``: the probability (0 to 1) that the whole text is a good one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text, "score DOUBLE", lambda texts: [shared.value.scores(texts)], carry)
