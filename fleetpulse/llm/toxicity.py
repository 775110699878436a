"""Toxicity by multiple-instance learning: a document is toxic if at least one of its sentences is.

Only documents carry labels. Each sentence gets a probability from its
four-byte grams (parts of words, with the white space around them), and a
document's is the noisy-or of its sentences, 1 - prod(1 - p). The gradient of
the document's log-loss reaches every sentence in proportion to its own share
of the blame, so the sentence model learns from document labels and afterwards
points at the sentences that made a document toxic.

Null and empty texts have no sentence and score 0. Repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.words import annotate, as_lists, byte_grams, lowered

BITS = 18
GRAM = 4

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """Byte ranges of sentences, each text's first sentence, and a gram bucket for every byte."""

    starts: np.ndarray
    first: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Sentences:
        """Sentences end after ``. ! ?``, a line end, or with the text."""
        opens = np.zeros(len(data) + 1, dtype=bool)
        opens[1:] = _ENDS[data]
        opens[offsets] = True
        opens[-1] = False
        starts = np.flatnonzero(opens)
        return cls(starts, np.searchsorted(starts, offsets), byte_grams(data, offsets, GRAM, BITS))


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def log_odds(self, parts: Sentences) -> np.ndarray:
        if not len(parts.starts):
            return np.empty(0)
        return np.add.reduceat(self.weights[parts.buckets], parts.starts).astype(np.float64) + self.bias


def _log_clean(log_odds: np.ndarray) -> np.ndarray:
    """log(1 - p) of each sentence."""
    return -np.logaddexp(0, log_odds)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indices of several ranges in a row, and where each range begins among them."""
    heads = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - heads, sizes), heads


def fit(texts: pa.Array, toxic: np.ndarray, updates: int = 300, batch: int = 128, rate: float = 0.05,
        decay: float = 1e-5, seed: int = 7) -> Model:
    """Trains gram weights from document labels with Adam on shuffled batches of documents.

    If all documents have the same label there is nothing to learn, and every non-empty text scores that label.
    """
    data, offsets = lowered(texts)
    parts = Sentences.of(data, offsets)
    known = np.flatnonzero(np.diff(offsets))
    toxic = np.asarray(toxic, dtype=np.float64)
    size = (1 << BITS) + 1
    if not len(known) or toxic[known].min() == toxic[known].max():
        return Model(np.zeros(size, np.float32), 30.0 if len(known) and toxic[known[0]] else -30.0)
    ends = np.append(parts.starts, len(data))
    bias = size - 1  # the bucket of text ends carries the bias
    signal = _signal(parts.buckets, offsets, toxic, known)
    signal[bias] = 1
    learned, weights = np.zeros(size), np.zeros(size)
    learned[bias] = weights[bias] = -6.0
    mean, square, rng, step = np.zeros(size), np.zeros(size), np.random.default_rng(seed), 0
    for _ in range(-(-updates * batch // len(known))):
        order = rng.permutation(known)
        for at in range(0, len(order), batch):
            docs = order[at:at + batch]
            per_doc = parts.first[docs + 1] - parts.first[docs]
            which, heads = _ranges(parts.first[docs], per_doc)
            sizes = ends[which + 1] - ends[which]
            index, begin = _ranges(ends[which], sizes)
            index = parts.buckets[index]
            odds = np.add.reduceat(np.where(index == bias, 0, weights[index]), begin) + weights[bias]
            blame = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            clean = np.exp(np.add.reduceat(_log_clean(odds), heads))
            pull = np.where(toxic[docs] == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
            slope = np.repeat(pull, per_doc) * blame / len(docs)
            grad = np.bincount(index, np.repeat(slope, sizes), minlength=size)
            grad[bias] = slope.sum()
            grad = grad * signal + decay * learned
            step += 1
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            learned -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
            weights = learned * signal
    out = Model(weights.astype(np.float32), float(weights[bias]))
    out.weights[bias] = 0
    return out


def _signal(buckets: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, known: np.ndarray,
            prior: float = 10.0) -> np.ndarray:
    """How far each gram's share of toxic documents is from the overall share, in log-odds.

    Grams scaled by it can't memorise single documents: one seen in a few
    documents, or as often in either kind, stays close to zero.
    """
    seen, bad = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for k in known:
        grams = np.unique(buckets[offsets[k]:offsets[k + 1]])
        seen[grams] += 1
        if toxic[k]:
            bad[grams] += 1
    share = toxic[known].mean()
    return np.log((bad + prior * share) / (seen - bad + prior * (1 - share)) * (1 - share) / share)


def noisy_or(parts: Sentences, log_odds: np.ndarray) -> np.ndarray:
    """Each text's probability that at least one of its sentences is toxic."""
    sums = np.concatenate([[0.0], np.cumsum(_log_clean(log_odds))])
    return np.clip(-np.expm1(sums[parts.first[1:]] - sums[parts.first[:-1]]), 0, 1)


def score(docs: DataFrame, model: Model, text: str = "text", carry=None, offending: float = 0.5) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``offending``: the sentences at or above that probability.

    A sentence is given as its code points ``start`` and ``end`` in the text
    and its own ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit = float(np.log(offending / (1 - offending)))

    def compute(texts: pa.Array):
        data, offsets = lowered(texts)
        parts = Sentences.of(data, offsets)
        odds = shared.value.log_odds(parts)
        bad = np.flatnonzero(odds >= limit)
        owner = np.searchsorted(parts.first, bad, side="right") - 1
        ends = np.append(parts.starts, len(data))
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(bad) else np.zeros(1, np.int64)
        base = points[offsets[owner]]
        spans = pa.StructArray.from_arrays(
            [pa.array(points[ends[bad]] - base, pa.int32()), pa.array(points[ends[bad + 1]] - base, pa.int32()),
             pa.array(1 / (1 + np.exp(-np.clip(odds[bad], -30, 30))), pa.float64())], ["start", "end", "score"])
        lists = as_lists(np.arange(len(bad)), np.bincount(owner, minlength=len(texts)), pa.int64())
        return [noisy_or(parts, odds), pa.ListArray.from_arrays(lists.offsets, spans)]

    return annotate(docs, text, "score DOUBLE, offending ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>",
                    compute, carry)
