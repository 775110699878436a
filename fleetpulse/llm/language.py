"""Language identification by nearest centroid.

A text is a vector of three-byte grams with logarithmic counts, weighted by how
few training texts hold each gram and scaled to length one. The training texts
of each language are grouped into a few clusters, so that a language written
in several manners has a centroid for each. A text gets the language of the
centroid with the largest cosine, and is rejected if even that one is far.

Null and empty texts have no vector: they are rejected with score 0. Among
equal cosines the language that sorts first wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.words import annotate, byte_grams, lowered

BITS = 13

#: Texts whose dense vectors are held at once.
ROWS = 128


@dataclass
class Model:
    names: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    weight: np.ndarray
    limit: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text and the cosine with it."""
        best, cosine = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for at, block in vectors(texts, self.weight):
            near = block @ self.centroids.T
            best[at:at + len(near)] = near.argmax(axis=1)
            cosine[at:at + len(near)] = near.max(axis=1)
        return best, np.clip(cosine, 0, 1)


def vectors(texts: pa.Array, weight: np.ndarray | None = None):
    """Blocks of text vectors, with the row that each block starts at. Without ``weight``, plain counts."""
    data, offsets = lowered(texts)
    grams, width = byte_grams(data, offsets, 3, BITS), (1 << BITS) + 1
    for at in range(0, len(texts), ROWS):
        stop = min(at + ROWS, len(texts))
        row = np.repeat(np.arange(stop - at) * width, np.diff(offsets[at:stop + 1]))
        counts = np.bincount(row + grams[offsets[at]:offsets[stop]], minlength=(stop - at) * width)
        counts = counts.reshape(-1, width)[:, :-1]
        if weight is None:
            yield at, counts
            continue
        out = np.log1p(counts.astype(np.float32)) * weight
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
        yield at, out


def fit(texts: pa.Array, languages: list[str], clusters: int = 3, rounds: int = 8, seed: int = 7) -> Model:
    """Clusters the training texts of each language by cosine and keeps the centroids.

    A centroid's rejection limit is half the smallest cosine of the texts it was made from, leaving out the
    furthest hundredth. Without training texts every text is rejected.
    """
    width, total = 1 << BITS, len(languages)
    seen = sum((np.count_nonzero(block, axis=0) for _, block in vectors(texts)), np.zeros(width, np.int64))
    weight = np.log((1 + total) / (1 + seen)).astype(np.float32)
    weight = np.maximum(weight, 0.01)  # one text, or grams found everywhere, would leave nothing
    points = np.concatenate([np.empty((0, width), np.float32), *(b for _, b in vectors(texts, weight))])
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    centroids, owner, limit = [], [], []
    for number, name in enumerate(names):
        own = points[[k for k in range(total) if languages[k] == name]]
        own = own[np.linalg.norm(own, axis=1) > 0]
        if not len(own):
            continue
        middle = own[rng.choice(len(own), min(clusters, len(own)), replace=False)]
        for _ in range(rounds):
            near = (own @ middle.T).argmax(axis=1)
            middle = np.stack([own[near == k].sum(axis=0) if (near == k).any() else middle[k]
                               for k in range(len(middle))])
            middle /= np.linalg.norm(middle, axis=1, keepdims=True)
        cosine = own @ middle.T
        near = cosine.argmax(axis=1)
        for k in sorted(set(near.tolist())):
            centroids.append(middle[k])
            owner.append(number)
            limit.append(np.quantile(cosine[near == k, k], 0.01) / 2)
    if not centroids:
        return Model([], np.zeros((1, width), np.float32), np.zeros(1, np.int64), weight, np.array([2.0]))
    return Model(names, np.stack(centroids), np.array(owner), weight, np.array(limit))


def predict(docs: DataFrame, model: Model, text: str = "text", carry=None) -> DataFrame:
    """Adds ``nearest`` (the nearest language), ``score`` (its cosine, 0 to 1) and ``rejected`` (too far from it)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array):
        model = shared.value
        best, cosine = model.nearest(texts)
        names = np.array(model.names or [None], dtype=object)
        return [names[model.owner[best]].tolist(), cosine, (cosine < model.limit[best]) | (cosine == 0)]

    return annotate(docs, text, "nearest STRING, score DOUBLE, rejected BOOLEAN", compute, carry)
