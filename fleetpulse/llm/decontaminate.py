"""Finds and removes passages of test sets in training documents.

Both sides are reduced to lower-case words of letters and digits. Every run of
13 words of a test item is a window; an item with fewer words is one window of
its own length. The hashes of all windows form a set that is broadcast, each
document's own runs are looked up in it, and every hit is verified against the
item's words before it counts.

The set is broadcast in blocks of bounded size, so a test collection of any
size works: each further block is one more pass over the documents.

Null and empty texts have no words and are never contaminated; items without
words match nothing. Passages of items without an id count like all others, but
the list of found items leaves them out. Repeated items and documents are treated one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import Words, annotate, as_lists, find_words, windows, wrapped

WINDOW = 13

#: Text bytes of test items in one broadcast; the window index takes about ten times as much.
BLOCK_BYTES = 16 << 20


@dataclass
class Index:
    """Windows of test items: sorted hashes, the item and word range of each, and the items' own words."""

    hashes: np.ndarray
    at: np.ndarray
    size: np.ndarray
    owner: np.ndarray
    words: Words
    names: list[str | None]
    filter: np.ndarray

    @classmethod
    def of(cls, names: list, texts: pa.Array, window: int) -> Index:
        words = find_words(texts)
        counts, owners = words.counts, words.owners()
        hashes, at, size = [], [], []
        for length in sorted({*np.minimum(counts[counts > 0], window).tolist()}):
            found, where = windows(words, length)
            own = np.minimum(counts[owners[where]], window) == length
            hashes.append(found[own])
            at.append(where[own])
            size.append(np.full(own.sum(), length))
        hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        at, size = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (at, size))
        order = np.argsort(hashes, kind="stable")
        marks = np.zeros(1 << 20, dtype=bool)
        marks[(hashes >> np.uint64(44)).astype(np.int64)] = True
        at = at[order]
        return cls(hashes[order], at, size[order], owners[at], words, names, marks)

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word in the texts, words, item) of every verified occurrence of a window."""
        for length in np.unique(self.size).tolist():
            found, where = windows(words, length)
            maybe = np.flatnonzero(self.filter[(found >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(self.hashes, found[maybe])
            high = np.searchsorted(self.hashes, found[maybe], side="right")
            for k in np.flatnonzero(high > low):
                start = where[maybe[k]]
                text = _plain(words, start, length)
                for entry in range(low[k], high[k]):
                    if self.size[entry] == length and _plain(self.words, self.at[entry], length) == text:
                        yield start, length, self.owner[entry]


def _plain(words: Words, start: int, length: int) -> bytes:
    return b" ".join(words.data[words.starts[i]:words.ends[i]].tobytes() for i in range(start, start + length))


def _blocks(items: DataFrame, item: str, text: str) -> list[DataFrame]:
    """The items split by a hash so that each part's text fits one broadcast."""
    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).filter(
        F.col("text").isNotNull())
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // BLOCK_BYTES) or 1
    if parts == 1:
        return [rows]
    return [rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k) for k in range(parts)]


def find(docs: DataFrame, items: DataFrame, item: str = "item_id", item_text: str = "text", text: str = "text",
         window: int = WINDOW, carry=None) -> DataFrame:
    """Adds ``n_words``, ``hit_words`` (indexes of words inside any occurring window) and ``items`` (their ids).

    ``items`` are sorted strings, each once. ``carry`` names the input columns
    to return, by default all.
    """
    session = docs.sparkSession
    fields = "n_words BIGINT, hit_words ARRAY<INT>, items ARRAY<STRING>"
    out, blocks = docs, _blocks(items, item, item_text)
    for number, block in enumerate(blocks):
        table = block.toArrow()
        shared = session.sparkContext.broadcast(
            Index.of(table.column("item").to_pylist(), table.column("text").combine_chunks(), window))

        def compute(texts: pa.Array, shared=shared):
            words, index = find_words(texts), shared.value
            marked = np.zeros(len(words.starts) + 1, dtype=np.int32)
            seen = [set() for _ in range(len(texts))]
            for start, length, owner in index.hits(words):
                marked[start] += 1
                marked[start + length] -= 1
                seen[np.searchsorted(words.first, start, side="right") - 1].add(index.names[owner])
            hit = np.flatnonzero(np.cumsum(marked[:-1]) > 0)
            doc = np.searchsorted(words.first, hit, side="right") - 1
            return [words.counts, as_lists(hit - words.first[doc], np.bincount(doc, minlength=len(texts)), pa.int32()),
                    [sorted(x - {None}) for x in seen]]

        if len(blocks) == 1:
            return annotate(docs, text, fields, compute, carry)
        before = out if number else docs.drop("__hits", "__items").withColumns(
            {"__hits": F.array().cast("array<int>"), "__items": F.array().cast("array<string>")})
        out = annotate(before, text, fields, compute).withColumns(
            {"__hits": F.array_union("__hits", "hit_words"), "__items": F.array_union("__items", "items")}).checkpoint()
        shared.unpersist()
    keep = [c for c in (carry if carry is not None else docs.columns) if c not in ("n_words", "hit_words", "items")]
    return out.select(*(F.col(f"`{c}`") for c in keep), "n_words", F.array_sort("__hits").alias("hit_words"),
                      F.array_sort("__items").alias("items"))


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` lies inside a window of a test item."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits * F.lit(share) >= F.col("n_words"))


def remove_documents(docs: DataFrame, items: DataFrame, text: str = "text", **columns) -> DataFrame:
    """``docs`` without the contaminated ones; the others stay as they are."""
    return find(wrapped(docs, text), items, carry=["__row"], **columns).filter(~contaminated()).select("__row.*")


def remove_spans(docs: DataFrame, items: DataFrame, text: str = "text", **columns) -> DataFrame:
    """``docs`` with every occurring window cut out of the text; the rest of a text keeps its bytes."""
    found = find(wrapped(docs, text), items, carry=["__row", "text"], **columns)
    schema = found.schema

    def cut(batches):
        for batch in batches:
            texts = []
            for value, hits in zip(batch.column("text"), batch.column("hit_words")):
                words = find_words(pa.array([value.as_py()]))
                raw, keep = value.as_py().encode(), np.ones(len(words.data), dtype=bool)
                hit = np.array(hits.as_py())
                for group in np.split(hit, np.flatnonzero(np.diff(hit) != 1) + 1):
                    keep[words.starts[group[0]]:words.ends[group[-1]]] = False
                texts.append(np.frombuffer(raw, np.uint8)[keep].tobytes().decode())
            yield batch.set_column(schema.names.index("text"), "text", pa.array(texts, batch.column("text").type))

    changed = found.filter(F.size("hit_words") > 0).mapInArrow(cut, schema)
    return found.filter(F.size("hit_words") == 0).select("__row.*").unionByName(
        changed.select(F.col("__row").withField(f"`{text}`", F.col("text")).alias("__row")).select("__row.*"))
