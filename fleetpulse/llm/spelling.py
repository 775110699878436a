"""Groups the spelling variants of words: each rare word is led to the frequent one it is a slip of.

Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z
lower-cased. Two words are near if they differ by one inserted, deleted or
replaced letter. A word's form is its most frequent near word, if that is at
least ``factor`` times as frequent as the word; its root is reached by
following forms.

Near words are found by trying a word's edits. Most edits are no words, so they
are looked up in Bloom filters first, one for each word length, which are
broadcast; only edits that pass are sent to the exact join with the vocabulary.
Each pair is found once: by a deletion from its longer word, or by replacing a
letter with a later one. The filters are laid end to end and broadcast in
stretches of at most ``STRETCH`` blocks, so a vocabulary of any size is searched
whole with bounded memory.

Null and empty texts have no words. Repeated rows count again. Other columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.stored import stored
from fleetpulse.llm.words import lowered, mix, slices

#: Longer words share one filter.
LONGEST = 64
#: A block is 64 bits wide, and every word sets ``BITS`` of them.
BITS = 5
WORDS_PER_BLOCK = 4
#: Each length has this many blocks at least, so that the many edits of very long words hardly ever pass.
LEAST_BLOCKS = 1 << 12
#: Blocks that are broadcast at once: 64 MiB.
STRETCH = 1 << 23
#: Letters of equally long words that are edited at once.
LETTERS = 1 << 18

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def vocabulary(docs: DataFrame, text: str, letters: int, times: int) -> DataFrame:
    """(word, n) of all words with at least ``letters`` letters and ``times`` occurrences, as a stored table."""
    word = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = lowered(part.column("text"))
                found: Counter = Counter()
                for a, b in zip(offsets[:-1], offsets[1:]):
                    found.update(word.findall(data[a:b].tobytes().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                                 names=["word", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word STRING, n BIGINT")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= times)
                  .withColumn("length", F.length("word")), "vocabulary")


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places in ``words`` of equally long ones, and their letters as a matrix, a bounded number at once."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        step = max(1, LETTERS // int(size))
        for k in range(0, len(at), step):
            own = at[k:k + step]
            yield own, np.frombuffer("".join(words[i] for i in own).encode("latin-1"), np.uint8).reshape(len(own), size)


def _powers(size: int) -> np.ndarray:
    out = np.full(size, _STEP, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Filters:
    """Where the filter of each word length lies among all blocks, and which bits a word sets."""

    def __init__(self, sizes: dict[int, int]):
        blocks = np.zeros(LONGEST + 1, np.int64)
        for length, words in sizes.items():
            blocks[length] = max(LEAST_BLOCKS, -(-words // WORDS_PER_BLOCK))
        self.first = np.concatenate([[0], np.cumsum(blocks)])

    @property
    def blocks(self) -> int:
        return int(self.first[-1])

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one length, by the hash of their letters."""
        length, spread = min(length, LONGEST), mix(hashes)
        share = (spread >> np.uint64(32)).astype(np.float64) / 2.0 ** 32
        block = self.first[length] + (share * (self.first[length + 1] - self.first[length])).astype(np.int64)
        bits = np.zeros(len(spread), np.uint64)
        for k in range(BITS):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
        return block, bits

    def rows(self, words: DataFrame) -> DataFrame:
        """(block, bits) with the bits that all words of a block set."""
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, letters in by_length(batch.column("word").to_pylist()):
                    hashes = ((letters + np.uint64(1)) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                    block, bits = self.place(letters.shape[1], hashes)
                    yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

        return words.select("word").mapInArrow(compute, "block BIGINT, bits BIGINT").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of equally long words: their length, hashes, word, place and new letter (0: deleted).

    Each deletion that gives a different word appears once, and so does each replacement by a later letter.
    """
    size = letters.shape[1]
    powers = _powers(size)
    parts = (letters + np.uint64(1)) * powers
    upto = np.cumsum(parts, axis=1, dtype=np.uint64)
    whole = upto[:, -1:]
    if size > 1:
        last = np.ones(letters.shape, bool)
        last[:, :-1] = letters[:, :-1] != letters[:, 1:]
        row, at = np.nonzero(last)
        yield size - 1, ((upto - parts) + (whole - upto) * _BACK)[row, at], row, at, np.zeros(len(row), np.uint8)
    for letter in alphabet:
        row, at = np.nonzero(letters < letter)
        change = (np.uint64(letter) - letters[row, at]) * powers[at]
        yield size, whole[row, 0] + change, row, at, np.full(len(row), letter, np.uint8)


def near_words(words: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """(word, n, near, near_n) of each pair of near words of the vocabulary, once."""
    context = words.sparkSession.sparkContext
    length = F.least("length", F.lit(LONGEST))
    filters = Filters(dict(words.groupBy(length.alias("length")).count().collect()))
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), np.uint8)
    rows = stored(filters.rows(words), "word_filters")
    exact = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = []
    for start in range(0, max(1, filters.blocks), stretch):
        stop = start + stretch
        own = rows.filter(F.col("block").between(start, stop - 1)).toArrow()
        table = np.zeros(min(stretch, filters.blocks - start), np.uint64)
        table[own.column("block").to_numpy() - start] = own.column("bits").to_numpy().view(np.uint64)
        shared = context.broadcast(table)

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, start=start) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
                for own, letters in by_length(words):
                    passed, of = [], []
                    for size, hashes, row, at, new in edits(letters, alphabet):
                        block, bits = filters.place(size, hashes)
                        inside = np.flatnonzero((block >= start) & (block < start + len(shared.value)))
                        hit = inside[(shared.value[block[inside] - start] & bits[inside]) == bits[inside]]
                        for r, i, c in zip(own[row[hit]].tolist(), at[hit].tolist(), new[hit].tolist()):
                            passed.append(words[r][:i] + (chr(c) if c else "") + words[r][i + 1:])
                            of.append(r)
                    yield pa.RecordBatch.from_arrays([pa.array([words[r] for r in of], pa.string()),
                                                      pa.array(n[np.array(of, np.int64)]), pa.array(passed, pa.string())],
                                                     names=["word", "n", "near"])

        # Words are dealt out evenly, as a vocabulary is small beside the work on it.
        spread = words.select("word", "n").repartition(context.defaultParallelism * 4, "word")
        pairs.append(stored(spread.mapInArrow(probe, "word STRING, n BIGINT, near STRING").join(exact, "near"), "near_words"))
        shared.unpersist()
    found = pairs[0]
    for more in pairs[1:]:
        found = found.unionByName(more)
    return found


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each round doubles the steps taken. Forms must not run in circles."""
    found = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stored(found.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if found.filter("moved").isEmpty():
            return found.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 7, times: int = 2, factor: int = 10,
                      stretch: int = STRETCH) -> DataFrame:
    """Every word of at least ``letters`` letters and ``times`` occurrences ``n``, with its near words, form and root.

    ``n_near`` counts near words and ``form_n`` is the form's frequency; of equally frequent near words the first
    in code-point order counts. ``form`` is null if no near word is frequent enough, and ``root`` then the word itself.
    """
    words = vocabulary(docs, text, letters, times)
    pairs = near_words(words, stretch)
    both = pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= factor * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word_forms")
    return formed.join(roots(formed.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
