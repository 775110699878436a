"""Scores texts with a hidden Markov language model trained on the whole corpus.

The base is a unigram model with add-one smoothing over all training words. A
few hidden states, such as the languages and manners of a corpus, change how
likely each word is: in a state, a word's unigram probability is multiplied by
the state's ratio for it. A text's probability is its unigram probability times
the result of the forward recursion over ratios. Words that training never saw
have the ratio one.

Baum-Welch training sends the ratios to all tasks, which return expected
counts; Spark sums them over the partitions. Long texts don't slow that down:
every text is cut into chunks that are worked on side by side, as products of
transition matrices, and then joined.

Word counts and ratios stay distributed. Those of frequent words, as many as a
broadcast may hold, are looked up in the tasks; in every round of training those
of the rarer ones are sent to the texts that hold them. The texts stay where
they are, and what is learned of a word that occurs once goes straight back to
its text.

A null or empty text consists of its end alone. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.stored import Latest, brief_shuffles, bucketed, small_batches, stored
from fleetpulse.llm.words import NON_SPACE, annotate, as_lists, find_words, text_bytes

STATES = 6
ROUNDS = 6

#: Words whose counts and ratios are broadcast.
BROADCAST = 1 << 20

#: Before the first round, words whose hashes end alike have the same random ratios.
OPENING = 8192

CHUNK = 64
#: Tokens that a task works on at once.
TOKENS = 200_000

#: Tasks return the sums of frequent words in blocks of so many neighbouring classes, leaving out those they have not seen.
BLOCK = 1 << 13
#: Blocks that a task packs at once.
PART = 8
_SEEN = np.dtype([("place", "<u2"), ("sums", "<f4", (STATES,))])
#: What is learned of a rarer word. Those of one text that occur once travel together, others with words of the same range.
_RARE = np.dtype([("word", "<u8"), ("sums", "<f4", (STATES,))])
#: First bits of a word's hash, which make its range.
RANGE_BITS = 8

#: Tokens of one task of a training round. Each task returns sums for its distinct words, so few large tasks return least.
TASK_TOKENS = 1 << 23

END = np.uint64(0xE07A1B2C3D4E5F61)

_SUMS = [f"s{k}" for k in range(STATES)]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by its end, and each text's first token."""
    words = find_words(texts, NON_SPACE)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, dtype=np.uint64)
    keep = np.ones(len(out), dtype=bool)
    keep[first[1:] - 1] = False
    out[keep] = words.hashes
    return out, first


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """(word, times) over all texts, as a stored table; ``word`` is a hash."""
    def compute(texts: pa.Array):
        found, times = np.unique(tokens(texts)[0], return_counts=True)
        lengths = np.zeros(len(texts), dtype=np.int64)
        lengths[0] = len(found)  # the slice's counts travel in its first row
        return [as_lists(found.view(np.int64), lengths, pa.int64()), as_lists(times, lengths, pa.int64())]

    parts = annotate(docs, text, "word ARRAY<BIGINT>, times ARRAY<BIGINT>", compute, carry=[])
    pairs = parts.select(F.explode(F.arrays_zip("word", "times")).alias("p")).select("p.word", "p.times")
    return stored(pairs.groupBy("word").agg(F.sum("times").alias("times")), "language_model")


@dataclass
class Frequent:
    """Counts of the words that occur at least ``least`` times; a word's class is its place among them."""

    words: np.ndarray
    times: np.ndarray
    least: int

    @classmethod
    def of(cls, counts: DataFrame, room: int = BROADCAST) -> Frequent:
        """The smallest power of two as ``least`` that leaves at most ``room`` words."""
        sizes = dict(counts.groupBy(F.floor(F.log2("times")).alias("power")).count().collect())
        power = max(sizes, default=0) + 1
        held = 0
        while power and held + sizes.get(power - 1, 0) <= room:
            power -= 1
            held += sizes.get(power, 0)
        table = counts.filter(F.col("times") >= 2 ** power).toArrow()
        words = table.column("word").to_numpy().view(np.uint64)
        times = table.column("times").to_numpy()
        order = np.argsort(words)
        return cls(words[order], times[order], 2 ** power)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not held) and class (-1: not held) of each word."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1, np.int32)
        found, where = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        held = self.words[at] == found
        return np.where(held, self.times[at], 0)[where], np.where(held, at, -1).astype(np.int32)[where]


@dataclass
class Chain:
    start: np.ndarray
    move: np.ndarray
    ratio: np.ndarray  # (class, state)

    @classmethod
    def initial(cls, share: np.ndarray, seed: int = 7) -> Chain:
        rng = np.random.default_rng(seed)
        move = np.full((STATES, STATES), 0.02 / (STATES - 1))
        np.fill_diagonal(move, 0.98)
        return cls(np.full(STATES, 1 / STATES), move, cls._scaled(rng.uniform(0.5, 1.5, (len(share), STATES)), share))

    @staticmethod
    def _scaled(ratio: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Ratios under which the probabilities of each state sum to one."""
        return ratio / (share @ ratio)


@dataclass
class Model:
    """The chain with the ratios of the frequent words, and what gives those of the others."""

    chain: Chain
    total: int
    #: Expected tokens of each state; before the first round, None.
    sizes: np.ndarray | None = None
    opening: np.ndarray | None = None

    @classmethod
    def initial(cls, share: np.ndarray, words: np.ndarray, total: int) -> Model:
        """``share`` is that of each group of words whose hashes end alike."""
        chain = Chain.initial(share)
        return cls(Chain(chain.start, chain.move, chain.ratio[words % np.uint64(OPENING)].astype(np.float32)), total, opening=chain.ratio)

    @classmethod
    def from_counts(cls, seen: np.ndarray, times: np.ndarray, rest: np.ndarray, total: int) -> Model:
        """Re-estimates from the frequent words' expected counts; ``rest`` holds moves, starts and the states' tokens."""
        move, start = rest[:STATES] + 0.1, rest[STATES] + 0.1
        model = cls(Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), seen), total, rest[STATES + 1])
        model.chain.ratio = model.ratios(seen, times).astype(np.float32)  # it is held by every task
        return model

    def ratios(self, seen: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Ratios of words from their expected counts in each state; ten more tokens a state are spread like all words.

        The one that smoothing adds to each count is shared by the states in proportion to their tokens.
        """
        times = times[:, None]
        return ((seen * self.total + 10 * times) / (self.sizes + 10) + 1) / (times + 1)


class Chunks:
    """Class sequences of several texts, cut into chunks and ordered so that longer ones come first."""

    def __init__(self, kinds: np.ndarray, first: np.ndarray):
        sizes = np.diff(first)
        per_doc = -(-sizes // CHUNK)
        self.doc_first = np.concatenate([[0], np.cumsum(per_doc)])
        part = np.arange(self.doc_first[-1]) - np.repeat(self.doc_first[:-1], per_doc)
        starts = np.repeat(first[:-1], per_doc) + part * CHUNK
        length = np.minimum(CHUNK, np.repeat(first[1:], per_doc) - starts)
        self.order = np.argsort(-length, kind="stable")
        self.starts, length = starts[self.order], length[self.order]
        self.live = [int(np.searchsorted(-length, -t, side="left")) for t in range(CHUNK)]
        self.steps = np.concatenate([[0], np.cumsum(self.live)])
        self.tokens = np.concatenate([self.starts[:n] + t for t, n in enumerate(self.live)])
        self.kinds, self.per_doc = kinds[self.tokens], per_doc
        self.docs = np.argsort(-per_doc, kind="stable")

    def at(self, t: int) -> slice:
        """Where the tokens at place ``t`` of all chunks are in ``kinds``."""
        return slice(self.steps[t], self.steps[t + 1])

    def weights(self, chain: Chain) -> np.ndarray:
        """The ratios of all tokens (state, token), in the order of ``kinds``."""
        return np.ascontiguousarray(chain.ratio.T).take(self.kinds, axis=1)

    def products(self, chain: Chain, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's matrix from the state before it to the state at its end, and the logarithm of its scale."""
        weights = self.weights(chain) if weights is None else weights
        out = np.repeat(np.eye(STATES, dtype=chain.move.dtype)[:, :, None], len(self.starts), axis=2)
        scale = np.zeros(len(self.starts))
        for t in range(CHUNK):
            n = self.live[t]
            if not n:
                break
            new = np.matmul(chain.move.T, out[:, :, :n])
            new *= weights[:, self.at(t)]
            if t % 2 or t == CHUNK - 1:
                size = new.max(axis=(0, 1))
                new /= size
                scale[:n] += np.log(size)
            out[:, :, :n] = new
        out = out.transpose(2, 0, 1)
        placed, logs = np.empty(out.shape, out.dtype), np.empty_like(scale)
        placed[self.order], logs[self.order] = out, scale
        return placed, logs

    def forward(self, chain: Chain, products: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state distribution before each chunk, and the natural logarithm of each text's result."""
        before = np.empty((len(logs), STATES))
        state = np.broadcast_to(chain.start, (len(self.docs), STATES)).copy()
        total, count = np.zeros(len(self.docs)), self.per_doc[self.docs]
        for j in range(count.max(initial=0)):
            n = int(np.searchsorted(-count, -j, side="left"))
            at = self.doc_first[self.docs[:n]] + j
            before[at] = state[:n]
            state[:n] = np.einsum("ni,nij->nj", state[:n], products[at])
            size = state[:n].sum(axis=1)
            state[:n] /= size[:, None]
            total[:n] += np.log(size) + logs[at]
        out = np.empty_like(total)
        out[self.docs] = total
        return before, out

    def backward(self, products: np.ndarray) -> np.ndarray:
        """What follows each chunk, as a weight for every state at its end."""
        after = np.ones((len(products), STATES))
        count = self.per_doc[self.docs]
        for j in range(count.max(initial=0) - 1, 0, -1):
            at = self.doc_first[self.docs[:int(np.searchsorted(-count, -j, side="left"))]] + j
            weight = np.einsum("nij,nj->ni", products[at], after[at])
            after[at - 1] = weight / weight.sum(axis=1, keepdims=True)
        return after

    def expected(self, chain: Chain) -> np.ndarray:
        """Expected counts: classes by states, then moves, then starts."""
        # Expected counts don't need double precision, and the matrix products are most of the work.
        single = Chain(*(x.astype(np.float32) for x in (chain.start, chain.move, chain.ratio)))
        weights = self.weights(single)
        products, logs = self.products(single, weights)
        before, _ = self.forward(chain, products, logs)
        after, state = (np.ascontiguousarray(x[self.order].T, dtype=np.float32) for x in (self.backward(products), before))
        path = [state]
        for t in range(CHUNK):
            state = (single.move.T @ state[:, :self.live[t]]) * weights[:, self.at(t)]
            state /= state.sum(axis=0)
            path.append(state)
        here = np.empty_like(weights)
        moves = np.zeros((STATES, STATES))
        for t in range(CHUNK - 1, -1, -1):
            n, at = self.live[t], self.at(t)
            if not n:
                continue
            both = path[t + 1] * after[:, :n]
            here[:, at] = both / both.sum(axis=0)
            onward = weights[:, at] * after[:, :n]
            weight = single.move @ onward
            past = path[t][:, :n]
            moves += (past / (past * weight).sum(axis=0)) @ onward.T * chain.move
            after[:, :n] = weight / weight.sum(axis=0)
        seen = np.stack([np.bincount(self.kinds, row, minlength=len(chain.ratio)) for row in here], axis=1)
        after = after.T
        opening = self.doc_first[:-1][self.per_doc > 0]
        placed = np.empty_like(after)
        placed[self.order] = after
        start = before[opening] * placed[opening]
        start = (start / start.sum(axis=1, keepdims=True)).sum(axis=0)
        return np.concatenate([seen.ravel(), moves.ravel(), start])


def _as_bytes(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose k-th value holds the next ``counts[k]`` items; Spark moves it as it is, a list item by item."""
    ends = (np.concatenate([[0], np.cumsum(counts)]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The items of a binary column, and the place of each value's first; null has none."""
    data, ends = text_bytes(column)
    return data.view(kind), ends // kind.itemsize


@dataclass
class Sequences:
    """Texts as classes of frequent words and hashes of the others, with what is known of the latter."""

    kinds: np.ndarray
    first: np.ndarray
    rare: np.ndarray
    known: pa.StructArray
    once: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Sequences]]:
        """Groups of rows with a bounded number of tokens."""
        for batch in batches:
            rare, known, once = (batch.column(name) for name in ("rare", "looked", "once"))
            kinds, ends = _unpacked(batch.column("kinds"), np.dtype(np.int32))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, ends[at] + TOKENS, side="right")) - 1)
                own = slice(at, stop)
                yield batch.slice(at, stop - at), cls(
                    kinds[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at],
                    rare[own].flatten().to_numpy().view(np.uint64), known[own].flatten(),
                    _unpacked(once[own], _RARE)[0])
                at = stop

    def classes(self, model: Model) -> Classes:
        """The distinct words of the texts, with their ratios."""
        held, size = self.kinds >= 0, len(model.chain.ratio)
        found, place = self.kinds[held], np.empty(size, np.int32)
        at = np.arange(len(found), dtype=np.int32)
        place[found] = at
        frequent = found[place[found] == at]  # one token of each class
        place[frequent] = at[:len(frequent)]
        rare, at, where = np.unique(self.rare, return_index=True, return_inverse=True)
        codes = np.empty(len(self.kinds), np.int32)
        codes[held], codes[~held] = place[found], where + len(frequent)
        times, ratio = np.zeros(len(rare), np.int64), np.ones((len(rare), STATES))
        if len(self.known):
            known = np.searchsorted(rare, self.known.field("word").to_numpy().view(np.uint64))
            times[known] = self.known.field("times").to_numpy()
            if model.opening is None:
                ratio[known] = model.ratios(np.stack([self.known.field(k).to_numpy() for k in _SUMS], axis=1), times[known])
        if len(self.once):
            known = np.searchsorted(rare, self.once["word"])
            times[known] = 1
            ratio[known] = model.ratios(self.once["sums"], times[known])
        if model.opening is not None:
            ratio = model.opening[rare % np.uint64(OPENING)]
        row = np.searchsorted(self.first, np.flatnonzero(~held)[at], side="right") - 1
        chain = Chain(model.chain.start, model.chain.move, np.concatenate([model.chain.ratio[frequent], ratio]))
        return Classes(chain, Chunks(codes, self.first), frequent, rare, times, row, where)


@dataclass
class Classes:
    """A chain over the distinct words of some texts: the frequent ones, then the others."""

    chain: Chain
    chunks: Chunks
    frequent: np.ndarray
    rare: np.ndarray
    #: How often training saw each of the others, the text where it stands first, and the place of every one in ``rare``.
    times: np.ndarray
    row: np.ndarray
    where: np.ndarray


_LEARNED = f"word BIGINT, times BIGINT, {', '.join(f'{k} FLOAT' for k in _SUMS)}"


def _known(rows: DataFrame, learned: DataFrame | None, buckets: int, once: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``looked`` and ``once``: what ``learned`` (__row, word, times, sums) and ``once`` say of their rare words.

    It is sent to where the rows lie, in as many ``buckets``.
    """
    kind = f"ARRAY<STRUCT<{_LEARNED}>>"
    if learned is None:
        return rows.withColumns({"looked": F.array().cast(kind), "once": F.lit(None).cast("binary")})
    found = learned.repartition(buckets, "__row").groupBy("__row").agg(F.collect_list(F.struct("word", "times", *_SUMS)).alias("looked"))
    rows = rows.join(found.hint("shuffle_hash"), "__row", "left").withColumn("looked", F.coalesce("looked", F.array().cast(kind)))
    if once is None:
        return rows.withColumn("once", F.lit(None).cast("binary"))
    return rows.join(once.repartition(buckets, "__row").hint("shuffle_hash"), "__row", "left")


def _by_text(own: Classes, seen: np.ndarray, texts: int) -> pa.Array:
    """For each text, the sums of its words that occur once in training, or null."""
    single = np.flatnonzero(own.times == 1)
    single = single[np.argsort(own.row[single], kind="stable")]
    out = np.empty(len(single), _RARE)
    out["word"], out["sums"] = own.rare[single], seen[single]
    count = np.bincount(own.row[single], minlength=texts)
    return pc.if_else(pa.array(count > 0), _as_bytes(out, count), pa.scalar(None, pa.binary()))


def _by_range(words: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """(word, block): the sums of ``words``, which ascend, in a block for each range of hashes; ``word`` is its number."""
    seen = np.empty(len(words), _RARE)
    seen["word"], seen["sums"] = words, sums
    numbers, first = np.unique(words >> np.uint64(64 - RANGE_BITS), return_index=True)
    blocks = _as_bytes(seen, np.diff(np.append(first, len(words))))
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), blocks], names=["word", "block"])


def _by_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, sums) from all blocks of some ranges."""
    seen = np.frombuffer(b"".join(block for batch in batches for block in batch.column("block").to_pylist()), _RARE)
    words, where = np.unique(seen["word"], return_inverse=True)
    sums = (np.bincount(where, seen["sums"][:, k], minlength=len(words)).astype(np.float32) for k in range(STATES))
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, sums)], names=["word", *_SUMS])


def _packed(sums: np.ndarray, number: int = 0) -> pa.RecordBatch:
    """(word, block): the rows of ``sums`` that are not all zero, block by block; the first block has that ``number``."""
    numbers, blocks = [], []
    for at in range(0, len(sums), BLOCK):
        places = np.flatnonzero(sums[at:at + BLOCK].any(axis=1))
        if len(places):
            seen = np.empty(len(places), _SEEN)
            seen["place"], seen["sums"] = places, sums[at + places]
            numbers.append(number + at // BLOCK)
            blocks.append(seen.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(blocks, pa.binary())], names=["word", "block"])


def _in_parts(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """As ``_packed``, a few blocks at a time: a task then never holds all of them beside the sums."""
    for number in range(0, -(-len(sums) // BLOCK), PART):
        yield _packed(sums[number * BLOCK:(number + PART) * BLOCK], number)


def _add(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    """The sum of packed blocks, as an array of ``size`` rows."""
    sums = np.zeros((size, STATES))
    for batch in batches:
        for number, block in zip(batch.column("word").to_pylist(), batch.column("block")):
            seen = np.frombuffer(block.as_buffer(), _SEEN)
            sums[number * BLOCK:(number + 1) * BLOCK][seen["place"]] += seen["sums"]
    return sums


def train(rows: DataFrame, frequent: Frequent, share: np.ndarray, total: int, places: DataFrame | None,
          buckets: int, rounds: int = ROUNDS) -> tuple[Model, DataFrame | None]:
    """Baum-Welch over all ``rows`` (__row, kinds, rare): the model, and (word, sums) of rare words if there are any.

    ``places`` (__row, word, times) has the rare words of each row, with their counts. It lies in ``buckets`` by word, and
    so do the sums that are returned.
    """
    model, context = Model.initial(share, frequent.words, total), rows.sparkSession.sparkContext
    size, tables = len(frequent.words), Latest(rows.sparkSession, "language_model")
    learned = None if places is None else places.select("*", *[F.lit(0.0).cast("float").alias(k) for k in _SUMS])
    # Blocks have their number as ``word``: those of frequent words, and those of rare ones by range. Others hold all words of
    # one text that occur once.
    names, schema = ["held", "word", "block", "__row"], "held BOOLEAN, word BIGINT, block BINARY, __row BIGINT"
    height = size + STATES + 2  # frequent words, moves, starts, and tokens of each state
    once = None
    for left in reversed(range(rounds)):
        shared = context.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared, left=left) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((height, STATES))
            for part, texts in Sequences.read(batches):
                own = texts.classes(shared.value)
                counts = own.chunks.expected(own.chain).reshape(-1, STATES)
                seen, cut = counts[:len(own.chain.ratio)], len(own.frequent)
                sums[own.frequent] += seen[:cut]
                sums[size:-1] += counts[len(seen):]
                sums[-1] += seen.sum(axis=0)
                if len(own.rare):
                    # The last round's sums serve all texts that hold the word, so they are returned by word.
                    shown = np.flatnonzero(own.times != 1) if left else np.arange(len(own.rare))
                    seen = seen[cut:]
                    ranges = _by_range(own.rare[shown], seen[shown])
                    n = ranges.num_rows
                    yield pa.RecordBatch.from_arrays([pa.array(np.zeros(n, bool)), *ranges.columns, pa.nulls(n, pa.int64())], names=names)
                    if left:
                        single, n = _by_text(own, seen, part.num_rows), part.num_rows
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.zeros(n, bool)), pa.nulls(n, pa.int64()), single, part.column("__row")],
                            names=names).filter(single.is_valid())
            for blocks in _in_parts(sums):
                n = blocks.num_rows
                yield pa.RecordBatch.from_arrays([pa.array(np.ones(n, bool)), *blocks.columns, pa.nulls(n, pa.int64())], names=names)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _in_parts(_add(batches, height))

        counted = tables.store(_known(rows, learned, buckets, once).select("__row", "kinds", "rare", "looked", "once").mapInArrow(
            count, schema))
        blocks = counted.filter("held").select("word", "block").repartition("word").mapInArrow(add, "word BIGINT, block BINARY")
        sums = _add(blocks.toArrow().to_batches(), height)
        model = Model.from_counts(sums[:size], frequent.times, sums[size:], total)
        shared.unpersist()
        if places is not None:
            ranges = counted.filter("not held and __row is null").select("word", "block").repartition(buckets, "word")
            rare = ranges.mapInArrow(_by_word, f"word BIGINT, {', '.join(f'{k} FLOAT' for k in _SUMS)}").repartition(buckets, "word")
            learned = places.filter("times > 1").join(rare.hint("shuffle_hash"), "word")
            once = counted.filter("__row is not null").select("__row", F.col("block").alias("once"))
    return model, None if places is None else rare


def score(docs: DataFrame, training: Column, text: str = "text", carry=("doc_id",), room: int = BROADCAST,
          rounds: int = ROUNDS) -> DataFrame:
    """Trains on the rows where ``training`` holds and scores all rows.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``: the text's log10 probability under the
    unigram model and under the hidden Markov model.
    """
    context = docs.sparkSession.sparkContext
    with brief_shuffles(docs.sparkSession):
        counts = word_counts(docs.filter(training).select(text), text)
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    share = np.ones(OPENING)
    for group, times in counts.groupBy(F.col("word").bitwiseAND(OPENING - 1)).agg(F.sum("times")).collect():
        share[group] += times
    frequent = Frequent.of(counts, room)
    held = context.broadcast(frequent)

    def read(texts: pa.Array):
        hashes, first = tokens(texts)
        times, kinds = held.value.lookup(hashes)
        sums = np.concatenate([[0.0], np.cumsum(np.log10(times + 1.0))])
        known = np.concatenate([[0], np.cumsum(times > 0)])
        rare = np.flatnonzero(times == 0)
        owner = np.searchsorted(first, rare, side="right") - 1
        return [np.diff(first), np.diff(known[first]), np.diff(sums[first]), _as_bytes(kinds, np.diff(first)),
                as_lists(hashes[rare].view(np.int64), np.bincount(owner, minlength=len(texts)), pa.int64())]

    rows = docs.select(*carry, F.coalesce(training, F.lit(False)).alias("__train"),
                       F.monotonically_increasing_id().alias("__row"), F.col(text).alias("__read"))
    rows = annotate(rows, "__read", "n_tokens BIGINT, known BIGINT, logs DOUBLE, kinds BINARY, rare ARRAY<BIGINT>",
                    read, carry=[*carry, "__train", "__row"])
    buckets = max(context.defaultParallelism, -(-total // TASK_TOKENS))
    with brief_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        if frequent.least == 1:
            rows, places = stored(rows, "language_model"), None
        else:
            rows = bucketed(rows, "__row", "language_model", buckets)
            places = rows.select("__row", "__train", F.explode(F.array_distinct("rare")).alias("word")).repartition(buckets, "word")
            places = bucketed(places.join(counts.repartition(buckets, "word").hint("shuffle_hash"), "word"), "word", "language_model", buckets)
        model, learned = train(rows.filter("__train").select("__row", "kinds", "rare"), frequent, share / share.sum(), total,
                               None if places is None else places.filter("__train").drop("__train"), buckets, rounds)
    shared = context.broadcast(model)
    if places is not None:
        learned = places.drop("__train").join(learned.hint("shuffle_hash"), "word")

    kept = [*carry, "n_tokens", "known", "logs"]
    schema = rows.select(*kept).withColumn("gain", F.lit(0.0)).schema

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in Sequences.read(batches):
            own = texts.classes(shared.value)
            _, logs = own.chunks.forward(own.chain, *own.chunks.products(own.chain))
            owner, times = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("rare")).to_numpy()), own.times[own.where]
            known = part.column("known").to_numpy() + np.bincount(owner[times > 0], minlength=part.num_rows)
            base = part.column("logs").to_numpy() + np.bincount(owner, np.log10(times + 1.0), minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns[:len(carry) + 1], pa.array(known), pa.array(base),
                                              pa.array(logs / np.log(10))], names=schema.names)

    scored = _known(rows.drop("__train"), learned, buckets).select(*kept, "kinds", "rare", "looked", "once").mapInArrow(gain, schema)
    with brief_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        scored = stored(scored, "language_model")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.select(*carry, "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + F.col("gain")).alias("score"))
