"""Words, hashes and batches of text, computed on whole Arrow columns with numpy.

A column of texts is one byte buffer with offsets. Words are runs of bytes of
a class, found with one table lookup per byte, and each gets a 64-bit hash of
its bytes, so counting, shingling and matching never build Python strings.
UTF-8 keeps every byte of a non-ASCII character above 0x7F, so classes stated
on ASCII characters hold byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once in a task; one longer text is handled alone.
SLICE_BYTES = 2 << 20

#: Bytes hashed at once: the working arrays then stay in the processor's cache.
HASH_BYTES = 1 << 17

_ALL = np.arange(256)
#: Letters, digits and all non-ASCII characters, after lower-casing A-Z.
ALPHANUMERIC = ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 97) & (_ALL <= 122)) | (_ALL >= 128)
#: Everything but ASCII white space.
NON_SPACE = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))

_LOWER = _ALL.astype(np.uint8)
_LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_STEP, HASH_BYTES)
_INVERSES = _powers(_STEP_INVERSE, HASH_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can serve as a hash."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts: byte ranges, 64-bit hashes, and each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(ends, base + HASH_BYTES - 1, side="right"))
        if stop <= at:
            out[at] = _hash_long(data[base:ends[at]])
            at += 1
            continue
        part = data[base:ends[stop - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * _POWERS[:len(part)], out=sums[1:])
        begin = starts[at:stop] - base
        out[at:stop] = (sums[ends[at:stop] - base] - sums[begin]) * _INVERSES[begin]
        at = stop
    return mix(out)


def _hash_long(word: np.ndarray) -> np.uint64:
    """The same polynomial for a word longer than one working array."""
    total, scale = 0, 1
    for i in range(0, len(word), HASH_BYTES):
        part = word[i:i + HASH_BYTES]
        total += scale * int(((part + np.uint64(1)) * _POWERS[:len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_STEP, len(part), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def find_words(column: pa.Array, kind: np.ndarray = ALPHANUMERIC) -> Words:
    """All words of every text of ``column``, A-Z lower-cased."""
    raw, offsets = text_bytes(column)
    data = _LOWER[raw]
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    opens[offsets[filled]] = inside[offsets[filled]]
    closes[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _hash_ranges(data, starts, ends))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and each run's first word."""
    if len(words.hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(words.hashes) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_STEP)
        total += words.hashes[k:k + count]
    within = np.ones(count, dtype=bool)
    for back in range(1, size):  # a run may not cross into the next text
        cut = words.first[1:-1] - back
        within[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(within)
    return mix(total[at]), at


def lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes with A-Z lower-cased, and the offsets of its texts."""
    raw, offsets = text_bytes(column)
    return _LOWER[raw], offsets


def byte_grams(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> np.ndarray:
    """For every byte, the bucket (below ``2 ** bits``) of the ``size`` (1 to 4) bytes that start there.

    The last bytes of a text, where no full run starts, get the extra bucket ``2 ** bits``.
    """
    wide = np.zeros(len(data) + size - 1, dtype=np.uint32)
    wide[:len(data)] = data
    packed = wide[:len(data)].copy()
    for k in range(1, size):
        packed |= wide[k:k + len(data)] << np.uint32(8 * k)
    packed *= np.uint32(0x9E3779B1)
    packed ^= packed >> np.uint32(15)
    packed *= np.uint32(0x85EBCA77)
    buckets = (packed >> np.uint32(32 - bits)).astype(np.int32)
    for back in range(1, size):
        cut = offsets[1:] - back
        buckets[cut[cut >= offsets[:-1]]] = 1 << bits
    return buckets


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``SLICE_BYTES`` of text together, or one longer row."""
    sizes = batch.column(text).cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum([0, *np.asarray(pc.binary_length(sizes))])
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def annotate(docs: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], Sequence],
             carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``fields`` (DDL) that ``compute`` derives from each whole text.

    ``carry`` names the input columns to return, by default all. An input
    column with the name of a new one is replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (carry if carry is not None else docs.columns) if c not in added.names]
    schema = T.StructType([docs.schema[c] for c in kept] + added.fields)
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("__text"))
    types = [_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                new = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                       for x, kind in zip(compute(part.column("__text")), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=schema.names)

    return source.mapInArrow(run, schema)


def wrapped(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the one column ``__row``, beside ``text``: what is derived then can't replace a column of its own."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"), F.col(f"`{text}`").alias("text"))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def fold(key: str | Column, folds: int) -> Column:
    """The remainder of the CRC-32 of ``key`` as text; a null key is in no fold."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key), F.lit(folds))


def as_lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose k-th list holds the next ``counts[k]`` values."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
