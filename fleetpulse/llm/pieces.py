"""Encodes text into the pieces of a SentencePiece model and decodes it again.

Words are encoded by a Viterbi search over all texts of a batch at once. Each
distinct word is searched once, and words of equal length advance together,
one character per step. At every step the hashes of the substrings that end
there are looked up among the sorted hashes of all pieces, and the best last
piece of each word is kept as a back-pointer.

In a unigram model the best path has the largest sum of piece scores. In a
byte-pair model scores are merge ranks and don't add up: there a path is valid
if every two neighbouring pieces would stay apart when merged on their own,
and just one path is. Both give the pieces that the model itself defines.

Characters without a piece become byte pieces. Null and empty texts have no
pieces. Supported are models with identity normalisation and a leading space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.words import annotate, as_lists

SPACE = "▁"
_LATIN = "A-Za-zÀ-ɏ"

#: Distinct words whose pieces a task remembers.
REMEMBERED = 1_000_000
#: Longer units are cut further where the pieces allow it.
LONG_UNIT = 32
#: Slots for judged pairs of pieces; a newer pair takes the slot of an older one.
PAIR_SLOTS = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]))


def _slot(values: np.ndarray, bits: int) -> np.ndarray:
    return ((values * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)


def _neighbours(text: str) -> np.ndarray:
    """Each character of ``text`` and the next one, as one number."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return codes[:-1] << 32 | codes[1:]


class Codec:
    """A model's pieces, as plain data that can be broadcast; caches fill up in each task."""

    def __init__(self, pieces: list[str], scores: list[float], special: Iterable[int], byte_ids: list[int],
                 additive: bool):
        special = {*special, *byte_ids}
        self.ids = {p: k for k, p in enumerate(pieces) if k not in special}
        self.pieces, self.scores, self.byte_ids, self.additive = pieces, np.array(scores), np.array(byte_ids), additive
        self.longest = max(map(len, self.ids))
        names = list(self.ids)
        keys = np.array([self._key(p) for p in names], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([self.ids[p] for p in names])[order]
        self.maybe = np.zeros(1 << 18, dtype=bool)
        self.maybe[_slot(self.keys, 18)] = True
        self.units = self._unit_pattern()
        self.adjoining = np.unique(_neighbours("\n\n".join(names)))
        self.raw = [b"" if k in special else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)]
        for value, k in enumerate(byte_ids):
            self.raw[k] = bytes([value])
        self.raw.append(b"")
        self.forget()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "pair", "apart")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.forget()

    def forget(self) -> None:
        self.known = {}
        self.pair, self.apart = np.full(PAIR_SLOTS, -1, dtype=np.int64), np.zeros(PAIR_SLOTS, dtype=bool)

    def _unit_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can continue, so that few distinct units remain.

        Those places are before a space, around a line end, and between a Latin letter and an ASCII character
        that follows none in any piece; they are taken from the pieces, so cutting never changes a result.
        """
        follows = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if re.match(f"[{_LATIN}]", a)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return re.compile(r"(?s).+")
        stops = "".join(re.escape(chr(c)) for c in range(128) if not chr(c).isalpha() and chr(c) not in follows)
        line = "" if any("\n" in piece for piece in self.ids) else r"\n"
        rest = f"[^{SPACE}{line}]"
        return re.compile((f"{line}|" if line else "") + f"{SPACE}*[{_LATIN}]++(?=[{stops}{SPACE}]|\\Z)"
                          f"|{SPACE}+{rest}*|{rest}+")

    def _parts(self, unit: str) -> list[str]:
        """Cuts a long unit between characters that stand next to each other in no piece; this never changes a result.

        Text without spaces would otherwise be one unit, which nothing else in a batch is as long as.
        """
        if len(unit) <= LONG_UNIT:
            return [unit]
        pairs = _neighbours(unit)
        at = np.minimum(np.searchsorted(self.adjoining, pairs), len(self.adjoining) - 1)
        cuts = [0, *(np.flatnonzero(self.adjoining[at] != pairs) + 1).tolist(), len(unit)]
        return [unit[a:b] for a, b in zip(cuts, cuts[1:])]

    @classmethod
    def load(cls, path: str) -> Codec:
        """Reads a model file on the driver; tasks get its pieces with the broadcast."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = range(model.get_piece_size())
        pieces, scores = [model.id_to_piece(k) for k in count], [model.get_score(k) for k in count]
        special = [k for k in count if model.is_control(k) or model.is_unknown(k) or model.is_unused(k)]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(k) for k in byte_ids):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        return cls(pieces, scores, special, byte_ids, additive=any(s != int(s) for s in scores))

    @staticmethod
    def _key(piece: str) -> int:
        total = 0
        for k, char in enumerate(piece):
            total += (ord(char) + 1) * pow(_STEP, k, 1 << 64)
        return total % (1 << 64)

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merging by its definition, for the few characters of two pieces."""
        parts = list(text)
        while True:
            ranks = [(-self.scores[k], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                     if (k := self.ids.get(a + b)) is not None]
            if not ranks:
                return parts
            at = min(ranks)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of both pieces gives just these two; ``left`` is -1 at the start of a word."""
        pairs = (left + 1) * len(self.pieces) + right
        slots = _slot(pairs.astype(np.uint64), 20)
        new = self.pair[slots] != pairs
        out = self.apart[slots]
        if new.any():
            missed, where = np.unique(pairs[new], return_inverse=True)
            answers = np.empty(len(missed), dtype=bool)
            for k, pair in enumerate(missed.tolist()):
                a, b = divmod(pair, len(self.pieces))
                parts = ([self.pieces[a - 1]] if a else []) + [self.pieces[b]]
                answers[k] = self._merged("".join(parts)) == parts
            out[new] = answers[where]
            slots = _slot(missed.astype(np.uint64), 20)
            self.pair[slots] = missed
            self.apart[slots] = answers
            lost = self.pair[slots] != missed  # two new pairs in one slot: keep none
            self.pair[slots[lost]] = -1
        return out

    def _search(self, units: list[str]) -> list[list[int]]:
        """The pieces of words that all have the same length."""
        size, count = len(units[0]), len(units)
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(count, size)
        sums = np.zeros((size + 1, count), dtype=np.uint64)
        np.cumsum((codes.T + np.uint64(1)) * _powers(_STEP, size)[:, None], axis=0, out=sums[1:])
        inverse = _powers(_INVERSE, size)
        last = np.full((size + 1, count), -1, dtype=np.int64)  # the best path's last piece, -1: a character without one
        back = np.zeros((size + 1, count), dtype=np.int32)
        best = np.full((size + 1, count), -np.inf)
        best[0] = 0
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                rows = np.flatnonzero(best[start] > -np.inf if self.additive
                                      else (best[start] > -np.inf) & (best[end] == -np.inf))
                key = (sums[end, rows] - sums[start, rows]) * inverse[start]
                likely = self.maybe[_slot(key, 18)]
                rows, key = rows[likely], key[likely]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                rows, piece = rows[found], self.key_ids[at[found]]
                if not len(rows):
                    continue
                if self.additive:
                    score = best[start, rows] + self.scores[piece]
                    better = score > best[end, rows]
                else:
                    better = self._stay_apart(last[start, rows], piece)
                    score = np.zeros(len(rows))
                rows = rows[better]
                last[end, rows], back[end, rows], best[end, rows] = piece[better], start, score[better]
            none = np.flatnonzero(best[end] == -np.inf)
            last[end, none], back[end, none], best[end, none] = -1, end - 1, best[end - 1, none] - 1e3
        paths: list[list[int]] = [[] for _ in units]
        at = np.full(count, size)
        while (live := np.flatnonzero(at)).size:
            for row, piece, end in zip(live.tolist(), last[at[live], live].tolist(), at[live].tolist()):
                if piece < 0:
                    spelled = units[row][end - 1].encode("utf-8", "surrogatepass")
                    paths[row].extend(self.byte_ids[list(spelled)][::-1].tolist())
                else:
                    paths[row].append(piece)
            at[live] = back[at[live], live]
        return [path[::-1] for path in paths]

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in a row, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.forget()
        known, split = self.known, self.units.findall
        units = [split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        units = [[p for u in doc for p in self._parts(u)] if max(map(len, doc), default=0) > LONG_UNIT else doc for doc in units]
        by_size: dict[int, list[str]] = {}
        for unit in set().union(*units).difference(known):
            by_size.setdefault(len(unit), []).append(unit)
        for group in by_size.values():
            for unit, path in zip(group, self._search(group)):
                known[unit] = array("i", path).tobytes()
        joined = [b"".join(map(known.__getitem__, doc)) for doc in units]
        return np.frombuffer(b"".join(joined), dtype=np.int32), np.array([len(x) // 4 for x in joined], dtype=np.int64)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the pieces ``ids``, without the leading space that encoding adds."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, codec: Codec, text: str = "text", carry=None) -> DataFrame:
    """Adds ``pieces``: the ids of the whole text's pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def compute(texts: pa.Array):
        ids, counts = shared.value.encode(texts.to_pylist())
        return [as_lists(ids, counts, pa.int32())]

    return annotate(docs, text, "pieces ARRAY<INT>", compute, carry)


def encode_and_check(docs: DataFrame, codec: Codec, text: str = "text", carry=None) -> DataFrame:
    """As ``encode``, and ``restored``: whether decoding the pieces gives the text back, byte by byte.

    It doesn't for texts that hold U+2581 themselves, which the model uses for a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def compute(texts: pa.Array):
        codec, plain = shared.value, texts.to_pylist()
        ids, counts = codec.encode(plain)
        listed, ends = ids.tolist(), np.concatenate([[0], np.cumsum(counts)]).tolist()
        same = [codec.decode(listed[a:b]) == (t or "") for t, a, b in zip(plain, ends, ends[1:])]
        return [as_lists(ids, counts, pa.int32()), same]

    return annotate(docs, text, "pieces ARRAY<INT>, restored BOOLEAN", compute, carry)


def decode(encoded: DataFrame, codec: Codec, pieces: str = "pieces") -> DataFrame:
    """Adds ``text``, decoded from the ids in ``pieces``; null ids give a null text."""
    from pyspark.sql import types as T

    shared = encoded.sparkSession.sparkContext.broadcast(codec)
    kept = encoded.drop("text")
    schema = T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            texts = [None if ids is None else shared.value.decode(ids) for ids in batch.column(pieces).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)
