"""Finds and masks personal data: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers (by check digit)
and phone numbers. A random field over the tokens that hold a digit or ``@``
then finds more of the same kinds, such as a card number with a typing error.
Neighbouring tokens are linked, and so is each token with the next one of the
same letters and digits, however far away; loopy message passing over both
kinds of links makes a document label repeated tokens alike.

Tokens without digit or ``@`` are never personal data here. Fixing their label
takes them out of the message passing exactly, so texts without such a token
cost next to nothing. The field is trained on what the patterns find, from the
tokens' shapes only, so it generalises by shape and context.

Null and empty texts hold no personal data. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.examples import SAMPLE_CHARS
from fleetpulse.llm.words import annotate, text_bytes

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: no personal data

#: Least probability for a span that only the field finds.
SURE = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_MARK = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_NOT_CORE = re.compile(r"[\W_]+")
_RUN = re.compile(r"(.)\1+", re.DOTALL)
_SHAPE = {**{ord(c): "9" for c in "0123456789"}, **{c: "a" for c in [*range(65, 91), *range(97, 123)]}}

_HAS = np.zeros(256, dtype=bool)
_HAS[[ord(c) for c in "0123456789@"]] = True

Span = tuple[int, int, int]  # kind, start and end in code points


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The spans of each kind in order, leftmost first and not overlapping within a kind."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            spans.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or "0") < 256 for p in
                                                               (part.lstrip("0") for part in m.group().split(".")))]
    for found in _CARD.finditer(text):
        if 16 <= found.end() - found.start() <= 37:
            digits = _NOT_DIGIT.sub("", found.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *found.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return spans


SHAPES = 1 << 12


@dataclass
class Field:
    """Tokens of several texts as one graph: features, links between neighbours, links between like tokens."""

    features: list[tuple[int, int, int]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)
    spans: list[tuple[int, int, int]] = field(default_factory=list)  # text, start, end

    def add(self, number: int, text: str) -> None:
        before, seen, last = "", {}, None
        for found in _TOKEN.finditer(text):
            token = found.group()
            if not _MARK.search(token):
                if last is not None:
                    self.features[last] = (*self.features[last][:2], _shape(token, 2))
                before, last = token, None
                continue
            here, shape = len(self.spans), _shape(token, 0)
            if last is not None:
                self.features[last] = (*self.features[last][:2], _shape(token, 2))
                self.chain.append((last, here))
            self.features.append((shape, _shape(before, 1), _shape("", 2)))
            core = _NOT_CORE.sub("", token).lower()
            if core in seen:
                self.skip.append((seen[core], here))
            seen[core] = here
            self.spans.append((number, *found.span()))
            before, last = token, here


def _shape(token: str, place: int) -> int:
    """A bucket for the token's pattern of digits, letters and signs; edge punctuation of plain words is ignored.

    In tokens of more than 24 characters the lengths of runs don't count.
    """
    short = token.translate(_SHAPE)
    if len(short) > 24:
        short = _RUN.sub(r"\1\1", short)
    if place and "9" not in short:
        short = "a" if short else ""
    return crc32(f"{place}{short}".encode("utf-8", "replace")) % SHAPES


@dataclass
class Model:
    unary: np.ndarray = field(default_factory=lambda: np.eye(1, LABELS).repeat(SHAPES, 0) * 5)
    chain: np.ndarray = field(default_factory=lambda: np.zeros((LABELS, LABELS)))
    skip: float = 0.0

    def marginals(self, graph: Field, rounds: int = 8, keep: float = 0.3) -> np.ndarray:
        """Label probabilities of all tokens after damped loopy message passing."""
        own = self.unary[np.array(graph.features)].sum(axis=1)
        edges = np.array(graph.chain + graph.skip, dtype=np.int64).reshape(-1, 2)
        if not len(edges):
            return _softmax(own)
        links = np.concatenate([np.broadcast_to(self.chain, (len(graph.chain), LABELS, LABELS)),
                                np.broadcast_to(np.eye(LABELS) * self.skip, (len(graph.skip), LABELS, LABELS))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        links = np.concatenate([links, links.transpose(0, 2, 1)])
        sent = np.zeros((len(source), LABELS))
        back = np.roll(np.arange(len(source)), len(edges))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = (belief[source] - sent[back])[:, :, None] + links
            top = out.max(axis=1, keepdims=True)
            new = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
            sent = keep * sent + (1 - keep) * (new - new.max(axis=1, keepdims=True))
        np.add.at(own, target, sent)
        return _softmax(own)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(texts: list[str], rounds: int = 300, rate: float = 0.3, decay: float = 1e-3) -> Model:
    """Trains the field by pseudo-likelihood: each token's label given its shapes and its neighbours' labels.

    The labels are the patterns' own findings. Without any token the field finds nothing.
    """
    graph, labels = Field(), []
    for number, text in enumerate(texts):
        before = len(graph.spans)
        graph.add(number, text)
        found = pattern_spans(text)
        labels += [next((kind + 1 for kind, a, b in found if a < end and start < b), 0)
                   for _, start, end in graph.spans[before:]]
    model = Model()
    if not labels:
        return model
    labels, features = np.array(labels), np.array(graph.features)
    truth = np.eye(LABELS)[labels]
    chain = np.array(graph.chain, dtype=np.int64).reshape(-1, 2)
    skip = np.array(graph.skip, dtype=np.int64).reshape(-1, 2)
    near = np.zeros((len(labels), LABELS))
    np.add.at(near, skip[:, 0], truth[skip[:, 1]])
    np.add.at(near, skip[:, 1], truth[skip[:, 0]])
    pace = [np.full_like(model.unary, 1e-4), np.full_like(model.chain, 1e-4), 1e-4]
    for _ in range(rounds):
        logits = model.unary[features].sum(axis=1) + model.skip * near
        np.add.at(logits, chain[:, 0], model.chain[:, labels[chain[:, 1]]].T)
        np.add.at(logits, chain[:, 1], model.chain[labels[chain[:, 0]]])
        error = (_softmax(logits) - truth) / len(labels)
        unary = np.stack([np.bincount(features.ravel(), np.repeat(error[:, k], 3), minlength=SHAPES)
                          for k in range(LABELS)], axis=1)
        links = truth[chain[:, 0]].T @ error[chain[:, 1]] + error[chain[:, 0]].T @ truth[chain[:, 1]]
        steps = [unary + decay * (model.unary - Model().unary) / len(labels), links, float((error * near).sum())]
        pace = [p + s * s for p, s in zip(pace, steps)]
        model.unary = model.unary - rate * steps[0] / np.sqrt(pace[0])
        model.chain = model.chain - rate * steps[1] / np.sqrt(pace[1])
        model.skip = max(0.0, model.skip - rate * steps[2] / pace[2] ** 0.5)
    return model


def fit_on(docs: DataFrame, text: str = "text", key: str = "doc_id", most: int = 8000) -> Model:
    """Fits the field on at most about ``most`` documents, chosen by a hash of ``key``."""
    total = docs.count()
    rows = docs.filter(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) < min(1, most / max(1, total)) * (1 << 20))
    rows = rows.filter((F.length(text) <= SAMPLE_CHARS) & F.col(text).rlike("[0-9@]")).select(text).limit(most)
    return fit(rows.toArrow().column(0).to_pylist())


def spans_of(texts: pa.Array, model: Model, sure: float = SURE) -> dict[int, tuple[list[Span], list[Span]]]:
    """By the number of each text that has any: the patterns' spans and those that only the field finds."""
    raw, offsets = text_bytes(texts)
    marks = np.concatenate([[0], np.cumsum(_HAS[raw])])
    graph, out = Field(), {}
    for k in np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]]).tolist():
        text = texts[k].as_py()
        out[k] = pattern_spans(text), []
        graph.add(k, text)
    if graph.spans:
        chance = model.marginals(graph)
        label = chance.argmax(axis=1)
        for at in np.flatnonzero((label > 0) & (chance.max(axis=1) >= sure)).tolist():
            number, start, end = graph.spans[at]
            base, more = out[number]
            if not any(a < end and start < b for _, a, b in base):
                more.append((int(label[at]) - 1, start, end))
    return out


def find(docs: DataFrame, model: Model, text: str = "text", carry=None) -> DataFrame:
    """Adds ``personal``: spans with kind, start, end (code points) and whether a pattern found them.

    They are sorted by kind as in ``KINDS`` and then by start.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array):
        found = spans_of(texts, shared.value)
        rows = [[]] * len(texts)
        for k, (base, more) in found.items():
            rows[k] = [{"kind": KINDS[kind], "start": a, "end": b, "pattern": own}
                       for kind, a, b, own in sorted([(*s, True) for s in base] + [(*s, False) for s in more])]
        return [rows]

    return annotate(docs, text, "personal ARRAY<STRUCT<kind: STRING, start: INT, end: INT, pattern: BOOLEAN>>",
                    compute, carry)


def mask(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind, as in ``<email>``; texts without personal data stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array):
        found = {k: sorted(base + more, key=lambda s: s[1:]) for k, (base, more) in spans_of(texts, shared.value).items()}
        changed = {k: _masked(texts[k].as_py(), spans) for k, spans in found.items() if spans}
        if not changed:
            return [texts.cast(pa.string())]
        return [[changed.get(k, value) for k, value in enumerate(texts.to_pylist())]]

    return annotate(docs, text, f"`{text}` STRING", compute).select(*(F.col(f"`{c}`") for c in docs.columns))


def _masked(text: str, spans: list[Span]) -> str:
    """Overlapping spans become one, named after the first."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
