"""Personal data in texts: patterns, extended by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. They miss what
stands beside a disturbing neighbour, such as two card numbers in a row, or lacks
a part, such as a phone number's country code. A conditional random field over the
tokens that hold a digit or an at sign finds more: neighbouring tokens influence
each other, and so do distant tokens that are repeated or of the same shape, so that
entities of one form are labelled alike throughout a document. Loopy belief
propagation gives each token's label. What the patterns found always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import fixed_sample
from tidemark.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
_NAME = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: A match can only begin where a run of name characters, or of digits, does: so long runs are read once.
_FRESH_EMAIL = re.compile(f"(?<!{_NAME}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]\S*")
#: Most digits that one card or phone number has.
_MOST_DIGITS = {"card": 19, "phone": 15}
_STEPS = 12


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    base: bool


class FieldModel(NamedTuple):
    """Log potentials: of a token's features, of neighbouring tokens and of tokens of one shape."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class _Token(NamedTuple):
    start: int
    end: int
    shape: str
    features: tuple[float, ...]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[re.Match]:
    """E-mail addresses from left to right; the next one may begin right behind the last."""
    at = 0
    while found := _EMAIL.match(text, at) or _FRESH_EMAIL.search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; positions count code points."""
    found = [(0, m) for m in _emails(text)] if "@" in text else []
    if _HINT.search(text):
        found += [(1, m) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [(2, m) for m in _CARD.finditer(text)
                  if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(3, m) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return [Span(kind, m.start(), m.end(), True) for kind, m in found]


def _tokens(text: str) -> list[_Token]:
    """Runs of visible characters with a digit or an at sign, without the punctuation around them."""
    tokens = []
    for hint in _HINT.finditer(text):
        start, end = hint.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if start == end:
            continue
        word = text[start:end]
        count = len(_digits(word))
        letters = sum(c.isalpha() for c in word)
        mail = "@" in word and any(_emails(word))
        address = bool(_IP.fullmatch(word)) and _is_ip(word)
        card = letters == 0 and 16 <= count <= 19 and luhn(_digits(word))
        sizes = [a <= count <= b for a, b in ((0, 0), (1, 3), (4, 7), (8, 11), (12, 15), (16, 19))]
        tokens.append(_Token(start, end, re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", word)), (
            1.0, *map(float, (*sizes, count > 19, mail, "@" in word, address, word.count(".") == 3, card,
                              word[0] == "+", "(" in word, "-" in word, letters > 0, letters > count)))))
    return tokens


def _edges(text: str, tokens: list[_Token]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of tokens with only space between them, and of tokens of one shape.

    A token is paired with the previous one of its shape, so pairs grow with the text. Pairs with only
    space between them are not repeated among those of one shape.
    """
    near = [(k, k + 1) for k, (a, b) in enumerate(zip(tokens, tokens[1:]))
            if b.start - a.end <= 8 and not any(c.isalnum() for c in text[a.end:b.start])]
    beside = set(near)
    last: dict[str, int] = {}
    again = []
    for k, token in enumerate(tokens):
        if token.shape in last and (last[token.shape], k) not in beside:
            again.append((last[token.shape], k))
        last[token.shape] = k
    return near, again


def _graph(texts: list[str]) -> tuple[list[list[_Token]], np.ndarray, np.ndarray, np.ndarray]:
    """Tokens by text, all features, and the near and alike pairs over all texts' tokens."""
    tokens = [_tokens(t) for t in texts]
    near, again, first = [], [], 0
    for text, own in zip(texts, tokens):
        a, b = _edges(text, own)
        near += [(first + i, first + j) for i, j in a]
        again += [(first + i, first + j) for i, j in b]
        first += len(own)
    features = np.array([t.features for own in tokens for t in own], float)
    return tokens, features, np.array(near, int).reshape(-1, 2), np.array(again, int).reshape(-1, 2)


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(-1, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(-1, keepdims=True)))[..., 0]


def _outer(model: FieldModel, features: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Scores by label, with an ordinary word (label 0) on each side that has no token beside it."""
    scores = features @ model.unary
    before, after = np.ones(len(scores), bool), np.ones(len(scores), bool)
    before[near[:, 1]] = after[near[:, 0]] = False
    return scores + before[:, None] * model.chain[0] + after[:, None] * model.chain[:, 0]


def label_marginals(model: FieldModel, features: np.ndarray, near: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Probability of each label for each token, by loopy belief propagation."""
    scores = _outer(model, features, near)
    source = np.concatenate([near[:, 0], near[:, 1], again[:, 0], again[:, 1]])
    target = np.concatenate([near[:, 1], near[:, 0], again[:, 1], again[:, 0]])
    pair = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in (
        (model.chain, near), (model.chain.T, near), (model.skip, again), (model.skip.T, again))])
    n, m = len(near), len(again)
    back = np.concatenate([np.arange(n) + n, np.arange(n), np.arange(m) + 2 * n + m, np.arange(m) + 2 * n])
    sent = np.zeros((len(source), scores.shape[1]))
    for _ in range(_STEPS if len(source) else 0):
        belief = scores.copy()
        np.add.at(belief, target, sent)
        new = _log_sum((belief[source] - sent[back])[:, None, :] + pair.transpose(0, 2, 1))
        sent = 0.5 * sent + 0.5 * (new - _log_sum(new)[:, None])
    np.add.at(scores, target, sent)
    return np.exp(scores - _log_sum(scores)[:, None])


def fit_field(docs: DataFrame, sample: int = 3000, steps: int = 400, penalty: float = 1e-3) -> FieldModel:
    """Train on what the patterns find in at most ``sample`` texts with a digit or at sign.

    Those with the smallest hash of their doc_id are taken. Potentials maximise the
    pseudo-likelihood: each token's label given its features and the labels of the
    tokens it is paired with.
    """
    hinted = docs.where(F.col("text").rlike("[0-9@]"))
    chosen = F.broadcast(fixed_sample(hinted, sample, salt="personal data"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens, features, near, again = _graph([text])
                label = np.zeros(len(tokens[0]), np.int8)
                for span in pattern_spans(text):
                    for k, token in enumerate(tokens[0]):
                        if token.start < span.end and span.start < token.end:
                            label[k] = span.kind + 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": [doc_id], "features": [features.astype(np.float32).tobytes()],
                    "label": [label.tobytes()], "near": [near.tobytes()], "again": [again.tobytes()]})

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").where("text IS NOT NULL").mapInArrow(
        read, "doc_id long, features binary, label binary, near binary, again binary").collect())
    rows = sorted((r for r in rows if r.label), key=lambda r: (r.doc_id, r.features))
    width, labels = len(_tokens("1")[0].features), len(KINDS) + 1
    unary, chain, skip = np.zeros((width, labels)), np.zeros((labels, labels)), np.zeros((labels, labels))
    if not rows:
        unary[0, 0] = 5.0
        return FieldModel(unary, chain, skip)
    x = np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, width) for r in rows]).astype(float)
    y = np.concatenate([np.frombuffer(r.label, np.int8) for r in rows])
    firsts = np.cumsum([0] + [len(r.label) for r in rows])
    near, again = (np.concatenate([np.frombuffer(r[name], int).reshape(-1, 2) + first
                                   for r, first in zip(rows, firsts)]) for name in ("near", "again"))
    truth = np.eye(labels)[y]
    before, after, alike = np.eye(labels)[np.zeros(len(y), int)], np.eye(labels)[np.zeros(len(y), int)], 0 * truth
    before[near[:, 1]], after[near[:, 0]] = truth[near[:, 0]], truth[near[:, 1]]
    np.add.at(alike, again[:, 0], truth[again[:, 1]])
    np.add.at(alike, again[:, 1], truth[again[:, 0]])
    rate = 1.0
    for _ in range(steps):
        scores = x @ unary + before @ chain + after @ chain.T + alike @ skip
        miss = (np.exp(scores - _log_sum(scores)[:, None]) - truth) / len(y)
        unary -= rate * (x.T @ miss + penalty * unary)
        chain -= rate * (before.T @ miss + (after.T @ miss).T + penalty * chain)
        both = alike.T @ miss
        skip -= rate * ((both + both.T) / 2 + penalty * skip)
    return FieldModel(unary, chain, skip)


def _joined(text: str, tokens: list[_Token], kinds: np.ndarray) -> Iterator[Span]:
    """One span for neighbouring tokens of a kind, as far as they can be one card or phone number."""
    open_span: Span | None = None
    for token, kind in zip(tokens, kinds):
        if open_span and kind == open_span.kind and KINDS[kind] in _MOST_DIGITS:
            between = text[open_span.end:token.start]
            whole = len(_digits(text[open_span.start:token.end]))
            if len(between) <= 3 and not between.strip(" ().-") and whole <= _MOST_DIGITS[KINDS[kind]]:
                open_span = open_span._replace(end=token.end)
                continue
        if open_span:
            yield open_span
        open_span = Span(int(kind), token.start, token.end, False) if kind >= 0 else None
    if open_span:
        yield open_span


def find_spans(texts: list[str], model: FieldModel, least: float = 0.5) -> list[list[Span]]:
    """All spans of each text by kind and start; those of the field overlap none of the patterns'."""
    spans = [pattern_spans(t) for t in texts]
    tokens, features, near, again = _graph(texts)
    if not len(features):
        return spans
    chance = label_marginals(model, features, near, again)
    kinds = np.where(chance[:, 1:].max(1) >= least, chance[:, 1:].argmax(1), -1)
    first = 0
    for k, own in enumerate(tokens):
        here = kinds[first:first + len(own)]
        first += len(own)
        if (here >= 0).any():
            taken = np.zeros(len(texts[k]) + 1, bool)
            for s in spans[k]:
                taken[s.start:s.end] = True
            free = [(t, kind) for t, kind in zip(own, here) if not taken[t.start:t.end].any()]
            added = list(_joined(texts[k], [t for t, _ in free], np.array([kind for _, kind in free], int)))
            spans[k] = sorted(spans[k] + added)
    return spans


def personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """doc_id and ``spans``: array of (kind, start, end, base), by kind in the order of KINDS, then start.

    Positions count code points; ``end`` is exclusive. ``base`` marks what the
    patterns found. A null or empty text has no spans.
    """
    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,base:boolean>>"

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("base", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                found = find_spans([t or "" for t in part.to_pylist()], model)
                spans = pa.array([[s._asdict() | {"kind": KINDS[s.kind]} for s in own] for own in found], kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def redacted(docs: DataFrame, model: FieldModel) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind that starts first.
    Texts without personal data, null and empty texts stay as they are.
    """

    def replace(text: str, spans: list[Span]) -> str:
        parts, end = [], 0
        for span in sorted(spans, key=lambda s: (s.start, -s.end)):
            if span.start >= end:
                parts += [text[end:span.start], f"[{KINDS[span.kind].upper()}]"]
            end = max(end, span.end)
        return "".join(parts) + text[end:]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for first, part in text_slices(batch.column(at)):
                texts = part.to_pylist()
                spans = find_spans([t or "" for t in texts], model)
                new = pa.array([replace(t, s) if s else t for t, s in zip(texts, spans)], part.type)
                yield batch.slice(first, len(part)).set_column(at, batch.schema.field(at), new)

    return docs.mapInArrow(clean, docs.schema)
