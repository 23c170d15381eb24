"""Personal data: fixed patterns, and a conditional random field for looser forms.

The patterns find addresses and numbers written in full. The random field
labels the words of a text by their shape (``+9``, ``(9)``, ``9-9``, ``x.9@x9.x.x``)
and their neighbours' shapes. It finds what is written in a similar way but
escapes the patterns, such as a phone number without its country code, and
secrets, which have no fixed form: access keys and tokens that a text sets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.labelled_lines import LABELLED_LINES
from shelfscope.llm.patterns import KINDS, matches
from shelfscope.llm.text_blocks import struct_array, text_blocks

#: What the random field tells apart: the kinds that have patterns, then those without.
LABELS = (*KINDS, "secret")
SECRET = LABELS.index("secret")
SECRET_PART = re.compile(r"[A-Za-z0-9_+/=-]+")

#: Character classes: 0 white space, 1 lower case or other letter, 2 upper case, 3 digit, then one per mark, then other.
MARKS = "@.-+(),:;/='\""
OTHER = 4 + len(MARKS)
AT_SIGN = 4 + MARKS.index("@")
DIGIT_STEPS = [1, 4, 5, 8, 12, 16, 20]      # word features: how many digits, by these lower bounds
SEQUENCE_WORDS = 64
EDGE_MARKS = " \t\r\f\v.,:;!?'\"()"

FIELDS = {**{f"n_{kind}": pa.int64() for kind in KINDS}, "base_sha256": pa.string(), "spans": pa.string()}
SCHEMA = "struct<n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string>"


@dataclass
class ShapeModel:
    """Weights of the random field: label 0 is ordinary text, 1 + k is ``LABELS[k]``."""

    shapes: np.ndarray      # sorted hashes of the known shapes; the row after the last is for unknown ones
    own: np.ndarray         # (shape, label), as are the next two
    before: np.ndarray
    after: np.ndarray
    marks: np.ndarray       # (digit step: of words without letters, with letters, with an at sign; label)
    moves: np.ndarray       # (label, next label)

    def weights(self) -> list[np.ndarray]:
        return [self.own, self.before, self.after, self.marks, self.moves]


@dataclass
class _Words:
    """The words of several texts, with the sequences in which they are labelled."""

    start: np.ndarray       # code points in the joined text
    end: np.ndarray
    shape: np.ndarray
    marks: np.ndarray       # number of the digit step among those of ShapeModel.marks
    firsts: np.ndarray      # first word of each sequence


def _class_table() -> np.ndarray:
    table = np.full(0x3000, OTHER, np.uint8)
    for code in range(len(table)):
        char = chr(code)
        if char.isspace():
            table[code] = 0
        elif "0" <= char <= "9":
            table[code] = 3
        elif char.isalpha():
            table[code] = 2 if char.isupper() else 1
        elif char in MARKS:
            table[code] = 4 + MARKS.index(char)
    return table


class _Splitter:
    """Splits joined texts into words and hashes the shape of each."""

    def __init__(self):
        self.table = _class_table()
        self.factors = np.random.default_rng(11).integers(1, 1 << 63, 32, dtype=np.uint64) * 2 + 1
        self.plain = np.uint64(1) * self.factors[0]

    def split(self, text: str) -> _Words:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.table[np.minimum(codes, len(self.table) - 1)]
        kind[codes >= len(self.table)] = 1
        before = np.concatenate([[np.uint8(0)], kind[:-1]]) if len(kind) else kind
        runs = np.flatnonzero((kind != before) & (kind != 0))
        first = np.flatnonzero(before[runs] == 0)           # the run that begins each word
        if not len(first):
            none = np.empty(0, np.int64)
            return _Words(none, none, none.astype(np.uint64), none, none)
        start = runs[first]
        end = np.flatnonzero((kind == 0) & (before != 0))
        end = np.append(end, len(kind)) if len(end) < len(start) else end
        place = np.arange(len(runs)) - np.repeat(first, np.diff(first, append=len(runs)))
        shape = np.add.reduceat(kind[runs].astype(np.uint64) * self.factors[place % 32], first)
        so_far = np.concatenate([[0], np.cumsum(kind == 3)])
        marks = np.searchsorted(DIGIT_STEPS, so_far[end] - so_far[start], side="right")
        letters = np.add.reduceat((kind[runs] == 1) | (kind[runs] == 2), first, dtype=np.int64) > 0
        at_sign = np.add.reduceat(kind[runs] == AT_SIGN, first, dtype=np.int64) > 0
        marks += (len(DIGIT_STEPS) + 1) * np.where(at_sign, 2, letters)
        line = np.searchsorted(np.flatnonzero(codes == 10), start)
        new_line = np.diff(line, prepend=-1) != 0
        in_line = np.arange(len(line)) - np.maximum.accumulate(np.where(new_line, np.arange(len(line)), 0))
        plain = shape == self.plain
        cut = (in_line % SEQUENCE_WORDS == 0) & plain & np.concatenate([[False], plain[:-1]])
        return _Words(start, end, shape, marks, np.flatnonzero(new_line | cut))


def _scores(model: ShapeModel, words: _Words) -> np.ndarray:
    """(word, label) scores from the shapes of a word and its neighbours in the sequence."""
    known = _known(model.shapes, words.shape)
    before, after = _neighbours(known, words.firsts, len(model.shapes) + 1)
    return model.own[known] + model.before[before] + model.after[after] + model.marks[words.marks]


def _known(shapes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = np.searchsorted(shapes, hashes)
    return np.where(shapes[np.minimum(at, len(shapes) - 1)] == hashes, at, len(shapes))


def _neighbours(known: np.ndarray, firsts: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    before, after = np.roll(known, 1), np.roll(known, -1)
    before[firsts] = edge
    after[np.append(firsts[1:], len(known)) - 1] = edge
    return before, after


def _steps(firsts: np.ndarray, n_words: int) -> Iterator[np.ndarray]:
    """The words at place 0, 1, ... of all sequences; longer sequences come first in each."""
    lengths = np.diff(firsts, append=n_words)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], -lengths[order]
    for place in range(-lengths[0] if len(lengths) else 0):
        yield firsts[:np.searchsorted(lengths, -place)] + place


def viterbi(scores: np.ndarray, moves: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The best label of each word, over all sequences at once."""
    steps = list(_steps(firsts, len(scores)))
    came = np.zeros(scores.shape, np.int8)
    best = scores.copy()
    for last, here in zip(steps, steps[1:]):
        paths = best[last[:len(here)], :, None] + moves
        came[here] = paths.argmax(axis=1)
        best[here] += paths.max(axis=1)
    labels = np.zeros(len(scores), np.int8)
    for place in range(len(steps) - 1, -1, -1):
        here = steps[place]
        longer = len(steps[place + 1]) if place + 1 < len(steps) else 0
        labels[here[longer:]] = best[here[longer:]].argmax(axis=1)
        if longer:
            follow = steps[place + 1]
            labels[here[:longer]] = came[follow, labels[follow]]
    return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(texts: list[str], spans: list[list[tuple[int, int, int]]], rounds: int = 150,
          penalty: float = 0.1) -> ShapeModel:
    """Fit the random field to labelled texts by gradient steps on the penalised likelihood.

    ``spans`` lists ``(kind, start, end)`` per text. Without any labelled text
    the model labels everything as ordinary.
    """
    text = "\n".join(texts)
    words = _Splitter().split(text)
    labels = np.zeros(len(words.start), np.int64)
    offset = 0
    for own, marked in zip(texts, spans):
        for kind, start, end in marked:
            labels[np.searchsorted(words.end, offset + start, side="right"):
                   np.searchsorted(words.start, offset + end)] = kind + 1
        offset += len(own) + 1
    n = len(LABELS) + 1
    shapes, times = np.unique(words.shape, return_counts=True)
    shapes = shapes[times > 1] if (times > 1).any() else np.zeros(1, np.uint64)     # rare ones teach the unknown
    model = ShapeModel(shapes, *[np.zeros((len(shapes) + 2, n)) for _ in range(3)],
                       np.zeros((3 * len(DIGIT_STEPS) + 3, n)), np.zeros((n, n)))
    model.own[:, 0] += 1.0
    if not len(labels):
        return model
    known = _known(shapes, words.shape)
    features = [known, *_neighbours(known, words.firsts, len(shapes) + 1), words.marks]
    steps = list(_steps(words.firsts, len(labels)))
    later = np.setdiff1d(np.arange(len(labels)), words.firsts)
    truth = np.eye(n)[labels]
    seen_moves = np.zeros((n, n))
    np.add.at(seen_moves, (labels[later - 1], labels[later]), 1)
    mean, spread = [[np.zeros_like(w) for w in model.weights()] for _ in range(2)]
    for step in range(1, rounds + 1):
        chance, moved = _marginals(_scores(model, words), model.moves, steps)
        gradients = []
        for feature, weight in zip(features, model.weights()):
            gradients.append(np.column_stack([np.bincount(feature, miss, len(weight)) for miss in (truth - chance).T]))
        gradients.append(seen_moves - moved)
        for weight, gradient, m, s in zip(model.weights(), gradients, mean, spread):
            gradient -= penalty * weight
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient ** 2 - s)
            weight += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def _marginals(scores: np.ndarray, moves: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected counts of each move between labels."""
    forth, back = scores.copy(), np.zeros_like(scores)
    for last, here in zip(steps, steps[1:]):
        forth[here] += _log_sum(forth[last[:len(here)], :, None] + moves, 1)
    for last, here in reversed(list(zip(steps, steps[1:]))):
        back[last[:len(here)]] = _log_sum(moves + (scores[here] + back[here])[:, None, :], 2)
    total = _log_sum(forth + back, 1)[:, None]
    moved = np.zeros_like(moves)
    for last, here in zip(steps, steps[1:]):
        last = last[:len(here)]
        moved += np.exp(forth[last, :, None] + moves + (scores[here] + back[here])[:, None, :]
                        - total[here][:, :, None]).sum(axis=0)
    return np.exp(forth + back - total), moved


def read_labelled(lines: list[str]) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    """Texts and their spans from lines that mark personal data as ``[kind data]``."""
    texts, spans = [], []
    for line in lines:
        text, own = "", []
        for before, kind, data in re.findall(r"(.*?)(?:\[(\w+) ([^]]+)\]|$)", line):
            text += before + data
            if kind:
                own.append((LABELS.index(kind), len(text) - len(data), len(text)))
        texts.append(text)
        spans.append(own)
    return texts, spans


@cache
def default_model() -> ShapeModel:
    """The random field trained on the package's own labelled lines."""
    return train(*read_labelled(LABELLED_LINES))


def find_private_data(text: Column, model: ShapeModel | None = None) -> Column:
    """Counts of pattern finds, a digest of them, and all spans as ``kind:start:end`` text.

    Spans are listed by kind, then start, and joined by commas. The random
    field adds spans that touch no pattern match, valid or not, so it never
    overrules a failed check digit; only a secret may hold digits that look
    like a failed match. Null texts count as empty.
    """
    model = model or default_model()

    @F.arrow_udf(SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = _Splitter()
        for texts in batches:
            rows = [_row(*found) for block in text_blocks(texts) for found in _find(_decoded(block), model, splitter)]
            yield struct_array(dict(zip(FIELDS, zip(*rows) if rows else [[]] * len(FIELDS))), FIELDS)

    return search.asNondeterministic()(text)


def mask_private_data(text: Column, model: ShapeModel | None = None) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``; null stays null."""
    model = model or default_model()

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = _Splitter()
        for texts in batches:
            masked = []
            for block in text_blocks(texts):
                block = _decoded(block)
                masked += [_masked(t, base + more) for t, (base, more) in zip(block, _find(block, model, splitter))]
            yield pa.array(masked, pa.string(), mask=np.asarray(texts.is_null()))

    return mask(text)


def _decoded(texts: list[bytes]) -> list[str]:
    return [t.decode("utf-8", "replace") for t in texts]


def _find(texts: list[str], model: ShapeModel, splitter: _Splitter) -> list[tuple[list, list]]:
    """Per text the spans of valid pattern matches and those that the random field adds."""
    words = splitter.split("\n".join(texts))
    labels = viterbi(_scores(model, words), model.moves, words.firsts)
    marked = np.flatnonzero(labels)
    found = [matches(text) for text in texts]
    added: list[list] = [[] for _ in texts]
    if len(marked):
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        joined = (np.diff(marked) == 1) & (np.diff(labels[marked]) == 0) & ~np.isin(marked[1:], words.firsts)
        firsts = marked[np.concatenate([[True], ~joined])]
        lasts = marked[np.concatenate([~joined, [True]])]
        for first, last in zip(firsts, lasts):
            doc = int(np.searchsorted(offsets, words.start[first], side="right")) - 1
            start, end = int(words.start[first] - offsets[doc]), int(words.end[last] - offsets[doc])
            body = texts[doc][start:end]
            start += len(body) - len(body.lstrip(EDGE_MARKS.replace("(", "")))
            end -= len(body) - len(body.rstrip(EDGE_MARKS))
            kind = int(labels[first]) - 1
            if kind == SECRET:      # only the longest part without marks is the secret
                start, end = max((m.span() for m in SECRET_PART.finditer(texts[doc], start, end)), default=(0, 0),
                                 key=lambda span: span[1] - span[0])
            if start < end and not any(s < end and start < e and (valid or kind != SECRET) for _, s, e, valid in found[doc]):
                added[doc].append((kind, start, end))
    return [([m[:3] for m in base if m[3]], more) for base, more in zip(found, added)]


def _row(base: list, added: list) -> tuple:
    counts = [sum(kind == k for kind, *_ in base) for k in range(len(KINDS))]
    return (*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + added)))


def _listed(spans: list) -> str:
    return ",".join(f"{LABELS[kind]}:{start}:{end}" for kind, start, end in spans)


def _masked(text: str, spans: list) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"[{LABELS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
