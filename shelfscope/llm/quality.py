"""Quality rules: word counts, repetition and how well a public vocabulary fits the text.

A subword vocabulary built on natural language splits ordinary prose into long,
varied pieces. Encoded data, broken character sets and template repeats give
short pieces, single bytes or few distinct pieces, so three figures per text
separate them from prose: letters and digits per token, the share of
byte-fallback tokens and the entropy of the token distribution. Punctuation
spends tokens without adding letters, so decorated text scores low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import ranges, read_vocabulary, struct_array, sums, text_blocks

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
VOCABULARY = "piece_bpe_32k.model"
#: Words remembered per task before the memory of them is started anew.
#: Words of texts without spaces can be very long, so their tokens are limited too.
REMEMBERED_WORDS, REMEMBERED_TOKENS = 100_000, 1_000_000


@dataclass(frozen=True)
class Band:
    """Accepted figures of one language; a text outside any bound is rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Entropy is in bits per token. Texts in languages without a band of their own get OTHER_BAND.
BANDS = {
    "en": Band(1.8, 8.0, 0.05, 3.5),
    "de": Band(1.85, 8.0, 0.05, 3.5),
    "fr": Band(1.65, 8.0, 0.05, 3.5),
    "es": Band(1.6, 8.0, 0.05, 3.5),
}
OTHER_BAND = Band(0.5, 10.0, 0.5, 3.0)

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "n_tokens": pa.int64(),
    "chars_per_token": pa.float64(), "byte_share": pa.float64(), "token_entropy": pa.float64(), "kept": pa.bool_(),
}
SCHEMA = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "base_failed:boolean,n_tokens:bigint,chars_per_token:double,byte_share:double,token_entropy:double,"
          "kept:boolean>")


def quality_rules(text: Column, lang: Column, vocabulary_dir: str | None = None,
                  bands: dict[str, Band] | None = None, other: Band = OTHER_BAND) -> Column:
    """A struct of quality figures and the verdict ``kept`` for each text.

    ``base_failed``: under 50 words, or over half the words lie in 3-word
    sequences that occur twice or more in the text. ``kept``: not failed, and
    the vocabulary's figures lie inside the language's band. Null and empty
    texts have no words: they fail, with figures of 0. Figures refer to words
    only, so spacing does not change them.
    """
    model = read_vocabulary(vocabulary_dir, VOCABULARY)
    limits = BANDS if bands is None else bands

    @F.arrow_udf(SCHEMA)
    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        meter = _Meter(model)
        for texts, langs in batches:
            blocks = [meter.measure(block) for block in text_blocks(texts)]
            figures = {k: np.concatenate([b[k] for b in blocks]) if blocks else [] for k in FIELDS if k != "kept"}
            figures["kept"] = _verdicts(figures, langs.to_pylist(), limits, other)
            yield struct_array(figures, FIELDS)

    return measure.asNondeterministic()(text, lang)     # else a filter on the result would run it twice


def _verdicts(figures: dict, langs: list, bands: dict[str, Band], other: Band) -> np.ndarray:
    own = [bands.get(lang, other) for lang in langs]
    low, high, byte_share, entropy = np.array(
        [(b.min_chars_per_token, b.max_chars_per_token, b.max_byte_share, b.min_entropy) for b in own],
        dtype=float).reshape(-1, 4).T
    fertility = np.asarray(figures["chars_per_token"], dtype=float)
    return (~np.asarray(figures["base_failed"], dtype=bool) & (fertility >= low) & (fertility <= high)
            & (np.asarray(figures["byte_share"]) <= byte_share) & (np.asarray(figures["token_entropy"]) >= entropy))


class _Codes(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word):
        self[word] = code = len(self)
        return code


class _Meter:
    """Measures blocks of texts; a word is split into tokens once and then remembered."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.encoder.get_piece_size()
        self.is_byte = np.array([self.encoder.is_byte(i) for i in range(self.size)])
        self._forget()

    def _forget(self):
        self.codes = _Codes()
        self.tokens = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.chars = np.empty(0, np.int64)
        self.letters = np.empty(0, np.int64)

    def _learn(self):
        """Encode the words numbered since the last call."""
        fresh = list(islice(self.codes, len(self.starts), None))
        if not fresh:
            return
        words = [w.decode("utf-8", "replace") for w in fresh]
        encoded = self.encoder.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.tokens = np.concatenate([self.tokens, flat])
        chars = np.fromiter(map(len, words), np.int64, len(words))
        marks = np.array([0 if w.isalnum() else sum(not c.isalnum() for c in w) for w in words], np.int64)
        self.chars = np.concatenate([self.chars, chars])
        self.letters = np.concatenate([self.letters, chars - marks])

    def measure(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        if len(self.codes) > REMEMBERED_WORDS or len(self.tokens) > REMEMBERED_TOKENS:
            self._forget()
        split = [t.split() for t in texts]          # bytes split at ASCII white space only
        counts = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        self._learn()
        doc = np.repeat(np.arange(len(texts)), counts)
        repeats = sums(_in_repeated_windows(codes, doc), counts)
        token_counts = self.lengths[codes]
        tokens = self.tokens[ranges(self.starts[codes], token_counts)]
        n_tokens = sums(token_counts, counts)
        n_bytes = sums(self.is_byte[tokens], n_tokens)
        some = np.maximum(n_tokens, 1)
        return {
            "n_words": counts, "word_chars": sums(self.chars[codes], counts),
            "n_symbols": np.array([sum(t.count(c) for c in SYMBOLS) for t in texts], np.int64),
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts], np.int64),
            "n_repeat_words": repeats, "base_failed": (counts < 50) | (100 * repeats > 50 * counts),
            "n_tokens": n_tokens, "chars_per_token": sums(self.letters[codes], counts) / some, "byte_share": n_bytes / some,
            "token_entropy": _entropy(tokens, n_tokens, self.size),
        }


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _in_repeated_windows(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which words lie in a 3-word window that occurs twice or more in their own text."""
    covered = np.zeros(len(codes), bool)
    if len(codes) < 4:
        return covered
    _, pair = np.unique(codes[:-1] << 32 | codes[1:], return_inverse=True)
    windows = pair[:-1] << 32 | codes[2:]
    at = np.flatnonzero(doc[:-2] == doc[2:])
    at = at[np.argsort(windows[at], kind="stable")]     # equal windows of a text are neighbours now
    same = (windows[at[1:]] == windows[at[:-1]]) & (doc[at[1:]] == doc[at[:-1]])
    starts = np.concatenate([at[1:][same], at[:-1][same]])
    for shift in range(3):
        covered[starts + shift] = True
    return covered


def _entropy(tokens: np.ndarray, n_tokens: np.ndarray, size: int) -> np.ndarray:
    """Bits per token of each text's own token distribution."""
    keys = np.sort(np.repeat(np.arange(len(n_tokens)), n_tokens) * size + tokens)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    doc = keys[first] // size
    share = times / n_tokens[doc]
    return np.bincount(doc, -share * np.log2(share), len(n_tokens))
