"""Toxicity by compression: does a text shrink more once toxic language is known?

Two Zstandard dictionaries are trained, one on ordinary text and one on the
words that only toxic texts use. Each window of a text is compressed with the
ordinary dictionary alone and with both. The bytes that the second saves tell
toxic windows from ordinary ones, also where a word has an ending that the
labelled texts don't have. Words that are common in ordinary text say nothing
about toxicity and are left out of the windows.

A text is toxic if all its windows together are, or if some stretch of it is by
itself, however much clean text stands around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import text_blocks

WINDOW_WORDS = 8
ORDINARY_BYTES, TOXIC_BYTES = 128 << 10, 8 << 10
LEVEL = 19
#: Savings per window are counted from the least to the most bytes told apart.
LEAST, MOST = -4, 14
#: What ends the header of a trained dictionary: its three first offsets.
HEADER_END = b"\x01\0\0\0\x04\0\0\0\x08\0\0\0"
#: The share of ordinary texts whose worst stretch sets the bar for stretches.
ORDINARY_STRETCHES = 0.998
#: A text is called toxic from this score on.
CALLED_TOXIC = 0.7


@dataclass
class ToxicityModel:
    common: frozenset[bytes]    # words left out of the windows
    ordinary: bytes             # dictionaries
    both: bytes
    evidence: np.ndarray        # log likelihood ratio by bytes saved in a window
    threshold: float            # sum of evidence from which a text is called toxic
    stretch_threshold: float    # the same for the stretch of windows with the most evidence


class _Scorer:
    """Compresses the windows of texts with both dictionaries."""

    def __init__(self, common: frozenset[bytes], ordinary: bytes, both: bytes):
        self.common = common
        self.ordinary, self.both = _compressor(ordinary), _compressor(both)

    def savings(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes saved in each window, shifted to start at 0, and the number of windows of each text."""
        windows = [_windows(text, self.common) for text in texts]
        counts = np.array([len(own) for own in windows], np.int64)
        saved = np.array([len(self.ordinary(w)) - len(self.both(w)) for own in windows for w in own], np.int64)
        return saved.clip(LEAST, MOST) - LEAST, counts


def _compressor(dictionary: bytes):
    import zstandard as zstd

    settings = zstd.ZstdCompressionParameters.from_level(
        LEVEL, source_size=256, dict_size=len(dictionary), format=zstd.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_dict_id=False, write_checksum=False)
    known = zstd.ZstdCompressionDict(dictionary)
    known.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=known, compression_params=settings).compress


def _windows(text: bytes, common: frozenset[bytes] = frozenset()) -> list[bytes]:
    words = [word for word in text.split() if word not in common]
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


def train(texts: list[bytes], toxic: list[bool]) -> ToxicityModel | None:
    """Fit dictionaries to two thirds of the labelled texts, and evidence and threshold to the rest.

    Returns None if the texts of either kind are too few to learn from.
    """
    bad = [text for text, label in zip(texts, toxic) if label]
    good = [text for text, label in zip(texts, toxic) if not label]
    if min(len(bad), len(good)) < 6:
        return None
    bad, bad_rest = bad[len(bad) // 3:], bad[:len(bad) // 3]
    good, good_rest = good[len(good) // 3:], good[:len(good) // 3]
    times = Counter(word for text in good for word in text.split())
    common = frozenset(word for word, n in times.items() if n > 1)
    texts_with = Counter(word for text in bad for word in set(text.split()) if word not in times)
    telling = [b" " + word + b" " for text in bad for word in text.split() if texts_with[word] > 2]
    rare, every = ([w for text in good for w in _windows(text, left_out)] for left_out in (common, frozenset()))
    header, content = _dictionary(rare if sum(map(len, rare)) > ORDINARY_BYTES else every, ORDINARY_BYTES, 64)
    _, more = _dictionary(telling, TOXIC_BYTES, 32)
    if not header or not more:
        return None
    dictionaries = header + content, header + more + content
    scorer = _Scorer(common, *dictionaries)
    (bad_saved, bad_counts), (good_saved, good_counts) = scorer.savings(bad_rest), scorer.savings(good_rest)
    shares = [(np.bincount(saved, minlength=MOST - LEAST + 1) + 1.0) / (len(saved) + MOST - LEAST + 1)
              for saved in (bad_saved, good_saved)]
    evidence = np.log(shares[0] / shares[1])
    (bad_total, _), (good_total, good_stretch) = (
        _totals(evidence, *own) for own in ((bad_saved, bad_counts), (good_saved, good_counts)))
    # A stretch is chosen from many, so it has to go beyond what nearly all ordinary texts reach.
    return ToxicityModel(common, *dictionaries, evidence, _threshold(bad_total, good_total),
                         float(np.quantile(good_stretch, ORDINARY_STRETCHES)) + 1.0)


def _totals(evidence: np.ndarray, saved: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of evidence over all windows of each text, and over its most toxic stretch."""
    ends = np.concatenate([[0.0], np.cumsum(evidence[saved])])
    last = np.cumsum(counts)
    stretches = [(own - np.minimum.accumulate(own)).max() for own in (ends[e - n:e + 1] for e, n in zip(last, counts))]
    return ends[last] - ends[last - counts], np.array(stretches, np.float64)


def _dictionary(samples: list[bytes], size: int, segment: int) -> tuple[bytes, bytes]:
    """Header and content of a dictionary trained on the samples; no header if they are too few to train on.

    If all different samples fit into the content there is nothing to choose:
    it holds them all, the frequent ones last and so nearest.
    """
    import zstandard as zstd

    times = Counter(samples)
    everything = b"".join(sample for sample, _ in reversed(times.most_common()))
    try:
        data = zstd.train_dictionary(min(size, sum(map(len, samples)) // 2), samples, k=segment, d=6).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b"", everything[-size:]
    start = data.index(HEADER_END) + len(HEADER_END)
    return data[:start], everything if len(everything) <= size else data[start:]


def _threshold(bad: np.ndarray, good: np.ndarray) -> float:
    """The cut that finds most toxic texts, a false alarm counting twice; always above 0, the total of no windows."""
    cuts = np.unique(np.concatenate([bad, good, [1.0]]))
    cuts = (cuts[1:] + cuts[:-1]) / 2
    cuts = np.append(cuts[cuts >= 0.5], 1.0)
    gain = [(bad >= cut).mean() - 2 * (good >= cut).mean() for cut in cuts]
    return float(cuts[int(np.argmax(gain))])


def learn_toxicity(docs: DataFrame, labels: DataFrame, n_toxic: int = 1500, n_ordinary: int = 6000,
                   max_chars: int = 20_000) -> ToxicityModel | None:
    """Train on a sample of labelled documents, chosen by hash.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (1 or 0). At most ``n_toxic`` and ``n_ordinary`` documents take part; those
    longer than ``max_chars`` are left out of the sample.
    """
    order = F.xxhash64("doc_id")
    chosen = [labels.filter(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(order).limit(n)
              for label, n in ((1, n_toxic), (0, n_ordinary))]
    sample = F.broadcast(chosen[0].union(chosen[1]))        # as small as the two limits
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(
        F.length("text") <= max_chars).join(sample, "doc_id").distinct().orderBy(order, "text", "toxic")
    rows = rows.limit(n_toxic + n_ordinary).select("text", "toxic").collect()
    return train([bytes(row.text) for row in rows], [row.toxic == 1 for row in rows])


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 of each whole text; toxic from CALLED_TOXIC on.

    Null and empty texts have no window and score below that. Without a model
    every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    bias = np.log(CALLED_TOXIC / (1 - CALLED_TOXIC))

    def excess(total: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        return np.maximum(total - model.threshold, stretch - model.stretch_threshold)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model.common, model.ordinary, model.both)
        for texts in batches:
            beyond = [excess(*_totals(model.evidence, *scorer.savings(block))) for block in text_blocks(texts)]
            yield pa.array(1 / (1 + np.exp(-np.concatenate([*beyond, []]).clip(-500, 500) - bias)), pa.float64())

    return score.asNondeterministic()(text)
