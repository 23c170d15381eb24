"""Phrases of words that occur together more often than apart.

Every word of a text begins a suffix, cut to the greatest phrase length. The
suffixes are sent to tasks by their leading words, and each task sorts its own
with a three-way quicksort that looks at one word at a time: suffixes equal to
the pivot go on with their next word, and how many they are is the number of
times the phrase occurs. Groups that stay below the asked number are left
unsorted.

Suffixes with a very common beginning are spread over tasks by one more word.
Their tasks see a part of such a beginning each, and Spark adds the parts up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import quoted
from shelfscope.session import checkpoint_root

#: Texts are cut into suffixes in blocks of so many bytes.
BLOCK_BYTES = 4 << 20
#: Suffixes are sorted in at least so many groups, of at most about so many suffixes. A block has a list for
#: each group, so more groups than needed would only cut these lists into pieces.
GROUPS, GROUP_SUFFIXES = 128, 1_000_000
#: One text in so many shows which beginnings are common; at most so many are spread.
SAMPLE, COMMON = 100, 10_000
#: The ASCII characters that end a piece become dots, upper case becomes lower case.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz ." + b"." * 8)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3,
                  min_count: int = 10) -> DataFrame:
    """``(lang, phrase, words, n)``: every phrase of up to ``max_words`` words that a language holds ``min_count`` times.

    Words are separated by spaces and tabs, and phrases don't reach over
    ``.,;:!?`` or line ends. ``A`` to ``Z`` count as lower case. A phrase is
    written with single spaces. The phrase of no words counts all words of a
    language. A null language is ``und``; null texts are empty.
    """
    texts = docs.select(F.coalesce(quoted(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        quoted(text_col).cast("binary").alias("text"))
    routes, common = _plan(texts, max_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            yield _routed(lang, *_suffixes(block, max_words), routes, common)

    def sort(group: pa.Table) -> pa.Table:
        return _sizes(group, max_words, min_count)

    cut_up = texts.mapInArrow(cut, "lang string, route bigint, whole int, suffixes array<binary>, n array<int>")
    sizes = cut_up.groupBy("lang", "route", "whole").applyInArrow(sort, "lang string, phrase binary, words int, n bigint")
    return sizes.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n")).filter(
        (F.col("n") >= min_count) | (F.col("words") == 0))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 per_lang: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's phrases that stand out most from chance.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores ``1000000 * a * a / (l * r)``, rounded down; the cut with
    the lowest score counts, the earlier one if two are equal. A phrase is left
    out if at least half of its occurrences are part of one longer phrase that
    is itself frequent. ``n`` is the number of words of the language. Equal
    scores are ranked by ``a``, then by the phrase's bytes. See
    ``phrase_counts`` for what a phrase is.
    """
    checkpoint_root(docs.sparkSession)
    return best_phrases(phrase_counts(docs, text_col, lang_col, max_words, min_count).checkpoint(), per_lang)


def best_phrases(counts: DataFrame, per_lang: int) -> DataFrame:
    """Score, choose and rank phrases by the result of ``phrase_counts``."""
    words = F.split("phrase", " ")
    phrases = counts.filter(F.col("words") > 1).withColumnRenamed("n", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(words, F.lit(1), F.col("cut")).alias("first"),
                       _part(words, F.col("cut") + 1, F.col("words")).alias("rest"))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    inside = phrases.filter(F.col("words") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = inside.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inside = inside.groupBy("lang", _part(words, F.col("start"), F.col("start") + F.col("length") - 1).alias("phrase")).agg(
        F.max("a").alias("longer"))
    own = scored.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(2 * F.col("longer") < F.col("a"), F.lit(True)))

    best = [F.desc("worst.score"), F.desc("a"), "phrase"]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):       # a language is ranked in parts first
        own = own.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).filter(
            F.col("rank") <= per_lang)
    totals = counts.filter(F.col("words") == 0).select("lang", "n")
    return own.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r",
                                           "n", "worst.score")


def _part(words: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(words, first, last - first + 1), " ")


def _plan(texts: DataFrame, max_words: int) -> tuple[int, dict[str, set[bytes]]]:
    """The number of groups to make, and per language the beginnings that would fill more than half a group.

    Both come from a sample chosen by hash. They only balance the work: any choice gives the same counts.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            words, suffixes, _ = _suffixes(block, max_words)
            found = [(pa.array([b""], pa.binary()), np.array([suffixes.shape[1]]))]
            for length in range(1, max_words):
                own, n = _distinct(suffixes[:length], len(words))
                often = n > suffixes.shape[1] // (16 * GROUPS)
                found.append((_joined(words, own[:, often]), n[often]))
            for phrases, n in found:
                yield pa.record_batch([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n)], ["lang", "phrase", "n"])

    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    counts = sample.mapInArrow(cut, "lang string, phrase binary, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n")).limit(COMMON).collect()
    total = sum(row.n for row in rows if not row.phrase)
    groups = max(GROUPS, total * SAMPLE // GROUP_SUFFIXES)
    common: dict[str, set[bytes]] = {}
    for row in rows:
        if row.phrase and row.n > total / groups / 2:
            common.setdefault(row.lang, set()).add(bytes(row.phrase))
    return groups, common


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, as plain words and dots."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if text:
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= BLOCK_BYTES:
                    yield lang, b".".join(held.pop(lang)).translate(PLAIN)
                    sizes[lang] = 0
    for lang, texts in held.items():
        yield lang, b".".join(texts).translate(PLAIN)


def _suffixes(block: bytes, max_words: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The block's different words, its different suffixes as columns of word numbers, and how often each occurs.

    Word 0 is empty and fills suffixes that are cut off by the end of a piece.
    """
    coded = _words(b"." + block).dictionary_encode()
    ids = np.concatenate([coded.indices.to_numpy().astype(np.int64)[1:] + 1, np.ones(max_words, np.int64)])
    ended = np.zeros(len(ids) - max_words, bool)
    columns = []
    for shift in range(max_words):
        own = ids[shift:len(ids) - max_words + shift]
        ended = ended | (own == 1)
        columns.append(np.where(ended, 0, own))
    word = columns[0] > 0
    suffixes = np.stack([numbers[word] for numbers in columns])
    words = pa.concat_arrays([pa.array([b""], pa.binary()), coded.dictionary])
    return words, *_distinct(suffixes, len(words))


def _words(block: bytes) -> pa.Array:
    """The words between spaces, and each dot as a word of its own."""
    text = np.frombuffer(block, np.uint8)
    text = text[(text != 32) | np.append(True, text[:-1] != 32)]        # one space between words
    space, dot = text == 32, text == 46
    start = ~space & (dot | np.append(True, (space | dot)[:-1]))
    letters = text[~space]
    offsets = np.append(np.flatnonzero(start[~space]), len(letters)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _distinct(columns: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Different columns of numbers below ``words``, and how often each occurs."""
    code, limit, tables = columns[0], words, []
    for numbers in columns[1:]:
        table = None
        if limit * words >= 1 << 62:
            table, code = np.unique(code, return_inverse=True)
            limit = len(table)
        tables.append(table)
        code, limit = code * words + numbers, limit * words
    code = np.sort(code)        # much faster than an order to sort by
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    n, code, found = np.diff(np.append(starts, len(code))), code[starts], []
    for table in reversed(tables):
        found.append(code % words)
        code = code // words if table is None else table[code // words]
    return np.stack([code, *reversed(found)]), n


def _order(cells: np.ndarray) -> np.ndarray:
    """The order that sorts small numbers and keeps equal ones as they are."""
    bits = len(cells).bit_length()
    return np.sort(cells << bits | np.arange(len(cells))) & ((1 << bits) - 1)


def _joined(words: pa.Array, phrases: np.ndarray) -> pa.Array:
    """Phrases as text with single spaces; number 0 stands for no word."""
    spaced = pc.binary_join_element_wise(pa.scalar(b""), words, b" ")
    later = pa.concat_arrays([pa.array([b""], pa.binary()), spaced[1:]])
    own = [kind.take(pa.array(numbers)) for kind, numbers in zip([words, *[later] * len(phrases)], phrases)]
    return pc.binary_join_element_wise(*own, b"")


def _routed(lang: str, words: pa.Array, suffixes: np.ndarray, n: np.ndarray, routes: int,
            common: dict[str, set[bytes]]) -> pa.RecordBatch:
    """The suffixes in lists by route, which is a hash of the shortest beginning that isn't common.

    ``whole`` is the length of that beginning: all suffixes that share so many words have the same route.
    """
    from xxhash import xxh64_intdigest

    numbers = {word: i for i, word in enumerate(words.to_pylist())}
    hashes = np.array([xxh64_intdigest(word) for word in numbers], np.uint64)
    beginnings = [[numbers.get(word, -1) for word in phrase.split(b" ")] for phrase in common.get(lang, ())]
    whole = np.ones(suffixes.shape[1], np.int64)
    route = hashes[suffixes[0]]
    for length in range(1, len(suffixes)):
        known = np.array([b for b in beginnings if len(b) == length and min(b) > 0], np.int64).reshape(-1, length)
        at = np.flatnonzero(whole == length)
        at = at[_among(suffixes[:length, at], known.T, len(words))]
        whole[at] += 1
        route[at] = (route[at] ^ (route[at] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[suffixes[length, at]]
    key = (route % np.uint64(routes)).astype(np.int64) * (len(suffixes) + 1) + whole
    order = _order(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    offsets, first = pa.array(np.append(starts, len(order)), pa.int32()), key[order[starts]]
    return pa.record_batch(
        [pa.array([lang] * len(starts), pa.string()), pa.array(first // (len(suffixes) + 1)),
         pa.array(first % (len(suffixes) + 1), pa.int32()),
         pa.ListArray.from_arrays(offsets, _joined(words, suffixes[:, order])),
         pa.ListArray.from_arrays(offsets, pa.array(n[order], pa.int32()))],
        ["lang", "route", "whole", "suffixes", "n"])


def _among(columns: np.ndarray, known: np.ndarray, words: int) -> np.ndarray:
    """Which columns of numbers below ``words`` are among the known ones."""
    code, own = columns[0], known[0]
    for numbers, others in zip(columns[1:], known[1:]):
        seen = np.unique(own)       # few, so the numbers stay small
        at = np.searchsorted(seen, code)
        code = np.where(np.isin(code, seen), at, len(seen)) * words + numbers
        own = np.searchsorted(seen, own) * words + others
    return np.isin(code, own)


def _sizes(group: pa.Table, max_words: int, min_count: int) -> pa.Table:
    """How often each phrase occurs among the suffixes of a route.

    Phrases shorter than ``whole`` words also begin suffixes of other routes, so these are given however few they are.
    """
    texts = group["suffixes"].combine_chunks().flatten()
    n = group["n"].combine_chunks().flatten().to_numpy().astype(np.int64)
    lang, whole = group["lang"][0].as_py(), group["whole"][0].as_py()
    split = pc.split_pattern(texts.cast(pa.string()), " ")
    lengths = pc.list_value_length(split).to_numpy()
    coded = split.flatten().dictionary_encode()
    keys = np.zeros((len(texts), max_words), np.int64)
    keys[np.arange(max_words) < lengths[:, None]] = coded.indices.to_numpy() + 1
    keys = np.ascontiguousarray(keys.T)
    words = pa.concat_arrays([pa.array([b""], pa.binary()), coded.dictionary.cast(pa.binary())])
    found = list(equal_beginnings(keys, n, [0] * whole + [min_count] * (max_words + 1 - whole)))
    rows, depth, total = (np.concatenate(part) for part in zip(*found))
    shown = np.where(np.arange(max_words)[:, None] < depth, keys[:, rows], 0)
    return pa.table([pa.array([lang] * len(rows), pa.string()), _joined(words, shown), pa.array(depth, pa.int32()),
                     pa.array(total)], ["lang", "phrase", "words", "n"])


def equal_beginnings(keys: np.ndarray, weights: np.ndarray,
                     least: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns that begin alike, found by a three-way quicksort: ``(a column of the group, length, total weight)``.

    ``keys`` has a column per suffix; 0 ends it. Groups of ``length`` equal
    numbers that weigh less than ``least[length]`` are left out and not sorted
    further. All groups are partitioned at once, each by its own pivot.
    """
    longest, least = len(keys), np.array([*least, 0])
    order = np.arange(keys.shape[1])
    starts = depth = np.zeros(min(len(order), 1), np.int64)
    yield starts, depth, np.array([weights.sum()] * len(starts), np.int64)
    while len(order):
        sizes = np.diff(np.append(starts, len(order)))
        group = np.repeat(np.arange(len(starts)), sizes)
        own = keys[depth[group], order]
        pivot = own[starts + sizes // 2][group]
        cell = group * 3 + (own >= pivot) + (own > pivot)       # before the pivot, equal, after it
        moved = _order(cell)
        order, cell, own = order[moved], cell[moved], own[moved]
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        total = np.add.reduceat(weights[order], starts)
        equal = cell[starts] % 3 == 1
        depth = depth[cell[starts] // 3] + equal
        # The end of a suffix is no word, and the last word has none after it.
        word = equal & (own[starts] > 0) & (total >= least[depth])
        yield order[starts[word]], depth[word], total[word]
        more = np.where(equal, word & (depth < longest), total >= least[depth + 1])
        sizes = np.diff(np.append(starts, len(order)))
        order = order[np.repeat(more, sizes)]
        starts, depth = (np.cumsum(sizes[more]) - sizes[more]), depth[more]
