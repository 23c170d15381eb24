"""Near-duplicate groups by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in ``2r`` bits have a value halfway between them
that differs from either in ``r`` bits. So each fingerprint emits every value
within half the distance, and two that are close meet at a common value. An
odd distance leaves one bit over: the fingerprint is then cut into three bands,
and the values are emitted three times with one band blanked. One differing
bit at least lies in some band, and blanking that band leaves an even distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.text_blocks import quoted, text_blocks
from shelfscope.session import checkpoint_root

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of each text as a signed long.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Each shingle votes with the XXH64 hash (seed 42) of its words joined by
    spaces, repeats included; a bit is set if it is set in over half of them.
    Shorter texts have one shingle of all their words; texts without words, and
    nulls, get 0.
    """
    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = [_fingerprints(block, shingle_words) for block in text_blocks(texts)]
            yield pa.array(np.concatenate(blocks) if blocks else [], pa.int64())

    return hashed.asNondeterministic()(text)        # else Spark may hash a text twice, once to filter by it


def _fingerprints(texts: list[bytes], k: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    hashes, counts = [], []
    for text in texts:
        words = text.translate(LOWER).split()
        line = b" ".join(words)
        starts = [0, *np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()]
        counts.append(max(len(words) - k + 1, min(len(words), 1)))
        if len(words) > k:
            hashes.extend([xxh64_intdigest(line[i:j - 1], 42) for i, j in zip(starts, starts[k:])])
        elif words:
            hashes.append(xxh64_intdigest(line, 42))
    counts = np.array(counts)
    result = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.int32)
        set_bits = 2 * votes > counts[filled, None]
        result[filled] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return result.view(np.int64)


def close_fingerprints(fingerprints: DataFrame, max_distance: int = 3, column: str = "fingerprint") -> DataFrame:
    """``(a, b)`` links, a < b, between distinct fingerprints at most ``max_distance`` bits apart.

    Pairs that meet at a common value are checked on their full bits, so no
    wrong link is returned, and none is missed. Nulls are left out. Spark takes
    the emitted values for no larger than the fingerprints they come from, so
    the join is told to sort and merge them, not to send them to the driver.
    """
    own = fingerprints.select(F.col(column).alias("own")).filter(F.col("own").isNotNull()).distinct()
    met = own.select("own", F.explode(_ball(F.col("own"), max_distance)).alias("value"))
    a, b = F.col("x.own"), F.col("y.own")       # both sides of the join read one shuffle
    return met.alias("x").join(met.alias("y").hint("merge"), F.col("x.value") == F.col("y.value")).filter(
        (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)).select(a.alias("a"), b.alias("b")).distinct()


def _ball(own: Column, distance: int) -> Column:
    """All values within half of ``distance``, with each band blanked in turn if it is odd."""
    blanked = [[]] if distance % 2 == 0 else np.array_split(range(BITS), 3)
    values = []
    for band in blanked:
        kept = sorted(set(range(BITS)) - set(map(int, band)))
        flips = [sum(1 << bit for bit in chosen) for r in range(distance // 2 + 1) for chosen in combinations(kept, r)]
        base = own.bitwiseAND(F.lit(_signed(sum(1 << bit for bit in kept))))
        values.append(F.transform(F.lit([_signed(flip) for flip in flips]), base.bitwiseXOR))
    return F.concat(*values)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_distance`` bits apart. Equal fingerprints are
    one node of the link graph, so a group of copies of any size is one row
    there. A null id names a component only if the component has no other.
    """
    hashed, groups = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    return hashed.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` finds: the one with the smallest id.

    Of rows that have both that id and its fingerprint, any one stays.
    """
    _, groups = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    first = groups.filter(F.col("fingerprint") == F.col("first")).select("first", "component_id")
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), quoted(id_col).alias("id"),
                       fingerprint(quoted(text_col), shingle_words).alias("fingerprint"))
    # Compressed files make long texts look small enough to broadcast.
    kept = rows.join(first.hint("merge"),
                     (F.col("fingerprint") == F.col("first")) & F.col("id").eqNullSafe(F.col("component_id")))
    return kept.dropDuplicates(["fingerprint", "id"]).select("row.*")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int,
             max_distance: int) -> tuple[DataFrame, DataFrame]:
    """``(id, fingerprint)`` of all rows, and ``(fingerprint, component_id, first)`` of each fingerprint.

    ``first`` is the fingerprint of the row that names the component.
    """
    checkpoint_root(docs.sparkSession)
    hashed = docs.select(quoted(id_col).alias("id"), fingerprint(quoted(text_col), shingle_words).alias("fingerprint"))
    hashed = hashed.checkpoint()
    links = connected_components(close_fingerprints(hashed, max_distance)).withColumnRenamed("node", "fingerprint")
    own = hashed.groupBy("fingerprint").agg(F.min("id").alias("least")).join(links, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    first = own.groupBy("component").agg(F.min(F.struct(F.isnull("least"), "least", "fingerprint")).alias("first"))
    return hashed, own.join(first, "component").select(
        "fingerprint", F.col("first.least").alias("component_id"), F.col("first.fingerprint").alias("first"))
