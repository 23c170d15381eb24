"""Packing of documents into fixed-length training sequences with related neighbours.

Documents that share rare words are put into the same sequence. All documents
are first sorted by their weightiest terms, over the whole table, so related ones
come to lie in the same shard of about a million tokens. Each shard gets an
inverted index with BM25 weights. A document is taken as seed, and its sequence
is filled with its best unused neighbours. The last neighbour is cut where the
sequence is full, and its rest is the next seed, so only the last sequence of a
shard needs padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.bpe_words import WordEncoder
from shelfscope.llm.text_blocks import quoted, ranges, read_vocabulary, text_blocks
from shelfscope.session import run_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 0
#: Where a text holds this string, the vocabulary has a token of its own for it, numbered after all others.
SPECIAL = "<|endoftext|>"
SHARD_TOKENS = 1_000_000
#: Neighbours are put in order in groups of so many, as most sequences need only a few.
SORTED_NEIGHBOURS = 64
#: Shards that one task packs, one after the other.
TASK_SHARDS = 4
#: Documents are sorted by so many terms; those after the first divide a frequent one.
SORT_TERMS = 3
K1, B = 1.2, 0.75


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = 1024,
                   vocabulary_dir: str | None = None) -> DataFrame:
    """One row per piece of a document in a sequence, with its token ids.

    Columns: the id; ``start``, the document's tokens before the piece;
    ``length``; ``ids``, little-endian unsigned 32-bit token ids; ``doc_tokens``,
    the document's tokens with the end mark (id 0) that follows every text;
    ``sequence_id``; and ``offset``, the piece's place in the sequence. Each
    token lies in exactly one piece. Null texts count as empty and have the end
    mark alone. Rows with equal or null ids are packed like any others.

    The encoded documents are written to a new folder of the checkpoint folder.
    Spark samples the bounds of the shards, so write the result before it is
    used twice.
    """
    ranks = read_vocabulary(vocabulary_dir, VOCABULARY)
    size = max(int(line.split()[1]) for line in ranks.splitlines()) + 2
    width = "<u2" if size <= 1 << 16 else "<u4"
    encoded = _encoded(docs.select(quoted(id_col).alias("doc"), quoted(text_col).alias("text")), ranks, size - 1, width)
    found, tokens = _term_counts(encoded, size, width)
    order = [f"term{i}" for i in range(SORT_TERMS)] + ["place"]
    tasks = max(1, math.ceil(tokens / (TASK_SHARDS * SHARD_TOKENS)))
    rows = _with_sort_terms(encoded, found, width).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    schema = T.StructType([T.StructField(id_col, encoded.schema["doc"].dataType),
                           *[T.StructField(name, T.LongType()) for name in ("start", "length")],
                           T.StructField("ids", T.BinaryType()),
                           *[T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for keys, documents in _shards(batches, width):
            pieces = pack_shard([len(d) // 4 for d in documents], documents, sequence_tokens)
            doc, start, length, sequence, offset = pieces
            ids = [documents[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            total = np.array([len(d) // 4 for d in documents], np.int64)[doc]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), *map(pa.array, (start, length)),
                                              pa.array(ids, pa.binary()),
                                              *map(pa.array, (total, sequence + next_id, offset))],
                                             schema.names)
            next_id += int(sequence[-1]) + 1

    return rows.select("doc", "ids").mapInArrow(pack, schema)


def _encoded(rows: DataFrame, ranks: bytes, special: int, width: str) -> DataFrame:
    """``(doc, place, ids)``, written once: token ids with the end mark, and the row's place in the input."""
    schema = T.StructType([rows.schema["doc"], T.StructField("place", T.LongType()), T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each text is met once, so looking up its words would cost more than encoding them.
        # Without a special token to look for, tiktoken would look for one anew at every character.
        encoding = WordEncoder(ranks, {SPECIAL: special}).encoding
        end = np.array([END_OF_TEXT], width).tobytes()
        place = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1)):
                ids = [encoding.encode_to_numpy(t.decode("utf-8", "replace"), allowed_special="all").astype(width).tobytes()
                       + end for t in block]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)),
                                                  pa.array(np.arange(place, place + len(block))),
                                                  pa.array(ids, pa.binary())], schema.names)
                done, place = done + len(block), place + len(block)

    spark = rows.sparkSession
    folder = run_dir(spark, "packing")
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _term_counts(encoded: DataFrame, size: int, width: str) -> tuple[np.ndarray, int]:
    """In how many documents each token id occurs, and the number of all tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, tokens = np.zeros((2, size), np.int64)
        for batch in batches:
            for document in batch.column(0).to_pylist():
                terms, times = _counted(np.frombuffer(document, width))
                found[terms] += 1
                tokens[terms] += times
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (terms, found[terms], tokens[terms])],
                                         ["term", "found", "tokens"])

    counts = encoded.select("ids").mapInArrow(count, "term long, found long, tokens long").groupBy("term").agg(
        F.sum("found").alias("found"), F.sum("tokens").alias("tokens")).toArrow()
    found = np.zeros(size, np.int64)
    found[counts["term"].to_numpy()] = counts["found"].to_numpy()
    return found, int(counts["tokens"].to_numpy().sum())


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token id of a document once, and how often it occurs."""
    ids = np.sort(ids, kind="stable")
    ends = np.append(np.flatnonzero(ids[1:] != ids[:-1]), len(ids) - 1)
    return ids[ends], np.diff(ends, prepend=-1)


def sort_terms(ids: np.ndarray, rarity: np.ndarray) -> list[int]:
    """A document's weightiest terms; -1 where no more terms have a rarity above 0."""
    terms, times = _counted(ids)
    weight = rarity[terms] * (times / (times + K1))
    best = []
    for _ in range(SORT_TERMS):
        at = weight.argmax()
        best.append(int(terms[at]) if weight[at] > 0 else -1)
        weight[at] = 0
    return best


def _rarity(found: np.ndarray, documents: int) -> np.ndarray:
    return np.log1p((documents - found + 0.5) / (found + 0.5))


def _with_sort_terms(encoded: DataFrame, found: np.ndarray, width: str) -> DataFrame:
    # A term of one document alone brings no others near; all documents have the end mark.
    rarity = np.where(found > 1, _rarity(found, found[END_OF_TEXT]), 0)
    names = [f"term{i}" for i in range(SORT_TERMS)]
    schema = T.StructType([*encoded.schema.fields, *[T.StructField(name, T.LongType()) for name in names]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sort_terms(np.frombuffer(ids, width), rarity) for ids in batch.column(2).to_pylist()]
            columns = np.array(terms, np.int64).reshape(-1, SORT_TERMS).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], schema.names)

    return encoded.mapInArrow(add, schema)


def _shards(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Document ids and 32-bit token ids in groups of about SHARD_TOKENS tokens."""
    keys, documents, size = [], [], 0
    for batch in batches:
        start = 0
        for row, ids in enumerate(batch.column(1).to_pylist(), 1):
            documents.append(np.frombuffer(ids, width).astype("<u4").tobytes())
            size += len(documents[-1]) // 4
            if size >= SHARD_TOKENS:
                yield pa.concat_arrays([*keys, batch.column(0).slice(start, row - start)]), documents
                keys, documents, size, start = [], [], 0, row
        keys.append(batch.column(0).slice(start))
    if documents:
        yield pa.concat_arrays(keys), documents


def pack_shard(lengths: list[int], documents: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Pieces ``(document, start, length, sequence, offset)`` of one shard, in sequence order.

    Whole sequences are cut from the front of long documents; what is left of
    each document is packed with the neighbours of the whole document.
    """
    lengths = np.array(lengths, np.int64)
    full = lengths // size
    doc = np.repeat(np.arange(len(lengths)), full)
    start = ranges(np.zeros(len(full), np.int64), full) * size
    pieces = [doc, start, np.full(len(doc), size), np.arange(len(doc)), np.zeros(len(doc), np.int64)]
    rests = np.flatnonzero(lengths > full * size)
    index = Bm25Index([np.frombuffer(documents[d], np.uint32) for d in rests.tolist()])
    packed = [(rests[rest], full[rests[rest]] * size + start, length, len(doc) + sequence, offset)
              for rest, start, length, sequence, offset in _fill((lengths - full * size)[rests].tolist(), index, size)]
    if packed:
        pieces = [np.concatenate([a, np.array(b, np.int64)]) for a, b in zip(pieces, zip(*packed))]
    return tuple(pieces)


def _fill(lengths: list[int], index: Bm25Index, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(rest, start, length, sequence, offset)``: sequences filled from a seed and its neighbours."""
    sequence = offset = 0
    unused = np.ones(len(lengths), bool)
    seeds = iter(range(len(lengths)))
    near: Iterator[int] = iter(())
    while True:
        rest = next((n for n in near if unused[n]), None)
        if rest is None:
            rest = next((n for n in seeds if unused[n]), None)
            if rest is None:
                return
            near = index.neighbours(rest, unused)
        unused[rest] = False
        start = 0
        while start < lengths[rest]:
            taken = min(lengths[rest] - start, size - offset)
            yield rest, start, taken, sequence, offset
            start, offset = start + taken, offset + taken
            if offset == size:
                sequence, offset = sequence + 1, 0
                near = index.neighbours(rest, unused) if start < lengths[rest] else iter(())


class Bm25Index:
    """Inverted index over token ids; a posting holds its BM25 weight.

    Terms of more than an eighth of the texts have a row with a weight for every text instead.
    """

    def __init__(self, texts: list[np.ndarray]):
        self.n = len(texts)
        sizes = np.array([len(t) for t in texts], np.int64)
        keys = np.repeat(np.arange(self.n), sizes) << 32
        if self.n:
            keys |= np.concatenate(texts).astype(np.int64)
        keys, times = np.unique(keys, return_counts=True)
        text, term = keys >> 32, keys & 0xFFFFFFFF
        found = np.bincount(term)
        rarity = _rarity(found, self.n)[term]
        relative = sizes[text] / (sizes.sum() / max(self.n, 1))
        weight = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * relative))
        often = found > max(self.n / 8, 1)
        row = np.cumsum(often) - 1
        in_rows = often[term]
        self.rows = np.zeros((int(often.sum()), self.n), np.float32)
        self.rows[row[term[in_rows]], text[in_rows]] = weight[in_rows]
        self.text_rows, self.row_bounds = row[term[in_rows]], self._bounds(text[in_rows])
        # A term of one text alone finds no other.
        rare = np.flatnonzero(~in_rows & (found[term] > 1))
        self.text_terms, self.term_bounds = term[rare], self._bounds(text[rare])
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.text, self.weight = text[rare], weight[rare]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(term[rare], minlength=len(found)))])

    def _bounds(self, text: np.ndarray) -> np.ndarray:
        return np.searchsorted(text, np.arange(self.n + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused texts that share any term with the seed, best first."""
        terms = self.text_terms[self.term_bounds[seed]:self.term_bounds[seed + 1]]
        at = ranges(self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms])
        rows = self.text_rows[self.row_bounds[seed]:self.row_bounds[seed + 1]]
        scores = np.bincount(self.text[at], self.weight[at], self.n) + self.rows[rows].sum(axis=0)
        found = np.flatnonzero(scores * unused)
        while len(found):
            values = scores[found]
            least = -np.partition(-values, SORTED_NEIGHBOURS)[SORTED_NEIGHBOURS] if len(found) > SORTED_NEIGHBOURS else 0
            best = found[values >= least]
            yield from best[np.argsort(-scores[best], kind="stable")].tolist()
            found = found[values < least]
