"""Nearest neighbours by a forest of hash prefixes.

A tree gives every vector a long string of bits, one per random direction, and
keeps the strings sorted. Vectors that share a long prefix with a query are
likely to be near. A search descends to the longest match in each tree, then
goes up in all trees at once, one bit at a time, and measures the exact
distances of the rows that each step adds. It ends once twice as many rows have
been seen as when it last found a nearer one: early among clustered vectors,
late or never where no vector has close neighbours.

The rows are cut into shards. The task of a shard builds its forest once and
then reads the queries in batches; the best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import quoted

BITS = 32
SHARD_ROWS = 10_000
QUERY_ROWS = 1_000


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 16, patience: float = 2.0,
            id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest vectors found for each query, by Euclidean distance.

    ``queries`` has the columns of ``vectors``; a vector with the query's id is
    not a result. Equal distances are ranked by id. In each shard of about
    ``shard_rows`` vectors a search goes up until it has seen ``patience`` times
    as many rows as when it last found a nearer one; a greater value raises
    recall and cost. Only a table with fewer others gives fewer than ``k``. Rows
    with a null id take no part, nor do vectors that are null, empty, zero or
    hold nulls or numbers that aren't finite. Of rows with the same id the
    smallest vector counts. Only vectors of the query's length are compared.
    """
    rows, asked = (_usable(table, id_col, vector_col) for table in (vectors, queries))
    # Of equal vectors only the first k + 1 can be among the k nearest of any query.
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                       F.lit(False).alias("asked"), "id", "vector")
    asked = asked.select(every_shard.alias("shard"), F.lit(True).alias("asked"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, forests = [], None
        for batch in batches:                       # all vectors of the shard, then the queries
            own.append(batch.filter(pc.invert(batch["asked"])))
            asked = pa.Table.from_batches([batch.filter(batch["asked"])])
            if not len(asked):
                continue
            if forests is None:
                table = pa.Table.from_batches(own)
                forests = {size: Forest(*_matrix(table, size), trees) for size in set(_sizes(table))}
            for size in set(_sizes(asked)) & set(forests):
                found = forests[size].nearest(*_matrix(asked, size), k, patience)
                yield pa.record_batch(list(found), ["query_id", "id", "score"])

    # One shard to a partition.
    found = (rows.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("asked")
             .mapInArrow(search, "query_id bigint, id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = table.select(quoted(id_col).cast("long").alias("id"), quoted(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _sizes(table: pa.Table) -> list[int]:
    return np.diff(table["vector"].combine_chunks().offsets.to_numpy()).tolist() if len(table) else []


def _matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows whose vectors have ``size`` components."""
    own = table.filter(pa.array(np.array(_sizes(table)) == size))
    values = own["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return own["id"].to_numpy(), values.reshape(-1, size)


class Forest:
    """Sorted bit strings of the same vectors along several sets of random directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.vectors = ids, vectors
        self.compared = 0                           # distances measured so far
        self.directions = np.random.default_rng(5).normal(size=(trees, vectors.shape[1], BITS))
        self.middles = [np.median(vectors @ d, axis=0) for d in self.directions]
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """(tree, vector) bit strings; the first direction gives the highest bit."""
        return np.stack([np.packbits(vectors @ d > middle, axis=1).view(">u4").astype(np.uint64).ravel()
                         for d, middle in zip(self.directions, self.middles)])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
                patience: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, found ids and distances: up to ``k`` rows for each query, none with its id."""
        found = []
        for start in range(0, len(queries), QUERY_ROWS):
            block = slice(start, start + QUERY_ROWS)
            low, high = self._ranges(queries[block])
            for i, (query_id, query) in enumerate(zip(query_ids[block], queries[block])):
                ids, distances = self._ascend(query_id, query, low[:, :, i], high[:, :, i], k, patience)
                found.append((np.full(len(ids), query_id), ids, distances))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(prefix length, tree, query) start and end of the strings that share the query's prefix."""
        asked = self._strings(queries)
        low = np.zeros((BITS + 1, *asked.shape), np.int64)
        high = np.full_like(low, len(self.ids))
        for length in range(1, BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree, own in enumerate(self.strings):
                low[length, tree] = np.searchsorted(own, asked[tree] & ~rest)
                high[length, tree] = np.searchsorted(own, asked[tree] | rest, side="right")
        return low, high

    def _ascend(self, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
                patience: float) -> tuple[np.ndarray, np.ndarray]:
        unseen = np.ones(len(self.ids), bool)
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        seen = settled = 0
        # Start at the longest prefix that k rows besides the query share in some tree.
        start = np.flatnonzero((high - low).max(axis=1) > k)
        for length in range(start[-1] if len(start) else 0, -1, -1):
            matched = np.zeros(len(self.ids), bool)
            for order, first, end in zip(self.order, low[length], high[length]):
                matched[order[first:end]] = True
            new = np.flatnonzero(matched & unseen)
            unseen[new] = False
            seen += len(new)
            new = new[self.ids[new] != query_id]
            distance = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            if len(best) < k or (distance < best[-1]).any():
                settled = seen
            best_ids, best = np.concatenate([best_ids, self.ids[new]]), np.concatenate([best, distance])
            first = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[first], best[first]
            if not unseen.any() or (len(best) == k and seen >= patience * settled):
                break
        self.compared += seen
        return best_ids, best
