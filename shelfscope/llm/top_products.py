"""Exact search for the greatest inner products, over vectors grouped by length.

A vector can only score as much as its length times the query's. The rows are
therefore grouped by length, and a query is sent only to groups that can still
beat the scores it is sure of. Within a group the vectors lie in buckets,
longest first. From the score to beat and a bucket's greatest length follows
the cosine that a hit needs there. If that cosine is high, few vectors have
suitable values in the query's strongest coordinates, and only these are
multiplied; otherwise all those that are long enough are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import quoted

#: A task holds one shard of a length group at a time, and the queries pass by in blocks.
SHARD_ROWS, LEAST_SHARD_ROWS, QUERY_ROWS = 50_000, 500, 256
BUCKET_ROWS = 2_000
#: Lengths of a group differ by less than this factor.
LENGTH_STEP = 1.1
#: So many of the longest vectors give each query the first score to beat.
FIRST_ROWS = 1_000
#: Strong coordinates looked at, and how much more a vector found by them costs than one of a range.
COORDINATES, COORDINATE_COST = 4, 8


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows with the greatest inner products with each query.

    The vectors hold whole numbers, and scores are exact while they fit a long.
    Equal scores are ranked by id. Rows with the query's id are not results;
    other rows with one id each count. ``queries`` has the columns of
    ``vectors``; of queries with the same id the smallest vector counts. Rows
    with a null id take no part, nor do vectors that are null or hold nulls.
    Only vectors of the query's number of components are compared, so a query
    can have fewer than ``k`` results, or none.
    """
    rows, asked = (_usable(table, id_col, vector_col) for table in (vectors, queries))
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    first = rows.orderBy(F.desc(_length("vector")), "id", "vector").limit(FIRST_ROWS).toArrow()
    asked = asked.withColumn("least", _score_to_beat(first, k)("id", "vector"))

    step = F.floor(F.log(F.greatest(_length("vector"), F.lit(0.5))) / float(np.log(LENGTH_STEP)))
    key = F.struct(F.size("vector").alias("size"), step.alias("step"))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.count("*")
    # At most a few hundred steps lie between the least and the greatest length.
    groups = F.broadcast(rows.groupBy(key.alias("own")).agg(
        F.max(_length("vector")).alias("longest"),
        F.greatest(F.ceil(n / SHARD_ROWS), F.least(F.lit(partitions), F.ceil(n / LEAST_SHARD_ROWS))).alias("shards")))
    placed = rows.join(groups, key == F.col("own")).select(
        "own", F.pmod(F.xxhash64("id", "vector"), "shards").alias("shard"), F.lit(False).alias("asked"), "id", "vector",
        F.lit(None).cast("double").alias("least"))
    reaches = F.col("least").isNull() | (_length("vector") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
    sent = asked.join(groups, (F.size("vector") == F.col("own.size")) & reaches).select(
        "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), F.lit(True), "id", "vector", "least")
    # Within a partition each shard's rows come first, then its queries.
    together = placed.union(sent).withColumn("shard", F.xxhash64("own", "shard")).drop("own").repartition(
        "shard").sortWithinPartitions("shard", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        shard = held = None
        for batch in batches:
            runs = batch["shard"].to_numpy() * 2 + batch["asked"].to_numpy(zero_copy_only=False)
            ends = [*np.flatnonzero(np.diff(runs)) + 1, len(runs)]
            for start, end in zip([0, *ends], ends):
                own = batch.slice(start, end - start)
                if own["shard"][0].as_py() != held:
                    parts, shard, held = [], None, own["shard"][0].as_py()
                if not own["asked"][0].as_py():
                    parts.append(own)
                elif parts:
                    shard = shard or Shard(*_columns(pa.Table.from_batches(parts)))
                    for at in range(0, len(own), QUERY_ROWS):
                        block = own.slice(at, QUERY_ROWS)
                        least = block["least"].fill_null(-np.inf).to_numpy(zero_copy_only=False)
                        yield pa.record_batch(list(shard.best(*_columns(block), least, k)), ["query_id", "id", "score"])

    found = together.mapInArrow(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = table.select(quoted(id_col).cast("long").alias("id"), quoted(vector_col).cast("array<long>").alias("vector"))
    return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, all of one size."""
    vectors = table["vector"].combine_chunks() if isinstance(table, pa.Table) else table["vector"]
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)


def _score_to_beat(first: pa.Table, k: int):
    """The ``k``-th best score of a query among the given rows; null if they are fewer."""
    sizes = np.array(pa.compute.list_value_length(first["vector"]), np.int64)
    shards = {size: Shard(*_columns(first.filter(pa.array(sizes == size)))) for size in set(sizes.tolist())}

    @F.arrow_udf("double")
    def least(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        found = np.full(len(ids), np.nan)
        sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for size in set(sizes.tolist()) & set(shards):
            at = np.flatnonzero(sizes == size)
            own, queries = _columns(pa.record_batch([ids, vectors], ["id", "vector"]).take(pa.array(at)))
            for start in range(0, len(own), QUERY_ROWS):
                block = slice(start, start + QUERY_ROWS)
                query, _, score = shards[size].best(own[block], queries[block], np.full(len(own[block]), -np.inf), k)
                # Scores of a query are falling, so its k-th is the last one.
                last = np.flatnonzero(np.append(query[1:] != query[:-1], True)) if len(query) else []
                full = {query[i]: score[i] for i in last if i >= k - 1 and query[i - k + 1] == query[i]}
                found[at[block]] = [full.get(i, np.nan) for i in own[block]]
        return pa.array(found, from_pandas=True)

    return least


class Shard:
    """Vectors of one size in buckets, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.buckets = []
        start = 0
        while start < len(ids):
            near = np.searchsorted(-self.length, -self.length[start] / LENGTH_STEP, side="right")
            end = max(start + 1, min(start + BUCKET_ROWS, int(near)))
            self.buckets.append(Bucket(*(part[start:end] for part in (self.ids, self.vectors, self.length))))
            start = end

    def best(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query ids, row ids and scores: up to ``k`` a query of at least the score ``least``, best first."""
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        least = least.copy()
        query = row = score = np.empty(0, np.int64)
        for bucket in self.buckets:
            able = np.flatnonzero(length * bucket.longest * (1 + 1e-9) >= least)
            if not len(able):
                continue
            asked, found, scores = bucket.hits(queries[able], length[able], least[able])
            asked = able[asked]
            other = ids[asked] != bucket.ids[found]
            query, row, score = (np.concatenate(pair) for pair in (
                (query, asked[other]), (row, bucket.ids[found[other]]), (score, scores[other])))
            order = np.lexsort((row, -score, query))
            query, row, score = query[order], row[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            query, row, score, rank = (part[rank < k] for part in (query, row, score, rank))
            least[query[rank == k - 1]] = np.maximum(least[query[rank == k - 1]], score[rank == k - 1])
        return ids[query], row, score


class Bucket:
    """Vectors of about one length, falling, with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: np.ndarray):
        self.ids, self.vectors, self.length, self.longest = ids, vectors, length, length[0]
        self.floats = vectors.astype(np.float64)
        self.directions = self.floats / np.maximum(length, 0.5)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def hits(self, queries: np.ndarray, length: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Positions of queries and rows, and their products, wherever these reach ``least``."""
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(least > 0, least / length, 0.0) * (1 - 1e-9)         # the length along the query
        long_enough = np.searchsorted(-self.length, -needed, side="right")
        cosine = needed / max(self.longest, 0.5)
        found = []
        by_length = np.ones(len(queries), bool)
        for i in np.flatnonzero(cosine > 0.5):      # below that nearly every coordinate will do
            rows = self._by_coordinates(queries[i] / length[i], min(cosine[i], 1.0), long_enough[i] / COORDINATE_COST)
            if rows is not None:
                by_length[i] = False
                found.append((np.full(len(rows), i), rows, self._products(queries[i:i + 1], length[i], rows)[0]))
        at = np.flatnonzero(by_length)
        if len(at):
            products = self._products(queries[at], length[at].max(), slice(0, long_enough[at].max()))
            query, row = np.nonzero(products >= least[at][:, None])
            found.append((at[query], row, products[query, row]))
        query, row, score = (np.concatenate(part) for part in zip(*found))
        reach = score >= least[query]
        return query[reach], row[reach], score[reach]

    def _by_coordinates(self, direction: np.ndarray, cosine: float, few: float) -> np.ndarray | None:
        """Rows whose strongest coordinates allow the cosine; None if the best coordinate leaves more than ``few``."""
        strong = np.argsort(-np.abs(direction))[:COORDINATES]
        own = direction[strong]
        middle, width = own * cosine, np.sqrt(np.maximum((1 - own ** 2) * (1 - cosine ** 2), 0)) + 1e-9
        low, high = np.where(-own >= cosine, -2, middle - width), np.where(own >= cosine, 2, middle + width)
        starts = [np.searchsorted(self.sorted[:, c], v) for c, v in zip(strong, low)]
        ends = [np.searchsorted(self.sorted[:, c], v, side="right") for c, v in zip(strong, high)]
        best = int(np.argmin(np.subtract(ends, starts)))
        if ends[best] - starts[best] > few:
            return None
        rows = self.order[starts[best]:ends[best], strong[best]]
        values = self.directions[np.ix_(rows, strong)]
        return rows[((values >= low) & (values <= high)).all(axis=1)]

    def _products(self, queries: np.ndarray, length: float, rows) -> np.ndarray:
        if length * self.longest < 2 ** 53:         # then exact in floating point, which is faster
            return np.rint(queries.astype(np.float64) @ self.floats[rows].T).astype(np.int64)
        return queries @ self.vectors[rows].T
