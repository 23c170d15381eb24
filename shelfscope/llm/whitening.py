"""Whitening of vectors: uncorrelated components of variance one, strongest first.

The covariance is summed up by all tasks. Its eigenvectors are found quickly in
single precision and then corrected in double precision by a few rounds of
matrix products (Ogita and Aishima's refinement), each of which doubles the
number of correct digits. Eigenvectors whose eigenvalues lie too close together
for such a correction are found by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import quoted

MAX_ROUNDS = 30
#: Eigenvalues are not told apart below this share of the largest entry.
NOISE = 1e-13


@dataclass
class Whitening:
    """What is known of ``n`` vectors: sums per dimension and the eigenvectors (rows) of their covariance."""

    n: int
    sums: list              # exact where the vectors hold whole numbers
    components: np.ndarray
    variances: np.ndarray   # falling eigenvalues, one per component
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int | None = None) -> Whitening | None:
    """Fit to all vectors of the most frequent length (the greatest, if several are), or None if there is none.

    Vectors that are null, empty or hold nulls or numbers that aren't finite
    take no part. Components without variance are left out, so equal vectors
    have none. Two passes read the vectors: one for the means, one for products
    of what is left without them. The driver holds one matrix of the vectors'
    length squared.
    """
    rows = usable(vectors, vector_col)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return None
    size, n = usual
    rows = rows.filter(F.size("vector") == size)
    sums = [total for _, total in sorted(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())]
    covariance = _products(rows, _centre(sums, n)) / n
    values, found = refined_eigenvectors(covariance)
    kept = int((values > size * np.finfo(float).eps * max(values[0], 0)).sum())
    kept = kept if components is None else min(kept, components)
    return Whitening(n, sums, found[:, :kept].T, values[:kept], float(np.trace(covariance)))


def usable(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """The non-empty vectors of finite numbers, in column ``vector``."""
    return vectors.select(quoted(vector_col).alias("vector")).filter((F.size("vector") > 0) & is_finite(F.col("vector")))


def is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's components, each divided by its standard deviation; null for vectors that can't have been fitted."""
    centre, scaled = _centre(model.sums, model.n), (model.components / np.sqrt(model.variances)[:, None]).T

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for own in batches:
            found = _matrix(own.drop_null(), centre) @ scaled
            ends = np.cumsum(np.concatenate([[0], own.is_valid().to_numpy(zero_copy_only=False)])) * scaled.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))
            yield pa.compute.if_else(own.is_valid(), lists, None)

    return project(F.when((F.size(vector) == len(model.sums)) & is_finite(vector), vector))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """How far the covariance of all whitened vectors is from the identity: the largest difference of an entry."""
    rows = vectors.select(whitened(quoted(vector_col), model).alias("vector")).filter(F.col("vector").isNotNull())
    size = len(model.variances)     # whitened vectors have a mean of 0
    return float(np.abs(_products(rows, (np.zeros(size), np.zeros(size))) / model.n - np.eye(size)).max(initial=0))


def _centre(sums: list, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The means in two parts: for whole numbers a whole part, which is taken off without rounding, and the rest."""
    whole = [s // n if isinstance(s, int) else s / n for s in sums]
    return np.array(whole), np.array([(s - w * n) / n if isinstance(s, int) else 0.0 for s, w in zip(sums, whole)])


def _matrix(vectors: pa.Array, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(centre[0]))
    return (values - centre[0]).astype(np.float64) - centre[1]


def _products(rows: DataFrame, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all vectors, less the centre, with themselves.

    Every task adds up its own rows and gives one half matrix; Spark adds these up entry by entry.
    """
    size = len(centre[0])
    upper = np.triu_indices(size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = _matrix(batch["vector"], centre)
            total += own.T @ own
        yield pa.record_batch([pa.array([total[upper]], pa.list_(pa.float64()))], ["entries"])

    sums = rows.mapInArrow(add_up, "entries array<double>").select(F.posexplode("entries")).groupBy("pos").agg(F.sum("col"))
    total = np.zeros((size, size))
    total[upper] = [entry for _, entry in sorted(sums.collect())] or 0.0
    return np.triu(total) + np.triu(total, 1).T


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in double precision."""
    scale = np.abs(matrix).max() or 1.0
    own = matrix / scale
    vectors = np.linalg.eigh(own.astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(MAX_ROUNDS):
        vectors, correction = _refined(own, vectors)
        if correction < 1e-15 or 1e-3 > correction >= last / 2:      # no digit is gained any more
            break
        last = correction
    vectors += vectors @ (np.eye(len(own)) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, own @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One round of refinement, and the size of its correction."""
    lacking = np.eye(len(matrix)) - vectors.T @ vectors         # how far from orthonormal
    turned = vectors.T @ matrix @ vectors                       # how far from diagonal
    turned = (turned + turned.T) / 2
    values = np.diag(turned) / (1 - np.diag(lacking))
    order = np.argsort(values)
    vectors, values = vectors[:, order], values[order]
    lacking, turned = (m[np.ix_(order, order)] for m in (lacking, turned))
    off = turned - np.diag(values)
    too_close = 2 * (np.linalg.norm(off, 2) + np.linalg.norm(matrix, 2) * np.linalg.norm(lacking, 2))
    # Eigenvalues that follow one another within that distance form a cluster.
    cluster = np.concatenate([[0], np.cumsum(np.diff(values) > too_close)])
    apart = cluster[:, None] != cluster[None, :]
    gaps = np.where(apart, values[None, :] - values[:, None], 1.0)
    middles = (values[None, :] + values[:, None]) / 2
    step = lacking / 2 + np.where(apart, (turned + middles * lacking) / gaps, 0.0)
    vectors = vectors + vectors @ step
    correction = float(np.abs(step).max())
    for members in np.split(np.arange(len(values)), np.flatnonzero(np.diff(cluster)) + 1):
        if len(members) > 1:
            # Less their common value, the members' small differences fill the whole range of single precision.
            own = vectors[:, members]
            inner = own.T @ (matrix @ own - own * values[members].mean())
            size = np.abs(inner).max()
            if size > NOISE:
                vectors[:, members] = own @ refined_eigenvectors((inner + inner.T) / (2 * size))[1]
                correction = max(correction, size)
    return vectors, correction
