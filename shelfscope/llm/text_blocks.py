"""Helpers shared by the operators that process texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def expect_long_texts(spark: SparkSession, batch_mb: int = 4):
    """Let the session hand texts to Python in Arrow batches of at most ``batch_mb`` MB.

    By default a batch takes 10,000 rows or 64 MB, of which a task holds several
    copies. A smaller setting of the session stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).rstrip("b")) > batch_mb << 20:
        spark.conf.set(name, f"{batch_mb << 20}b")


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts of an Arrow column in order, as lists of about ``max_bytes``; null is empty.

    A text is never split, so a block holds at least one text of any length.
    """
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield [t or b"" for t in texts.slice(start, stop - start).cast(pa.binary()).to_pylist()]
        start = stop


def struct_array(columns: dict[str, object], types: dict[str, pa.DataType]) -> pa.StructArray:
    """A struct column from equally long columns, in the order of ``types``."""
    return pa.StructArray.from_arrays([pa.array(columns[name], kind) for name, kind in types.items()], list(types))


def read_vocabulary(folder: str | None, name: str) -> bytes:
    """Bytes of vocabulary file ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR).

    Vocabulary files are a few MB at most. They are read once where the job is
    planned and travel with its tasks, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quoted(name: str) -> Column:
    """The column called exactly ``name``, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``counts`` values; an empty group sums to 0."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return running[ends] - running[ends - counts]
