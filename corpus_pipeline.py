"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written before the next one reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import line_dedup, packing, private_data, quality, simhash
from shelfscope.llm.text_blocks import expect_long_texts, quoted
from shelfscope.session import run_dir
from shelfscope.sources.tables import table_path


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    expect_long_texts(spark)
    verdict = quality.quality_rules(F.col("text"), F.col("lang")).getField("kept")
    return docs.filter(verdict)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that a document's site repeats on many pages."""
    return _resized(line_dedup.drop_boilerplate(docs), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    expect_long_texts(spark)
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    expect_long_texts(spark)
    return _resized(docs.withColumn("text", private_data.mask_private_data(F.col("text"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens."""
    expect_long_texts(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_natural_text),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_copy),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def _resized(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and ``n_chars`` as the texts are now."""
    return changed.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else quoted(c)
                            for c in docs.columns])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in a new folder of the checkpoint folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        done = f"{folder}/{number}"
        result = stage(spark, docs, sf_dir)
        result.write.parquet(done)
        docs = spark.read.schema(result.schema).parquet(done)
    return docs
