"""Read the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfscope.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for a stream, which takes a single file only by a pattern such as this."""
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_in_file_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and add ``row_order``: its row position in the stored file(s)."""
    from pyspark.sql import functions as F

    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return df.withColumn("row_order", F.struct(F.col("_metadata.file_path").alias("file"),
                                               F.col("_metadata.row_index").alias("row")))
