"""Write and read the catalog and other result tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfscope.session import path_exists


def write_catalog(catalog: DataFrame, out_dir: str) -> str:
    """Write the catalog as Parquet partitioned by data_source, one CSV folder per
    source and one combined CSV folder. Returns the Parquet path."""
    parquet_path = os.path.join(out_dir, "catalog.parquet")
    catalog.write.mode("overwrite").partitionBy("data_source").parquet(parquet_path)
    stored = catalog.sparkSession.read.schema(catalog.schema).parquet(parquet_path)
    by_source = (stored.write.mode("overwrite").partitionBy("data_source")
                 .option("header", True).option("escape", '"'))
    combined = stored.write.mode("overwrite").option("header", True).option("escape", '"')
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(by_source.csv, os.path.join(out_dir, "by_source_csv")),
                pool.submit(combined.csv, os.path.join(out_dir, "catalog_csv"))]
        for f in done:
            f.result()
    return parquet_path


def read_catalog(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a catalog written by write_catalog: Parquet, else the combined CSV."""
    parquet_path = os.path.join(path, "catalog.parquet")
    if schema is None or path_exists(spark, parquet_path):
        return (spark.read.schema(schema) if schema else spark.read).parquet(parquet_path)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(os.path.join(path, "catalog_csv")))


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a result and return it read back from storage (cuts the lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    out = df.sparkSession.read.format(fmt).schema(df.schema).load(path)
    return out.select(*df.columns)
