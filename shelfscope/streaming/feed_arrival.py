"""Streaming arrival counts of feed records per feed, category and crawl day.

Two checkpointed streams read the same arriving files:

- record counts: the state store keeps every record_id, so a redelivered copy is dropped
  whenever it comes and a record counts however late it is; records, late records and
  the last ingest time are then counted per (feed, category, crawl day);
- product counts: each (feed, category, crawl day, product) is kept once in the state
  store and counted per (feed, category, crawl day), so no state row holds a whole
  group's products.

Late crawl days are plain group keys, so a late row updates its day and nothing is
dropped. Both aggregates are small (feeds x categories x days); each micro-batch
overwrites its result table, which with the checkpoints makes restarts exactly-once.
The current table joins the two results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.parsing import hours_between, non_empty, utc_date
from shelfscope.schemas import FEED_RECORDS
from shelfscope.session import path_exists, run_dir
from shelfscope.sources.tables import stream_path

GROUP = ["feed", "feed_category", "crawl_date"]


def record_counts(records: DataFrame) -> DataFrame:
    """Records, late records and last ingest time per (feed, feed_category, crawl_date)."""
    deduped = records.dropDuplicates(["record_id"])
    late = hours_between("ingested_at", "crawled_at") > 24
    return (deduped.groupBy("feed", "feed_category", utc_date("crawled_at").alias("crawl_date"))
            .agg(F.count("*").alias("records"), F.count_if(late).alias("late_records"),
                 F.max("ingested_at").alias("last_ingested_at")))


def product_counts(records: DataFrame) -> DataFrame:
    """Distinct non-empty product ids per (feed, feed_category, crawl_date)."""
    keyed = (records.select("feed", "feed_category", utc_date("crawled_at").alias("crawl_date"),
                            non_empty("product_id").alias("product_id"))
             .filter(F.col("product_id").isNotNull())
             .dropDuplicates(GROUP + ["product_id"]))
    return keyed.groupBy(*GROUP).agg(F.count("*").alias("products"))


def arrival_counts(records: DataFrame) -> DataFrame:
    """Batch form of the arrival table over a whole input."""
    return combine(record_counts(records), product_counts(records))


def combine(records: DataFrame, products: DataFrame) -> DataFrame:
    return (records.join(products, GROUP, "left")
            .select(*GROUP, "records", "late_records", F.coalesce("products", F.lit(0)).cast("long").alias("products"),
                    "last_ingested_at"))


def _overwrite(path: str):
    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write_batch


def start_feed_arrival_stream(spark: SparkSession, source_dir: str, arrivals: str, checkpoint: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Start both streams over Parquet files of feed records arriving in ``source_dir``."""
    def source():
        reader = spark.readStream.schema(FEED_RECORDS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source_dir)

    queries = []
    for name, frame in (("records", record_counts(source())), ("products", product_counts(source()))):
        writer = (frame.writeStream.outputMode("complete")
                  .option("checkpointLocation", os.path.join(checkpoint, name))
                  .foreachBatch(_overwrite(os.path.join(arrivals, name))))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_arrivals(spark: SparkSession, arrivals: str) -> DataFrame:
    """Current arrival table from the two result tables."""
    group = "feed string, feed_category string, crawl_date date"
    records, products = (
        spark.read.schema(f"{group}, {counts}").parquet(path) if path_exists(spark, path := os.path.join(arrivals, name))
        else spark.createDataFrame([], f"{group}, {counts}")
        for name, counts in (("records", "records long, late_records long, last_ingested_at timestamp"),
                             ("products", "products long")))
    return combine(records, products)


def feed_arrival_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the arrival streams over the stored feed records until caught up; return the table."""
    out_dir = out_dir or run_dir(spark, "feed_arrival_stream")
    table = os.path.join(out_dir, "arrivals")
    for query in start_feed_arrival_stream(spark, stream_path(data_dir, "feed_records"), table,
                                           os.path.join(out_dir, "checkpoint")):
        query.awaitTermination()
    return read_arrivals(spark, table)


# Final table of the stream, stated over the whole input at once (copies are exact rows).
FEED_ARRIVAL_STREAM_SQL = """
SELECT feed, feed_category, (crawled_at AT TIME ZONE 'UTC')::DATE AS crawl_date, count(*) AS records,
  count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(crawled_at)) / 3600000000.0 > 24) AS late_records,
  count(DISTINCT NULLIF(product_id, '')) AS products, max(ingested_at) AS last_ingested_at
FROM (SELECT DISTINCT * FROM feed_records) GROUP BY ALL"""
