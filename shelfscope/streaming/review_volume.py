"""Streaming per-product review totals, counting each review once across crawls.

A streaming aggregation keeps the latest copy of each review of a product. Each
micro-batch emits the reviews that changed. They are appended to a log, split
into buckets by product, and the totals of the products concerned are computed
anew from their buckets and written beside it. Both tables are partitioned by
batch id, so a batch that runs again after a restart replaces its own output.
The current totals are the latest row of each product. A review whose copies
name two products counts for both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.parsing import parse_review_stars
from shelfscope.schemas import PRODUCT_REVIEWS
from shelfscope.session import path_exists, run_dir
from shelfscope.sources.tables import stream_path

BUCKETS = 64
ENTRY_SCHEMA = "product_id string, review_id string, stars double, last_crawled_at timestamp, batch_id long, bucket int"
TOTAL_SCHEMA = ("product_id string, reviews long, sentiment_score double, positive_count long, negative_count long, "
                "last_crawled_at timestamp")
TOTAL_COLUMNS = ["product_id", "reviews", "sentiment_score", "positive_count", "negative_count", "last_crawled_at"]


def review_entries(reviews: DataFrame) -> DataFrame:
    """Latest copy per (product_id, review_id), batch or streaming: its stars and the latest crawl."""
    latest = F.struct(F.col("crawled_at"), (-F.col("pos")).alias("np"))
    return (reviews.filter(F.col("product_id").isNotNull())
            .withColumn("stars", parse_review_stars("review_rating"))
            .groupBy("product_id", "review_id")
            .agg(F.max_by("stars", latest).alias("stars"), F.max("crawled_at").alias("last_crawled_at")))


def product_totals(entries: DataFrame) -> DataFrame:
    """Totals per product, from review_entries."""
    s = F.col("stars")
    return (entries.groupBy("product_id")
            .agg(F.count("*").alias("reviews"), F.avg(s).alias("sentiment_score"),
                 F.count_if(s >= 4).alias("positive_count"), F.count_if(s <= 2).alias("negative_count"),
                 F.max("last_crawled_at").alias("last_crawled_at")))


def read_review_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Current totals: the latest written row of each product."""
    path = os.path.join(totals_dir, "totals")
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOTAL_SCHEMA)
    log = spark.read.schema(TOTAL_SCHEMA + ", batch_id long").parquet(path)
    return (log.groupBy("product_id")
            .agg(F.max_by(F.struct(*TOTAL_COLUMNS[1:]), "batch_id").alias("t"))
            .select("product_id", "t.*"))


def _write_changes(totals_dir: str):
    entries = os.path.join(totals_dir, "reviews")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed.withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS)).cast("int")).write.mode(
            "overwrite").partitionBy("bucket").parquet(os.path.join(entries, f"batch_id={batch_id}"))
        log = spark.read.schema(ENTRY_SCHEMA).parquet(entries).filter(F.col("batch_id") <= batch_id)
        touched = log.filter(F.col("batch_id") == batch_id).select("bucket", "product_id").distinct()
        latest = log.join(touched, ["bucket", "product_id"], "left_semi").groupBy("product_id", "review_id").agg(
            F.max_by(F.struct("stars", "last_crawled_at"), "batch_id").alias("r")).select("product_id", "r.*")
        product_totals(latest).write.mode("overwrite").parquet(
            os.path.join(totals_dir, "totals", f"batch_id={batch_id}"))

    return write_batch


def start_review_volume_stream(spark: SparkSession, source_dir: str, totals_dir: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over Parquet files of reviews in ``source_dir``."""
    reader = spark.readStream.schema(PRODUCT_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (review_entries(reader.parquet(source_dir)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_changes(totals_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def review_volume_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the review stream over the stored review pages until caught up; return the totals."""
    out_dir = out_dir or run_dir(spark, "review_volume_stream")
    totals = os.path.join(out_dir, "review_totals")
    start_review_volume_stream(spark, stream_path(data_dir, "product_reviews"), totals,
                               os.path.join(out_dir, "checkpoint")).awaitTermination()
    return read_review_totals(spark, totals)


# Final table of the stream, stated over the whole input at once.
REVIEW_VOLUME_STREAM_SQL = """
WITH e AS (
  SELECT product_id, review_id,
    arg_max_null(CASE WHEN contains(review_rating, 'out of 5')
                      THEN TRY_CAST(trim(split_part(review_rating, 'out of', 1)) AS DOUBLE) END,
                 (crawled_at, -pos)) AS stars,
    max(crawled_at) AS last_crawled_at
  FROM product_reviews WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT product_id, count(*) AS reviews, avg(stars) AS sentiment_score,
  count(*) FILTER (WHERE stars >= 4) AS positive_count, count(*) FILTER (WHERE stars <= 2) AS negative_count,
  max(last_crawled_at) AS last_crawled_at
FROM e GROUP BY product_id"""
