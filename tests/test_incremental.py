"""Incremental catalog, daily snapshots and the streaming jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from shelfscope.functions.parsing import utc_date
from shelfscope.operators import catalog as cat
from shelfscope.plans import reports, upsert
from shelfscope.sources.tables import read_table
from shelfscope.streaming import feed_arrival, review_volume


def scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.conf.get("spark.checkpoint.dir"))


def rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_upsert_in_batches_equals_whole_table(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    whole = upsert.state_view(upsert.merge_state(None, upsert.batch_observations(raw)))
    table = upsert.ListingStateTable(spark, os.path.join(scratch(spark, "state-"), "t"))
    assert table.apply(raw, max_batches=5)
    assert table.apply(raw, max_batches=7)
    assert table.apply(raw) and not table.apply(raw)      # the rest, then nothing is pending
    cols = upsert.STATE_COLUMNS
    assert rows(table.table(), cols) == rows(whole, cols)
    # a replayed batch is a no-op; a version written without its commit is ignored
    first = sorted(table.applied())[0]
    assert table.apply(raw.filter(utc_date("ingested_at").cast("string") == first)) == []
    version, _ = table.current()
    upsert.merge_state(None, upsert.batch_observations(raw.limit(3))).write.parquet(
        os.path.join(table.path, f"v{version + 1}"))
    assert rows(table.table(), cols) == rows(whole, cols)
    assert table.table().agg(F.sum("observations")).first()[0] == \
        cat.valid_listings(raw).select("record_id").distinct().count()


def test_daily_snapshots_are_independent(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    snaps = reports.daily_snapshots(raw)
    day = snaps.select("crawl_date").first()[0]
    alone = cat.clean_catalog(raw.filter(utc_date("crawled_at") == F.lit(day)), as_of="1970-01-01")
    cols = ["data_source", "category", "clean_product_id", "record_id", "price"]
    assert rows(snaps.filter(F.col("crawl_date") == F.lit(day)), cols) == rows(alone, cols)
    out = scratch(spark, "snap-")
    before = reports.daily_catalog_snapshots(spark, small_dir, out).count()
    again = reports.daily_catalog_snapshots(spark, small_dir, out, days=[day])
    assert again.count() == before     # only that day's partition was replaced


def _split_by_ingest_day(spark, raw, folder, column):
    days = sorted(r[0] for r in raw.select(utc_date(column).cast("string")).distinct().collect())
    half = len(days) // 2
    first = raw.filter(utc_date(column).cast("string").isin(*days[:half]))
    rest = raw.filter(~utc_date(column).cast("string").isin(*days[:half]))
    return first, rest


def test_arrival_stream_resumes_exactly_once(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    work = scratch(spark, "arrive-")
    src, table, ck = (os.path.join(work, x) for x in ("in", "out", "ck"))
    first, rest = _split_by_ingest_day(spark, raw, src, "ingested_at")
    first.write.parquet(os.path.join(src, "a"))
    for q in feed_arrival.start_feed_arrival_stream(spark, src + "/*", table, ck):
        q.awaitTermination()
    rest.write.parquet(os.path.join(src, "b"))
    first.limit(20).write.parquet(os.path.join(src, "c"))          # redelivered copies
    for q in feed_arrival.start_feed_arrival_stream(spark, src + "/*", table, ck):
        q.awaitTermination()
    got = feed_arrival.read_arrivals(spark, table)
    expected = feed_arrival.arrival_counts(raw)
    cols = ["feed", "feed_category", "crawl_date", "records", "late_records", "products", "last_ingested_at"]
    assert rows(got, cols) == rows(expected, cols)


def test_review_stream_counts_each_review_once(spark, small_dir):
    reviews = read_table(spark, small_dir, "product_reviews")
    work = scratch(spark, "reviews-")
    src, table, ck = (os.path.join(work, x) for x in ("in", "out", "ck"))
    first, rest = _split_by_ingest_day(spark, reviews, src, "crawled_at")
    first.write.parquet(os.path.join(src, "a"))
    review_volume.start_review_volume_stream(spark, src + "/*", table, ck).awaitTermination()
    rest.write.parquet(os.path.join(src, "b"))
    review_volume.start_review_volume_stream(spark, src + "/*", table, ck).awaitTermination()
    rest.limit(15).withColumn("crawled_at", F.col("crawled_at") + F.expr("INTERVAL 30 DAYS")).write.parquet(
        os.path.join(src, "c"))                                     # later re-crawls of some reviews
    review_volume.start_review_volume_stream(spark, src + "/*", table, ck).awaitTermination()
    got = review_volume.read_review_totals(spark, table)
    everything = spark.read.parquet(*[os.path.join(src, x) for x in ("a", "b", "c")])
    expected = review_volume.product_totals(review_volume.review_entries(everything))
    cols = ["product_id", "reviews", "sentiment_score", "positive_count", "negative_count", "last_crawled_at"]
    assert rows(got, cols) == rows(expected, cols)
    n_ids = reviews.filter(F.col("product_id").isNotNull()).select("review_id").distinct().count()
    assert got.agg(F.sum("reviews")).first()[0] == n_ids


def test_upsert_adds_late_rows_of_a_merged_day_once(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    table = upsert.ListingStateTable(spark, os.path.join(scratch(spark, "late-"), "t"))
    early = F.col("record_id") % 2 == 0
    assert table.apply(raw.filter(early)) and table.apply(raw.filter(~early)) and not table.apply(raw)
    whole = upsert.state_view(upsert.merge_state(None, upsert.batch_observations(raw)))
    assert rows(table.table(), upsert.STATE_COLUMNS) == rows(whole, upsert.STATE_COLUMNS)


def test_upsert_of_one_record_rewrites_one_part(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    one = cat.valid_listings(raw).agg(F.max("record_id")).first()[0]
    path = os.path.join(scratch(spark, "parts-"), "t")
    upsert.ListingStateTable(spark, path, parts=16).apply(raw.filter(F.col("record_id") != one))
    table = upsert.ListingStateTable(spark, path)                       # keeps its 16 parts
    before = table.part_versions()
    assert set(before) == set(range(16)) and set(before.values()) == {1}
    assert len(table.apply(raw.filter(F.col("record_id") == one))) == 1
    after = table.part_versions()
    assert sorted(after.values()) == [1] * 15 + [2]
    assert [c for c in os.listdir(os.path.join(path, "v2")) if c.startswith("part=")] == \
        [f"part={part}" for part, version in after.items() if version == 2]
    whole = upsert.state_view(upsert.merge_state(None, upsert.batch_observations(raw)))
    assert rows(table.table(), upsert.STATE_COLUMNS) == rows(whole, upsert.STATE_COLUMNS)


def test_upsert_records_batches_without_valid_listings(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    unnamed = raw.limit(5).withColumn("product_name", F.lit(None).cast("string"))
    table = upsert.ListingStateTable(spark, os.path.join(scratch(spark, "none-"), "t"))
    assert table.apply(unnamed) and not table.apply(unnamed)
    assert table.table().count() == 0 and table.applied()


def test_streams_read_tables_of_one_file(spark, small_dir):
    got = feed_arrival.feed_arrival_stream(spark, small_dir)
    assert rows(got, got.columns) == rows(feed_arrival.arrival_counts(read_table(spark, small_dir, "feed_records")), got.columns)
    assert review_volume.review_volume_stream(spark, small_dir).count() > 0


def test_streams_read_folders_in_any_file_order(spark, small_dir, tmp_path):
    """Tables stored as folders, the last ingested rows in the first file: nothing is lost."""
    raw = read_table(spark, small_dir, "feed_records")
    reviews = read_table(spark, small_dir, "product_reviews")
    for table, time in ((raw, "ingested_at"), (reviews, "crawled_at")):
        name = "feed_records" if table is raw else "product_reviews"
        for part in reversed(_split_by_ingest_day(spark, table, None, time)):
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    got = feed_arrival.feed_arrival_stream(spark, str(tmp_path))
    assert rows(got, got.columns) == rows(feed_arrival.arrival_counts(raw), got.columns)
    got = review_volume.review_volume_stream(spark, str(tmp_path))
    expected = review_volume.product_totals(review_volume.review_entries(reviews))
    assert rows(got, got.columns) == rows(expected, got.columns)
