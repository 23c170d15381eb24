"""Catalog jobs: each reads the input tables under ``data_dir`` and returns a DataFrame.

Jobs that must leave files behind (quarantine tables, partitioned outputs)
write them under a new run folder inside the session's shared
``spark.checkpoint.dir`` and return the result read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.parsing import utc_date
from shelfscope.operators import catalog as cat
from shelfscope.operators import market
from shelfscope.session import run_dir
from shelfscope.sources.catalog_store import write_catalog, write_result
from shelfscope.sources.tables import read_table


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ranked-list cards (feed_records) with their declared schema."""
    return read_table(spark, data_dir, "feed_records")


def catalog_of(spark: SparkSession, data_dir: str, as_of=None, columns=None) -> DataFrame:
    """The typed catalog built from the feed records under ``data_dir``.

    ``columns`` names the catalog columns a job needs beyond the keys, so the scan
    and the keep rule carry nothing else.
    """
    return cat.clean_catalog(feed_records(spark, data_dir), as_of, columns)


# Catalog columns used by the analyses.
MEASURES = ["price", "rating_value", "review_count_value"]


def load_feed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and flatten raw feed records.

    Copies of a record_id count once. Invalid rows go with their reason to a
    quarantine table; valid rows are written as Parquet partitioned by feed
    and crawl date, and returned with ``valid_rows``, the number of valid rows.
    """
    out_dir = out_dir or run_dir(spark, "load_feed_records")
    raw = feed_records(spark, data_dir).dropDuplicates(["record_id"])
    checked = raw.withColumn("problem", cat.feed_record_problem())
    checked.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    valid = checked.filter(F.col("problem").isNull()).drop("problem").withColumn("crawl_date", utc_date("crawled_at"))
    records_path = os.path.join(out_dir, "records")
    # Range-partition so each task writes few (feed, day) folders; record_id lets a hot day span tasks.
    (valid.repartitionByRange("feed", "crawl_date", "record_id")
     .write.mode("overwrite").partitionBy("feed", "crawl_date").parquet(records_path))
    stored = spark.read.schema(valid.schema).parquet(records_path)
    n = stored.count()
    return stored.select("record_id", "feed", "feed_category", "category_pos", "pos", "crawled_at",
                         "ingested_at", "n_fields", "has_product_id", "product_id", "product_name",
                         F.lit(n).cast("long").alias("valid_rows"))


def clean_listing_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          as_of=None) -> DataFrame:
    """Build the typed catalog, write it (Parquet by source, CSVs, summary) and return it."""
    from shelfscope.operators.stats import catalog_summary

    out_dir = out_dir or run_dir(spark, "clean_listing_catalog")
    full = cat.clean_catalog_full(feed_records(spark, data_dir), as_of)
    stored_path = write_catalog(full, out_dir)
    stored = spark.read.schema(full.schema).parquet(stored_path)
    catalog_summary(stored).write.mode("overwrite").json(os.path.join(out_dir, "catalog_summary"))
    return stored.select(*cat.CATALOG_COLUMNS)


def listing_dedupe_most_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per listing key chosen by most fields, earliest on ties, with candidate counts."""
    return cat.dedupe_most_complete(feed_records(spark, data_dir))


def rejected_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records the catalog drops, with reasons; written as a quarantine table."""
    out_dir = out_dir or run_dir(spark, "rejected_listings")
    rejected = cat.rejected_listings(feed_records(spark, data_dir))
    return write_result(rejected, os.path.join(out_dir, "rejected"))


def backfill_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bestsellers records with a missing id or name filled from their own product link."""
    return cat.backfill_listing_keys(feed_records(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Per category (min_rows or more): products, review HHI and price level, range and variation."""
    return market.market_concentration(catalog_of(spark, data_dir, columns=["price", "review_count_value"]), min_rows)


def top_concentrated_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n categories with the highest review HHI and the n with the highest price variation."""
    return market.top_concentrated_categories(market.market_concentration(
        catalog_of(spark, data_dir, columns=["price", "review_count_value"])), n)


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: price, rating and review statistics and distinct products."""
    return market.source_comparison(catalog_of(spark, data_dir, columns=MEASURES))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products shared by each pair of sources, with percentages of each side and sample ids."""
    return market.source_overlap(catalog_of(spark, data_dir, columns=[]))


def source_overlap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source overlap computed within each category."""
    return market.source_overlap(catalog_of(spark, data_dir, columns=[]), by=["category"])


# ---------------------------------------------------------------- descriptive statistics

def catalog_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: catalog rows, distinct products, rows per source and categories in first-seen order."""
    from shelfscope.operators import stats
    return stats.catalog_summary(cat.clean_catalog_full(feed_records(spark, data_dir), as_of))


def category_source_counts(spark, data_dir):
    """Catalog rows per category and source, zero-filled over the three sources."""
    from shelfscope.operators import stats
    return stats.category_source_counts(catalog_of(spark, data_dir, columns=[]))


def category_share(spark, data_dir):
    """Each category's share of catalog rows."""
    from shelfscope.operators import stats
    return stats.category_share(catalog_of(spark, data_dir, columns=[]))


def price_stats(spark, data_dir):
    """Price statistics overall, per category and per source, untrimmed."""
    from shelfscope.operators import stats
    return stats.measure_stats(catalog_of(spark, data_dir, columns=["price"]), "price")


def rating_stats(spark, data_dir):
    """Rating statistics overall, per category and per source."""
    from shelfscope.operators import stats
    return stats.measure_stats(catalog_of(spark, data_dir, columns=["rating_value"]), "rating_value")


def review_stats(spark, data_dir):
    """Review-count statistics and totals overall, per category and per source."""
    from shelfscope.operators import stats
    return stats.measure_stats(catalog_of(spark, data_dir, columns=["review_count_value"]), "review_count_value",
                              with_total=True)


def category_mean_ranking(spark, data_dir):
    """Categories ranked by mean rating and mean reviews; sources by mean rating."""
    from shelfscope.operators import stats
    return stats.category_mean_ranking(catalog_of(spark, data_dir, columns=MEASURES))


def measure_histograms(spark, data_dir):
    """Equal-width histograms of price (within p99), rating and reviews (within p95)."""
    from shelfscope.operators import stats
    return stats.histogram(stats.histogram_values(catalog_of(spark, data_dir, columns=MEASURES)))


def measure_density_curves(spark, data_dir):
    """Gaussian density curves of the histogram inputs, scaled to histogram counts."""
    from shelfscope.operators import stats
    return stats.density_curves(stats.histogram_values(catalog_of(spark, data_dir, columns=MEASURES)))


def rating_review_crosstab(spark, data_dir):
    """Catalog rows per rating band and review-count band, all pairs."""
    from shelfscope.operators import stats
    return stats.rating_review_crosstab(catalog_of(spark, data_dir, columns=MEASURES))


def prime_share(spark, data_dir):
    """Prime and non-Prime counts and the Prime fraction, overall and per category."""
    from shelfscope.operators import stats
    return stats.prime_share(catalog_of(spark, data_dir, columns=["is_prime"]))


def prime_price_comparison(spark, data_dir):
    """Mean and median price of Prime and of non-Prime rows."""
    from shelfscope.operators import stats
    return stats.prime_price_comparison(catalog_of(spark, data_dir, columns=["is_prime", "price"]))


def price_rating_points(spark, data_dir):
    """Rated rows within the p95 of price and reviews, as weighted scatter points."""
    from shelfscope.operators import stats
    return stats.price_rating_points(catalog_of(spark, data_dir, columns=MEASURES))


def price_zscores(spark, data_dir):
    """Z-scores of segmentation prices and the prices restored from them."""
    from shelfscope.operators import stats
    return stats.price_zscores(catalog_of(spark, data_dir, columns=["price"]))


TOP = ["product_name"] + MEASURES


def top_by_reviews(spark, data_dir, n: int = 20):
    """The n most-reviewed catalog rows."""
    from shelfscope.operators import stats
    return stats.top_rows(catalog_of(spark, data_dir, columns=TOP), "review_count_value", n)


def top_by_rating(spark, data_dir, n: int = 20, min_reviews: int = 100):
    """The n best-rated catalog rows with at least min_reviews reviews."""
    from shelfscope.operators import stats
    return stats.top_rows(catalog_of(spark, data_dir, columns=TOP), "rating_value", n, min_reviews)


def top_by_price(spark, data_dir, n: int = 20):
    """The n most expensive catalog rows."""
    from shelfscope.operators import stats
    return stats.top_rows(catalog_of(spark, data_dir, columns=TOP), "price", n)


# ---------------------------------------------------------------- models

def _segmentation(spark, data_dir):
    from shelfscope.operators import models
    return models.segment_prices(catalog_of(spark, data_dir, columns=MEASURES))


def price_segmentation(spark, data_dir):
    """Catalog rows within p99 with their price segment (exact 1-D k-means, k by silhouette)."""
    from shelfscope.operators import models
    return models.price_segmentation_rows(_segmentation(spark, data_dir))


def silhouette_sweep(spark, data_dir):
    """Mean silhouette of the price segmentation for each candidate k, marking the chosen k."""
    return _segmentation(spark, data_dir).sweep


def segment_profile(spark, data_dir):
    """Per price segment: size and price, rating and review statistics."""
    from shelfscope.operators import models
    return models.segment_profile(_segmentation(spark, data_dir).rows)


def segment_mix(spark, data_dir):
    """Each price segment's share of rows within each category, zeros included."""
    from shelfscope.operators import models
    result = _segmentation(spark, data_dir)
    return models.segment_mix(result.rows, result.k)


def price_box_stats(spark, data_dir):
    """Box-plot figures of price by category, source, Prime flag and price segment."""
    from shelfscope.operators import stats
    catalog = catalog_of(spark, data_dir, columns=MEASURES + ["is_prime"])
    from shelfscope.operators import models
    result = models.segment_prices(catalog)
    return stats.box_stats(stats.box_inputs(catalog, result.rows))


def price_elasticity(spark, data_dir):
    """Reviews-on-price and rating-on-price regressions over the trimmed complete rows."""
    from shelfscope.operators import models
    return models.price_elasticity(catalog_of(spark, data_dir, columns=MEASURES))


def price_elasticity_by_category(spark, data_dir, min_rows: int = 10):
    """The two price regressions per category (min_rows or more) after the global trim."""
    from shelfscope.operators import models
    return models.price_elasticity_by_category(catalog_of(spark, data_dir, columns=MEASURES), min_rows)


def regression_line(spark, data_dir):
    """Fitted lines with 95% confidence bands on a price grid."""
    from shelfscope.operators import models
    return models.regression_line(catalog_of(spark, data_dir, columns=MEASURES))


def top_elastic_categories(spark, data_dir, n: int = 10):
    """The n categories whose review counts move most with price."""
    from shelfscope.operators import models
    return models.top_elastic_categories(models.price_elasticity_by_category(
        catalog_of(spark, data_dir, columns=MEASURES)), n)


# ---------------------------------------------------------------- reviews and competitors

def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "product_reviews")


def review_latest_copies(spark, data_dir):
    """One row per review: its latest crawled copy, copy count and first crawl time."""
    from shelfscope.operators import reviews
    return reviews.review_latest_copies(_reviews(spark, data_dir))


def review_sentiment(spark, data_dir):
    """Per product: mean stars and positive, neutral and negative review counts."""
    from shelfscope.operators import reviews
    return reviews.review_sentiment(reviews.product_reviews_latest(_reviews(spark, data_dir)))


def review_common_words(spark, data_dir, n: int = 10):
    """Per product: the n most frequent review words longer than three characters."""
    from shelfscope.operators import reviews
    return reviews.review_common_words(reviews.product_reviews_latest(_reviews(spark, data_dir)), n)


def product_review_report(spark, data_dir):
    """Per catalog product with reviews: name, category, sentiment and top words."""
    from shelfscope.operators import reviews
    return reviews.product_review_report(catalog_of(spark, data_dir, columns=["product_name"]),
                                         reviews.product_reviews_latest(_reviews(spark, data_dir)))


def approx_review_word_counts(spark, data_dir):
    """Words making up at least 0.1% of all review tokens, with their counts."""
    from shelfscope.operators import reviews
    latest = reviews.latest_review_copies(_reviews(spark, data_dir), ["product_id", "review_text"])
    return reviews.frequent_review_words(latest)


def review_polarity_model(spark, data_dir):
    """Held-out reviews scored by a text model trained on star labels."""
    from shelfscope.operators import reviews
    from shelfscope.functions.parsing import parse_review_stars
    latest = reviews.latest_review_copies(_reviews(spark, data_dir), ["review_rating", "review_text"]).withColumn(
        "stars", parse_review_stars("review_rating"))
    scored, _ = reviews.review_polarity_model(latest)
    return scored


def _results(spark, data_dir):
    return read_table(spark, data_dir, "search_results")


def organic_competitors(spark, data_dir, n: int = 10, exclude_self: bool = False):
    """The first n named, non-sponsored results of each competitor search."""
    from shelfscope.operators import competitors
    return competitors.organic_competitors(_results(spark, data_dir), n, exclude_self).select(
        "search_id", "rank", "pos", "product_id", "product_name", "price", "is_prime")


def competitor_report(spark, data_dir):
    """Per search: organic competitors in order and their pricing, Prime against non-Prime."""
    from shelfscope.operators import competitors
    return competitors.competitor_report(_results(spark, data_dir))


def listing_pricing_strategy(spark, data_dir):
    """Per feed category: offer price spread, discount depth and Prime price gap."""
    from shelfscope.operators import competitors
    return competitors.listing_pricing_strategy(feed_records(spark, data_dir))


def price_history_daily(spark, data_dir, as_of=None, days: int = 30):
    """Last observed price per product and day over the last ``days`` days."""
    from shelfscope.operators import competitors
    return competitors.price_history_daily(feed_records(spark, data_dir), as_of, days)


def crawl_targets(spark, data_dir):
    """Pages and searches of bestsellers that the collected tables lack."""
    from shelfscope.operators import collection
    catalog = catalog_of(spark, data_dir, columns=["product_link", "product_name"])
    return collection.crawl_targets(catalog, *[read_table(spark, data_dir, name) for name in (
        "product_details", "product_reviews", "search_results")])


def lead_products(spark, data_dir, n: int = 3):
    """Up to n category lead products that have reviews, in directory order."""
    from shelfscope.operators import competitors
    return competitors.lead_products(feed_records(spark, data_dir), _reviews(spark, data_dir), n)


def listing_details_join(spark, data_dir, n: int = 5):
    """Product-page details of the first n linked products of each bestsellers category."""
    from shelfscope.operators import competitors
    return competitors.listing_details_join(feed_records(spark, data_dir),
                                            read_table(spark, data_dir, "product_details"), n)


# ---------------------------------------------------------------- scorecards, approximations, collection views

def executive_kpis(spark, data_dir):
    """One row of headline figures for the stakeholder report."""
    from shelfscope.operators import models, scorecards
    catalog = catalog_of(spark, data_dir, columns=MEASURES)
    seg = models.segment_prices(catalog)
    r = models.price_elasticity(catalog).filter(F.col("relation") == "rating_on_price").select("r").scalar()
    return scorecards.executive_kpis(catalog, seg.k, r)


def product_scorecard(spark, data_dir):
    """One row per catalog product: listings, prices, rating, sentiment and competitor prices."""
    from shelfscope.operators import competitors, reviews, scorecards
    sentiment = reviews.review_sentiment(reviews.product_reviews_latest(_reviews(spark, data_dir)))
    return scorecards.product_scorecard(catalog_of(spark, data_dir, columns=MEASURES), sentiment,
                                        competitors.competitor_report(_results(spark, data_dir)))


def category_scorecard(spark, data_dir):
    """One row per category: price and rating levels, Prime share, HHI and main segment."""
    from shelfscope.operators import models, scorecards
    catalog = catalog_of(spark, data_dir, columns=MEASURES + ["is_prime"])
    seg = models.segment_prices(catalog)
    return scorecards.category_scorecard(catalog, market.market_concentration(catalog),
                                         models.segment_mix(seg.rows, seg.k) if seg.k else None)


def approx_price_quantiles(spark, data_dir):
    """Approximate price quantiles overall and per category with bounded rank error."""
    from shelfscope.operators import scorecards
    return scorecards.approx_price_quantiles(catalog_of(spark, data_dir, columns=["price"]))


def approx_distinct_products(spark, data_dir):
    """Approximate distinct products per source and category, with roll-ups."""
    from shelfscope.operators import scorecards
    return scorecards.approx_distinct_products(catalog_of(spark, data_dir, columns=[]))


def report_labels(spark, data_dir):
    """Report figures per category and overall formatted as display labels."""
    from shelfscope.operators import scorecards
    return scorecards.report_labels(catalog_of(spark, data_dir, columns=["price", "review_count_value", "is_prime"]))


def select_target_categories(spark, data_dir, targets=None):
    """Bestsellers directory entries matching target words, else the first three."""
    from shelfscope.operators import collection
    from shelfscope.sources.tables import read_table_in_file_order
    return collection.select_target_categories(read_table_in_file_order(spark, data_dir, "listing_categories"),
                                               targets)


def category_heads(spark, data_dir, n: int = 5):
    """First n records of each feed and category from its latest crawl, with display defaults."""
    from shelfscope.operators import collection
    return collection.category_heads(feed_records(spark, data_dir), n)


def dataset_product_counts(spark, data_dir):
    """Categories or products held by each of the eight collected datasets."""
    from shelfscope.operators import collection, competitors
    raw = feed_records(spark, data_dir)
    return collection.dataset_product_counts(raw, read_table(spark, data_dir, "product_details"),
                                             _reviews(spark, data_dir), _results(spark, data_dir),
                                             competitors.price_history_daily(raw))


def listing_lateness_report(spark, data_dir):
    """Per feed and crawl day: records, late and early arrivals and the worst delay."""
    return cat.lateness_report(feed_records(spark, data_dir))


def rank_movement(spark, data_dir):
    """List-position change of each product between consecutive crawls of a list."""
    from shelfscope.operators import trends
    return trends.rank_movement(feed_records(spark, data_dir))


def price_change_alerts(spark, data_dir, threshold_pct: float = 10.0):
    """Days on which a product's daily price moved at least threshold_pct percent."""
    from shelfscope.operators import trends
    return trends.price_change_alerts(feed_records(spark, data_dir), threshold_pct)


def competitor_price_gap(spark, data_dir):
    """Per anchor product: its own mean price against its competitors' median price."""
    from shelfscope.operators import competitors
    return competitors.competitor_price_gap(catalog_of(spark, data_dir, columns=["price"]),
                                            competitors.competitor_report(_results(spark, data_dir)))


def listing_badge_share(spark, data_dir):
    """Per category and badge: badged rows, their share of the category, mean price and rating."""
    full = cat.clean_catalog_full(feed_records(spark, data_dir), columns=["badge", "price", "rating_value"])
    return market.listing_badge_share(full)


# ---------------------------------------------------------------- over time

def closest_competitors(spark, data_dir, n: int = 10):
    """Each product's closest competitors: those that most often share its search results."""
    from shelfscope.operators import competitors
    return competitors.closest_competitors(_results(spark, data_dir), n)


def category_price_index(spark, data_dir):
    """Do prices rise or fall? A monthly index per category that compares each product with itself."""
    from shelfscope.operators import timelines
    return timelines.category_price_index(read_table(spark, data_dir, "feed_records"))


def new_release_outcomes(spark, data_dir):
    """What becomes of new releases: whether and when they trend or sell best."""
    from shelfscope.operators import timelines
    return timelines.new_release_outcomes(read_table(spark, data_dir, "feed_records"))


def product_rating_timeline(spark, data_dir, out_dir: str | None = None):
    """How each product's reception develops, by the month in which reviews were written.

    Reviews without a valid date are left out; ``<out_dir>/undated_reviews``
    (JSON) says how many of all there were.
    """
    from shelfscope.operators import timelines
    dated = timelines.dated_reviews(_reviews(spark, data_dir))
    left_out = dated.agg(F.count("*").alias("reviews"), F.count_if(F.col("written").isNull()).alias("undated"))
    write_result(left_out, os.path.join(out_dir or run_dir(spark, "product_rating_timeline"), "undated_reviews"), "json")
    return timelines.product_rating_timeline(dated)
