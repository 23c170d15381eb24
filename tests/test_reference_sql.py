"""Each query against its reference SQL run by DuckDB over the same tables."""

import pytest

from conftest import assert_same
from shelfscope.operators import (catalog, collection, competitors, market, models, reviews, scorecards, stats,
                                  timelines, trends)
from shelfscope.plans import jobs, reports, upsert
from shelfscope.sources import feeds
from shelfscope.streaming import feed_arrival, review_volume

CASES = [
    ("clean_listing_catalog", jobs.catalog_of, catalog.CLEAN_LISTING_CATALOG_SQL),
    ("listing_dedupe_most_complete", jobs.listing_dedupe_most_complete, catalog.LISTING_DEDUPE_MOST_COMPLETE_SQL),
    ("rejected_listings", jobs.rejected_listings, catalog.REJECTED_LISTINGS_SQL),
    ("listing_lateness_report", jobs.listing_lateness_report, catalog.LISTING_LATENESS_REPORT_SQL),
    ("market_concentration", jobs.market_concentration, market.MARKET_CONCENTRATION_SQL),
    ("top_concentrated_categories", jobs.top_concentrated_categories, market.TOP_CONCENTRATED_CATEGORIES_SQL),
    ("source_comparison", jobs.source_comparison, market.SOURCE_COMPARISON_SQL),
    ("source_overlap", jobs.source_overlap, market.SOURCE_OVERLAP_SQL),
    ("source_overlap_by_category", jobs.source_overlap_by_category, market.SOURCE_OVERLAP_BY_CATEGORY_SQL),
    ("catalog_summary", jobs.catalog_summary, stats.CATALOG_SUMMARY_SQL),
    ("category_source_counts", jobs.category_source_counts, stats.CATEGORY_SOURCE_COUNTS_SQL),
    ("category_share", jobs.category_share, stats.CATEGORY_SHARE_SQL),
    ("price_stats", jobs.price_stats, stats.PRICE_STATS_SQL),
    ("rating_stats", jobs.rating_stats, stats.RATING_STATS_SQL),
    ("review_stats", jobs.review_stats, stats.REVIEW_STATS_SQL),
    ("category_mean_ranking", jobs.category_mean_ranking, stats.CATEGORY_MEAN_RANKING_SQL),
    ("measure_histograms", jobs.measure_histograms, stats.MEASURE_HISTOGRAMS_SQL),
    ("measure_density_curves", jobs.measure_density_curves, stats.MEASURE_DENSITY_CURVES_SQL),
    ("rating_review_crosstab", jobs.rating_review_crosstab, stats.RATING_REVIEW_CROSSTAB_SQL),
    ("prime_share", jobs.prime_share, stats.PRIME_SHARE_SQL),
    ("prime_price_comparison", jobs.prime_price_comparison, stats.PRIME_PRICE_COMPARISON_SQL),
    ("price_rating_points", jobs.price_rating_points, stats.PRICE_RATING_POINTS_SQL),
    ("price_zscores", jobs.price_zscores, stats.PRICE_ZSCORES_SQL),
    ("top_by_reviews", jobs.top_by_reviews, stats.TOP_BY_REVIEWS_SQL),
    ("top_by_rating", jobs.top_by_rating, stats.TOP_BY_RATING_SQL),
    ("top_by_price", jobs.top_by_price, stats.TOP_BY_PRICE_SQL),
    ("review_latest_copies", jobs.review_latest_copies, reviews.REVIEW_LATEST_COPIES_SQL),
    ("review_sentiment", jobs.review_sentiment, reviews.REVIEW_SENTIMENT_SQL),
    ("review_common_words", jobs.review_common_words, reviews.REVIEW_COMMON_WORDS_SQL),
    ("organic_competitors", jobs.organic_competitors, competitors.ORGANIC_COMPETITORS_SQL),
    ("competitor_report", jobs.competitor_report, competitors.COMPETITOR_REPORT_SQL),
    ("listing_pricing_strategy", jobs.listing_pricing_strategy, competitors.LISTING_PRICING_STRATEGY_SQL),
    ("price_history_daily", jobs.price_history_daily, competitors.PRICE_HISTORY_DAILY_SQL),
    ("lead_products", jobs.lead_products, competitors.LEAD_PRODUCTS_SQL),
    ("listing_details_join", jobs.listing_details_join, competitors.LISTING_DETAILS_JOIN_SQL),
    ("closest_competitors", jobs.closest_competitors, competitors.CLOSEST_COMPETITORS_SQL),
    ("category_price_index", jobs.category_price_index, timelines.CATEGORY_PRICE_INDEX_SQL),
    ("new_release_outcomes", jobs.new_release_outcomes, timelines.NEW_RELEASE_OUTCOMES_SQL),
    ("product_rating_timeline", jobs.product_rating_timeline, timelines.PRODUCT_RATING_TIMELINE_SQL),
    ("category_heads", jobs.category_heads, collection.CATEGORY_HEADS_SQL),
    ("load_feed_records", jobs.load_feed_records, catalog.LOAD_FEED_RECORDS_SQL),
    ("nested_feed_export", reports.nested_feed_export, feeds.NESTED_FEED_EXPORT_SQL),
    ("profile_feed", reports.profile_feed, feeds.PROFILE_FEED_SQL),
    ("select_target_categories", jobs.select_target_categories, collection.SELECT_TARGET_CATEGORIES_SQL),
    ("dataset_product_counts", jobs.dataset_product_counts, collection.DATASET_PRODUCT_COUNTS_SQL),
    ("product_scorecard", jobs.product_scorecard, scorecards.PRODUCT_SCORECARD_SQL),
    ("price_elasticity", jobs.price_elasticity, models.PRICE_ELASTICITY_SQL),
    ("price_elasticity_by_category", jobs.price_elasticity_by_category, models.PRICE_ELASTICITY_BY_CATEGORY_SQL),
    ("top_elastic_categories", jobs.top_elastic_categories, models.TOP_ELASTIC_CATEGORIES_SQL),
    ("rank_movement", jobs.rank_movement, trends.RANK_MOVEMENT_SQL),
    ("price_change_alerts", jobs.price_change_alerts, trends.PRICE_CHANGE_ALERTS_SQL),
    ("competitor_price_gap", jobs.competitor_price_gap, competitors.COMPETITOR_PRICE_GAP_SQL),
    ("listing_badge_share", jobs.listing_badge_share, market.LISTING_BADGE_SHARE_SQL),
    ("feed_arrival_stream", feed_arrival.feed_arrival_stream, feed_arrival.FEED_ARRIVAL_STREAM_SQL),
    ("review_volume_stream", review_volume.review_volume_stream, review_volume.REVIEW_VOLUME_STREAM_SQL),
    ("catalog_latest_upsert", upsert.catalog_latest_upsert, upsert.CATALOG_LATEST_UPSERT_SQL),
    ("daily_catalog_snapshots", reports.daily_catalog_snapshots, reports.DAILY_CATALOG_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in
                                          {"clean_listing_catalog", "rejected_listings", "market_concentration",
                                           "review_common_words", "category_heads", "source_overlap", "closest_competitors",
                                           "category_price_index", "new_release_outcomes", "product_rating_timeline"}],
                         ids=lambda c: c if isinstance(c, str) else "")
def test_matches_reference_sql_on_odd_rows(spark, name, job, sql):
    import os

    from conftest import data_root, duck_for
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), duck_for(odd), sql)
