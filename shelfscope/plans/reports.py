"""Report bundles, feed documents, daily snapshots and the incremental catalog.

Bundles build the catalog once, write it to the run folder and run every
analysis on the written table, so the raw feed is de-duplicated only once and
each result set is read from storage, not recomputed from its lineage. If the
catalog cannot be built the analyses do not start.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.parsing import utc_date
from shelfscope.operators import catalog as cat
from shelfscope.operators import market, models, stats
from shelfscope.session import run_dir
from shelfscope.sources import feeds
from shelfscope.sources.tables import read_table


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "feed_records")


def _stored_catalog(spark, data_dir, out_dir) -> DataFrame:
    path = os.path.join(out_dir, "catalog")
    catalog = cat.clean_catalog_full(_raw(spark, data_dir))
    catalog.write.mode("overwrite").partitionBy("data_source").parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def _write_sets(spark, sets: dict, out_dir: str, parallel: int = 4) -> DataFrame:
    """Write each result set as JSON; up to ``parallel`` Spark jobs run at once."""
    def write(item):
        name, df = item
        path = os.path.join(out_dir, name)
        counted = Observation()
        df.observe(counted, F.count("*").alias("rows")).write.mode("overwrite").json(path)
        return name, counted.get["rows"], path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        index = list(pool.map(write, sets.items()))
    return spark.createDataFrame(index, "result_set string, rows long, location string")


#: The exploratory result sets: name, and what makes it of the catalog.
EXPLORATORY_SETS = {
    "price_statistics": lambda catalog: stats.measure_stats(catalog, "price"),
    "rating_statistics": lambda catalog: stats.measure_stats(catalog, "rating_value"),
    "review_statistics": lambda catalog: stats.measure_stats(catalog, "review_count_value", with_total=True),
    "discount_statistics": lambda catalog: stats.measure_stats(catalog, "discount_percent"),
    "category_source_counts": stats.category_source_counts,
    "category_share": stats.category_share,
    "category_mean_ranking": stats.category_mean_ranking,
    "histograms": lambda catalog: stats.histogram(stats.histogram_values(catalog)),
    "density_curves": lambda catalog: stats.density_curves(stats.histogram_values(catalog)),
    "price_box_stats": lambda catalog: stats.box_stats(stats.box_inputs(catalog)),
    "rating_review_crosstab": stats.rating_review_crosstab,
    "prime_share": stats.prime_share,
    "prime_price_comparison": stats.prime_price_comparison,
    "top_by_reviews": lambda catalog: stats.top_rows(catalog, "review_count_value"),
    "top_by_rating": lambda catalog: stats.top_rows(catalog, "rating_value", min_reviews=100),
    "top_by_price": lambda catalog: stats.top_rows(catalog, "price"),
    "price_rating_points": stats.price_rating_points,
}


def exploratory_sets(catalog: DataFrame) -> dict:
    """The exploratory result sets of a catalog, by name (lazy DataFrames)."""
    return {name: made(catalog) for name, made in EXPLORATORY_SETS.items()}


def deep_analysis_sets(catalog: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """What makes each deep-analysis result set; prices are segmented once, when a set first needs it."""
    segments = cache(lambda: models.segment_prices(catalog))
    return {
        "price_segmentation": lambda: models.price_segmentation_rows(segments()),
        "silhouette_sweep": lambda: segments().sweep,
        "segment_profile": lambda: models.segment_profile(segments().rows),
        "segment_mix": lambda: models.segment_mix(segments().rows, segments().k),
        "price_elasticity": lambda: models.price_elasticity(catalog),
        "price_elasticity_by_category": lambda: models.price_elasticity_by_category(catalog),
        "regression_line": lambda: models.regression_line(catalog),
        "top_elastic_categories": lambda: models.top_elastic_categories(models.price_elasticity_by_category(catalog)),
        "market_concentration": lambda: market.market_concentration(catalog),
        "top_concentrated_categories": lambda: market.top_concentrated_categories(market.market_concentration(catalog)),
        "source_comparison": lambda: market.source_comparison(catalog),
        "source_overlap": lambda: market.source_overlap(catalog),
    }


def exploratory_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exploratory result sets of the catalog; returns their index."""
    out_dir = out_dir or run_dir(spark, "exploratory_report")
    catalog = _stored_catalog(spark, data_dir, out_dir)
    return _write_sets(spark, exploratory_sets(catalog), out_dir)


def deep_analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write segments, regressions, concentration and source comparison; returns their index."""
    out_dir = out_dir or run_dir(spark, "deep_analysis_report")
    catalog = _stored_catalog(spark, data_dir, out_dir)
    return _write_sets(spark, {name: made() for name, made in deep_analysis_sets(catalog).items()}, out_dir)


# The summary's five sections and the result set each one comes from.
SUMMARY_SECTIONS = {"price_analysis": "price_statistics", "rating_analysis": "rating_statistics",
                    "review_analysis": "review_statistics", "category_analysis": "category_share",
                    "prime_analysis": "prime_share"}


def _long_form(df: DataFrame, section: str) -> DataFrame:
    keys = [c for c in ("level", "group", "category") if c in df.columns]
    metrics = [f.name for f in df.schema.fields if f.name not in keys
               and f.dataType.typeName() in ("double", "long", "integer")]
    level = F.col("level") if "level" in keys else F.lit("category")
    group = F.col("group") if "group" in keys else F.col("category")
    return df.select(F.lit(section).alias("section"), level.alias("level"), group.alias("group"),
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                         for m in metrics])).alias("mv")).select("section", "level", "group", "mv.*")


def summary_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write exploratory result sets, merge the summary sections that exist, and read the summary back.

    The summary is one nested JSON document {section: {level: {group: {metric: value}}}};
    the result is its long form (section, level, group, metric, value) as read back.
    """
    out_dir = out_dir or run_dir(spark, "summary_bundle")
    catalog = _stored_catalog(spark, data_dir, out_dir)
    sets = exploratory_sets(catalog)
    wanted = {name: sets[name] for name in SUMMARY_SECTIONS.values()}
    _write_sets(spark, wanted, out_dir)
    parts = []
    for section, name in SUMMARY_SECTIONS.items():
        stored = spark.read.schema(wanted[name].schema).json(os.path.join(out_dir, name))
        parts.append(_long_form(stored, section))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    nested = (long.groupBy("section", "level", "group")
              .agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("m"))
              .groupBy("section", "level").agg(F.map_from_entries(F.collect_list(F.struct("group", "m"))).alias("g"))
              .groupBy("section").agg(F.map_from_entries(F.collect_list(F.struct("level", "g"))).alias("l"))
              .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("section", "l")))).alias("value")))
    summary_path = os.path.join(out_dir, "summary")
    nested.write.mode("overwrite").text(summary_path)
    doc = spark.read.option("wholetext", True).text(summary_path)
    schema = "map<string,map<string,map<string,map<string,double>>>>"
    s = doc.select(F.explode(F.from_json("value", schema)).alias("section", "levels"))
    s = s.select("section", F.explode("levels").alias("level", "groups"))
    s = s.select("section", "level", F.explode("groups").alias("group", "metrics"))
    return s.select("section", "level", "group", F.explode("metrics").alias("metric", "value"))


def nested_feed_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each feed as a category-keyed document; return its per-category entries as read back.

    The entries come from the written documents, so the result checks the export itself.
    """
    out_dir = out_dir or run_dir(spark, "nested_feed_export")
    raw = _raw(spark, data_dir)
    docs = os.path.join(out_dir, "feeds")
    feeds.write_feed_documents(raw, docs)
    return feeds.feed_categories(feeds.read_feed_documents(spark, docs)).drop("category_pos")


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts and shortened first-record fields per feed and category."""
    return feeds.profile_feed(_raw(spark, data_dir))


# ---------------------------------------------------------------- point-in-time and incremental catalogs

SNAPSHOT_COLUMNS = ["crawl_date", "data_source", "category", "clean_product_id", "record_id", "price",
                    "rating_value", "review_count_value", "is_prime"]


def daily_snapshots(raw: DataFrame) -> DataFrame:
    """The catalog rule applied to each UTC crawl day on its own."""
    dated = raw.withColumn("crawl_date", utc_date("crawled_at"))
    full = cat.clean_catalog_full(dated, as_of="1970-01-01", keys=["crawl_date"] + cat.LISTING_KEY,
                                  columns=["price", "rating_value", "review_count_value", "is_prime"])
    return full.select(*SNAPSHOT_COLUMNS)


def daily_catalog_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            days: list | None = None) -> DataFrame:
    """Write per-day catalogs partitioned by crawl_date; rewriting a day replaces only its partition."""
    out_dir = out_dir or run_dir(spark, "daily_catalog_snapshots")
    raw = _raw(spark, data_dir)
    if days is not None:
        raw = raw.filter(utc_date("crawled_at").isin(*days))
    path = os.path.join(out_dir, "snapshots")
    snapshots = daily_snapshots(raw)
    (snapshots.repartitionByRange("crawl_date", "data_source", "category", "clean_product_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crawl_date").parquet(path))
    return spark.read.schema(snapshots.schema).parquet(path).select(*SNAPSHOT_COLUMNS)


def _snapshot_sql() -> str:
    sql = cat.CATALOG_SQL
    sql = sql.replace("feed_category AS category,\n", "feed_category AS category,\n    (crawled_at AT TIME ZONE 'UTC')::DATE AS crawl_date,\n", 1)
    sql = sql.replace("SELECT data_source, category, clean_product_id,\n    list_reduce",
                      "SELECT crawl_date, data_source, category, clean_product_id,\n    list_reduce", 1)
    sql = sql.replace("crawled_at, pos, badge\nFROM typed", "crawled_at, pos, badge, crawl_date\nFROM typed", 1)
    return f"""
WITH snapshots AS ({sql})
SELECT crawl_date, data_source, category, clean_product_id, record_id, price, rating_value, review_count_value,
  is_prime FROM snapshots"""


DAILY_CATALOG_SNAPSHOTS_SQL = _snapshot_sql()
