"""Collection-side views: target categories, list heads and dataset sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.parsing import (absolute_url, category_product_key, non_empty, product_id_from_path,
                                          product_id_from_url, review_page_url, search_query, strip_ws)

# Category words the collection job looks for by default (case-sensitive substrings).
DEFAULT_TARGETS = ["Gadgets", "Reading", "Apparel", "Kitchen", "Play"]


def select_target_categories(directory: DataFrame, targets=None, fallback: int = 3) -> DataFrame:
    """Bestsellers directory entries whose trimmed name contains a target; else the first ``fallback``.

    ``directory`` carries ``row_order`` (its stored row order). The directory
    is small and fixed, so the fallback is decided on a one-row emptiness check.
    """
    targets = list(targets or DEFAULT_TARGETS)
    rows = (directory.filter((F.col("feed") == "bestsellers") & F.col("url").isNotNull())
            .select(strip_ws("category_name").alias("name"), "url", "row_order"))
    first_match = F.lit(None).cast("string")
    for t in reversed(targets):
        first_match = F.when(F.col("name").contains(t), F.lit(t)).otherwise(first_match)
    matched = rows.withColumn("matched", first_match).filter(F.col("matched").isNotNull())
    if not matched.isEmpty():
        return matched.select("name", "url", "matched")
    w = Window.orderBy("row_order")
    return (rows.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= fallback)
            .select("name", "url", F.lit(None).cast("string").alias("matched")))


def category_heads(raw: DataFrame, n: int = 5) -> DataFrame:
    """First n records of each feed and category from its latest crawl, with display defaults."""
    latest = raw.groupBy("feed", "feed_category").agg(F.max("crawled_at").alias("crawled_at"))
    heads = raw.join(latest, ["feed", "feed_category", "crawled_at"], "left_semi").dropDuplicates(["record_id"])
    w = Window.partitionBy("feed", "feed_category").orderBy("pos", "record_id")
    na = F.lit("N/A")
    return (heads.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("feed", F.upper("feed_category").alias("category"), "rank", "record_id",
                    product_id_from_path(F.col("product_link")).alias("product_id"),
                    F.coalesce("product_name", F.lit("Unknown Product")).alias("name"),
                    F.coalesce("discounted_price", na).alias("price"), F.coalesce("rating", na).alias("rating"),
                    F.coalesce("review_count", na).alias("reviews")))


CATEGORY_HEADS_SQL = """
WITH recs AS (SELECT DISTINCT * FROM feed_records),
latest AS (SELECT feed, feed_category, max(crawled_at) AS crawled_at FROM recs GROUP BY ALL),
heads AS (
  SELECT r.* EXCLUDE (rank),
    (row_number() OVER (PARTITION BY r.feed, r.feed_category ORDER BY r.pos, r.record_id))::INT AS head_rank
  FROM recs r JOIN latest l ON r.feed = l.feed AND r.feed_category = l.feed_category AND r.crawled_at = l.crawled_at),
parts AS (SELECT *, string_split(product_link, '/') AS p FROM heads WHERE head_rank <= 5)
SELECT feed, upper(feed_category) AS category, head_rank AS rank, record_id,
  COALESCE(CASE WHEN list_position(p, 'dp') IS NOT NULL AND list_position(p, 'dp') < len(p)
                THEN p[list_position(p, 'dp') + 1] END, 'Unknown') AS product_id,
  COALESCE(product_name, 'Unknown Product') AS name, COALESCE(discounted_price, 'N/A') AS price,
  COALESCE(rating, 'N/A') AS rating, COALESCE(review_count, 'N/A') AS reviews
FROM parts"""


def dataset_product_counts(raw: DataFrame, details: DataFrame, reviews: DataFrame, results: DataFrame,
                           history: DataFrame) -> DataFrame:
    """Categories or products held by each of the eight collected datasets."""
    spark = raw.sparkSession
    feeds = (raw.groupBy("feed").agg(F.count_distinct("feed_category").alias("key_count"))
             .withColumnRenamed("feed", "dataset"))
    parts = [
        feeds,
        details.agg(F.count_distinct("product_id").alias("key_count")).select(F.lit("product_details").alias("dataset"), "key_count"),
        reviews.agg(F.count_distinct("product_id").alias("key_count")).select(F.lit("product_reviews").alias("dataset"), "key_count"),
        reviews.agg(F.count_distinct("product_id").alias("key_count")).select(F.lit("review_sentiment").alias("dataset"), "key_count"),
        results.agg(F.count_distinct("anchor_product_id").alias("key_count")).select(F.lit("search_results").alias("dataset"), "key_count"),
        history.agg(F.count_distinct("clean_product_id").alias("key_count")).select(F.lit("price_history").alias("dataset"), "key_count"),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    names = ["bestsellers", "trends", "new_releases", "product_details", "product_reviews", "review_sentiment",
             "search_results", "price_history"]
    grid = F.broadcast(spark.createDataFrame([(x,) for x in names], "dataset string"))
    return (grid.join(counts, "dataset", "left")
            .select("dataset", F.coalesce("key_count", F.lit(0)).cast("long").alias("key_count")))


SELECT_TARGET_CATEGORIES_SQL = """
WITH d AS (
  SELECT trim(category_name) AS name, url, row_number() OVER () AS rn FROM listing_categories
  WHERE feed = 'bestsellers' AND url IS NOT NULL),
m AS (
  SELECT name, url, rn, CASE WHEN contains(name, 'Gadgets') THEN 'Gadgets' WHEN contains(name, 'Reading') THEN 'Reading'
    WHEN contains(name, 'Apparel') THEN 'Apparel' WHEN contains(name, 'Kitchen') THEN 'Kitchen'
    WHEN contains(name, 'Play') THEN 'Play' END AS matched FROM d)
SELECT name, url, matched FROM m WHERE matched IS NOT NULL
UNION ALL
SELECT name, url, NULL FROM m WHERE NOT EXISTS (SELECT 1 FROM m WHERE matched IS NOT NULL) AND rn <= 3"""


def _dataset_counts_sql() -> str:
    from shelfscope.operators.competitors import PRICE_HISTORY_DAILY_SQL
    return f"""
WITH counts AS (
  SELECT feed AS dataset, count(DISTINCT feed_category) AS key_count FROM feed_records GROUP BY feed
  UNION ALL SELECT 'product_details', count(DISTINCT product_id) FROM product_details
  UNION ALL SELECT 'product_reviews', count(DISTINCT product_id) FROM product_reviews
  UNION ALL SELECT 'review_sentiment', count(DISTINCT product_id) FROM product_reviews
  UNION ALL SELECT 'search_results', count(DISTINCT anchor_product_id) FROM search_results
  UNION ALL SELECT 'price_history', count(DISTINCT clean_product_id) FROM ({PRICE_HISTORY_DAILY_SQL}))
SELECT d.dataset, COALESCE(c.key_count, 0) AS key_count
FROM (VALUES ('bestsellers'), ('trends'), ('new_releases'), ('product_details'), ('product_reviews'),
             ('review_sentiment'), ('search_results'), ('price_history')) d(dataset)
LEFT JOIN counts c ON c.dataset = d.dataset"""


DATASET_PRODUCT_COUNTS_SQL = _dataset_counts_sql()


def crawl_targets(catalog: DataFrame, details: DataFrame, reviews: DataFrame, searches: DataFrame) -> DataFrame:
    """What to crawl next for bestsellers: product pages, review pages and competitor searches not yet collected.

    One row per product and target with its address or search text and the key
    under which the result is stored. A product's listing with a link counts
    first, then the first category in text order.
    """
    own = catalog.filter((F.col("data_source") == "bestsellers") & F.col("clean_product_id").rlike("^[A-Z0-9]{10}$"))
    listing = F.struct("category", "product_link", "product_name")
    no_link = non_empty("product_link").isNull()
    own = own.groupBy(F.col("clean_product_id").alias("product_id")).agg(
        F.min_by(listing, F.struct(no_link, "category")).alias("l")).select("product_id", "l.*")
    locators = {"details": absolute_url("product_link"), "reviews": review_page_url("product_id"),
                "search": search_query("product_name", "category")}
    targets = own.select("product_id", "category", F.explode(F.array(*[
        F.struct(F.lit(target).alias("target"), locator.alias("locator")) for target, locator in locators.items()
    ])).alias("t")).select("product_id", "t.*", "category").filter(F.col("locator").isNotNull())
    collected = [
        ("details", details.select(F.coalesce("product_id", product_id_from_url(F.col("product_url"))))),
        ("reviews", reviews.select("product_id")), ("search", searches.select("anchor_product_id"))]
    done = None
    for target, ids in collected:
        ids = ids.toDF("product_id").distinct().withColumn("target", F.lit(target))
        done = ids if done is None else done.union(ids)
    return targets.join(done, ["product_id", "target"], "left_anti").select(
        "product_id", "target", "locator", "category",
        category_product_key("category", "product_id").alias("storage_key"))
