"""What happens over time: price indices, the fate of new releases, ratings by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.parsing import parse_count, parse_price_strict, parse_review_stars, utc_date
from shelfscope.operators.catalog import valid_listings
from shelfscope.operators.competitors import _VALID_SQL
from shelfscope.operators.reviews import latest_review_copies

ALL_CATEGORIES = "all"


def category_price_index(raw: DataFrame) -> DataFrame:
    """Monthly price index per category and for ``all``, from products priced in two months running.

    ``change`` is the geometric mean of those products' price ratios, so products
    that come or go don't move the index. It starts at 100, and every month up to
    a category's last one has a row.
    """
    priced = valid_listings(raw.dropDuplicates(["record_id"])).withColumn("p", parse_price_strict("discounted_price"))
    priced = priced.filter(F.col("p") > 0)
    month = F.trunc(utc_date("crawled_at"), "month")
    # Sums per category give both groups' means, so a record is not doubled before it is added up.
    sums = priced.groupBy("category", "clean_product_id", month.alias("month")).agg(F.sum("p").alias("total"), F.count("p").alias("n"))
    groups = F.explode(F.array("category", F.lit(ALL_CATEGORIES)))
    means = sums.withColumn("category", groups).groupBy("category", "clean_product_id", "month").agg(
        (F.sum("total") / F.sum("n")).alias("mean"))
    before = Window.partitionBy("category", "clean_product_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    ratio = means.withColumn("ratio", F.when(follows, F.log(F.col("mean") / F.lag("mean").over(before))))
    moves = ratio.groupBy("category", "month").agg(
        F.count("*").alias("products"), F.count("ratio").alias("matched"), F.avg("ratio").alias("move"))
    span = moves.groupBy("category").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("category").orderBy("month")
    return span.join(moves, ["category", "month"], "left").select(
        "category", "month", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("products", "matched")],
        F.exp("move").alias("change"),
        (100 * F.exp(F.sum(F.coalesce("move", F.lit(0.0))).over(so_far))).alias("price_index"))


CATEGORY_PRICE_INDEX_SQL = _VALID_SQL + r""",
priced AS (
  SELECT feed_category, clean_product_id, date_trunc('month', crawled_at AT TIME ZONE 'UTC')::DATE AS month,
    TRY_CAST(replace(regexp_extract(discounted_price, '[\d,]+\.\d+', 0), ',', '') AS DOUBLE) AS p
  FROM valid),
grouped AS (SELECT feed_category AS category, * FROM priced WHERE p > 0
            UNION ALL SELECT 'all', * FROM priced WHERE p > 0),
means AS (SELECT category, clean_product_id, month, avg(p) AS mean FROM grouped GROUP BY ALL),
moves AS (
  SELECT m.category, m.month, count(*) AS products, count(b.mean) AS matched, avg(ln(m.mean / b.mean)) AS move
  FROM means m LEFT JOIN means b ON b.category = m.category AND b.clean_product_id = m.clean_product_id
    AND b.month = m.month - INTERVAL 1 MONTH
  GROUP BY ALL),
grid AS (SELECT category, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
         FROM moves GROUP BY category)
SELECT category, month, COALESCE(products, 0) AS products, COALESCE(matched, 0) AS matched, exp(move) AS change,
  100 * exp(sum(COALESCE(move, 0)) OVER (PARTITION BY category ORDER BY month)) AS price_index
FROM grid LEFT JOIN moves USING (category, month)"""


def new_release_outcomes(raw: DataFrame) -> DataFrame:
    """Per new release: when it was first listed, and when and how high it came on the other lists after that.

    A product's records are first reduced to one row per feed and crawl time, so
    even one that is on every list has no more rows than there were crawls.
    """
    records = valid_listings(raw).select("clean_product_id", "feed", "crawled_at", "pos", "record_id", "feed_category")
    seen = records.groupBy("clean_product_id", "feed", "crawled_at").agg(
        F.min(F.struct("pos", "record_id", "feed_category")).alias("best"))
    new, trend, best = (F.col("feed") == feed for feed in ("new_releases", "trends", "bestsellers"))
    at = F.col("crawled_at")
    own = seen.withColumn("start", F.min(F.when(new, at)).over(Window.partitionBy("clean_product_id")))
    own = own.filter(F.col("start").isNotNull())
    later = at > F.col("start")
    found = own.groupBy("clean_product_id").agg(
        F.min("start").alias("first_seen_at"),
        F.min_by("best.feed_category", F.when(new, F.struct("crawled_at", "best"))).alias("first_category"),
        F.coalesce(F.bool_or(best & ~later), F.lit(False)).alias("was_bestseller"),
        F.min(F.when(trend & later, at)).alias("trend_at"), F.min(F.when(best & later, at)).alias("bestseller_at"),
        F.min(F.when(best & later, F.col("best.pos"))).alias("best_pos"))
    days = (F.unix_micros("bestseller_at") - F.unix_micros("first_seen_at")) / 86_400_000_000
    return found.select("clean_product_id", "first_seen_at", "first_category", "was_bestseller", "trend_at", "bestseller_at",
                        days.alias("days_to_bestseller"), "best_pos")


NEW_RELEASE_OUTCOMES_SQL = _VALID_SQL + """,
firsts AS (
  SELECT clean_product_id, min(crawled_at) AS first_seen_at,
    arg_min(feed_category, (crawled_at, pos, record_id)) AS first_category
  FROM valid WHERE feed = 'new_releases' GROUP BY clean_product_id),
outcomes AS (
  SELECT clean_product_id, first_seen_at, first_category,
    COALESCE(bool_or(feed = 'bestsellers' AND crawled_at <= first_seen_at), false) AS was_bestseller,
    min(crawled_at) FILTER (WHERE feed = 'trends' AND crawled_at > first_seen_at) AS trend_at,
    min(crawled_at) FILTER (WHERE feed = 'bestsellers' AND crawled_at > first_seen_at) AS bestseller_at,
    min(pos) FILTER (WHERE feed = 'bestsellers' AND crawled_at > first_seen_at) AS best_pos
  FROM firsts JOIN valid USING (clean_product_id) GROUP BY ALL)
SELECT clean_product_id, first_seen_at, first_category, was_bestseller, trend_at, bestseller_at,
  (epoch_us(bestseller_at) - epoch_us(first_seen_at)) / 86400000000 AS days_to_bestseller, best_pos
FROM outcomes"""


def review_date(text) -> Column:
    """The date that ends a text, as in "... on March 3, 2025"; null if there is none or it doesn't exist."""
    parts = [F.regexp_extract(text, r"(?iU)\b([a-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$", i) for i in (1, 2, 3)]
    return F.try_to_timestamp(F.concat_ws(" ", F.initcap(parts[0]), *parts[1:]), F.lit("MMMM d yyyy")).cast("date")


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """The latest copy of each review of a product, with ``stars`` and ``written``, which can be null."""
    latest = latest_review_copies(reviews.filter(F.col("product_id").isNotNull()),
                                  ["product_id", "review_rating", "review_date", "verified_purchase", "helpful_votes"])
    return latest.withColumn("stars", parse_review_stars("review_rating")).withColumn("written", review_date("review_date"))


def product_rating_timeline(dated: DataFrame) -> DataFrame:
    """Per product and month of writing: reviews, stars, verified purchases, helpful votes, and the rating to date."""
    votes = F.coalesce(parse_count("helpful_votes"), F.when(F.col("helpful_votes").startswith("One"), 1), F.lit(0))
    months = dated.filter(F.col("written").isNotNull()).groupBy(
        "product_id", F.trunc("written", "month").alias("month")).agg(
        F.count("*").alias("reviews"), F.sum("stars").alias("total"), F.count("stars").alias("rated"),
        F.count_if("verified_purchase").alias("verified"), F.sum(votes).alias("helpful_votes"))
    so_far = Window.partitionBy("product_id").orderBy("month")
    return months.select(
        "product_id", "month", "reviews", F.try_divide("total", "rated").alias("stars_mean"), "verified", "helpful_votes",
        F.sum("reviews").over(so_far).alias("reviews_to_date"),
        F.try_divide(F.sum("total").over(so_far), F.sum("rated").over(so_far)).alias("stars_to_date"))


PRODUCT_RATING_TIMELINE_SQL = r"""
WITH latest AS (
  SELECT arg_max(r, (crawled_at, -pos)) AS r FROM product_reviews r WHERE product_id IS NOT NULL GROUP BY review_id),
parsed AS (
  SELECT r.product_id, r.verified_purchase,
    CASE WHEN contains(r.review_rating, 'out of 5')
         THEN TRY_CAST(trim(split_part(r.review_rating, 'out of', 1)) AS DOUBLE) END AS stars,
    try_strptime(regexp_extract(r.review_date, '([A-Za-z]+\s+\d{1,2},\s*\d{4})\s*$', 1), '%B %d, %Y')::DATE AS written,
    CASE WHEN regexp_matches(r.helpful_votes, '\d') THEN replace(regexp_extract(r.helpful_votes, '[\d,]+', 0), ',', '')::BIGINT
         WHEN r.helpful_votes LIKE 'One%' THEN 1 ELSE 0 END AS votes
  FROM latest),
months AS (
  SELECT product_id, date_trunc('month', written)::DATE AS month, count(*) AS reviews, avg(stars) AS stars_mean,
    count(*) FILTER (WHERE verified_purchase) AS verified, sum(votes)::BIGINT AS helpful_votes,
    sum(stars) AS total, count(stars) AS rated
  FROM parsed WHERE written IS NOT NULL GROUP BY ALL)
SELECT product_id, month, reviews, stars_mean, verified, helpful_votes,
  (sum(reviews) OVER so_far)::BIGINT AS reviews_to_date,
  (sum(total) OVER so_far) / nullif(sum(rated) OVER so_far, 0) AS stars_to_date
FROM months WINDOW so_far AS (PARTITION BY product_id ORDER BY month)"""
