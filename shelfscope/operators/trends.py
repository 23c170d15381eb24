"""Movement over time: list positions between crawls and day-over-day prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.operators.catalog import valid_listings
from shelfscope.operators.competitors import PRICE_HISTORY_DAILY_SQL, _VALID_SQL, price_history_daily


def rank_movement(raw: DataFrame) -> DataFrame:
    """Per list (feed, category) and product: its position in each crawl against the previous crawl.

    A product's position in a crawl is its best (smallest) pos there. ``move`` is
    previous position minus current one, so climbing the list is positive; the first
    crawl a product appears in has no previous position.
    """
    per_crawl = (valid_listings(raw)
                 .groupBy("data_source", "category", "clean_product_id", "crawled_at")
                 .agg(F.min("pos").alias("pos")))
    w = Window.partitionBy("data_source", "category", "clean_product_id").orderBy("crawled_at")
    return (per_crawl
            .withColumn("prev_crawled_at", F.lag("crawled_at").over(w))
            .withColumn("prev_pos", F.lag("pos").over(w))
            .select("data_source", "category", "clean_product_id", "crawled_at", "pos", "prev_crawled_at",
                    "prev_pos", (F.col("prev_pos") - F.col("pos")).alias("move")))


RANK_MOVEMENT_SQL = _VALID_SQL + """,
per_crawl AS (
  SELECT feed AS data_source, feed_category AS category, clean_product_id, crawled_at, min(pos) AS pos
  FROM valid GROUP BY ALL)
SELECT data_source, category, clean_product_id, crawled_at, pos,
  lag(crawled_at) OVER w AS prev_crawled_at, lag(pos) OVER w AS prev_pos, lag(pos) OVER w - pos AS move
FROM per_crawl
WINDOW w AS (PARTITION BY data_source, category, clean_product_id ORDER BY crawled_at)"""


def price_change_alerts(raw: DataFrame, threshold_pct: float = 10.0, as_of=None, days: int = 30) -> DataFrame:
    """Days on which a product's daily price moved at least ``threshold_pct`` from its previous observed day."""
    daily = price_history_daily(raw, as_of, days)
    w = Window.partitionBy("clean_product_id").orderBy("date")
    moved = (daily.withColumn("prev_date", F.lag("date").over(w))
             .withColumn("prev_price", F.lag("price").over(w))
             .withColumn("change_pct", F.when(F.col("prev_price") > 0,
                                              (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)))
    return (moved.filter(F.abs("change_pct") >= threshold_pct)
            .select("clean_product_id", "date", "price", "prev_date", "prev_price", "change_pct"))


PRICE_CHANGE_ALERTS_SQL = f"""
WITH daily AS ({PRICE_HISTORY_DAILY_SQL}),
moved AS (
  SELECT clean_product_id, date, price,
    lag(date) OVER (PARTITION BY clean_product_id ORDER BY date) AS prev_date,
    lag(price) OVER (PARTITION BY clean_product_id ORDER BY date) AS prev_price
  FROM daily)
SELECT clean_product_id, date, price, prev_date, prev_price, (price - prev_price) / prev_price * 100 AS change_pct
FROM moved WHERE prev_price > 0 AND abs((price - prev_price) / prev_price * 100) >= 10"""
