"""One-row-per-entity summaries, headline KPIs, approximate aggregates and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.labels import currency_label, percent_label, short_count_label
from shelfscope.operators.stats import with_overall


def executive_kpis(catalog: DataFrame, segment_count: int | None, price_rating_r) -> DataFrame:
    """One row of headline figures; ``price_rating_r`` is a Column (scalar) or a number."""
    r = price_rating_r if hasattr(price_rating_r, "alias") else F.lit(price_rating_r).cast("double")
    base = catalog.agg(F.count("*").alias("total_rows"), F.count_distinct("clean_product_id").alias("unique_products"),
                       F.count_distinct("category").alias("categories"), F.avg("price").alias("avg_price"),
                       F.avg("rating_value").alias("avg_rating"))
    return base.select("*", F.lit(segment_count).cast("int").alias("segment_count"),
                       r.alias("price_rating_r")).withColumn(
        "correlation_direction",
        F.when(F.col("price_rating_r") > 0, "positive").when(F.col("price_rating_r") < 0, "negative")
        .otherwise("none"))


def product_scorecard(catalog: DataFrame, sentiment: DataFrame, competitors: DataFrame) -> DataFrame:
    """Per catalog product: listings, sources, price range, rating, sentiment, competitor prices."""
    base = (catalog.groupBy("clean_product_id")
            .agg(F.count("*").alias("listings"), F.array_sort(F.collect_set("data_source")).alias("sources"),
                 F.min("price").alias("price_min"), F.max("price").alias("price_max"),
                 F.avg("rating_value").alias("rating_mean"), F.max("review_count_value").alias("reviews_max")))
    sent = sentiment.select(F.col("product_id").alias("clean_product_id"), "sentiment_score",
                            F.col("review_count").alias("rc"))
    comp = (competitors.groupBy(F.col("anchor_product_id").alias("clean_product_id"))
            .agg(F.median("price_median").alias("competitor_median")))
    return (base.join(sent, "clean_product_id", "left").join(comp, "clean_product_id", "left")
            .select("clean_product_id", "listings", "sources", "price_min", "price_max", "rating_mean",
                    "reviews_max", "sentiment_score", F.coalesce("rc", F.lit(0)).cast("long").alias("review_count"),
                    "competitor_median"))


def category_scorecard(catalog: DataFrame, concentration: DataFrame, mix: DataFrame | None) -> DataFrame:
    """Per category: rows, price and rating means, Prime fraction, HHI and main segment."""
    base = (catalog.groupBy("category")
            .agg(F.count("*").alias("rows"), F.avg("price").alias("price_mean"),
                 F.avg("rating_value").alias("rating_mean"),
                 (F.count_if(F.col("is_prime")) / F.count("*")).alias("prime_fraction")))
    out = base.join(concentration.select("category", "hhi"), "category", "left")
    if mix is None:
        return out.withColumn("main_segment", F.lit(None).cast("string"))
    w = Window.partitionBy("category").orderBy(F.col("rows").desc(), F.col("segment"))
    main = (mix.filter(F.col("rows") > 0).withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1)
            .select("category", F.col("label").alias("main_segment")))
    return out.join(main, "category", "left").select("category", "rows", "price_mean", "rating_mean",
                                                     "prime_fraction", "hhi", "main_segment")


# ---------------------------------------------------------------- approximate aggregates

QUANTILES = [0.25, 0.5, 0.75, 0.95, 0.99]


def approx_price_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price quantiles overall and per category with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group instead of every value.
    """
    g = (catalog.groupingSets([[], ["category"]], "category")
         .agg(F.grouping_id().alias("gid"), F.count("price").alias("n"),
              F.percentile_approx("price", QUANTILES, accuracy).alias("q")))
    g = with_overall(g, 1, ["n"])
    names = ["p25", "p50", "p75", "p95", "p99"]
    return g.select(F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("category")).alias("group"), "n",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_products(catalog: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct products per (source, category) with 'all' roll-ups, by theta sketches.

    A sketch is exact up to 2^``lg_entries`` products and then off by about one
    part in the root of that number. The roll-ups merge the groups' sketches.
    """
    ds, cat = F.col("data_source"), F.col("category")
    groups = catalog.groupBy(ds, cat).agg(F.count("*").alias("n"),
                                          F.theta_sketch_agg("clean_product_id", lg_entries).alias("sketch"))
    every = F.lit("all")
    rolled = groups.select("n", "sketch", F.explode(F.array(*[
        F.struct(d.alias("data_source"), c.alias("category")) for d in (ds, every) for c in (cat, every)])).alias("g"))
    return rolled.groupBy("g").agg(F.sum("n").alias("rows"), F.theta_union_agg("sketch", lg_entries).alias("sketch")).select(
        "g.data_source", "g.category", "rows", F.theta_sketch_estimate("sketch").cast("long").alias("distinct_estimate"))


# ---------------------------------------------------------------- labels

def report_labels(catalog: DataFrame) -> DataFrame:
    """Per category and overall: mean price, review total and Prime share as display labels."""
    g = (catalog.groupingSets([[], ["category"]], "category")
         .agg(F.grouping_id().alias("gid"), F.count("*").alias("rows"), F.avg("price").alias("avg_price"),
              F.coalesce(F.sum("review_count_value"), F.lit(0)).alias("total_reviews"),
              (F.count_if(F.col("is_prime")) / F.count("*") * 100).alias("prime_pct")))
    return g.select(F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("category")).alias("group"),
                    "rows", "avg_price", currency_label("avg_price").alias("avg_price_label"),
                    "total_reviews", short_count_label("total_reviews").alias("total_reviews_label"),
                    "prime_pct", percent_label("prime_pct").alias("prime_pct_label"),
                    short_count_label("rows").alias("rows_label"))


def _product_scorecard_sql() -> str:
    from shelfscope.operators.catalog import CATALOG_SQL
    from shelfscope.operators.competitors import COMPETITOR_REPORT_SQL
    from shelfscope.operators.reviews import _SENTIMENT_BODY, _latest_sql
    return f"""
WITH catalog AS ({CATALOG_SQL}),
pr AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL),
{_latest_sql("pr")},
sent AS ({_SENTIMENT_BODY}),
comp AS ({COMPETITOR_REPORT_SQL}),
base AS (
  SELECT clean_product_id, count(*) AS listings, list_sort(list(DISTINCT data_source)) AS sources,
    min(price) AS price_min, max(price) AS price_max, avg(rating_value) AS rating_mean,
    max(review_count_value) AS reviews_max
  FROM catalog GROUP BY clean_product_id),
cm AS (SELECT anchor_product_id, median(price_median) AS competitor_median FROM comp GROUP BY anchor_product_id)
SELECT b.clean_product_id, b.listings, b.sources, b.price_min, b.price_max, b.rating_mean, b.reviews_max,
  s.sentiment_score, COALESCE(s.review_count, 0) AS review_count, cm.competitor_median
FROM base b LEFT JOIN sent s ON s.product_id = b.clean_product_id
LEFT JOIN cm ON cm.anchor_product_id = b.clean_product_id"""


PRODUCT_SCORECARD_SQL = _product_scorecard_sql()
