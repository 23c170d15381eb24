"""Market structure of the catalog: concentration, source comparison and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.operators.catalog import with_catalog
from shelfscope.operators.selection import quantiles, value_counts
from shelfscope.schemas import FEEDS


def market_concentration(catalog: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per category: rows, products, review HHI and price level, range and variation.

    Each product's reviews are summed over its rows in the category (two
    sources add up) before squaring shares. HHI is null when total reviews are
    not positive; price_cv is null unless the mean is positive and there are
    at least two prices. Categories with fewer than ``min_rows`` rows are left out.
    """
    per_product = (catalog.groupBy("category", "clean_product_id")
                   .agg(F.coalesce(F.sum("review_count_value"), F.lit(0)).cast("double").alias("r")))
    hhi = (per_product.groupBy("category")
           .agg(F.sum("r").alias("t"), F.sum(F.col("r") * F.col("r")).alias("r2"),
                F.count("*").alias("unique_products"))
           .select("category", "unique_products",
                   F.when(F.col("t") > 0, F.lit(10000.0) * F.col("r2") / (F.col("t") * F.col("t")))
                   .alias("hhi")))
    prices = (catalog.groupBy("category")
              .agg(F.count("*").alias("rows"), F.avg("price").alias("price_mean"),
                   F.min("price").alias("price_min"), F.max("price").alias("price_max"),
                   F.stddev_samp("price").alias("price_std"), F.count("price").alias("n_price")))
    return (prices.filter(F.col("rows") >= min_rows)
            .join(hhi, "category")
            .select("category", "rows", "unique_products", "hhi", "price_mean", "price_min", "price_max",
                    (F.col("price_max") - F.col("price_min")).alias("price_range"),
                    F.when((F.col("price_mean") > 0) & (F.col("n_price") >= 2),
                           F.col("price_std") / F.col("price_mean")).alias("price_cv")))


MARKET_CONCENTRATION_SQL = with_catalog("""
, per_product AS (
  SELECT category, clean_product_id, COALESCE(sum(review_count_value), 0)::DOUBLE AS r
  FROM catalog GROUP BY ALL),
hhi AS (
  SELECT category, count(*) AS unique_products,
    CASE WHEN sum(r) > 0 THEN 10000.0 * sum(r * r) / (sum(r) * sum(r)) END AS hhi
  FROM per_product GROUP BY ALL),
prices AS (
  SELECT category, count(*) AS rows, avg(price) AS price_mean, min(price) AS price_min,
    max(price) AS price_max, stddev_samp(price) AS price_std, count(price) AS n_price
  FROM catalog GROUP BY ALL)
SELECT p.category, rows, unique_products, hhi, price_mean, price_min, price_max,
  price_max - price_min AS price_range,
  CASE WHEN price_mean > 0 AND n_price >= 2 THEN price_std / price_mean END AS price_cv
FROM prices p JOIN hhi h ON p.category = h.category
WHERE rows >= 5""")


def top_concentrated_categories(concentration: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest HHI and the n with the highest price variation."""
    long = concentration.select(
        "category", F.explode(F.array(
            F.struct(F.lit("hhi").alias("ranking"), F.col("hhi").alias("value")),
            F.struct(F.lit("price_cv").alias("ranking"), F.col("price_cv").alias("value")))).alias("m"))
    long = long.select("m.ranking", "category", "m.value")
    w = Window.partitionBy("ranking").orderBy(F.col("value").desc_nulls_last(), F.col("category"))
    return (long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("ranking", F.col("rank").cast("int"), "category", "value"))


TOP_CONCENTRATED_CATEGORIES_SQL = f"""
WITH mc AS ({MARKET_CONCENTRATION_SQL}),
long AS (SELECT 'hhi' AS ranking, category, hhi AS value FROM mc
         UNION ALL SELECT 'price_cv', category, price_cv FROM mc)
SELECT ranking, rank, category, value FROM (
  SELECT *, (row_number() OVER (PARTITION BY ranking ORDER BY value DESC NULLS LAST, category))::INT AS rank
  FROM long)
WHERE rank <= 10"""


def source_comparison(catalog: DataFrame) -> DataFrame:
    """Per data source: price, rating and review statistics and distinct products."""
    products = catalog.select("data_source", "clean_product_id").distinct().groupBy("data_source").agg(
        F.count("*").alias("unique_products"))
    median = quantiles(value_counts(catalog, ["data_source"], "price"), ["data_source"], {"price_median": 0.5})
    figures = (catalog.groupBy("data_source")
               .agg(F.count("*").alias("rows"), F.avg("price").alias("price_mean"), F.stddev_samp("price").alias("price_std"),
                    F.avg("rating_value").alias("rating_mean"), F.count("rating_value").alias("rating_count"),
                    F.avg("review_count_value").alias("review_mean"),
                    F.coalesce(F.sum("review_count_value"), F.lit(0)).alias("review_sum"))
               .join(products, "data_source").join(median, "data_source", "left"))
    return figures.select("data_source", "rows", "price_mean", "price_median", "price_std", "rating_mean", "rating_count",
                          "review_mean", "review_sum", "unique_products")


SOURCE_COMPARISON_SQL = with_catalog("""
SELECT data_source, count(*) AS rows, avg(price) AS price_mean, median(price) AS price_median,
  stddev_samp(price) AS price_std, avg(rating_value) AS rating_mean, count(rating_value) AS rating_count,
  avg(review_count_value) AS review_mean, COALESCE(sum(review_count_value), 0) AS review_sum,
  count(DISTINCT clean_product_id) AS unique_products
FROM catalog GROUP BY ALL""")


def source_overlap(catalog: DataFrame, by: list[str] | None = None, sample: int = 10) -> DataFrame:
    """Products shared by each pair of sources, with percentages and sample ids.

    One shuffle by product builds per-product source flags; no self-join and no
    per-pair id sets. Sample ids are the smallest shared ids, taken with a
    per-pair top-k window that Spark limits per partition before the shuffle.
    """
    by = by or []
    names = sorted(FEEDS)
    flags = (catalog.groupBy(*by, "clean_product_id")
             .agg(*[F.max(F.col("data_source") == s).alias(s) for s in names]))
    pair_list = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    sides = flags.groupBy(*by).agg(*[F.count_if(F.col(s)).alias(f"n_{s}") for s in names],
                                   *[F.count_if(F.col(a) & F.col(b)).alias(f"s_{a}_{b}") for a, b in pair_list])
    long = sides.select(*by, F.explode(F.array(*[
        F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"),
                 F.col(f"s_{a}_{b}").alias("shared"), F.col(f"n_{a}").alias("a_ids"),
                 F.col(f"n_{b}").alias("b_ids")) for a, b in pair_list])).alias("p")).select(*by, "p.*")
    shared_ids = flags.select(*by, "clean_product_id", F.explode(F.array(*[
        F.when(F.col(a) & F.col(b), F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b")))
        for a, b in pair_list])).alias("p")).filter(F.col("p").isNotNull()).select(*by, "p.*", "clean_product_id")
    w = Window.partitionBy(*by, "source_a", "source_b").orderBy("clean_product_id")
    samples = (shared_ids.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= sample)
               .groupBy(*by, "source_a", "source_b")
               .agg(F.array_sort(F.collect_list("clean_product_id")).alias("sample_ids")))
    out = long.join(samples, [*by, "source_a", "source_b"], "left")
    return out.select(
        *by, "source_a", "source_b", F.col("shared").cast("long"), F.col("a_ids").cast("long"),
        F.col("b_ids").cast("long"),
        F.when(F.col("a_ids") > 0, F.col("shared") / F.col("a_ids") * 100).alias("a_pct"),
        F.when(F.col("b_ids") > 0, F.col("shared") / F.col("b_ids") * 100).alias("b_pct"),
        F.coalesce("sample_ids", F.array().cast("array<string>")).alias("sample_ids"))


_OVERLAP_SQL = """
, pairs AS (SELECT * FROM (VALUES ('bestsellers', 'new_releases'), ('bestsellers', 'trends'),
                                  ('new_releases', 'trends')) t(source_a, source_b)),
ids AS (SELECT DISTINCT {by_sel} data_source, clean_product_id FROM catalog),
groups AS (SELECT DISTINCT {by_sel} 1 AS one FROM catalog),
sides AS (SELECT {by_sel} data_source, count(*) AS n FROM ids GROUP BY ALL),
shared AS (
  SELECT {by_a} a.data_source AS source_a, b.data_source AS source_b,
    count(*) AS shared, list_sort(list(a.clean_product_id))[1:{sample}] AS sample_ids
  FROM ids a JOIN ids b ON a.clean_product_id = b.clean_product_id {by_join}
    AND a.data_source < b.data_source
  GROUP BY ALL)
SELECT {by_g} p.source_a, p.source_b, COALESCE(s.shared, 0) AS shared,
  COALESCE(sa.n, 0) AS a_ids, COALESCE(sb.n, 0) AS b_ids,
  CASE WHEN sa.n > 0 THEN COALESCE(s.shared, 0) / sa.n * 100 END AS a_pct,
  CASE WHEN sb.n > 0 THEN COALESCE(s.shared, 0) / sb.n * 100 END AS b_pct,
  COALESCE(s.sample_ids, []::VARCHAR[]) AS sample_ids
FROM groups g CROSS JOIN pairs p
LEFT JOIN shared s ON s.source_a = p.source_a AND s.source_b = p.source_b {by_s}
LEFT JOIN sides sa ON sa.data_source = p.source_a {by_sa}
LEFT JOIN sides sb ON sb.data_source = p.source_b {by_sb}
"""

SOURCE_OVERLAP_SQL = with_catalog(_OVERLAP_SQL.format(
    by_sel="", by_a="", by_join="", by_g="", by_s="", by_sa="", by_sb="", sample=10))

SOURCE_OVERLAP_BY_CATEGORY_SQL = with_catalog(_OVERLAP_SQL.format(
    by_sel="category,", by_a="a.category,", by_join="AND a.category = b.category",
    by_g="g.category,", by_s="AND s.category = g.category", by_sa="AND sa.category = g.category",
    by_sb="AND sb.category = g.category", sample=10))


def listing_badge_share(catalog_full: DataFrame) -> DataFrame:
    """Per category and badge: badged rows, their share of the category, and their price and rating.

    The badge text is trimmed; rows without a badge count only in the category total.
    """
    from shelfscope.functions.parsing import non_empty, strip_ws
    badge = non_empty(strip_ws("badge"))
    totals = catalog_full.groupBy("category").agg(F.count("*").alias("category_rows"))
    badged = (catalog_full.select("category", badge.alias("badge"), "price", "rating_value")
              .filter(F.col("badge").isNotNull())
              .groupBy("category", "badge")
              .agg(F.count("*").alias("rows"), F.avg("price").alias("price_mean"),
                   F.avg("rating_value").alias("rating_mean")))
    return (badged.join(totals, "category")
            .select("category", "badge", "rows", (F.col("rows") / F.col("category_rows")).alias("share"),
                    "price_mean", "rating_mean"))


LISTING_BADGE_SHARE_SQL = with_catalog("""
, t AS (SELECT category, count(*) AS category_rows FROM catalog GROUP BY category),
b AS (SELECT category, NULLIF(trim(badge), '') AS badge, price, rating_value FROM catalog)
SELECT b.category, badge, count(*) AS rows, count(*) / any_value(category_rows) AS share,
  avg(price) AS price_mean, avg(rating_value) AS rating_mean
FROM b JOIN t ON t.category = b.category
WHERE badge IS NOT NULL GROUP BY b.category, badge""")
