"""Competitor searches, offer pricing, price history and sampled lead products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.parsing import (
    non_empty, parse_price_strict, product_id_from_url, round_half_even, utc_date,
)
from shelfscope.operators.catalog import ORDER_FIELDS, with_listing_keys


def organic_competitors(results: DataFrame, n: int = 10, exclude_self: bool = False) -> DataFrame:
    """The first n named, non-sponsored results of each search, in result order."""
    keep = non_empty("product_name").isNotNull() & ~F.coalesce(F.col("is_sponsored"), F.lit(False))
    if exclude_self:
        keep = keep & ~F.coalesce(F.col("product_id") == F.col("anchor_product_id"), F.lit(False))
    w = Window.partitionBy("search_id").orderBy("pos", "product_id", "product_link")
    return (results.filter(keep).withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n))


ORGANIC_COMPETITORS_SQL = """
SELECT search_id, rank, pos, product_id, product_name, price, is_prime FROM (
  SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY pos, product_id, product_link))::INT AS rank
  FROM search_results
  WHERE product_name IS NOT NULL AND product_name <> '' AND NOT COALESCE(is_sponsored, false))
WHERE rank <= 10"""


def prime_gap_columns(price: Column, prime: Column) -> list[Column]:
    """Aggregates of Prime versus non-Prime prices; null unless both sides have prices."""
    pm = F.avg(F.when(prime, price))
    npm = F.avg(F.when(~prime, price))
    both = pm.isNotNull() & npm.isNotNull()
    gap = pm - npm
    return [F.when(both, pm).alias("prime_mean"), F.when(both, npm).alias("non_prime_mean"),
            F.when(both, gap).alias("prime_gap"),
            F.when(both, F.when(npm == 0, F.lit(0.0)).otherwise(gap / npm * 100)).alias("prime_gap_pct")]


def competitor_report(results: DataFrame, n: int = 10) -> DataFrame:
    """Per search: organic competitors in order and their pricing, Prime against non-Prime."""
    comp = organic_competitors(results, n).withColumn("p", parse_price_strict("price"))
    prime = F.coalesce(F.col("is_prime"), F.lit(False))
    sorted_prices = F.array_sort(F.collect_list("p"))
    agg = comp.groupBy("search_id").agg(
        F.min("anchor_product_id").alias("anchor_product_id"), F.min("search_query").alias("search_query"),
        F.count("*").alias("n_competitors"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id"))), lambda x: x["product_id"])
        .alias("competitor_ids"),
        F.min("p").alias("price_min"), F.max("p").alias("price_max"), F.avg("p").alias("price_mean"),
        sorted_prices.alias("sp"),
        *prime_gap_columns(F.col("p"), prime))
    median = F.when(F.size("sp") > 0, F.element_at("sp", (F.floor(F.size("sp") / 2) + 1).cast("int")))
    return agg.select("search_id", "anchor_product_id", "search_query", "n_competitors", "competitor_ids",
                      "price_min", "price_max", "price_mean", median.alias("price_median"),
                      "prime_mean", "non_prime_mean", "prime_gap", "prime_gap_pct")


_PRIME_SQL = """
  CASE WHEN pm IS NOT NULL AND npm IS NOT NULL THEN pm END AS prime_mean,
  CASE WHEN pm IS NOT NULL AND npm IS NOT NULL THEN npm END AS non_prime_mean,
  CASE WHEN pm IS NOT NULL AND npm IS NOT NULL THEN pm - npm END AS prime_gap,
  CASE WHEN pm IS NOT NULL AND npm IS NOT NULL THEN CASE WHEN npm = 0 THEN 0.0 ELSE (pm - npm) / npm * 100 END
  END AS prime_gap_pct"""

COMPETITOR_REPORT_SQL = """
WITH comp AS (
  SELECT *, TRY_CAST(replace(regexp_extract(price, '[\\d,]+\\.\\d+', 0), ',', '') AS DOUBLE) AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY pos, product_id, product_link) AS rank
    FROM search_results
    WHERE product_name IS NOT NULL AND product_name <> '' AND NOT COALESCE(is_sponsored, false))
  WHERE rank <= 10),
agg AS (
  SELECT search_id, min(anchor_product_id) AS anchor_product_id, min(search_query) AS search_query,
    count(*) AS n_competitors, list(product_id ORDER BY rank) AS competitor_ids,
    min(p) AS price_min, max(p) AS price_max, avg(p) AS price_mean,
    list_sort(list(p) FILTER (WHERE p IS NOT NULL)) AS sp,
    avg(p) FILTER (WHERE COALESCE(is_prime, false)) AS pm,
    avg(p) FILTER (WHERE NOT COALESCE(is_prime, false)) AS npm
  FROM comp GROUP BY search_id)
SELECT search_id, anchor_product_id, search_query, n_competitors, competitor_ids, price_min, price_max,
  price_mean, CASE WHEN len(sp) > 0 THEN sp[len(sp) // 2 + 1] END AS price_median,""" + _PRIME_SQL + """
FROM agg"""


def listing_pricing_strategy(raw: DataFrame) -> DataFrame:
    """Per feed category: price spread, discount depth and the Prime price gap of offers."""
    recs = raw.dropDuplicates(["record_id"])
    price = parse_price_strict("discounted_price")
    original = parse_price_strict("actual_price")
    offers = recs.select(F.col("feed_category").alias("category"), price.alias("p"), original.alias("o"),
                         F.coalesce(F.col("is_prime"), F.lit(False)).alias("prime"))
    disc = F.when(F.col("p").isNotNull() & (F.col("o") > 0), (F.col("o") - F.col("p")) / F.col("o") * 100)
    agg = offers.groupBy("category").agg(
        F.count("p").alias("n"), F.min("p").alias("price_min"), F.max("p").alias("price_max"),
        F.avg("p").alias("price_mean"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY p DESC)").alias("price_median"),
        F.min(disc).alias("discount_min"), F.max(disc).alias("discount_max"), F.avg(disc).alias("discount_mean"),
        *prime_gap_columns(F.col("p"), F.col("prime")))
    return agg.filter(F.col("n") > 0).drop("n")


LISTING_PRICING_STRATEGY_SQL = """
WITH offers AS (
  SELECT feed_category AS category,
    TRY_CAST(replace(regexp_extract(discounted_price, '[\\d,]+\\.\\d+', 0), ',', '') AS DOUBLE) AS p,
    TRY_CAST(replace(regexp_extract(actual_price, '[\\d,]+\\.\\d+', 0), ',', '') AS DOUBLE) AS o,
    COALESCE(is_prime, false) AS prime
  FROM (SELECT DISTINCT * FROM feed_records)),
agg AS (
  SELECT category, count(p) AS n, min(p) AS price_min, max(p) AS price_max, avg(p) AS price_mean,
    list_sort(list(p) FILTER (WHERE p IS NOT NULL)) AS sp,
    min(CASE WHEN p IS NOT NULL AND o > 0 THEN (o - p) / o * 100 END) AS discount_min,
    max(CASE WHEN p IS NOT NULL AND o > 0 THEN (o - p) / o * 100 END) AS discount_max,
    avg(CASE WHEN p IS NOT NULL AND o > 0 THEN (o - p) / o * 100 END) AS discount_mean,
    avg(p) FILTER (WHERE prime) AS pm, avg(p) FILTER (WHERE NOT prime) AS npm
  FROM offers GROUP BY category)
SELECT category, price_min, price_max, price_mean, sp[n // 2 + 1] AS price_median,
  discount_min, discount_max, discount_mean,""" + _PRIME_SQL + """
FROM agg WHERE n > 0"""


def price_history_daily(raw: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily price per product over the last ``days`` days: the last price seen each day, newest first."""
    stamp = raw.agg(F.max("crawled_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    last_day = F.unix_date(utc_date(stamp))
    start, end = (F.timestamp_seconds((last_day + shift) * 86400) for shift in (1 - days, 1))
    recent = with_listing_keys(raw.filter((F.col("crawled_at") >= start) & (F.col("crawled_at") < end)))
    priced = (recent.filter(F.col("reject_reason").isNull()).withColumn("p", parse_price_strict("discounted_price"))
              .filter(F.col("p").isNotNull()))
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    return (priced.groupBy("clean_product_id", utc_date("crawled_at").alias("date")).agg(F.max_by("p", order).alias("p"))
            .select("clean_product_id", "date", round_half_even(F.col("p")).alias("price"))
            .repartition("clean_product_id").sortWithinPartitions("clean_product_id", F.col("date").desc()))


# Valid, keyed raw records (the catalog filters without the keep rule).
_VALID_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM feed_records),
ids AS (
  SELECT *,
    COALESCE(NULLIF(regexp_extract(CASE WHEN has_product_id THEN product_id ELSE product_link END,
                                   '/dp/([A-Z0-9]{10})(?:/|$|\?)', 1), ''),
             NULLIF(CASE WHEN has_product_id THEN product_id ELSE product_link END, '')) AS clean_product_id
  FROM raw),
valid AS (
  SELECT * FROM ids
  WHERE product_name IS NOT NULL AND product_name <> ''
    AND NOT regexp_matches(product_name, '^[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+')
    AND clean_product_id IS NOT NULL)"""

PRICE_HISTORY_DAILY_SQL = _VALID_SQL + r""",
priced AS (
  SELECT *, TRY_CAST(replace(regexp_extract(discounted_price, '[\d,]+\.\d+', 0), ',', '') AS DOUBLE) AS p,
    (crawled_at AT TIME ZONE 'UTC')::DATE AS date
  FROM valid),
bounds AS (SELECT ((SELECT max(crawled_at) FROM feed_records) AT TIME ZONE 'UTC')::DATE AS d1)
SELECT clean_product_id, date, round_even(arg_max(p, (crawled_at, pos, record_id)) * 100, 0) / 100 AS price
FROM priced, bounds
WHERE p IS NOT NULL AND date <= d1 AND date >= d1 - INTERVAL 29 DAY
GROUP BY clean_product_id, date"""


def closest_competitors(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products that most often share a product's search results, sponsored ones aside.

    Pairs are built within one search, which has a page of results at most, and
    counted before they are ranked. Only pairs that can be among the first ``n``
    by that count go on to be compared by similarity.
    """
    shown = non_empty("product_id").isNotNull() & non_empty("product_name").isNotNull() & ~F.coalesce("is_sponsored", F.lit(False))
    searches = results.filter(shown).groupBy("search_id").agg(F.array_sort(F.collect_set("product_id")).alias("ids"))
    pairs = searches.select("ids", F.posexplode("ids").alias("place", "a")).select(
        "a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("b"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("competitor_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("competitor_id"))))
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).select(ways.alias("pair"), "shared").select("pair.*", "shared")
    often = Window.partitionBy("product_id").orderBy(F.desc("shared"))
    shared = shared.withColumn("place", F.rank().over(often)).filter(F.col("place") <= n)
    total = searches.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("searches"))
    for side in ("product_id", "competitor_id"):
        shared = shared.join(total.select(F.col("id").alias(side), F.col("searches").alias(f"of_{side}")), side)
    similarity = F.col("shared") / (F.col("of_product_id") + F.col("of_competitor_id") - F.col("shared"))
    closest = Window.partitionBy("product_id").orderBy(F.desc("shared"), F.desc("similarity"), "competitor_id")
    return (shared.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(closest))
            .filter(F.col("rank") <= n).select("product_id", "rank", "competitor_id", "shared", "similarity"))


CLOSEST_COMPETITORS_SQL = """
WITH shown AS (
  SELECT DISTINCT search_id, product_id FROM search_results
  WHERE product_id <> '' AND product_name <> '' AND NOT COALESCE(is_sponsored, false)),
total AS (SELECT product_id, count(*) AS n FROM shown GROUP BY product_id),
shared AS (
  SELECT a.product_id, b.product_id AS competitor_id, count(*) AS shared
  FROM shown a JOIN shown b USING (search_id) WHERE a.product_id <> b.product_id GROUP BY ALL),
compared AS (
  SELECT s.*, shared / (p.n + c.n - shared) AS similarity
  FROM shared s JOIN total p ON p.product_id = s.product_id JOIN total c ON c.product_id = s.competitor_id)
SELECT product_id, (row_number() OVER (PARTITION BY product_id
    ORDER BY shared DESC, similarity DESC, competitor_id))::INT AS rank, competitor_id, shared, similarity
FROM compared QUALIFY rank <= 10"""


def record_product_id(raw: DataFrame) -> Column:
    """A record's product id: product_id when non-empty, else the id in its link."""
    return F.coalesce(non_empty("product_id"), product_id_from_url(F.col("product_link")))


def lead_products(raw: DataFrame, reviews: DataFrame, n: int = 3) -> DataFrame:
    """Up to n category leads (first bestsellers record with an id) that have reviews."""
    recs = raw.filter(F.col("feed") == "bestsellers").withColumn("pid", record_product_id(raw))
    lead = (recs.filter(F.col("pid").isNotNull())
            .groupBy("feed_category")
            .agg(F.min(F.struct(*[F.col(c) for c in ORDER_FIELDS], F.col("pid"))).alias("f"),
                 F.min("category_pos").alias("category_pos"))
            .select("feed_category", "category_pos", F.col("f.pid").alias("product_id")))
    reviewed = reviews.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    kept = lead.join(reviewed, "product_id", "left_semi")
    w = Window.orderBy("category_pos", "feed_category")
    return (kept.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("rank", "feed_category", "product_id"))


LEAD_PRODUCTS_SQL = """
WITH recs AS (
  SELECT *, COALESCE(NULLIF(product_id, ''),
    CASE WHEN strpos(product_link, '/dp/') > 0
          AND regexp_matches(substr(product_link, strpos(product_link, '/dp/') + 4, 10), '^[A-Z0-9]{10}$')
         THEN substr(product_link, strpos(product_link, '/dp/') + 4, 10) END) AS pid
  FROM feed_records WHERE feed = 'bestsellers'),
lead AS (
  SELECT feed_category, min(category_pos) AS category_pos,
    arg_min(pid, (crawled_at, pos, record_id)) AS product_id
  FROM recs WHERE pid IS NOT NULL GROUP BY feed_category),
kept AS (SELECT * FROM lead WHERE product_id IN (SELECT product_id FROM product_reviews WHERE product_id IS NOT NULL))
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY category_pos, feed_category))::INT AS rank, feed_category, product_id FROM kept)
WHERE rank <= 3"""


DETAIL_FIELDS = ["product_name", "brand", "availability", "description", "variations", "crawled_at"]


def latest_details(details: DataFrame, products: DataFrame) -> DataFrame:
    """Latest crawl of the product pages of ``products`` (column ``pid``), by product id or the id in the URL."""
    keyed = details.select(F.coalesce("product_id", product_id_from_url(F.col("product_url"))).alias("pid"), "detail_id",
                           *DETAIL_FIELDS)
    return (keyed.join(products, "pid", "left_semi").groupBy("pid")
            .agg(F.max_by(F.struct(*DETAIL_FIELDS), F.struct("crawled_at", "detail_id")).alias("d")).select("pid", "d.*"))


def listing_details_join(raw: DataFrame, details: DataFrame, n: int = 5) -> DataFrame:
    """Details of the first n distinct linked products of each bestsellers category."""
    recs = (raw.filter((F.col("feed") == "bestsellers") & (non_empty("product_link").isNotNull()))
            .withColumn("pid", product_id_from_url(F.col("product_link"))).filter(F.col("pid").isNotNull()))
    firsts = recs.groupBy("feed_category", "pid").agg(F.min(F.struct(*[F.col(c) for c in ORDER_FIELDS])).alias("o"))
    w = Window.partitionBy("feed_category").orderBy("o")
    ranked = firsts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.join(latest_details(details, ranked), "pid").select(
        "feed_category", "rank", F.col("pid").alias("product_id"), *DETAIL_FIELDS)


LISTING_DETAILS_JOIN_SQL = """
WITH recs AS (
  SELECT *,
    CASE WHEN strpos(product_link, '/dp/') > 0
          AND regexp_matches(substr(product_link, strpos(product_link, '/dp/') + 4, 10), '^[A-Z0-9]{10}$')
         THEN substr(product_link, strpos(product_link, '/dp/') + 4, 10) END AS pid
  FROM feed_records WHERE feed = 'bestsellers' AND product_link IS NOT NULL AND product_link <> ''),
firsts AS (SELECT feed_category, pid, min((crawled_at, pos, record_id)) AS o FROM recs WHERE pid IS NOT NULL GROUP BY ALL),
ranked AS (SELECT * FROM (SELECT *, (row_number() OVER (PARTITION BY feed_category ORDER BY o))::INT AS rank FROM firsts)
           WHERE rank <= 5),
d AS (
  SELECT COALESCE(product_id,
    CASE WHEN strpos(product_url, '/dp/') > 0
          AND regexp_matches(substr(product_url, strpos(product_url, '/dp/') + 4, 10), '^[A-Z0-9]{10}$')
         THEN substr(product_url, strpos(product_url, '/dp/') + 4, 10) END) AS key, *
  FROM product_details),
dl AS (SELECT key, arg_max({'product_name': product_name, 'brand': brand, 'availability': availability,
                            'description': description, 'variations': variations, 'crawled_at': crawled_at},
                           (crawled_at, detail_id)) AS x
       FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT r.feed_category, r.rank, r.pid AS product_id, x.product_name, x.brand, x.availability, x.description,
  x.variations, x.crawled_at
FROM ranked r JOIN dl ON dl.key = r.pid"""


def competitor_price_gap(catalog: DataFrame, report: DataFrame) -> DataFrame:
    """Per anchor product in the catalog: its mean listed price against its competitors' median price.

    The competitor price is the median of the per-search price medians of the
    product's searches; gap = own - competitor, gap_pct relative to the competitor price.
    """
    own = (catalog.groupBy("clean_product_id").agg(F.avg("price").alias("own_price"))
           .withColumnRenamed("clean_product_id", "product_id"))
    comp = (report.groupBy(F.col("anchor_product_id").alias("product_id"))
            .agg(F.count("*").alias("searches"), F.median("price_median").alias("competitor_price")))
    gap = F.col("own_price") - F.col("competitor_price")
    return (own.join(comp, "product_id")
            .select("product_id", "searches", "own_price", "competitor_price", gap.alias("gap"),
                    F.when(F.col("competitor_price") > 0, gap / F.col("competitor_price") * 100).alias("gap_pct")))


def _price_gap_sql() -> str:
    from shelfscope.operators.catalog import CATALOG_SQL
    return f"""
WITH catalog AS ({CATALOG_SQL}),
comp AS ({COMPETITOR_REPORT_SQL}),
own AS (SELECT clean_product_id AS product_id, avg(price) AS own_price FROM catalog GROUP BY 1),
c AS (SELECT anchor_product_id AS product_id, count(*) AS searches, median(price_median) AS competitor_price
      FROM comp GROUP BY 1)
SELECT o.product_id, searches, own_price, competitor_price, own_price - competitor_price AS gap,
  CASE WHEN competitor_price > 0 THEN (own_price - competitor_price) / competitor_price * 100 END AS gap_pct
FROM own o JOIN c ON c.product_id = o.product_id"""


COMPETITOR_PRICE_GAP_SQL = _price_gap_sql()
