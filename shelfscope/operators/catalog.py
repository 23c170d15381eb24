"""From raw ranked-feed records to the typed listing catalog.

The catalog holds one kept record per (data_source, category, clean_product_id).
Records are read in (crawled_at, pos, record_id) order. The first record of a
key is kept and a later one replaces it only when it has at least two more
fields (n_fields) than the kept one; this is the ordered keep rule.

Scale: the keep rule is a sequential fold, but its outcome depends only on
the first occurrence of each distinct n_fields value of a key (a record that
does not raise the running maximum never changes the kept record). So the
plan first aggregates by (key, n_fields) with map-side partial aggregation,
then folds a per-key list whose length is bounded by the number of distinct
field counts. Hot keys never gather their records into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.parsing import (
    discount_percent, is_session_id_name, normalize_product_id, parse_count, parse_number,
    parse_rating,
)
from shelfscope.schemas import FEEDS

ORDER_FIELDS = ["crawled_at", "pos", "record_id"]
LISTING_KEY = ["data_source", "category", "clean_product_id"]

# Raw text kept from the chosen record; typed columns are parsed from it afterwards.
PAYLOAD_FIELDS = [
    "product_name", "discounted_price", "actual_price", "rating", "review_count",
    "product_link", "seller", "is_prime", "percent_change", "category_pos", "badge",
]

CATALOG_COLUMNS = [
    "data_source", "category", "clean_product_id", "record_id", "product_name",
    "discounted_price", "actual_price", "rating", "review_count", "product_link", "seller",
    "is_prime", "price", "original_price", "discount_percent", "rating_value",
    "review_count_value", "percent_change_value", "processed_at",
]


def default_as_of(raw: DataFrame) -> Column:
    """The latest crawl time in the input, as a scalar subquery."""
    return raw.agg(F.max("crawled_at")).scalar()


def with_listing_keys(raw: DataFrame) -> DataFrame:
    """Add data_source, category, clean_product_id and reject_reason to raw records.

    The card's own category text is renamed card_category; category is the feed key.

    reject_reason is the first rule a record fails: no_name, session_id_name or
    no_product_id; null for records that may enter the catalog.
    """
    name = F.col("product_name")
    id_text = F.when(F.col("has_product_id"), F.col("product_id")).otherwise(F.col("product_link"))
    clean_id = normalize_product_id(id_text)
    reason = (F.when(name.isNull() | (name == ""), F.lit("no_name"))
              .when(is_session_id_name(name), F.lit("session_id_name"))
              .when(clean_id.isNull(), F.lit("no_product_id")))
    raw = raw.withColumnRenamed("category", "card_category")
    return raw.select("*", F.col("feed").alias("data_source"), F.col("feed_category").alias("category"),
                      clean_id.alias("clean_product_id"), reason.alias("reject_reason"))


def valid_listings(raw: DataFrame) -> DataFrame:
    """Records that pass the name and id filters, with their listing key."""
    return with_listing_keys(raw).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def keep_sequential(valid: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Apply the ordered keep rule per key; returns keys, order fields, n_fields and payload."""
    rec = F.struct(*[F.col(c) for c in ORDER_FIELDS], F.col("n_fields"), *[F.col(c) for c in payload])
    firsts = valid.groupBy(*keys, "n_fields").agg(F.min(rec).alias("r"))
    lists = firsts.groupBy(*keys).agg(F.array_sort(F.collect_list("r")).alias("rs"))
    kept = F.aggregate("rs", F.element_at("rs", 1),
                       lambda acc, x: F.when(x["n_fields"] >= acc["n_fields"] + 2, x).otherwise(acc))
    return lists.select(*keys, kept.alias("k")).select(*keys, "k.*")


def keep_most_complete(valid: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Keep the record with the most fields per key, earliest first on ties.

    Adds ``candidates``: distinct record_id of the key. Order-independent.
    """
    rec = F.struct((-F.col("n_fields")).alias("neg_n"), *[F.col(c) for c in ORDER_FIELDS],
                   F.col("n_fields"), *[F.col(c) for c in payload])
    per_record = valid.groupBy(*keys, "record_id").agg(F.min(rec).alias("r"))
    best = per_record.groupBy(*keys).agg(F.min("r").alias("k"), F.count("*").alias("candidates"))
    return best.select(*keys, "k.*", "candidates").drop("neg_n")


# Raw fields each catalog column is computed from; the keep rule carries only what is asked for,
# so the Parquet scan reads only those columns.
RAW_FIELDS_OF = {
    "product_name": ["product_name"], "discounted_price": ["discounted_price"], "price": ["discounted_price"],
    "actual_price": ["actual_price"], "original_price": ["actual_price"],
    "discount_percent": ["discounted_price", "actual_price"], "rating": ["rating"], "rating_value": ["rating"],
    "review_count": ["review_count"], "review_count_value": ["review_count"], "product_link": ["product_link"],
    "seller": ["seller"], "is_prime": ["is_prime"], "percent_change_value": ["percent_change"],
    "category_pos": ["category_pos"], "badge": ["badge"],
}


def payload_for(columns) -> list[str]:
    """Raw fields the keep rule must carry to produce ``columns`` (all of them when None)."""
    if columns is None:
        return list(PAYLOAD_FIELDS)
    needed = {f for c in columns for f in RAW_FIELDS_OF.get(c, [])}
    return [f for f in PAYLOAD_FIELDS if f in needed]


def typed_listing_columns(df: DataFrame) -> DataFrame:
    """Parse prices, rating, review count and percent change of kept records (those whose text is present)."""
    have = set(df.columns)
    typed = {}
    if "discounted_price" in have:
        typed["price"] = parse_number("discounted_price")
    if "actual_price" in have:
        typed["original_price"] = parse_number("actual_price")
    if {"discounted_price", "actual_price"} <= have:
        typed["discount_percent"] = discount_percent(parse_number("discounted_price"), parse_number("actual_price"))
    if "rating" in have:
        typed["rating_value"] = parse_rating("rating")
    if "review_count" in have:
        typed["review_count_value"] = parse_count("review_count")
    if "percent_change" in have:
        typed["percent_change_value"] = F.when(F.col("data_source") == "trends", parse_number("percent_change"))
    if "is_prime" in have:
        typed["is_prime"] = F.coalesce(F.col("is_prime"), F.lit(False))
    return df.withColumns(typed) if typed else df


def clean_catalog_full(raw: DataFrame, as_of=None, keys: list[str] | None = None, columns=None) -> DataFrame:
    """The catalog with its published columns plus crawled_at, pos, n_fields and category_pos.

    ``columns`` limits the raw text carried through the keep rule to what those
    catalog columns need; keys, record_id, order fields and processed_at are always there.
    """
    keys = keys or LISTING_KEY
    kept = keep_sequential(valid_listings(raw), keys, payload_for(columns))
    stamp = default_as_of(raw) if as_of is None else F.lit(as_of).cast("timestamp")
    return typed_listing_columns(kept).withColumn("processed_at", stamp)


def clean_catalog(raw: DataFrame, as_of=None, columns=None) -> DataFrame:
    """The typed listing catalog, one row per (data_source, category, clean_product_id).

    With ``columns``, only the keys, record_id, those columns and processed_at are built.
    """
    full = clean_catalog_full(raw, as_of, columns=columns)
    wanted = CATALOG_COLUMNS if columns is None else [
        c for c in CATALOG_COLUMNS if c in LISTING_KEY or c in ("record_id", "processed_at") or c in columns]
    return full.select(*wanted)


def dedupe_most_complete(raw: DataFrame) -> DataFrame:
    """One record per listing key: the most complete one, ties to the earliest."""
    kept = keep_most_complete(valid_listings(raw), LISTING_KEY, [])
    return kept.select(*LISTING_KEY, "record_id", "n_fields", "candidates")


def build_catalog(*cleaned: DataFrame) -> DataFrame:
    """Union cleaned per-source catalogs by column name; a missing Prime flag becomes false.

    Sources are not de-duplicated against each other: a product listed by two
    sources keeps both rows.
    """
    out = cleaned[0]
    for part in cleaned[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    if "is_prime" in out.columns:
        out = out.withColumn("is_prime", F.coalesce(F.col("is_prime"), F.lit(False)))
    return out


def rejected_listings(raw: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Distinct records the catalog drops, with the first reason that applies.

    Records that pass the filters but lose to another record of their key are
    ``superseded``. Together with the catalog every record_id appears once.
    """
    catalog = catalog if catalog is not None else clean_catalog_full(raw, as_of="1970-01-01", columns=[])
    records = (with_listing_keys(raw)
               .select("record_id", "feed", "feed_category", "reject_reason")
               .dropDuplicates(["record_id"]))
    kept = catalog.select("record_id")
    return (records.join(kept, "record_id", "left_anti")
            .select("record_id", "feed", "feed_category",
                    F.coalesce("reject_reason", F.lit("superseded")).alias("reason")))


def feed_record_problem() -> Column:
    """First failed validity rule of a raw feed record, null when valid."""
    return (F.when(~F.coalesce(F.col("feed").isin(*FEEDS), F.lit(False)), F.lit("unknown_feed"))
            .when(F.col("feed_category").isNull() | (F.col("feed_category") == ""), F.lit("no_category"))
            .when(~F.coalesce(F.col("category_pos") >= 0, F.lit(False)), F.lit("bad_category_pos"))
            .when(~F.coalesce(F.col("pos") >= 0, F.lit(False)), F.lit("bad_pos"))
            .when(~F.coalesce(F.col("n_fields").between(0, 40), F.lit(False)), F.lit("bad_n_fields"))
            .when(F.col("crawled_at").isNull(), F.lit("no_crawl_time")))


def backfill_listing_keys(raw: DataFrame) -> DataFrame:
    """Fill a missing product id and name of bestsellers records from their own link."""
    from shelfscope.functions.parsing import absolute_url, name_from_url, non_empty, product_id_from_url

    recs = raw.filter(F.col("feed") == "bestsellers").dropDuplicates(["record_id"])
    link = absolute_url("product_link")
    own_id, own_name = non_empty("product_id"), non_empty("product_name")
    link_id, link_name = product_id_from_url(link), name_from_url(link)
    return recs.select(
        "record_id", link.alias("link"),
        F.coalesce(own_id, link_id).alias("filled_product_id"),
        F.coalesce(own_name, link_name).alias("filled_name"),
        (own_id.isNull() & link_id.isNotNull()).alias("id_filled"),
        (own_name.isNull() & link_name.isNotNull()).alias("name_filled"),
    )


# Reference SQL (DuckDB) for the catalog; the views are the input tables.
CATALOG_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM feed_records),
ids AS (
  SELECT * EXCLUDE (category), category AS card_category, feed AS data_source, feed_category AS category,
    COALESCE(NULLIF(regexp_extract(CASE WHEN has_product_id THEN product_id ELSE product_link END,
                                   '/dp/([A-Z0-9]{10})(?:/|$|\?)', 1), ''),
             NULLIF(CASE WHEN has_product_id THEN product_id ELSE product_link END, '')) AS clean_product_id
  FROM raw),
valid AS (
  SELECT * FROM ids
  WHERE product_name IS NOT NULL AND product_name <> ''
    AND NOT regexp_matches(product_name, '^[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+')
    AND clean_product_id IS NOT NULL),
folded AS (
  SELECT data_source, category, clean_product_id,
    list_reduce(list({'n': n_fields, 'rid': record_id} ORDER BY crawled_at, pos, record_id),
                lambda acc, x: CASE WHEN x.n >= acc.n + 2 THEN x ELSE acc END).rid AS kept_id
  FROM valid GROUP BY ALL),
typed AS (
  SELECT v.*,
    TRY_CAST(replace(regexp_extract(discounted_price, '[\d,]+\.?\d*', 0), ',', '') AS DOUBLE) AS price,
    TRY_CAST(replace(regexp_extract(actual_price, '[\d,]+\.?\d*', 0), ',', '') AS DOUBLE) AS original_price
  FROM valid v JOIN folded f ON v.record_id = f.kept_id)
SELECT data_source, category, clean_product_id, record_id, product_name, discounted_price,
  actual_price, rating, review_count, product_link, seller, COALESCE(is_prime, false) AS is_prime,
  price, original_price,
  CASE WHEN original_price > 0 THEN round_even((original_price - price) / original_price * 100 * 100, 0) / 100 END
    AS discount_percent,
  TRY_CAST(regexp_extract(rating, '(\d+\.\d+|\d+)', 1) AS DOUBLE) AS rating_value,
  TRY_CAST(replace(regexp_extract(review_count, '[\d,]+', 0), ',', '') AS BIGINT) AS review_count_value,
  CASE WHEN data_source = 'trends'
    THEN TRY_CAST(replace(regexp_extract(percent_change, '[\d,]+\.?\d*', 0), ',', '') AS DOUBLE) END
    AS percent_change_value,
  (SELECT max(crawled_at) FROM feed_records) AS processed_at,
  crawled_at, pos, badge
FROM typed
"""


def with_catalog(sql: str) -> str:
    """Prefix a query over ``catalog`` with the catalog's reference SQL."""
    return f"WITH catalog AS ({CATALOG_SQL})\n{sql}"


CLEAN_LISTING_CATALOG_SQL = with_catalog("""
SELECT data_source, category, clean_product_id, record_id, product_name, discounted_price,
  actual_price, rating, review_count, product_link, seller, is_prime, price, original_price,
  discount_percent, rating_value, review_count_value, percent_change_value, processed_at
FROM catalog""")

LISTING_DEDUPE_MOST_COMPLETE_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM feed_records),
ids AS (
  SELECT * EXCLUDE (category), category AS card_category, feed AS data_source, feed_category AS category,
    COALESCE(NULLIF(regexp_extract(CASE WHEN has_product_id THEN product_id ELSE product_link END,
                                   '/dp/([A-Z0-9]{10})(?:/|$|\?)', 1), ''),
             NULLIF(CASE WHEN has_product_id THEN product_id ELSE product_link END, '')) AS clean_product_id
  FROM raw),
valid AS (
  SELECT * FROM ids
  WHERE product_name IS NOT NULL AND product_name <> ''
    AND NOT regexp_matches(product_name, '^[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+')
    AND clean_product_id IS NOT NULL)
SELECT data_source, category, clean_product_id,
  arg_min(record_id, (-n_fields, crawled_at, pos, record_id)) AS record_id,
  max(n_fields) AS n_fields,
  count(DISTINCT record_id) AS candidates
FROM valid GROUP BY ALL
"""

REJECTED_LISTINGS_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM feed_records),
ids AS (
  SELECT *,
    COALESCE(NULLIF(regexp_extract(CASE WHEN has_product_id THEN product_id ELSE product_link END,
                                   '/dp/([A-Z0-9]{10})(?:/|$|\?)', 1), ''),
             NULLIF(CASE WHEN has_product_id THEN product_id ELSE product_link END, '')) AS clean_product_id
  FROM raw),
reasons AS (
  SELECT record_id, feed, feed_category,
    CASE WHEN product_name IS NULL OR product_name = '' THEN 'no_name'
         WHEN regexp_matches(product_name, '^[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+[\s\x0b\x{85}\pZ]+[0-9]+') THEN 'session_id_name'
         WHEN clean_product_id IS NULL THEN 'no_product_id' END AS reject_reason
  FROM ids),
catalog AS (""" + CATALOG_SQL + """)
SELECT record_id, feed, feed_category, COALESCE(reject_reason, 'superseded') AS reason
FROM reasons WHERE record_id NOT IN (SELECT record_id FROM catalog)
"""


def lateness_report(raw: DataFrame) -> DataFrame:
    """Per feed and UTC crawl day: records, late (> 24 h) and early arrivals, worst delay in hours."""
    from shelfscope.functions.parsing import hours_between, utc_date

    recs = raw.dropDuplicates(["record_id"])
    delay = hours_between("ingested_at", "crawled_at")
    return (recs.groupBy("feed", utc_date("crawled_at").alias("crawl_date"))
            .agg(F.count("*").alias("records"), F.count_if(delay > 24).alias("late_records"),
                 F.count_if(F.col("ingested_at") < F.col("crawled_at")).alias("early_records"),
                 F.max(delay).alias("max_delay_hours")))


LISTING_LATENESS_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT * FROM feed_records),
d AS (SELECT *, (epoch_us(ingested_at) - epoch_us(crawled_at)) / 3600000000.0 AS delay FROM recs)
SELECT feed, (crawled_at AT TIME ZONE 'UTC')::DATE AS crawl_date, count(*) AS records,
  count(*) FILTER (WHERE delay > 24) AS late_records, count(*) FILTER (WHERE ingested_at < crawled_at) AS early_records,
  max(delay) AS max_delay_hours
FROM d GROUP BY ALL"""


LOAD_FEED_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT * FROM feed_records),
valid AS (
  SELECT * FROM recs
  WHERE feed IN ('bestsellers', 'trends', 'new_releases') AND feed_category IS NOT NULL AND feed_category <> ''
    AND category_pos >= 0 AND pos >= 0 AND n_fields BETWEEN 0 AND 40 AND crawled_at IS NOT NULL)
SELECT record_id, feed, feed_category, category_pos, pos, crawled_at, ingested_at, n_fields, has_product_id,
  product_id, product_name, (SELECT count(*) FROM valid) AS valid_rows
FROM valid"""
