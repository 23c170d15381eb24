"""Collection jobs over stored pages: directory, ranked lists, details, reviews, searches."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.parsing import absolute_url, non_empty, parse_review_stars, product_id_from_url, strip_ws
from shelfscope.operators import extract as ex
from shelfscope.operators.reviews import review_sentiment
from shelfscope.schemas import FEED_RECORDS, PRODUCT_DETAILS, PRODUCT_REVIEWS, SEARCH_RESULTS
from shelfscope.session import checkpoint_root, run_dir
from shelfscope.sources.tables import read_table, read_table_in_file_order

LIST_KINDS = ["bestsellers", "trends", "new_releases"]


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "crawled_pages")


def _url_slug(url_col, after: int = 1):
    """The path segment ``after`` places past the host: '/trends/snacks/?pg=2' -> 'snacks'."""
    path = F.regexp_extract(absolute_url(url_col), r"^https?://[^/]+(/[^?#]*)", 1)
    return F.try_element_at(F.split(path, "/"), F.lit(after + 2))


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named navigation links of directory pages with absolute URLs; the stored
    directory's bestsellers rows when no page yields a link."""
    checkpoint_root(spark)
    pages = ex.ok_pages(_pages(spark, data_dir), "directory")
    links = (ex.extract_records(pages, ex.CATEGORY_LINK_SPEC, keep=("page_id",))
             .filter(non_empty("name").isNotNull() & non_empty("href").isNotNull()))
    w = Window.partitionBy("page_id").orderBy("pos")
    links = (links.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
             .select("page_id", F.col("rank").alias("pos"), "name", absolute_url("href").alias("url"))
             .checkpoint(eager=True))
    if not links.isEmpty():
        return links
    directory = read_table_in_file_order(spark, data_dir, "listing_categories").filter(F.col("feed") == "bestsellers")
    return directory.select(F.lit(None).cast("long").alias("page_id"),
                            (F.row_number().over(Window.orderBy("row_order")) - 1).cast("int").alias("pos"),
                            strip_ws("category_name").alias("name"), "url")


def extract_records_job(spark: SparkSession, data_dir: str, spec: dict | None = None) -> DataFrame:
    """Generic extraction: one row per base match on any stored page under ``spec`` (default: product cards)."""
    return ex.extract_records(ex.ok_pages(_pages(spark, data_dir)), spec or ex.LIST_CARD_SPEC,
                              keep=("page_id", "url", "page_kind"))


CARD_COLUMNS = ["product_id", "rank", "product_name", "discounted_price", "actual_price", "rating", "review_count",
                "image_url", "product_link", "badge", "is_prime", "percent_change"]


def extract_list_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked product cards of bestseller, mover and new-release pages."""
    pages = ex.ok_pages(_pages(spark, data_dir), *LIST_KINDS)
    cards = ex.extract_records(pages, ex.LIST_CARD_SPEC, keep=("page_id", "url", "page_kind", "fetched_at"))
    cards = cards.withColumns({"feed": F.col("page_kind"), "category_slug": _url_slug(F.col("url")),
                               "page_no": F.regexp_extract("url", r"[?&]pg=(\d+)", 1).try_cast("int")})
    return ex.with_missing(cards, ["feed", "category_slug", "page_no", "page_id", "pos", "fetched_at", *CARD_COLUMNS],
                           FEED_RECORDS)


DETAIL_COLUMNS = ["product_id", "product_name", "brand", "description", "technical_details", "product_info",
                  "dimensions", "weight", "availability", "shipping_info", "sold_by", "bestseller_rank",
                  "customer_questions", "warranty", "variations", "related_products", "category", "product_url"]


def listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(product_id, category)``: the first category, in text order, whose list pages link to the product.

    The second part of a list page's path is its category's name in lower case
    with hyphens for spaces.
    """
    pages = ex.ok_pages(_pages(spark, data_dir), *LIST_KINDS)
    links = ex.extract_records(pages, ex.PRODUCT_LINK_SPEC, keep=("url",)).select(
        _url_slug(F.col("url")).alias("slug"), product_id_from_url(F.col("href")).alias("product_id"))
    name = strip_ws("category_name")
    names = read_table(spark, data_dir, "listing_categories").select(
        name.alias("category"), F.translate(F.lower(name), " ", "-").alias("slug")).distinct()
    return links.filter(F.col("product_id").isNotNull()).distinct().join(names, "slug").groupBy("product_id").agg(
        F.min("category").alias("category"))


def extract_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One detail record per product page; the id falls back to the one in the URL, and list pages give the category."""
    pages = ex.ok_pages(_pages(spark, data_dir), "product")
    texts = ["product_name", "brand", "availability"]
    found = ex.extract_records(pages, ex.PRODUCT_PAGE_SPEC, keep=("page_id", "url")).withColumns(
        {**{c: non_empty(strip_ws(c)) for c in texts}, "product_url": absolute_url("url"),
         "product_id": F.coalesce(non_empty("product_id"), product_id_from_url(F.col("url")))})
    found = found.join(listed_categories(spark, data_dir), "product_id", "left")
    return ex.with_missing(found, ["page_id", *DETAIL_COLUMNS], PRODUCT_DETAILS)


REVIEW_TEXT_COLUMNS = ["review_id", "review_title", "review_rating", "review_date", "verified_purchase",
                       "reviewer_name", "review_text", "helpful_votes", "review_images", "review_video"]


def extract_reviews(spark: SparkSession, data_dir: str, review_urls_only: bool = False) -> DataFrame:
    """One row per review block; the product id comes from the page URL.

    ``review_urls_only`` leaves out pages whose URL is a product page's.
    """
    pages = ex.ok_pages(_pages(spark, data_dir), "reviews")
    found = ex.extract_records(pages, ex.REVIEW_SPEC, keep=("page_id", "url", "fetched_at"))
    page_product = non_empty(F.regexp_extract("url", r"/product-reviews/([A-Z0-9]{10})", 1))
    if review_urls_only:
        found = found.filter(page_product.isNotNull())
    found = found.withColumns({"product_id": F.coalesce(page_product, product_id_from_url(F.col("url"))),
                               "crawled_at": F.col("fetched_at")})
    return ex.with_missing(found, ["page_id", "product_id", "pos", "crawled_at", *REVIEW_TEXT_COLUMNS],
                           PRODUCT_REVIEWS)


def collected_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star counts and most common words per product, from the stored review pages."""
    return sentiment_with_words(extract_reviews(spark, data_dir, review_urls_only=True))


def sentiment_with_words(found: DataFrame, n: int = 10) -> DataFrame:
    """Per product of extracted reviews: sentiment counts and its ``n`` most common words.

    Of blocks with the same id only the one fetched last counts (then the one
    on the page with the greatest id, then the last on it); blocks without an
    id all count.
    """
    place = F.struct("crawled_at", "page_id", "pos")
    found = found.filter(F.col("product_id").isNotNull()).withColumn("place", place)
    own = F.when(F.coalesce("review_id", F.lit("")) == "", F.struct("page_id", "pos"))
    latest = found.groupBy("product_id", F.when(own.isNull(), F.col("review_id")).alias("id"), own.alias("block")).agg(
        F.max_by(F.struct("place", "review_rating", "review_text"), "place").alias("r")).select("product_id", "r.*")
    latest = latest.withColumn("stars", parse_review_stars("review_rating"))
    words = latest.select("product_id", "place", F.posexplode(F.split(F.lower("review_text"), r"(?U)\s+")).alias(
        "at", "word")).filter(F.length("word") > 3)
    counts = words.groupBy("product_id", "word").agg(F.count("*").alias("count"),
                                                     F.min(F.struct("place", "at")).alias("first"))
    rank = Window.partitionBy("product_id").orderBy(F.col("count").desc(), "first")
    top = counts.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= n).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    listed = F.transform("top", lambda t: F.struct(t["word"].alias("word"), t["count"].alias("count")))
    return review_sentiment(latest).join(top, "product_id", "left").select(
        "product_id", "sentiment_score", "positive_count", "negative_count", "neutral_count", "review_count",
        F.coalesce(listed, F.array().cast("array<struct<word:string,count:bigint>>")).alias("common_words"))


def extract_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result card of search pages, with position, price, rating and flags."""
    pages = ex.ok_pages(_pages(spark, data_dir), "search")
    found = ex.extract_records(pages, ex.LIST_CARD_SPEC, keep=("page_id", "url", "fetched_at"))
    found = found.withColumns({"searched_at": F.col("fetched_at"), "search_query": _url_slug(F.col("url")),
                               "price": F.col("discounted_price"),
                               "is_sponsored": F.coalesce(F.col("note").contains("Sponsored"), F.lit(False))})
    return ex.with_missing(found, ["page_id", "searched_at", "pos", "search_query", "product_name", "product_id",
                                   "price", "rating", "review_count", "badge", "is_prime", "is_sponsored",
                                   "image_url", "product_link"], SEARCH_RESULTS)


def collection_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored pages to the eight raw datasets, written under ``out_dir`` as Parquet and JSON Lines.

    Cards and reviews are extracted once and the datasets made from them read
    the written tables. Returns one row per dataset: its rows and distinct keys
    (categories or products).
    """
    out_dir = out_dir or run_dir(spark, "collection_run")

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    cards = stored("cards", extract_list_cards(spark, data_dir))
    reviews = stored("product_reviews", extract_reviews(spark, data_dir))
    datasets = {
        "categories": (extract_categories(spark, data_dir), "name"),
        **{feed: (cards.filter(F.col("feed") == feed), "category_slug") for feed in LIST_KINDS},
        "product_details": (extract_product_details(spark, data_dir), "product_id"),
        "product_reviews": (reviews, "product_id"),
        "review_sentiment": (sentiment_with_words(reviews), "product_id"),
        "search_results": (extract_search_results(spark, data_dir), "search_query"),
    }

    def write(item):
        name, (df, key) = item
        table = df if name == "product_reviews" else stored(name, df)
        table.write.mode("overwrite").json(os.path.join(out_dir, "json", name))
        row = table.agg(F.count("*").alias("rows"), F.count_distinct(key).alias("keys")).first()
        return name, row["rows"], row["keys"], os.path.join(out_dir, name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        index = list(pool.map(write, datasets.items()))
    return spark.createDataFrame(index, "dataset string, rows long, keys long, location string")
