"""Explicit schemas of the input tables; nothing is inferred."""

from pyspark.sql import types as T

S, L, I, B, TS, D = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.TimestampType(), T.DoubleType())
STR_ARRAY = T.ArrayType(T.StringType())


def _struct(fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Scraped text fields of a ranked-list card, in feed order.
RAW_TEXT_FIELDS = [
    "product_id", "product_name", "discounted_price", "actual_price", "rating",
    "review_count", "category", "image_url", "product_link", "seller", "badge",
]
FEED_EXTRA_FIELDS = [
    "rank", "discount_percentage", "about_product", "bestseller_category",
    "percent_change", "previous_rank", "current_rank", "release_date",
]

FEED_RECORDS = _struct(
    [("record_id", L), ("feed", S), ("feed_category", S), ("category_pos", I), ("pos", L),
     ("crawled_at", TS), ("ingested_at", TS), ("n_fields", I), ("has_product_id", B)]
    + [(f, S) for f in RAW_TEXT_FIELDS] + [("is_prime", B)]
    + [(f, S) for f in FEED_EXTRA_FIELDS]
)

LISTING_CATEGORIES = _struct([("category_name", S), ("feed", S), ("url", S), ("department", S)])

PRODUCT_DETAILS = _struct([
    ("detail_id", L), ("product_id", S), ("crawled_at", TS), ("product_name", S), ("brand", S),
    ("description", STR_ARRAY), ("technical_details", STR_ARRAY), ("product_info", STR_ARRAY),
    ("dimensions", S), ("weight", S), ("availability", S), ("shipping_info", S), ("sold_by", S),
    ("bestseller_rank", S), ("customer_questions", S), ("warranty", S),
    ("variations", STR_ARRAY), ("related_products", STR_ARRAY), ("category", S), ("product_url", S),
])

PRODUCT_REVIEWS = _struct([
    ("review_id", S), ("product_id", S), ("category", S), ("pos", I), ("crawled_at", TS),
    ("review_title", S), ("review_rating", S), ("review_date", S), ("verified_purchase", B),
    ("reviewer_name", S), ("review_text", S), ("helpful_votes", S), ("review_images", STR_ARRAY),
    ("review_video", B),
])

SEARCH_RESULTS = _struct([
    ("search_id", L), ("searched_at", TS), ("pos", I), ("search_query", S),
    ("anchor_product_id", S), ("anchor_category", S), ("product_name", S), ("product_id", S),
    ("price", S), ("rating", S), ("review_count", S), ("badge", S), ("is_prime", B),
    ("is_sponsored", B), ("image_url", S), ("product_link", S),
])

CRAWLED_PAGES = _struct([
    ("page_id", L), ("url", S), ("page_kind", S), ("fetched_at", TS), ("http_status", I), ("html", S),
])

TABLES = {
    "feed_records": FEED_RECORDS,
    "listing_categories": LISTING_CATEGORIES,
    "product_details": PRODUCT_DETAILS,
    "product_reviews": PRODUCT_REVIEWS,
    "search_results": SEARCH_RESULTS,
    "crawled_pages": CRAWLED_PAGES,
}

FEEDS = ["bestsellers", "trends", "new_releases"]
