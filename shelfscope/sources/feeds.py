"""Category-keyed feed documents: write, read back and profile.

A feed document is one JSON object ``{category: [record, ...], ...}`` with
categories in directory order and records in feed order. It is written as
ordered files of one record a line: a feed's files, joined in the order of
their names, are its document, and yet no task or value holds more than a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators.catalog import ORDER_FIELDS
from shelfscope.schemas import FEED_EXTRA_FIELDS, FEED_RECORDS, RAW_TEXT_FIELDS

RECORD_FIELDS = RAW_TEXT_FIELDS + ["is_prime"] + FEED_EXTRA_FIELDS
#: What a record of a document holds; its feed is the document's.
STORED_FIELDS = T.StructType([field for field in FEED_RECORDS if field.name != "feed"])
# Timestamps in documents keep microseconds and their offset, so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def feed_categories(raw: DataFrame) -> DataFrame:
    """Per (feed, feed_category): record count, ordered record ids and crawl span.

    A category's ids are one array of 8 bytes a record.
    """
    recs = raw.dropDuplicates(["record_id"])
    return (recs.groupBy("feed", "feed_category")
            .agg(F.count("*").alias("n_records"),
                 F.transform(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ORDER_FIELDS]))),
                             lambda x: x["record_id"]).alias("record_ids"),
                 F.min("crawled_at").alias("first_crawled_at"), F.max("crawled_at").alias("last_crawled_at"),
                 F.min("category_pos").alias("category_pos")))


def write_feed_documents(raw: DataFrame, path: str) -> None:
    """Write one JSON document per feed: categories by (category_pos, name), records in feed order.

    ``path/feed=<name>/`` holds the document in files that follow one another
    by name. Copies of a record are written once. Records hold all their
    columns, nulls left out.
    """
    order = F.struct(*ORDER_FIELDS)
    spans = raw.groupBy("feed", "feed_category").agg(
        F.min("category_pos").alias("place"), F.min(order).alias("first"), F.max(order).alias("last"))
    by_place = Window.partitionBy("feed").orderBy("place", "feed_category")        # a row per category
    spans = spans.withColumn("opens", F.lag(F.lit(1)).over(by_place).isNull()).withColumn(
        "closes", F.lead(F.lit(1)).over(by_place).isNull())
    name = F.regexp_replace(F.to_json(F.array("feed_category")), r"^\[|\]$", "")
    record = F.to_json(F.struct(*STORED_FIELDS.fieldNames()), {"timestampFormat": TIMESTAMP_FORMAT})
    before = F.when(order.eqNullSafe(F.col("first")), F.concat(F.when(F.col("opens"), "{").otherwise(""), name, F.lit(":["))).otherwise("")
    after = F.when(~order.eqNullSafe(F.col("last")), ",").when(F.col("closes"), "]}").otherwise("],")
    place = ["feed", "place", "feed_category", *ORDER_FIELDS]
    lines = raw.dropDuplicates(["record_id"]).join(spans, ["feed", "feed_category"]).repartitionByRange(*place)
    lines = lines.sortWithinPartitions(*place).select("feed", F.concat(before, record, after).alias("value"))
    lines.write.mode("overwrite").partitionBy("feed").option("lineSep", "\n").text(path)


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Feed records read back from ``write_feed_documents``, with the columns and types of the feed table.

    A file is split over tasks by line. Lines that hold no record contribute no rows.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if "feed" not in lines.columns:      # nothing was written
        lines = lines.withColumn("feed", F.lit(None).cast("string"))
    # What stands before a record's brace on its line is the name of its category.
    record = F.regexp_replace("value", r'^\{?"([^"\\]|\\.)*+":\[', "")
    parsed = lines.select("feed", F.from_json(record, STORED_FIELDS, {"timestampFormat": TIMESTAMP_FORMAT}).alias("record"))
    return parsed.filter(F.col("record.record_id").isNotNull()).select(
        *[F.col("feed" if name == "feed" else f"record.{name}").alias(name) for name in FEED_RECORDS.fieldNames()])


def read_whole_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read feed documents of any layout into (feed, category, category_pos, pos, n_fields, record fields).

    For documents from elsewhere: each file is one document and one value, so it
    must be under 2 GB. ``category`` is the document key; a record's own category
    text is ``card_category``. A file that is not a JSON object, or a category
    whose value is not a list, contributes no rows: the text is parsed in two
    steps (object to raw lists, list to raw records).
    """
    docs = spark.read.option("wholetext", True).text(path)
    cats = docs.select("feed", F.posexplode(F.from_json("value", "map<string,string>")).alias("category_pos", "category", "records"))
    recs = cats.select("feed", "category", "category_pos",
                       F.posexplode(F.from_json("records", "array<string>")).alias("pos", "rec"))
    fields = F.from_json("rec", "map<string,string>")
    return recs.select("feed", "category", "category_pos", F.col("pos").cast("long"),
                       F.size(F.json_object_keys("rec")).alias("n_fields"),
                       fields["record_id"].try_cast("long").alias("record_id"),
                       F.to_timestamp(fields["crawled_at"], TIMESTAMP_FORMAT).alias("crawled_at"),
                       *[fields[f].alias("card_category" if f == "category" else f) for f in RECORD_FIELDS])


def profile_feed(raw: DataFrame, width: int = 100) -> DataFrame:
    """Per feed and category: record count and the non-null fields of its first record, shortened."""
    recs = raw.dropDuplicates(["record_id"])
    first = (recs.groupBy("feed", "feed_category")
             .agg(F.count("*").alias("records"),
                  F.min(F.struct(*[F.col(c) for c in ORDER_FIELDS],
                                 *[F.col(f).cast("string").alias(f) for f in RECORD_FIELDS])).alias("r")))
    long = first.select("feed", "feed_category", "records", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("r")[f].alias("value")) for f in RECORD_FIELDS])).alias("kv"))
    v = F.col("kv.value")
    short = F.when(F.char_length(v) > width, F.concat(F.substring(v, 1, width), F.lit("..."))).otherwise(v)
    return (long.filter(v.isNotNull())
            .select("feed", "feed_category", F.col("kv.field").alias("field"), "records", short.alias("first_value")))


NESTED_FEED_EXPORT_SQL = """
SELECT feed, feed_category, count(*) AS n_records, list(record_id ORDER BY crawled_at, pos, record_id) AS record_ids,
  min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at
FROM (SELECT DISTINCT * FROM feed_records) GROUP BY feed, feed_category"""

PROFILE_FEED_SQL = """
WITH recs AS (SELECT DISTINCT * FROM feed_records),
firsts AS (
  SELECT feed, feed_category, count(*) AS records,
    arg_min({'product_id': product_id, 'product_name': product_name, 'discounted_price': discounted_price,
             'actual_price': actual_price, 'rating': rating, 'review_count': review_count, 'category': category,
             'image_url': image_url, 'product_link': product_link, 'seller': seller, 'badge': badge,
             'is_prime': is_prime::VARCHAR, 'rank': rank, 'discount_percentage': discount_percentage,
             'about_product': about_product, 'bestseller_category': bestseller_category,
             'percent_change': percent_change, 'previous_rank': previous_rank, 'current_rank': current_rank,
             'release_date': release_date}, (crawled_at, pos, record_id)) AS r
  FROM recs GROUP BY feed, feed_category),
flat AS (SELECT feed, feed_category, records, unnest(r) FROM firsts),
long AS (
  UNPIVOT flat ON product_id, product_name, discounted_price, actual_price, rating, review_count, category,
    image_url, product_link, seller, badge, is_prime, rank, discount_percentage, about_product,
    bestseller_category, percent_change, previous_rank, current_rank, release_date
  INTO NAME field VALUE v)
SELECT feed, feed_category, field, records,
  CASE WHEN length(v) > 100 THEN substr(v, 1, 100) || '...' ELSE v END AS first_value
FROM long"""


def read_feed_lines(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Read feed records stored as JSON Lines (one record per line) with the feed schema.

    The line format suits large feeds: files split across tasks, unlike one
    category-keyed document per feed. Lines that are not valid records are
    written to ``quarantine`` with their text and a reason.
    """
    schema = T.StructType([*FEED_RECORDS.fields, T.StructField("line", T.StringType())])
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select("value", F.from_json("value", schema, {"columnNameOfCorruptRecord": "line"}).alias("r"))
    bad = F.col("r.line").isNotNull() | F.col("r").isNull()
    parsed.filter(bad).select(F.col("value").alias("line"), F.lit("not a feed record").alias("reason")).write.mode(
        "overwrite").parquet(quarantine)
    return parsed.filter(~bad).select("r.*").drop("line")
