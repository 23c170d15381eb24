"""Review analytics: latest copies, star sentiment, frequent words, polarity model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.parsing import parse_review_stars
from shelfscope.session import run_dir

REVIEW_COLUMNS = ["review_id", "product_id", "category", "pos", "crawled_at", "review_title", "review_rating",
                  "review_date", "verified_purchase", "reviewer_name", "review_text", "helpful_votes",
                  "review_images", "review_video"]


def latest_review_copies(reviews: DataFrame, columns=None) -> DataFrame:
    """One row per review_id: the copy with the latest crawl (then smallest pos).

    Adds ``copies`` (rows with that id, exact repeats included) and
    ``first_crawled_at``. A review has few copies, so the group is small.
    ``columns`` limits the kept copy to what the caller needs, so the scan
    reads nothing else.
    """
    keep = REVIEW_COLUMNS if columns is None else [
        c for c in REVIEW_COLUMNS if c in set(columns) | {"review_id", "pos", "crawled_at"}]
    payload = F.struct(*[F.col(c) for c in keep])
    order = F.struct(F.col("crawled_at"), (-F.col("pos")).alias("neg_pos"))
    return (reviews.groupBy("review_id")
            .agg(F.max_by(payload, order).alias("r"), F.count("*").alias("copies"),
                 F.min("crawled_at").alias("first_crawled_at"))
            .select("r.*", "copies", "first_crawled_at"))


def review_latest_copies(reviews: DataFrame) -> DataFrame:
    """Latest copy of each review with its copy count and first crawl time."""
    cols = ["product_id", "review_rating", "helpful_votes"]
    return latest_review_copies(reviews, cols).select(
        "review_id", "product_id", "crawled_at", "pos", "review_rating", "helpful_votes", "copies", "first_crawled_at")


LATEST_REVIEWS_SQL = """
latest AS (
  SELECT review_id,
    arg_max({'product_id': product_id, 'category': category, 'pos': pos, 'crawled_at': crawled_at,
             'review_rating': review_rating, 'review_text': review_text, 'helpful_votes': helpful_votes},
            (crawled_at, -pos)) AS r,
    count(*) AS copies, min(crawled_at) AS first_crawled_at
  FROM {source} GROUP BY review_id),
reviews_latest AS (
  SELECT review_id, r.product_id, r.category, r.pos, r.crawled_at, r.review_rating, r.review_text,
    r.helpful_votes, copies, first_crawled_at,
    CASE WHEN contains(r.review_rating, 'out of 5')
         THEN TRY_CAST(trim(split_part(r.review_rating, 'out of', 1)) AS DOUBLE) END AS stars
  FROM latest)"""


def _latest_sql(source: str = "product_reviews") -> str:
    return LATEST_REVIEWS_SQL.replace("{source}", source)


REVIEW_LATEST_COPIES_SQL = "WITH " + _latest_sql() + """
SELECT review_id, product_id, crawled_at, pos, review_rating, helpful_votes, copies, first_crawled_at
FROM reviews_latest"""


def product_reviews_latest(reviews: DataFrame) -> DataFrame:
    """Reviews with a product id, one per review_id (latest copy), with parsed stars."""
    latest = latest_review_copies(reviews.filter(F.col("product_id").isNotNull()),
                                  ["product_id", "review_rating", "review_text"])
    return latest.withColumn("stars", parse_review_stars("review_rating"))


def review_sentiment(latest: DataFrame) -> DataFrame:
    """Per product: mean stars and positive (>= 4), negative (<= 2), neutral and total counts."""
    s = F.col("stars")
    return (latest.groupBy("product_id")
            .agg(F.avg(s).alias("sentiment_score"), F.count_if(s >= 4).alias("positive_count"),
                 F.count_if(s <= 2).alias("negative_count"), F.count_if((s > 2) & (s < 4)).alias("neutral_count"),
                 F.count("*").alias("review_count")))


_SENTIMENT_BODY = """
SELECT product_id, avg(stars) AS sentiment_score, count(*) FILTER (WHERE stars >= 4) AS positive_count,
  count(*) FILTER (WHERE stars <= 2) AS negative_count,
  count(*) FILTER (WHERE stars > 2 AND stars < 4) AS neutral_count, count(*) AS review_count
FROM reviews_latest GROUP BY product_id"""

_WITH_PRODUCT_REVIEWS = ("WITH pr AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL), "
                         + _latest_sql("pr"))

REVIEW_SENTIMENT_SQL = _WITH_PRODUCT_REVIEWS + _SENTIMENT_BODY


def review_tokens(latest: DataFrame) -> DataFrame:
    """Lower-cased white-space tokens longer than 3 characters, with their first-seen order."""
    toks = latest.select("review_id", "product_id", "crawled_at", "pos",
                         F.posexplode(F.split(F.lower(F.col("review_text")), r"(?U)\s+")).alias("tpos", "word"))
    return toks.filter(F.length("word") > 3)


def review_common_words(latest: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the n most frequent tokens; ties go to the token seen first."""
    counts = (review_tokens(latest).groupBy("product_id", "word")
              .agg(F.count("*").alias("count"),
                   F.min(F.struct("crawled_at", "pos", "review_id", "tpos")).alias("first")))
    w = Window.partitionBy("product_id").orderBy(F.col("count").desc(), F.col("first"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("product_id", "rank", "word", "count"))


_WORDS_BODY = """,
toks AS (
  SELECT product_id, crawled_at, pos, review_id, unnest(t) AS word, unnest(range(0, len(t))) AS tpos
  FROM (SELECT *, regexp_split_to_array(lower(review_text), '[\\s\\x0b\\x{85}\\pZ]+') AS t FROM reviews_latest
        WHERE review_text IS NOT NULL)),
counts AS (
  SELECT product_id, word, count(*) AS count, min((crawled_at, pos, review_id, tpos)) AS first
  FROM toks WHERE length(word) > 3 GROUP BY ALL),
ranked AS (
  SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY count DESC, first))::INT AS rank,
    word, count FROM counts)"""

REVIEW_COMMON_WORDS_SQL = _WITH_PRODUCT_REVIEWS + _WORDS_BODY + """
SELECT product_id, rank, word, count FROM ranked WHERE rank <= 10"""


def product_review_report(catalog: DataFrame, latest: DataFrame, n: int = 10) -> DataFrame:
    """Per catalog product with reviews: name, category, sentiment counts and top words."""
    names = (catalog.groupBy("clean_product_id")
             .agg(F.min(F.struct("data_source", "category", "product_name")).alias("f"))
             .select(F.col("clean_product_id").alias("product_id"), F.col("f.product_name").alias("product_name"),
                     F.col("f.category").alias("category")))
    words = (review_common_words(latest, n).groupBy("product_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("ws"))
             .select("product_id", F.transform("ws", lambda x: F.struct(x["word"].alias("word"),
                                                                       x["count"].alias("count"))).alias("common_words")))
    return (review_sentiment(latest).join(names, "product_id").join(words, "product_id", "left")
            .select("product_id", "product_name", "category", "sentiment_score", "positive_count",
                    "negative_count", "neutral_count", "review_count",
                    F.coalesce("common_words", F.array().cast("array<struct<word:string,count:bigint>>"))
                    .alias("common_words")))


def frequent_review_words(latest: DataFrame, support: float = 0.001) -> DataFrame:
    """Words whose count is at least ``support`` of all tokens, with their counts.

    Counting is a map-side-combined shuffle by word, so the counts are exact;
    exact counts meet any error bound an approximate sketch would promise.
    """
    toks = review_tokens(latest)
    total = toks.agg(F.count("*")).scalar()
    return (toks.groupBy("word").agg(F.count("*").alias("est_count"))
            .filter(F.col("est_count") >= total * support))


# ---------------------------------------------------------------- polarity model

def labelled_reviews(latest: DataFrame) -> DataFrame:
    """Reviews with text and a star label: 1 for >= 4 stars, 0 for <= 2 stars."""
    s = F.col("stars")
    return (latest.filter(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
            .withColumn("label", F.when(s >= 4, 1).when(s <= 2, 0))
            .filter(F.col("label").isNotNull()))


def review_polarity_model(latest: DataFrame, test_digits: str = "012345", num_features: int = 1 << 18):
    """Train a text classifier on star labels; score the held-out reviews.

    Held-out reviews are those whose id ends in one of ``test_digits``. Text
    is lower-cased and split on white space, so case and padding do not change
    the score. Returns (scores DataFrame, fitted PipelineModel); without
    training reviews of both kinds there is no model and no score.

    The model is stored in a new run folder and loaded from there: a model just
    fitted holds its training summary and with it the session, which tasks can't take.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    data = labelled_reviews(latest).select("review_id", "review_text", F.col("label").cast("double").alias("label"))
    is_test = F.substring(F.col("review_id"), -1, 1).isin(*list(test_digits))
    train, test = data.filter(~is_test), data.filter(is_test)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=r"(?U)\s+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    if train.select("label").distinct().count() < 2:
        return test.limit(0).select("review_id", F.col("label").cast("int"), F.lit(0.5).alias("p_positive")), None
    folder = run_dir(latest.sparkSession, "review_polarity_model")
    pipeline.fit(train).save(folder)
    model = PipelineModel.load(folder)
    scored = model.transform(test).select(
        "review_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_positive"))
    return scored, model
