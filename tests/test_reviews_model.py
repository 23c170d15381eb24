"""Held-out accuracy of the review polarity model and its text invariances."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfscope.functions.parsing import parse_review_stars
from shelfscope.operators import reviews
from shelfscope.sources.tables import read_table


def auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_polarity_model_auc_and_invariance(spark, sf_dir):
    # An observed count leaves an object in the session that tasks can't take.
    counted = Observation()
    spark.range(3).observe(counted, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert counted.get["n"] == 3
    latest = reviews.latest_review_copies(read_table(spark, sf_dir, "product_reviews")).withColumn(
        "stars", parse_review_stars("review_rating"))
    scored, model = reviews.review_polarity_model(latest)
    got = scored.collect()
    assert len(got) > 50
    assert all(0.0 <= r["p_positive"] <= 1.0 for r in got)
    assert auc([(r["p_positive"], r["label"]) for r in got]) >= 0.85
    test_ids = [r["review_id"] for r in got[:40]]
    sample = reviews.labelled_reviews(latest).filter(F.col("review_id").isin(*test_ids))
    shouted = sample.withColumn("review_text", F.concat(F.lit("  "), F.upper("review_text"), F.lit("\t ")))
    a = {r["review_id"]: r["probability"][1] for r in model.transform(sample).collect()}
    b = {r["review_id"]: r["probability"][1] for r in model.transform(shouted).collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)
