"""Segmentation, silhouette, regression p-values and small aggregate examples."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.functions.distributions import correlation_p_value, t_quantile_two_sided
from shelfscope.functions.parsing import parse_review_stars
from shelfscope.operators import competitors, market, models, reviews, stats
from shelfscope.plans import jobs


def test_p_value_reproduces_reported_result():
    # A reported regression: n = 56, r = -0.22423385915957994, p = 0.0966337534.
    assert correlation_p_value(56, -0.22423385915957994) == pytest.approx(0.0966337534, abs=1e-9)
    assert correlation_p_value(2, 0.5) is None
    assert correlation_p_value(10, 1.0) == 0.0
    assert t_quantile_two_sided(10) == pytest.approx(2.228138852, abs=1e-8)


def brute_force_sse(x, w, k):
    """Least SSE over all contiguous k-partitions of sorted points (exhaustive)."""
    n, best = len(x), math.inf
    for cuts in itertools.combinations(range(1, n), k - 1):
        bounds = (0,) + cuts + (n,)
        total = 0.0
        for a, b in zip(bounds[:-1], bounds[1:]):
            m = np.average(x[a:b], weights=w[a:b])
            total += float(np.sum(w[a:b] * (x[a:b] - m) ** 2))
        best = min(best, total)
    return best


def test_optimal_partitions_match_exhaustive_search():
    rnd = np.random.default_rng(5)
    for _ in range(5):
        x = np.sort(np.unique(np.round(rnd.lognormal(3, 1, 14), 2)))
        w = rnd.integers(1, 5, len(x)).astype(float)
        cost, _ = models.optimal_partitions(x, w, 5)
        for k in range(1, 6):
            assert cost[k, len(x) - 1] == pytest.approx(brute_force_sse(x, w, k), rel=1e-9, abs=1e-9)


def brute_force_silhouette(prices, labels):
    prices, labels = np.asarray(prices), np.asarray(labels)
    d = np.abs(prices[:, None] - prices[None, :])
    s = []
    for i in range(len(prices)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == g].mean() for g in set(labels) if g != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_segmentation_and_silhouette_match_brute_force(spark, small_dir):
    catalog = jobs.catalog_of(spark, small_dir)
    result = models.segment_prices(catalog, ks=range(2, 6))
    rows = result.rows.select("price", "segment", "centre", "k", "label").collect()
    prices = [r["price"] for r in rows]
    sweep = {r["k"]: (r["score"], r["chosen"]) for r in result.sweep.collect()}
    points = models.price_points(stats.segmentation_rows(catalog)).orderBy("price").toPandas()
    x, w = points["price"].to_numpy(float), points["w"].to_numpy(float)
    cost, _ = models.optimal_partitions(x, w, 5)
    for k in range(2, 6):
        labels = [sum(1 for t in result.model.bounds[k] if p > t) for p in prices]
        sse = sum((p - np.mean([q for q, g in zip(prices, labels) if g == lab])) ** 2 for p, lab in zip(prices, labels))
        assert sse == pytest.approx(cost[k, len(x) - 1], rel=1e-6)
        assert sweep[k][0] == pytest.approx(brute_force_silhouette(prices, labels), abs=1e-9)
    best = max(sweep, key=lambda k: (sweep[k][0], -k))
    assert sweep[best][1] and result.k == best
    # segments are numbered by ascending centre and carry the label list in order
    centres = sorted({(r["segment"], r["centre"], r["label"]) for r in rows})
    assert [c[1] for c in centres] == sorted(c[1] for c in centres)
    assert centres[0][2] == "Budget"


def test_segments_stable_under_repartitioning(spark, small_dir):
    catalog = jobs.catalog_of(spark, small_dir)
    a = models.price_segmentation_rows(models.segment_prices(catalog)).collect()
    b = models.price_segmentation_rows(models.segment_prices(catalog.repartition(5, F.rand(1)))).collect()

    def norm(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    assert norm(a) == norm(b)


def test_segment_mix_fractions_sum_to_one(spark, small_dir):
    result = models.segment_prices(jobs.catalog_of(spark, small_dir))
    sums = models.segment_mix(result.rows, result.k).groupBy("category").agg(F.sum("fraction").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)


def test_regression_fits_on_hand_rows(spark):
    rows = [("c", float(x), 1.0 + x * 0.5, 10 * x) for x in range(1, 11)]
    df = spark.createDataFrame(rows, "category string, price double, rating_value double, review_count_value long")
    fits = {r["relation"]: r for r in models.regression_fits(df).collect()}
    assert fits["rating_on_price"]["slope"] == pytest.approx(0.5)
    assert fits["rating_on_price"]["r"] == pytest.approx(1.0)
    const = spark.createDataFrame([("c", 1.0, 4.0, 5)] * 4, df.schema)
    f = {r["relation"]: r for r in models.regression_fits(const).collect()}
    assert f["rating_on_price"]["r"] is None and f["rating_on_price"]["slope"] is None


def test_concentration_examples(spark):
    rows = [("c", f"B0{i:08d}", "bestsellers", 10.0 + i, 100) for i in range(5)]
    rows += [("d", f"B0{i:08d}", "bestsellers", None, None) for i in range(5)]
    rows += [("e", f"B0{i:08d}", "trends", 1.0, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "category string, clean_product_id string, data_source string, "
                                     "price double, review_count_value long")
    out = {r["category"]: r for r in market.market_concentration(df).collect()}
    assert out["c"]["hhi"] == pytest.approx(2000.0)
    assert out["d"]["hhi"] is None and out["d"]["price_cv"] is None
    assert "e" not in out


def test_sentiment_and_words_examples(spark):
    rows = [("R1", "P", "5.0 out of 5 stars", "Good good. fine FINE the good", 0),
            ("R2", "P", "4.0 out of 5 stars", None, 1), ("R3", "P", "3.0 out of 5 stars", "x", 2),
            ("R4", "P", "2.0 out of 5 stars", "y", 3), ("R5", "P", "no stars here", "z", 4)]
    df = (spark.createDataFrame(rows, "review_id string, product_id string, review_rating string, review_text string, pos int")
          .withColumn("crawled_at", F.lit("2025-01-01 00:00:00").cast("timestamp")))
    latest = df.withColumn("stars", parse_review_stars("review_rating"))
    s = reviews.review_sentiment(latest).first()
    assert (s["sentiment_score"], s["positive_count"], s["neutral_count"], s["negative_count"], s["review_count"]) == \
        (3.5, 2, 1, 1, 5)
    words = [(r["word"], r["count"]) for r in reviews.review_common_words(latest).orderBy("rank").collect()]
    assert words == [("good", 2), ("fine", 2), ("good.", 1)]


def test_pricing_median_is_upper_middle(spark):
    rows = [(1, i, "$%.2f" % p, True) for i, p in enumerate([1.0, 2.0, 3.0, 10.0])]
    df = spark.createDataFrame(rows, "search_id long, pos int, price string, is_prime boolean").select(
        "*", F.lit("A").alias("anchor_product_id"), F.lit("q").alias("search_query"),
        F.concat(F.lit("item "), F.col("pos")).alias("product_name"), F.lit(False).alias("is_sponsored"),
        F.lit("P").alias("product_id"), F.lit(None).cast("string").alias("product_link"))
    r = competitors.competitor_report(df).first()
    assert r["price_median"] == 3.0 and r["prime_mean"] is None and r["n_competitors"] == 4


@pytest.mark.parametrize("depth", [2, 4, 14])
def test_segments_are_optimal_from_any_summary_size(spark, depth):
    rnd = np.random.default_rng(depth)
    for spread in (0.4, 1.5):
        x = np.unique(np.round(rnd.lognormal(3, spread, 400), 2))
        w = rnd.integers(1, 6, len(x))
        points = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, w)], "price double, w long")
        model = models.fit_price_segments(points, depth=depth)
        cost, _ = models.optimal_partitions(x, w.astype(float), 10)
        assert model.ks == list(range(2, 11))
        for k, bounds in model.bounds.items():
            labels = np.searchsorted(bounds, x)
            sse = sum(np.sum(w[labels == g] * (x[labels == g] - np.average(x[labels == g], weights=w[labels == g])) ** 2)
                      for g in range(k))
            assert sse <= cost[k, -1] * (1 + 1e-6)


def test_segments_of_a_single_row(spark):
    prices = [1.0, 1.1, 1.2, 50.0, 51.0, 900.0]
    points = spark.createDataFrame([(p, 1) for p in prices], "price double, w long")
    model = models.fit_price_segments(points)
    scores = {r["k"]: r["score"] for r in models.silhouette_scores(points, model).collect()}
    assert set(scores) == {2, 3, 4, 5}
    for k, score in scores.items():
        assert score == pytest.approx(brute_force_silhouette(prices, np.searchsorted(model.bounds[k], prices)))
    one = models.fit_price_segments(spark.createDataFrame([(5.0, 3)], "price double, w long"))
    assert one.ks == [] and models.silhouette_scores(points, one).count() == 0
