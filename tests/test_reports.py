"""Report tables on a few rows, and the written bundles against the figures they are made of."""

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import models, reviews, scorecards, stats
from shelfscope.plans import jobs, reports, stakeholder


def test_segment_profile(spark):
    rows = [(0, "Budget", 1.0, 4.0, 10), (0, "Budget", 2.0, None, None), (0, "Budget", 6.0, 5.0, 20), (1, "Economy", 50.0, None, None)]
    table = spark.createDataFrame(rows, "segment int, label string, price double, rating_value double, review_count_value long")
    low, high = models.segment_profile(table).orderBy("segment").collect()
    assert (low.rows, low.price_mean, low.price_median, low.price_min, low.price_max) == (3, 3.0, 2.0, 1.0, 6.0)
    assert (low.rating_mean, low.rating_count, low.review_mean, low.review_sum) == (4.5, 2, 15.0, 30)
    assert (high.rows, high.price_std, high.rating_mean, high.rating_count, high.review_sum) == (1, None, None, 0, 0)


def latest_reviews(spark):
    rows = [("R1", "P1", 5.0, "Sturdy sturdy mug"), ("R2", "P1", 1.0, "broke, sturdy"), ("R3", "P2", None, None)]
    return spark.createDataFrame(rows, "review_id string, product_id string, stars double, review_text string").withColumns(
        {"crawled_at": F.timestamp_seconds(F.lit(0)), "pos": F.lit(0)})


def test_product_review_report(spark):
    catalog = spark.createDataFrame([("trends", "B", "P1", "late"), ("bestsellers", "C", "P1", "Mug"), ("trends", "A", "P3", "x")],
                                    "data_source string, category string, clean_product_id string, product_name string")
    rows = reviews.product_review_report(catalog, latest_reviews(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.product_id, r.product_name, r.category, r.sentiment_score, r.review_count) == ("P1", "Mug", "C", 3.0, 2)
    assert [tuple(w) for w in r.common_words] == [("sturdy", 3), ("broke,", 1)]


def test_frequent_review_words(spark):
    got = {tuple(r) for r in reviews.frequent_review_words(latest_reviews(spark), support=0.5).collect()}
    assert got == {("sturdy", 3)}


def test_report_labels_overall_and_by_category(spark):
    catalog = spark.createDataFrame([("A", 10.0, 1500, True), ("A", 20.0, None, False), ("B", None, 500, False)],
                                    "category string, price double, review_count_value long, is_prime boolean")
    got = {r["group"]: r for r in scorecards.report_labels(catalog).collect()}
    assert set(got) == {"all", "A", "B"}
    assert (got["all"].rows, got["all"].avg_price, got["all"].total_reviews) == (3, 15.0, 2000)
    assert got["A"].prime_pct == 50.0 and got["B"].avg_price is None and "15" in got["all"].avg_price_label


def test_summary_holds_the_statistics_it_was_made_of(spark, small_dir):
    summary = reports.summary_bundle(spark, small_dir).filter("level = 'overall' AND metric = 'mean'").collect()
    catalog = jobs.catalog_of(spark, small_dir, columns=["price"])
    price = stats.measure_stats(catalog, "price").filter("level = 'overall'").first()
    assert any(r.value == pytest.approx(price["mean"]) for r in summary)


@pytest.mark.parametrize("bundle", [reports.exploratory_report, reports.deep_analysis_report])
def test_report_bundles_list_what_they_wrote(spark, small_dir, bundle):
    index = bundle(spark, small_dir).collect()
    assert len({r.result_set for r in index}) == len(index) > 10
    for r in index[::4]:
        assert spark.read.text(r.location).count() == r.rows


def test_stakeholder_report_holds_the_figures_of_its_analyses(spark, small_dir, tmp_path):
    figures = {(r.section, r.group, r.metric): r.value for r in
               stakeholder.stakeholder_report_run(spark, small_dir, str(tmp_path)).collect()}
    kpis = jobs.executive_kpis(spark, small_dir).first().asDict()
    expected = {("summary", "all", m): kpis[m] for m in (
        "total_rows", "unique_products", "categories", "avg_price", "avg_rating", "segment_count", "price_rating_r")}
    for job, section, metrics, level in [
            (jobs.category_share, "market", {"share": "share"}, None), (jobs.price_stats, "market", {"price_mean": "mean"}, "category"),
            (jobs.rating_stats, "market", {"rating_mean": "mean"}, "category"),
            (jobs.prime_share, "market", {"prime_fraction": "prime_fraction"}, "category"),
            (jobs.segment_profile, "segments", {"rows": "rows", "price_mean": "price_mean"}, None),
            (jobs.market_concentration, "insights", {"hhi": "hhi", "price_cv": "price_cv"}, None)]:
        for row in map(lambda r: r.asDict(), job(spark, small_dir).collect()):
            if level is None or row["level"] == level:
                group = row.get("label") or row.get("group") or row["category"]
                expected |= {(section, group, metric): row[column] for metric, column in metrics.items()}
    expected |= {("insights", r.category, "reviews_price_r"): r.r for r in
                 jobs.price_elasticity_by_category(spark, small_dir).filter("relation = 'reviews_on_price'").collect()}
    assert set(figures) == set(expected)
    assert all(figures[k] == (None if v is None else pytest.approx(v, rel=1e-9)) for k, v in expected.items())
    report = "\n".join(r.value for r in spark.read.text(str(tmp_path / "report")).collect())
    assert report.count("\n| ") >= len(figures) and "## Price segments" in report
    stages = spark.read.json(str(tmp_path / "stages")).collect()
    assert {r.outcome for r in stages} == {"done"} and len(stages) > 25


def test_failed_analysis_leaves_only_its_figures_out(spark, small_dir, tmp_path, monkeypatch):
    def broken(*_):
        raise ValueError("made to fail for the test")
    few = {name: reports.EXPLORATORY_SETS[name] for name in ("category_share", "prime_share")}
    monkeypatch.setattr(reports, "EXPLORATORY_SETS", few | {"prime_share": broken})
    monkeypatch.setattr(reports, "deep_analysis_sets", lambda catalog: {"price_segmentation": broken})
    figures = stakeholder.stakeholder_report_run(spark, small_dir, str(tmp_path))
    assert {r.metric for r in figures.select("metric").distinct().collect()} == {
        "total_rows", "unique_products", "categories", "avg_price", "avg_rating", "share"}
    failed = spark.read.json(str(tmp_path / "stages")).filter("outcome = 'failed'").collect()
    assert sorted((r.stage, r.error) for r in failed) == [(n, "made to fail for the test") for n in ("price_segmentation", "prime_share")]


def test_failed_cleaning_stops_the_run(spark, tmp_path):
    with pytest.raises(Exception):
        stakeholder.stakeholder_report_run(spark, str(tmp_path / "nothing"), str(tmp_path / "out"))
    (stage,) = spark.read.json(str(tmp_path / "out" / "stages")).collect()
    assert (stage.stage, stage.outcome) == ("catalog", "failed")
