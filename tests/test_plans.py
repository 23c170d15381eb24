"""Physical plans: Python only where intended, partial aggregation, pruned scans."""

import contextlib
import io

import pytest

from shelfscope.plans import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JVM_ONLY = ["catalog_of", "market_concentration", "price_stats", "measure_histograms", "measure_density_curves",
            "source_overlap", "review_common_words", "competitor_report", "listing_pricing_strategy",
            "price_history_daily", "category_heads", "rank_movement", "rejected_listings"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInArrow" not in plan


def test_python_only_on_aggregated_regression_rows(spark, small_dir):
    plan = plan_of(jobs.price_elasticity(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    # the p-value UDF runs after the aggregation, on one row per relation
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")


def test_catalog_aggregates_before_shuffling(spark, small_dir):
    plan = plan_of(jobs.catalog_of(spark, small_dir))
    body = plan.split("===== Subqueries =====")[0]
    first_exchange = body.rindex("Exchange")
    partial = max(body.rfind("SortAggregate"), body.rfind("HashAggregate"))
    assert partial > first_exchange      # a partial aggregate sits below (after, in the listing) the first exchange


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.review_common_words(spark, small_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("review_images", "reviewer_name", "review_title", "helpful_votes"):
        assert unused not in schema


def test_catalog_scan_reads_only_what_the_job_uses(spark, small_dir):
    plan = plan_of(jobs.market_concentration(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    main = max(schemas, key=len)
    # product_link stays: the product id falls back to it when the id key is absent
    for unused in ("seller", "about_product", "image_url", "actual_price", "rating:"):
        assert unused not in main
    assert "review_count" in main and "discounted_price" in main


@pytest.mark.parametrize("name", ["source_overlap", "listing_details_join", "review_common_words",
                                  "organic_competitors"])
def test_top_k_windows_are_limited_before_the_shuffle(spark, small_dir, name):
    assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, small_dir))
