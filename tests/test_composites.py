"""Queries without reference SQL, checked against brute force or their parts."""

import math
import re

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.distributions import t_quantile_two_sided
from shelfscope.operators import collection as collection_ops
from shelfscope.operators import market, models, scorecards, stats
from shelfscope.plans import collection, jobs
from shelfscope.schemas import CRAWLED_PAGES


def python_backfill(row):
    link = row["product_link"]
    if link:
        link = "https://www.shop.example" + link if link.startswith("/") else link
    else:
        link = None
    pid = row["product_id"] or None
    link_id = None
    if link and "/dp/" in link:
        cand = link.split("/dp/", 1)[1][:10]
        link_id = cand if re.fullmatch(r"[A-Z0-9]{10}", cand) else None
    name = row["product_name"] or None
    link_name = None
    if link and len(link.split("/")) > 3:
        parts = link.split("/")
        part = parts[-2] if parts[-1].startswith("ref=") else parts[-1]
        link_name = part.split("?")[0].replace("-", " ").title()
    return (row["record_id"], link, pid or link_id, name or link_name,
            pid is None and link_id is not None, name is None and link_name is not None)


def test_backfill_matches_python_rule(spark, sf_dir):
    raw = jobs.feed_records(spark, sf_dir).filter(F.col("feed") == "bestsellers").dropDuplicates(["record_id"])
    expected = sorted(python_backfill(r) for r in raw.collect())
    got = sorted(tuple(r) for r in jobs.backfill_listing_keys(spark, sf_dir).collect())
    assert got == expected


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    catalog = jobs.catalog_of(spark, sf_dir)
    prices = {}
    for r in catalog.select("category", "price").collect():
        if r["price"] is not None:
            prices.setdefault(r["category"], []).append(r["price"])
            prices.setdefault("all", []).append(r["price"])
    for row in scorecards.approx_price_quantiles(catalog).collect():
        values = sorted(prices.get(row["group"], []))
        assert row["n"] == len(values)
        for name, q in zip(["p25", "p50", "p75", "p95", "p99"], scorecards.QUANTILES):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - q * len(values)) <= 0.01 * len(values) + 1 for rk in ranks)


def test_approx_distinct_within_bounds(spark, sf_dir):
    catalog = jobs.catalog_of(spark, sf_dir)
    exact = {}
    for r in catalog.select("data_source", "category", "clean_product_id").collect():
        for key in [(r[0], r[1]), ("all", r[1]), (r[0], "all"), ("all", "all")]:
            exact.setdefault(key, set()).add(r[2])
    got = {(r["data_source"], r["category"]): r["distinct_estimate"]
           for r in scorecards.approx_distinct_products(catalog).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len(ids)
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_kpis_agree_with_parts(spark, small_dir):
    kpi = jobs.executive_kpis(spark, small_dir).first()
    catalog = jobs.catalog_of(spark, small_dir)
    seg = models.segment_prices(catalog)
    r = [x["r"] for x in models.price_elasticity(catalog).collect() if x["relation"] == "rating_on_price"][0]
    assert kpi["total_rows"] == catalog.count()
    assert kpi["segment_count"] == seg.k
    assert kpi["price_rating_r"] == pytest.approx(r)
    assert kpi["correlation_direction"] == ("positive" if r > 0 else "negative" if r < 0 else "none")


def test_category_scorecard_agrees_with_parts(spark, small_dir):
    card = {r["category"]: r for r in jobs.category_scorecard(spark, small_dir).collect()}
    catalog = jobs.catalog_of(spark, small_dir)
    hhi = {r["category"]: r["hhi"] for r in market.market_concentration(catalog).collect()}
    share = {r["group"]: r["prime_fraction"] for r in stats.prime_share(catalog).collect()}
    seg = models.segment_prices(catalog)
    mix = models.segment_mix(seg.rows, seg.k).collect()
    for cat, row in card.items():
        assert row["hhi"] == (pytest.approx(hhi[cat]) if cat in hhi and hhi[cat] is not None else None)
        assert row["prime_fraction"] == pytest.approx(share[cat])
        rows = sorted([m for m in mix if m["category"] == cat and m["rows"] > 0],
                      key=lambda m: (-m["rows"], m["segment"]))
        assert row["main_segment"] == (rows[0]["label"] if rows else None)


def test_regression_band_is_narrowest_at_the_mean(spark, sf_dir):
    catalog = jobs.catalog_of(spark, sf_dir)
    line = models.regression_line(catalog).collect()
    fits = {r["relation"]: r for r in models.regression_fits(models.regression_rows(catalog)).collect()}
    for rel, fit in fits.items():
        pts = sorted([p for p in line if p["relation"] == rel], key=lambda p: p["point"])
        assert len(pts) == 100 and pts[0]["x"] == fit["xmin"] and pts[-1]["x"] == fit["xmax"]
        s = math.sqrt((fit["syy"] - fit["sxy"] ** 2 / fit["sxx"]) / (fit["n"] - 2))
        t = t_quantile_two_sided(fit["n"] - 2)
        for p in pts:
            half = t * s * math.sqrt(1 / fit["n"] + (p["x"] - fit["mx"]) ** 2 / fit["sxx"])
            assert p["upper"] - p["fitted"] == pytest.approx(half, rel=1e-9)
            assert p["fitted"] == pytest.approx(fit["intercept"] + fit["slope"] * p["x"], rel=1e-9)


def test_categories_fall_back_to_directory(spark, small_dir, tmp_path):
    import datetime as dt
    # Made-up pages without any directory link, so the stored directory is used.
    pages = spark.createDataFrame([(1, "https://www.shop.example/d", "directory", dt.datetime(2025, 1, 1), 503, None)],
                                  CRAWLED_PAGES)
    pages.write.parquet(str(tmp_path / "crawled_pages.parquet"))
    spark.read.parquet(f"{small_dir}/listing_categories.parquet").write.parquet(
        str(tmp_path / "listing_categories.parquet"))
    out = collection.extract_categories(spark, str(tmp_path)).collect()
    directory = [r for r in spark.read.parquet(f"{small_dir}/listing_categories.parquet").collect()
                 if r["feed"] == "bestsellers"]
    assert [(r["page_id"], r["pos"], r["name"], r["url"]) for r in out] == \
        [(None, i, d["category_name"].strip(), d["url"]) for i, d in enumerate(directory)]


def test_box_figures_match_numpy(spark, small_dir):
    import numpy as np
    catalog = jobs.catalog_of(spark, small_dir)
    got = {(r["level"], r["group"]): r for r in stats.box_stats(stats.box_inputs(catalog)).collect()}
    rows = [r for r in catalog.select("category", "data_source", "is_prime", "price").collect() if r["price"] is not None]
    p99, p95 = np.percentile([r["price"] for r in rows], [99, 95])
    groups = {}
    for r in rows:
        if r["price"] <= p99:
            groups.setdefault(("category", r["category"]), []).append(r["price"])
            groups.setdefault(("data_source", r["data_source"]), []).append(r["price"])
        if r["price"] <= p95:
            groups.setdefault(("is_prime", "true" if r["is_prime"] else "false"), []).append(r["price"])
    assert set(got) == set(groups)
    for key, values in groups.items():
        v = np.array(values)
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        row = got[key]
        assert (row["n"], row["outliers"]) == (len(v), int(((v < lo) | (v > hi)).sum()))
        assert row["q1"] == pytest.approx(q1) and row["median"] == pytest.approx(med) and row["q3"] == pytest.approx(q3)
        assert row["whisker_low"] == pytest.approx(inside.min()) and row["whisker_high"] == pytest.approx(inside.max())


def test_invariants_on_odd_rows(spark):
    import os

    from conftest import data_root
    odd = os.path.join(data_root(), "odd")
    shares = [r["share"] for r in jobs.category_share(spark, odd).collect()]
    assert abs(sum(shares) - 1) < 1e-9 and all(0 < s <= 1 for s in shares)
    hhi = [r["hhi"] for r in jobs.market_concentration(spark, odd).collect() if r["hhi"] is not None]
    assert hhi and all(0 < h <= 10000 for h in hhi)
    assert all(0 <= r["prime_fraction"] <= 1 for r in jobs.prime_share(spark, odd).collect())
    counts = jobs.category_source_counts(spark, odd).collect()
    assert sum(r["rows"] for r in counts) == jobs.catalog_of(spark, odd, columns=[]).count()


def test_approximate_median_option(spark, sf_dir):
    catalog = jobs.catalog_of(spark, sf_dir, columns=["price"])
    exact = {(r["level"], r["group"]): r for r in stats.measure_stats(catalog, "price").collect()}
    approx = {(r["level"], r["group"]): r for r in stats.measure_stats(catalog, "price", approx=True).collect()}
    prices = sorted(r["price"] for r in catalog.collect() if r["price"] is not None)
    assert set(exact) == set(approx)
    assert approx[("overall", "all")]["n"] == exact[("overall", "all")]["n"]
    v = approx[("overall", "all")]["median"]
    rank = prices.index(v) + 1
    assert abs(rank - 0.5 * len(prices)) <= 0.0001 * len(prices) + 1 or v == pytest.approx(exact[("overall", "all")]["median"])


def test_crawl_targets_lists_only_what_is_missing(spark):
    catalog = spark.createDataFrame([
        ("bestsellers", "Yard", "B0AAAAAAAA", None, "Big red mug set"),
        ("bestsellers", "Toys", "B0AAAAAAAA", "/m/dp/B0AAAAAAAA/", "Big red mug set"),
        ("bestsellers", "Toys", "B0BBBBBBBB", "", "Lid"), ("trends", "Toys", "B0CCCCCCCC", "/c", "Cup"),
        ("bestsellers", "Toys", "odd id", "/o", "Odd")],
        "data_source string, category string, clean_product_id string, product_link string, product_name string")
    details = spark.createDataFrame([(None, "https://www.shop.example/l/dp/B0BBBBBBBB/x")],
                                    "product_id string, product_url string")
    reviews = spark.createDataFrame([("B0BBBBBBBB",), (None,)], "product_id string")
    searches = spark.createDataFrame([("b0aaaaaaaa",)], "anchor_product_id string")
    got = {tuple(r) for r in collection_ops.crawl_targets(catalog, details, reviews, searches).collect()}
    assert got == {
        ("B0AAAAAAAA", "details", "https://www.shop.example/m/dp/B0AAAAAAAA/", "Toys", "Toys_B0AAAAAAAA"),
        ("B0AAAAAAAA", "reviews", "https://www.shop.example/product-reviews/B0AAAAAAAA", "Toys", "Toys_B0AAAAAAAA"),
        ("B0AAAAAAAA", "search", "Big+red+mug+Toys", "Toys", "Toys_B0AAAAAAAA"),
        ("B0BBBBBBBB", "search", "Lid+Toys", "Toys", "Toys_B0BBBBBBBB")}
