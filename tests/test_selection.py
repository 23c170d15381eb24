"""Quantiles by rank against quantiles of all values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators import market, models, stats
from shelfscope.operators.selection import quantiles, value_counts

WANTED = {"low": 0.0, "third": 1 / 3, "median": 0.5, "most": 0.99, "high": 1.0}


def test_quantiles_equal_those_of_all_values(spark):
    rnd = np.random.default_rng(2)
    groups = {"one": [7.25], "two": [1.0, 2.0], "same": [3.0] * 50, "signs": [*rnd.normal(size=300), 0.0, -0.0, 1e-300, -1e300],
              "prices": rnd.lognormal(3, 2, 4000).round(2), "close": 1000 + rnd.integers(0, 900, 500) / 1e6}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("nothing", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in quantiles(value_counts(table, ["g"], "v"), ["g"], WANTED).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert [got[g][name] for name in WANTED] == pytest.approx(np.quantile(values, list(WANTED.values())), rel=1e-12)


def test_no_plan_sorts_a_group_in_one_buffer(spark, capsys):
    catalog = spark.createDataFrame([("a", "trends", 1.0, 2.0, 3, True, 5.0)], "category string, data_source string, price double, "
                                    "rating_value double, review_count_value long, is_prime boolean, discount_percent double")
    catalog = catalog.withColumns({"clean_product_id": F.lit("x"), "segment": F.lit(0), "label": F.lit("Budget")})
    for result in (stats.measure_stats(catalog, "price"), stats.trim_outliers(catalog, {"price": 0.99, "review_count_value": 0.9}),
                   stats.box_stats(stats.box_inputs(catalog)), stats.prime_price_comparison(catalog),
                   market.source_comparison(catalog), models.segment_profile(catalog)):
        result.explain()
        plan = capsys.readouterr().out.lower()
        assert "hashaggregate" in plan and "percentile" not in plan and "median(" not in plan
