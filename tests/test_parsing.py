"""Edge cases of the text parsers, id rules, bands and labels."""

from pyspark.sql import functions as F

from shelfscope.functions import labels, parsing
from shelfscope.operators import stats


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_number(spark):
    got = one_col(spark, ["$1,299.99", "$5.00 - $9.00", "-12%", "2 offers from $5.00", "Free", "Hardcover, $5", None],
                  parsing.parse_number)
    assert got == [1299.99, 5.0, 12.0, 2.0, None, None, None]


def test_parse_rating_and_count(spark):
    assert one_col(spark, ["4.5 out of 5 stars", "4,5 von 5"], parsing.parse_rating) == [4.5, 4.0]
    assert one_col(spark, ["1,234", "1.2K", "Jane Doe"], parsing.parse_count) == [1234, 1, None]


def test_strict_price(spark):
    assert one_col(spark, ["$25", "$1,025.50"], parsing.parse_price_strict) == [None, 1025.5]


def test_review_stars(spark):
    got = one_col(spark, ["4.0 out of 5 stars", "4 Sterne", " 3 out of 5", "x out of 5"], parsing.parse_review_stars)
    assert got == [4.0, None, 3.0, None]


def test_product_ids(spark):
    got = one_col(spark, ["/x/dp/B000000001/ref=a", "/dp/B000000001X", "", "/dp/B000000001?x=1"],
                  parsing.normalize_product_id)
    assert got == ["B000000001", "/dp/B000000001X", None, "B000000001"]
    assert one_col(spark, ["/x/dp/abc/ref=a", "B000000001", None], parsing.product_id_from_path) == \
        ["abc", "Unknown", "Unknown"]
    assert one_col(spark, ["/a/dp/B0ABCDEFGH/ref=1", "/dp/short", None], parsing.product_id_from_url) == \
        ["B0ABCDEFGH", None, None]


def test_discount_rounds_half_even(spark):
    df = spark.createDataFrame([(75.0, 100.0), (120.0, 100.0), (5.0, 0.0), (None, 10.0)], "p double, o double")
    got = [r[0] for r in df.select(parsing.discount_percent("p", "o")).collect()]
    assert got == [25.0, -20.0, None, None]
    # NumPy-style rounding: scale, round half to even, unscale.
    df = spark.createDataFrame([(1.015,)], "x double")
    assert df.select(parsing.round_half_even("x")).first()[0] == 1.01


def test_session_id_names(spark):
    got = one_col(spark, ["123 456 789 x", "3 Pack 12 oz", "123 4567890 1234567"], parsing.is_session_id_name)
    assert got == [True, False, True]


def test_title_case_from_link(spark):
    links = ["https://www.shop.example/blue-widget-xl/dp/B000000001/ref=x",
             "https://www.shop.example/dp/B0/café-2go?q=1", "/a/b", None]
    assert one_col(spark, links, parsing.name_from_url) == ["B000000001", "Café 2Go", None, None]
    assert one_col(spark, ["o'neil-x"], parsing.python_title) == ["O'Neil-X"]


def test_bands(spark):
    r = one_col(spark, [1.0, 1.5, 5.0, 4.51], stats.rating_band, "double")
    assert r == [None, "(1.0, 1.5]", "(4.5, 5.0]", "(4.5, 5.0]"]
    v = one_col(spark, [0, 10, 11, 100000], stats.review_band, "long")
    assert v == [None, "<10", "10-100", ">10K"]


def test_labels(spark):
    assert one_col(spark, [1234.5, None], labels.currency_label, "double") == ["$1,234.50", None]
    assert one_col(spark, [12.4, 0.58], labels.axis_currency_label, "double") == ["$12", "$0.58"]
    assert one_col(spark, [1234.0, 3_400_000.0, 999.0], labels.short_count_label, "double") == ["1.2K", "3.4M", "999"]
    assert one_col(spark, [12.34], labels.percent_label, "double") == ["12.3%"]


def test_search_query(spark):
    df = spark.createDataFrame([("Acme Steel Mug Large", "Kitchen & Dining")], "n string, c string")
    assert df.select(parsing.search_query("n", "c")).first()[0] == "Acme+Steel+Mug+Kitchen+&+Dining"


def test_trim_and_complete_cases(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, None), (10.0, 1), (None, 1)], "x double, y long")
    kept = sorted(r["x"] for r in stats.trim_outliers(df, {"x": 0.99}).collect())
    assert kept == [1.0, 2.0, 3.0]          # the cut-off is 9.79 by linear interpolation
    assert stats.complete_cases(df, ["x", "y"]).count() == 3


def test_lookup_keys(spark):
    df = spark.createDataFrame([("Toys", "B0AAAAAAAA")], "c string, p string")
    row = df.select(parsing.review_page_url("p").alias("u"), parsing.category_product_key("c", "p").alias("k")).first()
    assert (row["u"], row["k"]) == ("https://www.shop.example/product-reviews/B0AAAAAAAA", "Toys_B0AAAAAAAA")


def test_build_catalog_union(spark):
    from shelfscope.operators.catalog import build_catalog
    a = spark.createDataFrame([("bestsellers", "B0A", True)], "data_source string, clean_product_id string, is_prime boolean")
    b = spark.createDataFrame([("trends", "B0A", 1.5)], "data_source string, clean_product_id string, percent_change_value double")
    out = sorted(map(tuple, build_catalog(a, b).select("data_source", "clean_product_id", "is_prime").collect()))
    assert out == [("bestsellers", "B0A", True), ("trends", "B0A", False)]
