"""Generated strings: the Spark parsers agree with the rules written in plain Python."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions import parsing

# Characters that matter to the patterns, plus Unicode digits and white space that must not count.
ALPHABET = "0123456789,.$- %Kabc/dpDPB٣ \t"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=120)


def first(pattern, s, group=0):
    if s is None:
        return None
    m = re.search(pattern, s, flags=re.ASCII)
    return m.group(group) if m else ""


def to_float(t):
    try:
        return float(t) if t and re.fullmatch(r"[0-9]+\.?[0-9]*", t) else None
    except ValueError:
        return None


def py_number(s):
    m = first(r"[0-9,]+\.?[0-9]*", s)
    return None if m is None else to_float(m.replace(",", ""))


def py_strict(s):
    m = first(r"[0-9,]+\.[0-9]+", s)
    return None if m is None else to_float(m.replace(",", ""))


def py_count(s):
    m = first(r"[0-9,]+", s)
    if m is None:
        return None
    m = m.replace(",", "")
    return int(m) if m and len(m) < 19 else None


def py_rating(s):
    m = first(r"([0-9]+\.[0-9]+|[0-9]+)", s)
    return to_float(m)


def py_product_id(s):
    if s is None:
        return None
    m = re.search(r"/dp/([A-Z0-9]{10})(?:/|\?|$)", s)
    return m.group(1) if m else (s or None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parsing.parse_number("v"), parsing.parse_price_strict("v"), parsing.parse_count("v"),
                    parsing.parse_rating("v")).collect()
    for v, row in zip(values, got):
        assert tuple(row) == (py_number(v), py_strict(v), py_count(v), py_rating(v)), v


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.one_of(st.none(), st.text(alphabet="/dpB0AZ9?x", max_size=20),
                              st.builds(lambda a, b, c: f"{a}/dp/{b}{c}", st.text(alphabet="/xy", max_size=4),
                                        st.text(alphabet="B0ACZ9", min_size=8, max_size=12),
                                        st.sampled_from(["", "/", "?q", "X", "/ref=1"]))),
                    min_size=1, max_size=80))
def test_product_id_rule(spark, ids):
    df = spark.createDataFrame([(v,) for v in ids], "v string")
    got = [r[0] for r in df.select(parsing.normalize_product_id(F.col("v"))).collect()]
    assert got == [py_product_id(v) for v in ids]
