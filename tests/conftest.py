import math
import os
import tempfile

import duckdb
import pytest

from shelfscope.session import build_session

TABLE_NAMES = ["feed_records", "listing_categories", "product_details", "product_reviews",
               "search_results", "crawled_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "4g"}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="shelfscope-test-")
    else:
        conf["spark.checkpoint.dir"] = os.environ["SPARK_CHECKPOINT_DIR"]
    session = build_session("shelfscope-tests", master="local[4]", shuffle_partitions=8, conf=conf)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places=6):
    cols = df.columns
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr), cols


def rows_of_duck(con, sql, places=6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return sorted((tuple(_norm(v, places) for v in r) for r in res.fetchall()), key=repr), cols


def assert_same(df, con, sql, places=6):
    got, gcols = rows_of_spark(df, places)
    exp, ecols = rows_of_duck(con, sql, places)
    assert gcols == ecols, (gcols, ecols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
