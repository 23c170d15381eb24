"""The catalog keep rule, id fallback, rejects and order independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import catalog as cat
from shelfscope.schemas import FEED_RECORDS
from shelfscope.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def rec(record_id, n_fields, pos, minutes=0, pid="B0AAAAAAAA", name="Acme Mug", has_id=True, link=None,
        feed="bestsellers", category="Kitchen", price="$5.00"):
    row = {f.name: None for f in FEED_RECORDS.fields}
    row.update(record_id=record_id, feed=feed, feed_category=category, category_pos=0, pos=pos,
               crawled_at=T0 + dt.timedelta(minutes=minutes), ingested_at=T0 + dt.timedelta(minutes=minutes + 5),
               n_fields=n_fields, has_product_id=has_id, product_id=pid, product_name=name, product_link=link,
               discounted_price=price)
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, FEED_RECORDS)


def brute_force_keep(sizes):
    kept = 0
    for i, n in enumerate(sizes):
        if n >= sizes[kept] + 2:
            kept = i
    return kept


@pytest.mark.parametrize("sizes,expected", [([5, 6], 0), ([5, 6, 7], 2), ([5, 7, 8], 1),
                                            ([9, 3, 11, 10, 12, 14], 5), ([4, 4, 6, 5, 7, 9, 8], 5)])
def test_ordered_keep_rule(spark, sizes, expected):
    assert brute_force_keep(sizes) == expected
    rows = [rec(100 + i, n, pos=i) for i, n in enumerate(sizes)]
    out = cat.clean_catalog(frame(spark, rows), as_of="2025-03-02").collect()
    assert len(out) == 1 and out[0]["record_id"] == 100 + expected


def test_keep_rule_matches_brute_force_on_random_sequences(spark):
    import random
    rnd = random.Random(7)
    rows, expected = [], {}
    for key in range(40):
        sizes = [rnd.randint(3, 14) for _ in range(rnd.randint(1, 12))]
        pid = f"B0{key:08d}"
        for i, n in enumerate(sizes):
            rows.append(rec(key * 100 + i, n, pos=i, pid=pid))
        expected[pid] = key * 100 + brute_force_keep(sizes)
    got = {r["clean_product_id"]: r["record_id"] for r in cat.clean_catalog(frame(spark, rows), "2025-03-02").collect()}
    assert got == expected


def test_id_fallback_and_rejects(spark):
    rows = [
        rec(1, 10, 0, pid=None, has_id=False, link="/Acme/dp/B0BBBBBBBB/ref=x"),   # key absent: link used
        rec(2, 10, 1, pid="", has_id=True, link="/Acme/dp/B0CCCCCCCC/ref=x"),      # key present but empty
        rec(3, 10, 2, name=None),
        rec(4, 10, 3, name="123 4567890 1234567", pid="B0DDDDDDDD"),
        rec(5, 10, 4, name="3 Pack 12 oz", pid="B0EEEEEEEE"),
        rec(6, 10, 5, pid="B0EEEEEEEE", name="3 Pack 12 oz again"),                # same key, not 2 more fields
        rec(6, 10, 5, pid="B0EEEEEEEE", name="3 Pack 12 oz again"),                # redelivered copy
    ]
    raw = frame(spark, rows)
    kept = {r["record_id"]: r["clean_product_id"] for r in cat.clean_catalog(raw, "2025-03-02").collect()}
    assert kept == {1: "B0BBBBBBBB", 5: "B0EEEEEEEE"}
    reasons = {r["record_id"]: r["reason"] for r in cat.rejected_listings(raw).collect()}
    assert reasons == {2: "no_product_id", 3: "no_name", 4: "session_id_name", 6: "superseded"}


def test_most_complete_mode(spark):
    rows = [rec(1, 5, 0), rec(2, 7, 1), rec(3, 7, 2), rec(3, 7, 2)]
    out = cat.dedupe_most_complete(frame(spark, rows)).collect()
    assert [(r["record_id"], r["n_fields"], r["candidates"]) for r in out] == [(2, 7, 3)]


def test_typed_columns(spark):
    row = rec(1, 10, 0, price="$75.00")
    row.update(actual_price="List: $100.00", rating="4.5 out of 5 stars", review_count="1,234", feed="trends",
               percent_change="-1,234%")
    out = cat.clean_catalog(frame(spark, [row]), "2025-03-02").first()
    assert (out["price"], out["original_price"], out["discount_percent"]) == (75.0, 100.0, 25.0)
    assert (out["rating_value"], out["review_count_value"], out["percent_change_value"]) == (4.5, 1234, 1234.0)
    assert out["is_prime"] is False


def test_catalog_and_rejects_cover_every_record(spark, sf_dir):
    raw = read_table(spark, sf_dir, "feed_records")
    catalog = cat.clean_catalog(raw)
    rejected = cat.rejected_listings(raw)
    ids = catalog.select("record_id").unionByName(rejected.select("record_id"))
    assert ids.count() == ids.distinct().count() == raw.select("record_id").distinct().count()
    keys = catalog.groupBy(*cat.LISTING_KEY).count().filter("count > 1").count()
    assert keys == 0


def test_catalog_does_not_depend_on_partitioning(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    a = cat.clean_catalog(raw).collect()
    b = cat.clean_catalog(raw.repartition(7, F.rand(3))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_catalog_store_round_trip(spark, small_dir):
    import os
    import shutil
    import tempfile

    from shelfscope.sources.catalog_store import read_catalog, write_catalog
    catalog = cat.clean_catalog(read_table(spark, small_dir, "feed_records"))
    out = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    write_catalog(catalog, out)
    assert "data_source=bestsellers" in os.listdir(os.path.join(out, "by_source_csv"))
    back = read_catalog(spark, out).select(*cat.CATALOG_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, catalog.collect()))
    # Without the Parquet copy the combined CSV is read with the catalog's schema.
    csv_only = tempfile.mkdtemp(prefix="store-csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    shutil.copytree(os.path.join(out, "catalog_csv"), os.path.join(csv_only, "catalog_csv"))
    stored_schema = spark.read.parquet(os.path.join(out, "catalog.parquet")).schema
    csv_back = read_catalog(spark, csv_only, schema=stored_schema)
    assert csv_back.count() == catalog.count()
    assert sorted(r["clean_product_id"] for r in csv_back.collect()) == \
        sorted(r["clean_product_id"] for r in catalog.collect())
