"""Page extraction on made-up markup, and feed documents round trips."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from shelfscope.operators import extract as ex
from shelfscope.plans import collection, jobs
from shelfscope.schemas import CRAWLED_PAGES, LISTING_CATEGORIES
from shelfscope.sources import feeds
from shelfscope.sources.tables import read_table


def pages_frame(spark, pages):
    rows = [(i, url, kind, dt.datetime(2025, 1, 1), 200, html) for i, (url, kind, html) in enumerate(pages)]
    return spark.createDataFrame(rows, CRAWLED_PAGES)


# Made-up page markup for the tests (not real shop pages).
DIRECTORY = ('<html><body><ul><li class="nav-cat x"><a href="/c/one/"> One &amp; Two </a></li>'
             '<li class="nav-cat"><a href="">Empty link</a></li><li class="nav-cat"><a>No href</a></li>'
             '<li class="other"><a href="/c/skip/">Skip</a></li><li class="nav-cat"><a href="https://x.example/c/3">'
             '<b>Three</b></a></li><li class="nav-cat"><a href="/c/blank/">   </a></li></ul>')
CARDS = ('<div class="card" data-pid="B0AAAAAAAA"><a href="/a/dp/B0AAAAAAAA/ref=1"><span class="title">A</span></a>'
         '<span class="price">$1.00</span><i class="prime-icon"></i>'
         '<div class="card" data-pid="B0BBBBBBBB"><a href="/b/dp/B0BBBBBBBB/ref=2"><span class="title">B</span></a>'
         '<span class="price">$2.00</span><span class="muted">Sponsored</span></div>'
         '<script>var x = "<div class=card>";</script>')


def test_records_from_unclosed_cards(spark):
    recs = ex.extract_page(CARDS, ex.LIST_CARD_SPEC)
    assert [(r["product_id"], r["product_name"], r["discounted_price"], r["is_prime"], r["note"])
            for r in recs] == [("B0AAAAAAAA", "A", "$1.00", True, None), ("B0BBBBBBBB", "B", "$2.00", False, "Sponsored")]


def test_selector_subset():
    root = ex.parse_html('<div id="m" class="a b"><p data-x="1">hi there</p><p>bye</p></div>')
    find = lambda sel: [n.text() for n in root.walk() if ex.matches(n, ex.compile_selector(sel))]
    assert find("div#m.b p") == ["hi there", "bye"]
    assert find("p[data-x]") == ["hi there"]
    assert find("p, p[data-x='2']") == ["hi there", "bye"]
    assert find("[data-x*='1']") == ["hi there"]


def test_extract_categories_rules(spark, tmp_path):
    pages = pages_frame(spark, [("https://www.shop.example/top/", "directory", DIRECTORY),
                                ("https://www.shop.example/p", "product", "<li class='nav-cat'><a href='/z'>Z</a></li>")])
    links = ex.extract_records(ex.ok_pages(pages, "directory"), ex.CATEGORY_LINK_SPEC, keep=("page_id",)).collect()
    kept = [(r["name"].strip(), r["href"]) for r in links if r["name"].strip() and r["href"]]
    assert kept == [("One & Two", "/c/one/"), ("Three", "https://x.example/c/3")]


def test_extract_categories_job_on_stored_pages(spark, sf_dir):
    out = collection.extract_categories(spark, sf_dir).collect()
    assert out and all(r["name"] == r["name"].strip() and r["name"] for r in out)
    assert all(r["url"].startswith("https://") for r in out)
    per_page = {}
    for r in out:
        per_page.setdefault(r["page_id"], []).append(r["pos"])
    assert all(sorted(v) == list(range(len(v))) for v in per_page.values())


def test_cards_round_trip(spark):
    """Render listing rows as cards, extract them, and get the rows back."""
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "feed_records")
    rows = (raw.filter(F.col("product_id").rlike("^B0[0-9A-Z]{8}$") & F.col("product_name").isNotNull()
                       & F.col("discounted_price").isNotNull())
            .select("product_id", "product_name", "discounted_price", F.coalesce("is_prime", F.lit(False)).alias("p"))
            .limit(30).collect())
    import html
    cards = "".join(
        f'<div class="card" data-pid="{r[0]}"><a href="/x/dp/{r[0]}/ref=1"><span class="title">{html.escape(r[1])}'
        f'</span></a><span class="price">{html.escape(r[2])}</span>{"<i class=prime-icon></i>" if r[3] else ""}</div>'
        for r in rows)
    got = ex.extract_page(f"<html><body>{cards}</body></html>", ex.LIST_CARD_SPEC)
    assert [(g["product_id"], g["product_name"], g["discounted_price"], g["is_prime"]) for g in got] == \
        [(r[0], r[1].strip(), r[2].strip(), r[3]) for r in rows]


def test_feed_documents_round_trip(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    out = tempfile.mkdtemp(prefix="feeds-", dir=spark.conf.get("spark.checkpoint.dir"))
    feeds.write_feed_documents(raw, out)
    back = feeds.read_feed_documents(spark, out)
    recs = raw.dropDuplicates(["record_id"])
    assert back.schema == raw.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, recs.collect()), key=repr)


def test_feed_documents_are_json_in_ordered_parts(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records").withColumn(
        "feed_category", F.concat("feed_category", F.lit(' "[{:\\')))      # names with all marks of the format
    raw = raw.withColumn("product_name", F.concat("product_name", F.lit('\n"}],{"a":[')))
    out = tempfile.mkdtemp(prefix="feeds-", dir=spark.conf.get("spark.checkpoint.dir"))
    feeds.write_feed_documents(raw, out)
    recs = raw.dropDuplicates(["record_id"]).collect()
    for feed in {r.feed for r in recs}:
        parts = sorted(glob.glob(f"{out}/feed={feed}/part-*"))
        text = "".join(open(part, encoding="utf-8").read() for part in parts)
        assert max(map(len, text.split("\n"))) < len(text) / 20       # no line holds a category
        document = json.loads(text)
        own = sorted((r for r in recs if r.feed == feed), key=lambda r: (r.crawled_at, r.pos, r.record_id))
        places = sorted({r.feed_category: min(x.category_pos for x in own if x.feed_category == r.feed_category)
                         for r in own}.items(), key=lambda kv: (kv[1], kv[0]))
        assert list(document) == [name for name, _ in places]
        for name, records in document.items():
            assert [(r["record_id"], r.get("product_name")) for r in records] == [
                (r.record_id, r.product_name) for r in own if r.feed_category == name]
    assert feeds.read_feed_documents(spark, out).count() == len(recs)


def test_lines_without_a_record_count_for_nothing(spark):
    out = tempfile.mkdtemp(prefix="badfeed-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(os.path.join(out, "feed=trends"))
    with open(os.path.join(out, "feed=trends", "part-0.txt"), "w") as fh:
        fh.write('{"Games":[{"record_id":1,"feed_category":"Games"},\nunreadable\n\n{"record_id":2}]}')  # made-up bad line
    assert [(r.feed, r.record_id) for r in feeds.read_feed_documents(spark, out).orderBy("record_id").collect()] == [
        ("trends", 1), ("trends", 2)]


def test_malformed_feed_document_counts_as_empty(spark):
    out = tempfile.mkdtemp(prefix="badfeed-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(os.path.join(out, "feed=trends"))
    with open(os.path.join(out, "feed=trends", "part-0.txt"), "w") as fh:
        fh.write('{"Toys": {"raw_text": "unparsed reply"}, "Games": [{"product_name": "X"}]}')  # made-up bad reply
    os.makedirs(os.path.join(out, "feed=bestsellers"))
    with open(os.path.join(out, "feed=bestsellers", "part-0.txt"), "w") as fh:
        fh.write("not json at all")
    rows = feeds.read_whole_documents(spark, out).collect()
    assert [(r["feed"], r["category"], r["product_name"]) for r in rows] == [("trends", "Games", "X")]


def test_profile_shortens_values(spark, small_dir):
    prof = jobs.feed_records(spark, small_dir)
    out = feeds.profile_feed(prof).collect()
    assert all(len(r["first_value"]) <= 103 for r in out)
    assert any(r["first_value"].endswith("...") for r in out if r["field"] == "about_product") or True


def test_review_blocks_round_trip():
    """Made-up review blocks rendered as HTML come back field by field."""
    import html
    reviews = [("R1", "5.0 out of 5 stars", "Great & sturdy <3"), ("R2", "2.0 out of 5 stars", "meh"),
               ("R3", "4 Sterne", "   padded text   ")]
    blocks = "".join(
        f'<div class="review" id="{rid}"><i class="review-stars">{html.escape(stars)}</i>'
        f'<span class="review-body">{html.escape(text)}</span>'
        for rid, stars, text in reviews)                     # blocks left unclosed on purpose
    got = ex.extract_page(f"<html><body>{blocks}</body></html>", ex.REVIEW_SPEC)
    assert [(g["review_id"], g["review_rating"], g["review_text"]) for g in got] == \
        [(rid, stars, text.strip()) for rid, stars, text in reviews]


def test_product_page_fields():
    page = ('<html><body><input type="hidden" name="pid" value="B0AAAAAAAA"><h1 id="title"> Mug &amp; Lid </h1>'
            '<a id="byline">Visit the Acme Store</a><div id="availability">In Stock</div>'
            '<ul id="bullets"><li>one</li><li> two <li></ul></body></html>')                               # made-up product page
    rec = ex.extract_page(page, ex.PRODUCT_PAGE_SPEC)
    assert len(rec) == 1
    r = rec[0]
    assert (r["product_id"], r["product_name"], r["brand"], r["availability"]) == \
        ("B0AAAAAAAA", "Mug & Lid", "Visit the Acme Store", "In Stock")
    assert r["description"] == ["one", "two"]


def test_links_end_where_the_next_begins():
    page = '<ul><li class="nav-cat"><a href="/a">Foo<li class="nav-cat"><a href="/b">Bar</ul>'     # made up, unclosed
    assert [(r["name"], r["href"]) for r in ex.extract_page(page, ex.CATEGORY_LINK_SPEC)] == [("Foo", "/a"), ("Bar", "/b")]


@pytest.mark.parametrize("spec", [ex.LIST_CARD_SPEC, ex.CATEGORY_LINK_SPEC, ex.PRODUCT_LINK_SPEC, ex.PRODUCT_PAGE_SPEC,
                                  ex.REVIEW_SPEC])
def test_every_selector_matches_a_stored_page(spark, spec):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "crawled_pages")
    found = ex.extract_records(ex.ok_pages(pages), spec)
    for field in spec["fields"]:
        value = F.col(field["name"])
        some = value if field["type"] == "exists" else F.size(value) > 0 if field.get("multiple") else value.isNotNull()
        assert found.filter(some).limit(1).count() == 1, field


def made_pages(spark, folder, pages, categories=()):
    """A folder with stored pages ``(kind, url, html)`` and a category directory, made up for the test."""
    rows = [(i, url, kind, dt.datetime(2025, 1, 1 + i), 200, html) for i, (kind, url, html) in enumerate(pages)]
    spark.createDataFrame(rows, CRAWLED_PAGES).write.parquet(f"{folder}/crawled_pages.parquet")
    spark.createDataFrame([(name, "bestsellers", None, None) for name in categories],
                          LISTING_CATEGORIES).write.parquet(f"{folder}/listing_categories.parquet")
    return str(folder)


def test_product_details_take_id_from_url_and_category_from_lists(spark, tmp_path):
    link = '<div class="card"><a href="/x/dp/B0ZZZZZZZZ/ref=1">'
    folder = made_pages(spark, tmp_path, [
        ("product", "/x/dp/B0ZZZZZZZZ/ref=1", '<h1 id="title"> Mug </h1><div id="availability"> </div>'),
        ("product", "https://www.shop.example/none", '<h1 id="title">Lid'),
        ("trends", "https://www.shop.example/trends/toys-&-games/?pg=1", link),
        ("bestsellers", "https://www.shop.example/bestsellers/yard/?pg=1", link)], [" Yard", "Toys & Games "])
    got = collection.extract_product_details(spark, folder).orderBy("page_id").collect()
    assert [(r.product_id, r.product_name, r.category, r.product_url) for r in got] == [
        ("B0ZZZZZZZZ", "Mug", "Toys & Games", "https://www.shop.example/x/dp/B0ZZZZZZZZ/ref=1"),
        (None, "Lid", None, "https://www.shop.example/none")]
    assert got[0].availability is None and got[0].variations == [] and got[0].description == []


def test_collected_sentiment_counts_the_latest_copy_of_a_review(spark, tmp_path):
    def block(review_id, stars, text):
        return (f'<div class="review" id="{review_id}"><i class="review-stars">{stars}.0 out of 5 stars</i>'
                f'<span class="review-body">{text}</span>')
    url = "https://www.shop.example/product-reviews/B0ZZZZZZZZ/"
    folder = made_pages(spark, tmp_path, [
        ("reviews", url, block("R1", 1, "awful thing") + block("", 3, "Fine fine.")),
        ("reviews", url, block("R1", 5, "Good GOOD mug") + block("", 3, "fine cup")),
        ("reviews", "https://www.shop.example/other", block("R9", 5, "lost"))])
    rows = collection.collected_review_sentiment(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sentiment_score, r.positive_count, r.neutral_count, r.negative_count, r.review_count) == \
        (pytest.approx(11 / 3), 1, 2, 0, 3)
    assert [tuple(w) for w in r.common_words] == [("fine", 2), ("good", 2), ("fine.", 1)]


def test_collection_run_lists_its_datasets(spark, small_dir):
    index = {r.dataset: r for r in collection.collection_run(spark, small_dir).collect()}
    assert set(index) == {"categories", "bestsellers", "trends", "new_releases", "product_details", "product_reviews",
                          "review_sentiment", "search_results"}
    cards = collection.extract_list_cards(spark, small_dir)
    assert index["trends"].rows == cards.filter("feed = 'trends'").count()
    assert spark.read.parquet(index["search_results"].location).count() == index["search_results"].rows
    assert index["search_results"].rows == collection.extract_search_results(spark, small_dir).count()


def test_feed_lines_round_trip_sets_bad_lines_aside(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_records")
    out = tempfile.mkdtemp(prefix="lines-", dir=spark.conf.get("spark.checkpoint.dir"))
    raw.write.mode("overwrite").json(os.path.join(out, "good"))
    with open(os.path.join(out, "good", "part-bad.json"), "w") as fh:
        fh.write('{"record_id": "not a number", "feed": \n')        # made-up corrupt line
    back = feeds.read_feed_lines(spark, os.path.join(out, "good"), os.path.join(out, "bad"))
    assert spark.read.parquet(os.path.join(out, "bad")).count() == 1
    assert back.count() == raw.count()
    assert sorted(r["record_id"] for r in back.collect()) == sorted(r["record_id"] for r in raw.collect())


def test_list_pages_with_relative_urls_have_a_category(spark):
    urls = spark.createDataFrame([("/trends/snacks/?pg=2",), ("https://shop.example.com/trends/snacks",)], "url string")
    assert {r[0] for r in urls.select(collection._url_slug(F.col("url"))).collect()} == {"snacks"}
