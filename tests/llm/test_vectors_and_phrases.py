"""Whitening, product search and phrases, against plain versions over small rows."""

import re
from collections import Counter

import numpy as np
import pytest
from odd_rows import ODD_TEXTS, WORDS, documents, prose
from pyspark.sql import functions as F

from shelfscope.llm import phrases, top_products, whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), np.ones(6), np.zeros(3), [3.0],
    np.concatenate([np.ones(8), 2 + 1e-9 * np.arange(6), np.linspace(3, 9, 20)]),      # one value repeated, six nearly equal
    1 + 1e-8 * np.arange(30.0), np.concatenate([np.zeros(20), np.linspace(1, 50, 60)])])
def test_refined_eigenvectors_are_as_good_as_double_precision(values):
    values = np.sort(values)[::-1]
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    size = max(values[0], 1)
    assert np.allclose(found, values, rtol=0, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


ODD_VECTORS = [None, [], [1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, None, 1.0, 1.0, 1.0]]


def test_whitened_vectors_are_uncorrelated(spark):
    rnd = np.random.default_rng(1)
    vectors = 1e6 + rnd.normal(size=(400, 5)) @ rnd.normal(size=(5, 5))
    vectors[:150] = vectors[0]
    vectors[:, 4] = 7.0     # no variance
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, v) for v in ODD_VECTORS]
    table = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("entries", F.lit("x")).repartition(5)
    model = whitening.fit_whitening(table)
    assert model.n == 400 and len(model.variances) == 4
    plain = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert np.allclose(model.variances, plain[:4]) and model.explained.sum() == pytest.approx(1)
    got = table.withColumn("white", whitening.whitened(F.col("vector"), model)).collect()
    assert sum(r.white is None for r in got) == len(ODD_VECTORS)
    white = np.array([r.white for r in got if r.white is not None])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    assert whitening.identity_error(table, model) < 1e-9
    assert whitening.fit_whitening(table, components=2).components.shape == (2, 5)


def test_whitening_of_few_vectors(spark):
    table = spark.createDataFrame([([3, 4],), ([3, 4],), (None,)], "vector array<long>")
    model = whitening.fit_whitening(table)
    assert (model.n, model.sums, len(model.variances)) == (2, [6, 8], 0)
    assert [r[0] for r in table.select(whitening.whitened(F.col("vector"), model)).collect()] == [[], [], None]
    assert whitening.identity_error(table, model) == 0
    assert whitening.fit_whitening(table.limit(0)) is None


def best_products(rows, queries, k):
    found = []
    for query, own in sorted(queries.items()):
        scores = sorted((-sum(a * b for a, b in zip(own, vector)), i) for i, vector in rows
                        if i != query and len(vector) == len(own))
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return found


@pytest.mark.parametrize("spread", ["one length", "many lengths", "groups"])
def test_top_products_equal_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 40)
    monkeypatch.setattr(top_products, "FIRST_ROWS", 30)
    monkeypatch.setattr(top_products, "LEAST_SHARD_ROWS", 100)
    rnd = np.random.default_rng(6)
    vectors = rnd.normal(size=(500, 8))
    if spread == "groups":      # near copies need a high cosine, which coordinates can tell
        vectors = vectors[np.arange(500) % 25] + rnd.normal(size=(500, 8)) / 50
    vectors *= 100 / np.linalg.norm(vectors, axis=1)[:, None]
    if spread == "many lengths":
        vectors *= rnd.lognormal(0, 2, size=500)[:, None]
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(600 + i, [1, 2, 3, 4, 5, 6, 7, 8]) for i in range(60)] + [(700, [0] * 8), (701, [5, 5]), (702, [5]), (703, [2 ** 29] * 8),
                                                                        (704, [2 ** 29 + 1] * 8)]
    odd = [(None, [1] * 8), (800, None), (800, []), (800, [None] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<long>, score string")
    queries = table.filter((F.col("vec_id") % 50 == 0) | (F.col("vec_id") > 700))
    got = top_products.top_products(table, queries.union(queries), k=7).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == best_products(rows, {i: v for i, v in rows if i % 50 == 0 or i > 700}, 7)
    assert top_products.top_products(table.limit(0), queries).count() == 0
    assert top_products.top_products(table, queries.limit(0)).count() == 0


def test_search_by_coordinates_looks_at_few_rows():
    rnd = np.random.default_rng(8)
    vectors = rnd.normal(size=(50, 16))[np.arange(2000) % 50] + rnd.normal(size=(2000, 16)) / 100
    vectors *= 1000 / np.linalg.norm(vectors, axis=1)[:, None]
    bucket = top_products.Shard(np.arange(2000), vectors.astype(np.int64)).buckets[0]
    query = bucket.vectors[0]
    length = float(np.sqrt((query ** 2).sum()))
    rows = bucket._by_coordinates(query / length, 0.99, 500)
    cosine = bucket.directions @ query / length
    assert set(np.flatnonzero(cosine >= 0.99)) <= set(rows) and len(rows) < len(bucket.ids) / 8


def plain_counts(docs, longest):
    """Occurrences of every phrase per language, as tuples of words."""
    counts = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(docs, longest, least, per_lang):
    found = []
    for lang, n in plain_counts(docs, longest).items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 2 * a >= n[p[i:i + k]]}
        rows = []
        for p, a in often.items():
            score, _, left, right = min((10 ** 6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in n.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(rows)[:per_lang])]
    return sorted(found)


def odd_documents(spark):
    rnd = np.random.default_rng(3)
    hot = " ".join(f"buy now {WORDS[i % 26]}{i % 400}" for i in range(3000))       # one beginning in a third of all suffixes
    mixed = [" ".join(rnd.choice(WORDS[:9], 60)).replace("stone", "STONE,").replace("paper", "\t.") for _ in range(60)]
    texts = [t for _, t in ODD_TEXTS] + [hot, "É é É ;x", "..", "a  b\ta b\ra b\x0ba b"] * 2 + mixed + [prose(5, 300)] * 12
    return documents(spark, list(enumerate(texts))).repartition(7)


@pytest.mark.parametrize("longest, spread", [(2, False), (3, True), (3, False), (4, True)])
def test_collocations_equal_plain_counting(spark, monkeypatch, longest, spread):
    if spread:
        monkeypatch.setattr(phrases, "SAMPLE", 1)
        monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 800)
        monkeypatch.setattr(phrases, "GROUPS", 8)
        monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    docs = odd_documents(spark)
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    got = phrases.collocations(docs, max_words=longest, min_count=6, per_lang=90).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, longest, 6, 90)
    counts = {(r.lang, tuple(r.phrase.split(" "))): r.n for r in phrases.phrase_counts(docs, max_words=longest, min_count=6).collect()
              if r.words}
    assert counts == {(lang, p): n for lang, own in plain_counts(rows, longest).items() for p, n in own.items() if n >= 6}


def test_collocations_of_no_documents(spark):
    assert phrases.collocations(documents(spark).limit(0)).count() == 0


def test_common_beginnings_are_spread(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE", 1)
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 800)
    monkeypatch.setattr(phrases, "GROUPS", 8)
    texts = odd_documents(spark).select(F.lit("en").alias("lang"), F.col("text").cast("binary").alias("text"))
    routes, common = phrases._plan(texts, 3)
    assert routes > 10 and {b"buy", b"buy now"} <= common["en"]


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3_000_000_019
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "a", 1, n), ("en", "b", 1, n - 2), ("en", "a b", 2, n - 7)],
                                   "lang string, phrase string, words int, n long")
    (row,) = phrases.best_phrases(counts, 10).collect()
    assert row.score == 10 ** 6 * (n - 7) ** 2 // (n * (n - 2))
