"""What each stage of the corpus pipeline does to a few documents that call for it."""

import corpus_pipeline
import numpy as np
import pytest
from odd_rows import WORDS
from pyspark.sql import functions as F


def prose(seed: int, n: int) -> str:
    """``n`` words that hardly repeat in the same order."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Rows of a corpus with menus, an article stored often, near copies and made-up personal data."""
    copied = "\n".join(prose(70 + i, 15) for i in range(6))
    texts = [f"Home and more\n{prose(i, 90)} page {i}." for i in range(40)]
    texts += [copied] * 6 + ["too short", "", None, "$ # " * 60]
    texts += [f"{prose(50, 120)} write to someone@mail.example.com soon"]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "site", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    return folder


def test_stages_change_what_they_should(spark, made):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    results = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, made).write.parquet(f"{made}/stage{number}")
        docs = spark.read.schema(docs.schema).parquet(f"{made}/stage{number}")
        results.append({r.doc_id: r for r in docs.collect()})
    natural, cut, single, masked = results
    assert set(range(46)) | {50} == set(natural)
    assert set(cut) == set(natural) and "Home and more" not in cut[3].text and "page 3" in cut[3].text
    assert cut[41].text == natural[41].text and all(r.n_chars == len(r.text) for r in cut.values())
    assert set(range(41, 46)) & set(single) == set() and 40 in single and 50 in single
    assert "[EMAIL]" in masked[50].text and "@" not in masked[50].text


def test_all_tokens_reach_a_sequence(spark, made):
    packed = corpus_pipeline.run(spark, made)
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert whole.filter("n != all").count() == 0 and whole.count() > 35
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0
