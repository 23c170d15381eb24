"""Operators that judge or change single texts, against direct computations."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from shelfscope.llm import line_dedup, patterns, pieces, private_data, quality, toxicity
from shelfscope.llm.text_blocks import read_vocabulary

SPACE = r"[^\x20\x09-\x0D]+"


def simple_quality(text):
    """The base figures, counted word by word."""
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)} if len(words) < 999 else None
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), \
        None if covered is None else len(covered)


def test_quality_figures(spark):
    again = "one two three four. " * 3 + "\nsame line\nsame line\n \n \n# * |"
    rows = [*ODD_TEXTS, (8, again), (9, prose(5) + " " + prose(5)), (10, "a$$$ b### c%%% " * 30)]
    found = documents(spark, rows).withColumn("q", quality.quality_rules(F.col("text"), F.col("lang"))).orderBy("`a.b`")
    for (_, text), row in zip(rows, [r.q for r in found.collect()]):
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        expected = simple_quality(text)
        assert got[:4] == expected[:4] and expected[4] in (None, got[4]), (text or "")[:40]
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert spark.createDataFrame([], "text string, lang string").select(quality.quality_rules(F.col("text"), F.col("lang"))).count() == 0


def test_quality_follows_the_labels(spark, sf_dir):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = docs.withColumn("q", quality.quality_rules(F.col("text"), F.col("lang"))).filter("not q.base_failed").join(
        labels, "doc_id").groupBy("quality").agg(F.avg(F.col("q.kept").cast("int"))).collect()
    kept = dict(judged)
    assert kept[1] > 0.98 and kept.get(0, 0) < 0.3


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def simple_matches(text):
    """Matches of the plain patterns with their checks."""
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
            if [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 16 <= len(digits) <= 19 and luhn,
                    8 <= len(digits) <= 15][kind]:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a@.-+ ()0123459\n", max_size=60))
def test_pattern_matches_equal_plain_patterns(text):
    assert [m[:3] for m in patterns.matches(text) if m[3]] == simple_matches(text)


def test_private_data_in_odd_texts(spark):
    # All addresses and numbers are made up.
    mail = "é Write to bob.42@mail8.example.com, or 10.2.3.4. Card 4111 1111 1111 1111, call +1 (988) 555-0185 now"
    loose = "please call (319) 555-0132 before noon"
    rows = [*ODD_TEXTS, (8, mail), (9, loose), (10, "password=135299847ac0e0f0dc and 4111 1111 1111 1112 of 2024")]
    docs = documents(spark, rows)
    found = docs.select("*", private_data.find_private_data(F.col("text")).alias("p"),
                        private_data.mask_private_data(F.col("text")).alias("masked")).orderBy("`a.b`").collect()
    for (_, text), row in zip(rows, found):
        spans = ",".join(f"{patterns.KINDS[k]}:{s}:{e}" for k, s, e in simple_matches(text or ""))
        assert row.p.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert (row.masked is None) == (text is None)
    assert found[-3].masked == "é Write to [EMAIL], or [IP]. Card [CARD], call [PHONE] now"
    assert (found[-3].p.n_email, found[-3].p.n_ip, found[-3].p.n_card, found[-3].p.n_phone) == (1, 1, 1, 1)
    assert found[-2].masked == "please call [PHONE] before noon" and found[-2].p.n_phone == 0
    assert found[-1].p.spans == "" and found[0].p.spans == ""


def test_secrets_are_found_by_their_shape_and_place(spark):
    # All secrets are made up.
    rnd = np.random.default_rng(9)
    made = ["".join(rnd.choice(list("0123456789abcdef"), n)) for n in (40, 40, 40, 32, 48)]
    texts = [f'{prose(i, 9)} token = "{secret}" {prose(i + 1, 9)}' for i, secret in enumerate(made)]
    texts += [f"commit {made[0]} fixed it", f"{prose(3)} {made[1]}", 'name = "garden" and size = "204"']
    found = documents(spark, list(enumerate(texts))).select(private_data.mask_private_data(F.col("text"))).collect()
    assert [r[0] for r in found] == [t.replace(s, "[SECRET]") for t, s in zip(texts, made)] + texts[len(made):]


def test_shape_model_on_lines_left_out():
    texts, spans = private_data.read_labelled(private_data.LABELLED_LINES)
    right = total = 0
    splitter = private_data._Splitter()
    for fold in range(5):
        rest = [i for i in range(len(texts)) if i % 5 != fold]
        model = private_data.train([texts[i] for i in rest], [spans[i] for i in rest])
        for i in range(fold, len(texts), 5):
            words = splitter.split(texts[i])
            labels = private_data.viterbi(private_data._scores(model, words), model.moves, words.firsts)
            truth = [next((k + 1 for k, s, e in spans[i] if s < end and start < e), 0)
                     for start, end in zip(words.start, words.end)]
            right, total = right + int(np.sum(labels == truth)), total + len(truth)
    assert right / total > 0.9


def test_viterbi_equals_trying_all_paths():
    from itertools import product

    rnd = np.random.default_rng(3)
    scores, moves, firsts = rnd.normal(size=(9, 3)), rnd.normal(size=(3, 3)), np.array([0, 4, 5])
    got = private_data.viterbi(scores, moves, firsts)
    for start, end in ((0, 4), (4, 5), (5, 9)):
        best = max(product(range(3), repeat=end - start), key=lambda path: sum(
            scores[start + i, label] + (moves[path[i - 1], label] if i else 0) for i, label in enumerate(path)))
        assert tuple(got[start:end]) == best


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(read_vocabulary(None, pieces.VOCABULARY))


@settings(max_examples=200, deadline=None)
@given(text=st.text(max_size=40))
def test_pieces_decode_to_their_text(encoder, text):
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert encoder.decode(ids) == text.encode()


def test_piece_path_is_the_best_of_all(encoder):
    def best(text):
        """Best total score by trying every first piece."""
        if not text:
            return 0.0
        return max([encoder.automaton.get(text[:n])[1] + best(text[n:]) for n in range(1, len(text) + 1)
                    if encoder.automaton.exists(text[:n])] + [encoder.unknown + best(text[1:])])

    for word in ("▁garden", "▁unhappily", "▁naïve", "▁zzq日x"):
        ids = encoder.best_path(word)
        names = {value[2]: value[1] for value in encoder.automaton.values()}
        unknown = sum(not encoder.automaton.exists(char) for char in word)
        assert sum(names.get(i, 0.0) for i in ids) + unknown * encoder.unknown == pytest.approx(best(word))


def test_memories_of_words_stay_small():
    text = "".join(chr(0x4E00 + i % 5000) for i in range(100_000))
    encoder = pieces.PieceEncoder(read_vocabulary(None, pieces.VOCABULARY))
    encoder.encode_all([text.encode(), b"one two"])
    assert sum(map(len, encoder.known)) < 1000
    meter = quality._Meter(read_vocabulary(None, quality.VOCABULARY))
    for i in range(12):
        meter.measure([(text + str(i)).encode()])
    assert len(meter.tokens) <= quality.REMEMBERED_TOKENS + 4 * len(text)


def test_pieces_of_odd_texts(spark):
    rows = documents(spark).withColumn("ids", pieces.encode_pieces(F.col("text"))).withColumn(
        "back", pieces.decode_pieces(F.col("ids"))).select("text", "back").collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.back == (r.text or "") for r in rows)


@pytest.mark.parametrize("broadcast_lines", [0, line_dedup.BROADCAST_LINES])
def test_boilerplate_goes_by_site(spark, monkeypatch, broadcast_lines):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast_lines)
    rows = [(f"Menu \nstory {i}\n\nMenu\nfoot{i % 2}", "a" if i < 8 else None) for i in range(16)]
    rows += [("Menu\nalone", "small"), (None, "a"), ("", "a"), ("Menu", "a")]
    pages = spark.createDataFrame([(i, t, s, 1) for i, (t, s) in enumerate(rows)], "doc_id int, text string, source string, lines int")
    got = line_dedup.drop_boilerplate(pages, max_share=0.5).orderBy("doc_id").collect()
    assert [r.text for r in got[:2]] == ["story 0\n\nfoot0", "story 1\n\nfoot1"]
    assert [(r.text, r.lines_dropped, r.lines) for r in got[16:]] == [
        ("Menu\nalone", 0, 1), (None, 0, 1), ("", 0, 1), ("", 1, 1)]
    assert all(r.lines_dropped == 2 for r in got[:16])
    assert line_dedup.drop_boilerplate(pages.limit(0)).count() == 0


def test_lines_on_few_pages_of_a_large_site_are_cut(spark):
    texts = ["Share this\n" * (i % 30 == 0) + "Two alike\n" * (i < 4) + f"story {i}" for i in range(300)]
    pages = spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    got = [r.text for r in line_dedup.drop_boilerplate(pages).orderBy("doc_id").collect()]
    assert got == [t.replace("Share this\n", "") for t in texts]


def plain_boilerplate(pages, max_share, min_pages=5):
    """Lines to cut per site, page by page."""
    cut = {}
    for site in {s for _, s in pages}:
        texts = [[line.strip(" \t\r\f\v") for line in (t or "").split("\n")] for t, s in pages if s == site]
        enough = lambda n: n >= min_pages and n > max_share * len(texts)
        repeated = {line for t in texts for line in t if line and enough(sum(line in other for other in texts))}
        own = [[line for line in t if line not in repeated] for t in texts]
        size = lambda lines: len("".join(lines))
        cut[site] = {line for line in repeated if enough(len({
            tuple(o) for t, o in zip(texts, own) if line in t and size(o) >= 0.25 * size(t)}))}
    return cut


def test_copied_articles_keep_their_text(spark):
    articles = ["\n".join(prose(20 * i + j, 12) for j in range(8)) for i in range(3)]
    texts = [f"Menu\nAbout us\n{prose(i, 30)} {i}\nAll rights reserved" for i in range(90)]
    texts += [f"Menu\n{articles[i % 2]}\nAll rights reserved" for i in range(12)]       # stored six times each
    texts += [articles[2] + f"\nprinted {i}" for i in range(8)]                        # nearly equal
    pages = [(t, "site") for t in texts] + [(t, "other") for t in texts[::3]] + [(None, "site"), ("", None)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "doc_id int, text string, source string")
    got = [r.text for r in line_dedup.drop_boilerplate(table).orderBy("doc_id").collect()]
    cut = plain_boilerplate(pages, line_dedup.MAX_SHARE)
    assert cut["site"] == cut["other"] == {"Menu", "About us", "All rights reserved"}
    assert got == [t if t is None else "\n".join(line for line in t.split("\n") if line not in cut[s]) for t, s in pages]


def test_toxicity_on_texts_left_out(spark):
    # Made-up insults stand among ordinary words.
    bad = ["blorgwit", "snarfhead", "grumpledolt"]
    texts, toxic = [], []
    for i in range(150):
        words = prose(i, 60).split()
        if i % 3 == 0:
            words[10 + i % 7::20] = [bad[i % 2], bad[(i + 1) % 3], bad[2]][:len(words[10 + i % 7::20])]
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    model = toxicity.train([t.encode() for t in texts[:120]], toxic[:120])
    rows = [*enumerate(texts[120:]), *ODD_TEXTS]
    scores = [r[0] for r in documents(spark, rows).orderBy("`a.b`").select(
        toxicity.toxicity_score(F.col("text"), model)).collect()]
    called = [s >= toxicity.CALLED_TOXIC for s in scores]
    assert called[:30] == toxic[120:] and not any(called[30:37]) and all(0 <= s <= 1 for s in scores)
    assert toxicity.train([b"few"], [True]) is None
    # A toxic passage stays toxic among a lot of clean text, and clean text of that length stays clean.
    clean = [" ".join(texts[i] for i in range(1, 120, 3)) for _ in range(2)]
    assert len(clean[0]) > 10_000
    passage = " ".join(texts[i] for i in range(120, 129, 3))
    rows = documents(spark, [(0, clean[0] + " " + passage + " " + clean[1]), (1, clean[0] + " " + clean[1])])
    long = rows.orderBy("doc_id").select(toxicity.toxicity_score(F.col("text"), model)).collect()
    assert long[0][0] >= toxicity.CALLED_TOXIC > long[1][0]
