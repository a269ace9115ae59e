"""Corpus operators on small made-up rows: nulls, empty and long texts, ties, copies, empty tables."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import queries
from tidemark.llm.common import components
from tidemark.llm.fingerprints import containment, likeness, with_sketch
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.maxscore import best_matches, top_matches
from tidemark.llm.mixing import mixed, mixed_counts
from tidemark.llm.near_duplicates import first_of_each, near_duplicates
from tidemark.llm.packing import WordTokens, packed, piece_lengths
from tidemark.llm.personal_data import (
    KINDS, _edges, _tokens, find_spans, fit_field, luhn, pattern_spans, personal_data, redacted)
from tidemark.llm.quality import fit_quality, score_quality, with_statistics
from tidemark.llm.toxicity import fit_severity, severity
from tidemark.llm.url_filter import judge_urls
from tidemark.llm.words import shingles, split_words

DOCS = "doc_id long, text string, source string, class_id long, score string"


def words(rnd, count):
    return " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null ids, texts and sources, repeated rows, an empty, a blank and a very long text."""
    rnd = random.Random(1)
    long = words(rnd, 60_000)
    rows = [(1, None, "a", 0, "x"), (2, "", None, 0, None), (3, " \n\t ", "a", 0, None), (4, long, "b", 0, None),
            (5, "same words stand here again today", None, 0, None),
            (6, "same words stand here again today", "b", 0, None),
            (6, "same words stand here again today", "b", 0, None), (None, "no number", "c", 0, None),
            (None, None, None, None, None), (7, "É ß 中文 \U0001f600", "b", 0, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, None), (5, 0, 1), (6, 1, 0), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def test_every_operator_keeps_every_row(odd, none, labels):
    for docs, size in ((odd, 10), (none, 0)):
        model = fit_field(docs)
        statistics = with_statistics(docs)
        results = [
            severity(docs, fit_severity(docs, labels)), scan_licenses(docs), personal_data(docs, model),
            redacted(docs, model), mixed_counts(docs), near_duplicates(docs), statistics,
            score_quality(statistics, fit_quality(statistics, labels))]
        assert [r.count() for r in results] == [size] * len(results)


def test_near_duplicates_of_odd_rows(odd):
    found = {(r.doc_id, r.class_id, r.copies, r.links) for r in near_duplicates(odd).collect()}
    assert {(5, 5, 3, 2), (6, 5, 3, 2), (4, 4, 1, 0), (1, 1, 3, 2), (2, 1, 3, 2), (3, 3, 1, 0)} <= found
    kept = sorted((r.doc_id is None, r.doc_id or 0) for r in first_of_each(odd).collect())
    assert kept == [(False, 1), (False, 3), (False, 4), (False, 5), (False, 7), (True, 0)]


def test_near_duplicates_in_a_group_of_several_blocks(spark):
    rnd = random.Random(2)
    base = words(rnd, 120).split()
    rows = []
    for doc_id in range(60):
        own = list(base)
        for _ in range(doc_id % 4):
            own[rnd.randrange(len(own))] = words(rnd, 1)
        rows.append((doc_id, " ".join(own)))
    rows += [(100 + k, words(rnd, 80)) for k in range(40)]
    sets = {i: set(shingles(split_words(pa.array([t])))[0].tolist()) for i, t in rows}
    want = {i: sum(j != i and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1000, 7):
        found = near_duplicates(docs, block=block).collect()
        assert {r.doc_id: r.links for r in found} == want
        assert all(r.class_id == (0 if want[r.doc_id] else r.doc_id) for r in found)


def test_components(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(50, 50), (61, 60), (60, 62)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, 50: 50, 60: 60, 61: 60, 62: 60}


def test_maxscore_equals_all_products_on_ties_and_signs(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.integers(-9, 10, (3000, 24)).astype(float)
    vectors[500:1500] = vectors[0]
    ids = rnd.permutation(3000)
    scores = (vectors[:40] @ vectors.T).astype(int)
    row, found, score = best_matches(ids[:40], vectors[:40], ids, vectors, 20)
    for query in range(40):
        want = sorted((-s, i) for s, i in zip(scores[query], ids) if i != ids[query])[:20]
        assert list(zip(-score[row == query], found[row == query])) == want
    few = spark.createDataFrame([(0, [1, 2]), (1, [1]), (1, [1]), (2, None), (3, [None, 1]), (None, [1]), (4, [])],
                                "vec_id long, values array<long>")
    got = [tuple(r) for r in top_matches(few, F.col("vec_id") == 0, k=5, shard=1).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1), (0, 2, 4, 0)]
    assert top_matches(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_sketches_estimate_likeness_and_containment(spark):
    rnd = random.Random(4)
    whole = words(rnd, 8000).split()
    pair = spark.createDataFrame([(" ".join(whole), " ".join(whole[:2000])), (None, ""), ("one two", "one two")],
                                 "a string, b string")
    rows = with_sketch(with_sketch(pair, "a", "x"), "b", "y").select(
        likeness("x", "y").alias("like"), containment("y", "x").alias("part")).collect()
    assert rows[0]["like"] == pytest.approx(0.25, abs=0.08) and rows[0]["part"] == 1
    assert rows[1]["like"] == rows[2]["like"] == 1


def test_sketches_of_repeated_lines(spark):
    rnd = random.Random(9)
    pairs, exact = [], []
    for _ in range(20):
        line = words(rnd, 60).split()
        near = [*line[:50], "changed", *line[51:]]
        pairs.append((" ".join(line * 100), " ".join(near * 100)))
        a, b = ({tuple((own * 2)[i:i + 5]) for i in range(60)} for own in (line, near))
        exact.append(len(a & b) / len(a | b))
    rows = with_sketch(with_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y").select(
        F.size("x").alias("kept"), likeness("x", "y").alias("like")).collect()
    assert min(r.kept for r in rows) >= 24
    assert np.mean([abs(r.like - e) for r, e in zip(rows, exact)]) < 0.1


def test_mixed_rows_follow_the_counts(odd):
    counts = {r.doc_id: r.times for r in mixed_counts(odd).collect() if r.doc_id is not None}
    rows = [r.doc_id for r in mixed(odd).collect()]
    assert mixed(odd).columns == odd.columns
    assert {i: rows.count(i) for i in counts} == {i: n * (2 if i == 6 else 1) for i, n in counts.items()}


def test_mixed_rows_without_doc_id(spark):
    rows = [(i if i % 3 else None, "ab"[i % 2], "some words here") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    expected = Counter()
    for r in mixed_counts(docs, weights=(3, 1)).collect():
        expected[r.doc_id, r.source] += r.times
    assert expected[None, "a"] != expected[None, "b"]
    assert Counter((r.doc_id, r.source) for r in mixed(docs, weights=(3, 1)).collect()) == +expected


def test_packed_odd_rows(odd, none):
    assert piece_lengths(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1] and piece_lengths(1, 1) == [1]
    rows = packed(odd, queries.default_tokenizer()).collect()
    assert sorted(r.length for r in rows if r.doc_id == 1) == [1]
    long = sorted((r.start, r.length) for r in rows if r.doc_id == 4)
    assert sum(n for _, n in long) == next(r.doc_tokens for r in rows if r.doc_id == 4) and len(long) > 10
    assert packed(none, queries.default_tokenizer()).count() == 0


def test_tokens_equal_the_tokenizer_for_all_kinds_of_letters():
    definition = Path(queries.default_tokenizer()).read_text("utf-8")
    # Made-up texts: accents of their own, ligatures, other alphabets, capitals beside signs beyond Latin-1.
    texts = ["plain words, and more.", "größe ñandú ªº µm ÿ ß", "GRÖSSE Ā Straße", "e\u0301te\u0301 \ufb01n İstanbul ǅ",
             "中文 русский हिन्दी", "it's we'll <|endoftext|> \x01 a\tb\n\nc", "", "x86 ½ 10.5%, wow!!"]
    encoder, tokenizer = WordTokens(definition), Tokenizer.from_str(definition)
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == expected and encoder.encode(texts) == expected


def test_words_are_not_encoded_again_soon(monkeypatch):
    encoder, learned = WordTokens(Path(queries.default_tokenizer()).read_text("utf-8")), []

    def learn(words):
        learned.extend(words)
        encoder._known.update(dict.fromkeys(words, b""))

    monkeypatch.setattr(encoder, "_learn", learn)
    for _ in range(2):
        for first in range(0, 600_000, 100_000):
            encoder.encode([" ".join(map(str, range(first, first + 100_000)))])
    assert len([w for w in learned if w.isdecimal()]) == 600_000


def test_personal_data_beside_disturbing_neighbours(spark, data_root):
    # Made-up numbers: two cards in a row, which no pattern finds.
    text = "Pay 4465758382889437 4465758382889437 today or write to ab.12@mail.example.com now."
    assert luhn("4465758382889437") and [KINDS[s.kind] for s in pattern_spans(text)] == ["email"]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit_field(docs)
    found = find_spans([text], model)[0]
    assert [(KINDS[s.kind], text[s.start:s.end]) for s in found if not s.base] == [("card", "4465758382889437")] * 2
    rows = spark.createDataFrame([(1, text), (2, "In 2024 we sold 17 boats."), (3, None)], "doc_id long, text string")
    assert [r.text for r in redacted(rows, model).orderBy("doc_id").collect()] == [
        "Pay [CARD] [CARD] today or write to [EMAIL] now.", "In 2024 we sold 17 boats.", None]


def test_personal_data_links_distant_tokens_of_one_shape():
    # Made-up numbers.
    text = "Call 555-0101 on weekdays, and at any other time of the week call 555-0102 or 555-0103 555-0104."
    near, again = _edges(text, _tokens(text))
    assert near == [(2, 3)] and again == [(0, 1), (1, 2)]


def test_license_passages_with_gaps(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and / "
             "associated documentation files XX to deal in the Software without restriction")
    rows = [(1, f"Intro words. {grant}."), (2, "permission is hereby given to all"),
            (3, "Under the MIT License. Under the MIT license"), (4, "the apache license version")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.label for s in found[1].spans] == ["mit"] and found[1].spans[0].first == 2 and not found[1].places
    assert not found[2].spans and found[2].score < 0.5
    assert [p.first for p in found[3].places] == [0, 4] and found[3].score == 1
    assert not found[4].places


def test_license_phrases_inside_longer_passages(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0"), (2, "Licensed under the Apache License, version 3")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.first) for p in found[1].places] == [("apache-2", 3)] and found[1].score == 1
    assert not found[2].places and found[2].score == 0.75


def test_url_rules_and_disguises(spark):
    urls = [None, "no scheme", "http://a.NET/x", "http://a.net", "https://me@a.net:80/x", "http://ab.net.de/x",
            "http://b.org/fr/x?y", "http://example.com/./de/1", "x://net/#"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(2, "http://a.NET/x")],
                                  "page_id long, url string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 10
    found = {r.page_id: (r.rule, r.verdict) for r in rows}
    assert found == {0: (None, "allow"), 1: (None, "allow"), 2: ("net/", "block"), 3: (None, "block"),
                     4: (None, "block"), 5: (None, "allow"), 6: ("org/fr/", "allow"), 7: (None, "block"),
                     8: ("net/", "block")}
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 10


def test_patterns_find_what_plain_search_finds():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rnd = random.Random(5)
    for _ in range(3000):
        text = "".join(rnd.choices("aZ1234567890..@@-_+ (é", k=rnd.randrange(1, 80)))
        found = {name: {s[1:3] for s in pattern_spans(text) if KINDS[s.kind] == name} for name in plain}
        assert found["email"] == {m.span() for m in re.finditer(plain["email"], text)}
        assert found["ip"] == {m.span() for m in re.finditer(plain["ip"], text) if all(int(p) < 256 for p in m[0].split("."))}
        assert found["phone"] == {m.span() for m in re.finditer(plain["phone"], text)
                                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15}


@pytest.mark.parametrize("part", ["a", "1", "1.", "a.", "1@", "+1", "a@b.c", "@"])
def test_long_runs_without_space_are_read_once(part):
    text = part * (1_000_000 // len(part))
    begin = time.process_time()
    pattern_spans(text)
    assert time.process_time() - begin < 5


def test_licence_phrases_ignore_the_case_of_ascii_letters_only(spark):
    docs = spark.createDataFrame([(1, "Under the MIT License"), (2, "under the M\u0130T license"), (3, "\u212a")], "doc_id long, text string")
    assert [len(r.places) for r in scan_licenses(docs).orderBy("doc_id").collect()] == [1, 0, 0]


def test_mix_and_copies_keep_columns_with_any_name(spark):
    names = "doc_id long, text string, source string, _id long, times long, row string, words string, _text string"
    docs = spark.createDataFrame([(k if k else None, f"text number {k}", "a", 1, 2, "x", "y", "z") for k in range(9)], names)
    for result in (mixed(docs), first_of_each(docs)):
        assert result.columns == docs.columns and result.where("row = 'x' AND _text = 'z'").count() == result.count() > 0
