"""The corpus queries against plain Python on whole small tables, odd rows included."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param}")
    return path


def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_similar_vectors_equal_all_products(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = {r.vec_id: np.floor(64 * np.array(r.embedding, float)) for r in rows
             if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    want = set()
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        want |= {(query, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in queries.similar_vectors(spark, folder).collect()} == want


def test_fingerprints_of_edited_texts(spark, folder):
    text = texts(spark, folder)
    ids = sorted(text)
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert found.keys() == text.keys()
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        own, row = text[doc_id], found[doc_id]
        cut = len(own) // 4
        edited = own[:len(own) - cut] + text[following][:cut]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if edited == own:
            assert row.fingerprint == row.edited_fingerprint and row.near_edited == 1
    long = [r for r in found.values() if r.n_chars > 500]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.9


def test_mix_comes_near_its_targets(spark, folder):
    text = texts(spark, folder)
    rows = queries.source_mix(spark, folder).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = {i: len(re.findall("[^\x20\x09-\x0d]+", t)) for i, t in text.items()}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(total, key=lambda s: (s is None, s)))}
    target, left, open_ = Counter(), 1.5 * sum(total.values()), set(total)
    while left > 1e-6:
        each = left / sum(weight[s] for s in open_)
        left = 0
        for s in list(open_):
            target[s] += each * weight[s]
            if target[s] >= 2 * total[s]:
                left += target[s] - 2 * total[s]
                target[s] = 2 * total[s]
                open_.discard(s)
    taken, largest = Counter(), Counter()
    for r in rows:
        of = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], total[of])
        assert r.target == pytest.approx(target[of]) and 0 <= r.taken <= 2 * r.size
        taken[of] += r.taken
        largest[of] = max(largest[of], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in total)
    assert sorted(rows) == sorted(queries.source_mix(spark, folder).collect())


def test_license_phrases(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {r.doc_id: r for r in queries.license_labels(spark, folder).collect()}
    for doc_id, text in texts(spark, folder).items():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.encode().split()]
        starts = [k for k, _ in places]
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        if "GNU General Public License, version 3" in text:
            assert "gpl-3" in row.labels.split(",")


def test_packed_tokens_are_whole(spark, folder):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    rows = queries.packed_sequences(spark, folder).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and not any(r.offset for r in rows)
    pieces = {}
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 4096
        pieces.setdefault(r.doc_id, []).append(r)
    text = texts(spark, folder)
    assert pieces.keys() == text.keys()
    for doc_id, own in pieces.items():
        ids = [*tokenizer.encode(text[doc_id], add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            part = ids[at:at + r.length]
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r.length
        assert at == len(ids)


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1])) % 10 == 0


def test_personal_data_patterns(spark, folder):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    for doc_id, text in texts(spark, folder).items():
        base = [(k, m.start(), m.end()) for k, pattern, ok in kinds for m in re.finditer(pattern, text) if ok(m[0])]
        row, counts = found[doc_id], Counter(k for k, *_ in base)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [counts[k] for k, *_ in kinds]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_page_rules(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow",
             ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    found = {r.page_id: r for r in queries.page_verdicts(spark, folder).collect()}
    for page in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        rest = page.url.split("://", 1)[1] if page.url and "://" in page.url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.translate({c: c + 32 for c in range(65, 91)})
        fits = [h + p for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        row = found[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == {h + p: v for (h, p), v in rules.items()}.get(rule, row.verdict)
        assert row.verdict in ("allow", "block")


def test_learned_scores_on_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    quality = queries.quality_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in quality)
    hits = [r.predicted == labels[r.doc_id].quality for r in quality if r.held_out and r.doc_id in labels]
    assert np.mean(hits) > 0.93
    toxic = queries.toxicity_scores(spark, folder).collect()
    hits = [r.toxic == bool(labels[r.doc_id].toxic) for r in toxic if r.doc_id in labels]
    assert np.mean(hits) > 0.98
