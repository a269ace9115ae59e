"""Middle filling, the filter audit and benchmark decontamination against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tidemark.llm import queries
from tidemark.llm.decontamination import find_leaks, without_leaks
from tidemark.llm.fill_middle import fill_in_middle, restored
from tidemark.llm.filter_audit import failure_counts, filter_interactions

DOCS = "doc_id long, text string, lang string, row long, bits string, cut string, words long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param}")
    return path


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cut_by_hand(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digits = sha(f"1:{doc_id}")
    h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_middle_filling_equals_cuts_by_hand(spark, folder):
    rows = {r.doc_id: tuple(r)[1:] for r in queries.middle_filling_texts(spark, folder).collect()}
    want = {}
    for r in table(spark, folder, "documents").collect():
        *found, output = cut_by_hand(r.doc_id, r.text or "")
        want[r.doc_id] = (*found, sha(output), sha(r.text or ""))
    assert rows == want


def test_middle_filling_of_odd_texts(spark):
    rnd = random.Random(3)
    texts = [None, "", "a", "é", "a<S>b", "<", "<S", "P>", "\n", "中" * 300 + "x" * 700, "x" * 100_000, "É " * 50_000]
    texts += ["".join(rnd.choices("ab <>PSM中é\U0001f600\n", k=rnd.randrange(600))) for _ in range(300)]
    rows = [(k, t, None, 1, "x", "y", 2) for k, t in enumerate(texts)] + [(None, "no number", None, 1, "", "", 0)] * 2
    docs = spark.createDataFrame(rows, DOCS)
    found = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            text = texts[r.doc_id] or ""
            assert tuple(r)[1:] == (*cut_by_hand(r.doc_id, text), text)
    assert {r.back for r in found if r.doc_id is None} == {"no number"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def audit_by_hand(docs, labels):
    """Counts for each part, order and step, one document at a time."""
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    first = {}
    for r in sorted(docs, key=lambda r: r.doc_id):
        first.setdefault(r.text or "", r.doc_id)
    failed = {}
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < r.doc_id}
        failed[r.doc_id] = (r.lang or "", {f for f in fails if fails[f]})
    rows, shapley = {}, Counter()
    for part in {p for p, _ in failed.values()}:
        own = {i: f for i, (p, f) in failed.items() if p == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                fails = {i for i in own if name in own[i]}
                gone = left & fails
                left -= gone
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(fails - gone), sum(own[i] == {name} for i in own),
                    len(gone & good), len(gone & toxic))
                shapley[part, name] += len(gone)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_filtering_by_hand(spark, folder):
    docs, labels = (table(spark, folder, name).collect() for name in ("documents", "labels"))
    found = [tuple(r) for r in queries.filter_audit(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == audit_by_hand(docs, labels)


def test_audit_of_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(150))
    rows = [(k, t, lang, 0, "", "", 0) for k, (t, lang) in enumerate([
        (None, "a"), ("", "b"), (long, "a"), (long, None), (long, ""), (long + " \x0b\x0cÀ", "a"), ("w " * 90_000, "a"),
        ("ABC | é", "b"), (long.upper(), "a"), (long + " w1", "a"), (long + "\x1fw1", "a")])]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(2, 1, None), (3, 1, 1), (3, 0, 1), (7, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in filter_interactions(failure_counts(docs, labels)).collect()}
    assert found == audit_by_hand(docs.collect(), labels.collect())
    nameless = docs.union(spark.createDataFrame([(None, long, "a", 0, "", "", 0)] * 3, DOCS))
    counts = {(r.part, r.failed): r.docs for r in failure_counts(nameless, labels).collect()}
    assert counts["a", 16] == 3 and sum(counts.values()) == len(rows) + 3
    assert filter_interactions(failure_counts(docs.limit(0), labels)).collect() == []


def leaks_by_hand(docs, items, width=10):
    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item_id, text in items:
        own = words(text)
        for k in range(max(1, len(own) - width + 1) if own else 0):
            windows.setdefault(tuple(own[k:k + width]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    found = {}
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if (held := windows.get(tuple(own[k:k + size]))):
                    hit |= set(range(k, k + size))
                    ids |= held
        found[doc_id] = (len(own), hit, sorted(ids))
    return found


def test_leaks_equal_a_search_by_hand(spark, folder):
    docs = table(spark, folder, "documents").select("doc_id", "text").collect()
    want = leaks_by_hand(docs, table(spark, folder, "benchmark").select("item_id", "text").collect())
    found = queries.benchmark_leaks(spark, folder).collect()
    assert len(found) == len(want) and any(r.contaminated for r in found)
    for r in found:
        count, hit, ids = want[r.doc_id]
        assert tuple(r)[1:] == (count, len(hit), len(ids), sha(",".join(ids)), bool(hit))


ITEMS = [(1, "One two three four five six seven eight nine ten eleven"), (2, "short item"), (3, "short item"), (4, None),
         (5, "..."), (None, "nameless item here"), (10, "Ünder Ölt KK")]


def test_leaks_of_odd_rows(spark):
    rnd = random.Random(4)
    long = " ".join(rnd.choices(["short", "item", "one", "two", "three", "under"], k=20_000))
    texts = [None, "", "short", "A Short-item!", "short items", "x one two three four five six seven eight nine TEN y",
             "one two three four five six seven eight nine, one", "Ünder Ölt KK", "ünder ölt kk", long,
             "short item " * 500]
    docs = spark.createDataFrame([(k, t, None, 7, "b", "c", 0) for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = leaks_by_hand(enumerate(texts), [i for i in ITEMS if i[0] is not None])
    for r in find_leaks(docs, benchmark.where("item_id IS NOT NULL")).collect():
        inside = {w for s in r.spans for w in range(s.first, s.last + 1)}
        assert (r.n_words, inside, r.items) == want[r.doc_id]
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert {len(r.spans) for r in find_leaks(docs, benchmark.limit(0)).collect()} == {0}
    clean = {r.doc_id: r for r in without_leaks(docs, benchmark).collect()}
    assert clean[3].text == "A " and clean[4].text == "short items" and clean[0].text is None and clean[5].text == "x y"
    assert clean[10].text == "" and clean[4].row == 7 and docs.columns == without_leaks(docs, benchmark).columns
    left = {r.doc_id for r in without_leaks(docs, benchmark, whole=True).collect()}
    assert left == {k for k, (_, hit, _) in want.items() if not hit}
