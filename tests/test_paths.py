"""Purchase paths equal a search over every list of categories."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import BEHAVIOR_COLS, frame
from tidemark.operators import paths

BASE = 1_772_409_600


def _by_search(visits, min_share):
    counted = [path for path in visits if path]
    found = Counter(p for path in counted for p in
                    {c for n in (1, 2, 3) for c in combinations(path, n)})
    return {(">".join(map(str, p)), len(p), n, n / len(counted)) for p, n in found.items()
            if n >= 2 and n / len(counted) >= min_share}


def test_paths_equal_a_search_over_all_patterns(spark):
    rnd, rows, visits = random.Random(3), [], []
    for user in range(40):
        # One visit is far longer than the others; some hold no purchase, some start with it.
        path = [rnd.choice([1, 2, 3, 4, None]) for _ in range(300 if user == 0 else rnd.randint(0, 9))]
        bought = rnd.random() < 0.8
        events = [*((c, "pv") for c in path), *([(9, "buy"), (8, "pv"), (7, "buy")] if bought else [])]
        rows += [(len(rows) + i, user, 1, c, kind, BASE + i // 2) for i, (c, kind) in enumerate(events)]
        visits.append([c for c in path if c is not None] if bought else [])
    found = paths.purchase_paths(frame(spark, rows + rows[:50], BEHAVIOR_COLS), min_share=0.1)
    assert set(map(tuple, found.collect())) == _by_search(visits, 0.1)


def test_shortening_keeps_every_pattern(spark):
    rnd = random.Random(8)
    visits = {v: [rnd.choice([1, 1, 1, 2, 3, 4, 5]) for _ in range(rnd.randint(1, 25))] for v in range(300)}
    events = spark.createDataFrame([(1, v, i, c) for v, path in visits.items() for i, c in enumerate(path)],
                                   "user_id long, session_start long, at long, category_id int")
    kept = {v: [] for v in visits}
    for r in paths.shortened(events).orderBy("session_start", "at").collect():
        kept[r.session_start].append(r.category_id)
    for v, path in visits.items():
        assert len(kept[v]) <= len(path)
        for n in (1, 2, 3):
            assert set(combinations(kept[v], n)) == set(combinations(path, n))


def test_no_purchase_gives_no_path(spark):
    assert paths.purchase_paths(frame(spark, [(1, 1, 1, 1, "pv", BASE)], BEHAVIOR_COLS)).count() == 0
    with pytest.raises(ValueError, match="max_length"):
        paths.purchase_paths(frame(spark, [(1, 1, 1, 1, "pv", BASE)], BEHAVIOR_COLS), max_length=4)


def test_visits_are_formed_of_buyers_only(spark, monkeypatch):
    seen, form = [], paths.session_parts
    monkeypatch.setattr(paths, "session_parts", lambda events, gap: seen.append(events) or form(events, gap))
    rows = [(1, 1, 1, 7, "pv", BASE), (2, 1, 1, 7, "buy", BASE + 9), (3, 2, 1, 8, "pv", BASE), (4, 2, 1, 8, "cart", BASE + 5)]
    found = paths.paths_before_purchase(frame(spark, rows, BEHAVIOR_COLS)).collect()
    assert [(r.user_id, r.category_id) for r in found] == [(1, 7)]
    assert {r.user_id for r in seen[0].collect()} == {1}
