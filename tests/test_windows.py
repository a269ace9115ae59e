import random

from pyspark.sql import functions as F

from tidemark.operators.ordering import with_latest_before
from tidemark.operators.windows import sliding_count, tumbling_count


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["a", "b", None]), 1_700_000_000 + rnd.randint(0, 4000))
            for i in range(n)]


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq long, k string, epoch_s long").withColumn(
        "ts", F.timestamp_seconds("epoch_s"))


def _set(df):
    return sorted((r.k or "", r.window_end, r.cnt) for r in df.collect())


def test_panes_equal_window_expansion(spark):
    events = _events(spark, _rows())
    for size, slide in [("10 minutes", "5 seconds"), ("1 hour", "5 minutes"), ("60 seconds", "20 seconds")]:
        panes = sliding_count(events, ["k"], size, slide, method="panes")
        expand = sliding_count(events, ["k"], size, slide, method="expand")
        assert _set(panes) == _set(expand)


def test_sliding_counts_sum_to_rows_times_windows(spark):
    events = _events(spark, _rows())
    total = sliding_count(events, ["k"], "10 minutes", "5 seconds").agg(F.sum("cnt")).first()[0]
    assert total == 400 * 120


def test_row_on_window_end_starts_next_window(spark):
    events = _events(spark, [(1, "a", 3600), (2, "a", 3599)])
    got = sorted((r.window_end.timestamp(), r.cnt) for r in tumbling_count(events, ["k"]).collect())
    assert got == [(3600.0, 1), (7200.0, 1)]


def test_empty_input_gives_no_rows(spark):
    events = _events(spark, [(1, "a", 10)]).where("seq < 0")
    assert sliding_count(events, ["k"], "1 hour", "5 seconds").count() == 0


def test_latest_before_matches_scan(spark):
    rnd = random.Random(11)
    rows = [(s, "x", rnd.randint(0, 500)) for s in rnd.sample(range(10_000), 300)]
    rows.append(rows[5])  # a copy shares its seq and does not see itself
    got = with_latest_before(_events(spark, rows), bucketing=(0, 97)).collect()
    by_seq = sorted({(r[0], r[2]) for r in rows})
    expected, best = {}, None
    for seq, ts in by_seq:
        expected[seq] = best
        best = ts if best is None else max(best, ts)
    for r in got:
        want = expected[r.seq]
        have = None if r.latest_before is None else int(r.latest_before.timestamp())
        assert have == want
