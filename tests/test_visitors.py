from pyspark.sql import functions as F

from tests.helpers import BEHAVIOR_COLS, frame
from tidemark.functions.hashing import visitor_bit
from tidemark.operators.traffic import (
    page_views,
    page_views_salted,
    unique_visitors,
    unique_visitors_hashed,
    unique_visitors_running,
)


def test_visitor_bit_of_known_ids(spark):
    df = spark.createDataFrame([(10000413,), (-7,), (0,)], "user_id long")
    got = [r.bit for r in df.select(visitor_bit("user_id").alias("bit")).collect()]
    # '-7' is 45 * 31 + 55 = 1450; '0' is 48.
    assert got == [32003077, 1450, 48]


def test_small_bitmap_forces_collisions(spark):
    rows = [(i, u, 1, 1, "pv", 100 + i) for i, u in enumerate([1, 2, 3, 4, 5, 1])]
    events = frame(spark, rows, BEHAVIOR_COLS)
    assert unique_visitors(events).first().uv == 5
    hashed = unique_visitors_hashed(events, bits=2).first().uv
    assert hashed <= 2
    running = unique_visitors_running(events, bits=2).orderBy("seq").collect()
    assert running[-1].uv_so_far == hashed
    assert [r.uv_so_far for r in running] == sorted(r.uv_so_far for r in running)


def test_salted_page_views_equal_plain(spark):
    rows = [(i, i % 7, 1, 1, ["pv", "PV", "pv ", None, "buy"][i % 5], 3000 + 97 * i)
            for i in range(500)]
    events = frame(spark, rows, BEHAVIOR_COLS)
    plain = sorted(tuple(r) for r in page_views(events).collect())
    for salts in (1, 4, 9):
        assert sorted(tuple(r) for r in page_views_salted(events, salts=salts).collect()) == plain
    assert page_views(events).agg(F.sum("pv")).first()[0] == 100


def test_running_visitors_within_one_busy_second(spark):
    import random

    rnd = random.Random(8)
    # Many rows share a few seconds; seqs are spread so a second spans several seq ranges.
    rows = [(s, rnd.randint(1, 30), 1, 1, "pv", 7200 + rnd.choice([0, 0, 0, 1, 5]))
            for s in rnd.sample(range(100_000), 400)]
    rows += rows[:10]  # re-sent copies
    got = unique_visitors_running(frame(spark, rows, BEHAVIOR_COLS), bits=16).collect()
    from tidemark.functions.hashing import visitor_bit as _bit
    bits = {r.user_id: r.b for r in frame(spark, rows, BEHAVIOR_COLS)
            .select("user_id", _bit("user_id", 16).alias("b")).distinct().collect()}
    expected, seen = [], set()
    for seq, user, _, _, _, ts in sorted(rows, key=lambda r: (r[5], r[0])):
        seen.add(bits[user])
        expected.append((seq, len(seen)))
    assert sorted((r.seq, r.uv_so_far) for r in got) == sorted(expected)
