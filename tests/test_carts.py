"""Abandoned carts, from tables and streams, against a plain pass over each user's items."""

import os
import random

import pytest

from tidemark.operators import carts
from tidemark.plans import streams
from tidemark.sources.tables import FEED_SCHEMAS, behavior_events, with_event_time
from tidemark.streaming import jobs, keyed_state, rules

DAY, BASE = 86_400, 1_772_409_600


def _by_hand(rows):
    found, waits, latest = set(), {}, max(r.epoch_s for r in rows)
    for r in sorted(rows, key=lambda r: (r.epoch_s, r.seq)):
        key = r.user_id, r.item_id
        if key in waits and r.epoch_s > waits[key] + DAY:
            found.add((*key, waits.pop(key)))
        if r.behavior == "buy":
            waits.pop(key, None)
        elif r.behavior == "cart":
            waits.setdefault(key, r.epoch_s)
    return found | {(*key, at) for key, at in waits.items() if at + DAY < latest}


def _found(df):
    rows = [(r.user_id, r.item_id, int(r.cart_ts.timestamp()), int(r.due_ts.timestamp())) for r in df.collect()]
    assert all(due == at + DAY for *_, at, due in rows) and len(rows) == len(set(rows))
    return {r[:3] for r in rows}


def _random_rows(spark, n=500):
    """Made-up events of few users and items over nine days, in random order of arrival."""
    rng = random.Random(4)
    rows = [(k, rng.randint(1, 4), rng.randint(1, 3), 1, rng.choice(["cart", "cart", "cart", "buy", "pv", None]),
             BASE + rng.choice([rng.randint(0, 9 * DAY), rng.randint(0, 9) * DAY])) for k in range(n)]
    return spark.createDataFrame(rows, FEED_SCHEMAS["behavior_log"])


def test_carts_equal_a_plain_pass(spark):
    events = _random_rows(spark)
    expected = _by_hand(events.collect())
    assert _found(carts.abandoned_carts(with_event_time(events))) == expected and expected


def test_late_purchases_correct_the_stream(spark, scratch):
    rows = _random_rows(spark, 300).collect()
    for part in (rows[:200], rows[200:]):
        spark.createDataFrame(part, FEED_SCHEMAS["behavior_log"]).coalesce(1).write.mode("append").parquet(
            f"{scratch}/behavior_log.parquet")
        found = jobs.run_rule(spark, scratch, ["behavior_log"], carts.cart_events, rules.abandoned_carts(),
                              f"{scratch}/job", keep="2 days")
    assert _found(carts.fallen_due(found, behavior_events(spark, scratch))) == _by_hand(rows)


def test_pairs_of_user_and_item_share_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_state, "_GROUPS", 2)
    events = _random_rows(spark, 200)
    events.write.parquet(f"{scratch}/behavior_log.parquet")
    found = jobs.run_rule(spark, scratch, ["behavior_log"], carts.cart_events, rules.abandoned_carts(),
                          f"{scratch}/job", keep="2 days")
    assert _found(carts.fallen_due(found, behavior_events(spark, scratch))) == _by_hand(events.collect())
    held = (spark.read.format("statestore").option("path", f"{scratch}/job/checkpoint")
            .option("stateVarName", "recently").load())
    assert held.count() == 2


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_job_on_a_whole_table(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} data")
    rows = spark.read.parquet(f"{folder}/behavior_log.parquet").collect()
    assert _found(streams.abandoned_carts_job(spark, folder)) == _by_hand(rows)
