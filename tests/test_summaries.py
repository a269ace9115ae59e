"""Reports from mergeable summaries stay within their error of exact results."""

import os
from collections import defaultdict

import pytest

from tidemark.operators import summaries
from tidemark.plans import ads, behavior, orders
from tidemark.sources.tables import market_events


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_payment_delays_are_near_exact_percentiles(spark, folder):
    rows = sorted(_table(spark, folder, "order_events"), key=lambda r: (r.epoch_s, r.seq))
    channel, created, paid = {}, {}, {}
    for r in sorted(_table(spark, folder, "receipts"), key=lambda r: (r.epoch_s, r.seq)):
        channel.setdefault(r.tx_id, r.pay_channel)
    for r in rows:
        if r.event_type == "create":
            created.setdefault(r.order_id, r)
        elif r.event_type == "pay" and r.order_id in created:
            paid.setdefault(r.order_id, r)
    groups = defaultdict(list)
    for order_id, r in paid.items():
        groups[r.epoch_s // 3600, channel.get(r.tx_id) if r.tx_id else None].append(r.epoch_s - created[order_id].epoch_s)
    found = orders.payment_delay_percentiles(spark, folder).selectExpr("unix_seconds(hour_start) div 3600 AS hour", "*").collect()
    assert {(r.hour, r.pay_channel): r.payments for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        own = groups[r.hour, r.pay_channel]
        for q in (50, 90, 99):
            value = r[f"p{q}_s"]
            assert value in own
            assert sum(d < value for d in own) <= (q + 1) / 100 * len(own)
            assert sum(d <= value for d in own) >= (q - 1) / 100 * len(own)


def test_audience_overlap_is_near_exact_sets(spark, folder):
    users = defaultdict(set)
    for r in _table(spark, folder, "market_events"):
        if r.behavior != "UNINSTALL":
            users[r.channel].add(r.user_id)
    found = {(r.channel_a, r.channel_b): r for r in ads.channel_audience_overlap(spark, folder).collect()}
    assert set(found) == {(a, b) for a in users for b in users if a < b}
    for (a, b), r in found.items():
        either = len(users[a] | users[b])
        assert abs(r.either - either) <= 0.05 * either and abs(r.shared - len(users[a] & users[b])) <= 0.05 * either


def test_summaries_of_one_day_answer_for_that_day(spark, folder):
    events = market_events(spark, folder)
    day = summaries.audience_summaries(events).where("day = DATE'2026-03-03'")
    exact = events.where("to_date(ts) = DATE'2026-03-03' AND NOT behavior <=> 'UNINSTALL'")
    expected = exact.where("channel IN ('web', 'weibo')").select("user_id").distinct().count()
    found = summaries.audience_overlap(day).where("channel_a = 'web' AND channel_b = 'weibo'").first()
    assert abs(found.either - expected) <= 0.05 * expected


def test_visitor_sketch_is_near_exact_counts(spark, folder):
    exact = {r.window_end: r.uv for r in behavior.unique_visitors(spark, folder).collect()}
    found = {r.window_end: r.uv_estimate for r in behavior.unique_visitors_approx(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_top_urls_of_a_busy_hour_stay_within_their_error(spark):
    # Made-up requests: six busy pages among 3,000 pages that are asked for once or twice.
    urls = [f"/busy/{i}" for i in range(6) for _ in range(300 + 40 * i)] + [f"/page/{i}" for i in range(3000)] * 2
    rows = [(i, url, "GET", 1_772_409_600 + 7200 * (i % 2)) for i, url in enumerate(urls)]
    requests = spark.createDataFrame(rows, "seq long, url string, method string, s long").selectExpr(
        "*", "timestamp_seconds(s) AS ts")
    hours = summaries.url_summaries(requests)
    assert {r["count"] for r in hours.groupBy("hour").count().collect()} == {1000}
    day = summaries.top_urls(hours).collect()
    assert [(r.rank, r.url, r.cnt) for r in day] == [(i + 1, f"/busy/{5 - i}", 500 - 40 * i) for i in range(5)]
    one = summaries.top_urls(hours.where(f"hour = {1_772_409_600 // 3600}"), hours=1, n=1).first()
    assert (one.url, one.cnt) == ("/busy/5", 250)
