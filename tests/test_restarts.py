"""Streaming jobs that stop, get more input and resume give the output of one run over all of it."""

import os
import random

import pytest

from tidemark.operators import marketing
from tidemark.plans import streams
from tidemark.sources.tables import FEED_SCHEMAS, with_event_time
from tidemark.streaming import jobs
from tidemark.streaming.engine import JobTables, run_step
from tidemark.testing import differences

STEPS = {
    "page_views_salted": ("behavior_log", jobs.page_views_salted_step),
    "hot_items": ("behavior_log", jobs.hot_items_step),
    "unique_visitors": ("behavior_log", jobs.unique_visitors_step),
    "unique_visitors_bitmap": ("behavior_log", jobs.unique_visitors_bitmap_step),
    "visitor_sessions": ("behavior_log", jobs.VisitorSessionsStep),
    "hot_urls": ("access_log", jobs.HotUrlsStep),
    "channel_behavior": ("market_events", jobs.channel_behavior_step),
    "ad_click_province": ("ad_clicks", jobs.AdClickProvinceStep),
}


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", STEPS)
def test_resumed_job_equals_one_run(spark, data_root, scratch, name):
    feed, step = STEPS[name]
    rows = spark.read.parquet(f"{data_root}/sf0.001/{feed}.parquet").limit(700).collect()
    split, whole = (os.path.join(scratch, d) for d in ("split", "whole"))

    def add(folder, part):
        spark.createDataFrame(part, FEED_SCHEMAS[feed]).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{feed}.parquet"))

    add(split, rows[:400])
    jobs.run_job(spark, split, feed, step(), os.path.join(scratch, "job"))
    add(split, rows[400:])
    _, resumed = jobs.run_job(spark, split, feed, step(), os.path.join(scratch, "job"))
    add(whole, rows)
    _, once = jobs.run_job(spark, whole, feed, step(), os.path.join(scratch, "other"))
    assert _rows(resumed.select(once.columns)) == _rows(once)
    assert once.count() > 0


def test_late_click_displaces_a_counted_one(spark, scratch):
    base = 1_772_409_600
    clicks = [(k, 1, 7, "north", None, base + 100 + k) for k in range(100)]
    late = [(200, 1, 7, "south", None, base + 50)]
    step, tables = jobs.AdClickProvinceStep(), JobTables(spark, os.path.join(scratch, "job"))
    on_batch = run_step(tables, step)
    frames = [with_event_time(spark.createDataFrame(r, FEED_SCHEMAS["ad_clicks"])) for r in (clicks, late)]
    for batch_id, frame in enumerate(frames):
        on_batch(frame, batch_id)
    warning = step.blacklist(tables).collect()
    expected = marketing.click_blacklist(frames[0].union(frames[1])).collect()
    assert [w.ts for w in warning] == [w.ts for w in expected]
    last = tables.read_batch("clicks", 1, step.click_schema).where("n <= 99").groupBy("province").count().collect()
    assert {r.province: r["count"] for r in last} == {"north": 98, "south": 1}


def test_lost_state_stops_the_job(spark, scratch):
    tables = JobTables(spark, os.path.join(scratch, "job"))
    on_batch = run_step(tables, jobs.page_views_step())
    rows = with_event_time(spark.createDataFrame([(1, 1, 1, 1, "pv", 1_772_409_600)], FEED_SCHEMAS["behavior_log"]))
    on_batch(rows, 0)
    os.rename(tables.path("open"), tables.path("elsewhere"))
    with pytest.raises(RuntimeError, match="lost state"):
        on_batch(rows, 1)


@pytest.mark.parametrize("name", sorted(streams.REFERENCE_SQL))
def test_job_equals_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    assert differences(getattr(streams, name)(spark, folder), streams.REFERENCE_SQL[name], folder) is None


@pytest.mark.parametrize("name", ["channel_behavior", "ad_click_province", "visitor_sessions"])
def test_results_are_current_before_the_input_ends(spark, data_root, scratch, name):
    feed, make = STEPS[name]
    rows = spark.read.parquet(f"{data_root}/sf0.001/{feed}.parquet").orderBy("seq").limit(400).collect()
    time = "timestamp_millis(epoch_ms)" if feed == "market_events" else "timestamp_seconds(epoch_s)"
    parts = [spark.createDataFrame(r, FEED_SCHEMAS[feed]).selectExpr("*", f"{time} AS ts") for r in (rows[:250], rows[250:])]
    step, tables = make(), JobTables(spark, os.path.join(scratch, "job"))
    on_batch = run_step(tables, step)
    seen = None
    for batch_id, part in enumerate(parts):
        on_batch(part, batch_id)
        seen = part if seen is None else seen.unionByName(part)
        whole, other = make(), JobTables(spark, os.path.join(scratch, f"whole-{batch_id}"))
        run_step(other, whole)(seen, 0)
        assert _rows(step.result(tables)) == _rows(whole.result(other)) != []
