"""Streaming jobs fed file by file equal the batch reports, also across a restart."""

import os
import random

from pyspark.sql import functions as F

from tidemark.operators import traffic
from tidemark.sources.tables import FEED_SCHEMAS, with_event_time
from tidemark.streaming import jobs


def _write_parts(spark, folder, name, rows, parts):
    """Write ``rows`` as ``parts`` files of the feed folder ``name``, in arrival order."""
    path = os.path.join(folder, f"{name}.parquet")
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, FEED_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)
    return path


def _behavior_rows(n=600, seed=5):
    rnd = random.Random(seed)
    rows, t = [], 1_772_409_600
    for seq in range(n):
        t += rnd.choice([0, 5, 30, 120])
        # Some rows arrive late: their event time lies up to two hours back.
        ts = t - (rnd.choice([0, 0, 0, 90, 3600, 7200]) if rnd.random() < 0.2 else 0)
        rows.append((seq, rnd.randint(1, 40), rnd.randint(1, 12), 1,
                     rnd.choice(["pv", "pv", "pv", "buy", "PV", None]), ts))
    return rows


def _judged_page_views(rows):
    out, high = {}, None
    for seq, _, _, _, behavior, ts in sorted(rows, key=lambda r: r[0]):
        end = (ts // 3600 + 1) * 3600
        if behavior == "pv" and (high is None or high < end):
            out[end] = out.get(end, 0) + 1
        high = ts if high is None else max(high, ts)
    return sorted(out.items())


def test_page_views_job_over_several_batches_and_a_restart(spark, scratch):
    rows = _behavior_rows()
    data = os.path.join(scratch, "data")
    _write_parts(spark, data, "behavior_log", rows[:400], 4)
    work = os.path.join(scratch, "job")
    opts = {"maxFilesPerTrigger": "1"}
    jobs.run_job(spark, data, "behavior_log", jobs.page_views_step(), work, options=opts)
    # More input arrives; the job resumes from its checkpoint with the same work folder.
    more = os.path.join(data, "behavior_log.parquet")
    spark.createDataFrame(rows[400:], FEED_SCHEMAS["behavior_log"]).coalesce(1).write.mode(
        "append").parquet(more)
    tables, result = jobs.run_job(spark, data, "behavior_log", jobs.page_views_step(), work,
                                  options=opts)
    got = sorted((int(r.window_end.timestamp()), r.pv) for r in result.collect())
    assert got == _judged_page_views(rows)


def test_hot_items_job_equals_batch_when_nothing_is_late(spark, scratch):
    rows = [r[:5] + (1_772_409_600 + 7 * r[0],) for r in _behavior_rows(400, seed=9)]
    data = os.path.join(scratch, "data")
    _write_parts(spark, data, "behavior_log", rows, 3)
    _, result = jobs.run_job(spark, data, "behavior_log", jobs.hot_items_step(),
                             os.path.join(scratch, "job"), options={"maxFilesPerTrigger": "1"})
    batch = traffic.hot_items(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS["behavior_log"])))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


def test_hot_urls_job_reranks_with_late_lines_across_batches(spark, scratch):
    from tidemark.operators.ranking import top_n
    from tidemark.operators.weblog import url_counts_with_lateness
    from tidemark.sources.ingest import parse_access_log

    rnd = random.Random(21)
    rows, t = [], 1_772_409_600
    for seq in range(500):
        t += rnd.choice([0, 1, 2, 5])
        # Made-up request lines; some arrive minutes late, a few are malformed.
        ts = t - (rnd.choice([30, 70, 200, 900]) if rnd.random() < 0.15 else 0)
        stamp = f"{(ts // 86400) % 28 + 1:02d}/03/2026:{(ts // 3600) % 24:02d}:" \
                f"{(ts // 60) % 60:02d}:{ts % 60:02d}"
        method = rnd.choice(["GET", "GET", "GET", "POST", "get"])
        url = rnd.choice(["/a", "/b", "/c", "/d?q=1", "/e", "/f"])
        line = f"10.0.0.{seq % 7} - - {stamp} +0000 {method} {url}"
        rows.append((seq, line if rnd.random() > 0.02 else line[:20]))
    data = os.path.join(scratch, "data")
    _write_parts(spark, data, "access_log", rows, 5)
    step = jobs.HotUrlsStep()
    tables, result = jobs.run_job(spark, data, "access_log", step, os.path.join(scratch, "job"),
                                  options={"maxFilesPerTrigger": "1"})
    requests = parse_access_log(spark.createDataFrame(rows, FEED_SCHEMAS["access_log"]),
                                on_error="drop")
    expected = top_n(url_counts_with_lateness(requests),
                     [F.col("cnt").desc(), F.col("url").asc()], 5).select(
        "window_end", "rank", "url", "cnt")
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    assert step.changelog(tables).select("batch_id").distinct().count() >= 5


def test_route_stream_appends_one_folder_per_status(spark, scratch):
    from tidemark.sinks.routing import route_stream

    rows = [(i, i % 4, ["create", "pay", "modify", "pay"][i % 4], f"t{i}" if i % 4 in (1, 3) else "",
             1_800_000_000 + i) for i in range(40)]
    data = os.path.join(scratch, "data")
    _write_parts(spark, data, "order_events", rows, 4)
    stream = jobs.feed_stream(spark, data, "order_events", {"maxFilesPerTrigger": "1"}) \
        .withColumnRenamed("event_type", "status")
    out = os.path.join(scratch, "routed")
    route_stream(stream, out, os.path.join(scratch, "ck")).awaitTermination()
    counts = {r.status: r["count"] for r in spark.read.parquet(out).groupBy("status").count().collect()}
    assert counts == {"create": 10, "pay": 20, "modify": 10}
    assert sorted(os.listdir(out)) == ["_spark_metadata", "status=create", "status=modify",
                                       "status=pay"]


def test_click_quota_state_carries_across_batches(spark, scratch):
    from tidemark.operators.marketing import ad_clicks_by_province

    day0 = 1_772_409_600
    rows = []
    for i in range(150):
        rows.append((2 * i, 1, 7, "beifeng", "haiping", day0 + 20 * i))
        rows.append((2 * i + 1, 2 + i % 3, 8, "mingan" if i % 2 else "Beifeng ", None, day0 + 20 * i + 3))
    data = os.path.join(scratch, "data")
    _write_parts(spark, data, "ad_clicks", rows, 5)
    step = jobs.AdClickProvinceStep()
    tables, result = jobs.run_job(spark, data, "ad_clicks", step, os.path.join(scratch, "job"),
                                  options={"maxFilesPerTrigger": "1"})
    warnings = step.blacklist(tables).collect()
    assert [(w.user_id, w.ad_id, int(w.ts.timestamp())) for w in warnings] == [(1, 7, day0 + 20 * 99)]
    batch = ad_clicks_by_province(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS["ad_clicks"])))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


def test_many_earlier_clicks_displace_counted_ones(spark, scratch):
    from tidemark.operators.marketing import ad_clicks_by_province

    day0 = 1_772_409_600
    rows = [(i, 1, 7, "mingan", "haiping", day0 + 1200 + i) for i in range(300)]
    rows += [(300 + i, 1, 7, "beifeng", "haiping", day0 + i) for i in range(300)]
    data = os.path.join(scratch, "data")
    _write_parts(spark, data, "ad_clicks", rows, 2)
    step = jobs.AdClickProvinceStep()
    tables, result = jobs.run_job(spark, data, "ad_clicks", step, os.path.join(scratch, "job"),
                                  options={"maxFilesPerTrigger": "1"})
    assert [int(w.ts.timestamp()) for w in step.blacklist(tables).collect()] == [day0 + 99]
    # The earlier clicks count only in windows that were still open when they came.
    batch = ad_clicks_by_province(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS["ad_clicks"]))).where(
        F.col("window_end") > F.timestamp_seconds(F.lit(day0 + 1499)))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))
