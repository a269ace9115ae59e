"""Streaming jobs as reports: each runs its feed as a checkpointed stream to
the end of the current input and returns the final output it wrote.

Work folders (checkpoint, state and outputs) are created below the session's
checkpoint folder, one per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import carts
from tidemark.plans.logins import CONSECUTIVE_FAILURES_SQL, LOGIN_FAILURE_PAIRS_SQL
from tidemark.plans.orders import (
    MATCH_RECEIPTS_SQL,
    ORDER_PAYMENT_STATUS_SQL,
    ORDER_TIMEOUTS_SQL,
    RECONCILE_PAYMENTS_SQL,
)
from tidemark.session import new_work_dir
from tidemark.sources.ingest import FEED_KINDS
from tidemark.sources.loading import read_loaded, stream_feeds
from tidemark.sources.tables import behavior_events
from tidemark.streaming import jobs, rules


def _run(spark: SparkSession, data_dir: str, feed: str, step, name: str):
    return jobs.run_job(spark, data_dir, feed, step, new_work_dir(spark, name))


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views, each hour appended once when it closes."""
    return _run(spark, data_dir, "behavior_log", jobs.page_views_step(), "page-views")[1]


def page_views_salted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views from partial counts per hour and salt."""
    return _run(spark, data_dir, "behavior_log", jobs.page_views_salted_step(),
                "page-views-salted")[1]


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per hour, appended when the hour closes."""
    return _run(spark, data_dir, "behavior_log", jobs.unique_visitors_step(), "visitors")[1]


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitmap visitor estimate per hour, kept current by upsert."""
    return _run(spark, data_dir, "behavior_log", jobs.unique_visitors_bitmap_step(),
                "visitor-bitmap")[1]


def unique_visitors_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-batch update of the bitmap visitor counts, with its batch id."""
    step = jobs.unique_visitors_bitmap_step()
    tables, _ = _run(spark, data_dir, "behavior_log", step, "visitor-bitmap-log")
    return step.changelog(tables)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five items of each closed 1 h window sliding by 5 min."""
    return _run(spark, data_dir, "behavior_log", jobs.hot_items_step(), "hot-items")[1]


def visitor_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, split at pauses longer than half an hour."""
    return _run(spark, data_dir, "behavior_log", jobs.VisitorSessionsStep(), "sessions")[1]


def load_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all feeds loaded into a typed table each: feed, seq and time of every valid line."""
    folder = new_work_dir(spark, "load-feeds")
    lines = jobs.feed_stream(spark, data_dir, "feed_lines")
    stream_feeds(lines, f"{folder}/tables", f"{folder}/quarantine", f"{folder}/checkpoint",
                 on_error="drop").awaitTermination()
    loaded = [read_loaded(spark, f"{folder}/tables", feed).select(F.lit(feed).alias("feed"), "seq", "ts")
              for feed in FEED_KINDS]
    return reduce(DataFrame.unionByName, loaded)


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current top five URLs per 10 min window sliding by 5 s, late lines included."""
    return _run(spark, data_dir, "access_log", jobs.HotUrlsStep(), "hot-urls")[1]


def hot_urls_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranking the hot-URL job emitted, superseded ones included."""
    step = jobs.HotUrlsStep()
    tables, _ = _run(spark, data_dir, "access_log", step, "hot-urls-log")
    return step.changelog(tables)


def channel_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and behaviour counts over 1 h windows sliding by 5 s."""
    return _run(spark, data_dir, "market_events", jobs.channel_behavior_step(), "channels")[1]


def channel_counts_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and behaviour counts over sliding windows of processing time."""
    return _run(spark, data_dir, "market_events", jobs.ProcessingTimeChannelCounts(),
                "channels-wall-clock")[1]


def ad_click_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota-passing clicks per province over 1 h windows sliding by 5 s."""
    return _run(spark, data_dir, "ad_clicks", jobs.AdClickProvinceStep(), "ad-provinces")[1]


# Reference SQL (DuckDB dialect) for the final output of the jobs above, over
# the feeds registered as views under their own names. "m" is the latest event
# time among rows that arrived earlier (smaller seq).

_BEHAVIOR_JUDGED_SQL = """
SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
       (epoch_s // 3600 + 1) * 3600 AS he
FROM behavior_log
"""

PAGE_VIEWS_JOB_SQL = f"""
SELECT make_timestamp(he * 1000000) AS window_end, count(*) AS pv
FROM ({_BEHAVIOR_JUDGED_SQL}) WHERE behavior = 'pv' AND (m IS NULL OR m < he) GROUP BY he
"""

UNIQUE_VISITORS_JOB_SQL = f"""
SELECT make_timestamp(he * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM ({_BEHAVIOR_JUDGED_SQL}) WHERE m IS NULL OR m < he GROUP BY he
"""

UNIQUE_VISITORS_BITMAP_JOB_SQL = f"""
SELECT make_timestamp(he * 1000000) AS window_end,
       count(DISTINCT list_reduce(list_transform(str_split(CAST(user_id AS VARCHAR), ''),
             lambda c: ascii(c)::BIGINT), lambda h, c: (h * 31 + c) % 4294967296) % 536870912) AS uv
FROM ({_BEHAVIOR_JUDGED_SQL}) WHERE m IS NULL OR m < he GROUP BY he
"""

HOT_ITEMS_JOB_SQL = f"""
SELECT window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM (
    SELECT item_id, make_timestamp(e * 300 * 1000000) AS window_end, count(*) AS cnt
    FROM (SELECT item_id, epoch_s // 300 + k AS e, m
          FROM ({_BEHAVIOR_JUDGED_SQL}) CROSS JOIN range(1, 13) AS r(k) WHERE behavior = 'pv')
    WHERE m IS NULL OR m < e * 300 GROUP BY ALL))
WHERE rank <= 5
"""

CHANNEL_BEHAVIOR_JOB_SQL = """
SELECT channel, behavior, make_timestamp((epoch_ms // 5000 + k) * 5000 * 1000) AS window_end,
       count(*) AS cnt
FROM market_events CROSS JOIN range(1, 721) AS r(k)
WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY ALL
"""

AD_CLICK_PROVINCE_JOB_SQL = """
WITH j AS (
  SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400
                            ORDER BY epoch_s, seq) AS n
  FROM ad_clicks)
SELECT province, make_timestamp(e * 5 * 1000000) AS window_end, count(*) AS cnt FROM (
  SELECT province, epoch_s // 5 + k AS e, m FROM j CROSS JOIN range(1, 721) AS r(k) WHERE n <= 99)
WHERE m IS NULL OR m < e * 5 GROUP BY ALL
"""

HOT_URLS_JOB_SQL = """
WITH p AS (
  SELECT seq, f[6] AS method, f[7] AS url, epoch(ts)::BIGINT AS es FROM (
    SELECT seq, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
    FROM (SELECT seq, string_split(line, ' ') AS f FROM access_log)
    WHERE len(f) >= 7
      AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
  WHERE ts IS NOT NULL),
j AS (
  SELECT *, max(es) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM p),
c AS (
  SELECT url, make_timestamp(e * 5 * 1000000) AS window_end, count(*) AS cnt FROM (
    SELECT url, es // 5 + k AS e, m FROM j CROSS JOIN range(1, 121) AS r(k) WHERE method = 'GET')
  WHERE m IS NULL OR m < e * 5 + 61 GROUP BY ALL)
SELECT window_end, rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM c)
WHERE rank <= 5
"""

VISITOR_SESSIONS_JOB_SQL = """
WITH o AS (
  SELECT *, coalesce(epoch_s - lag(epoch_s) OVER w > 1800, true)::INTEGER AS opens
  FROM behavior_log WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY epoch_s) AS visit FROM o)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""

# Field layouts: how many fields a feed's lines have, which of them are whole numbers, and
# which number must fit 32 bits (0: none).
LOAD_FEEDS_JOB_SQL = r"""
WITH layout(feed, fields, numbers, small) AS (VALUES
  ('behavior_log', 5, [1, 2, 3, 5], 3), ('ad_clicks', 5, [1, 2, 5], 0), ('login_events', 4, [1, 4], 0),
  ('order_events', 4, [1, 4], 0), ('receipts', 3, [3], 0)),
lines AS (SELECT DISTINCT seq, feed, line FROM feed_lines),
split AS (
  SELECT seq, feed, f, try_cast(f[fields] AS BIGINT) AS es FROM (
    SELECT *, string_split(line, ',') AS f FROM lines JOIN layout USING (feed))
  WHERE len(f) = fields
    AND len(list_filter(numbers, lambda k: regexp_full_match(f[k], '-?[0-9]+')
                        AND try_cast(f[k] AS BIGINT) IS NOT NULL)) = len(numbers)
    AND (small = 0 OR try_cast(f[small] AS INTEGER) IS NOT NULL)),
log AS (
  SELECT seq, feed, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM (SELECT *, string_split(line, ' ') AS f FROM lines WHERE feed = 'access_log')
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT feed, seq, make_timestamp(es * 1000000) AS ts FROM split WHERE abs(es) <= 9223372036854
UNION ALL SELECT feed, seq, ts FROM log WHERE ts IS NOT NULL
"""

REFERENCE_SQL = {
    "visitor_sessions_job": VISITOR_SESSIONS_JOB_SQL,
    "load_feeds_job": LOAD_FEEDS_JOB_SQL,
    "page_views_job": PAGE_VIEWS_JOB_SQL,
    "page_views_salted_job": PAGE_VIEWS_JOB_SQL,
    "unique_visitors_job": UNIQUE_VISITORS_JOB_SQL,
    "unique_visitors_bitmap_job": UNIQUE_VISITORS_BITMAP_JOB_SQL,
    "hot_items_job": HOT_ITEMS_JOB_SQL,
    "hot_urls_job": HOT_URLS_JOB_SQL,
    "channel_behavior_job": CHANNEL_BEHAVIOR_JOB_SQL,
    "ad_click_province_job": AD_CLICK_PROVINCE_JOB_SQL,
}


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-login bursts per account, kept exact as late attempts arrive."""
    return jobs.run_rule(spark, data_dir, ["login_events"], jobs.login_attempts, rules.login_bursts(),
                         new_work_dir(spark, "login-bursts")).drop("status")


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close pairs of failed logins per account."""
    return jobs.run_rule(spark, data_dir, ["login_events"], jobs.login_attempts, rules.login_pairs(),
                         new_work_dir(spark, "login-pairs")).drop("status")


def login_fail_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive failures of an account within five seconds."""
    return jobs.run_rule(spark, data_dir, ["login_events"], jobs.login_attempts, rules.login_pattern(),
                         new_work_dir(spark, "login-pattern")).drop("status")


def abandoned_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that a user put into the cart but did not buy within a day."""
    found = jobs.run_rule(spark, data_dir, ["behavior_log"], carts.cart_events, rules.abandoned_carts(),
                          new_work_dir(spark, "abandoned-carts"), keep="2 days")
    return carts.fallen_due(found, behavior_events(spark, data_dir))


def order_timeout_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each created order as paid within fifteen minutes or timed out."""
    return jobs.run_rule(spark, data_dir, ["order_events"], jobs.order_steps, rules.order_timeouts(),
                         new_work_dir(spark, "order-timeouts")).select("order_id", "create_ts", "status", "ts")


def order_timeout_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payment outcome, with unexpected payments."""
    return jobs.run_rule(spark, data_dir, ["order_events"], jobs.order_steps, rules.order_payment_status(),
                         new_work_dir(spark, "order-status"))


def order_receipt_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments paired with every receipt from 3 s before to 5 s after, however late either comes."""
    return jobs.run_rule(spark, data_dir, ["order_events", "receipts"], jobs.transaction_sides, rules.receipt_pairs(),
                         new_work_dir(spark, "receipt-join")).drop("status")


def order_receipt_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction settled once from the payment and receipt streams."""
    stream = jobs.payments_and_receipts(spark, data_dir)
    return jobs.run_stream(spark, stream, jobs.ReceiptReconcileStep(),
                           new_work_dir(spark, "receipt-reconcile"))[1]


REFERENCE_SQL.update({
    "login_fail_pairs_job": LOGIN_FAILURE_PAIRS_SQL,
    "login_fail_pattern_job": CONSECUTIVE_FAILURES_SQL,
    "order_timeout_pattern_job": ORDER_TIMEOUTS_SQL,
    "order_timeout_state_job": ORDER_PAYMENT_STATUS_SQL,
    "order_receipt_join_job": MATCH_RECEIPTS_SQL,
    "order_receipt_reconcile_job": RECONCILE_PAYMENTS_SQL,
})
