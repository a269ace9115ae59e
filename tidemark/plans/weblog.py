"""Reports over the web-server access log: URL counts, hot URLs, late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timecols import utc_day
from tidemark.operators import summaries, weblog
from tidemark.sources import ingest
from tidemark.sources.ingest import parse_access_log
from tidemark.sources.tables import access_lines, read_feed


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, how many lines its parser refuses and the first of them."""
    return ingest.quarantine_report(read_feed(spark, data_dir, "feed_lines"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed request lines; malformed ones are left out."""
    return parse_access_log(access_lines(spark, data_dir), on_error="drop")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests: seq, ip, user_id, ts, method, url (malformed lines dropped)."""
    return requests(spark, data_dir)


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests per URL over ten-minute windows sliding by five seconds."""
    return weblog.url_view_counts(requests(spark, data_dir))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested URLs of every ten-minute window sliding by five seconds."""
    return weblog.hot_urls(requests(spark, data_dir))


def hot_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's hot-URL ranking as one text block."""
    return weblog.url_leaderboard(weblog.hot_urls(requests(spark, data_dir)))


def url_counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET counts per URL and window where late lines count in still-open windows."""
    return weblog.url_counts_with_lateness(requests(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET lines too late for every window they belong to."""
    return weblog.late_events(requests(spark, data_dir))


def late_share_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL, how many GET lines were too late for all their windows."""
    return weblog.late_share_by_url(requests(spark, data_dir))


def top_urls_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested URLs of each UTC day, from summaries of its hours."""
    days = summaries.top_urls(summaries.url_summaries(requests(spark, data_dir)), hours=24)
    return days.select(utc_day("period_start").alias("day"), "rank", "url", "cnt")


# Reference SQL (DuckDB dialect) over the feeds registered as views under their
# own names. Tests compare the reports with these on small data.

REQUESTS_SQL = """
SELECT seq, f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url,
       epoch(ts)::BIGINT AS es
FROM (
  SELECT seq, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM (SELECT seq, string_split(line, ' ') AS f FROM access_log)
  WHERE len(f) >= 7
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
WHERE ts IS NOT NULL
"""

INGEST_ACCESS_LOG_SQL = f"SELECT seq, ip, user_id, ts, method, url FROM ({REQUESTS_SQL})"

URL_VIEW_COUNTS_SQL = f"""
SELECT url, make_timestamp((es // 5 + k) * 5 * 1000000) AS window_end, count(*) AS cnt
FROM ({REQUESTS_SQL}) CROSS JOIN range(1, 121) AS r(k)
WHERE method = 'GET' GROUP BY ALL
"""

HOT_URLS_SQL = f"""
SELECT window_end, rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
  FROM ({URL_VIEW_COUNTS_SQL}))
WHERE rank <= 5
"""

HOT_URL_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg(rank || '. ' || url || ': ' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""

_JUDGED_SQL = f"""
SELECT *, max(es) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM ({REQUESTS_SQL})
"""

URL_COUNTS_WITH_LATENESS_SQL = f"""
SELECT url, make_timestamp(e * 5 * 1000000) AS window_end, count(*) AS cnt FROM (
  SELECT url, es // 5 + k AS e, m FROM ({_JUDGED_SQL}) CROSS JOIN range(1, 121) AS r(k)
  WHERE method = 'GET')
WHERE m IS NULL OR m < e * 5 + 61
GROUP BY ALL
"""

LATE_EVENTS_SQL = f"""
SELECT seq, ts, url, make_timestamp(m * 1000000) AS latest_before FROM ({_JUDGED_SQL})
WHERE method = 'GET' AND m >= (es // 5) * 5 + 600 + 61
"""

LATE_SHARE_BY_URL_SQL = f"""
SELECT url, count(*) AS get_lines,
       count(*) FILTER (WHERE m >= (es // 5) * 5 + 600 + 61) AS late_lines,
       count(*) FILTER (WHERE m >= (es // 5) * 5 + 600 + 61) / count(*) AS late_share
FROM ({_JUDGED_SQL}) WHERE method = 'GET' GROUP BY url
"""

TOP_URLS_ANY_PERIOD_SQL = f"""
WITH hourly AS (
  SELECT es // 3600 AS hour, url, count(*) AS cnt FROM ({REQUESTS_SQL}) WHERE method = 'GET' GROUP BY ALL),
kept AS (
  SELECT * FROM hourly QUALIFY row_number() OVER (PARTITION BY hour ORDER BY cnt DESC, url) <= 1000),
daily AS (
  SELECT CAST(make_timestamp(hour // 24 * 86400 * 1000000) AS DATE) AS day, url, sum(cnt)::BIGINT AS cnt
  FROM kept GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, url) AS rank, url, cnt
FROM daily QUALIFY rank <= 5
"""

REFERENCE_SQL = {
    "ingest_access_log": INGEST_ACCESS_LOG_SQL,
    "url_view_counts": URL_VIEW_COUNTS_SQL,
    "hot_urls": HOT_URLS_SQL,
    "hot_url_report": HOT_URL_REPORT_SQL,
    "url_counts_with_lateness": URL_COUNTS_WITH_LATENESS_SQL,
    "late_events": LATE_EVENTS_SQL,
    "late_share_by_url": LATE_SHARE_BY_URL_SQL,
    "top_urls_any_period": TOP_URLS_ANY_PERIOD_SQL,
}
