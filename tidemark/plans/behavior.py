"""Reports over the behaviour log: hot items, page views and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import paths, traffic
from tidemark.sources.tables import behavior_events


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item over one-hour windows sliding by five minutes."""
    return traffic.item_view_counts(behavior_events(spark, data_dir))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items of every one-hour window sliding by five minutes."""
    return traffic.hot_items(behavior_events(spark, data_dir))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items of each category and one-hour window sliding by five minutes."""
    return traffic.hot_items_by_category(behavior_events(spark, data_dir))


def recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer, the five items not yet bought that go best with the buyer's purchases."""
    return traffic.recommended_items(behavior_events(spark, data_dir))


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that many buyers looked through, in this order, before they bought."""
    return paths.purchase_paths(behavior_events(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first visit, how many of its users come back on each later day."""
    return traffic.visitor_retention(behavior_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items that most buyers of an item also bought."""
    return traffic.bought_together(behavior_events(spark, data_dir))


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's hot-item ranking as one text block."""
    return traffic.item_leaderboard(traffic.hot_items(behavior_events(spark, data_dir)))


def hot_item_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, how high and over what span each item reaches the top five."""
    return traffic.hot_item_appearances(traffic.hot_items(behavior_events(spark, data_dir)))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour."""
    return traffic.page_views(behavior_events(spark, data_dir))


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour, counted in two stages over four salts."""
    return traffic.page_views_salted(behavior_events(spark, data_dir))


def page_views_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: page views, distinct viewers and views per viewer."""
    return traffic.page_views_per_visitor(behavior_events(spark, data_dir))


def behavior_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, events of each exact behaviour value (dirty values and null included)."""
    return traffic.behavior_counts(behavior_events(spark, data_dir))


def behavior_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, distinct viewers, carters, favourers and buyers, and the share
    of viewers who bought."""
    return traffic.behavior_funnel(behavior_events(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per UTC hour, all behaviours."""
    return traffic.unique_visitors(behavior_events(spark, data_dir))


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per UTC hour."""
    return traffic.unique_visitors_approx(behavior_events(spark, data_dir))


def unique_visitors_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per hour as distinct bits of a one-hash bitmap of 2^29 bits."""
    return traffic.unique_visitors_hashed(behavior_events(spark, data_dir))


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every event, the bitmap visitor estimate of its hour so far."""
    return traffic.unique_visitors_running(behavior_events(spark, data_dir))


def visitor_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, exact against bitmap visitor counts and the difference."""
    return traffic.visitor_estimate_error(behavior_events(spark, data_dir))


def visitor_bit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's bitmap bit and how many other users share it."""
    return traffic.visitor_bit_positions(behavior_events(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what each report returns, over the
# feeds registered as views under their own names. Tests compare the reports
# with these on small data.

_TS = "make_timestamp({0} * 1000000)"
# Polynomial hash of the decimal text of user_id, mod 2^32, then mod 2^29.
_BIT = ("list_reduce(list_transform(str_split(CAST(user_id AS VARCHAR), ''), "
        "lambda c: ascii(c)::BIGINT), lambda h, c: (h * 31 + c) % 4294967296) % 536870912")

ITEM_VIEW_COUNTS_SQL = """
SELECT item_id, make_timestamp((epoch_s // 300 + k) * 300 * 1000000) AS window_end,
       count(*) AS cnt
FROM behavior_log CROSS JOIN range(1, 13) AS r(k)
WHERE behavior = 'pv'
GROUP BY ALL
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM ({ITEM_VIEW_COUNTS_SQL}))
WHERE rank <= 5
"""

LEADERBOARD_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg(rank || '. item ' || item_id || ': ' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""

HOT_ITEM_APPEARANCES_SQL = f"""
SELECT item_id, count(*) AS windows, min(rank)::INTEGER AS best_rank,
       min(window_end) AS first_end, max(window_end) AS last_end, max(cnt) AS views
FROM ({HOT_ITEMS_SQL}) GROUP BY item_id
"""

PAGE_VIEWS_SQL = f"""
SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(*) AS pv
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""

PAGE_VIEWS_PER_VISITOR_SQL = f"""
SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS visitors, count(*) / count(DISTINCT user_id) AS views_per_visitor
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""

BEHAVIOR_COUNTS_HOURLY_SQL = f"""
SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end, behavior, count(*) AS cnt
FROM behavior_log GROUP BY ALL
"""

BEHAVIOR_FUNNEL_HOURLY_SQL = f"""
SELECT window_end, viewers, carters, favers, buyers,
       CASE WHEN viewers > 0 THEN buyers / viewers END AS view_to_buy
FROM (
  SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS favers,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL)
"""

UNIQUE_VISITORS_SQL = f"""
SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end,
       count(DISTINCT user_id) AS uv
FROM behavior_log GROUP BY ALL
"""

UNIQUE_VISITORS_HASHED_SQL = f"""
SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end,
       count(DISTINCT {_BIT}) AS uv
FROM behavior_log GROUP BY ALL
"""

VISITOR_ESTIMATE_ERROR_SQL = f"""
SELECT window_end, exact_uv, hashed_uv, exact_uv - hashed_uv AS missed FROM (
  SELECT {_TS.format("(epoch_s // 3600 + 1) * 3600")} AS window_end,
         count(DISTINCT user_id) AS exact_uv, count(DISTINCT {_BIT}) AS hashed_uv
  FROM behavior_log GROUP BY ALL)
"""

VISITOR_BIT_POSITIONS_SQL = f"""
SELECT user_id, bit, count(*) OVER (PARTITION BY bit) - 1 AS collisions FROM (
  SELECT user_id, {_BIT} AS bit FROM (SELECT DISTINCT user_id FROM behavior_log))
"""

UNIQUE_VISITORS_RUNNING_SQL = f"""
WITH r AS (
  SELECT seq, epoch_s, epoch_s // 3600 AS hr, {_BIT} AS bit FROM behavior_log),
firsts AS (
  SELECT hr, epoch_s, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY hr, bit ORDER BY epoch_s, seq) AS n FROM r)
  WHERE n = 1),
marked AS (
  SELECT hr, epoch_s, seq, 0 AS is_first FROM r
  UNION ALL SELECT hr, epoch_s, seq, 1 FROM firsts)
SELECT seq, window_end, uv_so_far FROM (
  SELECT seq, is_first, {_TS.format("(hr + 1) * 3600")} AS window_end,
         sum(is_first) OVER (PARTITION BY hr ORDER BY epoch_s, seq, is_first DESC
                             ROWS UNBOUNDED PRECEDING)::BIGINT AS uv_so_far
  FROM marked)
WHERE is_first = 0
"""

REFERENCE_SQL = {
    "item_view_counts": ITEM_VIEW_COUNTS_SQL,
    "hot_items": HOT_ITEMS_SQL,
    "leaderboard_report": LEADERBOARD_REPORT_SQL,
    "hot_item_appearances": HOT_ITEM_APPEARANCES_SQL,
    "page_views": PAGE_VIEWS_SQL,
    "page_views_salted": PAGE_VIEWS_SQL,
    "page_views_per_visitor": PAGE_VIEWS_PER_VISITOR_SQL,
    "behavior_counts_hourly": BEHAVIOR_COUNTS_HOURLY_SQL,
    "behavior_funnel_hourly": BEHAVIOR_FUNNEL_HOURLY_SQL,
    "unique_visitors": UNIQUE_VISITORS_SQL,
    "unique_visitors_hashed": UNIQUE_VISITORS_HASHED_SQL,
    "visitor_estimate_error": VISITOR_ESTIMATE_ERROR_SQL,
    "visitor_bit_positions": VISITOR_BIT_POSITIONS_SQL,
    "unique_visitors_running": UNIQUE_VISITORS_RUNNING_SQL,
}


HOT_ITEMS_BY_CATEGORY_SQL = """
SELECT window_end, category_id, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS rank
  FROM (SELECT category_id, item_id, make_timestamp((epoch_s // 300 + k) * 300 * 1000000) AS window_end,
               count(*) AS cnt
        FROM behavior_log CROSS JOIN range(1, 13) AS r(k) WHERE behavior = 'pv' GROUP BY ALL))
WHERE rank <= 5
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, epoch_s // 86400 AS d FROM behavior_log),
c AS (SELECT user_id, d, min(d) OVER (PARTITION BY user_id) AS f FROM a),
n AS (SELECT f, count(DISTINCT user_id) AS users FROM c GROUP BY f)
SELECT CAST(make_timestamp(f * 86400 * 1000000) AS DATE) AS cohort_day, CAST(d - f AS INTEGER) AS days_later,
       count(*) AS active_users, any_value(users) AS cohort_users,
       count(*) / CAST(any_value(users) AS DOUBLE) AS retention
FROM c JOIN n USING (f) GROUP BY f, d
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy')
SELECT item_id, rank, other_item_id, buyers FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank
  FROM (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers
        FROM b AS x JOIN b AS y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL))
WHERE rank <= 5
"""

RECOMMENDED_ITEMS_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy'),
scores AS (
  SELECT user_id, other_item_id AS item_id, sum(buyers)::BIGINT AS score
  FROM bought JOIN ({BOUGHT_TOGETHER_SQL}) USING (item_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank, item_id, score
FROM scores ANTI JOIN bought USING (user_id, item_id) QUALIFY rank <= 5
"""

PURCHASE_PATHS_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) seq, user_id, category_id, behavior, epoch_s FROM behavior_log),
o AS (
  SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) > 1800, true) AS opens
  FROM b),
v AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS visit FROM o),
n AS (
  SELECT user_id, visit, category_id AS c, behavior,
         row_number() OVER (PARTITION BY user_id, visit ORDER BY epoch_s, seq) AS step FROM v),
p AS (
  SELECT user_id, visit, c, step FROM n
  JOIN (SELECT user_id, visit, min(step) AS bought FROM n WHERE behavior = 'buy' GROUP BY ALL) USING (user_id, visit)
  WHERE step < bought AND c IS NOT NULL),
found AS (
  SELECT DISTINCT user_id, visit, c::VARCHAR AS pattern, 1 AS length FROM p
  UNION ALL SELECT DISTINCT x.user_id, x.visit, x.c || '>' || y.c, 2
  FROM p AS x JOIN p AS y ON x.user_id = y.user_id AND x.visit = y.visit AND x.step < y.step
  UNION ALL SELECT DISTINCT x.user_id, x.visit, x.c || '>' || y.c || '>' || z.c, 3
  FROM p AS x JOIN p AS y ON x.user_id = y.user_id AND x.visit = y.visit AND x.step < y.step
  JOIN p AS z ON x.user_id = z.user_id AND x.visit = z.visit AND y.step < z.step),
total AS (SELECT count(*) AS visits FROM (SELECT DISTINCT user_id, visit FROM p))
SELECT pattern, length, count(*) AS sessions, count(*) / any_value(visits) AS share
FROM found CROSS JOIN total GROUP BY pattern, length
HAVING count(*) >= 2 AND count(*) / any_value(visits) >= 0.01
"""

REFERENCE_SQL |= {
    "purchase_paths": PURCHASE_PATHS_SQL,
    "recommended_items": RECOMMENDED_ITEMS_SQL,
    "hot_items_by_category": HOT_ITEMS_BY_CATEGORY_SQL,
    "visitor_retention": VISITOR_RETENTION_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
}
