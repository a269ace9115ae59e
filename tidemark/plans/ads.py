"""Reports over ad clicks and marketing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import marketing, summaries
from tidemark.sources.tables import ad_clicks, behavior_events, market_events


def filter_click_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks within a user's daily quota of 99 per advert (days at UTC+8)."""
    return marketing.filter_click_fraud(ad_clicks(spark, data_dir))


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per user, advert and day that goes over the quota."""
    return marketing.click_blacklist(ad_clicks(spark, data_dir))


def fraud_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advert and day: clicks, passed, dropped and blacklisted users."""
    return marketing.fraud_click_share(ad_clicks(spark, data_dir))


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota-passing clicks per province over one-hour windows sliding by five seconds."""
    return marketing.ad_clicks_by_province(ad_clicks(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the channel of the buyer's latest marketing contact before it."""
    return marketing.purchase_attribution(behavior_events(spark, data_dir), market_events(spark, data_dir))


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users each two marketing channels share."""
    return summaries.audience_overlap(summaries.audience_summaries(market_events(spark, data_dir)))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five provinces with most passing clicks in every window."""
    return marketing.top_provinces(ad_clicks(spark, data_dir))


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events other than uninstalls per channel and behaviour, sliding windows."""
    return marketing.channel_behavior_counts(market_events(spark, data_dir))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest (channel, behaviour) pairs in every window."""
    return marketing.top_channels(market_events(spark, data_dir))


# Reference SQL (DuckDB dialect) over the feeds registered as views under their
# own names. Tests compare the reports with these on small data.

_NUMBERED_SQL = """
SELECT *, make_timestamp((epoch_s + 28800) * 1000000)::DATE AS day,
       make_timestamp(epoch_s * 1000000) AS ts,
       row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400
                          ORDER BY epoch_s, seq) AS n
FROM ad_clicks
"""

FILTER_CLICK_FRAUD_SQL = f"""
SELECT seq, user_id, ad_id, province, city, ts FROM ({_NUMBERED_SQL}) WHERE n <= 99
"""

CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, day, ts,
       printf('user %d clicked ad %d more than %d times in one day and is blacklisted for it',
              user_id, ad_id, 99) AS message
FROM ({_NUMBERED_SQL}) WHERE n = 100
"""

FRAUD_CLICK_SHARE_SQL = f"""
SELECT ad_id, day, count(*) AS clicks, count(*) FILTER (WHERE n <= 99) AS passed,
       count(*) FILTER (WHERE n > 99) AS dropped,
       count(DISTINCT user_id) FILTER (WHERE n = 100) AS warned_users
FROM ({_NUMBERED_SQL}) GROUP BY ad_id, day
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT province, make_timestamp((epoch_s // 5 + k) * 5 * 1000000) AS window_end,
       count(*) AS cnt
FROM ({_NUMBERED_SQL}) CROSS JOIN range(1, 721) AS r(k)
WHERE n <= 99 GROUP BY ALL
"""

TOP_PROVINCES_SQL = f"""
SELECT window_end, rank, province, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, province) AS rank
  FROM ({AD_CLICKS_BY_PROVINCE_SQL}))
WHERE rank <= 5
"""

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, make_timestamp((epoch_ms // 5000 + k) * 5000 * 1000) AS window_end,
       count(*) AS cnt
FROM market_events CROSS JOIN range(1, 721) AS r(k)
WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY ALL
"""

TOP_CHANNELS_SQL = f"""
SELECT window_end, rank, channel, behavior, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end
                               ORDER BY cnt DESC, channel, behavior NULLS LAST) AS rank
  FROM ({CHANNEL_BEHAVIOR_COUNTS_SQL}))
WHERE rank <= 5
"""

REFERENCE_SQL = {
    "filter_click_fraud": FILTER_CLICK_FRAUD_SQL,
    "click_blacklist": CLICK_BLACKLIST_SQL,
    "fraud_click_share": FRAUD_CLICK_SHARE_SQL,
    "ad_clicks_by_province": AD_CLICKS_BY_PROVINCE_SQL,
    "top_provinces": TOP_PROVINCES_SQL,
    "channel_behavior_counts": CHANNEL_BEHAVIOR_COUNTS_SQL,
    "top_channels": TOP_CHANNELS_SQL,
}


PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT seq, user_id, item_id, epoch_s FROM behavior_log WHERE behavior = 'buy'),
c AS (SELECT DISTINCT seq AS contact_seq, user_id, channel, epoch_ms FROM market_events
      WHERE behavior IS DISTINCT FROM 'UNINSTALL')
SELECT b.seq, b.user_id, b.item_id, make_timestamp(b.epoch_s * 1000000) AS ts, channel,
       make_timestamp(epoch_ms * 1000) AS contact_ts
FROM b LEFT JOIN c ON b.user_id = c.user_id AND c.epoch_ms <= b.epoch_s * 1000
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY epoch_ms DESC NULLS LAST, contact_seq DESC) = 1
"""

REFERENCE_SQL |= {"purchase_attribution": PURCHASE_ATTRIBUTION_SQL}
