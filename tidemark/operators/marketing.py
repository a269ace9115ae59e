"""Advertising and marketing: click quotas, blacklist warnings, channel and
province counts.

Click quotas are per user, advert and calendar day in zone ``tz`` (UTC+8 by
default, so days change at 16:00 UTC). Clicks of a (user, ad, day) are numbered
1, 2, ... in (ts, seq) order; click i passes when i = 1 or i < max_clicks, and the
click numbered max(max_clicks, 2) raises the day's one warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import local_day
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import sliding_count

QUOTA_KEYS = ["user_id", "ad_id", "day"]


def _numbered(clicks: DataFrame, limit: int, tz: str) -> DataFrame:
    """Clicks numbered within (user, ad, day), keeping numbers up to ``limit``.

    The ``rank <= limit`` filter becomes a WindowGroupLimit: each task keeps
    at most ``limit`` rows per key before the shuffle, so a user flooding one
    advert never moves more than that per task.
    """
    order = Window.partitionBy(*QUOTA_KEYS).orderBy("ts", "seq")
    return (clicks.withColumn("day", local_day("ts", tz))
            .withColumn("click_no", F.row_number().over(order))
            .where(F.col("click_no") <= limit))


def passing_limit(max_clicks: int) -> int:
    return max(1, max_clicks - 1)


def warning_number(max_clicks: int) -> int:
    return max(max_clicks, 2)


def filter_click_fraud(clicks: DataFrame, max_clicks: int = 100, tz: str = "+08:00") -> DataFrame:
    """Clicks within the daily quota: seq, user_id, ad_id, province, city, ts."""
    return (_numbered(clicks, passing_limit(max_clicks), tz)
            .select("seq", "user_id", "ad_id", "province", "city", "ts"))


def click_blacklist(clicks: DataFrame, max_clicks: int = 100, tz: str = "+08:00") -> DataFrame:
    """One warning per (user, ad, day) over quota, at its first dropped click:
    user_id, ad_id, day, ts, message."""
    k = warning_number(max_clicks)
    numbered = _numbered(clicks, k, tz).where(F.col("click_no") == k)
    message = F.format_string(
        "user %d clicked ad %d more than %d times in one day and is blacklisted for it",
        F.col("user_id"), F.col("ad_id"), F.lit(passing_limit(max_clicks)))
    return numbered.select("user_id", "ad_id", "day", "ts", message.alias("message"))


def fraud_click_share(clicks: DataFrame, max_clicks: int = 100, tz: str = "+08:00") -> DataFrame:
    """Per advert and day: clicks, passed, dropped and warned_users.

    Computed from per-(user, ad, day) click counts alone: a key with c clicks
    passes min(c, quota) of them and is warned when c reaches the warning
    number. Two aggregations, no ordering.
    """
    per_user = (clicks.withColumn("day", local_day("ts", tz))
                .groupBy(*QUOTA_KEYS).agg(F.count(F.lit(1)).alias("c")))
    return (per_user.groupBy("ad_id", "day")
            .agg(F.sum("c").alias("clicks"),
                 F.sum(F.least(F.col("c"), F.lit(passing_limit(max_clicks)))).alias("passed"),
                 F.count(F.when(F.col("c") >= warning_number(max_clicks), F.lit(1)))
                 .alias("warned_users"))
            .select("ad_id", "day", F.col("clicks").cast("long"), F.col("passed").cast("long"),
                    (F.col("clicks") - F.col("passed")).cast("long").alias("dropped"),
                    "warned_users"))


def ad_clicks_by_province(clicks: DataFrame, max_clicks: int = 100, tz: str = "+08:00",
                          size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Quota-passing clicks per province and sliding window: province, window_end, cnt."""
    return sliding_count(filter_click_fraud(clicks, max_clicks, tz), ["province"], size, slide)


def top_provinces(clicks: DataFrame, n: int = 5, max_clicks: int = 100, tz: str = "+08:00",
                  size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` provinces per window: window_end, rank, province, cnt."""
    counts = ad_clicks_by_province(clicks, max_clicks, tz, size, slide)
    return (top_n(counts, [F.col("cnt").desc(), F.col("province").asc()], n)
            .select("window_end", "rank", "province", "cnt"))


def not_uninstall(behavior: str = "behavior"):
    """True unless the behaviour is exactly 'UNINSTALL'; a null passes."""
    return ~F.col(behavior).eqNullSafe(F.lit("UNINSTALL"))


def channel_behavior_counts(events: DataFrame, size: str = "1 hour",
                            slide: str = "5 seconds") -> DataFrame:
    """Events other than uninstalls per channel, behaviour and sliding window:
    channel, behavior, window_end, cnt."""
    return sliding_count(events.where(not_uninstall()), ["channel", "behavior"], size, slide)


def top_channels(events: DataFrame, n: int = 5, size: str = "1 hour",
                 slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` (channel, behavior) pairs per window: window_end, rank, channel, behavior, cnt."""
    counts = channel_behavior_counts(events, size, slide)
    order = [F.col("cnt").desc(), F.col("channel").asc(), F.col("behavior").asc_nulls_last()]
    return top_n(counts, order, n).select("window_end", "rank", "channel", "behavior", "cnt")


def purchase_attribution(behavior: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each purchase with the buyer's latest marketing contact at or before it:
    seq, user_id, item_id, ts, channel, contact_ts.

    Purchases and contacts of a user are put in one time order, and each purchase takes
    the last contact seen. They are cut into days: inside a day a window finds it, and
    the last contact of earlier days comes from one row per user and day. So a busy
    user's rows spread over tasks. Re-sent purchases count once.
    """
    bought = (behavior.where(F.col("behavior") == F.lit("buy")).select("seq", "user_id", "item_id", "ts")
              .dropDuplicates(["seq"]).withColumn("contact", F.lit(None).cast(
                  "struct<ts:timestamp,seq:bigint,channel:string>")))
    met = contacts.where(not_uninstall()).select(
        F.lit(None).cast("long").alias("seq"), "user_id", F.lit(None).cast("long").alias("item_id"), "ts",
        F.struct("ts", "seq", "channel").alias("contact"))
    rows = bought.unionByName(met).withColumn("_day", F.floor(F.unix_micros("ts") / 86_400_000_000))
    seen = Window.partitionBy("user_id", "_day").orderBy("ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("user_id", "_day").agg(F.max("contact").alias("_last"))
               .select("user_id", "_day", F.max("_last").over(earlier).alias("_carried")))
    credited = (rows.withColumn("_own", F.max("contact").over(seen)).where(F.col("seq").isNotNull())
                .join(carried, ["user_id", "_day"]).withColumn("to", F.coalesce("_own", "_carried")))
    return credited.select("seq", "user_id", "item_id", "ts", F.col("to.channel").alias("channel"),
                           F.col("to.ts").alias("contact_ts"))
