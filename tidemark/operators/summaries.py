"""Reports answered from small summaries that merge: payment delays, shared audiences and top URLs.

A summary has a bounded size however many rows it stands for. Kept as a table per hour or
day, summaries answer questions about any span of time without reading the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_micros, floor_div
from tidemark.operators.marketing import not_uninstall
from tidemark.operators.ranking import top_n
from tidemark.operators.weblog import is_get

#: Quantile sketches of this size are off by less than half a percent of the ranks.
_DELAY_SIZE = 800
#: Sketches of 2**14 users are off by less than one percent in two of three cases.
_USER_BITS = 14
#: URLs kept per hour. A URL left out has at most one in 1,001 of the hour's requests.
_URLS_PER_HOUR = 1000


def payment_delays(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per order that was created and then paid: order_id, pay_ts, pay_channel, delay_s.

    The delay runs from the first 'create' to the first 'pay' after it, in whole seconds.
    ``pay_channel`` is that of the transaction's first receipt, null if there is none.
    """
    created = (orders.where("event_type = 'create'").groupBy("order_id")
               .agg(F.min(F.struct("ts", "seq")).alias("created")))
    paid = (orders.where("event_type = 'pay'").join(created, "order_id")
            .where(F.struct("ts", "seq") > F.col("created"))
            .groupBy("order_id").agg(F.min("created.ts").alias("created_ts"), F.min(F.struct("ts", "seq", "tx_id")).alias("pay")))
    channel = receipts.where("tx_id != ''").groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "pay_channel")).alias("receipt"))
    delay = F.floor((F.unix_micros("pay.ts") - F.unix_micros("created_ts")) / 1_000_000).cast("long")
    return (paid.withColumn("tx_id", F.col("pay.tx_id")).join(channel, "tx_id", "left")
            .select("order_id", F.col("pay.ts").alias("pay_ts"), "receipt.pay_channel", delay.alias("delay_s")))


def delay_summaries(delays: DataFrame) -> DataFrame:
    """One summary per hour of payment and channel: hour_start, pay_channel, payments, delays."""
    return (delays.groupBy(F.date_trunc("hour", "pay_ts").alias("hour_start"), "pay_channel")
            .agg(F.count("*").alias("payments"), F.kll_sketch_agg_bigint("delay_s", _DELAY_SIZE).alias("delays")))


def delay_percentiles(summaries: DataFrame, *by: str) -> DataFrame:
    """Median, 90th and 99th percentile of the summaries' delays for each group of ``by``."""
    merged = summaries.groupBy(*by).agg(F.sum("payments").alias("payments"),
                                        F.kll_merge_agg_bigint("delays", _DELAY_SIZE).alias("delays"))
    return merged.select(*by, "payments", *(
        F.kll_sketch_get_quantile_bigint("delays", F.lit(q / 100).cast("double")).alias(f"p{q}_s") for q in (50, 90, 99)))


def audience_summaries(events: DataFrame) -> DataFrame:
    """One summary of the users per marketing channel and UTC day, uninstalls aside: channel, day, users."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    return (events.where(not_uninstall()).groupBy("channel", day.alias("day"))
            .agg(F.theta_sketch_agg("user_id", _USER_BITS).alias("users")))


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """For every two channels of the summaries, the estimated users of both and of either:
    channel_a, channel_b, shared, either."""
    whole = summaries.groupBy("channel").agg(F.theta_union_agg("users", _USER_BITS).alias("users"))
    names = summaries.agg(F.array_sort(F.collect_set("channel"))).scalar()
    first = whole.select(F.col("channel").alias("channel_a"), F.col("users").alias("users_a"), names.alias("names"))
    pairs = first.select("channel_a", "users_a", F.explode(F.filter("names", lambda n: n > F.col("channel_a"))).alias("channel_b"))
    return pairs.join(whole.withColumnRenamed("channel", "channel_b"), "channel_b").select(
        "channel_a", "channel_b", F.theta_sketch_estimate(F.theta_intersection("users_a", "users")).cast("double").alias("shared"),
        F.theta_sketch_estimate(F.theta_union("users_a", "users", _USER_BITS)).cast("double").alias("either"))


def url_summaries(requests: DataFrame) -> DataFrame:
    """The most requested URLs of each UTC hour: hour (since the epoch), url, cnt. GET requests count.

    An hour gives at most 1,000 rows. Summed over any hours, a URL's count is too low by less than
    0.1 % of their requests, and exact if no hour had more URLs.
    """
    hour = floor_div(epoch_micros("ts"), 3_600_000_000)
    counts = requests.where(is_get()).groupBy(hour.alias("hour"), "url").agg(F.count("*").alias("cnt"))
    return top_n(counts, [F.col("cnt").desc(), F.col("url")], _URLS_PER_HOUR, by="hour").drop("rank")


def top_urls(summaries: DataFrame, hours: int = 24, n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs of each period of ``hours`` hours since the epoch:
    period_start, rank, url, cnt. For one span of hours, keep only its summaries first."""
    start = F.timestamp_seconds(floor_div(F.col("hour"), hours) * (hours * 3600))
    counts = summaries.groupBy(start.alias("period_start"), "url").agg(F.sum("cnt").alias("cnt"))
    ranked = top_n(counts, [F.col("cnt").desc(), F.col("url")], n, by="period_start")
    return ranked.select("period_start", "rank", "url", "cnt")
