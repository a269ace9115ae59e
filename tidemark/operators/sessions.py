"""Visits: each user's events, split where the user pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import epoch_micros, floor_div, utc_day

_COUNTS = ("events", "views", "purchases")


def session_parts(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits cut at midnight UTC: user_id, day, session_start, session_end, events, views, purchases.

    A day's parts depend on that day's events alone. Events are first grouped by the hour, so
    that a user with very many of them is spread over tasks.
    """
    # A session window ends its gap after the last event, exclusively; a pause of the gap still belongs.
    window = F.session_window("ts", f"{to_micros(gap) + 1} microseconds")
    kind = F.col("behavior")
    hours = (events.groupBy("user_id", floor_div(epoch_micros("ts"), to_micros("1 hour")).alias("hour"), window)
             .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                  F.count(F.lit(1)).alias("events"), F.count(F.when(kind == "pv", 1)).alias("views"),
                  F.count(F.when(kind == "buy", 1)).alias("purchases")))
    return merge_sessions(hours.withColumn("day", utc_day("session_start")), gap, "day")


def merge_sessions(parts: DataFrame, gap: str = "30 minutes", *within: str) -> DataFrame:
    """Join a user's parts of visits that overlap or lie at most ``gap`` apart, within equal ``within`` columns."""
    keys = ["user_id", *within]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    until = F.max(F.unix_micros("session_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("session_start") - F.col("until") > to_micros(gap), F.lit(True))
    return (parts.withColumn("until", until)
            .withColumn("visit", F.sum(opens.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "visit")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *(F.sum(c).alias(c) for c in _COUNTS))
            .drop("visit"))


def join_days(parts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Whole visits from the parts of all days, as :func:`session_parts` cuts them.

    Only parts at most ``gap`` away from midnight can go on in another day; no other part is shuffled.
    """
    day_us, gap_us = to_micros("1 day"), to_micros(gap)
    midnight = F.unix_date("day").cast("long") * day_us
    near = ((F.unix_micros("session_start") - midnight <= gap_us)
            | (midnight + day_us - F.unix_micros("session_end") <= gap_us))
    columns = ["user_id", "session_start", "session_end", *_COUNTS]
    return parts.where(~near).select(*columns).unionByName(merge_sessions(parts.where(near), gap).select(*columns))
