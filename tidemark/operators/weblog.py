"""Requests from the web-server log: URL counts, hot URLs and late lines.

Inputs are parsed requests (see ``sources.parse_access_log``) with ``seq``,
``ts``, ``method`` and ``url``. A request counts when its method is exactly
``'GET'``; the URL is grouped by its exact text.

Lateness follows a watermark that trails the latest event time seen by
``delay`` and lets a window accept rows for ``lateness`` more. A line is refused
by the window ending at e when a line that arrived before it (smaller seq, any
method) has ts >= e + delay + lateness; with the defaults, e + 61 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import epoch_micros, floor_div
from tidemark.operators.ordering import with_latest_before
from tidemark.operators.ranking import leaderboard_text, top_n
from tidemark.operators.windows import range_count, sliding_count, window_positions

def is_get(method: str = "method"):
    return F.coalesce(F.col(method) == F.lit("GET"), F.lit(False))


def url_view_counts(requests: DataFrame, size: str = "10 minutes",
                    slide: str = "5 seconds") -> DataFrame:
    """GET requests per URL and sliding window: url, window_end, cnt."""
    return sliding_count(requests.where(is_get()), ["url"], size, slide)


def hot_urls(requests: DataFrame, n: int = 5, size: str = "10 minutes",
             slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` URLs per window, ties by URL code points: window_end, rank, url, cnt."""
    ranked = top_n(url_view_counts(requests, size, slide),
                   [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "rank", "url", "cnt")


def url_leaderboard(hot: DataFrame) -> DataFrame:
    """One text block per window of a hot-URL ranking: window_end, report."""
    line = F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("url"), F.lit(": "),
                    F.col("cnt").cast("string"))
    return leaderboard_text(hot, line)


def _refusal_margin(delay: str, lateness: str) -> int:
    return to_micros(delay) + to_micros(lateness)


def url_counts_with_lateness(requests: DataFrame, size: str = "10 minutes",
                             slide: str = "5 seconds", delay: str = "1 second",
                             lateness: str = "60 seconds",
                             judged: DataFrame | None = None) -> DataFrame:
    """GET counts per URL and window, where a late line still counts in the
    windows that are open when it arrives: url, window_end, cnt.

    ``judged`` may pass requests that already carry ``latest_before``.
    """
    slide_us = to_micros(slide)
    margin = _refusal_margin(delay, lateness)
    rows = judged if judged is not None else with_latest_before(requests)
    gets = rows.where(is_get())
    first, last = window_positions("ts", size, slide)
    m = epoch_micros("latest_before")
    # Smallest window-end position e with e * slide + margin > m.
    open_from = floor_div(m - F.lit(margin), slide_us) + 1
    first = F.when(F.col("latest_before").isNull(), first).otherwise(F.greatest(first, open_from))
    return range_count(gets, ["url"], first, last, slide_us)


def late_events(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
                delay: str = "1 second", lateness: str = "60 seconds",
                judged: DataFrame | None = None) -> DataFrame:
    """GET lines refused by every window they fall in: seq, ts, url, latest_before."""
    slide_us, size_us = to_micros(slide), to_micros(size)
    margin = _refusal_margin(delay, lateness)
    rows = judged if judged is not None else with_latest_before(requests)
    us = epoch_micros("ts")
    last_end = us - F.pmod(us, F.lit(slide_us)) + F.lit(size_us)
    return (rows.where(is_get() & (epoch_micros("latest_before") >= last_end + F.lit(margin)))
            .select("seq", "ts", "url", "latest_before"))


def late_share_by_url(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
                      delay: str = "1 second", lateness: str = "60 seconds") -> DataFrame:
    """Per URL: get_lines, late_lines and late_share = late_lines / get_lines."""
    slide_us, size_us = to_micros(slide), to_micros(size)
    margin = _refusal_margin(delay, lateness)
    rows = with_latest_before(requests).where(is_get())
    us = epoch_micros("ts")
    last_end = us - F.pmod(us, F.lit(slide_us)) + F.lit(size_us)
    late = F.coalesce(epoch_micros("latest_before") >= last_end + F.lit(margin), F.lit(False))
    return (rows.groupBy("url")
            .agg(F.count(F.lit(1)).alias("get_lines"),
                 F.count(F.when(late, F.lit(1))).alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("get_lines")))
