"""Counting over tumbling and sliding event-time windows.

All windows are epoch-aligned and half-open, [start, start + size), and are
reported by their end. Three plans are used, picked by the number of windows a
row falls in (size / slide):

* tumbling windows: one group-by on the window end, computed with integer
  arithmetic on epoch microseconds;
* a few windows per row (up to ``EXPAND_LIMIT``): Spark's ``window`` function,
  which expands each row once per window and aggregates map-side;
* many windows per row (a 1 hour window sliding by 5 s puts a row in 720
  windows): panes. Each row adds +1 at the first window end it belongs to and
  -1 just after the last; deltas are summed per key and position (a partial
  aggregate before the shuffle), a running sum per key gives the count at every
  position, and only runs of positive counts are expanded into rows. Work grows
  with the output, not with rows times windows ("No Pane, No Gain", Li et al.,
  SIGMOD Record 2005). The window over one key holds at most two rows per pane,
  so it is bounded by the time span, not by how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import epoch_micros, floor_div

EXPAND_LIMIT = 4


def _cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def tumbling_count(df: DataFrame, keys: Sequence[str], size: str | int = "1 hour",
                   ts: str = "ts", out: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window: keys..., window_end, out."""
    size_us = to_micros(size)
    us = epoch_micros(ts)
    end = F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(size_us))
    return (df.select(*_cols(keys), end.alias("window_end"))
            .groupBy(*keys, "window_end").agg(F.count(F.lit(1)).alias(out)))


def window_positions(ts: str | Column, size: str | int, slide: str | int) -> tuple[Column, Column]:
    """First and last window-end positions (window end = position * slide) holding ts."""
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    pane = floor_div(epoch_micros(ts), slide_us)
    return pane + 1, pane + size_us // slide_us


def window_edges(df: DataFrame, keys: Sequence[str], first: Column, last: Column) -> DataFrame:
    """Where counts per key change: keys..., pos, d, with at most one row per key and position.

    Each row covers the window-end positions ``first .. last`` (inclusive); rows with
    ``first > last`` count nowhere. The count at a position is the sum of ``d`` up to it, so
    edges of several inputs can be added up.
    """
    one = F.lit(1).cast("long")
    return (df.select(*_cols(keys), first.alias("_first"), last.alias("_last"))
            .where(F.col("_first") <= F.col("_last"))
            .select(*_cols(keys), F.explode(F.array(
                F.struct(F.col("_first").alias("pos"), one.alias("d")),
                F.struct((F.col("_last") + 1).alias("pos"), (-one).alias("d")))).alias("x"))
            .select(*_cols(keys), "x.pos", "x.d")
            .groupBy(*keys, "pos").agg(F.sum("d").alias("d")))


def counts_from_edges(edges: DataFrame, keys: Sequence[str], slide: str | int, out: str = "cnt",
                      until: int | None = None) -> DataFrame:
    """Every positive count that ``edges`` describe: keys..., window_end, out.

    ``until`` ends the last run of each key at that position, for edges that were cut there.
    """
    order = Window.partitionBy(*keys).orderBy("pos")
    following = F.lead("pos").over(order)
    runs = edges.select(
        *_cols(keys), "pos",
        F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("c"),
        (following if until is None else F.coalesce(following, F.lit(until + 1))).alias("nxt"))
    end = F.timestamp_micros(F.col("e") * F.lit(to_micros(slide)))
    return (runs.where((F.col("c") > 0) & F.col("nxt").isNotNull())
            .select(*_cols(keys), F.explode(F.sequence(F.col("pos"), F.col("nxt") - 1)).alias("e"),
                    F.col("c"))
            .select(*_cols(keys), end.alias("window_end"), F.col("c").alias(out)))


def range_count(df: DataFrame, keys: Sequence[str], first: Column, last: Column,
                slide: str | int, out: str = "cnt") -> DataFrame:
    """Count rows per key and window end when each row covers window-end positions
    ``first .. last`` (inclusive; window end = position * slide).

    Returns keys..., window_end, out for every position with a positive count.
    """
    return counts_from_edges(window_edges(df, keys, first, last), keys, slide, out)


def sliding_count(df: DataFrame, keys: Sequence[str], size: str | int, slide: str | int,
                  ts: str = "ts", out: str = "cnt", method: str = "auto") -> DataFrame:
    """Rows per key and sliding window: keys..., window_end, out.

    ``method`` is 'expand' (Spark's window function), 'panes' (the running-sum
    rewrite) or 'auto', which uses panes above ``EXPAND_LIMIT`` windows per row.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us == slide_us:
        return tumbling_count(df, keys, size_us, ts, out)
    ratio = size_us // slide_us
    if method == "auto":
        method = "panes" if ratio > EXPAND_LIMIT else "expand"
    if method == "expand":
        win = F.window(F.col(ts), f"{size_us} microseconds", f"{slide_us} microseconds")
        return (df.groupBy(win.alias("w"), *keys).agg(F.count(F.lit(1)).alias(out))
                .select(*_cols(keys), F.col("w.end").alias("window_end"), F.col(out)))
    first, last = window_positions(ts, size_us, slide_us)
    return range_count(df, keys, first, last, slide_us, out=out)
