"""Arrival-order helpers: the latest event time seen before each row.

Feeds arrive out of event-time order; ``seq`` numbers rows in arrival order.
Lateness is judged against the largest event time among rows that arrived
earlier (smaller ``seq``). That is a running maximum over the whole table, which
must not run in one task. It is computed in two levels instead:

1. rows are cut into ranges of ``seq`` (buckets) of similar size;
2. each bucket's maximum is found by a partial aggregate, and a prefix maximum
   over the small bucket table gives the maximum of all earlier buckets;
3. inside a bucket a window ordered by ``seq`` gives the running maximum of the
   rows before; the two are combined.

The bucket table has at most ``max_buckets`` rows, so it is broadcast with a
size bound that holds by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div


def seq_bucket_width(df: DataFrame, seq: str = "seq", rows_per_bucket: int = 200_000,
                     min_buckets: int = 16, max_buckets: int = 1_000_000) -> tuple[int, int]:
    """(origin, width) of seq ranges holding about ``rows_per_bucket`` rows each.

    One aggregate pass brings back three numbers; nothing row-sized reaches the
    driver.
    """
    stats = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["lo"] is None:
        return 0, 1
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    buckets = max(min_buckets, min(max_buckets, math.ceil(n / rows_per_bucket)))
    return lo, max(1, math.ceil((hi - lo + 1) / buckets))


def with_latest_before(df: DataFrame, seq: str = "seq", ts: str = "ts",
                       out: str = "latest_before", carried: Column | None = None,
                       bucketing: tuple[int, int] | None = None) -> DataFrame:
    """Add ``out``: the largest ``ts`` among rows with a smaller ``seq`` (null if none).

    Copies that share a seq do not see each other. ``carried`` is an optional
    maximum from rows that arrived before this DataFrame (a previous
    micro-batch).
    """
    origin, width = bucketing or seq_bucket_width(df, seq)
    bucket = floor_div(F.col(seq) - F.lit(origin), width)
    tagged = df.withColumn("_bucket", bucket)
    maxima = tagged.groupBy("_bucket").agg(F.max(ts).alias("_bmax"))
    before = maxima.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy(F.col(seq)).rangeBetween(
        Window.unboundedPreceding, -1)
    parts = [F.col("_before"), F.max(ts).over(inside)]
    if carried is not None:
        parts.append(carried)
    return (tagged.join(F.broadcast(before), "_bucket", "left")
            .withColumn(out, F.greatest(*parts))
            .drop("_bucket", "_before"))
