"""Windowed counts on streams, with lateness judged row by row in arrival order.

Each micro-batch is judged first: every row gets ``latest_before``, the largest
event time among rows that arrived before it (the job's high mark from earlier
batches, combined with a prefix maximum over the batch in ``seq`` order). A row
counts in a window [s, e) unless latest_before >= e + margin. A window closes once
the high mark reaches e + margin: no later row can be accepted by it, so its
count is final and is emitted exactly once.

The state holds no windows but the edges between them (``operators.windows``):
one row per key and pane where the key's count changes, however many windows
overlap there. What lies before the last closed window is summed into one row
per key that still counts in an open window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampType

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import epoch_micros, floor_div
from tidemark.operators.ordering import with_latest_before
from tidemark.operators.windows import counts_from_edges, range_count, window_edges, window_positions
from tidemark.streaming.engine import JobTables, Step


#: A window position beyond every event time.
_FAR = 1 << 60


def high_mark(high_us: int | None) -> Column | None:
    return None if high_us is None else F.timestamp_micros(F.lit(high_us))


def stamp_latest_before(batch: DataFrame, high_before: int | None) -> DataFrame:
    """Add latest_before to a micro-batch, continuing from earlier batches."""
    return with_latest_before(batch, carried=high_mark(high_before))


def accepted_positions(size: str, slide: str, margin_us: int) -> tuple[Column, Column]:
    """First and last window-end position that is still open for a judged row."""
    first, last = window_positions("ts", size, slide)
    open_from = floor_div(epoch_micros("latest_before") - F.lit(margin_us), to_micros(slide)) + 1
    return F.when(F.col("latest_before").isNull(), first).otherwise(F.greatest(first, open_from)), last


def edge_schema(key_types: dict[str, DataType]) -> StructType:
    return StructType([StructField(k, t) for k, t in key_types.items()]
                      + [StructField("pos", LongType()), StructField("d", LongType())])


def merge_edges(previous: DataFrame | None, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a batch's edges to those of the open windows (none on a job's first batch)."""
    if previous is None:
        return fresh
    return previous.unionByName(fresh).groupBy(*keys, "pos").agg(F.sum("d").alias("d"))


def last_closed(margin_us: int, high_us: int | None, slide: str) -> int:
    """Position of the last window that closes once events up to ``high_us`` were read."""
    return -_FAR if high_us is None else (high_us - margin_us) // to_micros(slide)


def open_edges(edges: DataFrame, keys: Sequence[str], closed: int) -> DataFrame:
    """The edges that windows after position ``closed`` need."""
    pos = F.greatest(F.col("pos"), F.lit(closed + 1))
    return (edges.select(*keys, pos.alias("pos"), "d").groupBy(*keys, "pos")
            .agg(F.sum("d").alias("d")).where("d != 0"))


def merge_counts(previous: DataFrame | None, partial: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add counts per key and window to earlier ones, if any."""
    if previous is None:
        return partial.select(*keys, "window_end", F.col("cnt").cast("long").alias("cnt"))
    return (previous.unionByName(partial).groupBy(*keys, "window_end")
            .agg(F.sum("cnt").cast("long").alias("cnt")))


def is_closed(margin_us: int, high_us: int | None) -> Column:
    if high_us is None:
        return F.lit(False)
    return epoch_micros("window_end") + F.lit(margin_us) <= F.lit(high_us)


def count_schema(key_types: dict[str, DataType]) -> StructType:
    return StructType([StructField(k, t) for k, t in key_types.items()]
                      + [StructField("window_end", TimestampType()), StructField("cnt", LongType())])


class ClosingWindowCounts(Step):
    """Count rows per key and window; emit each window once when it closes.

    ``rows`` selects what counts from a judged batch (filters, derived keys);
    ``emit`` turns closed counts into the job's output rows.
    """

    def __init__(self, key_types: dict[str, DataType], size: str, slide: str,
                 rows: Callable[[DataFrame], DataFrame], emit: Callable[[DataFrame], DataFrame],
                 out_schema: StructType, margin: str | int = 0):
        self.keys = list(key_types)
        self.state_schema = edge_schema(key_types)
        self.size, self.slide = size, slide
        self.rows, self.emit = rows, emit
        self.out_schema = out_schema
        self.margin_us = to_micros(margin)

    def _close(self, tables: JobTables, merged: DataFrame, batch_id: int, closed: int):
        merged = merged.persist()
        try:
            tables.write("open", batch_id, open_edges(merged, self.keys, closed))
            counts = counts_from_edges(merged.where(F.col("pos") <= closed), self.keys, self.slide, until=closed)
            tables.write("closed", batch_id, self.emit(counts))
        finally:
            merged.unpersist()

    def apply_judged(self, tables: JobTables, judged: DataFrame, batch_id: int,
                     prev_id: int | None, high_after: int | None) -> None:
        """Count an already judged batch (it carries latest_before)."""
        fresh = window_edges(self.rows(judged), self.keys,
                             *accepted_positions(self.size, self.slide, self.margin_us))
        previous = None if prev_id is None else tables.read_batch("open", prev_id, self.state_schema)
        self._close(tables, merge_edges(previous, fresh, self.keys), batch_id,
                    last_closed(self.margin_us, high_after, self.slide))

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        self.apply_judged(tables, stamp_latest_before(batch, high_before), batch_id, prev_id,
                          high_after)

    def finish(self, tables, batch_id, prev_id, high_before):
        previous = tables.read_batch("open", prev_id, self.state_schema)
        self._close(tables, previous, batch_id, _FAR)

    def result(self, tables):
        return tables.read_all("closed", self.out_schema).drop("batch_id")


def signed_counts(rows: DataFrame, keys: Sequence[str], size: str, slide: str, sign: int = 1) -> DataFrame:
    """What judged rows add to (or, with ``sign`` -1, take from) the windows that accept them."""
    found = range_count(rows, keys, *accepted_positions(size, slide, 0), slide)
    return found.select(*keys, "window_end", (F.col("cnt") * sign).cast("long").alias("cnt"))


class PublishedCounts:
    """A job's table of counts per key and window, brought up to date by each batch.

    The table is kept in one version per hour of ``window_end``: a batch reads and writes only
    the hours whose windows it changes, and the newest version of every hour is the table.
    """

    def __init__(self, key_types: dict[str, DataType], name: str = "counts"):
        self.keys, self.name = list(key_types), name
        self.schema = count_schema(key_types)
        self._parts = StructType([*self.schema.fields, StructField("hour", LongType())])

    def add(self, tables: JobTables, batch_id: int, changes: DataFrame) -> None:
        """Add ``changes``, which may be negative, to the table."""
        changes = changes.persist()
        hour = floor_div(epoch_micros("window_end"), to_micros("1 hour")).alias("hour")
        earlier = tables.read_parts(self.name, self._parts, "hour", batch_id, changes.select(hour).distinct())
        merged = merge_counts(earlier.drop("hour"), changes, self.keys).select("*", hour).persist()
        try:
            # Counts taken back to zero stay until they are read, or an hour without rows would keep its old version.
            tables.write_parts(self.name, batch_id, merged, "hour")
        finally:
            merged.unpersist()
            changes.unpersist()

    def read(self, tables: JobTables) -> DataFrame:
        return tables.read_parts(self.name, self._parts, "hour").drop("hour").where("cnt > 0")


class RunningWindowCounts(Step):
    """Count rows per key over sliding windows when nothing is refused as late.

    No window is ever final, so every batch publishes the windows it changes.
    """

    def __init__(self, key_types: dict[str, DataType], size: str, slide: str,
                 rows: Callable[[DataFrame], DataFrame]):
        self.size, self.slide, self.rows = size, slide, rows
        self.counts = PublishedCounts(key_types)

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        self.counts.add(tables, batch_id, range_count(
            self.rows(batch), self.counts.keys, *window_positions("ts", self.size, self.slide), self.slide))

    def result(self, tables):
        return self.counts.read(tables)


class DistinctPerWindow(Step):
    """Distinct values per tumbling window, as windows close or as they change.

    State is the set of distinct (window_end, value) pairs of open windows, so
    repeat visits and re-sent copies change nothing. With ``upsert`` the
    current count of every window a batch touched is written each batch (the
    running changelog); the result is the latest count per window. Otherwise a
    window's count is written once, when it closes.
    """

    def __init__(self, value: Callable[[DataFrame], Column], value_type: DataType,
                 size: str = "1 hour", upsert: bool = False, count_name: str = "uv"):
        self.value, self.size, self.upsert = value, size, upsert
        self.count_name = count_name
        self.state_schema = StructType([StructField("window_end", TimestampType()),
                                        StructField("v", value_type)])
        self.out_schema = StructType([StructField("window_end", TimestampType()),
                                      StructField(count_name, LongType())])

    def _counts(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("window_end").agg(F.count(F.lit(1)).alias(self.count_name))

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        size_us = to_micros(self.size)
        judged = stamp_latest_before(batch, high_before)
        us = epoch_micros("ts")
        end = F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(size_us))
        rows = judged.select(end.alias("window_end"), self.value(judged).alias("v"),
                             F.col("latest_before"))
        accepted = rows.where(F.col("latest_before").isNull()
                              | (F.col("latest_before") < F.col("window_end")))
        fresh = accepted.select("window_end", "v").distinct()
        previous = tables.read_batch("open", prev_id, self.state_schema)
        merged = previous.unionByName(fresh).distinct().persist()
        try:
            closed = is_closed(0, high_after)
            tables.write("open", batch_id, merged.where(~closed))
            if self.upsert:
                touched = fresh.select("window_end").distinct()
                tables.write("updates", batch_id,
                             self._counts(merged.join(touched, "window_end", "left_semi")))
            else:
                tables.write("closed", batch_id, self._counts(merged.where(closed)))
        finally:
            merged.unpersist()

    def finish(self, tables, batch_id, prev_id, high_before):
        if not self.upsert:
            previous = tables.read_batch("open", prev_id, self.state_schema)
            tables.write("closed", batch_id, self._counts(previous))

    def result(self, tables):
        if not self.upsert:
            return tables.read_all("closed", self.out_schema).drop("batch_id")
        return latest_per_key(tables.read_all("updates", self.out_schema), ["window_end"])

    def changelog(self, tables):
        return tables.read_all("updates", self.out_schema)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch that wrote each key (an upserted table's current view)."""
    latest = updates.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return updates.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")
