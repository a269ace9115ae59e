"""Checkpointed streaming jobs over the shop's feeds.

Each job reads its feed as a stream with the feed's fixed schema and keeps its
checkpoint, state and outputs below one work folder. ``run_*`` functions run
everything the source holds now (``availableNow``), close every window at the
end of the input and return the job's final output; run again with the same
work folder they resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.functions.durations import to_micros
from tidemark.functions.hashing import visitor_bit
from tidemark.functions.timecols import epoch_micros, local_day
from tidemark.operators.marketing import not_uninstall, passing_limit, warning_number
from tidemark.operators.orders import payments, settle_transactions
from tidemark.operators.ranking import top_n
from tidemark.operators.sessions import join_days, merge_sessions, session_parts
from tidemark.operators.traffic import is_page_view
from tidemark.operators.weblog import is_get
from tidemark.operators.windows import counts_from_edges, window_edges
from tidemark.sources.ingest import parse_access_log, rejected_lines
from tidemark.sources.tables import FEED_SCHEMAS, feed_path, with_event_time
from tidemark.streaming.engine import END_OF_INPUT_US, JobTables, Step, run_to_end
from tidemark.streaming.keyed import KeyedResults, matching
from tidemark.streaming.keyed_state import KeyRule, follow, found_so_far
from tidemark.streaming.windowed import (
    ClosingWindowCounts,
    DistinctPerWindow,
    PublishedCounts,
    RunningWindowCounts,
    accepted_positions,
    count_schema,
    edge_schema,
    last_closed,
    latest_per_key,
    merge_counts,
    merge_edges,
    open_edges,
    signed_counts,
    stamp_latest_before,
)

def feed_stream(spark: SparkSession, data_dir: str, name: str,
                options: dict[str, str] | None = None) -> DataFrame:
    """A feed read as a stream with its fixed schema, plus ``ts``.

    A feed is a folder of Parquet files (new files are new input) or a single
    Parquet file; the file source watches folders, so a single file is read
    through its parent folder with a file-name filter.
    """
    path = feed_path(data_dir, name)
    files = spark.read.schema(FEED_SCHEMAS[name]).parquet(path).inputFiles()
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).options(**(options or {}))
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        path = data_dir
    raw = reader.parquet(path)
    if "epoch_ms" in raw.columns:
        return raw.withColumn("ts", F.timestamp_millis("epoch_ms"))
    if "epoch_s" in raw.columns:
        return raw.withColumn("ts", F.timestamp_seconds("epoch_s"))
    return raw


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t()) for n, t in fields])


# Behaviour log -------------------------------------------------------------

def page_views_step() -> ClosingWindowCounts:
    """Page views per UTC hour, each hour appended once when it closes."""
    return ClosingWindowCounts(
        {}, "1 hour", "1 hour", rows=lambda judged: judged.where(is_page_view()),
        emit=lambda closed: closed.select("window_end", F.col("cnt").alias("pv")),
        out_schema=_schema(("window_end", TimestampType), ("pv", LongType)))


def page_views_salted_step(salts: int = 4) -> ClosingWindowCounts:
    """Page views per hour in two stages: partial counts per (hour, salt) are
    the state; a closing hour's salts are summed. The salt hashes the row's own
    content, so a retried batch salts every row the same way."""
    def rows(judged: DataFrame) -> DataFrame:
        salt = F.pmod(F.xxhash64("seq", "user_id", "item_id", "behavior", "epoch_s"),
                      F.lit(salts)).cast("long")
        return judged.where(is_page_view()).withColumn("salt", salt)

    return ClosingWindowCounts(
        {"salt": LongType()}, "1 hour", "1 hour", rows=rows,
        emit=lambda closed: closed.groupBy("window_end").agg(F.sum("cnt").cast("long").alias("pv")),
        out_schema=_schema(("window_end", TimestampType), ("pv", LongType)))


def hot_items_step(n: int = 5) -> ClosingWindowCounts:
    """Top items of each 1 h window sliding by 5 min, ranked when it closes."""
    def emit(closed: DataFrame) -> DataFrame:
        return (top_n(closed, [F.col("cnt").desc(), F.col("item_id").asc()], n)
                .select("window_end", "rank", "item_id", "cnt"))

    return ClosingWindowCounts(
        {"item_id": LongType()}, "1 hour", "5 minutes",
        rows=lambda judged: judged.where(is_page_view()), emit=emit,
        out_schema=_schema(("window_end", TimestampType), ("rank", IntegerType),
                           ("item_id", LongType), ("cnt", LongType)))


def unique_visitors_step() -> DistinctPerWindow:
    """Exact distinct users per hour, appended when the hour closes."""
    return DistinctPerWindow(lambda df: F.col("user_id"), LongType())


def unique_visitors_bitmap_step() -> DistinctPerWindow:
    """Distinct bitmap bits per hour, upserted whenever an hour changes."""
    return DistinctPerWindow(lambda df: visitor_bit("user_id"), LongType(), upsert=True)


# Web-server log ------------------------------------------------------------

class HotUrlsStep(Step):
    """Top URLs of 10 min windows sliding by 5 s, re-ranked whenever late lines
    change a window. Malformed lines go to a quarantine table and GET lines
    refused by all their windows to a late table."""

    def __init__(self, n: int = 5, size: str = "10 minutes", slide: str = "5 seconds",
                 delay: str = "1 second", lateness: str = "60 seconds"):
        self.n, self.size, self.slide = n, size, slide
        self.margin_us = to_micros(delay) + to_micros(lateness)
        self.state_schema = edge_schema({"url": StringType()})
        self.rank_schema = _schema(("window_end", TimestampType), ("rank", IntegerType),
                                   ("url", StringType), ("cnt", LongType))
        self.late_schema = _schema(("seq", LongType), ("ts", TimestampType), ("url", StringType),
                                   ("latest_before", TimestampType))

    def event_times(self, batch):
        return parse_access_log(batch, on_error="drop")

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        tables.write("quarantine", batch_id, rejected_lines(batch, "access_log", "line"))
        parsed = parse_access_log(batch, on_error="drop")
        judged = stamp_latest_before(parsed, high_before).persist()
        try:
            gets = judged.where(is_get())
            first, last = accepted_positions(self.size, self.slide, self.margin_us)
            previous = None if prev_id is None else tables.read_batch("open", prev_id,
                                                                        self.state_schema)
            merged = merge_edges(previous, window_edges(gets, ["url"], first, last), ["url"]).persist()
            us = epoch_micros("ts")
            last_end = us - F.pmod(us, F.lit(to_micros(self.slide))) + F.lit(to_micros(self.size))
            late = gets.where(epoch_micros("latest_before") >= last_end + F.lit(self.margin_us))
            tables.write("late", batch_id, late.select("seq", "ts", "url", "latest_before"))
            ranges = gets.select(first.alias("first"), last.alias("last")).where("first <= last").distinct()
            touched = (ranges.select(F.explode(F.sequence("first", "last")).alias("pos")).distinct()
                       .select(F.timestamp_micros(F.col("pos") * to_micros(self.slide)).alias("window_end")))
            counts = counts_from_edges(merged, ["url"], self.slide)
            ranking = top_n(counts.join(touched, "window_end", "left_semi"),
                            [F.col("cnt").desc(), F.col("url").asc()], self.n)
            tables.write("rankings", batch_id, ranking.select("window_end", "rank", "url", "cnt"))
            tables.write("open", batch_id,
                         open_edges(merged, ["url"], last_closed(self.margin_us, high_after, self.slide)))
            merged.unpersist()
        finally:
            judged.unpersist()

    def result(self, tables):
        return latest_per_key(tables.read_all("rankings", self.rank_schema), ["window_end"])

    def changelog(self, tables):
        return tables.read_all("rankings", self.rank_schema)

    def late(self, tables):
        return tables.read_all("late", self.late_schema).drop("batch_id")


# Marketing and ads ---------------------------------------------------------

def channel_behavior_step() -> RunningWindowCounts:
    """Events other than uninstalls per channel and behaviour over 1 h windows
    sliding by 5 s, current after every batch; no row is refused as late."""
    return RunningWindowCounts({"channel": StringType(), "behavior": StringType()}, "1 hour", "5 seconds",
                               rows=lambda df: df.where(not_uninstall()))


class ProcessingTimeChannelCounts(Step):
    """Channel and behaviour counts over 1 h windows sliding by 5 s of the wall
    clock at which each micro-batch is processed (not the events' own time).

    Every row of a batch shares one processing instant, so the batch is counted
    once per key and then spread over the windows holding that instant.
    """

    def __init__(self, size: str = "1 hour", slide: str = "5 seconds"):
        self.size_us, self.slide_us = to_micros(size), to_micros(slide)
        self.schema = count_schema({"channel": StringType(), "behavior": StringType()})

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        k = self.size_us // self.slide_us
        now = F.unix_micros(F.current_timestamp())
        pane = (now - F.pmod(now, F.lit(self.slide_us))) / F.lit(self.slide_us)
        per_key = (batch.where(not_uninstall()).groupBy("channel", "behavior")
                   .agg(F.count(F.lit(1)).alias("cnt")))
        spread = per_key.select(
            "channel", "behavior", "cnt",
            F.explode(F.sequence(pane.cast("long") + 1, pane.cast("long") + k)).alias("e"))
        partial = spread.select("channel", "behavior",
                                F.timestamp_micros(F.col("e") * F.lit(self.slide_us))
                                .alias("window_end"), "cnt")
        previous = None if prev_id is None else tables.read_batch("counts", prev_id, self.schema)
        tables.write("counts", batch_id, merge_counts(previous, partial, ["channel", "behavior"]))

    def result(self, tables):
        last, _ = tables.last_done()
        return tables.read_batch("counts", last, self.schema)


class AdClickProvinceStep(Step):
    """Daily click quotas per (user, ad, day at ``tz``), one blacklist warning per
    key and day, and quota-passing clicks counted per province over 1 h windows
    sliding by 5 s.

    Clicks are numbered by (ts, seq), whenever they arrive. The state holds the first
    ``max_clicks`` clicks of each key and day, in one version per day: a batch reads
    and writes only the days that its clicks fall on, so quotas of past days are out
    of the way but still hold for late clicks. A late click that displaces a counted
    one takes that one's windows back. The counts are published with every batch.
    """

    KEYS = ["user_id", "ad_id", "day"]

    def __init__(self, max_clicks: int = 100, tz: str = "+08:00"):
        self.max_clicks, self.tz = max_clicks, tz
        self.click_schema = _schema(
            ("user_id", LongType), ("ad_id", LongType), ("day", DateType), ("ts", TimestampType),
            ("seq", LongType), ("province", StringType), ("latest_before", TimestampType),
            ("n", IntegerType))
        self.warn_schema = _schema(("user_id", LongType), ("ad_id", LongType), ("day", DateType),
                                   ("ts", TimestampType), ("message", StringType))
        self.counts = PublishedCounts({"province": StringType()})

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        fields = self.click_schema.fieldNames()
        clicks = (stamp_latest_before(batch, high_before).withColumn("day", local_day("ts", self.tz))
                  .withColumn("n", F.lit(None).cast("int")).select(*fields).persist())
        days = clicks.select("day").distinct()
        limit, passing = warning_number(self.max_clicks), passing_limit(self.max_clicks)
        order = Window.partitionBy(*self.KEYS).orderBy("ts", "seq", F.col("n").asc_nulls_last())
        # New clicks after a key's first ``limit`` new ones can't count or displace any. Old ones all stay,
        # as each may have to be taken back.
        first = clicks.withColumn("now", F.row_number().over(order)).where(F.col("now") <= limit).drop("now")
        earlier = tables.read_parts("clicks", self.click_schema, "day", batch_id, days)
        numbered = first.unionByName(earlier).withColumn("now", F.row_number().over(order)).persist()
        try:
            def counts(rows, sign):
                return signed_counts(rows, ["province"], "1 hour", "5 seconds", sign)

            added = numbered.where(F.col("n").isNull() & (F.col("now") <= passing))
            displaced = numbered.where((F.col("n") <= passing) & (F.col("now") > passing))
            self.counts.add(tables, batch_id, counts(added, 1).unionByName(counts(displaced, -1)))
            kept = numbered.where(F.col("now") <= limit).withColumn("n", F.col("now")).select(*fields)
            tables.write_parts("clicks", batch_id, kept)
            tables.write("blacklist", batch_id, kept.where(F.col("n") == limit).select(
                *self.KEYS, "ts", F.format_string(
                    "user %d clicked ad %d more than %d times in one day and is blacklisted for it",
                    F.col("user_id"), F.col("ad_id"), F.lit(passing)).alias("message")))
        finally:
            numbered.unpersist()
            clicks.unpersist()

    def result(self, tables):
        return self.counts.read(tables)

    def blacklist(self, tables):
        """The warnings as they stand after the last batch."""
        return latest_per_key(tables.read_all("blacklist", self.warn_schema), self.KEYS)


class VisitorSessionsStep(Step):
    """Each user's visits, split at pauses longer than ``gap``, however late events arrive.

    The state holds visits cut at midnight, one version per day: a batch merges its events
    into the days they fall on and replaces those days. A late event may so extend a visit
    or join two. The published table is current after every batch: only parts near midnight
    are left to be joined when it is read, all others are whole visits.
    """

    def __init__(self, gap: str = "30 minutes"):
        self.gap = gap
        self.schema = _schema(
            ("user_id", LongType), ("session_start", TimestampType), ("session_end", TimestampType),
            ("events", LongType), ("views", LongType), ("purchases", LongType))
        self.part_schema = StructType([*self.schema.fields, StructField("day", DateType())])

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        fresh = session_parts(batch, self.gap).persist()
        earlier = tables.read_parts("visits", self.part_schema, "day", batch_id, fresh.select("day").distinct())
        merged = merge_sessions(fresh.unionByName(earlier), self.gap, "day").persist()
        try:
            tables.write_parts("visits", batch_id, merged)
        finally:
            merged.unpersist()
            fresh.unpersist()

    def result(self, tables):
        return join_days(tables.read_parts("visits", self.part_schema), self.gap)


def run_job(spark: SparkSession, data_dir: str, feed: str, step: Step, work_dir: str,
            trigger: dict | None = None,
            options: dict[str, str] | None = None) -> tuple[JobTables, DataFrame]:
    """Run ``step`` over ``feed`` as a stream to the end of its current input.

    ``options`` go to the stream reader (for example ``maxFilesPerTrigger``).
    """
    tables = JobTables(spark, work_dir)
    result = run_to_end(feed_stream(spark, data_dir, feed, options), tables, step,
                        trigger=trigger)
    return tables, result


# Logins, orders and receipts -----------------------------------------------

def login_attempts(logins: DataFrame) -> DataFrame:
    """Login rows as events of their account."""
    return logins.select("user_id", "ts", "seq", F.col("event_type").alias("kind"), F.lit(None).cast("string").alias("label"))


def order_steps(orders: DataFrame) -> DataFrame:
    """Order rows as events of their order."""
    return orders.select("order_id", "ts", "seq", F.col("event_type").alias("kind"), F.col("tx_id").alias("label"))


def transaction_sides(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts as events of their transaction."""
    pays = payments(orders).select("tx_id", "ts", "seq", F.lit("pay").alias("kind"), F.col("order_id").cast("string").alias("label"))
    return pays.unionByName(receipts.select("tx_id", "ts", "seq", F.lit("receipt").alias("kind"), F.col("pay_channel").alias("label")))


def run_rule(spark: SparkSession, data_dir: str, feeds: Sequence[str], events: Callable[..., DataFrame], rule: KeyRule,
             work_dir: str, keep: str = "1 day", options: dict[str, str] | None = None) -> DataFrame:
    """Follow ``rule`` over everything the feeds hold now and return all that it found.

    ``events`` makes events of the feeds' rows. Run again with the same work folder, the
    job goes on where it stopped.
    """
    query = follow(events(*(feed_stream(spark, data_dir, feed, options) for feed in feeds)), rule, work_dir, keep)
    query.awaitTermination()
    tables = (with_event_time(spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(data_dir, feed))) for feed in feeds)
    return found_so_far(spark, rule, work_dir, events(*tables))


def payments_and_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments (order events with a transaction id) and receipts as one stream."""
    pays = feed_stream(spark, data_dir, "order_events").where(F.col("tx_id") != F.lit(""))
    recs = feed_stream(spark, data_dir, "receipts")
    return pays.select(
        F.lit("pay").alias("side"), "seq", "tx_id", "order_id", "event_type",
        F.lit(None).cast("string").alias("pay_channel"), "ts").unionByName(recs.select(
            F.lit("receipt").alias("side"), "seq", "tx_id",
            F.lit(None).cast("long").alias("order_id"),
            F.lit(None).cast("string").alias("event_type"), "pay_channel", "ts"))


class ReceiptReconcileStep(KeyedResults):
    """Each transaction settled once as matched or unmatched on one side.

    Spark's state store holds the first payment and the first receipt of each
    transaction; a batch gets those of the transactions that its rows belong to.
    """

    output_mode = "update"

    def __init__(self, before: str = "3 seconds", after: str = "5 seconds"):
        self.band = before, after
        self.first_schema = StructType([
            StructField("tx_id", StringType()),
            StructField("pay", _schema(("ts", TimestampType), ("seq", LongType), ("order_id", LongType))),
            StructField("receipt", _schema(("ts", TimestampType), ("seq", LongType),
                                           ("pay_channel", StringType)))])
        result = _schema(("tx_id", StringType), ("order_id", LongType), ("pay_ts", TimestampType),
                         ("pay_channel", StringType), ("receipt_ts", TimestampType), ("status", StringType))

        def ready(high):
            last_receipt = epoch_micros("pay_ts") + F.lit(to_micros(after))
            last_pay = epoch_micros("receipt_ts") + F.lit(to_micros(before))
            return (F.when(F.col("status") == "pay_without_receipt", last_receipt < F.unix_micros(high))
                    .when(F.col("status") == "receipt_without_pay", last_pay < F.unix_micros(high)))

        super().__init__(_schema(("tx_id", StringType)), result, ready=ready, split_by="status")

    def prepare(self, stream):
        def first(side, column):
            return F.min(F.when(F.col("side") == side, F.struct("ts", "seq", column)))

        return stream.groupBy("tx_id").agg(
            first("pay", "order_id").alias("pay"), first("receipt", "pay_channel").alias("receipt"),
            F.max("ts").alias("ts"))

    def apply(self, tables, batch, batch_id, prev_id, high_before, high_after):
        changed = batch.select(*self.first_schema.fieldNames())
        waiting = matching(tables.read_batch("waiting", prev_id, self.first_schema), changed, self.keys, "left_anti")
        firsts = changed.unionByName(waiting)
        self.publish(tables, batch_id, firsts, settle_transactions(firsts, *self.band), high_after)
        pending = tables.read_batch("pending", batch_id, self.unit_schema)
        tables.write("waiting", batch_id, matching(firsts, pending, self.keys))

    def finish(self, tables, batch_id, prev_id, high_before):
        firsts = tables.read_batch("waiting", prev_id, self.first_schema)
        self.publish(tables, batch_id, firsts, settle_transactions(firsts, *self.band), END_OF_INPUT_US)


def run_stream(spark: SparkSession, stream: DataFrame, step: Step, work_dir: str,
               trigger: dict | None = None) -> tuple[JobTables, DataFrame]:
    """Run ``step`` over any stream to the end of its current input."""
    tables = JobTables(spark, work_dir)
    return tables, run_to_end(stream, tables, step, trigger=trigger)
