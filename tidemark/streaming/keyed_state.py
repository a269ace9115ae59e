"""Rules over the events of one key on streams, exact however late events come.

Spark's keyed state holds each key's recent events. A micro-batch touches only the keys
it has events of, and their groups: the rule runs over a key's events with and without the new ones,
and the difference is appended to the job's folder of changes, one sub-folder per
status. Results that wait for event time, such as a timeout, are published by a timer.
Another timer clears a key's events once it has been quiet for ``keep``.

Every key that Spark keeps state for costs several calls between Python and the executor and
an Arrow batch of its own, and every row and value on the way is converted by itself. That is
far more than a rule over a handful of events. So keys share state in a fixed number of groups,
and a group's events and results travel and are kept in bundles: one JSON text for many of them.

An event older than that may belong to events that are gone. It marks its key, and the
results of marked keys are worked out from the feed itself by the batch operator.

Spark drops rows older than the watermark before keyed state sees them. So the watermark
follows a column of its own, ``clock``, which is null in the rows that reach the state.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampType

from tidemark.functions.durations import to_micros
from tidemark.session import checkpoint_root

#: What a bundle holds of each event; ``member`` is the event's key.
_EVENTS = ["member", "us", "seq", "kind", "label"]
#: A group's recent events, in order for each key, and the event time up to which results are published.
_STATE = "events string, shown long"
#: Number of groups that keys are dealt to by remainder. It is prime, so that evenly spaced keys spread
#: too, and part of every checkpoint: a job can't go on with another number.
_GROUPS = 8_191
#: Rows that a task reads before it bundles them.
_BUNDLED_ROWS = 1 << 18
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: The status of a change that marks its key.
MARK = "from_feed"


class Event(NamedTuple):
    """An event of a key: its time in microseconds, arrival number, kind and what else the rule needs."""

    us: int
    seq: int
    kind: str | None
    label: str | None


class Outcome(NamedTuple):
    """A result of a rule: its status, values, and the event time that must have passed (0: none)."""

    status: str
    values: tuple
    due: int = 0


class KeyRule(NamedTuple):
    """A rule on the events of a key, for streams and for tables.

    ``outcomes`` maps a key's events in order to results with the columns ``values``, times
    in microseconds; ``batch`` gives the same results for a table of events with ``ts``. No
    result spans a pause longer than ``reach``. A rule without ``reach`` may need all of
    a key's events; a key then has at most one result with a status in ``once``.
    """

    key: str
    values: str
    outcomes: Callable[[list[Event]], Iterable[Outcome]]
    batch: Callable[[DataFrame], DataFrame]
    reach: str | None = None
    once: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(f"{self.key}, status string, {self.values}")


def _bundle(names: Iterable[str], columns: Iterable[Iterable]) -> str:
    return json.dumps(dict(zip(names, map(list, columns))))


def _unbundled(bundles: DataFrame, column: str, fields: list[tuple[str, str]]) -> DataFrame:
    """The rows in a column of bundles, with these names and types."""
    arrays = F.from_json(column, ", ".join(f"{name} array<{kind}>" for name, kind in fields))
    return (bundles.select(arrays.alias("bundle")).select("bundle.*")
            .select(F.inline(F.arrays_zip(*(name for name, _ in fields)))))


def _bundle_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per group for many rows of events, and one with the latest time among them."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _BUNDLED_ROWS:
            yield _bundled(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield _bundled(pa.Table.from_batches(held))


def _bundled(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.sort_by("part")
    parts = rows["part"].to_numpy()
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    columns = [rows[name].to_pandas(integer_object_nulls=True).tolist() for name in _EVENTS]
    bundles = [_bundle(_EVENTS, (c[a:b] for c in columns))
               for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)])]
    return pa.RecordBatch.from_arrays(
        [pa.array([*parts[starts].tolist(), None], pa.int64()), pa.array([*bundles, None], pa.string()),
         pa.array([*[None] * len(bundles), max(columns[1])], pa.int64())], ["part", "events", "latest"])


def in_bundles(events: DataFrame, rule: KeyRule) -> DataFrame:
    """Events as bundles of their groups: part, events, latest.

    ``latest`` is null but for one row per so many events, which holds nothing else than their latest time.
    """
    key = rule.schema.names[0]
    number = F.col(key) if isinstance(rule.schema[0].dataType, LongType) else F.xxhash64(key)
    return (events.where(F.col("ts").isNotNull() & F.col(key).isNotNull())
            .select(F.pmod(number, F.lit(_GROUPS)).cast("long").alias("part"), F.col(key).alias("member"),
                    F.unix_micros("ts").alias("us"), "seq", "kind", "label")
            .mapInArrow(_bundle_groups, "part long, events string, latest long"))


class _RecentEvents(StatefulProcessor):
    """Runs a rule over the recent events of each key in a group and yields what changes, as one bundle."""

    def __init__(self, rule: KeyRule, keep: str):
        self._outcomes, self._keep = rule.outcomes, to_micros(keep)
        self._names = [*rule.schema.names, "change"]
        self._row = Row("found")
        self._reach = to_micros(rule.reach) if rule.reach else None

    def init(self, handle) -> None:
        self._handle = handle
        self._recently = handle.getValueState("recently", _STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield from self._move(self._by_member(row.events for row in rows), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._move({}, timerValues)

    @staticmethod
    def _by_member(bundles: Iterable[str]) -> dict[object, list[Event]]:
        found = defaultdict(list)
        for bundle in map(json.loads, bundles):
            for member, us, seq, kind, label in zip(*(bundle[name] for name in _EVENTS)):
                found[member].append(Event(us, seq, kind, label))
        return found

    def _move(self, new: dict[object, list[Event]], timer) -> Iterator[Row]:
        now = 1000 * timer.getCurrentWatermarkInMs()
        stored, shown = self._recently.get() or (None, 0)
        if not new and shown == now:
            return
        known = self._by_member([stored] if stored else [])
        changes, kept, due = [], [], []
        for member in {**known, **new}:
            old, fresh = known.get(member, []), new.get(member, [])
            events = sorted(old + fresh, key=lambda e: (e.us, e.seq)) if fresh else old
            if events[0].us < now - self._keep and any(e.us < now - self._keep for e in fresh):
                changes.append((member, MARK, *(None,) * (len(self._names) - 3), 1))
            every = list(self._outcomes(events))
            for outcome, change in self._changes(old, fresh, every, shown, now):
                changes.append((member, outcome.status, *outcome.values, change))
            events = self._recent(events, now)
            if events:
                kept += [(member, *e) for e in events]
                due += [*(o.due for o in every if o.due >= now), events[-1].us + self._keep]
        if kept:
            self._recently.update((_bundle(_EVENTS, zip(*kept)), now))
            self._handle.registerTimer(min(due) // 1000 + 1)
        else:
            self._recently.clear()
        if changes:
            yield self._row(_bundle(self._names, zip(*changes)))

    def _changes(self, old: list[Event], fresh: list[Event], every: list[Outcome], shown: int,
                 now: int) -> Iterable[tuple[Outcome, int]]:
        """Results that came or went since event time was ``shown``, with how many more there are now."""
        if not fresh:
            return [(o, 1) for o in every if shown <= o.due < now and o.due]
        after = self._visible(every, now)
        if not old:
            return [(o, 1) for o in after]
        changed = Counter(after)
        changed.subtract(self._visible(self._outcomes(old), shown))
        return [(o, count) for o, count in changed.items() if count]

    @staticmethod
    def _visible(outcomes: Iterable[Outcome], now: int) -> list[Outcome]:
        return [o for o in outcomes if not o.due or o.due < now]

    def _recent(self, events: list[Event], now: int) -> list[Event]:
        """Events without those before a pause that lies further back than is kept."""
        if events[0].us >= now - self._keep:
            return events
        if events[-1].us < now - self._keep:
            return []
        old = sum(e.us < now - self._keep for e in events)
        if self._reach is not None:
            for k in range(old, 0, -1):
                if events[k].us - events[k - 1].us > self._reach:
                    return events[k:]
        return events

    def close(self) -> None:
        pass


def follow(events: DataFrame, rule: KeyRule, folder: str, keep: str = "1 day",
           trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that appends what ``rule`` finds in ``events`` to ``folder``/changes.

    ``events`` has the rule's key, ts, seq, kind and label. Events without a key
    or a time are left out.
    """
    key, times = rule.schema.names[0], [f.name for f in rule.schema if isinstance(f.dataType, TimestampType)]
    sent = [(f.name, "long" if f.name in times else f.dataType.simpleString()) for f in rule.schema] + [("change", "long")]
    found = (in_bundles(events, rule).withColumnRenamed("part", key)
             .withColumn("clock", F.timestamp_micros("latest")).drop("latest")
             .withWatermark("clock", "0 seconds").where("clock IS NULL").groupBy(key)
             .transformWithState(_RecentEvents(rule, keep), "found string", "Append", "EventTime"))
    changes = _unbundled(found, "found", sent)
    writer = (changes.select(*(F.timestamp_micros(c).alias(c) if c in times else c for c in changes.columns))
            .writeStream.format("parquet").partitionBy("status").option("path", f"{folder}/changes")
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True})))
    # Keyed state needs RocksDB. A query keeps the settings it starts with, so the session gets its own back.
    conf = events.sparkSession.conf
    earlier = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(_PROVIDER, earlier)


def found_so_far(spark: SparkSession, rule: KeyRule, folder: str, feed: DataFrame, ended: bool = True) -> DataFrame:
    """The results of :func:`follow` up to its last batch, with the columns of the rule's schema.

    With ``ended``, the input is taken to be over: results that wait for event time are read
    from the state and count too. ``feed`` holds all events as a table; only those of
    marked keys are used.
    """
    schema, columns = rule.schema, rule.schema.names
    key = columns[0]
    changes = spark.read.schema(StructType(schema.fields).add("change", LongType())).parquet(f"{folder}/changes")
    counts = changes.where(F.col("status") != MARK).groupBy(*columns).agg(F.sum("change").alias("times"))
    checkpoint_root(spark)
    if ended:
        # Rules go through their events several times, and the state is slow to open.
        state = (spark.read.format("statestore").option("path", f"{folder}/checkpoint")
                 .option("stateVarName", "recently").load())
        types = [schema[0].dataType.simpleString(), "long", "long", "string", "string"]
        held = (_unbundled(state.select("value.events"), "events", list(zip(_EVENTS, types)))
                .withColumnRenamed("member", key).withColumn("ts", F.timestamp_micros("us")).checkpoint())
        live = rule.batch(held).groupBy(*columns).agg(F.count("*").alias("times"))
        counts = counts.unionByName(live).groupBy(*columns).agg(F.max("times").alias("times"))
    found = counts.where("times > 0").select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "times"))).drop("col")
    marked = changes.where(F.col("status") == MARK).select(F.col(key).alias("marked"))
    if rule.once:
        settled = found.where(F.col("status").isin(*rule.once)).groupBy(F.col(key).alias("marked")).count()
        marked = marked.unionByName(settled.where("count > 1").select("marked"))
    # The marks are settled once, and without any neither the feed nor the results are gone through again.
    marked = marked.distinct().checkpoint()
    if marked.isEmpty():
        return found
    same = F.col(key).eqNullSafe(F.col("marked"))
    return found.join(marked, same, "left_anti").unionByName(
        rule.batch(feed.join(marked, same, "left_semi")).select(*columns))
