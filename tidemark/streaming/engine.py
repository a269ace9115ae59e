"""Exactly-once micro-batch steps with state kept as Parquet tables.

A job reads its feed with ``readStream`` (fixed schema) and hands every
micro-batch to a step through ``foreachBatch``. The streaming checkpoint
records which input each batch id covers, and a retried batch id sees the same
rows again; every table a step writes is a folder ``<name>/batch_id=<id>``
written in overwrite mode, so a retry replaces what a failed attempt left
behind. A batch counts as done only once its row in ``progress`` is written,
and a batch reads the output of earlier done batches only. Together this gives
exactly-once output from at-least-once execution.

``progress`` also carries the job's event-time high mark: the largest event
time read so far. Lateness is judged against it row by row in arrival order, and
windows close when it passes their end.

What a bounded run closes at the end of its input lies apart from the batches,
below ``end``, and names the last batch it follows. Once another batch is done it
counts no more, so a job that is resumed goes on as if it had never stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Event-time high mark used to close everything at the end of a bounded input.
END_OF_INPUT_US = 253_402_300_799_000_000

_BATCH = StructField("batch_id", LongType())
_PROGRESS = StructType([StructField("high_us", LongType()), _BATCH])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows that the optimizer removes from plans; it starts no Python worker."""
    return spark.range(1).where(F.lit(False)).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


class JobTables:
    """The Parquet tables of one job below its work folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, batch_id: int, df: DataFrame, split_by: str | None = None) -> None:
        """Write a batch's version of a table, with a sub-folder per value of ``split_by``."""
        writer = df.write.mode("overwrite")
        if split_by:
            writer = writer.partitionBy(split_by)
        writer.parquet(f"{self.path(name)}/batch_id={batch_id}")

    def _read(self, name: str, schema: StructType, batches: list[int] | list[str] | None = None) -> DataFrame | None:
        """A table, or only these batches (or parts of batches) of it; None if there is no such folder."""
        paths = [self.path(name)] if batches is None else [
            f"{self.path(name)}/batch_id={b}" for b in batches]
        try:
            rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows.select(*schema.fieldNames())

    def _kept(self, name: str, schema: StructType, batches: list[int] | list[str]) -> DataFrame:
        """Batches that must be there: state that is gone stops the job instead of counting as empty."""
        rows = self._read(name, schema, batches)
        if rows is None:
            raise RuntimeError(f"lost state: {self.path(name)} lacks some of the job's finished batches; "
                               "restore the folder or start the job afresh in a new one")
        return rows

    def read_batch(self, name: str, batch_id: int | None, schema: StructType) -> DataFrame:
        """One batch's version of a table (empty before a job's first batch)."""
        if batch_id is None:
            return empty(self.spark, schema)
        return self._kept(name, schema, [batch_id])

    def read_all(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """All done batches of a table with their batch_id, those below ``before`` if given.

        Without ``before``, what the end of the input added follows as one more batch.
        """
        full = StructType([*schema.fields, _BATCH])
        batches = [b for b, _ in self._done(before)]
        rows = self._kept(name, full, batches) if batches else empty(self.spark, full)
        if before is None:
            end = self.read_end(name, schema)
            last = batches[-1] if batches else -1
            if end is not None:
                rows = rows.unionByName(end.withColumn("batch_id", F.lit(last + 1).cast("long")))
        return rows

    def write_parts(self, name: str, batch_id: int, rows: DataFrame, by: str = "day") -> None:
        """Write new versions of the parts (values of ``by``) in ``rows``, which are read more than once."""
        self.write(name, batch_id, rows.hint("rebalance", by), by)
        self.write(f"{name}_parts", batch_id, rows.select(by).distinct())

    def read_parts(self, name: str, schema: StructType, by: str = "day", before: int | None = None,
                   parts: DataFrame | None = None) -> DataFrame:
        """The newest version of each part that batches wrote with :meth:`write_parts`, or of ``parts`` only.

        The driver holds one row per day or hour; only the folders asked for are read.
        """
        versions = self.read_all(f"{name}_parts", StructType([schema[by]]), before)
        if parts is not None:
            versions = versions.join(parts, by, "left_semi")
        found = versions.groupBy(by).agg(F.max("batch_id").alias("batch_id")).collect()
        if not found:
            return empty(self.spark, schema)
        return self._kept(name, schema, [f"{v.batch_id}/{by}={v[by]}" for v in found])

    def _done(self, before: int | None = None) -> list[tuple[int, int | None]]:
        """Id and high mark of each done batch, in order."""
        progress = self._read("progress", _PROGRESS)
        rows = [] if progress is None else progress.collect()
        return sorted((r["batch_id"], r["high_us"]) for r in rows
                      if before is None or r["batch_id"] < before)

    def last_done(self, before: int | None = None) -> tuple[int | None, int | None]:
        """(batch_id, high mark in epoch microseconds) of the latest done batch."""
        done = self._done(before)
        return done[-1] if done else (None, None)

    def mark_done(self, batch_id: int, high_us: int | None) -> None:
        row = self.spark.range(0, 1, 1, 1).select(F.lit(high_us).cast("long").alias("high_us"))
        self.write("progress", batch_id, row)

    def _end(self) -> EndTables:
        last, _ = self.last_done()
        return EndTables(self.spark, self.root, -1 if last is None else last)

    def read_end(self, name: str, schema: StructType) -> DataFrame | None:
        """What the end of the input wrote to a table after the last done batch, if anything."""
        end = self._end()
        return end.written(name, schema) if end.is_complete() else None


class EndTables(JobTables):
    """The tables as they are closed after batch ``last``: reads see the batches, writes lie apart."""

    def __init__(self, spark: SparkSession, root: str, last: int):
        super().__init__(spark, root)
        self.last = last
        self._apart = JobTables(spark, f"{self.root}/end")

    def write(self, name: str, batch_id: int, df: DataFrame, split_by: str | None = None) -> None:
        self._apart.write(name, self.last, df, split_by)

    def written(self, name: str, schema: StructType) -> DataFrame | None:
        return self._apart._read(name, schema, [self.last])

    def is_complete(self) -> bool:
        return self.written("progress", StructType(_PROGRESS.fields[:1])) is not None


class Step:
    """One job's per-batch logic.

    ``apply(tables, batch, batch_id, prev_id, high_before_us, high_after_us)``
    handles one micro-batch; ``finish`` closes everything at the end of a
    bounded input. ``result(tables)`` is the job's final output. A step that keeps
    state in Spark's own state store adds its stateful operators in ``prepare``;
    batches then hold what changed, in ``output_mode``.
    """

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, tables: JobTables, batch: DataFrame, batch_id: int, prev_id: int | None,
              high_before: int | None, high_after: int | None) -> None:
        raise NotImplementedError

    def event_times(self, batch: DataFrame) -> DataFrame:
        """The rows whose ``ts`` raise the event-time high mark."""
        return batch

    def finish(self, tables: JobTables, batch_id: int, prev_id: int | None,
               high_before: int | None) -> None:
        """Called once after the input is exhausted; what it writes counts until more input arrives."""

    def result(self, tables: JobTables) -> DataFrame:
        raise NotImplementedError


def _high_of(batch: DataFrame, ts: str) -> int | None:
    row = batch.agg(F.max(F.unix_micros(F.col(ts))).alias("m")).first()
    return None if row is None else row["m"]


def run_step(tables: JobTables, step: Step, ts: str = "ts") -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that drives ``step`` over a stream."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prev_id, high_before = tables.last_done(before=batch_id)
        if batch_id and prev_id is None:
            raise RuntimeError(f"lost state: {tables.path('progress')} holds no batch before {batch_id}")
        batch = batch.persist()
        try:
            batch_high = _high_of(step.event_times(batch), ts)
            highs = [h for h in (high_before, batch_high) if h is not None]
            high_after = max(highs) if highs else None
            step.apply(tables, batch, batch_id, prev_id, high_before, high_after)
            tables.mark_done(batch_id, high_after)
        finally:
            batch.unpersist()

    return on_batch


def run_to_end(stream: DataFrame, tables: JobTables, step: Step, ts: str = "ts",
               trigger: dict | None = None, name: str | None = None) -> DataFrame:
    """Run ``step`` over everything ``stream`` holds now, close all windows,
    and return the job's result.

    Restarting with the same tables resumes from the checkpoint. If more input
    has arrived, its batches follow the last one, and the earlier close no longer
    counts.
    """
    writer = (step.prepare(stream).writeStream.foreachBatch(run_step(tables, step, ts))
              .outputMode(step.output_mode)
              .option("checkpointLocation", tables.path("checkpoint"))
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    end = tables._end()
    if not end.is_complete():
        last, high = tables.last_done()
        step.finish(end, end.last + 1, last, high)
        end.mark_done(end.last, high)
    return step.result(tables)
