"""Results per key that later batches of a stream replace.

Each batch settles some keys and writes their results; of a key's results those of the
latest such batch count. Some results wait for event time: an unmatched payment is only
known once its receipt window has closed. With a ``ready`` rule such results are held
back, their keys stay pending and are settled again with later batches, and the end of
the input releases them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import epoch_micros, floor_div
from tidemark.streaming.engine import JobTables, Step

_DAY_US = to_micros("1 day")


def day_number(ts: str) -> Column:
    """Days since 1970 in UTC; rows without a time count to day 0."""
    return F.coalesce(floor_div(epoch_micros(ts), _DAY_US), F.lit(0)).cast("long")


def matching(rows: DataFrame, found: DataFrame, names: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key, nulls included, is among ``found`` (or is not, with ``left_anti``)."""
    found = found.select(*(F.col(n).alias(f"_found_{n}") for n in names))
    return rows.join(found, reduce(and_, (F.col(n).eqNullSafe(F.col(f"_found_{n}")) for n in names)), how)


class KeyedResults(Step):
    """Results per key, of which those of the latest batch that settled the key count.

    ``ready(high)`` returns a condition on result rows that holds once a row is final at
    event-time high mark ``high`` (a timestamp column). ``at`` names the result column
    whose day a result belongs to, if keys are settled day by day. ``split_by`` writes
    results in one sub-folder per value of that column.
    """

    def __init__(self, key_schema: StructType, result_schema: StructType, at: str | None = None,
                 ready: Callable[[Column], Column] | None = None, split_by: str | None = None):
        self.keys, self.result_schema = key_schema.fieldNames(), result_schema
        self.at, self.ready, self.split_by = at, ready, split_by
        self.unit_schema = StructType([*key_schema.fields, *([StructField("day", LongType())] if at else [])])
        self.units = self.unit_schema.fieldNames()

    def _dated(self, results: DataFrame) -> DataFrame:
        return results.withColumn("day", day_number(self.at)) if self.at else results

    def publish(self, tables: JobTables, batch_id: int, settled: DataFrame, results: DataFrame,
                high_us: int | None) -> None:
        """Replace the results of the keys (and days) in ``settled``; those not yet final stay pending."""
        tables.write("touches", batch_id, settled.select(*self.units))
        if self.ready is None:
            tables.write("results", batch_id, results, self.split_by)
            return
        high = F.timestamp_micros(F.lit(high_us if high_us is not None else 0))
        final = F.coalesce(self.ready(high), F.lit(True))
        results = results.persist()
        try:
            tables.write("pending", batch_id, self._dated(results.where(~final)).select(*self.units).distinct())
            tables.write("results", batch_id, results.where(final), self.split_by)
        finally:
            results.unpersist()

    def result(self, tables):
        latest = (tables.read_all("touches", self.unit_schema).groupBy(*self.units)
                  .agg(F.max("batch_id").alias("batch_id")))
        results = self._dated(tables.read_all("results", self.result_schema))
        return matching(results, latest, [*self.units, "batch_id"]).select(*self.result_schema.fieldNames())
