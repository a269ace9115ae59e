"""Per-key ordered rules without putting a whole key in one task.

Rules such as "the previous attempt of this account" look at neighbouring rows
of one key in (ts, seq) order. A window partitioned by the key alone puts all
of a busy key's rows in one task. Here each key's rows are cut into
epoch-aligned chunks of event time, and windows run per (key, chunk). The few
rows a rule needs from neighbouring chunks are carried over:

* ``with_carry`` adds, to every chunk, the last ``n`` rows of the key before
  it (taken from the per-chunk tails, so a quiet hour in between is skipped);
* ``next_in_key`` gives each chunk the first row of the key after it.

Chunk summaries hold one row per (key, chunk), so the windows over them are
bounded by the time span, not by the number of rows a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import floor_div

CHUNK = "_chunk"
CARRIED = "_carried"


def chunk_of(ts: str, chunk: str | int) -> Column:
    return floor_div(F.unix_micros(F.col(ts)), to_micros(chunk))


def with_carry(df: DataFrame, key: str, n: int, chunk: str | int = "1 hour",
               ts: str = "ts", seq: str = "seq") -> DataFrame:
    """``df`` with ``_chunk`` and ``_carried`` columns plus, for every chunk, the
    last ``n`` earlier rows of the same key (``_carried`` true, ``_chunk`` set
    to the chunk they precede). Windows over (key, _chunk) ordered by (ts, seq)
    then see those rows first; drop them from the output."""
    others = [c for c in df.columns if c not in (key, ts, seq)]
    rows = df.withColumn(CHUNK, chunk_of(ts, chunk))
    last_first = Window.partitionBy(key, CHUNK).orderBy(F.col(ts).desc(), F.col(seq).desc())
    tails = (rows.withColumn("_r", F.row_number().over(last_first)).where(F.col("_r") <= n)
             .groupBy(key, CHUNK)
             .agg(F.collect_list(F.struct(ts, seq, *others)).alias("_tail")))
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(-n, -1)
    carried = (tails.select(key, CHUNK, F.flatten(F.collect_list("_tail").over(before)).alias("_prev"))
               .where(F.size("_prev") > 0)
               .select(key, CHUNK, F.array_sort("_prev").alias("_prev"))
               .select(key, CHUNK, F.explode(F.slice(
                   "_prev", F.greatest(F.size("_prev") - F.lit(n - 1), F.lit(1)), F.lit(n)))
                   .alias("_p"))
               .select(key, "_p.*", CHUNK, F.lit(True).alias(CARRIED)))
    return rows.withColumn(CARRIED, F.lit(False)).unionByName(carried.select(
        *[F.col(c) for c in rows.columns], F.col(CARRIED)))


def next_in_key(rows: DataFrame, key: str, cols: list[str], ts: str = "ts",
                seq: str = "seq") -> DataFrame:
    """Per (key, _chunk): the first row of the key in a later chunk, as a struct
    ``_next`` of ``cols`` (null for the key's last chunk)."""
    firsts = rows.groupBy(key, CHUNK).agg(F.min(F.struct(ts, seq, *cols)).alias("_first"))
    after = Window.partitionBy(key).orderBy(CHUNK)
    return firsts.select(key, CHUNK, F.lead("_first").over(after).alias("_next"))
