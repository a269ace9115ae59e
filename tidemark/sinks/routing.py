"""Main and side outputs as labelled Parquet sub-folders.

A job's results carry a label column (``status`` by default); writing with
``partitionBy`` gives each label its own sub-folder (``status=paid`` ...), which
downstream readers can open alone. Batch writes replace the folder's earlier
content; streams append one set of files per micro-batch, exactly once through
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_by_status(df: DataFrame, path: str, by: str = "status") -> DataFrame:
    """Write ``df`` under ``path`` partitioned by ``by`` (overwriting) and return
    by, rows: the number of rows that landed in each sub-folder."""
    df.write.mode("overwrite").partitionBy(by).parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def route_stream(df: DataFrame, path: str, checkpoint: str, by: str = "status",
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a stream appending ``df`` under ``path``, one sub-folder per ``by``."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy(by).outputMode("append"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
