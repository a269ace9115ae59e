"""Ingestion jobs: parse text lines into a typed table and quarantine the rest.

Lines come from ``spark.read.text`` / ``spark.readStream.text`` (column
``value``) or any DataFrame with a text column. Typed rows are written to one
Parquet folder; in drop mode the lines a parser refuses, with any carried
columns such as ``seq``, go to a quarantine folder instead of stopping the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import ingest

PARSERS = {
    "user_behavior": ingest.parse_user_behavior,
    "ad_clicks": ingest.parse_ad_clicks,
    "logins": ingest.parse_logins,
    "orders": ingest.parse_orders,
    "receipts": ingest.parse_receipts,
    "access_log": ingest.parse_access_log,
}


def load_lines(lines: DataFrame, kind: str, table: str, quarantine: str | None = None,
               text_col: str = "value", keep: Sequence[str] = (), on_error: str = "fail") -> DataFrame:
    """Parse a batch of lines of ``kind`` into the Parquet folder ``table`` and return that table.

    With ``on_error='drop'`` and a ``quarantine`` folder, refused lines are
    written there unchanged. Both folders are replaced.
    """
    parse = PARSERS[kind]
    parse(lines, text_col=text_col, keep=keep, on_error=on_error).write.mode(
        "overwrite").parquet(table)
    if quarantine and on_error == "drop":
        ingest.rejected_lines(lines, kind, text_col).write.mode("overwrite").parquet(quarantine)
    return lines.sparkSession.read.parquet(table)


def stream_lines(lines: DataFrame, kind: str, table: str, quarantine: str, checkpoint: str,
                 text_col: str = "value", keep: Sequence[str] = (), on_error: str = "fail",
                 trigger: dict | None = None) -> StreamingQuery:
    """Parse a stream of lines into ``table``, appending per micro-batch, exactly
    once through the checkpoint.

    A malformed line stops the stream; with ``on_error='drop'`` refused lines go to
    ``quarantine`` instead.
    """
    parse = PARSERS[kind]

    def write(batch: DataFrame, batch_id: int) -> None:
        parse(batch, text_col=text_col, keep=keep, on_error=on_error).write.mode(
            "overwrite").parquet(f"{table}/batch_id={batch_id}")
        if on_error == "drop":
            ingest.rejected_lines(batch, kind, text_col).write.mode("overwrite").parquet(
                f"{quarantine}/batch_id={batch_id}")

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _parsed(lines: DataFrame, feed: str) -> DataFrame:
    return PARSERS[ingest.FEED_KINDS[feed]](lines, text_col="line", keep=("seq",), on_error="drop")


def stream_feeds(lines: DataFrame, tables: str, quarantine: str, checkpoint: str, on_error: str = "fail",
                 trigger: dict | None = None) -> StreamingQuery:
    """Load a stream of lines of all feeds (seq, feed, line) into one typed table per feed, ``tables/<feed>``.

    Each line is loaded once, however often it is sent: the checkpoint remembers every
    ``seq`` it has seen, and a batch that is tried again replaces what it wrote. A malformed
    line, or one of an unknown feed, stops the stream before its batch is written; with
    ``on_error='drop'`` such lines go to ``quarantine`` instead.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("valid", ingest.is_valid_line()).persist()
        try:
            refused = batch.where("NOT valid").drop("valid")
            if on_error == "drop":
                refused.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            elif first := refused.orderBy("seq").first():
                raise ValueError(f"malformed line {first.seq} of feed {first.feed}: {first.line}")
            for feed in ingest.FEED_KINDS:
                _parsed(batch.where((F.col("feed") == feed) & F.col("valid")), feed).write.mode(
                    "overwrite").parquet(f"{tables}/{feed}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (lines.select("seq", "feed", "line").dropDuplicates(["seq"]).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_loaded(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    """The typed table of a feed that :func:`stream_feeds` wrote."""
    schema = _parsed(spark.createDataFrame([], "seq long, line string"), feed).schema
    return spark.read.schema(schema).parquet(f"{tables}/{feed}").select(*schema.fieldNames())
