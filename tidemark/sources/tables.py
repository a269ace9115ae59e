"""Fixed schemas of the seven raw feeds and typed readers over them.

Each feed is a Parquet table named after it inside a data folder. Readers pass
the schema explicitly (nothing is inferred) and add ``ts``, the event time as a
TIMESTAMP, next to the raw epoch column. ``seq`` is the collector's arrival
number; it breaks ties between rows with equal event times and orders rows
when lateness is judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


FEED_SCHEMAS: dict[str, StructType] = {
    "behavior_log": _schema(("seq", LongType), ("user_id", LongType), ("item_id", LongType),
                            ("category_id", IntegerType), ("behavior", StringType),
                            ("epoch_s", LongType)),
    "access_log": _schema(("seq", LongType), ("line", StringType)),
    "ad_clicks": _schema(("seq", LongType), ("user_id", LongType), ("ad_id", LongType),
                         ("province", StringType), ("city", StringType), ("epoch_s", LongType)),
    "market_events": _schema(("seq", LongType), ("user_id", LongType), ("behavior", StringType),
                             ("channel", StringType), ("epoch_ms", LongType)),
    "login_events": _schema(("seq", LongType), ("user_id", LongType), ("ip", StringType),
                            ("event_type", StringType), ("epoch_s", LongType)),
    "edge_logins": _schema(("seq", LongType), ("ip", StringType), ("user_id", LongType),
                           ("event_type", StringType), ("epoch_s", LongType)),
    "order_events": _schema(("seq", LongType), ("order_id", LongType), ("event_type", StringType),
                            ("tx_id", StringType), ("epoch_s", LongType)),
    "receipts": _schema(("seq", LongType), ("tx_id", StringType), ("pay_channel", StringType),
                        ("epoch_s", LongType)),
    "feed_lines": _schema(("seq", LongType), ("feed", StringType), ("arrived_s", LongType),
                          ("line", StringType)),
}


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its fixed schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def with_event_time(df: DataFrame, epoch_col: str = "epoch_s", unit: str = "s") -> DataFrame:
    """Add ``ts`` from an epoch column in seconds ('s') or milliseconds ('ms')."""
    conv = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return df.withColumn("ts", conv(F.col(epoch_col)))


def behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, user_id, item_id, category_id, behavior, epoch_s, ts."""
    return with_event_time(read_feed(spark, data_dir, "behavior_log"))


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, line: raw web-server log lines."""
    return read_feed(spark, data_dir, "access_log")


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, user_id, ad_id, province, city, epoch_s, ts."""
    return with_event_time(read_feed(spark, data_dir, "ad_clicks"))


def market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, user_id, behavior, channel, epoch_ms, ts (millisecond precision)."""
    return with_event_time(read_feed(spark, data_dir, "market_events"), "epoch_ms", "ms")


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, user_id, ip, event_type, epoch_s, ts."""
    return with_event_time(read_feed(spark, data_dir, "login_events"))


def edge_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, ip, user_id, event_type, epoch_s, ts: attempts as the web servers at the edge saw them."""
    return with_event_time(read_feed(spark, data_dir, "edge_logins"))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, order_id, event_type, tx_id, epoch_s, ts."""
    return with_event_time(read_feed(spark, data_dir, "order_events"))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, tx_id, pay_channel, epoch_s, ts."""
    return with_event_time(read_feed(spark, data_dir, "receipts"))
