"""Small builders for hand-made test rows."""

from pyspark.sql import functions as F

LOGIN_COLS = "seq long, user_id long, ip string, event_type string, epoch_s long"
ORDER_COLS = "seq long, order_id long, event_type string, tx_id string, epoch_s long"
RECEIPT_COLS = "seq long, tx_id string, pay_channel string, epoch_s long"
CLICK_COLS = "seq long, user_id long, ad_id long, province string, city string, epoch_s long"
BEHAVIOR_COLS = ("seq long, user_id long, item_id long, category_id int, behavior string, "
                 "epoch_s long")


def frame(spark, rows, schema, epoch="epoch_s", unit="s"):
    df = spark.createDataFrame(rows, schema)
    conv = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return df.withColumn("ts", conv(F.col(epoch)))


def as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
