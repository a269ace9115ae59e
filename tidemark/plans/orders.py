"""Reports over order events and payment receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_day
from tidemark.operators import orders as ops
from tidemark.operators import summaries
from tidemark.sinks.routing import write_by_status
from tidemark.session import new_work_dir
from tidemark.sources.tables import order_events, receipts


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation as paid within fifteen minutes or timed out."""
    return ops.order_timeouts(order_events(spark, data_dir))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order settled as paid or timed out, plus every unexpected payment."""
    return ops.order_payment_status(order_events(spark, data_dir))


def match_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments paired with receipts from 3 s before to 5 s after."""
    return ops.match_receipts(order_events(spark, data_dir), receipts(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction settled once as matched or unmatched on one side."""
    return ops.reconcile_payments(order_events(spark, data_dir), receipts(spark, data_dir))


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and payment channel, how long customers take from order to payment."""
    delays = summaries.payment_delays(order_events(spark, data_dir), receipts(spark, data_dir))
    return summaries.delay_percentiles(summaries.delay_summaries(delays), "hour_start", "pay_channel")


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the payment status report per UTC day and status."""
    status = ops.order_payment_status(order_events(spark, data_dir))
    return (status.groupBy(utc_day("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("rows")))


def reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled transactions per UTC day, status and payment channel."""
    settled = ops.reconcile_payments(order_events(spark, data_dir), receipts(spark, data_dir))
    day = utc_day(F.coalesce(F.col("pay_ts"), F.col("receipt_ts")))
    return (settled.groupBy(day.alias("day"), "status", "pay_channel")
            .agg(F.count(F.lit(1)).alias("transactions")))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: creation, first payment, outcome, stray payments, receipt."""
    return ops.order_lifecycle(order_events(spark, data_dir), receipts(spark, data_dir))


def payment_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour: orders created, paid in time, timed out and receipted."""
    return ops.payment_funnel_hourly(order_events(spark, data_dir), receipts(spark, data_dir))


def route_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment status rows to one Parquet sub-folder per status and
    report the rows each received (read back from what was written)."""
    status = ops.order_payment_status(order_events(spark, data_dir))
    return write_by_status(status, new_work_dir(spark, "routed"))


# Reference SQL (DuckDB dialect) over the feeds registered as views under their
# own names. Tests compare the reports with these on small data.

ORDER_TIMEOUTS_SQL = """
WITH c AS (SELECT order_id, seq, epoch_s FROM order_events WHERE event_type = 'create'),
p AS (SELECT order_id, seq, epoch_s FROM order_events WHERE event_type = 'pay'),
j AS (
  SELECT c.order_id, c.epoch_s AS ces,
         (SELECT min(p.epoch_s) FROM p WHERE p.order_id = c.order_id
            AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))) AS pes
  FROM c)
SELECT order_id, make_timestamp(ces * 1000000) AS create_ts,
       CASE WHEN pes - ces < 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(CASE WHEN pes - ces < 900 THEN pes ELSE ces + 900 END * 1000000) AS ts
FROM j
"""

_OUTCOMES_SQL = """
WITH fc AS (
  SELECT order_id, epoch_s AS cs, seq AS cseq FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) AS n
    FROM order_events WHERE event_type = 'create')
  WHERE n = 1),
p AS (
  SELECT e.order_id, e.seq, e.epoch_s, e.tx_id,
         coalesce(fc.cs IS NOT NULL AND (e.epoch_s > fc.cs OR (e.epoch_s = fc.cs AND e.seq > fc.cseq))
                  AND e.epoch_s <= fc.cs + 900, false) AS elig
  FROM order_events e LEFT JOIN fc USING (order_id) WHERE e.event_type = 'pay'),
r AS (
  SELECT *, elig AND row_number() OVER (PARTITION BY order_id ORDER BY elig DESC, epoch_s, seq) = 1
         AS paying
  FROM p)
SELECT order_id, CASE WHEN paying THEN 'paid' ELSE 'unexpected_pay' END AS status,
       make_timestamp(epoch_s * 1000000) AS ts, tx_id
FROM r
UNION ALL
SELECT order_id, 'timeout', make_timestamp((cs + 900) * 1000000), NULL
FROM fc WHERE order_id NOT IN (SELECT order_id FROM r WHERE paying)
"""

ORDER_PAYMENT_STATUS_SQL = f"SELECT order_id, status, ts FROM ({_OUTCOMES_SQL})"

MATCH_RECEIPTS_SQL = """
SELECT o.tx_id, o.order_id, make_timestamp(o.epoch_s * 1000000) AS pay_ts, r.pay_channel,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts
FROM order_events o JOIN receipts r ON o.tx_id = r.tx_id
WHERE o.tx_id <> '' AND r.epoch_s BETWEEN o.epoch_s - 3 AND o.epoch_s + 5
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (
  SELECT tx_id, order_id, epoch_s AS pes FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS n
    FROM order_events WHERE tx_id <> '')
  WHERE n = 1),
r AS (
  SELECT tx_id, pay_channel, epoch_s AS res FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS n FROM receipts)
  WHERE n = 1),
j AS (
  SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, pes, pay_channel, res,
         coalesce(res BETWEEN pes - 3 AND pes + 5, false) AS hit
  FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, order_id, make_timestamp(pes * 1000000) AS pay_ts, pay_channel,
       make_timestamp(res * 1000000) AS receipt_ts, 'matched' AS status FROM j WHERE hit
UNION ALL
SELECT tx_id, order_id, make_timestamp(pes * 1000000), NULL, NULL, 'pay_without_receipt'
FROM j WHERE NOT hit AND pes IS NOT NULL
UNION ALL
SELECT tx_id, NULL, NULL, pay_channel, make_timestamp(res * 1000000), 'receipt_without_pay'
FROM j WHERE NOT hit AND res IS NOT NULL
"""

ORDER_STATUS_DAILY_SQL = f"""
SELECT ts::DATE AS day, status, count(*) AS rows FROM ({ORDER_PAYMENT_STATUS_SQL}) GROUP BY ALL
"""

RECONCILIATION_DAILY_SQL = f"""
SELECT coalesce(pay_ts, receipt_ts)::DATE AS day, status, pay_channel, count(*) AS transactions
FROM ({RECONCILE_PAYMENTS_SQL}) GROUP BY ALL
"""

ORDER_LIFECYCLE_SQL = f"""
WITH firsts AS (
  SELECT order_id,
         min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
         min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
  FROM order_events GROUP BY order_id),
o AS (
  SELECT order_id,
         max(CASE WHEN status IN ('paid', 'timeout') THEN status END) AS outcome,
         count(*) FILTER (WHERE status = 'unexpected_pay') AS unexpected_pays,
         max(CASE WHEN status = 'paid' THEN tx_id END) AS pay_tx_id
  FROM ({_OUTCOMES_SQL}) GROUP BY order_id),
s AS (
  SELECT tx_id, status FROM ({RECONCILE_PAYMENTS_SQL}) WHERE status <> 'receipt_without_pay')
SELECT f.order_id, make_timestamp(f.c * 1000000) AS created_ts,
       make_timestamp(f.p * 1000000) AS first_pay_ts, o.outcome,
       coalesce(o.unexpected_pays, 0) AS unexpected_pays, o.pay_tx_id, s.status AS receipt_status
FROM firsts f LEFT JOIN o USING (order_id) LEFT JOIN s ON s.tx_id = o.pay_tx_id
"""

PAYMENT_FUNNEL_HOURLY_SQL = f"""
SELECT date_trunc('hour', created_ts) AS hour_start, count(*) AS created,
       count(*) FILTER (WHERE outcome = 'paid') AS paid,
       count(*) FILTER (WHERE outcome = 'timeout') AS timed_out,
       count(*) FILTER (WHERE outcome = 'paid' AND receipt_status = 'matched') AS receipted
FROM ({ORDER_LIFECYCLE_SQL}) WHERE created_ts IS NOT NULL GROUP BY ALL
"""

ROUTE_OUTPUTS_SQL = f"""
SELECT status, count(*) AS rows FROM ({ORDER_PAYMENT_STATUS_SQL}) GROUP BY status
"""

REFERENCE_SQL = {
    "order_timeouts": ORDER_TIMEOUTS_SQL,
    "order_payment_status": ORDER_PAYMENT_STATUS_SQL,
    "match_receipts": MATCH_RECEIPTS_SQL,
    "reconcile_payments": RECONCILE_PAYMENTS_SQL,
    "order_status_daily": ORDER_STATUS_DAILY_SQL,
    "reconciliation_daily": RECONCILIATION_DAILY_SQL,
    "order_lifecycle": ORDER_LIFECYCLE_SQL,
    "payment_funnel_hourly": PAYMENT_FUNNEL_HOURLY_SQL,
    "route_outputs": ROUTE_OUTPUTS_SQL,
}
