"""Orders and payments: payment timeouts and receipt reconciliation.

Order events carry ``order_id``, ``event_type`` ('create', 'pay', 'modify'),
``tx_id`` (the payment transaction on 'pay', the empty string otherwise), ``ts``
and ``seq``. Rows of one order are taken in (ts, seq) order. No rule needs all
of an order's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import floor_div


def _is(event_type: str):
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def order_timeouts(orders: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Each 'create' paired with the first 'pay' after it: order_id, create_ts,
    status ('paid' when strictly within ``within``, else 'timeout'), ts (the pay
    time, or create time + within).

    Only a pay less than ``within`` after the create matters, so rows are cut
    into chunks of ``within`` per order: the next pay is looked up in the
    create's own chunk (a window per order and chunk) and otherwise is the
    first pay of the following chunk (an aggregate joined back). A busy order
    is spread over its chunks.
    """
    within_us = to_micros(within)
    rows = orders.select("order_id", "seq", "ts", "event_type").withColumn(
        "chunk", floor_div(F.unix_micros(F.col("ts")), within_us))
    # Reverse order: the growing frame ends just before the current row, so the
    # last pay seen is the nearest pay after it in forward order.
    after = Window.partitionBy("order_id", "chunk").orderBy(
        F.col("ts").desc(), F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "next_pay", F.last(F.when(_is("pay"), F.col("ts")), ignorenulls=True).over(after))
    next_chunk = (rows.where(_is("pay")).groupBy("order_id", "chunk")
                  .agg(F.min("ts").alias("first_pay"))
                  .select("order_id", (F.col("chunk") - 1).alias("chunk"), "first_pay"))
    creates = (rows.where(_is("create")).join(next_chunk, ["order_id", "chunk"], "left")
               .withColumn("next_pay", F.coalesce(F.col("next_pay"), F.col("first_pay"))))
    gap = F.unix_micros(F.col("next_pay")) - F.unix_micros(F.col("ts"))
    paid = F.col("next_pay").isNotNull() & (gap < F.lit(within_us))
    deadline = F.timestamp_micros(F.unix_micros(F.col("ts")) + F.lit(within_us))
    return creates.select(
        "order_id", F.col("ts").alias("create_ts"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("next_pay")).otherwise(deadline).alias("ts"))


def _settled_orders(orders: DataFrame, within_us: int) -> DataFrame:
    """One row per order: order_id, opened (first create), first_pay, pays, paying.

    ``opened`` and ``first_pay`` are (ts, seq) structs, ``pays`` counts payments. ``paying`` is
    the first payment up to the first create's deadline, (ts, seq, tx_id, copies), null when
    the order timed out or was never created. Only aggregates, which combine rows before
    the shuffle, and one join, which adaptive execution splits when one order is huge.
    """
    firsts = orders.groupBy("order_id").agg(
        F.min(F.when(_is("create"), F.struct("ts", "seq"))).alias("opened"),
        F.min(F.when(_is("pay"), F.struct("ts", "seq"))).alias("first_pay"),
        F.count(F.when(_is("pay"), F.lit(1))).alias("pays"))
    deadline_us = F.unix_micros(F.col("opened.ts")) + F.lit(within_us)
    in_time = (F.struct("ts", "seq") > F.col("opened")) & (F.unix_micros(F.col("ts")) <= deadline_us)
    paying = (orders.where(_is("pay")).groupBy("order_id", "ts", "seq", "tx_id")
              .agg(F.count(F.lit(1)).cast("int").alias("copies"))
              .join(firsts.where("opened IS NOT NULL").select("order_id", "opened"), "order_id").where(in_time)
              .groupBy("order_id").agg(F.min(F.struct("ts", "seq", "tx_id", "copies")).alias("paying")))
    return firsts.join(paying, "order_id", "left")


def order_payment_status(orders: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Settle each order: 'paid' (a pay up to the first create's deadline),
    'timeout' (at the deadline), 'unexpected_pay' for every other pay:
    order_id, status, ts. A late-paid order gives a timeout and an unexpected pay.

    Copies of the paying row become one 'paid' row and 'unexpected_pay' for the rest.
    """
    within_us = to_micros(within)
    settled = _settled_orders(orders, within_us)
    paying = settled.select("order_id", "paying")
    others = (orders.where(_is("pay")).join(paying, "order_id", "left")
              .where(F.col("paying").isNull() | (F.struct("ts", "seq") != F.struct("paying.ts", "paying.seq")))
              .select("order_id", F.lit("unexpected_pay").alias("status"), "ts"))
    paid = F.transform(F.sequence(F.lit(1), F.col("paying.copies")), lambda i: F.struct(
        F.when(i == 1, F.lit("paid")).otherwise(F.lit("unexpected_pay")).alias("status"),
        F.col("paying.ts").alias("ts")))
    timeout = F.array(F.struct(F.lit("timeout").alias("status"), F.timestamp_micros(
        F.unix_micros(F.col("opened.ts")) + F.lit(within_us)).alias("ts")))
    return others.unionByName(settled.where("opened IS NOT NULL").select(
        "order_id", F.inline(F.when(F.col("paying").isNull(), timeout).otherwise(paid))))


def payments(orders: DataFrame) -> DataFrame:
    """Order events that carry a transaction id (non-empty tx_id)."""
    return orders.where(F.coalesce(F.col("tx_id") != F.lit(""), F.lit(False)))


def _band(pay_ts: str, receipt_ts: str, before: str, after: str):
    pay_us, rec_us = F.unix_micros(F.col(pay_ts)), F.unix_micros(F.col(receipt_ts))
    return rec_us.between(pay_us - F.lit(to_micros(before)), pay_us + F.lit(to_micros(after)))


def match_receipts(orders: DataFrame, receipts: DataFrame, before: str = "3 seconds",
                   after: str = "5 seconds") -> DataFrame:
    """Every (payment, receipt) pair of a transaction with the receipt from
    ``before`` the payment to ``after`` it, both inclusive:
    tx_id, order_id, pay_ts, pay_channel, receipt_ts.

    Rows are joined by transaction and time bin, so a transaction id that very many rows
    share, such as a placeholder, spreads over its bins.
    """
    pays = payments(orders).select("tx_id", "order_id", F.col("ts").alias("pay_ts"))
    recs = receipts.select("tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))
    # The bins in which a payment's receipts can lie are two at most.
    before_us, after_us = to_micros(before), to_micros(after)
    width, paid = max(1, before_us + after_us), F.unix_micros("pay_ts")
    pays = pays.withColumn("bin", F.explode(F.sequence(
        floor_div(paid - F.lit(before_us), width), floor_div(paid + F.lit(after_us), width))))
    recs = recs.withColumn("bin", floor_div(F.unix_micros("receipt_ts"), width))
    return (pays.join(recs, ["tx_id", "bin"]).where(_band("pay_ts", "receipt_ts", before, after))
            .select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts"))


def reconcile_payments(orders: DataFrame, receipts: DataFrame, before: str = "3 seconds",
                       after: str = "5 seconds") -> DataFrame:
    """Settle each transaction once: tx_id, order_id, pay_ts, pay_channel,
    receipt_ts, status ('matched', 'pay_without_receipt', 'receipt_without_pay').

    Each side keeps its first row per tx_id by (ts, seq), found by an aggregate
    (partial before the shuffle). A kept pair inside the band matches; otherwise
    each kept side gives its own unmatched row.
    """
    pays = payments(orders).groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "order_id")).alias("pay"))
    recs = receipts.groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "pay_channel")).alias("receipt"))
    return settle_transactions(pays.join(recs, "tx_id", "full_outer"), before, after)


def settle_transactions(firsts: DataFrame, before: str, after: str) -> DataFrame:
    """Outcomes, as in :func:`reconcile_payments`, of transactions given by their first rows.

    ``firsts`` has tx_id, ``pay`` (ts, seq, order_id) and ``receipt`` (ts, seq, pay_channel);
    a side that has no row is null.
    """
    joined = firsts.select(
        "tx_id", F.col("pay.order_id").alias("order_id"), F.col("pay.ts").alias("pay_ts"),
        F.col("receipt.pay_channel").alias("pay_channel"), F.col("receipt.ts").alias("receipt_ts"))
    matched = F.coalesce(_band("pay_ts", "receipt_ts", before, after), F.lit(False))
    null_ts, null_str, null_id = (F.lit(None).cast("timestamp"), F.lit(None).cast("string"),
                                  F.lit(None).cast("long"))

    def row(order_id, pay_ts, channel, receipt_ts, status):
        return F.struct(order_id.alias("order_id"), pay_ts.alias("pay_ts"),
                        channel.alias("pay_channel"), receipt_ts.alias("receipt_ts"),
                        F.lit(status).alias("status"))

    lone_pay = row(F.col("order_id"), F.col("pay_ts"), null_str, null_ts, "pay_without_receipt")
    lone_rec = row(null_id, null_ts, F.col("pay_channel"), F.col("receipt_ts"),
                   "receipt_without_pay")
    both = row(F.col("order_id"), F.col("pay_ts"), F.col("pay_channel"), F.col("receipt_ts"),
               "matched")
    has_pay, has_rec = F.col("pay_ts").isNotNull(), F.col("receipt_ts").isNotNull()
    outcomes = F.when(matched, F.array(both)).otherwise(F.filter(
        F.array(F.when(has_pay, lone_pay), F.when(has_rec, lone_rec)), lambda x: x.isNotNull()))
    return (joined.select("tx_id", F.explode(outcomes).alias("o"))
            .select("tx_id", "o.order_id", "o.pay_ts", "o.pay_channel", "o.receipt_ts", "o.status"))


def order_lifecycle(orders: DataFrame, receipts: DataFrame, within: str = "15 minutes",
                    before: str = "3 seconds", after: str = "5 seconds") -> DataFrame:
    """One row per order: order_id, created_ts, first_pay_ts, outcome,
    unexpected_pays, pay_tx_id, receipt_status."""
    paid = F.col("paying").isNotNull()
    life = _settled_orders(orders, to_micros(within)).select(
        "order_id", F.col("opened.ts").alias("created_ts"), F.col("first_pay.ts").alias("first_pay_ts"),
        F.when(paid, F.lit("paid")).when(F.col("opened").isNotNull(), F.lit("timeout")).alias("outcome"),
        (F.col("pays") - paid.cast("long")).alias("unexpected_pays"), F.col("paying.tx_id").alias("pay_tx_id"))
    settled = (reconcile_payments(orders, receipts, before, after)
               .where(F.col("status") != "receipt_without_pay")
               .select(F.col("tx_id").alias("tx_key"), F.col("status").alias("receipt_status")))
    # Orders without a transaction are spread by their own number instead of sharing one key.
    has_tx = F.coalesce(F.col("pay_tx_id") != F.lit(""), F.lit(False))
    return (life.withColumn("tx_key", F.when(has_tx, F.col("pay_tx_id")).otherwise(F.col("order_id").cast("string")))
            .join(settled, "tx_key", "left")
            .withColumn("receipt_status", F.when(has_tx, F.col("receipt_status"))).drop("tx_key"))


def payment_funnel_hourly(orders: DataFrame, receipts: DataFrame, within: str = "15 minutes",
                          before: str = "3 seconds", after: str = "5 seconds") -> DataFrame:
    """Per UTC hour of an order's first create: created, paid, timed_out, receipted."""
    life = order_lifecycle(orders, receipts, within, before, after).where(
        F.col("created_ts").isNotNull())
    hour_us = 3_600_000_000
    us = F.unix_micros(F.col("created_ts"))
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(hour_us)))
    return (life.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count(F.when(F.col("outcome") == "paid", F.lit(1))).alias("paid"),
                 F.count(F.when(F.col("outcome") == "timeout", F.lit(1))).alias("timed_out"),
                 F.count(F.when((F.col("outcome") == "paid")
                                & (F.col("receipt_status") == "matched"), F.lit(1)))
                 .alias("receipted")))
