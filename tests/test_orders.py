from tests.helpers import ORDER_COLS, RECEIPT_COLS, frame
from tidemark.operators.orders import (
    match_receipts,
    order_payment_status,
    order_timeouts,
    reconcile_payments,
)

BASE = 1_800_000_000


def _orders(spark, rows):
    return frame(spark, [(s, o, e, tx, BASE + t) for s, o, e, tx, t in rows], ORDER_COLS)


def _rel(ts):
    return int(ts.timestamp()) - BASE


def test_timeout_bounds_at_899_900_901(spark):
    rows = [(1, 1, "create", "", 0), (2, 1, "pay", "t1", 899),
            (3, 2, "create", "", 0), (4, 2, "pay", "t2", 900),
            (5, 3, "create", "", 0), (6, 3, "pay", "t3", 901)]
    timeouts = sorted((r.order_id, r.status, _rel(r.ts))
                      for r in order_timeouts(_orders(spark, rows)).collect())
    assert timeouts == [(1, "paid", 899), (2, "timeout", 900), (3, "timeout", 900)]
    status = sorted((r.order_id, r.status, _rel(r.ts))
                    for r in order_payment_status(_orders(spark, rows)).collect())
    assert status == [(1, "paid", 899), (2, "paid", 900), (3, "timeout", 900),
                      (3, "unexpected_pay", 901)]


def test_repeats_orphans_and_same_second(spark):
    rows = [(1, 1, "create", "", 0), (2, 1, "create", "", 10), (3, 1, "modify", "", 20),
            (4, 1, "pay", "a", 30), (5, 1, "pay", "a", 31),
            (6, 2, "pay", "b", 5),
            (8, 3, "create", "", 50), (7, 3, "pay", "c", 50)]
    status = sorted((r.order_id, r.status, _rel(r.ts))
                    for r in order_payment_status(_orders(spark, rows)).collect())
    assert status == [(1, "paid", 30), (1, "unexpected_pay", 31), (2, "unexpected_pay", 5),
                      (3, "timeout", 950), (3, "unexpected_pay", 50)]
    timeouts = sorted((r.order_id, _rel(r.create_ts), r.status)
                      for r in order_timeouts(_orders(spark, rows)).collect())
    assert timeouts == [(1, 0, "paid"), (1, 10, "paid"), (3, 50, "timeout")]


def test_resent_pay_copy_is_unexpected(spark):
    rows = [(1, 1, "create", "", 0), (2, 1, "pay", "a", 30), (2, 1, "pay", "a", 30)]
    status = sorted(r.status for r in order_payment_status(_orders(spark, rows)).collect())
    assert status == ["paid", "unexpected_pay"]


def test_receipt_band_is_inclusive(spark):
    orders = _orders(spark, [(i, i, "pay", f"t{i}", 100) for i in range(1, 5)])
    recs = frame(spark, [(1, "t1", "wechat", BASE + 96), (2, "t2", "alipay", BASE + 97),
                         (3, "t3", None, BASE + 105), (4, "t4", "wechat", BASE + 106)],
                 RECEIPT_COLS)
    pairs = sorted(r.tx_id for r in match_receipts(orders, recs).collect())
    assert pairs == ["t2", "t3"]
    settled = sorted((r.tx_id, r.status) for r in reconcile_payments(orders, recs).collect())
    assert settled == [("t1", "pay_without_receipt"), ("t1", "receipt_without_pay"),
                       ("t2", "matched"), ("t3", "matched"), ("t4", "pay_without_receipt"),
                       ("t4", "receipt_without_pay")]


def test_reconcile_keeps_earliest_per_side_and_one_side_empty(spark):
    orders = _orders(spark, [(1, 1, "pay", "x", 100), (2, 1, "pay", "x", 200)])
    recs = frame(spark, [(5, "x", "wechat", BASE + 300), (4, "x", "alipay", BASE + 101)],
                 RECEIPT_COLS)
    got = [(r.status, r.pay_channel) for r in reconcile_payments(orders, recs).collect()]
    assert got == [("matched", "alipay")]
    none = recs.where("seq < 0")
    assert [r.status for r in reconcile_payments(orders, none).collect()] == [
        "pay_without_receipt"]
    assert match_receipts(orders, none).count() == 0


def test_next_pay_across_a_chunk_edge(spark):
    # BASE is a multiple of 900 s, so 900 is where the next 15-minute chunk starts.
    rows = [(1, 1, "create", "", 600), (2, 1, "pay", "a", 1499),
            (3, 2, "create", "", 890), (4, 2, "modify", "", 895), (5, 2, "pay", "b", 1000),
            (6, 3, "create", "", 100), (7, 3, "pay", "c", 2000),
            (8, 4, "create", "", 899), (9, 4, "create", "", 1700), (10, 4, "pay", "d", 1790)]
    got = sorted((r.order_id, _rel(r.create_ts), r.status, _rel(r.ts))
                 for r in order_timeouts(_orders(spark, rows)).collect())
    assert got == [(1, 600, "paid", 1499), (2, 890, "paid", 1000), (3, 100, "timeout", 1000),
                   (4, 899, "paid", 1790), (4, 1700, "paid", 1790)]
