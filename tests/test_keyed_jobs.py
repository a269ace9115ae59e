"""Keyed streaming jobs equal their batch rules when rows come late and keys are active across midnight."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import logins, orders
from tidemark.sources.tables import FEED_SCHEMAS, with_event_time
from tidemark.streaming import jobs, keyed_state, rules
from tidemark.streaming.keyed_state import _GROUPS, Event, found_so_far

DAY, BASE = 86_400, 1_772_409_600
RULES = {
    "bursts": ("login_events", jobs.login_attempts, rules.login_bursts, logins.login_failure_bursts),
    "pairs": ("login_events", jobs.login_attempts, rules.login_pairs, logins.login_failure_pairs),
    "pattern": ("login_events", jobs.login_attempts, rules.login_pattern, logins.consecutive_failures),
    "timeouts": ("order_events", jobs.order_steps, rules.order_timeouts, orders.order_timeouts),
    "payment_status": ("order_events", jobs.order_steps, rules.order_payment_status, orders.order_payment_status),
}


def _rows(df, columns):
    return sorted(str([r[c] for c in columns]) for r in df.collect())


def _write(spark, folder, feed, rows, parts):
    for part in range(parts):
        spark.createDataFrame(rows[part::parts], FEED_SCHEMAS[feed]).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{feed}.parquet"))


def _around_midnight(feed, rng, n=240):
    """Made-up events of a few keys close to three midnights, in random order of arrival."""
    rows = []
    for seq in range(n):
        key = rng.choice([1, 1, 1, 2, 3, 4])
        spread = 4 if feed == "login_events" else 1200
        at = BASE + rng.randint(1, 3) * DAY + rng.randint(-spread, spread)
        if feed == "login_events":
            rows.append((seq, key, "10.0.0.1", rng.choice(["fail", "fail", "fail", "success"]), at))
        else:
            kind = rng.choice(["create", "pay", "modify"])
            rows.append((seq, key, kind, f"t{seq}" if kind == "pay" else "", at))
    return rows


@pytest.mark.parametrize("name", RULES)
def test_rule_on_events_equals_operator(spark, name):
    feed, events, rule, operator = RULES[name]
    table = with_event_time(spark.createDataFrame(_around_midnight(feed, random.Random(8), 600), FEED_SCHEMAS[feed]))
    by_key = {}
    for key, ts, *rest in events(table).withColumn("ts", F.unix_micros("ts")).orderBy("ts", "seq").collect():
        by_key.setdefault(key, []).append(Event(ts, *rest))
    found = [(key, *((o.status,) if o.status != "alert" else ()), *o.values)
             for key, own in by_key.items() for o in rule().outcomes(own)]
    names = [n for n in rule().schema.names if n in operator(table).columns]
    expected = operator(table).select(*(F.unix_micros(n) if n.endswith("ts") else n for n in names)).collect()
    assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in expected) and found


@pytest.mark.parametrize("name", ["bursts", "payment_status"])
def test_job_equals_rule_across_midnight(spark, scratch, name):
    """Some events come later than the job keeps earlier ones, others in time."""
    feed, events, rule, operator = RULES[name]
    rows = _around_midnight(feed, random.Random(7))
    _write(spark, scratch, feed, rows[:160], 1)
    work = os.path.join(scratch, "job")
    jobs.run_rule(spark, scratch, [feed], events, rule(), work)
    _write(spark, scratch, feed, rows[160:], 1)
    got = jobs.run_rule(spark, scratch, [feed], events, rule(), work)
    expected = operator(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS[feed])))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert expected.count() > 0


def test_timeouts_wait_for_event_time_and_settled_orders_leave(spark, scratch):
    rule, work = rules.order_payment_status(), os.path.join(scratch, "job")

    def statuses(rows):
        _write(spark, scratch, "order_events", rows, 1)
        jobs.run_rule(spark, scratch, ["order_events"], jobs.order_steps, rule, work, "1 hour")
        table = with_event_time(spark.read.parquet(f"{scratch}/order_events.parquet"))
        found = found_so_far(spark, rule, work, jobs.order_steps(table), ended=False)
        return sorted((r.order_id, r.status) for r in found.collect())

    assert statuses([(1, 1, "create", "", BASE), (2, 2, "create", "", BASE + 10), (3, 2, "pay", "t2", BASE + 20)]) == [
        (2, "paid")]
    # Event time reaches order 1's deadline, which is inclusive.
    assert statuses([(4, 3, "create", "", BASE + 900)]) == [(2, "paid")]
    assert statuses([(5, 3, "pay", "t3", BASE + 950), (6, 1, "pay", "t1", BASE + 960)]) == [
        (1, "timeout"), (1, "unexpected_pay"), (2, "paid"), (3, "paid")]
    # Two days later all these orders are gone from the state; a late payment still settles order 1 anew.
    later = statuses([(7, 4, "create", "", BASE + 2 * DAY)])
    held = spark.read.format("statestore").option("path", f"{work}/checkpoint").option("stateVarName", "recently").load()
    assert [r.order_id for r in held.select("key.order_id").collect()] == [4] and len(later) == 4
    assert statuses([(8, 1, "pay", "t0", BASE + 5)]) == [
        (1, "paid"), (1, "unexpected_pay"), (2, "paid"), (3, "paid")]


#: Jobs whose keys are numbers, with the kinds of events that they follow.
NUMBERED = {
    "payment_status": ["create", "pay"],
    "timeouts": ["create", "pay"],
    "pairs": ["fail", "fail"],
    "pattern": ["fail", "fail"],
}


@pytest.mark.parametrize("name", NUMBERED)
def test_keys_share_state_and_keep_their_own_results(spark, scratch, name):
    """Keys of one group take one row of state, also when later events reach only some of them."""
    feed, events, rule, operator = RULES[name]
    first, second = NUMBERED[name]
    work, keys, rows = os.path.join(scratch, "job"), [5 + k * _GROUPS for k in range(20)], []
    for kind, some, at in ((first, keys, BASE), (second, keys[::2], BASE + 1)):
        new = [(len(rows) + k, key, "10.0.0.1", kind, at) if feed == "login_events" else
               (len(rows) + k, key, kind, f"t{key}" if kind == "pay" else "", at) for k, key in enumerate(some)]
        rows += new
        _write(spark, scratch, feed, new, 1)
        got = jobs.run_rule(spark, scratch, [feed], events, rule(), work)
        expected = operator(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS[feed])))
        assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert expected.count() >= 10
    held = spark.read.format("statestore").option("path", f"{work}/checkpoint").option("stateVarName", "recently").load()
    assert held.count() == 1


def test_no_receipt_pair_is_lost_whatever_came_before(spark, scratch):
    """Pairs dated 2100, then pairs of today and some eleven years old, each side in its own run."""
    far, old, work = 4_102_444_800, BASE - 11 * 365 * DAY, os.path.join(scratch, "job")
    times = {"t1": far, "t2": BASE, "t3": old, "t4": BASE + 7}
    pays = [(k, k, "pay", tx, at) for k, (tx, at) in enumerate(times.items())]
    receipts = [(k, tx, "alipay", at + 2) for k, (tx, at) in enumerate(times.items())] + [(9, "t2", None, BASE - 3)] * 2

    def run(new_pays, new_receipts):
        _write(spark, scratch, "order_events", new_pays, 1)
        _write(spark, scratch, "receipts", new_receipts, 1)
        return jobs.run_rule(spark, scratch, ["order_events", "receipts"], jobs.transaction_sides, rules.receipt_pairs(), work)

    assert run(pays[:1], receipts[:1]).count() == 1
    run(pays[1:], receipts[4:5])
    got = run([(20, 20, "create", "", BASE)], receipts[1:4] + receipts[5:])
    expected = orders.match_receipts(*(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS[feed]))
                                       for feed, rows in (("order_events", pays), ("receipts", receipts))))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns) and expected.count() == 6


def test_transactions_share_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_state, "_GROUPS", 2)
    work, pays = os.path.join(scratch, "job"), [(k, k, "pay", f"t{k}", BASE + k) for k in range(30)]
    receipts = [(k, f"t{k}", "alipay", BASE + k + k % 8) for k in range(30)]
    _write(spark, scratch, "order_events", pays, 1)
    _write(spark, scratch, "receipts", receipts, 1)
    got = jobs.run_rule(spark, scratch, ["order_events", "receipts"], jobs.transaction_sides, rules.receipt_pairs(), work)
    assert sorted(r.order_id for r in got.collect()) == [k for k in range(30) if k % 8 <= 5]
    held = spark.read.format("statestore").option("path", f"{work}/checkpoint").option("stateVarName", "recently").load()
    assert held.count() == 2


def test_events_reach_the_state_in_bundles(spark, monkeypatch):
    """The state gets a row per group, not per event, and one row that carries the latest time."""
    monkeypatch.setattr(keyed_state, "_GROUPS", 3)
    events = spark.range(0, 5000, 1, 1).selectExpr("id % 700 AS user_id", "timestamp_seconds(id) AS ts", "id AS seq",
                                                    "'fail' AS kind", "CAST(NULL AS STRING) AS label")
    rows = keyed_state.in_bundles(events, rules.login_pairs()).collect()
    assert sorted(r.part for r in rows if r.latest is None) == [0, 1, 2]
    assert [(r.events, r.latest) for r in rows if r.latest is not None] == [(None, 4999 * 1_000_000)]
    held = [event for r in rows if r.events for event in zip(*json.loads(r.events).values())]
    assert sorted(held, key=lambda e: e[2]) == [(k % 700, k * 1_000_000, k, "fail", None) for k in range(5000)]


def test_any_text_passes_through_the_state(spark, scratch):
    """Transaction ids and channels made up of quotes, escapes and signs beyond ASCII."""
    texts = ['"', "\\", "a\nb\t", "é\U0001f600", "null", "[1]", " x "]
    pays = [(k, k, "pay", tx, BASE + k) for k, tx in enumerate(texts)]
    receipts = [(k, tx, None if tx == "null" else tx, BASE + k) for k, tx in enumerate(texts)]
    _write(spark, scratch, "order_events", pays, 1)
    _write(spark, scratch, "receipts", receipts, 1)
    got = jobs.run_rule(spark, scratch, ["order_events", "receipts"], jobs.transaction_sides, rules.receipt_pairs(),
                        os.path.join(scratch, "job"))
    assert sorted((r.order_id, r.tx_id, r.pay_channel) for r in got.collect()) == [
        (k, tx, channel) for k, tx, channel, _ in receipts]


def test_reconciliation_with_late_first_rows(spark, scratch):
    rng = random.Random(3)
    pays = [(k, k, "pay", f"t{rng.randint(0, 30)}", BASE + rng.randint(0, 40)) for k in range(60)]
    receipts = [(k, rng.choice([None, f"t{rng.randint(0, 40)}"]), "alipay", BASE + rng.randint(0, 40))
                for k in range(60)]
    step, work = jobs.ReceiptReconcileStep, os.path.join(scratch, "job")
    for part in range(2):
        _write(spark, scratch, "order_events", pays[part::2], 1)
        _write(spark, scratch, "receipts", receipts[part::2], 1)
        _, got = jobs.run_stream(spark, jobs.payments_and_receipts(spark, scratch), step(), work)
    expected = orders.reconcile_payments(
        *(with_event_time(spark.createDataFrame(rows, FEED_SCHEMAS[feed]))
          for feed, rows in (("order_events", pays), ("receipts", receipts))))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
