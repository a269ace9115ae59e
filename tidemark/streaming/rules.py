"""Failed-login, cart, order and receipt rules on the events of one key, for keyed streams.

Each rule states in a few lines of Python what the batch operator of the same name finds,
for the short lists of recent events that a stream holds per key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.operators import carts, logins, orders
from tidemark.streaming.keyed_state import Event, KeyRule, Outcome

_ALERT = "first_ts timestamp, last_ts timestamp, failures long"


def _close_pairs(events: list[Event], gap: int) -> Iterator[Outcome]:
    for a, b in zip(events, events[1:]):
        if a.kind == b.kind == "fail" and b.us - a.us <= gap:
            yield Outcome("alert", (a.seq, a.us, b.seq, b.us))


def _runs(events: list[Event], times: int, within: int) -> Iterator[Outcome]:
    for k in range(len(events) - times + 1):
        run = events[k:k + times]
        if all(e.kind == "fail" for e in run) and run[-1].us - run[0].us < within:
            yield Outcome("alert", (run[0].us, run[-1].us, times))


def _bursts(events: list[Event], span: int, least: int) -> Iterator[Outcome]:
    burst: list[Event] = []
    for event in [*events, None]:
        if burst and (event is None or event.us > burst[0].us + span):
            if len(burst) >= least:
                yield Outcome("alert", (burst[0].us, burst[-1].us, len(burst)), burst[0].us + span)
            burst = []
        if event and event.kind == "fail":
            burst.append(event)
        else:
            burst = []


def _unanswered(events: list[Event], wait: int) -> Iterator[Outcome]:
    carts = [e._replace(kind="fail" if e.kind == "cart" else "success") for e in events]
    for burst in _bursts(carts, wait, 1):
        yield Outcome("abandoned", (burst.values[0], burst.due), burst.due)


def _timeouts(events: list[Event], within: int) -> Iterator[Outcome]:
    paid = None
    for event in reversed(events):
        if event.kind == "pay":
            paid = event.us
        elif event.kind == "create":
            if paid is not None and paid - event.us < within:
                yield Outcome("paid", (event.us, paid))
            else:
                yield Outcome("timeout", (event.us, event.us + within), event.us + within)


def _payment_status(events: list[Event], within: int) -> Iterator[Outcome]:
    created = next((k for k, e in enumerate(events) if e.kind == "create"), len(events))
    until = events[created].us + within if created < len(events) else 0
    paying = next((k for k in range(created, len(events)) if events[k].kind == "pay" and events[k].us <= until), None)
    if paying is None and created < len(events):
        yield Outcome("timeout", (until,), until)
    for k, event in enumerate(events):
        if event.kind == "pay":
            yield Outcome("paid" if k == paying else "unexpected_pay", (event.us,))


def _receipt_pairs(events: list[Event], before: int, after: int) -> Iterator[Outcome]:
    receipts = [e for e in events if e.kind == "receipt"]
    times = [e.us for e in receipts]
    for pay in events:
        if pay.kind == "pay":
            for k in range(bisect_left(times, pay.us - before), bisect_right(times, pay.us + after)):
                order = None if pay.label is None else int(pay.label)
                yield Outcome("pair", (order, pay.us, receipts[k].label, receipts[k].us))


def _with_type(events: DataFrame) -> DataFrame:
    return events.withColumnRenamed("kind", "event_type").withColumnRenamed("label", "tx_id")


def _alerts(events: DataFrame, rule) -> DataFrame:
    return rule(_with_type(events)).withColumn("status", F.lit("alert"))


def login_pairs(max_gap: str = "2 seconds") -> KeyRule:
    """Close pairs of failed logins per account."""
    return KeyRule("user_id long", "first_seq long, first_ts timestamp, last_seq long, last_ts timestamp",
                   partial(_close_pairs, gap=to_micros(max_gap)),
                   lambda rows: _alerts(rows, partial(logins.login_failure_pairs, max_gap=max_gap)), reach=max_gap)


def login_pattern(times: int = 2, within: str = "5 seconds") -> KeyRule:
    """Runs of ``times`` successive failed logins of an account within ``within``."""
    return KeyRule("user_id long", _ALERT, partial(_runs, times=times, within=to_micros(within)),
                   lambda rows: _alerts(rows, partial(logins.consecutive_failures, times=times, within=within)),
                   reach=within)


def login_bursts(span: str = "2 seconds", min_failures: int = 2) -> KeyRule:
    """Failed-login bursts per account, final once event time has passed their deadline."""
    return KeyRule("user_id long", _ALERT, partial(_bursts, span=to_micros(span), least=min_failures),
                   lambda rows: _alerts(rows, partial(logins.login_failure_bursts, span=span, min_failures=min_failures)),
                   reach=span)


def abandoned_carts(wait: str = "24 hours") -> KeyRule:
    """Carts of a user and item without a purchase within ``wait``, published once that is over."""
    return KeyRule("pair string", "cart_ts timestamp, due_ts timestamp", partial(_unanswered, wait=to_micros(wait)),
                   lambda rows: carts.unanswered_carts(rows, wait).withColumn("status", F.lit("abandoned")), reach=wait)


def order_timeouts(within: str = "15 minutes") -> KeyRule:
    """Each order creation as paid within ``within`` or timed out."""
    return KeyRule("order_id long", "create_ts timestamp, ts timestamp", partial(_timeouts, within=to_micros(within)),
                   lambda rows: orders.order_timeouts(_with_type(rows), within), reach=within)


def order_payment_status(within: str = "15 minutes") -> KeyRule:
    """Each order settled as paid or timed out, plus unexpected payments."""
    return KeyRule("order_id long", "ts timestamp", partial(_payment_status, within=to_micros(within)),
                   lambda rows: orders.order_payment_status(_with_type(rows), within), once=("paid", "timeout"))


def receipt_pairs(before: str = "3 seconds", after: str = "5 seconds") -> KeyRule:
    """Payments paired with the receipts of their transaction in a time band."""

    def batch(events: DataFrame) -> DataFrame:
        pays = events.where("kind = 'pay'").withColumn("order_id", F.col("label").cast("long"))
        receipts = events.where("kind = 'receipt'").withColumnRenamed("label", "pay_channel")
        return orders.match_receipts(pays, receipts, before, after).withColumn("status", F.lit("pair"))

    return KeyRule("tx_id string", "order_id long, pay_ts timestamp, pay_channel string, receipt_ts timestamp",
                   partial(_receipt_pairs, before=to_micros(before), after=to_micros(after)), batch,
                   reach=max(before, after, key=to_micros))
