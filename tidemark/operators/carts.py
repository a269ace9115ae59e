"""Carts that were left: items put into the cart but not bought in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.operators.logins import login_failure_bursts


def cart_events(behavior: DataFrame) -> DataFrame:
    """Carts and purchases as events of their user and item: pair, ts, seq, kind, label."""
    pair = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("item_id").cast("string"))
    return behavior.where("behavior IN ('cart', 'buy')").select(
        pair.alias("pair"), "ts", "seq", F.col("behavior").alias("kind"), F.lit(None).cast("string").alias("label"))


def unanswered_carts(events: DataFrame, wait: str = "24 hours") -> DataFrame:
    """Carts that no purchase of the pair follows within ``wait``: pair, cart_ts, due_ts.

    A cart opens a wait, more carts in that time change nothing, and a purchase ends it. That is
    the rule of failed-login bursts: carts stand for the failures, a purchase for the success.
    """
    kind = F.when(F.col("kind") == "cart", "fail").otherwise("success")
    waits = login_failure_bursts(events.select(F.col("pair").alias("user_id"), "ts", "seq", kind.alias("event_type")),
                                 span=wait, min_failures=1, chunk=wait)
    due = F.timestamp_micros(F.unix_micros("first_ts") + to_micros(wait))
    return waits.select(F.col("user_id").alias("pair"), F.col("first_ts").alias("cart_ts"), due.alias("due_ts"))


def fallen_due(carts: DataFrame, behavior: DataFrame) -> DataFrame:
    """The unanswered ``carts`` whose wait was over at the latest event: user_id, item_id, cart_ts, due_ts."""
    ids = F.split("pair", ":")
    return (carts.where(F.col("due_ts") < behavior.agg(F.max("ts")).scalar())
            .select(ids[0].cast("long").alias("user_id"), ids[1].cast("long").alias("item_id"), "cart_ts", "due_ts"))


def abandoned_carts(behavior: DataFrame, wait: str = "24 hours") -> DataFrame:
    """Items put into the cart and not bought within ``wait``: user_id, item_id, cart_ts, due_ts."""
    return fallen_due(unanswered_carts(cart_events(behavior), wait), behavior)
