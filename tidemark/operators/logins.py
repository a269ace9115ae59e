"""Failed-login alerts: bursts, close pairs and runs of consecutive failures.

Rows of one account are taken in (ts, seq) order. A failure is an event type of
exactly ``'fail'``; anything else ('success', 'FAIL', null) is a non-failure and
breaks a run of failures. All three rules are window functions over each
account's ordered rows; nothing is filtered before ordering, because a
non-failure between two failures matters. Windows run per account and hour of
event time, with neighbouring rows carried across hour edges, so an account
under attack is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.operators.sequences import CARRIED, CHUNK, next_in_key, with_carry


def is_failure(event_type: str = "event_type") -> Column:
    return F.coalesce(F.col(event_type) == F.lit("fail"), F.lit(False))


def _by_account(key: str = "user_id") -> Window:
    return Window.partitionBy(key).orderBy("ts", "seq")


def _by_chunk(key: str = "user_id") -> Window:
    """An account's rows within one chunk of event time (see operators.sequences)."""
    return Window.partitionBy(key, CHUNK).orderBy("ts", "seq")


def login_failure_pairs(logins: DataFrame, max_gap: str = "2 seconds",
                        chunk: str = "1 hour") -> DataFrame:
    """Every two adjacent failures of an account at most ``max_gap`` apart:
    user_id, first_seq, first_ts, last_seq, last_ts."""
    rows = with_carry(logins.select("user_id", "seq", "ts", is_failure().alias("fail")),
                      "user_id", 1, chunk)
    order = _by_chunk()
    prev = rows.select(
        "*", F.lag("fail").over(order).alias("p_fail"), F.lag("seq").over(order).alias("p_seq"),
        F.lag("ts").over(order).alias("p_ts")).where(~F.col(CARRIED))
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("p_ts"))
    return (prev.where(F.col("fail") & F.coalesce(F.col("p_fail"), F.lit(False))
                       & (gap <= F.lit(to_micros(max_gap))))
            .select("user_id", F.col("p_seq").alias("first_seq"), F.col("p_ts").alias("first_ts"),
                    F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts")))


def consecutive_failures(logins: DataFrame, times: int = 2, within: str = "5 seconds",
                         chunk: str = "1 hour") -> DataFrame:
    """Every run of ``times`` adjacent failures of an account whose last minus
    first time is strictly below ``within``: user_id, first_ts, last_ts, failures.
    Runs overlap."""
    if times < 1:
        raise ValueError("times must be at least 1")
    rows = logins.select("user_id", "seq", "ts", is_failure().alias("fail"))
    if times > 1:
        rows = with_carry(rows, "user_id", times - 1, chunk)
        order = _by_chunk()
    else:
        rows = rows.withColumn(CARRIED, F.lit(False))
        order = _by_account()
    frame = order.rowsBetween(1 - times, 0)
    tagged = rows.select(
        "user_id", "ts", CARRIED,
        F.sum(F.col("fail").cast("int")).over(frame).alias("fails"),
        F.lag("ts", times - 1).over(order).alias("first_ts") if times > 1
        else F.col("ts").alias("first_ts")).where(~F.col(CARRIED))
    span = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("first_ts"))
    return (tagged.where((F.col("fails") == times) & F.col("first_ts").isNotNull()
                         & (span < F.lit(to_micros(within))))
            .select("user_id", "first_ts", F.col("ts").alias("last_ts"),
                    F.lit(times).cast("long").alias("failures")))


def _segmented_failures(logins: DataFrame, key: str, span_us: int, chunk: str, *others: str) -> DataFrame:
    """Failures with the segment they stand in: key, _chunk, segment, us, stop_us and other columns.

    A segment starts where a failure follows none of its key, a non-failure or a gap
    above the span; it is named by the (ts, seq) of that failure. Every segment opens a
    burst, so segments are independent. ``stop_us`` is the time of the non-failure that
    follows directly, if one does.
    """
    base = logins.select(key, "seq", "ts", F.unix_micros(F.col("ts")).alias("us"), is_failure().alias("fail"),
                         *others)
    rows = with_carry(base, key, 1, chunk)
    order = _by_chunk(key)
    nxt = next_in_key(rows.where(~F.col(CARRIED)), key, ["us", "fail"])
    rows = (rows.select(
        "*",
        F.lag("us").over(order).alias("p_us"), F.lag("fail").over(order).alias("p_fail"),
        F.lead("us").over(order).alias("n_us"), F.lead("fail").over(order).alias("n_fail"))
        .where(~F.col(CARRIED))
        .join(nxt, [key, CHUNK], "left")
        .withColumn("n_fail", F.when(F.col("n_us").isNull(), F.col("_next.fail"))
                    .otherwise(F.col("n_fail")))
        .withColumn("n_us", F.coalesce(F.col("n_us"), F.col("_next.us"))))
    starts = (F.col("fail") & (F.col("p_us").isNull() | ~F.col("p_fail")
                                | (F.col("us") - F.col("p_us") > F.lit(span_us))))
    # The latest start in the failure's chunk, else the latest start of earlier chunks.
    start_key = F.when(starts, F.struct("us", "seq"))
    rows = rows.withColumn("_start", F.last(start_key, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunk_starts = (rows.groupBy(key, CHUNK).agg(F.max(start_key).alias("_last_start"))
                    .select(key, CHUNK, F.last("_last_start", ignorenulls=True).over(
                        Window.partitionBy(key).orderBy(CHUNK).rowsBetween(
                            Window.unboundedPreceding, -1)).alias("_carried_start")))
    return (rows.where(F.col("fail")).join(chunk_starts, [key, CHUNK], "left")
            .select(key, CHUNK, F.coalesce("_start", "_carried_start").alias("segment"), "us",
                    F.when(~F.col("n_fail"), F.col("n_us")).alias("stop_us"), *others))


def _with_burst_start(rows: DataFrame, key: str, span_us: int) -> DataFrame:
    """Failures per event time (failures, stop_us) with the start of their burst, ``first_us``.

    Within a segment a burst ends at the first failure after its deadline, which opens the
    next one. Each chunk of a segment is worked on alone: it first finds, for every time at
    which a burst could open first, which burst is open at its end. These few moves per
    chunk are followed from the segment's start, and then each chunk knows the burst that
    reaches into it. A segment of any length thus spreads over its chunks.
    """
    span = F.lit(span_us)
    times = rows.groupBy(key, "segment", CHUNK, "us").agg(
        F.count(F.lit(1)).alias("failures"), F.min("stop_us").alias("stop_us"))
    pieces = times.groupBy(key, "segment", CHUNK).agg(
        F.array_sort(F.collect_list(F.struct("us", "failures", "stop_us"))).alias("points"))
    pieces = pieces.withColumn("times", F.col("points.us"))

    def opened(start: Column, t: Column) -> Column:
        return F.when(t > start + span, t).otherwise(start)

    # A burst from before the chunk reaches less than a span into it.
    first = F.filter("times", lambda t, i: (i == 0) | (F.get("times", i - 1) <= F.get("times", F.lit(0)) + span))
    moves = F.transform(first, lambda e: F.struct(
        e.alias("at"), F.aggregate(F.filter("times", lambda t: t > e), e, opened).alias("last")))
    chain = (pieces.select(key, "segment", F.struct(CHUNK, moves.alias("moves")).alias("piece"))
             .groupBy(key, "segment").agg(F.array_sort(F.collect_list("piece")).alias("chain"))
             .where(F.size("chain") > 1))

    def follow(acc: Column, piece: Column) -> Column:
        move = F.get(F.filter(piece["moves"], lambda m: acc["open"].isNull() | (m["at"] > acc["open"] + span)), F.lit(0))
        return F.struct(F.coalesce(move["last"], acc["open"]).alias("open"), F.concat(
            acc["reach"], F.array(F.struct(piece[CHUNK].alias(CHUNK), acc["open"].alias("reaching")))).alias("reach"))

    zero = F.struct(F.lit(None).cast("bigint").alias("open"),
                    F.array().cast(f"array<struct<{CHUNK}:bigint,reaching:bigint>>").alias("reach"))
    reaching = chain.select(key, "segment", F.explode(F.aggregate("chain", zero, follow)["reach"]).alias("r")).select(
        key, "segment", f"r.{CHUNK}", "r.reaching")
    start = F.coalesce(F.col("reaching"), F.get("times", F.lit(0)))
    starts = F.aggregate("times", F.array(start), lambda found, t: F.concat(
        found, F.array(opened(F.element_at(found, -1), t))))
    # The first of the starts belongs to the burst before the first point.
    joined = F.transform("points", lambda p, i: F.struct(p["us"], p["failures"], p["stop_us"], F.get(
        F.col("starts"), i + 1).alias("first_us")))
    return (pieces.join(reaching, [key, "segment", CHUNK], "left").withColumn("starts", starts)
            .select(key, "segment", F.inline(joined).alias("us", "failures", "stop_us", "first_us")))


def _bursts(times: DataFrame, key: str, span_us: int, min_failures: int) -> DataFrame:
    """Bursts that nothing cancels: key, segment, first_us, last_us, failures."""
    kept = F.col("stop_us").isNull() | (F.col("stop_us") > F.col("first_us") + F.lit(span_us))
    return (times.groupBy(key, "segment", "first_us")
            .agg(F.max("us").alias("last_us"), F.sum("failures").alias("failures"),
                 F.min("stop_us").alias("stop_us"))
            .where(kept & (F.col("failures") >= min_failures)).drop("stop_us"))


def login_failure_bursts(logins: DataFrame, span: str = "2 seconds",
                         min_failures: int = 2, chunk: str = "1 hour") -> DataFrame:
    """Bursts of failures not cancelled before their deadline:
    user_id, first_ts, last_ts, failures.

    A failure opens a burst with deadline ts + span; failures up to the deadline
    join it, a non-failure up to the deadline cancels it, and the first row after
    the deadline closes it (a closed burst with at least ``min_failures``
    failures is reported; the end of the data also closes it).
    """
    span_us = to_micros(span)
    rows = _segmented_failures(logins, "user_id", span_us, chunk)
    return _bursts(_with_burst_start(rows, "user_id", span_us), "user_id", span_us, min_failures).select(
        "user_id", F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"), "failures")


def login_bursts_by_ip(logins: DataFrame, span: str = "2 seconds", min_failures: int = 2,
                       chunk: str = "1 hour") -> DataFrame:
    """The bursts of :func:`login_failure_bursts` per client address, whatever the account:
    ip, first_ts, last_ts, failures, accounts.

    ``accounts`` counts the distinct accounts that a burst's failures name, so one address
    that tries many accounts stands out. Rows without an address are left out.
    """
    span_us = to_micros(span)
    rows = _segmented_failures(logins.where("ip != ''"), "ip", span_us, chunk, "user_id")
    times = _with_burst_start(rows, "ip", span_us)
    accounts = (rows.where("user_id IS NOT NULL").select("ip", "segment", "us", "user_id").distinct()
                .join(times.select("ip", "segment", "us", "first_us"), ["ip", "segment", "us"])
                .groupBy("ip", "segment", "first_us").agg(F.count_distinct("user_id").alias("accounts")))
    return (_bursts(times, "ip", span_us, min_failures).join(accounts, ["ip", "segment", "first_us"], "left")
            .select("ip", F.timestamp_micros("first_us").alias("first_ts"),
                    F.timestamp_micros("last_us").alias("last_ts"), "failures",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")))


def burst_accounts(logins: DataFrame, span: str = "2 seconds", min_failures: int = 2,
                   chunk: str = "1 hour") -> DataFrame:
    """Each address with each account that failures of its reported bursts name: ip, user_id.

    The bursts are those of :func:`login_bursts_by_ip`.
    """
    span_us = to_micros(span)
    rows = _segmented_failures(logins.where("ip != ''"), "ip", span_us, chunk, "user_id")
    times = _with_burst_start(rows, "ip", span_us)
    reported = _bursts(times, "ip", span_us, min_failures).select("ip", "segment", "first_us")
    return (rows.where("user_id IS NOT NULL").select("ip", "segment", "us", "user_id").distinct()
            .join(times.select("ip", "segment", "us", "first_us"), ["ip", "segment", "us"])
            .join(reported, ["ip", "segment", "first_us"], "left_semi").select("ip", "user_id").distinct())


def broken_into_accounts(logins: DataFrame, behavior: DataFrame, min_accounts: int = 2,
                         span: str = "2 seconds", min_failures: int = 2) -> DataFrame:
    """Accounts that an attacking address logged into: user_id, ts, ip, addresses, purchases.

    An address attacks from its first reported burst that tries at least ``min_accounts``
    accounts. ``ts`` and ``ip`` are those of the first break-in, ``addresses`` counts the
    addresses that got in, ``purchases`` what was bought on the account since then.
    """
    attacks = (login_bursts_by_ip(logins, span, min_failures).where(F.col("accounts") >= min_accounts)
               .groupBy("ip").agg(F.min("first_ts").alias("since")))
    entries = (logins.where("event_type = 'success' AND user_id IS NOT NULL").join(attacks, "ip")
               .where("ts >= since"))
    # An address that got in very often combines to one row per account before the shuffle.
    broken = (entries.groupBy("user_id", "ip").agg(F.min(F.struct("ts", "seq", "ip")).alias("first"))
              .groupBy("user_id").agg(F.min("first").alias("first"), F.count("*").alias("addresses")))
    bought = (behavior.where("behavior = 'buy'").join(broken.select("user_id", F.col("first.ts").alias("since")), "user_id")
              .where("ts >= since").select("user_id", "seq").distinct()
              .groupBy("user_id").agg(F.count("*").alias("purchases")))
    return (broken.join(bought, "user_id", "left")
            .select("user_id", "first.ts", "first.ip", "addresses", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases")))


def login_alert_comparison(logins: DataFrame) -> DataFrame:
    """Per account, alerts raised by each rule at its defaults:
    user_id, bursts, pairs, matches."""
    tagged = (login_failure_bursts(logins).select("user_id", F.lit("b").alias("rule"))
              .unionByName(login_failure_pairs(logins).select("user_id", F.lit("p").alias("rule")))
              .unionByName(consecutive_failures(logins).select("user_id", F.lit("m").alias("rule"))))
    return tagged.groupBy("user_id").agg(
        F.count(F.when(F.col("rule") == "b", F.lit(1))).alias("bursts"),
        F.count(F.when(F.col("rule") == "p", F.lit(1))).alias("pairs"),
        F.count(F.when(F.col("rule") == "m", F.lit(1))).alias("matches"))
