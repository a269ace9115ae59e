"""Usual ways to a purchase: categories that buyers look through, in order, before they buy."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_day
from tidemark.operators.sessions import join_days, session_parts
from tidemark.session import checkpoint_root

_SESSION = ["user_id", "session_start"]


def paths_before_purchase(behavior: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """The events with a category before the first purchase of each visit: user_id, session_start, at, category_id.

    ``at`` (time and seq) orders a visit's events. Rows equal in seq count once. Visits without a
    purchase are left out before their events are looked at, and users without one before visits are
    formed. Both these visits and the result are read several times, so they are settled in the shared
    checkpoint folder.
    """
    checkpoint_root(behavior.sparkSession)
    buyers = behavior.where("behavior = 'buy'").select("user_id").distinct()
    # Copies of a row neither move the bounds of a visit nor make it a buying one.
    events = behavior.select("user_id", "ts", "behavior").join(buyers, "user_id", "left_semi")
    buying = join_days(session_parts(events, gap), gap).where("purchases > 0").select(*_SESSION, "session_end").checkpoint()
    days = buying.withColumn("day", F.explode(F.sequence(utc_day("session_start"), utc_day("session_end"))))
    within = (behavior.select("user_id", utc_day("ts").alias("day"), "ts", F.struct("ts", "seq").alias("at"),
                              "category_id", "behavior")
              .join(days, ["user_id", "day"]).where("ts BETWEEN session_start AND session_end"))
    bought = within.where("behavior = 'buy'").groupBy(*_SESSION).agg(F.min("at").alias("bought"))
    return (within.where("category_id IS NOT NULL").join(bought, _SESSION).where("at < bought")
            .groupBy(*_SESSION, "at").agg(F.first("category_id").alias("category_id")).checkpoint())


def shortened(paths: DataFrame) -> DataFrame:
    """Leave out events that no pattern of up to three categories needs.

    Such a pattern can always start at the first event of its first category and end at the last
    event of its last one. For the category between, the first event after each of those starts
    is enough. A path so holds at most one event per pair of categories, plus the last of each,
    however long the visit was.
    """
    ends = paths.groupBy(*_SESSION, "category_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    starts = ends.groupBy(*_SESSION).agg(F.collect_list("first").alias("starts"))
    passed = F.size(F.filter("starts", lambda start: start < F.col("at")))
    after_each_start = (paths.join(starts, _SESSION).groupBy(*_SESSION, "category_id", passed.alias("passed"))
                        .agg(F.min("at").alias("at")))
    columns = [*_SESSION, "at", "category_id"]
    return after_each_start.select(*columns).union(
        ends.select(*_SESSION, F.col("last").alias("at"), "category_id")).distinct()


def purchase_paths(behavior: DataFrame, max_length: int = 3, min_share: float = 0.01,
                   gap: str = "30 minutes") -> DataFrame:
    """Lists of up to ``max_length`` (1 to 3) categories that many buyers went through in this order,
    with any others between: pattern, length, sessions, share.

    A pattern is kept if at least two visits, and ``min_share`` of all visits with a path, hold it.
    """
    if not 1 <= max_length <= 3:
        raise ValueError("max_length must be 1, 2 or 3")
    path = F.transform(F.array_sort(F.collect_list(F.struct("at", "category_id"))), lambda e: F.array(e["category_id"]))
    sequences = shortened(paths_before_purchase(behavior, gap)).groupBy(*_SESSION).agg(path.alias("sequence"))
    # The search reads the sequences several times, its last part only when the result is read.
    sequences = sequences.select("sequence").checkpoint()
    total = sequences.count()
    # The share is compared exactly below; rounding must not cost a pattern here.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=max_length)
    share = F.col("freq") / F.lit(total)
    return (miner.findFrequentSequentialPatterns(sequences).where((F.col("freq") >= 2) & (share >= min_share))
            .select(F.array_join(F.transform("sequence", lambda step: step[0].cast("string")), ">").alias("pattern"),
                    F.size("sequence").alias("length"), F.col("freq").alias("sessions"), share.alias("share")))
