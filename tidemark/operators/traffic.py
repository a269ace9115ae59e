"""Shop traffic from the behaviour log: views per item, page views, visitors.

Inputs are behaviour events with ``user_id``, ``item_id``, ``behavior`` and
``ts`` (and ``seq`` where order matters). A page view is a row whose behaviour is
exactly ``'pv'``; dirty spellings ('PV', 'pv ', '') and nulls are not views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from tidemark.functions.hashing import DEFAULT_BITS, visitor_bit
from tidemark.functions.timecols import floor_div, window_end_of
from tidemark.operators.ordering import seq_bucket_width
from tidemark.operators.ranking import leaderboard_text, top_n
from tidemark.operators.windows import sliding_count, tumbling_count


def is_page_view(behavior: str = "behavior") -> Column:
    """Filter for page views. A plain equality (null for a null behaviour, so
    the row is dropped) that Spark pushes down to the Parquet scan."""
    return F.col(behavior) == F.lit("pv")


def item_view_counts(behavior: DataFrame, size: str = "1 hour",
                     slide: str = "5 minutes") -> DataFrame:
    """Page views per item and sliding window: item_id, window_end, cnt."""
    return sliding_count(behavior.where(is_page_view()), ["item_id"], size, slide)


def hot_items(behavior: DataFrame, n: int = 5, size: str = "1 hour",
              slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items per window by views, ties broken by item id:
    window_end, rank, item_id, cnt."""
    ranked = top_n(item_view_counts(behavior, size, slide),
                   [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def item_leaderboard(hot: DataFrame) -> DataFrame:
    """One text block per window of a hot-items ranking: window_end, report."""
    line = F.format_string("%d. item %d: %d", F.col("rank"), F.col("item_id"), F.col("cnt"))
    return leaderboard_text(hot, line)


def hot_item_appearances(hot: DataFrame) -> DataFrame:
    """Per item that ever ranks: windows, best_rank, first_end, last_end, views."""
    return hot.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("windows"), F.min("rank").alias("best_rank"),
        F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"),
        F.max("cnt").alias("views"))


def page_views(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Page views per tumbling window: window_end, pv."""
    return tumbling_count(behavior.where(is_page_view()), [], size, out="pv")


def page_views_salted(behavior: DataFrame, size: str = "1 hour", salts: int = 4) -> DataFrame:
    """Page views counted in two stages: per window and salt, then per window.

    The salt is a hash of the row's own content, so a retried task puts every
    row in the same salt again. Spreading a hot hour over ``salts`` groups keeps
    its first-stage count off a single reducer.
    """
    views = behavior.where(is_page_view())
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in views.columns if c != "ts"]), F.lit(salts))
    partial = (views.select(window_end_of("ts", size).alias("window_end"), salt.alias("salt"))
               .groupBy("window_end", "salt").agg(F.count(F.lit(1)).alias("part")))
    return partial.groupBy("window_end").agg(F.sum("part").cast("long").alias("pv"))


def page_views_per_visitor(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per window: pv, distinct viewing users, and pv per viewer."""
    views = behavior.where(is_page_view()).select(
        window_end_of("ts", size).alias("window_end"), "user_id")
    return (views.groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("visitors"))
            .withColumn("views_per_visitor", F.col("pv") / F.col("visitors")))


def behavior_counts(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Rows per window and exact behaviour text (null its own group)."""
    return tumbling_count(behavior, ["behavior"], size)


def behavior_funnel(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per window, distinct users who viewed, carted, favourited and bought
    (exact behaviour text), and the share of viewers who bought:
    window_end, viewers, carters, favers, buyers, view_to_buy.

    Users are de-duplicated per (window, behaviour) by an aggregate first, so a
    crawler's thousands of views cost one row per window.
    """
    steps = ["pv", "cart", "fav", "buy"]
    pairs = (behavior.where(F.col("behavior").isin(steps))
             .select(window_end_of("ts", size).alias("window_end"), "user_id", "behavior")
             .distinct())
    counted = pairs.groupBy("window_end").agg(
        *[F.count(F.when(F.col("behavior") == step, F.lit(1))).alias(name)
          for step, name in zip(steps, ["viewers", "carters", "favers", "buyers"])])
    return counted.withColumn(
        "view_to_buy", F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")))


def _hour_users(behavior: DataFrame, size: str) -> DataFrame:
    """Distinct (window_end, user_id) pairs; every behaviour counts."""
    return (behavior.select(window_end_of("ts", size).alias("window_end"), "user_id")
            .distinct())


def unique_visitors(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct users per tumbling window: window_end, uv."""
    return (_hour_users(behavior, size).groupBy("window_end")
            .agg(F.count("user_id").alias("uv")))


def unique_visitors_approx(behavior: DataFrame, size: str = "1 hour",
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window: window_end, uv_estimate.

    Sketches merge by register maximum, so the estimate does not depend on how
    rows are split across tasks; rsd 0.01 keeps errors far inside 10 %.
    """
    return (behavior.select(window_end_of("ts", size).alias("window_end"), "user_id")
            .groupBy("window_end")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")))


def unique_visitors_hashed(behavior: DataFrame, size: str = "1 hour",
                           bits: int = DEFAULT_BITS) -> DataFrame:
    """Visitors per window as the number of distinct bits users set in a
    one-hash bitmap of ``bits`` bits: window_end, uv. Collisions undercount.

    Users are de-duplicated per window before hashing, so the hash runs once
    per (window, user) rather than once per event.
    """
    pairs = _hour_users(behavior, size).withColumn("bit", visitor_bit("user_id", bits))
    return pairs.groupBy("window_end").agg(F.countDistinct("bit").alias("uv"))


def visitor_estimate_error(behavior: DataFrame, size: str = "1 hour",
                           bits: int = DEFAULT_BITS) -> DataFrame:
    """Per window: exact_uv, hashed_uv and missed = exact_uv - hashed_uv."""
    pairs = _hour_users(behavior, size).withColumn("bit", visitor_bit("user_id", bits))
    return (pairs.groupBy("window_end")
            .agg(F.count("user_id").alias("exact_uv"), F.countDistinct("bit").alias("hashed_uv"))
            .withColumn("missed", F.col("exact_uv") - F.col("hashed_uv")))


def visitor_bit_positions(behavior: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Every distinct user with its bitmap bit and how many other users share it."""
    users = behavior.select("user_id").distinct().withColumn("bit", visitor_bit("user_id", bits))
    shared = users.groupBy("bit").agg((F.count(F.lit(1)) - F.lit(1)).alias("collisions"))
    return users.join(shared, "bit").select("user_id", "bit", "collisions")


def unique_visitors_running(behavior: DataFrame, size: str = "1 hour",
                            bits: int = DEFAULT_BITS) -> DataFrame:
    """After every event, the bitmap estimate of its window so far.

    Rows of a window are taken in (ts, seq) order; each output row (one per
    input row, copies included) carries seq, window_end and uv_so_far, the
    number of distinct bits among rows up to and including it.

    A window's running count is a prefix sum, computed without putting a whole
    window in one task: the first occurrence of each (window, bit) is found by
    an aggregate, first occurrences are counted per (window, second, seq
    range), a prefix sum over those small counts gives the offset of every
    piece, and only rows of the same piece are ordered together.
    """
    rows = behavior.select(
        "seq", "ts", window_end_of("ts", size).alias("window_end"),
        visitor_bit("user_id", bits).alias("bit"))
    origin, width = seq_bucket_width(rows)
    piece = floor_div(F.col("seq") - F.lit(origin), width)
    firsts = (rows.groupBy("window_end", "bit")
              .agg(F.min(F.struct("ts", "seq")).alias("k"))
              .select("window_end", F.col("k.ts").alias("ts"), F.col("k.seq").alias("seq")))
    marks = firsts.select("window_end", "ts", "seq", F.lit(1).alias("is_first"))
    events = rows.select("window_end", "ts", "seq", F.lit(0).alias("is_first"))
    marked = (marks.unionByName(events).withColumn("piece", piece))
    per_piece = marked.groupBy("window_end", "ts", "piece").agg(F.sum("is_first").alias("n"))
    offsets = per_piece.select(
        "window_end", "ts", "piece",
        F.coalesce(F.sum("n").over(Window.partitionBy("window_end").orderBy("ts", "piece")
                                   .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"))
    within = Window.partitionBy("window_end", "ts", "piece").orderBy(
        F.col("seq"), F.col("is_first").desc()).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    counted = (marked.withColumn("n_here", F.sum("is_first").over(within))
               .where(F.col("is_first") == 0))
    return (counted.join(offsets, ["window_end", "ts", "piece"])
            .select("seq", "window_end",
                    (F.col("offset") + F.col("n_here")).cast("long").alias("uv_so_far")))


__all__ = [
    "is_page_view", "item_view_counts", "hot_items", "item_leaderboard", "hot_item_appearances",
    "page_views", "page_views_salted", "page_views_per_visitor", "behavior_counts",
    "behavior_funnel",
    "unique_visitors", "unique_visitors_approx", "unique_visitors_hashed",
    "visitor_estimate_error", "visitor_bit_positions", "unique_visitors_running",
]



def hot_items_by_category(behavior: DataFrame, n: int = 5, size: str = "1 hour",
                          slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items per window and category of the row (null is a category):
    window_end, category_id, rank, item_id, cnt."""
    counts = sliding_count(behavior.where(is_page_view()), ["category_id", "item_id"], size, slide)
    ranked = top_n(counts.withColumn("group", F.struct("window_end", "category_id")),
                   [F.col("cnt").desc(), F.col("item_id").asc()], n, by="group")
    return ranked.select("window_end", "category_id", "rank", "item_id", "cnt")


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Users of each first day who are active that many days later:
    cohort_day, days_later, active_users, cohort_users, retention.

    A user's active days are aggregated into a set, at most one entry per day of the
    log, so no join is needed and a busy user is combined before the shuffle.
    """
    day = F.date_from_unix_date(floor_div(F.unix_micros(F.col("ts")), 86_400_000_000).cast("int"))
    days = behavior.groupBy("user_id").agg(F.collect_set(day).alias("days"))
    first = F.array_min("days")
    active = (days.select(first.alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohort = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (active.withColumn("cohort_users", cohort)
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def bought_together(behavior: DataFrame, n: int = 5) -> DataFrame:
    """For each item the ``n`` items that most of its buyers also bought:
    item_id, rank, other_item_id, buyers.

    Each user's distinct items are joined with themselves. A user with very many
    purchases gives the square of their number in pairs, which are spread over tasks by
    user and part of the items and counted before they are shuffled by item.
    """
    bought = behavior.where(F.col("behavior") == F.lit("buy")).select("user_id", "item_id").distinct()
    parts = 16
    left = bought.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    right = bought.select("user_id", F.col("item_id").alias("other_item_id"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
                          .alias("part"))
    counts = (left.join(right, ["user_id", "part"]).where("item_id != other_item_id")
              .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyers")))
    ranked = top_n(counts, [F.col("buyers").desc(), F.col("other_item_id").asc()], n, by="item_id")
    return ranked.select("item_id", "rank", "other_item_id", "buyers")


def recommended_items(behavior: DataFrame, n: int = 5) -> DataFrame:
    """For each buyer the ``n`` items not yet bought that go best with all that the buyer has bought:
    user_id, rank, item_id, score.

    ``score`` adds up the common buyers of the item with each bought item that lists it among
    its own ``n`` best companions (:func:`bought_together`). An item brings at most ``n``
    candidates per buyer, and they are added up before the shuffle.
    """
    bought = behavior.where("behavior = 'buy'").select("user_id", "item_id").distinct()
    scores = (bought.join(bought_together(behavior, n), "item_id")
              .groupBy("user_id", F.col("other_item_id").alias("item_id")).agg(F.sum("buyers").alias("score"))
              .join(bought, ["user_id", "item_id"], "left_anti"))
    ranked = top_n(scores, [F.col("score").desc(), F.col("item_id").asc()], n, by="user_id")
    return ranked.select("user_id", "rank", "item_id", "score")
