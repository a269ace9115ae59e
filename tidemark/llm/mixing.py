"""Mixing sources to target weights by hash thresholds.

Each source gets a budget in words. A document is taken if its hash lies below its
source's threshold, so larger budgets keep what smaller ones took, and a rerun takes
the same documents. Thresholds come from histograms: words are summed by source and
leading hash bits, the running sum shows the bucket in which the budget ends, and
only the documents of that bucket are summed again by the next bits. No document is
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import settled, small_side

#: Hash bits per histogram, and how many histograms refine each other.
_BITS, _LEVELS = 12, 3


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (source, source_size).

    Sources in ascending order, null last, get the weights in turn and divide
    ``share`` times all words by them. No source gets more than ``most`` times its
    own words; the others share what it can't use by weight. In the end all sources
    below their limit get words at one rate per weight, which is found here by
    running sums over the sources in the order in which they reach their limits.
    A source is one short row, so one task holds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    rows = (sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
            .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
            .withColumn("full_at", F.col("limit") / F.col("weight")))
    every = Window.partitionBy()
    fuller = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    words = (F.lit(float(share)) * F.sum("source_size").over(every)
             - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0)))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    rated = rows.withColumn("rate", words / weight)
    rate = F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(every)
    return (rated.withColumn("target", F.least("limit", F.coalesce(rate * F.col("weight"), "limit")))
            .drop("weight", "limit", "full_at", "rate"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often it is taken: ``rounds``, ``threshold`` and ``last``.

    All documents are taken ``rounds`` times, those whose mark is below ``threshold`` once
    more, and so is the document ``last``, whose size comes nearest to what is then left.
    ``open`` is what is left of the budget at the start of the bucket ``edge``, in which it ends.
    """
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("rounds", rounds.cast("long"))
            .withColumn("open", F.col("target") - F.col("rounds") * F.col("source_size"))
            .withColumn("edge", F.lit(0).cast("long")))
    for level in range(1, _LEVELS + 1):
        plan = settled(plan)
        bucket = F.shiftright("mark", _BITS * (_LEVELS - level))
        sums = (sizes.withColumn("bucket", bucket).withColumn("edge", F.shiftright("bucket", _BITS))
                .join(small_side(plan.select("key", "edge", "open")), ["key", "edge"])
                .groupBy("key", "open", "bucket").agg(F.sum("size").alias("words")))
        until = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        ends = (sums.withColumn("until", until).where("until > open").groupBy("key")
                .agg(F.min(F.struct("bucket", "words", "until")).alias("end")))
        plan = (plan.join(ends, "key", "left")
                .withColumn("open", F.col("open") - F.coalesce(F.col("end.until") - F.col("end.words"), F.lit(0)))
                .withColumn("edge", F.col("end.bucket")).withColumn("words", F.col("end.words")).drop("end"))
    plan = settled(plan.withColumn("threshold", F.coalesce("edge", F.lit(0))).drop("edge", "words"))
    rest = sizes.join(small_side(plan.select("key", "threshold", "open")), "key").where("mark >= threshold")
    last = (rest.withColumn("miss", F.abs(F.col("open") - F.col("size"))).where("miss < open")
            .groupBy("key").agg(F.min(F.struct("miss", "doc_id")).alias("last")))
    return plan.join(last, "key", "left").withColumn("last", F.col("last.doc_id")).drop("open")


def mixed_counts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, times.

    ``size`` counts words; a null or empty text has none. ``target`` is the budget of
    the document's source, see :func:`source_targets`. All documents of a source are
    taken equally often, those below its threshold once more, and so is the one document
    that then brings the source nearest to its target. Copies with one doc_id have one
    hash and are taken together. A null source is a source of its own; rows without
    doc_id share one hash.
    """
    mark = F.shiftright(F.xxhash64("doc_id", F.lit("mix")), 64 - _BITS * _LEVELS).bitwiseAND(
        F.lit((1 << _BITS * _LEVELS) - 1))
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = settled(docs.select("doc_id", "source", key.alias("key"), word_count("text").alias("size"),
                                mark.alias("mark")))
    sources = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    plan = settled(_thresholds(sizes, source_targets(sources, weights, share, most)))
    return (sizes.join(small_side(plan.drop("source")), "key")
            .withColumn("times", F.col("rounds") + F.coalesce(
                (F.col("mark") < F.col("threshold")) | (F.col("doc_id") == F.col("last")), F.lit(False)).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "times"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; see :func:`mixed_counts`."""
    counts = settled(mixed_counts(docs, **options).where("times > 0")
                     .groupBy("doc_id", "source").agg(F.max("times").alias("times")))
    # As one column, a row's own names can't clash with those of the counts.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
    return (rows.join(small_side(counts), same)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("row.*"))
