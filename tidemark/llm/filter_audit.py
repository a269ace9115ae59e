"""Filter interaction audit: what each quality filter removes, in every order of the filters.

A table-driven transducer reads each text once, byte by byte: from whether it stands in
a word and the class of the next byte it tells where words begin and end and what to
count. Words go into a hash table that compares them in full, so distinct words are
exact. Documents are then counted by the set of filters that they fail. These few
counts are enough to follow all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import text_bytes, text_slices

#: Classes of bytes: white space, capital letters, symbols, other first bytes of a character, further bytes.
_CLASS = np.full(256, 3, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[list(b"#$%&*|")] = 2
_CLASS[0x80:0xC0] = 4
_POINT, _CAPITAL, _SYMBOL, _BEGIN, _END = 1, 2, 4, 8, 16
#: What a byte of each class tells between words (first row) and inside a word (second row).
_TELLS = np.array([
    [_POINT, _POINT | _CAPITAL | _BEGIN, _POINT | _SYMBOL | _BEGIN, _POINT | _BEGIN, _BEGIN],
    [_POINT | _END, _POINT | _CAPITAL, _POINT | _SYMBOL, _POINT, 0]], np.uint8)
_COUNTS = ("words", "distinct_words", "capitals", "code_points", "symbols")


def count_text(column: pa.Array) -> list[np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text; a null counts as empty."""
    data, begins = text_bytes(column, lower=False)
    kind = _CLASS[data]
    in_word = np.zeros(len(data), np.uint8)
    in_word[1:] = kind[:-1] != 0
    tells = _TELLS[in_word, kind]
    capitals, points, symbols = (np.add.reduceat((tells & bit) != 0, begins[:-1], dtype=np.int64)
                                 for bit in (_CAPITAL, _POINT, _SYMBOL))
    starts, ends = np.flatnonzero(tells & _BEGIN), np.flatnonzero(tells & _END)
    last = np.searchsorted(starts, begins)
    raw = data.tobytes()
    distinct = [len({raw[a:b] for a, b in zip(starts[i:j].tolist(), ends[i:j].tolist())})
                for i, j in zip(last, last[1:])]
    # Each text is followed by a line break, which is not its own.
    return [np.diff(last), np.array(distinct, np.int64), capitals, points - 1, symbols]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, text_key and what :func:`count_text` counts, for each row of ``docs``.

    Rows with equal texts have equal keys; a null text counts as empty.
    """
    names = ("doc_id", "lang", "text_key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(part)) for c in names), *map(pa.array, count_text(part))],
                    [*names, *_COUNTS])

    key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.select("doc_id", "lang", key.alias("text_key"), "text").mapInArrow(
        count, "doc_id long, lang string, text_key binary, " + ", ".join(f"{c} long" for c in _COUNTS))


def failure_counts(docs: DataFrame, labels: DataFrame, least_words: int = 100, distinct_share: int = 80,
                   capital_share: int = 10) -> DataFrame:
    """part, failed, docs, good and toxic: documents by language and by the filters they fail.

    ``failed`` has one bit per filter: fewer than ``least_words`` words; distinct words
    under ``distinct_share`` percent; capital letters over ``capital_share`` percent of
    the code points; a symbol of ``#$%&*|``; a text that a document with a smaller
    doc_id has too. ``good`` and ``toxic`` count the documents that ``labels`` (doc_id,
    quality, toxic) marks so. Rows without doc_id come after all others, and of rows
    that repeat both doc_id and text one counts as the first. A null language is
    the empty part.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic"))
    conditions = [F.col("words") < least_words, 100 * F.col("distinct_words") < distinct_share * F.col("words"),
                  100 * F.col("capitals") > capital_share * F.col("code_points"), F.col("symbols") > 0]
    failed = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions)), F.lit(0))
    rows = (measured(docs).select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text_key", failed.alias("failed"))
            .join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "good", "toxic")
    texts = rows.groupBy("text_key", "part", "failed").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(place).alias("first"))
    own = F.col("first") == F.min("first").over(Window.partitionBy("text_key"))
    one = [F.when(own, n).otherwise(0).cast("long") for n in (F.lit(1), F.col("first.good"), F.col("first.toxic"))]
    every = ("docs", "good", "toxic")
    split = F.array(
        F.struct("failed", *(n.alias(c) for n, c in zip(one, every))),
        F.struct(F.col("failed").bitwiseOR(F.lit(1 << len(conditions))).alias("failed"),
                 *((F.col(c) - n).alias(c) for n, c in zip(one, every))))
    return (texts.select("part", split.alias("split")).select("part", F.inline("split"))
            .groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in every)))


def filter_interactions(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from counts by failed filters.

    ``counts`` is what :func:`failure_counts` returns; bit k of ``failed`` stands for the
    k-th letter of ``filters``. Of a part's documents, ``kept`` are left after the step and
    ``removed`` go in it, ``good_lost`` and ``toxic_lost`` among them; ``redundant`` fail
    its filter but went earlier, and ``unique_fails`` fail no other. ``shapley`` sums
    what its filter removes over all orders. An empty table gives no rows.
    """
    number = len(filters)
    if not 0 < number < 8:
        raise ValueError("between one and seven filters can be audited")
    orders = [("".join(order), step + 1, filters.index(own), sum(1 << filters.index(f) for f in order[:step]))
              for order in permutations(filters) for step, own in enumerate(order)]
    steps = counts.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    spread = (counts.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
              .withColumn("own", F.expr("shiftleft(1, filter)"))
              .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << number) - 1))))
              .where(F.col("own").bitwiseAND(F.col("before")) == 0))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition, column="docs"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    ways = F.factorial(F.bit_count("before")) * F.factorial(number - 1 - F.bit_count("before"))
    summed = spread.groupBy("part", "filter", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    summed = summed.withColumn("shapley", F.sum(F.col("removed") * ways).over(Window.partitionBy("part", "filter")))
    return summed.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
