"""Benchmark decontamination: words of training texts that stand in test items too.

Test items are cut into windows of ten words. A window of ten words holds five whose
place in the text is a multiple of five, so only such blocks of a training text are
looked up: in one bit array of hashed item blocks that every task gets. The windows
around the few blocks that may be known are compared in full with the items' windows,
which removes false hits.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import settled, small_side

#: ASCII letters, digits and non-ASCII characters make words; all others part them. Single
#: characters in a class are matched faster than ranges.
_PARTING = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
_WORD, _OTHER = f"[^{_PARTING}]", f"[{_PARTING}]"
#: Bits per known block, and the most 64-bit fields of them (16 MB).
_SPARE, _MOST_FIELDS = 256, 1 << 21
#: Known windows, at some hundred bytes each, that may be broadcast.
_BROADCAST_WINDOWS = 250_000


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{_WORD}+"), F.lit(0))


def _window(words: Column, first: Column, size: int) -> Column:
    """Words as one text, with A to Z in lower case."""
    return F.translate(F.array_join(F.slice(words, first + 1, size), " "), string.ascii_uppercase, string.ascii_lowercase)


def _block_hash(words: Column, first: Column, block: int, size: int) -> Column:
    """The hash of a block of words of windows of ``size`` words, equal if the words are equal but for case."""
    return F.xxhash64(F.lower(F.array_join(F.slice(words, first + 1, block), " ")), F.lit(size))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, also where Spark moves or merges expressions."""
    return F.transform(F.array(value), use)[0]


def item_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """window, size and items: the runs of ``width`` words of the items and who holds them.

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("words"))
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - F.lit(width), F.lit(0)))
    return (items.where(F.size("words") > 0)
            .select("item", F.least(F.size("words"), F.lit(width)).alias("size"),
                    F.explode(F.transform(begins, lambda i: _window(F.col("words"), i, width))).alias("window"))
            .groupBy("window", "size").agg(F.collect_set("item").alias("items")))


def _bit_array(hashes: DataFrame, fields: int) -> Column:
    """One bit per ``hash``, in 64-bit fields, as a scalar subquery."""
    filled = (hashes.groupBy(F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(fields - 1)).alias("field"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")))
    every = hashes.sparkSession.range(fields).withColumnRenamed("id", "field").join(filled, "field", "left")
    pairs = F.array_sort(F.collect_list(F.struct("field", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(pairs, lambda p: p["bits"]).alias("fields")).scalar()


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, text_key, n_words, spans and items of each row of ``docs`` (doc_id, text).

    ``spans`` lists the runs of words (first, last; from 0) that lie inside windows of
    test items (``benchmark``: item_id, text), and ``items`` the ids of these items,
    sorted as strings. ``text_key`` is a digest of the text. A null text has no words.
    """
    known = settled(item_windows(benchmark, width))
    # Windows of each size have blocks of half that size, rounded up.
    blocks = {r[0]: (r[0] + 1) // 2 for r in known.select("size").distinct().collect()}

    def block_hashes(size: int, block: int) -> DataFrame:
        places = F.sequence(F.lit(0), F.lit(size - block))
        parts = F.transform(places, lambda i: _block_hash(F.split("window", " "), i, block, size))
        return known.where(F.col("size") == size).select(F.explode(parts).alias("hash"))

    hashes = [block_hashes(*sizes) for sizes in blocks.items()] or [known.selectExpr("0L AS hash")]
    hashed = settled(reduce(DataFrame.union, hashes).distinct())
    fields = min(_MOST_FIELDS, 1 << (max(1, hashed.count() * _SPARE // 64) - 1).bit_length())

    def windows(words: Column, bits: Column, size: int, block: int) -> Column:
        def likely(value: Column, k: Column) -> Column:
            field = F.get(bits, F.shiftrightunsigned(value, 6).bitwiseAND(F.lit(fields - 1)).cast("int"))
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))
            around = F.sequence(F.greatest((k + 1) * block - size, F.lit(0)), k * block)
            return F.when(field.bitwiseAND(bit) != 0, around)

        places = F.sequence(F.lit(0), F.greatest(F.floor(F.size(words) / block).cast("int") - 1, F.lit(0)))
        found = F.transform(F.transform(places, lambda k: _block_hash(words, k * block, block, size)), likely)
        begins = F.filter(F.array_distinct(F.flatten(F.array_compact(found))), lambda i: i + size <= F.size(words))
        return F.transform(begins, lambda i: F.struct(
            i.alias("first"), (i + size - 1).alias("last"), _window(words, i, size).alias("window")))

    def scan(words: Column, bits: Column) -> Column:
        every = [windows(words, bits, size, block) for size, block in blocks.items()]
        none = F.array().cast("array<struct<first:int,last:int,window:string>>")
        return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(none, *every).alias("places"))

    # The bits are used once here, so Spark keeps them as a constant of the scan instead of copying them into each row.
    found = _bound(F.col("bits"), lambda bits: _bound(_words("text"), lambda words: scan(words, bits)))
    rows = (docs.select("doc_id", "text", _bit_array(hashed, fields).alias("bits"))
            .select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"),
                    F.monotonically_increasing_id().alias("row"), found.alias("scan"))
            .select("row", "doc_id", "text_key", "scan.n_words", "scan.places")
            .select("row", "doc_id", "text_key", "n_words", F.explode_outer("places").alias("place"))
            .select("row", "doc_id", "text_key", "n_words", "place.*"))
    hits = rows.join(small_side(known.select("window", "items"), _BROADCAST_WINDOWS), "window", "left")
    hit = F.col("items").isNotNull()
    found = hits.groupBy("row", "doc_id", "text_key", "n_words").agg(
        F.collect_set(F.when(hit, F.struct("first", "last"))).alias("hits"), F.collect_set("items").alias("items"))
    inside = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"])))))

    def runs(inside: Column) -> Column:
        first = F.filter(inside, lambda w, i: (i == 0) | (F.get(inside, i - 1) != w - 1))
        last = F.filter(inside, lambda w, i: (i == F.size(inside) - 1) | (F.get(inside, i + 1) != w + 1))
        return F.arrays_zip(first.alias("first"), last.alias("last"))

    return found.select("doc_id", "text_key", "n_words", _bound(inside, runs).alias("spans"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, whole: bool = False) -> DataFrame:
    """``docs`` without what stands in test items: the spans, or with ``whole`` the documents.

    A span goes with the white space and punctuation behind its words. All rows and columns
    stay as they are where nothing is found.
    """
    leaks = settled(find_leaks(docs, benchmark, width).where(F.size("spans") > 0)
                    .select(F.struct("doc_id", "text_key").alias("_key"), F.col("spans").alias("_spans"))
                    .dropDuplicates(["_key"]))
    keyed = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key")).alias("_key"),
                        F.struct(*docs.columns).alias("_row"))
    if whole:
        return keyed.join(small_side(leaks, _BROADCAST_WINDOWS), "_key", "left_anti").select("_row.*")
    text = F.col("_row.text")
    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD}+{_OTHER}*"), F.lit(0))
    kept = F.filter(pieces, lambda p, i: ~F.exists("_spans", lambda s: i.between(s["first"], s["last"])))
    clean = F.concat(F.regexp_extract(text, f"^{_OTHER}*", 0), F.array_join(kept, ""))
    return (keyed.join(small_side(leaks, _BROADCAST_WINDOWS), "_key", "left")
            .select("_row.*", F.when(F.col("_spans").isNull(), text).otherwise(clean).alias("_text"))
            .select(*(F.col("_text").alias("text") if c == "text" else c for c in docs.columns)))
