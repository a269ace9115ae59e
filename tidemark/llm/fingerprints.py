"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint holds every hash of a text's five-word shingles that falls below a fixed
fraction of all hash values, so it grows with the text, fingerprints merge by union,
and texts of very unequal length can be compared. A short text may have too few such
hashes; its fingerprint then holds its smallest ones, up to a fixed number. Two
fingerprints are compared up to the hash to which both are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes lie between 0 and 2**62; this fraction of them is kept, and at least LEAST.
_SPACE, FRACTION, LEAST = 1 << 62, 1 / 16, 24
_CUT = int(_SPACE * FRACTION)
_WIDTH = 5
_MOST_RANGES = 1 << 16


def _word_hashes(text: Column) -> Column:
    """Hashes of the words, in lower case; one hash for a text without any."""
    return F.transform(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: F.xxhash64(w))


def _shingle_hashes(words: Column) -> Column:
    """A hash in [0, 2**62) for each run of five words, or for all words of a shorter text."""
    last = F.greatest(F.size(words) - F.lit(_WIDTH - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(
        F.xxhash64(F.slice(words, i, _WIDTH)), 2))


def _sketch(hashes: Column) -> Column:
    low = F.array_distinct(F.filter(hashes, lambda h: h < _CUT))
    return F.array_sort(F.when(F.size(low) >= LEAST, low).otherwise(F.array_distinct(hashes)))


def _kept(sketch: Column) -> Column:
    """Of a sorted list, all hashes below the fraction, or the smallest ones."""
    return F.filter(sketch, lambda h, i: (h < _CUT) | (i < LEAST))


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted hashes of a text column's fingerprint; a null text counts as empty."""
    return (df.withColumn(name, _word_hashes(F.coalesce(text, F.lit(""))))
            .withColumn(name, _shingle_hashes(F.col(name)))
            .withColumn(name, _sketch(F.col(name)))
            .withColumn(name, _kept(F.col(name))))


def fingerprint_text(sketch: Column | str) -> Column:
    """The hashes as one string of 16 hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two texts from their sorted sketches."""

    def complete_to(sketch: str) -> Column:
        last = F.element_at(sketch, -1)
        return F.when(F.size(sketch) < LEAST, F.lit(_SPACE)).otherwise(F.greatest(last, F.lit(_CUT - 1)))

    limit = F.least(complete_to(a), complete_to(b))
    both = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= limit))
    either = F.size(F.filter(F.array_union(a, b), lambda h: h <= limit))
    return both / either


def containment(part: str, whole: str) -> Column:
    """Estimated share of the first text's shingles that the second holds, from their sketches."""
    own = F.size(F.filter(part, lambda h: h < _CUT))
    both = F.size(F.filter(F.array_intersect(part, whole), lambda h: h < _CUT))
    return F.when(own > 0, both / own)


def with_next(df: DataFrame, key: str, columns: dict[str, str], rows: int = 256) -> DataFrame:
    """Add to each row columns of the next row in the order of ``key``; after the last comes the first.

    ``columns`` maps new names to the next row's columns. Rows are cut into ranges of
    about ``rows`` keys at keys that exist; each range also gets the first row of the
    one after it, so ranges are independent and rows move once. Null keys come first;
    rows with one key follow each other in the order of ``columns``.
    """
    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    ranges = min(_MOST_RANGES, df.count() // rows + 1)
    cuts = df.agg(F.min(place), F.percentile_approx(
        place, [i / ranges for i in range(1, ranges)] or [0.0], 20 * ranges)).first()
    cuts = sorted({cuts[0], *cuts[1]}) if cuts[0] is not None else [0]
    steps = [1 << b for b in range(len(cuts).bit_length() - 1, -1, -1)]
    cut = F.array(*map(F.lit, cuts))
    # Binary search: the number of cuts at or below the key, less one.
    own = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(cut, at + step - 1) <= F.col("_place"), at + step).otherwise(at)) - 1
    first = F.get(cut, F.col("_own")) == F.col("_place")
    before = F.struct(F.pmod(F.col("_own") - 1, F.lit(len(cuts))).alias("range"), F.lit(True).alias("guest"))
    here = F.struct(F.col("_own").alias("range"), F.lit(False).alias("guest"))
    spread = (df.withColumn("_place", place).withColumn("_own", own)
              .withColumn("_at", F.explode(F.when(first, F.array(here, before)).otherwise(F.array(here)))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "_place", *columns.values())
    return (spread.select("*", *(F.lead(c).over(order).alias(n) for n, c in columns.items()))
            .where("NOT _at.guest").drop("_place", "_own", "_at"))
