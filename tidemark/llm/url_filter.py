"""URL filters: a blocked Bloom filter before an exact join with the listed URLs.

A listed URL is a host with a path; it covers the host's subdomains and all longer
paths. A page's URL is therefore looked up under each of its parent hosts and each
path length that the list holds. The Bloom filter keeps one 64-bit block per hash, so
a lookup reads one number, and discards almost all keys that are not listed. What
passes is joined with the list, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import settled, small_side

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits set per key in its block, blocks per key, and the most blocks (16 MB).
_BITS, _SPARE, _MOST_BLOCKS = 5, 4, 1 << 21


def url_host(url: Column | str) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_host(host: Column) -> Column:
    """The host without user name, port and final dots."""
    return F.regexp_replace(host, r"(?s)^.*@|\.*(:[0-9]*)?$", "")


def canonical_path(path: Column) -> Column:
    """The path with single slashes and without ``.`` steps; an empty one is the root."""
    return F.regexp_replace(F.concat(F.lit("/"), path), r"/(\./|/)*", "/")


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every parent host with every start of the path that has a listed length."""
    labels = F.split(host, r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.concat(h, F.left(path, n)))))


def _mask(key: Column) -> Column:
    """The bits of a key within its block."""
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(_BITS):
        place = F.shiftright(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def _bloom(listed: DataFrame, blocks: int) -> Column:
    """The filter's blocks as one array, a scalar subquery over the list."""
    filled = (listed.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
              .agg(F.bit_or(_mask(F.col("key"))).alias("bits")))
    every = listed.sparkSession.range(blocks).withColumnRenamed("id", "block").join(filled, "block", "left")
    pairs = F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(pairs, lambda p: p["bits"]).alias("blocks")).scalar()


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of each page's ``url``.

    ``rules`` has host, path and verdict (allow or block; allow, if one is listed as both). The longest rule that covers
    the URL as written decides; of equally long ones the last in order. Where none
    does, the same rules judge the canonical URL, which undoes disguises such as a
    port, a user name or an empty path; ``rule`` is then null. Other URLs are allowed.
    A null URL, or one without ``://``, has an empty host and path and is allowed.
    """
    listed = settled(rules.where("host IS NOT NULL AND path IS NOT NULL")
                     .groupBy(F.concat("host", "path").alias("key")).agg(F.min("verdict").alias("listed")))
    lengths = [r[0] for r in rules.where("path IS NOT NULL").select(F.length("path")).distinct().collect()]
    blocks = min(_MOST_BLOCKS, max(1, _SPARE * listed.count()))
    bloom = _bloom(listed, blocks)
    rows = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    plain_host, plain_path = canonical_host(F.col("host")), canonical_path(F.col("path"))
    disguised = (F.col("host") != "") & ((plain_host != F.col("host")) | (plain_path != F.col("path")))

    def possible(keys: Column, written: bool) -> Column:
        hits = F.filter(keys, lambda k: F.get(F.col("bloom"), F.pmod(F.xxhash64(k), F.lit(blocks)).cast("int"))
                        .bitwiseAND(_mask(k)) == _mask(k))
        return F.transform(hits, lambda k: F.struct(k.alias("key"), F.lit(written).alias("written")))

    hits = F.concat(possible(_keys(F.col("host"), F.col("path"), lengths), True),
                    F.when(disguised, possible(_keys(plain_host, plain_path, lengths), False))
                    .otherwise(F.array().cast("array<struct<key:string,written:boolean>>")))
    looked_up = (rows.withColumn("bloom", bloom).withColumn("hit", F.explode_outer(hits)).drop("bloom")
                 .select("*", "hit.key", "hit.written").drop("hit").join(small_side(listed), "key", "left"))
    best = F.struct("written", F.length("key").alias("size"), "key", "listed")
    return (looked_up.groupBy("row", "page_id", "host", "path")
            .agg(F.max(F.when(F.col("listed").isNotNull(), best)).alias("best"))
            .select("page_id", "host", "path", F.when(F.col("best.written"), F.col("best.key")).alias("rule"),
                    F.coalesce("best.listed", F.lit("allow")).alias("verdict")))
