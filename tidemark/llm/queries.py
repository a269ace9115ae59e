"""Ready-made queries of the corpus operators over the tables of a data folder.

Each is a function of (spark, data_dir) and covers its whole table. Texts, token ids
and spans that an operator returns are reduced to checksums and counts here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, settled
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.fill_middle import fill_in_middle, restored
from tidemark.llm.filter_audit import failure_counts, filter_interactions
from tidemark.llm.fingerprints import fingerprint_text, likeness, with_next, with_sketch
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.maxscore import top_matches
from tidemark.llm.mixing import mixed_counts
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import packed
from tidemark.llm.personal_data import KINDS, fit_field, personal_data
from tidemark.llm.quality import fit_quality, score_quality, with_statistics
from tidemark.llm.toxicity import fit_severity, severity
from tidemark.llm.url_filter import judge_urls

#: Hosts and paths that the page filter blocks or allows.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def default_tokenizer() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector by the inner product of 64ths, rounded down."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return top_matches(vectors.where(finite).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * 64).cast("long")).alias("values")),
        F.col("vec_id") % 20 == 0, k=20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each text and of one whose last quarter is replaced from the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_sketch(docs, "text", "sketch"), "doc_id", {"next_text": "text", "next_sketch": "sketch"})
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left("next_text", cut))
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    docs = docs.select("doc_id", "n_chars", "sketch", "next_sketch", "edited",
                       F.sha2("edited", 256).alias("edited_sha256"))
    return with_sketch(docs, "edited", "edited_sketch").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text("sketch").alias("fingerprint"),
        fingerprint_text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    counts = mixed_counts(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return counts.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, grade and verdict of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, data_dir, "labels"))
    return severity(docs, model).drop("text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and where phrases name them word for word."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    starts, base = F.col("places.first"), F.col("places.label")
    every = F.array_sort(F.array_distinct(F.concat(base, F.col("spans.label"))))
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"), "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packed(read_table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data(docs, fit_field(docs))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    statistics = settled(with_statistics(read_table(spark, data_dir, "documents")))
    densities = fit_quality(statistics, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(statistics, densities).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, number of copies and number of links of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with checksums of the output and of the text."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored("output", "form"), 256).alias("restored_sha256"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes per language, in each of their 120 orders."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return filter_interactions(failure_counts(docs, labels))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in test items, and in how many."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return leaks.select("doc_id", "n_words", words.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
