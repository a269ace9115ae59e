"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, data_dir)`` takes the documents through all stages, in order: toxic
documents go, one document of each group of near duplicates stays, personal data is
replaced, sources are mixed to their target weights, and what is left is tokenised and
packed. Each stage is a function of (spark, docs, data_dir) that returns a DataFrame;
it is written as Parquet and read again before the next stage starts. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read_table
from tidemark.llm.mixing import mixed
from tidemark.llm.near_duplicates import first_of_each
from tidemark.llm.packing import packed
from tidemark.llm.personal_data import fit_field, redacted
from tidemark.llm.queries import default_tokenizer
from tidemark.llm.toxicity import fit_severity, severity
from tidemark.session import limit_batches, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose expected severity is not that of a toxic text."""
    limit_batches(spark)
    model = fit_severity(docs, read_table(spark, data_dir, "labels"))
    return severity(docs, model).where("NOT toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return first_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    limit_batches(spark)
    return redacted(docs, fit_field(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weight of their source asks for."""
    return mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    limit_batches(spark)
    return packed(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
