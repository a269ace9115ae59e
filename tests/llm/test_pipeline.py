"""How the corpus pipeline runs its stages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})


@pytest.fixture()
def own_limit(spark):
    """Spark's own limit, before and after the test."""
    spark.conf.unset(_LIMIT)
    yield
    spark.conf.unset(_LIMIT)


def test_python_workers_get_long_texts_in_small_batches(spark, own_limit):
    docs = spark.range(0, 2000, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 1000).alias("text"))
    corpus_pipeline.pack_sequences(spark, docs, "")
    sizes = [r.bytes for r in docs.mapInArrow(_sizes, "bytes long").collect()]
    assert sum(sizes) > 20 << 20
    assert max(sizes) < 5 << 20
