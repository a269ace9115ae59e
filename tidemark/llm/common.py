"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tidemark.session import checkpoint_root

#: A table of at most this many narrow rows (ids and numbers) may be broadcast: about 32 MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """The schema with these fields at its end."""
    return StructType([*schema.fields, *(StructField(k, v) for k, v in fields.items())])


def settled(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there.

    Later uses do not recompute them, and a lost executor costs no rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a settled table of narrow rows for broadcast if it has at most ``rows`` rows.

    A larger one is returned as it is, so Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): (node, component).

    ``component`` is the smallest node of the component. Every round passes the
    smallest label over each edge and then follows each label to that label's own
    label, which halves the distance to the smallest node. Labels settle in the
    shared folder after each round. Loops (a = b) keep a lone node in the result.
    """
    both = settled(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct())
    labels = settled(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("b"), F.col("a")).alias("component")))
    for _ in range(max_rounds):
        heard = (both.join(labels, both["b"] == labels["node"])
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        lower = labels.join(heard, "node").select(
            "node", F.least("component", "heard").alias("component"), F.col("component").alias("was"))
        via = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = settled(lower.join(via, "component").select(
            "node", F.least("component", "next").alias("component"), "was"))
        labels = new.select("node", "component")
        if new.where("component != was").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def fixed_sample(df: DataFrame, rows: int, key: str = "doc_id", salt: str = "sample") -> DataFrame:
    """Keys of at most ``rows`` rows, those whose hashed key is smallest; the same on every run."""
    return (df.where(F.col(key).isNotNull()).select(key).distinct()
            .orderBy(F.xxhash64(F.col(key), F.lit(salt)), key).limit(rows))
