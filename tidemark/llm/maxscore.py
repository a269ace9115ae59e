"""Exact top-k search by inner product with MaxScore.

Vectors are searched like documents: each dimension is a term, and a vector's value
there is its weight in the term's posting list. Per query and shard a term can add at
most its score bound. The terms with the smallest bounds whose sum stays below the
query's k-th best score so far are non-essential: a vector found only there can't
enter the result. The essential postings are traversed for all vectors; the others are
probed, in order of falling bounds, only for vectors that can still compete. Queries
and vectors meet in shards of bounded size, whose results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import settled

#: Vectors after which the entry score is raised, and non-essential terms probed at once.
_STRIDE, _PROBES = 1024, 8


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are 0 in the dimensions they lack."""
    rows = np.zeros((len(values), width))
    for row, own in zip(rows, values):
        row[:len(own)] = own
    return rows


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors as (place of the query, id, score), without its own id.

    Equal scores rank by smaller id. All values are whole numbers.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    best = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    for begin in range(0, len(ids), _STRIDE):
        own, part = ids[begin:begin + _STRIDE], vectors[begin:begin + _STRIDE]
        bounds = np.maximum(np.maximum(queries * part.max(0), queries * part.min(0)), 0)
        rising = np.argsort(bounds, 1)
        reach = np.cumsum(np.take_along_axis(bounds, rising, 1), 1)
        entry = best[:, -1:]
        spare = np.zeros(bounds.shape, bool)
        np.put_along_axis(spare, rising, reach < entry, 1)
        score = np.where(spare, 0, queries) @ part.T
        if begin == 0 and len(own) > k:
            # Nothing is spared yet, so these scores are whole; one of them may be the query's own.
            entry = np.partition(score, -k - 1, axis=1)[:, [-k - 1]]
        rest = np.where(spare, bounds, 0).sum(1)
        row, column = np.nonzero((score + rest[:, None] >= entry) & (own != query_ids[:, None]))
        score, left = score[row, column], rest[row]
        falling, probes = rising[:, ::-1], spare.sum(1)
        first = queries.shape[1] - probes
        for step in range(0, int(probes.max(initial=0)), _PROBES):
            for place in range(step, min(step + _PROBES, queries.shape[1])):
                open_ = np.flatnonzero(place < probes[row])
                term = falling[row[open_], first[row[open_]] + place]
                score[open_] += queries[row[open_], term] * part[column[open_], term]
                left[open_] -= bounds[row[open_], term]
            stays = score + left >= entry[row, 0]
            row, column, score, left = row[stays], column[stays], score[stays], left[stays]
        every_row = np.concatenate([np.repeat(np.arange(len(queries)), k), row])
        every_id = np.concatenate([best_id.ravel(), own[column]])
        every_score = np.concatenate([best.ravel(), score])
        rank = np.lexsort((every_id, -every_score, every_row))
        every_row, every_id, every_score = every_row[rank], every_id[rank], every_score[rank]
        begins = np.searchsorted(every_row, np.arange(len(queries)))
        top = begins[:, None] + np.arange(k)
        best, best_id = every_score[top], every_id[top]
    row, column = np.nonzero(np.isfinite(best))
    return row, best_id[row, column], best[row, column]


def top_matches(vectors: DataFrame, is_query, k: int = 20, shard: int = 8192) -> DataFrame:
    """query_id, rank, vec_id, score: the k rows with the largest inner product for each query.

    ``vectors`` has vec_id and ``values``, an array of whole numbers; rows for which
    ``is_query`` holds are queries against all rows with another vec_id. Equal scores
    rank by smaller vec_id. A query with fewer candidates gets them all. Rows with a
    null id or value take no part; of rows with one vec_id the one with the smallest
    values counts. Missing dimensions of shorter vectors are 0. Scores are exact up
    to 2**53.
    """
    usable = settled(vectors.where("vec_id IS NOT NULL AND values IS NOT NULL")
                     .where(~F.exists("values", lambda x: x.isNull()))
                     .groupBy("vec_id").agg(F.min("values").alias("values")))
    counts = usable.agg(F.count("*"), F.count_if(is_query), F.max(F.size("values"))).first()
    shards, blocks = (max(1, -(-int(n) // shard)) for n in counts[:2])
    width = max(1, counts[2] or 0)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    stored = (usable.withColumn("shard", own)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (usable.where(is_query).withColumn("block", block)
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row, found, score = (np.zeros(0, int),) * 3
        ids = left["vec_id"].to_numpy(np.int64)
        if len(left) and len(right):
            row, found, score = best_matches(ids, _matrix(left["values"], width), right["vec_id"].to_numpy(np.int64),
                                             _matrix(right["values"], width), k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score.astype(np.int64)})

    found = (asked.groupBy("block", "shard").cogroup(stored.groupBy("block", "shard"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
