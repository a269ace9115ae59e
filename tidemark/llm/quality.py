"""Text quality by regularised quadratic discriminant analysis.

A text is described by transformed statistics of its characters and words. Each class
of labelled texts has a mean and a covariance of them; covariances are shrunk towards
the pooled one and its diagonal, so that rare classes and constant statistics do no
harm. The score compares the two log densities, that is the Mahalanobis distances to
the class means, for which the inverse Cholesky factors are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import split_words, text_bytes, text_slices, word_bounds

#: Character classes whose share in a text is a statistic.
_CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "stop": ".,;:", "call": "!?",
    "symbol": "#$%&*@~^=+_\\", "bar": "|<>{}[]/", "quote": "\"'()-", "line": "\n",
}
STATISTICS = (*_CLASSES, "other", "bytes", "words", "word_size", "word_spread", "short", "distinct", "repeated",
              "line_size")


class ClassDensity(NamedTuple):
    """Mean, inverse Cholesky factor of the covariance, and log density at the mean plus log share."""

    mean: np.ndarray
    whitening: np.ndarray
    constant: float


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; shares as square roots, sizes as logarithms."""
    data, begins = text_bytes(column, lower=False)
    texts = len(column)
    owner = np.repeat(np.arange(texts), np.diff(begins))
    size = np.diff(begins).astype(float)
    table = np.full(256, len(_CLASSES) + 1, np.int64)
    table[128:] = len(_CLASSES)
    for k, characters in enumerate(_CLASSES.values()):
        table[np.frombuffer(characters.encode(), np.uint8)] = k
    shares = np.bincount(owner * (len(_CLASSES) + 2) + table[data],
                         minlength=texts * (len(_CLASSES) + 2)).reshape(texts, -1)[:, :-1]
    starts, ends = word_bounds(data)
    text = np.searchsorted(begins, starts, "right") - 1
    words = np.bincount(text, minlength=texts).astype(float)
    some = np.maximum(words, 1)
    long_ = np.minimum(ends - starts, 60)
    mean = np.bincount(text, long_, texts) / some
    spread = np.sqrt(np.maximum(np.bincount(text, long_ ** 2.0, texts) / some - mean ** 2, 0))
    short = np.bincount(text, long_ <= 3, texts) / some
    hashed = split_words(column)
    order = np.lexsort((hashed.hashes, hashed.text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashed.text[order]) > 0) | (np.diff(hashed.hashes[order]) != 0)
    some_hashed = np.maximum(np.bincount(hashed.text, minlength=texts), 1)
    distinct = np.bincount(hashed.text[order], new, texts) / some_hashed
    same = np.zeros(len(order), bool)
    same[1:] = (np.diff(hashed.text) == 0) & (np.diff(hashed.hashes) == 0)
    repeated = np.bincount(hashed.text, same, texts) / some_hashed
    line = size / shares[:, list(_CLASSES).index("line")]
    return np.column_stack([np.sqrt(shares / size[:, None]), np.log(size), np.log1p(words), np.log1p(mean),
                            np.log1p(spread), np.sqrt(short), distinct, np.sqrt(repeated), np.log(line)])


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of each text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                rows = text_statistics(part)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), lists], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def fit_quality(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1,
                ridge: float = 1e-3) -> dict[int, ClassDensity]:
    """Densities of classes 0 and 1 from all labelled rows (doc_id, quality).

    Sums and sums of products are Spark aggregates, so every labelled text counts. Each
    covariance is mixed with ``shrinkage`` parts of the pooled covariance and as many of
    its diagonal. Rows without a label or with another one are left out; a class without
    rows is missing from the result.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = F.col("statistics")
    rows = (statistics.join(labels.select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
            .where("quality IN (0, 1)").groupBy("quality")
            .agg(F.count("*").alias("n"), F.array(*(F.sum(x[i]) for i in range(size))).alias("sums"),
                 F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect())
    total = sum(r.n for r in rows)
    moments = {}
    for row in rows:
        mean, square = np.array(row.sums) / row.n, np.zeros((size, size))
        for (i, j), value in zip(pairs, row.products):
            square[i, j] = square[j, i] = value / row.n
        moments[row.quality] = row.n, mean, square - np.outer(mean, mean)
    pooled = sum((n / total * cov for n, _, cov in moments.values()), np.zeros((size, size)))
    diagonal = np.diag(np.diag(pooled) + ridge)
    densities = {}
    for label, (n, mean, cov) in moments.items():
        lower = np.linalg.cholesky((1 - 2 * shrinkage) * cov + shrinkage * (pooled + diagonal)
                                   + ridge * np.eye(size))
        densities[label] = ClassDensity(mean, np.linalg.inv(lower),
                                        float(np.log(n / total) - np.log(np.diag(lower)).sum()))
    return densities


def score_quality(statistics: DataFrame, densities: dict[int, ClassDensity]) -> DataFrame:
    """doc_id and ``score``, the probability of class 1, from 0 to 1.

    With one known class every text gets that class, with none 0.5.
    """

    def density(rows: np.ndarray, of: ClassDensity) -> np.ndarray:
        return of.constant - 0.5 * np.square((rows - of.mean) @ of.whitening.T).sum(1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            if len(densities) == 2:
                odds = density(rows, densities[1]) - density(rows, densities[0])
                chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            else:
                chance = np.full(len(rows), float(next(iter(densities), 0.5)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
