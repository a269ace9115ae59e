"""Toxicity severity by cumulative-link ordinal regression.

A text's features are the words it holds and their first four and five bytes,
so that an inflected insult is recognised by its stem. One weight per feature is
shared by all severity grades; each grade only has a threshold of its own:
P(grade > k) = 1 / (1 + exp(threshold_k - sum of the text's weights)). The
expected severity is the sum of these probabilities.

The labels say whether a text is toxic, not how severe it is. Training therefore
grades a toxic text by how many telling features it holds: up to the median of
the toxic texts is grade 1, more is grade 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from tidemark.llm.common import with_fields
from tidemark.llm.words import listed, split_words, text_slices

_HEADS = (4, 5)
#: Log-likelihood ratio above which a feature's use differs between the classes by more than chance.
_CLEAR = 6.0


class SeverityModel(NamedTuple):
    """``features`` are sorted feature hashes; ``thresholds`` rise with the grade."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(column: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a slice; only features in ``keep``, given as their places."""
    words = split_words(column, _HEADS)
    text = np.tile(words.text, 1 + len(_HEADS))
    feature = np.concatenate([words.hashes, *words.heads.values()])
    if keep is not None:
        index, place = listed(feature, keep)
        text, feature = text[index], place
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return text[new], feature[new]


def _sample(docs: DataFrame, labels: DataFrame, most_toxic: int, most_other: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature hashes and labels of a fixed pseudo-random sample of labelled texts."""
    order = F.xxhash64(F.col("doc_id"), F.lit("toxicity"))
    usable = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(most)
              for k, most in ((0, most_other), (1, most_toxic))]
    chosen = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                text, feature = _features(part)
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)),
                     batch.column("toxic").slice(first, len(part)),
                     pa.array([feature[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "toxic", "features"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .mapInArrow(read, "doc_id long, toxic int, features binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.features))
    return [np.frombuffer(r.features, np.uint64) for r in rows], np.array([r.toxic for r in rows], int)


def _telling(texts: list[np.ndarray], toxic: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The features whose shares among toxic and other texts differ most clearly, and that contrast."""
    every = np.concatenate([*texts, np.zeros(0, np.uint64)])
    features, at = np.unique(every, return_inverse=True)
    marked = np.repeat(toxic, [len(t) for t in texts])
    bad = np.bincount(at, marked, len(features))
    good = np.bincount(at, 1 - marked, len(features))
    share = toxic.mean()
    uses = bad + good
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.where(bad > 0, bad * np.log(bad / (uses * share)), 0)
                        + np.where(good > 0, good * np.log(good / (uses * (1 - share))), 0))
    contrast = np.where(bad > uses * share, surprise, -surprise)
    best = np.sort(np.argsort(-surprise, kind="stable")[:most])
    best = best[surprise[best] > _CLEAR]
    return features[best], contrast[best]


def fit_severity(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_other: int = 4000,
                 most_features: int = 2000, penalty: float = 1e-3, steps: int = 300) -> SeverityModel:
    """Train on at most ``most_toxic`` toxic and ``most_other`` other labelled texts.

    Those with the smallest hash of their doc_id are taken, so a rerun trains the
    same model. Rows without a label or doc_id are not used. Without any toxic, or
    any other, labelled text the model finds nothing toxic.
    """
    texts, toxic = _sample(docs, labels, most_toxic, most_other)
    if len(set(toxic)) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([10.0, 11.0]))
    features, contrast = _telling(texts, toxic, most_features)
    x = np.zeros((len(texts), len(features)), np.float32)
    for row, own in zip(x, texts):
        row[listed(own, features)[1]] = 1
    signs = (x[:, contrast > 0]).sum(1)
    grade = toxic * (1 + (signs > np.median(signs[toxic == 1])))
    above = np.stack([grade > 0, grade > 1], 1).astype(np.float32)
    weights, thresholds = np.zeros(len(features), np.float32), np.array([1.0, 3.0])
    ahead_w, ahead_t = weights, thresholds
    rate = 4.0 / (2 * max(1.0, float(np.square(x).sum(1).mean())))
    for step in range(steps):
        miss = 1 / (1 + np.exp(ahead_t - (x @ ahead_w)[:, None])) - above
        new_w = ahead_w - rate * ((miss.sum(1) @ x) / len(x) + penalty * ahead_w)
        new_t = ahead_t + rate * miss.mean(0)
        new_t[1] = max(new_t[0], new_t[1])
        pace = step / (step + 3)
        ahead_w, ahead_t = new_w + pace * (new_w - weights), new_t + pace * (new_t - thresholds)
        weights, thresholds = new_w.astype(np.float32), new_t
    return SeverityModel(features, weights, thresholds)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 2), ``grade`` and ``toxic`` to every row.

    ``grade`` is the number of thresholds the text more likely exceeds than not;
    ``toxic`` means grade 1 or more. A null or empty text holds no features and is
    scored by the thresholds alone. Columns of these names are replaced.
    """
    names = ("severity", "grade", "toxic")
    docs = docs.drop(*names)
    schema = with_fields(docs.schema, severity=DoubleType(), grade=IntegerType(), toxic=BooleanType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for first, part in text_slices(batch.column("text")):
                text, place = _features(part, model.features)
                total[first:first + len(part)] = np.bincount(
                    text, model.weights[place], len(part))
            above = 1 / (1 + np.exp(model.thresholds - total[:, None]))
            grade = (above >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(1)), pa.array(grade), pa.array(grade > 0)],
                [*batch.schema.names, *names])

    return docs.mapInArrow(score, schema)
