"""Near duplicates: an n-gram Jaccard join over a MinHash LSH forest.

Two texts are linked if the Jaccard similarity of their five-word shingles is at
least 0.8. The work runs in these steps:

1. Each text gets a path through every tree of the forest: eight MinHash values
   of eight bits each, packed into one number, so that a shorter prefix is a
   shift. Equal texts become one class with one path.
2. Texts that share a prefix in some tree may be similar. All texts use one prefix
   length: the longest at which a pair just at the threshold still meets in some tree
   with the target probability.
3. Texts that meet form groups. Each group's shingles are compared exactly, in
   blocks of bounded size, so that a group of any size spreads over many tasks.
   A task returns one row per text: how many texts it is linked to, and one linked
   path to the smallest text it reaches. Pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import components, settled, small_side
from tidemark.llm.words import shingles, split_words, text_slices

TREES = 32
_DEPTH = 8
_SEEDS = np.random.default_rng(20).integers(0, 1 << 32, (2, TREES * _DEPTH), np.uint32)
#: Shingle columns compared in one step.
_COLUMNS = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest tree prefix at which a pair of this similarity still meets often enough."""
    depth = _DEPTH
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _paths(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_key and the paths of each text; texts without words have no paths."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                hashes, text = shingles(split_words(part), width)
                rows: list[bytes | None] = [None] * len(part)
                if len(text):
                    begins = np.flatnonzero(np.diff(text, prepend=-1))
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    least = np.empty((len(begins), TREES * _DEPTH), np.uint8)
                    for k, (factor, shift) in enumerate(_SEEDS.T):
                        low = np.minimum.reduceat(short * (factor | np.uint32(1)) ^ shift, begins)
                        least[:, k] = (low * np.uint32(0x9E3779B1)) >> np.uint32(24)
                    for at, row in zip(text[begins], least):
                        rows[at] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(part)) for c in ("doc_id", "text_key")),
                     pa.array(rows, pa.binary())], ["doc_id", "text_key", "paths"])

    return (docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
            .mapInArrow(sign, "doc_id long, text_key binary, paths binary"))


def _meetings(classes: DataFrame, depth: int) -> DataFrame:
    """Edges (a, b) that connect all texts that share a prefix in a tree.

    In each tree a text meets the smallest text on its branch. It is connected with the
    smallest of these, and so are the others; as texts of one group mostly meet the same
    ones, few edges remain.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    in_tree = classes.where("paths IS NOT NULL").select("node", "paths", tree.alias("tree"))
    prefix = F.expr(f"substring(paths, tree * {_DEPTH} + 1, {depth})")
    met = in_tree.select("node", F.xxhash64("tree", prefix).alias("branch"))
    first = (met.groupBy("branch").agg(F.min("node").alias("b"), F.max("node").alias("last"))
             .where("b < last").drop("last"))
    near = (met.join(first, "branch").where("node != b").groupBy("node")
            .agg(F.array_sort(F.collect_set("b")).alias("others")))
    ends = F.concat(F.array("node"), F.slice("others", 2, TREES))
    return near.select(F.explode(ends).alias("a"), F.col("others")[0].alias("b")).distinct()


def _shingle_sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    sets = []
    for _, part in text_slices(pa.array(texts, pa.large_string())):
        hashes, text = shingles(split_words(part), width)
        ends = np.searchsorted(text, np.arange(len(part) + 1))
        sets += [np.unique(hashes[a:b]) for a, b in zip(ends, ends[1:])]
    return sets


def _linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts of ``left`` (rows) and ``right`` (columns) are linked, by exact Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], np.float64)
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, uses = np.unique(every, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for begin in range(0, last, _COLUMNS):
        a, b = np.searchsorted(column, (begin, begin + _COLUMNS))
        held = np.zeros((len(sets), min(_COLUMNS, last - begin)), np.float32)
        held[owner[a:b], column[a:b] - begin] = 1
        common += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    return common >= similarity * union - 1e-6


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] < 0:
            reached = np.zeros(len(linked), bool)
            fresh = np.array([first])
            while len(fresh):
                reached[fresh] = True
                fresh = np.flatnonzero(linked[fresh].any(0) & ~reached)
            root[reached] = first
    return root


def _compare(docs: DataFrame, groups: DataFrame, similarity: float, width: int, block: int) -> DataFrame:
    """Exact links inside each group of ``groups`` (node, component): node, root, links.

    ``links`` counts the texts linked in one cell, copies included. A group of more
    than ``block`` texts is cut into blocks, and each pair of blocks is a cell.
    Smaller groups share cells of about ``block`` texts.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    total = groups.count()
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (groups.join(small_side(settled(sizes)), "component")
             .withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("pack", F.when(F.col("blocks") > 1, F.col("component"))
                         .otherwise(F.pmod(F.xxhash64("component"), F.lit(max(1, total // block)))))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("node", "component", "copies", "own", (F.col("blocks") > 1).alias("cut"), "pack",
                     F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    rows = docs.select(F.col("doc_id").alias("node"), "text").join(small_side(settled(cells)), "node")

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates(["node"]).sort_values(["component", "node"], ignore_index=True)
        sets = _shingle_sets(part["text"], width)
        node, own, copies = (part[c].to_numpy() for c in ("node", "own", "copies"))
        i, j = int(part["i"].iloc[0]), int(part["j"].iloc[0])
        root, links = node.copy(), np.zeros(len(part), np.int64)
        begins = np.flatnonzero(part["component"].diff().ne(0))
        for a, b in zip(begins, np.append(begins[1:], len(part))):
            if b - a < 2:
                continue
            every = np.arange(b - a)
            left, right = (every, every) if i == j else (every[own[a:b] == i], every[own[a:b] == j])
            found = _linked(sets[a:b], left, right, similarity)
            linked = np.zeros((b - a, b - a), bool)
            linked[np.ix_(left, right)] = found
            linked |= linked.T
            np.fill_diagonal(linked, False)
            links[a:b] = linked @ copies[a:b]
            root[a:b] = node[a:b][_roots(linked)]
        return pd.DataFrame({"node": node, "root": root, "links": links})

    return rows.groupBy("cut", "pack", "i", "j").applyInPandas(verify, "node long, root long, links long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                    recall: float = 0.999, block: int = 1000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, copies, links.

    ``class_id`` is the smallest doc_id among the documents that are connected by
    links; a document like no other has its own. ``copies`` counts the documents
    with exactly this text, itself included; ``links`` the other documents that are
    at least ``similarity`` alike, copies included. Words are compared in lower
    case and without punctuation. A text of fewer than ``width`` words is one
    shingle. Null and empty texts are copies of each other; texts without any word
    are linked to their copies only. A row without doc_id is counted as a copy, but
    a text all of whose rows lack a doc_id is linked to nothing and its class_id is null.
    """
    signed = settled(_paths(docs, width))
    classes = settled(signed.groupBy("text_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("paths").alias("paths")))
    met = _meetings(classes.where("node IS NOT NULL"), prefix_length(similarity, recall))
    groups = settled(components(met).join(classes.select("node", "copies"), "node"))
    checked = settled(_compare(docs, groups, similarity, width, block))
    joined = components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("near"))
    found = (classes.drop("paths").join(joined, "node", "left").join(links, "node", "left")
             .select("text_key", F.coalesce("component", "node").alias("class_id"), "copies",
                     (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("doc_id", "text_key").join(found, "text_key").drop("text_key")


def first_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the smallest doc_id stays.

    Of rows that repeat a doc_id one stays. A row without doc_id stays, unless
    documents with a doc_id have the same text.
    """
    found = settled(near_duplicates(docs, **options))
    kept = settled(found.where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("times")))
    once = docs.join(small_side(kept.where("times = 1").select("doc_id")), "doc_id", "left_semi")
    if not kept.where("times > 1").isEmpty():
        again = docs.join(small_side(kept.where("times > 1").select("doc_id")), "doc_id", "left_semi")
        once = once.unionByName(again.dropDuplicates(["doc_id"]))
    if not found.where("class_id IS NULL").isEmpty():
        text = F.coalesce("text", F.lit("")).alias("words")
        named = docs.where("doc_id IS NOT NULL").select(text)
        nameless = docs.where("doc_id IS NULL").select(text, F.struct(*docs.columns).alias("row"))
        once = once.unionByName(nameless.join(named, "words", "left_anti").dropDuplicates(["words"]).select("row.*"))
    return once.select(*docs.columns)
