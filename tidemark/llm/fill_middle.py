"""Fill-in-the-middle training texts: prefix, suffix and middle, cut between whole words.

A text's units are its runs of ASCII letters and every other single character. Two
random draws per document say after how many units the prefix and the middle end. To
find these places, the text is cut into fixed blocks, and two Fenwick trees hold how
many units begin and how many code points lie in each block. One descent through the
trees leads to the block with a wanted unit; the place inside the block is then read
from the block alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes in a block.
_BLOCK = 256
_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True


class BlockCounts:
    """How many units begin and how many code points lie before any place of a UTF-8 text."""

    def __init__(self, data: np.ndarray):
        blocks = 1 << max(0, -(-len(data) // _BLOCK) - 1).bit_length()
        letter = _LETTER[data]
        marks = np.zeros((2, blocks * _BLOCK), bool)
        marks[1, :len(data)] = (data & 0xC0) != 0x80
        marks[0, :len(data)] = marks[1, :len(data)]
        marks[0, 1:len(data)] &= ~(letter[1:] & letter[:-1])
        self._marks = marks.reshape(2, blocks, _BLOCK)
        #: Node i holds the counts of the blocks (i - lowest bit of i, i].
        self._tree = np.zeros((2, blocks + 1), np.int64)
        self._tree[:, 1:] = self._marks.sum(2)
        step = 1
        while step < blocks:
            self._tree[:, 2 * step::2 * step] += self._tree[:, step::2 * step]
            step *= 2

    def before(self, places: np.ndarray) -> np.ndarray:
        """Units that begin and code points that lie before each byte place, as two rows."""
        block, inside = places // _BLOCK, places % _BLOCK
        counts = (self._marks[:, np.minimum(block, self._marks.shape[1] - 1)]
                  & (np.arange(_BLOCK) < inside[:, None])).sum(2)
        node = block.copy()
        while node.any():
            counts += self._tree[:, node]
            node &= node - 1
        return counts

    def points_before_unit(self, units: np.ndarray) -> np.ndarray:
        """Code points before the unit of each number, counted from 0."""
        block, left, points = np.zeros_like(units), units.copy(), np.zeros_like(units)
        step = self._tree.shape[1] - 1
        while step:
            node = np.minimum(block + step, self._tree.shape[1] - 1)
            on = (block + step == node) & (self._tree[0, node] <= left)
            left -= np.where(on, self._tree[0, node], 0)
            points += np.where(on, self._tree[1, node], 0)
            block = np.where(on, node, block)
            step //= 2
        begins, own = self._marks[:, block]
        here = np.argmax(begins.cumsum(1, dtype=np.int16) > left[:, None], 1)
        return points + (own & (np.arange(_BLOCK) < here[:, None])).sum(1)


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text and the code points of its prefix and middle, from two draws per text."""
    draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    draws = draws.astype(np.int64)
    rows = [np.zeros((3, 0), np.int64)]
    for at, part in text_slices(text):
        data, begins = text_bytes(part, lower=False)
        counts = BlockCounts(data)
        (unit, point), (last, _) = counts.before(begins[:-1]), counts.before(begins[1:] - 1)
        units = last - unit
        ends = np.sort(draws[:, at:at + len(part)] % (units + 1), axis=0)
        prefix, middle = (counts.points_before_unit(unit + end) - point for end in ends)
        rows.append(np.stack([units, prefix, middle - prefix]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(rows, 1)], ["units", "prefix", "middle"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """doc_id, units, form, prefix_chars, middle_chars and output of each row of ``docs`` (doc_id, text).

    ``output`` is the training text. Its ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle; ``suffix_first`` percent of these two) or ``plain``,
    the text as it was (``plain`` percent of all, texts that are empty or null, and those
    that hold a marker). The draws are digits of a SHA-256 of ``seed`` and doc_id, so
    reruns agree and rows with one doc_id are cut alike; a null doc_id counts as an
    empty one. Lengths are in code points, and null for plain texts.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= 100 - plain), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cuts = F.arrow_udf(_cuts, "units long, prefix long, middle long")
    rows = (docs.select("doc_id", text.alias("text"), form.alias("form"), draw[0].alias("first"), draw[1].alias("second"))
            .withColumn("cut", cuts("text", "first", "second")))
    begin, size = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    before, middle = F.substring("text", F.lit(1), begin), F.substring("text", begin + 1, size)
    after = F.substring("text", begin + size + 1, F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "cut.units", "form", F.when(cut, F.col("cut.prefix")).alias("prefix_chars"),
                       F.when(cut, F.col("cut.middle")).alias("middle_chars"), output.alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    middle = F.substring_index(output, MIDDLE, -1)
    rest = F.substring_index(output, MIDDLE, 1)
    inner = F.when(form == "psm", F.substring_index(F.substring_index(rest, PREFIX, -1), SUFFIX, 1)).otherwise(
        F.substring_index(rest, PREFIX, -1))
    after = F.when(form == "psm", F.substring_index(rest, SUFFIX, -1)).otherwise(
        F.substring_index(F.substring_index(rest, SUFFIX, -1), PREFIX, 1))
    return F.when(form == "plain", output).otherwise(F.concat(inner, middle, after))
