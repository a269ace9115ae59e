"""Words of many texts at once, as arrays: positions, hashes and word shingles.

Texts arrive as Arrow columns. They are lower-cased and worked on as one byte
buffer, a few megabytes at a time, so no Python code runs per word. A word is a
run of ASCII letters, ASCII digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, for which arrays take some 50 MB; a longer text is worked on alone.
SLICE_BYTES = 1 << 19

_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0"):ord("9") + 1] = _IS_WORD[ord("a"):ord("z") + 1] = _IS_WORD[128:] = True
_IS_WORD[ord("A"):ord("Z") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of ``texts`` texts; ``text`` is the index of the text a word is in."""

    texts: int
    text: np.ndarray
    hashes: np.ndarray
    heads: dict[int, np.ndarray]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``max_bytes`` each, with their first index."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield first, column.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line break, and where each begins.

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    column = pc.binary_join_element_wise(
        column, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    if lower:
        column = pc.utf8_lower(column)
    begins = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[begins[0]:begins[-1]], begins - begins[0]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    edges = np.flatnonzero(np.diff(_IS_WORD[data].view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def split_words(column: pa.Array, heads: tuple[int, ...] = (), ascii_case: bool = False) -> Words:
    """Hash every word of the texts, and its first ``n`` bytes for each n in ``heads``.

    Words are lower-cased, with ``ascii_case`` only their letters A to Z.
    """
    data, begins = text_bytes(column, lower=not ascii_case)
    if ascii_case:
        data = _LOWER[data]
    starts, ends = word_bounds(data)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Words(len(column), np.zeros(0, np.int64), none, {n: none for n in heads})
    sizes = ends - starts
    letters = data[_IS_WORD[data]].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    letters *= powers[place]
    return Words(len(column), np.searchsorted(begins, starts, "right") - 1,
                 mixed(np.add.reduceat(letters, firsts)),
                 {n: mixed(np.add.reduceat(np.where(place < n, letters, np.uint64(0)), firsts)
                           + np.uint64(n)) for n in heads})


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in text order, and the text of each.

    A text with fewer words gives one shingle of all its words, one without words none.
    """
    count = len(words.hashes)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(np.cumprod(np.full(min(width, count), _BASE))):
        inside = words.text[k:] == words.text[:count - k]
        total[:count - k] += np.where(inside, words.hashes[k:] * factor, np.uint64(0))
    begins = np.flatnonzero(np.diff(words.text, prepend=-1))
    sizes = np.diff(begins, append=count)
    place = np.arange(count) - np.repeat(begins, sizes)
    whole = place <= np.repeat(np.maximum(sizes - width, 0), sizes)
    return mixed(total[whole]), words.text[whole]


def listed(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted array ``wanted``: their indices, and their places there."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 18, bool)
    likely[wanted >> np.uint64(46)] = True
    index = np.flatnonzero(likely[hashes >> np.uint64(46)])
    place = np.minimum(np.searchsorted(wanted, hashes[index]), len(wanted) - 1)
    found = wanted[place] == hashes[index]
    return index[found], place[found]
