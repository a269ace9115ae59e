"""Packing token sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two: as many
of the full length as fit, then one for each binary digit of the rest. A piece is a
sequence of its own, so no sequence crosses documents and none needs padding. Batches
are made from sequences of one length, which have neighbouring sequence ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidemark.llm.words import text_slices

#: Words that a Python worker remembers at least, as encoding a word again takes far longer than finding it.
#: They are kept in parts by when they were last looked for, and the oldest part is forgotten as a whole.
_REMEMBERED, _PARTS = 600_000, 2
_MARK = "\x01"
_loaded: dict[str, "WordTokens"] = {}


class WordTokens:
    """Token ids of texts, remembering those of words seen before.

    For vocabularies of bytes that ignore case, drop white space and mark the last token of a
    word with ``</w>``.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        # Lower-case Latin-1 letters are in normal form, and only spaces part words of them.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._known: dict[str, bytes] = {}
        self._earlier: list[dict[str, bytes]] = []
        self._mark_id = self._ids(_MARK)[0]
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        found = (tokenizer or self._tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one text each for simple letters, other letters and other words.

        Letters alone are one tokenizer word, whose last token shows its end. Between
        other words stands a mark that is a token of its own.
        """
        odd = {w for w in words if _MARK in w or "<|" in w}
        letters = {w for w in words if w.isalpha()}
        simple = {w for w in letters if w.islower() and (w.isascii() or max(w) < "\u0100")}
        rest = words - odd
        for some, tokenizer in ((simple, self._letters), (letters - simple, self._tokenizer)):
            ids = self._ids(" ".join(some), tokenizer)
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) == len(some):  # else some letters fall apart when they are normalised
                self._cut(some, ids, ends, 0)
                rest -= some
        ids = self._ids(f" {_MARK} ".join(rest))
        self._cut(rest, ids, np.append(np.flatnonzero(ids == self._mark_id), len(ids)), 1)
        for word in odd:
            self._known[word] = self._ids(word).tobytes()

    def _cut(self, words: set[str], ids: np.ndarray, ends: np.ndarray, between: int) -> None:
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self._known[word] = data[begin:end]
            begin = end + 4 * between

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for a null text."""
        split = [self._folded(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self._known) >= _REMEMBERED // _PARTS:
            self._known, self._earlier = {}, [*self._earlier, self._known][-_PARTS:]
        found = [list(map(self._known.get, words)) for words in split]
        gaps = [[k for k, ids in enumerate(own) if ids is None] for own in found]
        new = {words[k] for words, own in zip(split, gaps) for k in own}
        for part in self._earlier:
            again = [w for w in new if w in part]
            self._known.update([(w, part.pop(w)) for w in again])
            new.difference_update(again)
        # Letters with a full stop or comma behind them are two tokenizer words, unless the
        # last letter falls apart into a letter and an accent when it is normalised.
        ended = {w for w in new if w[-1:] in (".", ",") and w[:-1].isalpha() and w[-2] < "\u0130"}
        self._learn((new - ended | {w[:-1] for w in ended} | {".", ","}).difference(self._known))
        for word in ended:
            self._known[word] = self._known[word[:-1]] + self._known[word[-1]]
        for words, own, places in zip(split, found, gaps):
            for k in places:
                own[k] = self._known[words[k]]
        return [b"".join(own) for own in found]

    @staticmethod
    def _folded(text: str) -> str:
        """Lower case, where all characters are Latin-1, so that folding first changes no token."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        return text if "<|" in text else text.lower()


def _tokens(name: str, definition: str) -> WordTokens:
    """One tokenizer for all tasks of a Python worker."""
    if name not in _loaded:
        _loaded[name] = WordTokens(definition)
    return _loaded[name]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def packed(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer definition on the driver. ``ids`` holds the
    piece's token ids as little-endian 32-bit numbers; ``end_id`` follows each
    document, so a null or empty text is one piece with that id. ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of them. Each piece is
    alone in its sequence (``offset`` 0), whose id starts with the binary logarithm of
    its length. A row that stands twice in ``docs`` is packed twice.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokens(tokenizer, definition.value)
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                owner, start, length, ids, total = [], [], [], [], []
                for k, own in enumerate(encoder.encode(part.to_pylist())):
                    own += end
                    at = 0
                    for size in piece_lengths(len(own) // 4, longest):
                        owner.append(first + k)
                        start.append(at)
                        length.append(size)
                        ids.append(own[4 * at:4 * (at + size)])
                        total.append(len(own) // 4)
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner, pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(ids, pa.binary()),
                     pa.array(total, pa.int64())], ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.shiftleft(F.log2("length").cast("long"), 59)
    return (pieces.withColumn("sequence_id", bucket + F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
