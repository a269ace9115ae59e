"""License scans: matching statistics over a generalised suffix automaton.

The automaton accepts every run of words that occurs in some licence template. Reading
a text through it gives, at each word, the longest run ending there that a template
holds. Long runs are chained, in the order of their template and with small gaps, into
spans; a span that covers most of a template gets its label. Phrases that are found
word for word are reported wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import listed, split_words, text_slices

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Passages of licence texts and notices.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance "
    "with the license": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
}


class Match(NamedTuple):
    """A run of ``length`` words from word ``start`` that ends at a state of the automaton."""

    start: int
    length: int
    state: int


class LicenseAutomaton:
    """A suffix automaton of several word sequences; states know where in which template they end."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str], least: int = 3):
        self.labels = [*phrases.values(), *templates.values()]
        self.sizes = [len(t.split()) for t in (*phrases, *templates)]
        self.phrases = len(phrases)
        self.least = min(least, *self.sizes)
        vocabulary = sorted({w for t in (*phrases, *templates) for w in t.split()})
        hashes = split_words(pa.array(vocabulary), ascii_case=True).hashes
        order = np.argsort(hashes)
        self.words = hashes[order]
        ids = {vocabulary[k]: place for place, k in enumerate(order)}
        self._next: list[dict[int, int]] = [{}]
        self._length, self._link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]
        finals = []
        for number, text in enumerate((*phrases, *templates)):
            state = 0
            for at, word in enumerate(text.split()):
                state = self._extend(state, ids[word])
                self.ends[state].setdefault(number, at + 1)
            finals.append(state)
        self.found: list[list[int]] = [[] for _ in self._next]
        for number, state in enumerate(finals[:self.phrases]):
            while self._length[self._link[state]] >= self.sizes[number]:
                state = self._link[state]
            self.found[state].append(number)
        by_length = sorted(range(1, len(self._next)), key=self._length.__getitem__)
        for state in by_length:
            self.found[state] += self.found[self._link[state]]
        for state in reversed(by_length):
            for number, end in self.ends[state].items():
                self.ends[self._link[state]].setdefault(number, end)
        self._smallest = [min((self.sizes[n] for n in ends), default=1) for ends in self.ends]
        self._shorter = [0.0] * len(self._next)
        for state in by_length:
            if (link := self._link[state]) > 0 and self._length[link] >= self.least:
                self._shorter[state] = max(self._shorter[link], self._length[link] / self._smallest[link])

    def _add(self, length: int, link: int, follow: dict[int, int]) -> int:
        self._next.append(follow)
        self._length.append(length)
        self._link.append(link)
        self.ends.append({})
        return len(self._next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the longest run of ``state`` followed by ``word``, apart from longer ones."""
        old = self._next[state][word]
        if self._length[old] == self._length[state] + 1:
            return old
        new = self._add(self._length[state] + 1, self._link[old], dict(self._next[old]))
        self._link[old] = new
        while state >= 0 and self._next[state].get(word) == old:
            self._next[state][word] = new
            state = self._link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        new = self._add(self._length[last] + 1, 0, {})
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new
            last = self._link[last]
        if last >= 0:
            self._link[new] = self._split(last, word)
        return new

    def read(self, words: list[int], first: int) -> tuple[list[tuple[int, int]], list[Match], float]:
        """Places of phrases (start, number), the runs of ``least`` or more words that end or break, and
        the largest share of a phrase or template that stands in one run, also inside a longer one."""
        places, runs, share, state, length = [], [], 0.0, 0, 0
        for at, word in enumerate(words):
            before = Match(first + at - length, length, state)
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length += 1
            if length <= before.length and before.length >= self.least:
                runs.append(before)
            if length >= self.least:
                share = max(share, length / self._smallest[state], self._shorter[state])
            places += [(first + at + 1 - self.sizes[n], n) for n in self.found[state] if self.sizes[n] <= length]
        if length >= self.least:
            runs.append(Match(first + len(words) - length, length, state))
        return places, runs, share

    def spans(self, runs: list[Match], gap: int) -> Iterator[tuple[int, int, int, float]]:
        """Chains of runs of one template: number, first word, word after the last, covered share."""
        chains: dict[int, tuple[int, int, int, int]] = {}
        for run in runs:
            for number, end in self.ends[run.state].items():
                start, until, reached, words = chains.get(number, (0, -gap - 1, 0, 0))
                overlap = max(0, until - run.start)
                if run.start - until > gap or end - run.length + overlap < reached:
                    if words:
                        yield number, start, until, words / self.sizes[number]
                    start, words, overlap = run.start, 0, 0
                chains[number] = (start, run.start + run.length, end, words + run.length - overlap)
        for number, (start, until, _, words) in chains.items():
            yield number, start, until, words / self.sizes[number]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  covered: float = 0.75, gap: int = 4) -> DataFrame:
    """doc_id, n_words, places, spans and score of each text.

    ``places`` lists where a phrase stands word for word (label, first). ``spans`` lists
    the passages that cover at least ``covered`` of a template (label, first, last,
    share), with gaps of at most ``gap`` words. Words count from 0 and are
    compared with A to Z in lower case. ``score`` is the
    largest share of any phrase or template found in one passage. A null or empty text
    has no words, an empty list of each, and score 0.
    """
    automaton = LicenseAutomaton(phrases, templates)
    place_type = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
    span_type = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                    ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                words = split_words(part, ascii_case=True)
                count = np.bincount(words.text, minlength=len(part))
                begins = np.cumsum(count) - count
                index, word = listed(words.hashes, automaton.words)
                breaks = np.ones(len(index), bool)
                breaks[1:] = (np.diff(index) > 1) | (np.diff(words.text[index]) > 0)
                starts = np.flatnonzero(breaks)
                sizes = np.diff(starts, append=len(index))
                places: list[list] = [[] for _ in range(len(part))]
                runs: list[list[Match]] = [[] for _ in range(len(part))]
                shares = [0.0] * len(part)
                long = sizes >= automaton.least
                for at, size in zip(starts[long].tolist(), sizes[long].tolist()):
                    text = int(words.text[index[at]])
                    found, new, share = automaton.read(word[at:at + size].tolist(), int(index[at] - begins[text]))
                    shares[text] = max(shares[text], share)
                    places[text] += found
                    runs[text] += new
                spans = [list(automaton.spans(r, gap)) if r else [] for r in runs]
                label = automaton.labels
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(part)), pa.array(count, pa.int64()),
                    pa.array([[{"label": label[n], "first": a} for a, n in own] for own in places], place_type),
                    pa.array([[{"label": label[n], "first": a, "last": b - 1, "share": s}
                               for n, a, b, s in own if s >= covered] for own in spans], span_type),
                    pa.array([min(1.0, max([share, *(s for *_, s in own)])) for own, share in zip(spans, shares)],
                             pa.float64()),
                ], ["doc_id", "n_words", "places", "spans", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, (
        "doc_id long, n_words long, places array<struct<label:string,first:long>>, "
        "spans array<struct<label:string,first:long,last:long,share:double>>, score double"))
