"""Finding stretches of words that repeat themselves, and cutting the repeats.

A run is a stretch in which words `period` apart are equal and that no
neighbouring word extends. Runs are found with a suffix automaton. Its states
are sets of word sequences that end at the same places, and their links form a
tree: all sequences that end at one word lie on the way from that word's state
to the root. The words are replayed in order, and each access recolours its way
with the word's number. The segments found there tell where their sequences
ended last. If that is no further back than the segment's length, the text has
a square, two equal halves next to each other, and the square is extended to
its run. The tree is complete before the replay, so it is cut into heavy paths
once; each path keeps its segments as a stack, and no rebalancing is needed.

Few words lie in runs. In a run of exponent three or more, every short sequence
of words occurs again nearby, so only stretches where that holds are searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from whisker.llm.common import encoded, text_slices

MIN_WORDS = 24
MIN_EXPONENT = 3
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixAutomaton:
    """States of all word sequences of `words`, each with its longest length and its link."""

    def __init__(self, words: list[int]):
        self.length, self.link = [0], [-1]
        self.prefix: list[int] = []     # state of the whole text up to each word
        follow: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            state = len(follow)
            follow.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = state
                at = self.link[at]
            if at >= 0:
                to = follow[at][word]
                if self.length[to] > self.length[at] + 1:   # only its shorter sequences end here too
                    short = len(follow)
                    follow.append(follow[to].copy())
                    self.length.append(self.length[at] + 1)
                    self.link.append(self.link[to])
                    self.link[to] = short
                    while at >= 0 and follow[at].get(word) == to:
                        follow[at][word] = short
                        at = self.link[at]
                    to = short
                self.link[state] = to
            self.prefix.append(state)
            last = state

    def heavy_paths(self) -> list[int]:
        """The top state of each state's path; a path goes on to the child with the most states below it."""
        order = np.argsort(self.length, kind="stable").tolist()
        below, heavy = [1] * len(order), [-1] * len(order)
        for state in reversed(order[1:]):
            parent = self.link[state]
            below[parent] += below[state]
            if heavy[parent] < 0 or below[state] > below[heavy[parent]]:
                heavy[parent] = state
        top = list(range(len(order)))
        for state in order[1:]:
            if heavy[self.link[state]] == state:
                top[state] = top[self.link[state]]
        return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last word, half length) of squares: of every run at least one, and none whose half repeats itself."""
    automaton = SuffixAutomaton(words)
    top, length, link = automaton.heavy_paths(), automaton.length, automaton.link
    segments: dict[int, list[tuple[int, int]]] = {}     # by path: longest sequence and where it ended last, shortest on top
    for end, state in enumerate(automaton.prefix):
        while state > 0:
            path, reach, seen = top[state], length[state], 0
            stack = segments.setdefault(path, [])
            while stack and seen < reach:
                longest, before = stack[-1]
                seen = min(longest, reach)
                if end - before <= seen:
                    yield end, end - before
                if longest <= reach:
                    stack.pop()
            stack.append((reach, end))
            state = link[path]


def runs_of(words: list[int], min_words: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs with at least so many words and repeats."""
    found, known = [], {}       # by period: where its last run ends
    for end, period in squares(words):
        if end < known.get(period, 0):
            continue
        stop, start = end + 1, end + 1 - 2 * period
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        while start > 0 and words[start - 1] == words[start - 1 + period]:
            start -= 1
        known[period] = stop
        if stop - start >= max(min_words, min_exponent * period):
            found.append((start, stop - start, period))
    return found


def _candidates(words: np.ndarray, min_words: int, min_exponent: int) -> list[tuple[int, int]]:
    """Stretches that hold every run: each short sequence in them occurs again within a third of the stretch."""
    size = min_words // 3
    count = len(words) - size + 1
    if len(words) < min_words:
        return []
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = hashes * FACTOR + words[i:i + count]
    order = np.argsort(hashes, kind="stable")
    gaps = np.where(hashes[order[1:]] == hashes[order[:-1]], np.diff(order), len(words))
    nearest = np.empty(count, np.int64)
    nearest[order] = np.minimum(np.append(gaps, len(words)), np.insert(gaps, 0, len(words)))
    found, open_ = [], [(0, len(words))]
    while open_:
        start, stop = open_.pop()
        near = np.concatenate(([False], nearest[start:stop - size + 1] * min_exponent <= stop - start, [False]))
        turns = np.flatnonzero(near[1:] != near[:-1])
        for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
            part = (start + a, start + b + size - 1)
            if part == (start, stop):
                found.append(part)
            elif part[1] - part[0] >= min_words:
                open_.append(part)
    return sorted(found)


def find_runs(text: bytes, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """Runs of a text by start, then period, in numbers of words from 0."""
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return sorted(((a + start, length, period) for a, b in _candidates(hashes, min_words, min_exponent)
                   for start, length, period in runs_of(hashes[a:b].tolist(), min_words, min_exponent)),
                  key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    begins = [m.start() for m in WORD.finditer(text)]
    edges = np.zeros(len(begins) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    dropped = np.concatenate(([False], np.cumsum(edges)[:-1] > 0, [False]))
    kept, at = [], 0
    for a, b in np.flatnonzero(dropped[1:] != dropped[:-1]).reshape(-1, 2).tolist():
        kept.append(text[at:begins[a]])
        at = begins[b] if b < len(begins) else len(text)
    return b"".join([*kept, text[at:]])


def with_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Add every text's `runs` and the text `collapsed`: without the words of a run after its first period.

    Runs have at least `min_words` words and repeat their period at least
    `min_exponent` times (3 or more). They are an array of `start`, `length`
    and `period` in words, by start, then period; the period is the smallest
    one. White space goes with the word before it. A text without runs stays
    as it is; null has no runs and stays null. Rows are independent of each
    other, and input columns of the new names are replaced. Memory grows with
    the longest stretch that repeats itself within one text.
    """
    if min_exponent < 3 or min_words < 3:
        raise ValueError("runs need at least three words and three repeats")
    docs = docs.drop("runs", "collapsed")
    columns = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        "runs array<struct<start: long, length: long, period: long>>, collapsed string"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                column = part.column(text)
                texts = encoded(column)
                runs = [find_runs(t, min_words, min_exponent) for t in texts]
                collapsed = column
                if any(runs):
                    collapsed = pa.array([(_collapse(t, r) if r else t) if valid else None for t, r, valid in
                                          zip(texts, runs, column.is_valid().to_pylist())], pa.binary()).cast(pa.string())
                found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], RUNS_TYPE)
                yield pa.RecordBatch.from_arrays([*part.columns, found, collapsed], names=[*columns, "runs", "collapsed"])

    return docs.mapInArrow(run, schema)
