"""Periodic runs of words: stretches that repeat a phrase at least four times.

A run has a smallest period ``q`` (words ``q`` apart are the same), at least
``4 * q`` and at least six words, and ends where the next word breaks the
period. It is found as follows:

1. A run with period ``q`` holds four neighbours of the grid 0, q, 2q, ... So only grid
   points whose word comes back three times are candidates. All grids
   together have about ``n log n`` points.
2. A grammar made by recompression tells how far the words around a candidate
   and those one period later agree, in both directions. That gives the exact run.
3. Candidates inside a run that is already known, with a shorter period, give nothing new
   and are dropped.

Texts are handled in blocks of some hundred thousand words, each document whole.
Null and empty texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsight.llm.recompression import Grammar

REPEATS, LEAST_WORDS = 4, 6
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# Candidates that are extended together; it bounds memory, and the runs found do not depend on it.
_TOGETHER = 100_000
_BLOCK_BYTES = 4 << 20


class RunFinder:
    """Finds the runs of several word sequences, given as arrays of word numbers from 0 up."""

    def __init__(self, documents: list[np.ndarray]):
        # Long documents come first, so that those long enough for a period are the head of the text.
        self.order = np.argsort([-len(words) for words in documents], kind="stable")
        self.sizes = np.array([len(documents[i]) for i in self.order], dtype=np.int64)
        self.ends = np.cumsum(self.sizes + 1)
        self.text = np.concatenate([part for n, i in enumerate(self.order) for part in ([-n - 1], documents[i])])
        self.reach = np.zeros(len(self.text), dtype=np.int64)
        self.found: list[np.ndarray] = []

    def runs(self) -> np.ndarray:
        """Rows of document, start, length and period, in this order."""
        waiting, size = [], 0
        for period in range(1, int(self.sizes[0]) // REPEATS + 1):
            points = self._grid_points(period)
            if len(points):
                waiting.append(np.stack((points, np.full(len(points), period))))
                size += len(points)
            if size > _TOGETHER:
                self._extend(np.concatenate(waiting, axis=1))
                waiting, size = [], 0
        if waiting:
            self._extend(np.concatenate(waiting, axis=1))
        start, end, period = np.unique(np.concatenate([np.empty((3, 0), np.int64), *self.found], axis=1), axis=1)
        again = np.append(False, (start[1:] == start[:-1]) & (end[1:] == end[:-1]))[:len(start)]
        start, end, period = start[~again], end[~again], period[~again]
        place = np.searchsorted(self.ends, start, side="right")
        rows = np.stack((self.order[place], start - self.ends[place] + self.sizes[place], end - start, period), axis=1)
        return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]

    def _grid_points(self, period: int) -> np.ndarray:
        """Multiples of ``period`` from which the same words come back three times in one document."""
        long_enough = np.searchsorted(-self.sizes, -REPEATS * period, side="right")
        text = self.text[:self.ends[long_enough - 1]]
        grid = text[::period]
        same = grid[1:] == grid[:-1]
        points = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        for shift in {period // 2, period // 3, period - 1} - {0}:
            if len(points):
                word = text[points + shift]
                points = points[(word == text[points + shift + period]) & (word == text[points + shift + 2 * period])]
        inside = points + 3 * period < self.ends[np.searchsorted(self.ends, points, side="right")]
        return points[inside & (self.reach[points] <= points + 3 * period)]

    def _extend(self, candidates: np.ndarray) -> None:
        """Add the runs around the candidates, comparing words on a grammar of the documents that hold them."""
        points, periods = candidates
        places, place = np.unique(np.searchsorted(self.ends, points, side="right"), return_inverse=True)
        begins = self.ends[places] - self.sizes[places] - 1
        parts = [self.text[begin:end] for begin, end in zip(begins, self.ends[places])]
        moved = np.cumsum([0, *map(len, parts[:-1])]) - begins
        grammar = Grammar(np.concatenate([*parts, [-len(self.text)]]))
        left = points + moved[place]
        start = points - grammar.common(left, left + periods, back=True)
        end = points + periods + grammar.common(left, left + periods)
        runs = np.unique(np.stack((start, end, periods))[:, end - start >= np.maximum(REPEATS * periods, LEAST_WORDS)],
                         axis=1)
        self.found.append(runs)
        np.maximum.at(self.reach, runs[0], runs[1])
        self.reach = np.maximum.accumulate(self.reach)


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        text = text.as_py() or b""
        block.append(text)
        size += len(text)
        if size > _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat: of each run only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    start, length, period = runs.T
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def periodic_runs(text: Column) -> Column:
    """Struct with ``runs`` of the text (start, length and period in words) and the ``collapsed`` text.

    In the collapsed text every run is cut to its first period, and words are joined by one space.
    """
    @F.arrow_udf(f"runs {RUNS}, collapsed binary")
    def find(texts: pa.Array) -> pa.Array:
        rows, collapsed = [], []
        for block in _blocks(texts):
            words = [text.split() for text in block]
            numbers = dict(zip(dict.fromkeys(chain.from_iterable(words)), count()))
            documents = [np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in words]
            runs = RunFinder(documents).runs()
            borders = np.searchsorted(runs[:, 0], np.arange(len(block) + 1))
            for w, a, b in zip(words, borders[:-1], borders[1:]):
                own = runs[a:b, 1:]
                rows.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                collapsed.append(_collapse(w, own))
        return pa.StructArray.from_arrays([pa.array(rows, _RUNS), pa.array(collapsed, pa.binary())], ["runs", "collapsed"])

    found = find(text.cast("binary"))
    return F.struct(found["runs"].alias("runs"), found["collapsed"].cast("string").alias("collapsed"))
