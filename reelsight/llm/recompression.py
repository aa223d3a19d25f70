"""Grammar of a symbol sequence by recompression, and common extensions on it.

Blocks of one repeated symbol and pairs of different symbols are replaced by new
symbols in turn, until every symbol is different. Which pairs are replaced
depends on the two symbols alone, so equal stretches are replaced alike except
near their borders. Each rule is a block (symbol and number) or a pair.

Two positions are compared by rising from level to level while both lie on
borders, and by falling back where the symbols differ. Each level takes one
step, whatever the length of the common stretch.
"""

from __future__ import annotations

import numpy as np


class Level:
    """Symbols of one level, and how the next level groups them."""

    def __init__(self, symbols: np.ndarray, start: np.ndarray, blocks: bool):
        self.symbols, self.blocks = symbols, blocks
        self.start = np.append(start, len(symbols)).astype(np.int32)
        self.parent = np.repeat(np.arange(len(start), dtype=np.int32), np.diff(self.start))

    def rules(self) -> np.ndarray:
        """One number per group; equal groups have equal numbers."""
        first, size = self.start[:-1], np.diff(self.start)
        second = size if self.blocks else np.where(size == 2, self.symbols[first + size - 1] + 1, 0)
        return self.symbols[first].astype(np.int64) << 32 | second

    def on_borders(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.start[self.parent[a]] == a) & (self.start[self.parent[b]] == b)

    def step(self, a: np.ndarray, b: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """Move past the next symbol where it is the same, and past its whole common block."""
        size = 1
        if self.blocks:
            size = np.minimum(*(np.abs(self.start[self.parent[x - back] + (not back)] - x) for x in (a, b)))
        move = np.where(self.symbols[a - back] == self.symbols[b - back], -size if back else size, 0)
        return a + move, b + move


class Grammar:
    """Grammar of ``text``, whose first and last symbols must occur nowhere else in it."""

    def __init__(self, text: np.ndarray):
        self.levels: list[Level] = []
        names, symbols = np.unique(text, return_inverse=True)
        turn = 0
        while len(names) < len(symbols):
            turn += 1
            borders = self._pair_borders(symbols, turn // 2) if turn % 2 == 0 else symbols[1:] != symbols[:-1]
            if borders.all():
                continue
            level = Level(symbols.astype(np.int32), np.flatnonzero(np.append(True, borders)), turn % 2 == 1)
            self.levels.append(level)
            names, symbols = np.unique(level.rules(), return_inverse=True)

    @staticmethod
    def _pair_borders(symbols: np.ndarray, turn: int) -> np.ndarray:
        """Borders left when symbols of one half of the alphabet join a following symbol of the other half."""
        mixed = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
        half = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
        one, other = half[:-1] & ~half[1:], half[1:] & ~half[:-1]
        return ~(one if one.sum() >= other.sum() else other)

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """For each pair of positions, how many symbols from there on (or before) are the same."""
        begin, a, b = a, a.copy(), b.copy()
        turned, rising = [], np.arange(len(a))
        for level in self.levels:
            x, y = a[rising], b[rising]
            off = np.flatnonzero(~level.on_borders(x, y))
            x[off], y[off] = level.step(x[off], y[off], back)
            fits = level.on_borders(x, y)
            a[rising], b[rising] = np.where(fits, level.parent[x], x), np.where(fits, level.parent[y], y)
            turned.append(rising[~fits])
            rising = rising[fits]
        for level, late in zip(reversed(self.levels), reversed(turned)):
            a[rising], b[rising] = level.step(level.start[a[rising]], level.start[b[rising]], back)
            rising = np.concatenate((rising, late))
        return np.abs(a - begin)
