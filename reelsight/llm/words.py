"""Word and text helpers shared by the corpus operators.

A word is a run of characters other than space and the control characters
U+0009 to U+000D. ``bytes.split()`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^ \x09-\x0D]+"
SPACES = " \n\t\r\x0b\x0c"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def without_spaces(text: Column) -> Column:
    """``text`` without any white space character of the word definition."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def fold(column: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of the column as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` words.

    Frequent words come early in any sample of text, so the words held are
    mostly the frequent ones; the others are hashed at each occurrence.
    """

    def __init__(self, limit: int = 300_000, clean=None):
        super().__init__()
        self.limit = limit
        self.clean = clean

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(self.clean(word) if self.clean else word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


# Odd 64-bit multipliers that tell the positions of a window apart.
_POSITIONS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD]


def position_multiplier(i: int) -> np.uint64:
    return np.uint64((_POSITIONS[i % 5] * (2 * (i // 5) + 1)) % 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash per position for the words at ``offsets`` from it."""
    count = len(hashes) - max(offsets)
    if count <= 0:
        return hashes[:0]
    total = np.zeros(count, dtype=np.uint64)
    for i, offset in enumerate(offsets):
        total += hashes[offset:offset + count] * position_multiplier(i)
    return mix(total)
