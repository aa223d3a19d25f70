"""Collocations: phrases whose words come together far more often than apart.

Frequent phrases are mined as relations, one length after the other:

1. The occurrences of all words are a relation sorted by place. A place counts words
   in reading order and skips a number after every piece of a text, so that
   phrases never reach over punctuation or into the next text.
2. Occurrences are counted by the phrase's hash, and those below the limit go. A row
   holds many hashes of one range, and a range is added up at once.
3. The occurrences of the others are kept (a semi-join), written to the shared folder
   and counted by the phrase itself.
4. A merge join of this relation with itself, on neighbouring places, gives the
   occurrences of phrases that are one word longer.

The semi-join uses a bit map of the frequent hashes, of a fixed size whatever
the number of phrases. A phrase that passes by chance is only counted in
vain, so the counts are exact.

A relation is stored in blocks of one language and some megabytes of text.
Null and empty texts have no words; a null language is called ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.llm.words import mix, position_multiplier
from reelsight.session import scratch_path

# Lower-cases A-Z, and makes every mark that ends a piece a full stop.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
_RELATION = "lang string, phrases array<string>, steps binary, items binary, total long"
FILTER_BITS = 1 << 27
# Hashes are counted by the part of the bit map that they belong to.
PART_BITS = 1 << 17


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as bytes: first all their low bytes, last all their high ones, which compress to almost nothing."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1).T).view("<i4").ravel()


class Occurrences(NamedTuple):
    """Which phrase (``items``) starts at each of the ascending ``places``, for phrases of one length.

    ``spell`` gives the phrases of some items, and ``hashes`` the hash of every item.
    """

    lang: str
    places: np.ndarray
    items: np.ndarray
    hashes: np.ndarray
    spell: Callable[[np.ndarray], pa.Array]

    def joined(self) -> Occurrences:
        """Occurrences one word longer, from each two at neighbouring places."""
        first = np.flatnonzero(self.places[1:] == self.places[:-1] + 1)
        pairs, items = np.unique(self.items[first].astype(np.int64) << 32 | self.items[first + 1], return_inverse=True)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF

        def spell(chosen: np.ndarray) -> pa.Array:
            last = [phrase.rpartition(" ")[2] for phrase in self.spell(right[chosen]).to_pylist()]
            return pc.binary_join_element_wise(self.spell(left[chosen]), pa.array(last, pa.string()), " ")

        hashes = mix(self.hashes[left] * position_multiplier(0) + self.hashes[right] * position_multiplier(1))
        return Occurrences(self.lang, self.places[first], items.astype(np.int32), hashes, spell)

    def hash_counts(self) -> pa.RecordBatch:
        """One row per part of the bit map, with the hashes of the part and how often they occur."""
        part = (self.hashes % np.uint64(FILTER_BITS) // np.uint64(PART_BITS)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        borders = np.append(starts, len(order)).astype(np.int32)
        counts = np.bincount(self.items, minlength=len(self.hashes)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(borders, values[order]) for values in (self.hashes.view(np.int64), counts)]
        return pa.record_batch([pa.array(parts.astype(np.int32)), *lists], ["part", "hashes", "counts"])

    def among(self, frequent: np.ndarray) -> pa.RecordBatch:
        """One row with the occurrences of phrases whose hashes the bit map ``frequent`` holds.

        Places are stored as steps, which are mostly 1 and take little room.
        """
        bits = self.hashes % np.uint64(FILTER_BITS)
        known = frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1
        kept = known[self.items]
        items = (np.cumsum(known, dtype=np.int32) - 1)[self.items[kept]]
        steps = np.diff(self.places[kept], prepend=0)
        phrases = self.spell(np.flatnonzero(known))
        return pa.record_batch(
            [pa.array([self.lang]), pa.ListArray.from_arrays([0, len(phrases)], phrases), pa.array([_pack(steps)], pa.binary()),
             pa.array([_pack(items)], pa.binary()), pa.array([len(self.items)])], ["lang", "phrases", "steps", "items", "total"])


def _hashes(lang: str, phrases: list[str] | list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(phrase, seed) for phrase in phrases), np.uint64, len(phrases))


def _words_of(lang: str, texts: list[bytes]) -> Occurrences:
    words = b" . ".join(texts).translate(_CLEAN).replace(b".", b" . ").split()
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    numbers[b"."]
    items = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    places = np.flatnonzero(items)
    phrases = list(numbers)[1:]
    return Occurrences(lang, places, items[places] - 1, _hashes(lang, phrases), pa.array(phrases, pa.string()).take)


def _read_texts(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[Occurrences]:
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py()
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] > block_bytes:
                yield _words_of(lang, waiting.pop(lang))
                del sizes[lang]
    while waiting:
        yield _words_of(*waiting.popitem())


def _read_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for batch in batches:
        for i in range(batch.num_rows):
            lang = batch.column("lang")[i].as_py()
            phrases = batch.column("phrases")[i].values
            steps, items = (_unpack(batch.column(name)[i]) for name in ("steps", "items"))
            yield Occurrences(lang, np.cumsum(steps, dtype=np.int64), items,
                              _hashes(lang, phrases.to_pylist()), phrases.take).joined()


def _written(rows: DataFrame, name: str, **options) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.parquet(path)


def _frequent_hashes(relation: DataFrame, read: Callable, least: int) -> np.ndarray:
    """Bit map of the hashes that occur ``least`` times: at most 16 MB, however many there are."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (occurrences.hash_counts() for occurrences in read(batches))

    def frequent(part: pa.Table) -> pa.Table:
        hashes, counts = (pc.list_flatten(part[name]).to_numpy() for name in ("hashes", "counts"))
        hashes, place = np.unique(hashes, return_inverse=True)
        bits = np.zeros(PART_BITS, dtype=bool)
        bits[hashes[np.bincount(place, counts) >= least] & (PART_BITS - 1)] = True
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = (relation.mapInArrow(counts, "part int, hashes array<long>, counts array<int>")
             .groupBy("part").applyInArrow(frequent, "part int, bits binary"))
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), dtype=np.uint8)
    for row in parts.collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _keep(relation: DataFrame, read: Callable, frequent: np.ndarray) -> DataFrame:
    bits = relation.sparkSession.sparkContext.broadcast(frequent)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (occurrences.among(bits.value) for occurrences in read(batches))

    return relation.mapInArrow(kept, _RELATION)


def _task_counts(relation: DataFrame, together: int) -> DataFrame:
    """How often each task met each phrase (``lang, phrase, n``), in one task a core.

    A task adds up its blocks, and holds up to about ``together`` phrases for that. More tasks would each count
    the same phrases again, so that the rows would grow with the phrases and with the tasks."""
    names = ["lang", "phrase", "n"]

    def added(blocks: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(blocks).group_by(names[:2]).aggregate([("n", "sum")]).rename_columns(names)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for lang, phrases, items in zip(*(batch.column(name) for name in ("lang", "phrases", "items"))):
                numbers = np.bincount(_unpack(items), minlength=len(phrases.values))
                held.append(pa.table([pa.repeat(lang, len(numbers)), phrases.values, pa.array(numbers)], names))
                if sum(map(len, held)) > together:
                    held = [added(held)]
                    # Adding up pays as long as it leaves room for more blocks. The rarer half makes room, as later
                    # blocks hold few of its phrases.
                    if len(held[0]) > together // 2:
                        frequent = pc.greater(held[0]["n"], pc.approximate_median(held[0]["n"]))
                        yield from held[0].filter(pc.invert(frequent)).to_batches()
                        held = [held[0].filter(frequent)]
        if held:
            yield from added(held).to_batches()

    return (relation.select("lang", "phrases", "items").coalesce(relation.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(counts, "lang string, phrase string, n long"))


def _phrase_counts(relation: DataFrame, together: int = 1_000_000) -> DataFrame:
    """Exact counts: those of the tasks, added up."""
    return _task_counts(relation, together).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, longest: int = 4, least: int = 30,
                     block_bytes: int = 8 << 20) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times (``lang, phrase, n``), and all words (``lang, n``)."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    relation = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    read, found = partial(_read_texts, block_bytes=block_bytes), []
    for length in range(1, longest + 1):
        relation, read = _keep(relation, read, _frequent_hashes(relation, read, least)), _read_longer
        if length < longest:
            # Few blocks a file, as Spark reads a file's rows together.
            relation = _written(relation, "occurrences", maxRecordsPerFile=2, compression="zstd")
        found.append(relation)
    counts = _phrase_counts(found[0])
    for longer in found[1:]:
        counts = counts.union(_phrase_counts(longer))
    return _written(counts.where(F.col("n") >= least), "phrases"), found[0].groupBy("lang").agg(F.sum("total").alias("n"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, part_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words hold together.

    A phrase is cut in two where that gives the lowest score ``2000000 * a / (l + r)``: ``a`` counts the phrase, ``l``
    and ``r`` its parts. Phrases that mostly occur inside one longer phrase (``part_percent`` of their
    occurrences or more) are left out. ``n`` counts all words of the language.
    """
    counts, totals = frequent_phrases(documents, longest, least)
    counts = counts.withColumnRenamed("n", "a")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                    F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_"))

    inner = (phrases.where("size(words) > 2")
             .withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
             .groupBy("lang", F.expr("array_join(slice(words, start, size), ' ')").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    within = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {part_percent} * cast(a as decimal(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(within, F.lit(False)))
            .select("lang", "phrase", "a", "_.l", "_.r", "_.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
