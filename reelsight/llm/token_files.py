"""Token ids of documents as flat binary files, for training loaders.

A file holds the documents of one range of ids, in ascending order:

    magic "TOKF", bytes per id, documents without an id, range and file number
    Elias-Fano sequence: document ids (those without one come first)
    Elias-Fano sequence: end of each document in the id array
    the ids, one after the other, little-endian

The ends take a few bits per document, and any document's place is found with
two ``select`` calls. Spark writes and reads the files (one line of a text
table per file; the closing line break is not part of the format), so they can
lie wherever Spark can store data.

Every document ends with ``end_id``; null and empty texts are that id alone.
Documents with the same id keep a fixed order, by a hash of their text.
Other columns of the input are ignored; an empty table gives no files.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelsight.llm.elias_fano import EliasFano, encode

_HEAD = np.dtype([("magic", "S4"), ("width", "<u4"), ("nameless", "<u8"), ("part", "<u4"), ("number", "<u4")])


class ChunkEncoder:
    """Encodes texts in pieces that start at a space, and remembers about ``limit`` pieces.

    Every piece met has a number. New pieces are encoded together, fifty as one text,
    and their ids are then cut at those that start with a space.
    """

    def __init__(self, path: str, limit: int = 800_000):
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        size = self.library.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.starts_piece = np.array([(self.library.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.limit = limit
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        # Ids of all pieces in a row, and where each piece's end. Pieces that white space follows have none of their own.
        self.ids = np.zeros(1 << 16, dtype=f"<u{self.width}")
        self.ends = np.zeros(1 << 16, dtype=np.int64)
        self.runs_on = np.zeros(1 << 16, dtype=bool)

    def _encode(self, texts: list[str]) -> np.ndarray:
        """Ids of all texts in a row. The library keeps much more than the ids of a call, so few texts go at a time."""
        parts = [np.empty(0, dtype=self.ids.dtype)]
        for i in range(0, len(texts), 100):
            found = self.library.encode_batch_fast(texts[i:i + 100], add_special_tokens=False)
            parts.append(np.fromiter(chain.from_iterable(text.ids for text in found), self.ids.dtype))
        return np.concatenate(parts)

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of ``pieces``, which have the highest numbers."""
        first, last = len(self.numbers) - len(pieces), len(self.numbers)
        begin = int(self.ends[first - 1]) if first else 0
        runs_on = np.array([not piece or piece[-1].isspace() for piece in pieces])
        whole = [" " + piece for piece, skip in zip(pieces, runs_on) if not skip]
        ids = self._encode(["".join(whole[i:i + 50]) for i in range(0, len(whole), 50)])
        borders = np.append(np.flatnonzero(self.starts_piece[ids]), len(ids))
        sizes = np.zeros(len(pieces), dtype=np.int64)
        sizes[~runs_on] = np.diff(borders)
        self.ids, self.ends, self.runs_on = (
            np.concatenate((part, np.zeros(max(len(part), size), part.dtype))) if size > len(part) else part
            for part, size in ((self.ids, begin + len(ids)), (self.ends, last), (self.runs_on, last)))
        self.ids[begin:begin + len(ids)] = ids
        self.ends[first:last] = begin + np.cumsum(sizes)
        self.runs_on[first:last] = runs_on

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``width`` bytes."""
        pieces = [text.split(" ") for text in texts]
        starts = [found.ids for found in self.library.encode_batch_fast([p.pop(0) for p in pieces], add_special_tokens=False)]
        before = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64)
        new = len(self.numbers) - before
        if new:
            self._learn(list(islice(reversed(self.numbers), new))[::-1])
        ends = self.ends[found]
        sizes = ends - np.where(found > 0, self.ends[found - 1], 0)
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(ends - total, sizes) + np.arange(total[-1] if len(total) else 0)]
        total, runs_on = np.append(0, total), np.append(0, np.cumsum(self.runs_on[found]))
        result, at = [], 0
        for text, start, rest in zip(texts, starts, pieces):
            space, end = text.find(" "), at + len(rest)
            if runs_on[end] > runs_on[at] or space == 0 or space > 0 and text[space - 1].isspace():
                result.append(self._encode([text]).tobytes())
            else:
                result.append(np.array(start, dtype=ids.dtype).tobytes() + ids[total[at]:total[end]].tobytes())
            at = end
        if len(self.numbers) > self.limit:
            for _ in range(new):
                self.numbers.popitem()
            self.numbers.default_factory = count(before).__next__
        return result


@lru_cache(maxsize=2)
def load(path: str) -> ChunkEncoder:
    """One encoder per task process. Spark gives a task one core, so the library starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def _file(ids: list[int | None], ends: list[int], tokens: list[bytes], width: int, part: int, number: int) -> bytes:
    named = [i for i in ids if i is not None]
    head = np.array([(b"TOKF", width, len(ids) - len(named), part, number)], dtype=_HEAD)
    return b"".join([head.tobytes(), encode(np.array(named, dtype=np.int64)), encode(np.array(ends)), *tokens])


class TokenFile:
    """Reader of one file's bytes."""

    def __init__(self, data: bytes):
        head = np.frombuffer(data, _HEAD, 1)[0]
        if head["magic"] != b"TOKF":
            raise ValueError("not a token file")
        self.part, self.number, self.nameless = int(head["part"]), int(head["number"]), int(head["nameless"])
        view = memoryview(data)[_HEAD.itemsize:]
        self.ids = EliasFano(view)
        self.ends = EliasFano(view[self.ids.nbytes:])
        start = self.ids.nbytes + self.ends.nbytes
        total = self.ends.select(self.ends.count - 1)
        self.tokens = np.frombuffer(view, f"<u{head['width']}", total, start)

    def __len__(self) -> int:
        return self.ends.count

    def document(self, i: int) -> tuple[int | None, np.ndarray]:
        """Id and token ids of the ``i``-th document."""
        start = self.ends.select(i - 1) if i else 0
        return None if i < self.nameless else self.ids.select(i - self.nameless), self.tokens[start:self.ends.select(i)]


def write_token_files(documents: DataFrame, vocabulary_file: str, path: str, end_id: int,
                      file_bytes: int = 8 << 20) -> None:
    """Encode all documents and write them as files of about ``file_bytes`` under ``path``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load(vocabulary_file), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=f"<u{encoder.width}").tobytes()
        number, ids, ends, tokens, size = 0, [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                    ids.append(doc_id)
                    tokens += (text, end)
                    size += len(text) + len(end)
                    ends.append(size // encoder.width)
                    if size >= file_bytes:
                        yield pa.record_batch([pa.array([_file(ids, ends, tokens, encoder.width, part, number)])], ["value"])
                        number, ids, ends, tokens, size = number + 1, [], [], [], 0
        if ids:
            yield pa.record_batch([pa.array([_file(ids, ends, tokens, encoder.width, part, number)])], ["value"])

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                      F.xxhash64("text").alias("_order"))
     .repartitionByRange("doc_id", "_order").sortWithinPartitions("doc_id", "_order").select("doc_id", "text")
     .mapInArrow(blocks, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all files back: per document its id, its place in its file, its length and checksum.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit numbers.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                file = TokenFile(data.as_buffer())
                ends = file.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(file.tokens[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.record_batch({
                    "part": pa.array([file.part] * len(file), pa.int32()),
                    "number": pa.array([file.number] * len(file), pa.int32()),
                    "doc_id": pa.array([None] * file.nameless + file.ids.all().tolist(), pa.int64()),
                    "place": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
    return files.mapInArrow(index, "part int, number int, doc_id long, place long, n_tokens long, ids_crc32 long")


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before. Only totals per file and per range are ordered."""
    files = index.groupBy("part", "number").agg(F.sum("n_tokens").alias("_ids"))
    ranges = files.groupBy("part").agg(F.sum("_ids").alias("_ids"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("part", F.coalesce(F.sum("_ids").over(before.orderBy("part")), F.lit(0)).alias("_range"))
    in_range = F.sum("_ids").over(before.partitionBy("part").orderBy("number"))
    files = files.join(ranges, "part").select(
        "part", "number", (F.col("_range") + F.coalesce(in_range, F.lit(0))).alias("_before"))
    return index.join(files, ["part", "number"]).withColumn("start", F.col("_before") + F.col("place"))
