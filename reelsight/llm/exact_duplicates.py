"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are the same bytes without white space. The index
is addressed by the leading bits of a 64-bit hash of these bytes. Its directory
starts with one bucket; a bucket with too many insertions is split by one more
bit, which doubles the directory where needed, so that each bucket is a range
of hashes of bounded size. One task owns each stretch of buckets: there equal
texts meet, and the document that stays is chosen. Texts with the same hash
form a chain and are told apart by the bytes of their SHA-256 digest and by
length, which keeps the texts themselves out of every exchange.

Every bucket is a folder of its own. A later batch is compared with the stored
index by reading only the buckets that its hashes fall into.

Of equal texts the one with the most characters stays, then the smallest id.
Null counts as empty text, and null ids come last. Rows that share both id and
text are copies too: all of them name the same kept id. Other columns are
ignored by the index. An empty table gives an empty index.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.llm.words import text_or_empty, without_spaces
from reelsight.session import scratch_path

KEY = ["hash", "length", "digest"]
INDEX = "hash long, length int, digest binary, keep_id long, group_size long, chain int, bucket int"


def text_entries(documents: DataFrame) -> DataFrame:
    """Per document its id, characters, and the hash, length and digest of its text without white space."""
    return (documents.select("doc_id", F.char_length(text_or_empty()).alias("n_chars"),
                             without_spaces(text_or_empty()).alias("_text"))
            .select("doc_id", "n_chars", F.xxhash64("_text").alias("hash"), F.octet_length("_text").alias("length"),
                    F.unhex(F.sha2("_text", 256)).alias("digest")))


def insertions(entries: DataFrame) -> DataFrame:
    """What goes into the index: copies of a text that also have equally many characters are one insertion.

    Tasks add them up before the exchange, so one text may hold any part of the rows.
    """
    return entries.groupBy(*KEY, "n_chars").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))


def directory(inserted: DataFrame, capacity: int, max_depth: int = 16) -> DataFrame:
    """Map each slot of the directory (the first ``max_depth`` hash bits) to its bucket.

    A bucket is the shortest prefix whose insertions fit into ``capacity``; its
    number is its first slot. There are at most 2^max_depth slots.
    """
    slots = inserted.groupBy(_slot(max_depth)).count()
    prefix = F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)")
    sums = Window.partitionBy("depth", "bucket")
    return (slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))).withColumn("bucket", prefix)
            .withColumn("texts", F.sum("count").over(sums))
            .where((F.col("texts") <= capacity) | (F.col("depth") == max_depth))
            .groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket"), F.min("depth").alias("depth")))


def _slot(max_depth: int):
    return F.shiftrightunsigned("hash", 64 - max_depth).cast("int").alias("slot")


def build_index(inserted: DataFrame, path: str, capacity: int = 1_000_000, max_depth: int = 16) -> DataFrame:
    """Put all insertions into their buckets, find the copies there, write the index under ``path`` and return it.

    A task owns a range of hashes. Insertions with equal hashes lie there side by side: those with equal bytes are one
    text, the others follow each other as a chain. Each text names the document that stays and its number of copies.
    """
    slots = directory(inserted, capacity, max_depth)
    owned = inserted.withColumn("slot", _slot(max_depth)).join(F.broadcast(slots), "slot").repartitionByRange("bucket", "hash")
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id")))["doc_id"]
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("length", "digest"))
    (owned.groupBy("bucket", *KEY).agg(first.alias("keep_id"), F.sum("rows").alias("group_size"))
     .withColumn("chain", chain).sortWithinPartitions("bucket", "hash", "chain").write.partitionBy("bucket").parquet(path))
    return inserted.sparkSession.read.schema(INDEX).parquet(path)


def read_buckets(entries: DataFrame, path: str, max_depth: int = 16) -> DataFrame:
    """The part of a stored index that can hold the texts of ``entries``: only the files of their buckets are read.

    Slots and buckets are at most 2^max_depth numbers each.
    """
    index = entries.sparkSession.read.schema(INDEX).parquet(path)
    buckets = sorted(row.bucket for row in index.select("bucket").distinct().collect())
    slots = [row.slot for row in entries.select(_slot(max_depth)).distinct().collect()]
    return index.where(F.col("bucket").isin({buckets[max(bisect_right(buckets, slot) - 1, 0)] for slot in slots if buckets}))


def duplicate_groups(documents: DataFrame, index_path: str | None = None, known: Sequence[str] = (), **limits) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept`` and the key of its text (``hash, length, digest``).

    The index is written to ``index_path``, or to the shared folder. ``known`` names indexes of earlier batches, the
    first one first. A text that one of them holds isn't kept again: its document of that batch stays.
    """
    spark = documents.sparkSession
    entries_path, inserted_path = scratch_path(spark, "text-entries"), scratch_path(spark, "text-insertions")
    text_entries(documents).write.parquet(entries_path)
    entries = spark.read.parquet(entries_path)
    insertions(entries).write.parquet(inserted_path)
    index = build_index(spark.read.parquet(inserted_path), index_path or scratch_path(spark, "text-index"), **limits)
    texts = index.select(*KEY, "keep_id", "group_size", F.lit(False).alias("_known"))
    for path in reversed(known):
        earlier = read_buckets(entries, path, limits.get("max_depth", 16)).select(
            *KEY, F.struct("keep_id", "group_size").alias("_earlier"))
        held = F.col("_earlier").isNotNull()
        texts = texts.join(earlier, KEY, "left").select(
            *KEY, F.when(held, F.col("_earlier.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            (F.col("group_size") + F.coalesce("_earlier.group_size", F.lit(0))).alias("group_size"),
            (F.col("_known") | held).alias("_known"))
    return (entries.join(texts, KEY)
            .withColumn("kept", ~F.col("_known") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).drop("_known"))


def remove_duplicates(documents: DataFrame, **limits) -> DataFrame:
    """The documents with one row of each group of equal texts; rows that share id and text are one row."""
    kept = duplicate_groups(documents, **limits).where("kept").select(
        F.xxhash64("doc_id", "n_chars", "length").alias("_row"), F.col("hash").alias("_hash")).distinct()
    text = without_spaces(text_or_empty())
    keyed = documents.withColumn("_hash", F.xxhash64(text)).withColumn(
        "_row", F.xxhash64("doc_id", F.char_length(text_or_empty()), F.octet_length(text)))
    return keyed.join(kept.hint("shuffle_hash"), ["_row", "_hash"], "left_semi").dropDuplicates(
        ["_row", "_hash"]).select(*documents.columns)
