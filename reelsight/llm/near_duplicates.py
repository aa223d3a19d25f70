"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning,
exact confirmation.

Two documents are linked when their sets of word shingles overlap by at least
``percent`` of their union; linked documents form groups.

1. One pass over the texts makes each document's shingle set, its size, a hash
   of the set, and a MinHash signature. Documents with equal sets are one class
   from here on, however many they are.
2. Classes that agree on all rows of one of the signature's bands share a
   bucket. Two sets at the threshold meet in some bucket with a probability of
   ``1 - (1 - s^ROWS)^BANDS``, that is all but about 6 in a million.
3. Instead of all pairs of a bucket, each member is compared with one leader,
   the member met most often in other buckets too: the text the others were
   copied from, if there is one.
4. A pair's signatures are compared batch by batch. As soon as the posterior
   probability that the similarity reaches the threshold falls below
   ``MISS``, the pair is dropped.
5. The shingle sets of the remaining pairs are compared in full. Each leader's
   set is held once while its members stream past.
6. Where members of one leader are still in different groups, those outside the
   commonest group are held in blocks while all members stream past, and their
   sets are compared in full. So no link is missed, and no pairs are written
   out but links.

Null and empty texts have no shingles and are linked with nothing. Rows with a
null id are left out, as nothing can name them; repeated rows are one document
with the id. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.components import connected_components
from reelsight.llm.words import WordHashes, mix, windows
from reelsight.session import scratch_path

ROWS, BANDS = 6, 42
BATCH = 42
MISS = 1e-6

_hashes = WordHashes()
_random = np.random.default_rng(42)
_TIMES = _random.integers(0, 2**31, (ROWS * BANDS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 2**32, (ROWS * BANDS, 1), dtype=np.uint32)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct shingles of a text as sorted 64-bit hashes. Shorter texts are one shingle."""
    hashes = _hashes.of((text or "").encode("utf-8", "replace").lower().split())
    if len(hashes) >= words:
        return np.unique(windows(hashes, tuple(range(words))))
    return mix(windows(hashes, tuple(range(len(hashes)))) + np.uint64(len(hashes))) if len(hashes) else hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of the hash functions over the set; long texts go in stretches."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_TIMES), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at:at + 1024] * _TIMES + _PLUS).min(axis=1), out=least)
    return least


def least_matches(similarity: float, miss: float = MISS, batch: int = BATCH, total: int = ROWS * BANDS) -> list[int]:
    """For each number of values compared, the fewest matches that keep a pair.

    With a uniform prior, ``m`` matches of ``n`` leave the similarity with a
    Beta(m + 1, n - m + 1) distribution. Its part above the threshold is the
    chance of at most ``m`` successes in ``n + 1`` trials at the threshold.
    """
    limits = []
    for n in range(batch, total + 1, batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        limits.append(m)
    return limits


def text_signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature, bands`` per document."""
    @F.pandas_udf("n_shingles long, set_hash binary, signature binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            if not len(shingles):
                rows.append((0, None, None, []))
                continue
            least = signature(shingles)
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), i) - 2**63
                     for i, band in enumerate(least.reshape(BANDS, ROWS))]
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                         least.astype(np.uint16).tobytes(), bands))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "signature", "bands"])

    return documents.where("doc_id is not null").select("doc_id", sign("text").alias("_")).select("doc_id", "_.*")


def similar_signatures(pairs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a, b``) whose signatures leave the threshold possible."""
    limits = least_matches(similarity)

    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        keep = np.arange(len(left))
        if len(keep):
            a, b = (np.frombuffer(b"".join(side), np.uint16).reshape(len(side), -1) for side in (left, right))
            matches = np.zeros(len(keep), dtype=int)
            for i, limit in enumerate(limits):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[keep] += (a[keep, part] == b[keep, part]).sum(axis=1)
                keep = keep[matches[keep] >= limit]
        result = np.zeros(len(left), dtype=bool)
        result[keep] = True
        return pd.Series(result)

    side = lambda name: signatures.select(F.col("doc_id").alias(name), F.col("signature").alias(f"_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(possible("_a", "_b")).select("a", "b")


def confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int, per_leader: int = 500) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets overlap by ``percent`` of their union.

    Texts travel once per pair, to a task that holds the set of ``b`` while its
    partners pass; ``b`` is repeated for every ``per_leader`` or so partners.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / per_leader).cast("int").alias("parts"))
    partners = pairs.join(parts, "b").select(
        F.col("a").alias("_id"), "b", F.pmod(F.xxhash64("a"), "parts").cast("int").alias("part"), F.lit(1).alias("later"))
    leaders = parts.select(F.col("b").alias("_id"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.lit(0).alias("later"))
    wanted = partners.union(leaders)
    rows = (documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"))
            .select("b", "part", "later", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, leader = None, np.empty(0, np.uint64)
        for batch in batches:
            left, right = [], []
            for b, part, later, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                shingles = shingle_set(text, words)
                if not later:
                    group, leader = (b, part), shingles
                elif group == (b, part):
                    common = len(np.intersect1d(shingles, leader, assume_unique=True))
                    if common and 100 * common >= percent * (len(shingles) + len(leader) - common):
                        left.append(doc_id)
                        right.append(b)
            yield pa.record_batch({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return (rows.repartition("b", "part").sortWithinPartitions("b", "part", "later")
            .mapInArrow(compare, "a long, b long"))


def _links_between(held: list[tuple], passing: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Linked ids of two lists of (id, component, shingles), components differing."""
    if not held or not passing:
        return []
    ids, components, sets = zip(*passing)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles, starts, components = np.concatenate(sets), np.cumsum(sizes) - sizes, np.array(components)
    links = []
    for doc_id, component, own in held:
        places = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        common = np.add.reduceat((own[places] == shingles).astype(np.int64), starts)
        linked = (100 * common >= percent * (sizes + len(own) - common)) & (components != component)
        links += [(doc_id, ids[i]) for i in np.flatnonzero(linked)]
    return links


def links_across(leaders: DataFrame, groups: DataFrame, documents: DataFrame, words: int, percent: int,
                 block: int = 400, stretch: int = 20_000) -> DataFrame:
    """Links (``a, b``) between members of one leader that ``groups`` has in different components.

    ``leaders`` holds each member ``a`` with its leader ``b``. Members outside
    the leader's commonest component are dealt into blocks of about ``block``;
    each block meets all members, in stretches of about ``stretch``.
    """
    members = leaders.union(leaders.select("b", "b").distinct())
    members = members.join(groups, F.col("a") == F.col("node"), "left").select(
        F.col("a").alias("_id"), "b", F.coalesce("component", "a").alias("component"))
    counts = members.groupBy("b", "component").agg(F.count("*").alias("rows"))
    common = (counts.groupBy("b").agg(F.max_by("component", F.struct("rows", -F.col("component"))).alias("common"), F.sum("rows").alias("all"),
                                      F.max("rows").alias("most")).where("most < all")
              .select("b", "common", F.ceil((F.col("all") - F.col("most")) / block).cast("int").alias("blocks"),
                      F.ceil(F.col("all") / stretch).cast("int").alias("stretches")))
    members = members.join(common, "b")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    some = lambda count: F.pmod(F.xxhash64("_id"), F.col(count)).cast("int")
    held = members.where("component <> common").withColumn("block", some("blocks")).withColumn("stretch", every("stretches"))
    passing = members.withColumn("stretch", some("stretches")).withColumn("block", every("blocks"))
    columns = ["_id", "b", "component", "block", "stretch"]
    wanted = held.select(*columns, F.lit(0).alias("later")).union(passing.select(*columns, F.lit(1).alias("later")))
    rows = (documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"))
            .select("b", "block", "stretch", "later", "component", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held_sets = None, []
        for batch in batches:
            links, waiting = [], []
            for b, block_, stretch_, later, component, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (b, block_, stretch_) or len(waiting) >= 500:
                    links += _links_between(held_sets, waiting, percent)
                    waiting = []
                if group != (b, block_, stretch_):
                    group, held_sets = (b, block_, stretch_), []
                shingles = shingle_set(text, words)
                if len(shingles):
                    (waiting if later else held_sets).append((doc_id, component, shingles))
            links += _links_between(held_sets, waiting, percent)
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                                   "b": pa.array([b for _, b in links], pa.int64())})

    return (rows.repartition("b", "block", "stretch").sortWithinPartitions("b", "block", "stretch", "later")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id`` (smallest id of its group) and ``kept``."""
    spark = documents.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(text_signatures(documents, words), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("class_id")), "classes")
    leading = stored(signed.join(classes.select(F.col("class_id").alias("doc_id"), F.col("set_hash").alias("_set")), "doc_id")
                     .where("set_hash = _set").dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands"), "class-signatures")

    members = leading.select("doc_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "band"), "buckets")
    met = members.groupBy("doc_id").agg(F.sum("size").alias("met"))
    ranked = members.join(met, "doc_id")
    chosen = ranked.groupBy("band").agg(F.max("met").alias("met"))
    chosen = ranked.join(chosen, ["band", "met"]).groupBy("band").agg(F.min("doc_id").alias("b"))
    pairs = stored(members.join(chosen, "band").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct(),
                   "leaders")

    signatures, similarity = leading.select("doc_id", "signature"), percent / 100
    links = stored(confirmed(similar_signatures(pairs, signatures, similarity), documents, words, percent), "first-links")
    groups = stored(connected_components(links), "first-groups")

    more = stored(links_across(pairs, groups, documents, words, percent), "more-links")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                  .where("a <> b").union(more))

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "class_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def remove_near_duplicates(documents: DataFrame, **rules) -> DataFrame:
    """The documents with one of each group; rows with a null id stay."""
    dropped = near_duplicate_groups(documents, **rules).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped.hint("shuffle_hash"), documents["doc_id"] == dropped["_dropped"], "left_anti")
