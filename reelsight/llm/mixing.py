"""Mix the sources of a corpus to target weights by repeating documents.

The mix takes a share of the corpus's words. Sources divide it by weight, but
none gets more than ``max_repeats`` times its own words: what a full source
cannot take goes to the others by weight, until none is above. A source's
target over its own words is its repetition rate; each of its documents is
taken ``floor(rate)`` times, and once more with the probability that remains.
The draw is a hash of the document id and the source's seed, so reruns agree.
Of a few seeds the one is kept whose draw lands nearest the target.

Sizes are words; null and empty texts have none and are taken by rate like
others. A null source is a source of its own, last in order. Rows with equal
ids share their draw. An empty table gives an empty mix. Columns of the input
other than ``doc_id``, ``text`` and ``source`` pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.llm.words import WORD, text_or_empty
from reelsight.session import scratch_path

WEIGHTS = (5, 2, 1)
SEEDS = 16


def document_sizes(documents: DataFrame) -> DataFrame:
    """Words of each document."""
    return documents.select("doc_id", "source",
                            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sources: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = 2) -> DataFrame:
    """Add ``target`` to ``source, source_size``, one row per source.

    With sources ordered by how soon they are full, the level that the words
    left over allow is compared with each source's own limit: the first source
    whose limit lies above sets the level of all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(max_repeats)
    fill = Window.orderBy("_full_at", "_weight", F.col("source").asc_nulls_last())
    earlier, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("_weight", order.cast("double")).withColumn("_limit", limit.cast("double"))
            .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_left", F.sum("source_size").over(everything) * F.lit(share)
                        - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.sum("_weight").over(onward))
            .withColumn("_level", F.max(F.when(F.col("_full_at") > F.col("_level"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
            .select("source", "source_size", "target"))


def _copies(rate: Column, seed: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), seed), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(sizes: DataFrame, **targets) -> DataFrame:
    """One row per source: ``source, source_size, target, rate, seed``, written to the shared folder.

    Both passes add up in every task before rows are exchanged, so a source
    may hold any part of the documents.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rated = source_targets(totals, **targets).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    rated_path = scratch_path(spark, "mix-rates")
    rated.write.parquet(rated_path)
    rated = spark.read.parquet(rated_path)
    drawn = (join_source(sizes, rated).groupBy("source")
             .agg(*[F.sum(F.col("size") * _copies(F.col("rate"), F.lit(seed))).alias(f"_{seed}")
                    for seed in range(SEEDS)]))
    misses = [F.struct(F.abs(F.col(f"_{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
              for seed in range(SEEDS)]
    plan_path = scratch_path(spark, "mix-plan")
    (join_source(rated, drawn).select("source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed"))
     .write.parquet(plan_path))
    return spark.read.parquet(plan_path)


def join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per source. Spark broadcasts it if its files are small enough."""
    sources = sources.withColumnRenamed("source", "_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["_source"])).drop("_source")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes the row."""
    return join_source(rows, plan).withColumn("copies", _copies(F.col("rate"), F.col("seed")))


def mix(documents: DataFrame, **targets) -> DataFrame:
    """The mixed corpus: each document as many times as its source's rate says."""
    plan = plan_mix(document_sizes(documents), **targets).select(
        "source", F.col("rate").alias("_rate"), F.col("seed").alias("_seed"))
    copies = _copies(F.col("_rate"), F.col("_seed")).cast("int")
    return (join_source(documents, plan).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*documents.columns))
