"""Exact percentile ranks and medians within cohorts of any size.

A window over a whole cohort sorts it in one task, which only suits small ones. For a
large one a quantile sketch, which every task adds to before rows are exchanged, gives cut
points that hold about equally many rows between them. A task sorts the rows between two
cut points; the rows below, added up in the same way, give their place in the cohort.

A value that many rows share is a cut point itself. Rows on a cut point are equal, so they need no
sorting and are dealt out to many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64
# Cohorts with more rows are cut into slices.
LARGE = 100_000
# A sketch misses a rank by at most one in this many rows.
ACCURACY = 10_000


def _match(df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Add the columns of ``groups``, which has one row per combination of ``keys``; null keys match.

    The default is a left join even where every row has a group, as Spark never broadcasts the left side of one:
    stored rows are small by the size of their files, but not in memory."""
    own = {key: f"__own{i}" for i, key in enumerate(keys)}
    same = [F.col(key).eqNullSafe(F.col(own[key])) for key in keys]
    return df.join(groups.withColumnsRenamed(own), same, how).drop(*own.values())


def _slice(value: str) -> Column:
    """Slice of a row by the cut points in ``__cuts``."""
    below = F.size(F.filter("__cuts", lambda cut: cut < F.col(value)))
    on_cut = F.array_contains("__cuts", F.col(value)).cast("int")
    return F.when(F.col(value).isNull(), 2 * SLICES + 1).otherwise(2 * below + on_cut)


def cohort_slices(df: DataFrame, cohort: Sequence[str], value: str) -> DataFrame:
    """Per cohort its cut points (``__cuts``), the number of rows in each slice (``__sizes``), and of all (``__rows``).

    Slices ascend with the value. Odd ones hold the rows on one cut point, and the last one all nulls."""
    points = F.percentile_approx(value, [i / SLICES for i in range(1, SLICES)], ACCURACY)
    cuts = df.groupBy(*cohort).agg(F.array_distinct(F.coalesce(points, F.array())).alias("__cuts"))
    sizes = (_match(df.select(*cohort, value), cuts, cohort).groupBy(*cohort, _slice(value).alias("slice")).agg(F.count("*").alias("size"))
             .groupBy(*cohort).agg(F.collect_list(F.struct("slice", "size")).alias("__sizes"), F.sum("size").alias("__rows")))
    return _match(cuts, sizes, cohort)


def _large_cohort_slices(df: DataFrame, cohort: Sequence[str], value: str) -> DataFrame:
    """``cohort_slices`` of the large cohorts only: at most one row for every ``LARGE`` rows, so they can be broadcast."""
    large = df.groupBy(*cohort).agg(F.count("*").alias("__rows")).where(F.col("__rows") > LARGE).drop("__rows")
    return F.broadcast(cohort_slices(_match(df.select(*cohort, value), F.broadcast(large), cohort, "inner"), cohort, value))


def cohort_percent_rank(df: DataFrame, cohort: Sequence[str], value: str, out: str, rows: DataFrame | None = None,
                        deal_by: Sequence[str] | None = None) -> DataFrame:
    """(rank - 1) / (n - 1) by ascending ``value`` within the cohort; ties share
    the lowest rank, a lone row gets 0, null values rank last and null keys
    form a cohort. The result of ``percent_rank()`` over the whole cohort.

    ``rows`` are the rows of ``df`` as they were stored, if ``df`` has columns that take long to compute.
    Rows with equal values are dealt out to tasks by the columns in ``deal_by``, or by all. Name a few that tell
    rows apart, so that columns nobody reads later stay out of the exchange."""
    below = F.aggregate(F.filter("__sizes", lambda part: part["slice"] < F.col("__slice")), F.lit(0).cast("long"),
                        lambda total, part: total + part["size"])
    # Rows of an odd slice are equal: each part of it ranks them first, so they can be dealt out.
    plain = deal_by or [name for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    part = F.when(F.col("__slice") % 2 == 1, F.xxhash64(*plain) % 1024).otherwise(F.lit(0))
    placed = (_match(df, _large_cohort_slices(df if rows is None else rows, cohort, value), cohort)
              .withColumn("__slice", F.when(F.col("__cuts").isNotNull(), _slice(value)).otherwise(0))
              .withColumns({"__below": F.coalesce(below, F.lit(0)), "__part": part}).drop("__cuts", "__sizes"))
    together = Window.partitionBy(*cohort, "__slice", "__part")
    rank = F.rank().over(together.orderBy(F.col(value).asc_nulls_last())) - 1 + F.col("__below")
    # A small cohort lies in one slice as a whole.
    placed = placed.withColumns({"__rank": rank, "__all": F.coalesce("__rows", F.count("*").over(together))})
    ranked = F.when(F.col("__all") > 1, F.col("__rank").cast("double") / (F.col("__all") - 1)).otherwise(F.lit(0.0))
    return placed.withColumn(out, ranked).drop("__slice", "__below", "__rows", "__part", "__rank", "__all")


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median", count: str | None = None) -> DataFrame:
    """Median of the non-null values per group: the mean of the two middle ones if their number is even.
    ``count`` names a further column for that number.

    A sketch bounds the middle. Of the rows outside these bounds only the number and the nearest value are needed,
    and those inside, about one in 500, are counted by value."""
    rows = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("__value"))
    bounds = rows.groupBy(*group).agg(F.percentile_approx("__value", [0.499, 0.501], ACCURACY).alias("__bounds"))
    side = F.when(F.col("__value") < F.col("__bounds")[0], -1).when(F.col("__value") > F.col("__bounds")[1], 1).otherwise(0)
    counted = (_match(rows, bounds, group).withColumn("__side", side)
               .groupBy(*group, "__side", F.when(F.col("__side") == 0, F.col("__value")).alias("__inner"))
               .agg(F.count("*").alias("__size"), F.min("__value").alias("__least"), F.max("__value").alias("__most")))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("__side", "__inner").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumns({"__upto": F.sum("__size").over(upto), "__rows": F.sum("__size").over(whole)})
    middles = [F.floor((F.col("__rows") - 1) / 2), F.ceil((F.col("__rows") - 1) / 2)]
    held = [((middle < F.col("__upto")) & (middle >= F.col("__upto") - F.col("__size"))).cast("int") for middle in middles]
    nearest = F.when(F.col("__side") < 0, F.col("__most")).otherwise(F.col("__least"))
    return placed.groupBy(*group).agg((F.sum((held[0] + held[1]) * nearest) / 2).alias(out),
                                      *([F.max("__rows").alias(count)] if count else []))
