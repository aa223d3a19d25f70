"""Data-quality checks.  Each returns its violating rows: no rows means the
check passes.  All of them are aggregates or filters that Spark runs map-side
first; none collects data to the driver."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_null(df: DataFrame, column: str, show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    out = df.where(F.col(column).isNull())
    return out.select(*show) if show else out


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with ``n_records``."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values outside the list, with ``n_records``; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside [min, max] (or the open interval); NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(c.isNotNull() & bad)


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values present."""
    return df.where(F.col(column).isin(list(values))).select(F.col(column).alias("value_field")).distinct()


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is ``''`` (after trimming spaces when asked)."""
    value = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(value == "")


def expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~F.coalesce(cond, F.lit(True)))


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Groups with no non-null value, with ``row_count``; every group is tested."""
    return (df.groupBy(*group_by).agg(F.count(column).alias("__nn"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("__nn") == 0).drop("__nn"))


def not_constant(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Groups holding exactly one distinct non-null value, with that value and
    ``row_count``.  min = max replaces count(distinct) so the check aggregates
    map-side without a second shuffle."""
    return (df.groupBy(*group_by).agg(F.min(column).alias("__lo"), F.max(column).alias("__hi"),
                                      F.count(F.lit(1)).alias("row_count"))
            .where(F.col("__lo").isNotNull() & (F.col("__lo") == F.col("__hi")))
            .select(*group_by, F.col("__lo").alias(column), "row_count"))


def not_null_proportion(df: DataFrame, column: str, group_by: Sequence[str], at_least: float,
                        at_most: float = 1.0) -> DataFrame:
    """Groups whose share of non-null values lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    return (df.groupBy(*group_by).agg(share.alias("not_null_proportion"))
            .where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most)))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column combinations occurring more than once (NULLs group together)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def recency(df: DataFrame, field: str, group_by: Sequence[str], as_of: dt.datetime | Column,
            interval: str = "1 day", ignore_time_component: bool = False) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of - interval``."""
    now = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    limit = now - F.expr(f"interval {interval}")
    newest = F.max(field)
    if ignore_time_component:
        newest = F.max(F.to_date(field))
        limit = F.to_date(limit)
    return df.groupBy(*group_by).agg(newest.alias("most_recent")).where(
        F.col("most_recent").isNull() | (F.col("most_recent") < limit))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                  child_where: Column | None = None, parent_where: Column | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent key (an anti-join)."""
    kids = child if child_where is None else child.where(child_where)
    keys = (parent if parent_where is None else parent.where(parent_where)).select(F.col(field).alias("__parent"))
    return kids.where(F.col(column).isNotNull()).join(
        keys, kids[column] == keys["__parent"], "left_anti")


def _paired_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Rows of both tables per group (NULL is a group); one row without ``group_by``."""
    rows = a.select(*group_by, F.lit(1).alias("__a"), F.lit(0).alias("__b")).union(
        b.select(*group_by, F.lit(0), F.lit(1)))
    total = lambda side: F.coalesce(F.sum(side), F.lit(0))
    return rows.groupBy(*group_by).agg(total("__a").alias("count_a"), total("__b").alias("count_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose counts differ; a group missing on one side counts 0."""
    return (_paired_counts(a, b, group_by).withColumn("difference", F.col("count_a") - F.col("count_b"))
            .where(F.col("difference") != 0))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups where ``a`` is not strictly smaller: the excess, or 1 when equal."""
    d = F.col("count_a") - F.col("count_b")
    return (_paired_counts(a, b, group_by).where(d >= 0)
            .select(*group_by, F.when(d == 0, F.lit(1)).otherwise(d).cast("long").alias("row_difference")))


def equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Symmetric set difference, tagged ``a_minus_b`` / ``b_minus_a``."""
    cols = list(columns or a.columns)
    left, right = a.select(*cols), b.select(*cols)
    return (left.subtract(right).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(right.subtract(left).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                              gaps: str = "allowed", zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are NULL, inverted, zero-length (unless allowed) or that
    break the gap rule against the next range of their partition."""
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be allowed, not_allowed or required")
    w = Window.partitionBy(*partition_by).orderBy(F.col(lower).asc_nulls_last(), F.col(upper).asc_nulls_last())
    nxt = F.lead(lower).over(w)
    lo, hi = F.col(lower), F.col(upper)
    with_next = df.withColumn("__next_lower", nxt)
    nl = F.col("__next_lower")
    if gaps == "allowed":
        gap_ok = nl.isNull() | (hi <= nl)
    elif gaps == "not_allowed":
        gap_ok = nl.isNull() | (hi == nl)
    else:
        gap_ok = nl.isNull() | (hi < nl)
    size_ok = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    ok = lo.isNotNull() & hi.isNotNull() & size_ok & gap_ok
    return with_next.where(~F.coalesce(ok, F.lit(False))).drop("__next_lower")


def sequential_values(df: DataFrame, column: str, group_by: Sequence[str], order_by: Sequence[str] | None = None,
                      interval: int | str = 1) -> DataFrame:
    """Rows whose value is not the previous value + ``interval`` (a number, or
    for dates and times a text like ``1 day``); the first row of a group
    passes.  Adds ``previous_<column>``."""
    step = F.expr(f"interval {interval}") if isinstance(interval, str) else F.lit(interval)
    w = Window.partitionBy(*group_by).orderBy(*[F.col(c).asc_nulls_last() for c in (order_by or [column])])
    prev = f"previous_{column}"
    return (df.withColumn(prev, F.lag(column).over(w))
            .where(F.col(prev).isNotNull() & ~F.coalesce(F.col(column) == F.col(prev) + step, F.lit(False))))


def cardinality_equality(a: DataFrame, column_a: str, b: DataFrame, column_b: str) -> DataFrame:
    """Per-value counts present in one table's column and not the other's."""
    ca = a.groupBy(F.col(column_a).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col(column_b).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return (ca.subtract(cb).select(F.lit("a_minus_b").alias("which_diff"), "value", "num_rows")
            .unionByName(cb.subtract(ca).select(F.lit("b_minus_a").alias("which_diff"), "value", "num_rows")))
