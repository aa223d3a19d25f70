"""Table utilities: pivot, unpivot, unions by name, column selection,
blank-to-NULL, top values, number and date series."""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_values(df: DataFrame, column: str, k: int | None = 100) -> DataFrame:
    """Distinct values of a column, most frequent first (ties by value
    ascending), with their row counts; the first ``k`` when ``k`` is given.
    Counts aggregate map-side; only the top-k is ordered."""
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    ordered = counted.orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first())
    return ordered.limit(k) if k is not None else ordered


def pivot_counts(df: DataFrame, row_key: str, column: str, values: Sequence[str],
                 agg: Callable[[Column], Column] = F.sum, then_value=1, else_value=0) -> DataFrame:
    """One conditional aggregate per listed value of ``column``; cells with no
    matching rows get ``agg`` of ``else_value`` (0 for counts) instead of NULL."""
    cells = [
        agg(F.when(F.col(column) == F.lit(v), F.lit(then_value)).otherwise(F.lit(else_value))).cast("long").alias(v)
        for v in values
    ]
    return df.groupBy(row_key).agg(*cells)


def unpivot(df: DataFrame, exclude: Sequence[str], remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Columns to rows: ``exclude`` are kept as ids, ``remove`` are dropped,
    every other column becomes (name, value cast to text) rows; NULLs stay."""
    gone = {c.lower() for c in remove} | {c.lower() for c in exclude}
    measures = [c for c in df.columns if c.lower() not in gone]
    casted = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in measures])
    return casted.unpivot(list(exclude), measures, field_name, value_name)


def union_relations(relations: Sequence[tuple[str, DataFrame]], source_column: str = "_dbt_source_relation",
                    include: Sequence[str] | None = None, exclude: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by column name.  Columns in first-seen order (names compared
    ignoring case), NULL where a relation lacks one, the type of the first
    relation that has it, and a leading column naming each row's relation."""
    if include and exclude:
        raise ValueError("include and exclude are exclusive")
    order: list[str] = []
    types: dict[str, object] = {}
    for _, rel in relations:
        for field in rel.schema.fields:
            key = field.name.lower()
            if key not in types:
                types[key] = field.dataType
                order.append(field.name)
    if include:
        wanted = {c.lower() for c in include}
        order = [c for c in order if c.lower() in wanted]
    if exclude:
        dropped = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in dropped]
    parts = []
    for name, rel in relations:
        have = {f.name.lower(): f.name for f in rel.schema.fields}
        cols = [F.lit(name).cast(StringType()).alias(source_column)]
        for c in order:
            src = have.get(c.lower())
            value = F.col(src) if src else F.lit(None)
            cols.append(value.cast(types[c.lower()]).alias(c))
        parts.append(rel.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def like_to_glob(pattern: str) -> str:
    """SQL LIKE pattern to a shell-style pattern (``%`` any run, ``_`` one char)."""
    return pattern.replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")


def relations_by_pattern(names: Sequence[str], pattern: str, exclude: str | None = None) -> list[str]:
    """Names matching a LIKE pattern (ignoring case), minus an exclude pattern, in name order."""
    keep = [n for n in names if fnmatch.fnmatchcase(n.lower(), like_to_glob(pattern.lower()))]
    if exclude:
        keep = [n for n in keep if not fnmatch.fnmatchcase(n.lower(), like_to_glob(exclude.lower()))]
    return sorted(keep)


def union_by_pattern(spark: SparkSession, tables: dict[str, str], pattern: str, exclude: str | None = None,
                     source_column: str = "_dbt_source_relation") -> DataFrame:
    """Read every table (name -> Parquet path) whose name matches and union
    them as :func:`union_relations` does."""
    chosen = relations_by_pattern(list(tables), pattern, exclude)
    if not chosen:
        raise ValueError(f"no table matches {pattern!r}")
    return union_relations([(n, spark.read.parquet(tables[n])) for n in chosen], source_column)


def select_except(df: DataFrame, except_cols: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but ``except_cols`` (ignoring case), renamed prefix + name + suffix."""
    dropped = {c.lower() for c in except_cols}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in dropped])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every string column: a value exactly ``''`` becomes NULL."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """1..n as ``generated_number``; n must be positive."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start: str, end: str) -> DataFrame:
    """One row per period from ``start`` up to, not including, ``end``."""
    unit = datepart.lower()
    bounds = spark.range(1).select(F.lit(start).cast("timestamp").alias("s"), F.lit(end).cast("timestamp").alias("e"))
    step = {"day": "1 day", "hour": "1 hour", "week": "7 days", "minute": "1 minute"}.get(unit)
    if step is None and unit not in ("month", "year"):
        raise ValueError(f"unsupported datepart {datepart}")
    if step:
        seq = F.sequence("s", "e", F.expr(f"interval {step}"))
    else:
        seq = F.sequence(F.col("s").cast("date"), F.col("e").cast("date"), F.expr(f"interval 1 {unit}"))
    periods = bounds.select(F.explode(seq).alias("p"), "e").select(F.col("p").cast("timestamp").alias(f"date_{unit}"), "e")
    return periods.where(F.col(f"date_{unit}") < F.col("e")).select(f"date_{unit}")
