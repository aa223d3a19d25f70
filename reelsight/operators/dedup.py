"""Keep one row per key by an explicit order.

``top_row_per_key`` uses ``row_number() == 1``.  Spark plans that filter as a
``WindowGroupLimit`` that already keeps one row per key inside each map task,
before the shuffle, so a key holding a large share of the rows sends only one
row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1,
                     rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each key under ``order`` (ties broken by the
    order given; add a unique column to make it total)."""
    rn = "__rn" if rank_col is None else rank_col
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return out.drop(rn) if rank_col is None else out


def top_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``; all columns unchanged."""
    return top_rows_per_key(df, keys, order, 1)


def first_seen(df: DataFrame, key: str, ordinals: Sequence[Column]) -> DataFrame:
    """Keep the first occurrence of each key in arrival order given by
    explicit ordinal columns (``dropDuplicates`` would pick arbitrarily)."""
    return top_row_per_key(df, [key], list(ordinals))
