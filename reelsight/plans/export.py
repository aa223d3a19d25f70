"""Export of the feature mart to the lake, one Parquet partition per source
and publish day, replacing only the requested days."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_day(mart: DataFrame) -> DataFrame:
    """Add ``source`` and ``dt`` (UTC publish date, ``unknown`` when NULL)."""
    return mart.withColumn("source", F.lit("youtube")).withColumn(
        "dt", F.coalesce(F.date_format("published_at", "yyyy-MM-dd"), F.lit("unknown")))


def features_write(mart: DataFrame, base_path: str, days: Iterable[str] | None = None) -> DataFrame:
    """Write the mart rows of ``days`` (default: every day present; the distinct days are a small list) under
    ``base_path/source=youtube/dt=<day>`` with dynamic partition overwrite:
    only those partitions are replaced.  A requested day without rows is
    overwritten with an empty file, so stale rows disappear.  Returns one row
    per requested partition: ``dt, row_count, video_count``."""
    rows = publish_day(mart)
    spark = mart.sparkSession
    if days is None:
        chosen = rows
        wanted = sorted(r["dt"] for r in chosen.select("dt").distinct().collect())
    else:
        wanted = sorted(set(days))
        chosen = rows.where(F.col("dt").isin(wanted))
    (chosen.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "dt").parquet(base_path))
    if days is not None:
        present = {r["dt"] for r in chosen.select("dt").distinct().collect()}
        empty = mart.limit(0)
        for day in wanted:
            if day not in present:
                empty.write.mode("overwrite").parquet(f"{base_path.rstrip('/')}/source=youtube/dt={day}")
    written = spark.read.option("basePath", base_path).parquet(base_path).where(F.col("source") == "youtube")
    written = written.where(F.col("dt").cast("string").isin(wanted))
    return written.groupBy(F.col("dt").cast("string").alias("dt")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("video_id").alias("video_count"))
