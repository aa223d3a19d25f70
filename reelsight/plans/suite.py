"""The declared data checks over the raw, staging and mart tables.

All rules of a table are tested in one pass over it. Each violating row is
stored as JSON under the name of its check, and the counts come from there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.operators import quality

RAW, STAGING, MART = "raw_content", "stg_youtube", "features_content_engagement"

# What a violating row looks like, per table and check.
VIOLATIONS = {
    RAW: {
        "source.not_null": "source is null",
        "external_id.not_null": "external_id is null",
        "payload.not_null": "payload is null",
    },
    STAGING: {
        "video_id.not_null": "video_id is null",
        "published_at.not_null": "published_at is null",
        "view_count.not_null": "view_count is null",
        "engagement_rate.accepted_range": "engagement_rate < 0",
        "engagement_ratio_raw.accepted_range": "engagement_ratio_raw < 0",
    },
    MART: {
        "video_id.not_null": "video_id is null",
        "engagement_tier.accepted_values": "engagement_tier not in ('high', 'medium', 'low', 'very_low')",
        "is_trending.not_null": "is_trending is null",
    },
}
UNIQUE = {RAW: (), STAGING: ("video_id",), MART: ("video_id",)}


def violations(name: str, table: DataFrame) -> DataFrame:
    """``check_name, row``: each row (as JSON) that breaks a rule of the table ``name``, once per rule; for a
    uniqueness check, each repeated value with its count."""
    broken = [F.when(F.expr(rule), F.lit(f"{name}.{check}")) for check, rule in VIOLATIONS[name].items()]
    found = table.select(F.explode(F.array_compact(F.array(*broken))).alias("check_name"), F.to_json(F.struct("*")).alias("row"))
    for column in UNIQUE[name]:
        repeated = quality.unique(table, column)
        found = found.union(repeated.select(F.lit(f"{name}.{column}.unique"), F.to_json(F.struct("*"))))
    return found


def run_checks(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Store all violations of the named tables under ``path``, one folder per check; return ``check_name, failures``."""
    reduce(DataFrame.union, [violations(*item) for item in tables.items()]).write.partitionBy("check_name").parquet(path)
    spark = next(iter(tables.values())).sparkSession
    stored = spark.read.schema("row string, check_name string").parquet(path)
    names = [f"{name}.{check}" for name in tables
             for check in [*VIOLATIONS[name], *(f"{column}.unique" for column in UNIQUE[name])]]
    return (spark.createDataFrame([(name,) for name in names], "check_name string")
            .join(stored.groupBy("check_name").agg(F.count("*").alias("failures")), "check_name", "left")
            .select("check_name", F.coalesce("failures", F.lit(0)).alias("failures")))
