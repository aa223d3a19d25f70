"""Readers for the stored tables.

Each table lives as Parquet under a root folder (``<root>/<name>.parquet``).
Readers return lazy DataFrames so filters and column choices reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_CONTENT = "raw_content"
SNAPSHOTS = "raw_metrics_snapshots"
API_PAGES = "api_pages"
LAKE_OBJECTS = "lake_objects"
CHANNEL_SEEDS = "channel_seeds"
SEARCH_TERMS = "search_terms"
DOCUMENTS = "documents"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(root, name))


def raw_content(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_CONTENT)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOTS)


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_PAGES)


def lake_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LAKE_OBJECTS)


def channel_seeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANNEL_SEEDS)


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEARCH_TERMS)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


SPREAD_CONF = "reelsight.scan.partitions"


def spread(scan: DataFrame) -> DataFrame:
    """Deal a plain table scan out to the number of partitions that the session
    setting ``reelsight.scan.partitions`` names, before CPU-heavy row work. For
    tables stored as a few large row groups; without the setting nothing moves."""
    partitions = scan.sparkSession.conf.get(SPREAD_CONF, None)
    return scan.repartition(int(partitions)) if partitions and not scan.isStreaming else scan
