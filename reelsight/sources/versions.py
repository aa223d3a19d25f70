"""Tables that are replaced as a whole, in one step.

A table's folder holds one folder of rows per version, and ``versions`` with one small file per published version. That
file appears only after all rows are written, so every session reads either the whole old table or the whole new one, and
a run that dies halfway changes nothing. Versions are never deleted here; sessions may still read the older ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "version long, folder string"


def _newest(spark: SparkSession, path: str):
    published = spark.read.schema(_SCHEMA).json(f"{path}/versions")
    return published.orderBy(F.desc("version"), F.desc("folder")).first()


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path``, make it the current one and return it."""
    spark, folder = rows.sparkSession, f"rows-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")
    try:
        version = _newest(spark, path)["version"] + 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        version = 1
    spark.createDataFrame([(version, folder)], _SCHEMA).coalesce(1).write.mode("append").json(f"{path}/versions")
    return spark.read.parquet(f"{path}/{folder}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The version of the table at ``path`` that was published last."""
    return spark.read.parquet(f"{path}/{_newest(spark, path)['folder']}")
