"""The raw JSON lake as files in a folder.

``lake_listing`` and ``lake_documents`` give the columns of the stored lake table (``key, size, last_modified`` and
``body``), so every job on that table also works on a folder. Keys are paths within the folder. Spark's readers skip empty files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _key(file: Column, folder: str) -> Column:
    """Path of ``file`` within ``folder``, whose scheme may be written in another way."""
    inside = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return F.substr(file, F.instr(file, inside) + len(inside))


def lake_listing(spark: SparkSession, folder: str) -> DataFrame:
    """``key, size, last_modified`` of every file under ``folder``. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(_key(F.col("path"), folder).alias("key"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("last_modified"))


def lake_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``key, size, last_modified, body``, one row per document under ``folder``.

    A ``.json`` file is one document, whatever it holds; its body is NULL if it isn't UTF-8 text. A ``.txt`` file, as the
    ingest writes them, has one document a line; these rows share the file's key, size and time."""
    whole = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(folder)
             .select(_key(F.col("path"), folder).alias("key"), F.col("length").alias("size"),
                     F.col("modificationTime").alias("last_modified"),
                     F.try_validate_utf8(F.col("content").cast("string")).alias("body")))
    # This path is percent-encoded, where a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(folder)
             .select(_key(file, folder).alias("key"), F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_modification_time").alias("last_modified"), F.col("value").alias("body")))
    return whole.unionByName(lines)
