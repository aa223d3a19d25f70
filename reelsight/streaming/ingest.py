"""Streaming ingest and the running relevance funnel over arriving pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelsight.functions import payload
from reelsight.operators.dedup import first_seen
from reelsight.plans.ingest import judge
from reelsight.plans.pages import page_items, usable_pages
from reelsight.plans.relevance import funnel_pct
from reelsight.sources import sinks
from reelsight.streaming.schemas import FUNNEL_SCHEMA, STORED_SCHEMA
from reelsight.streaming.common import file_stream, read_batches, with_batch_ids, write_batch



def arriving_documents(pages: DataFrame) -> DataFrame:
    """Items of parsable video-detail and chart pages with their id."""
    items = page_items(usable_pages(pages).where(F.col("kind").isin("videos", "chart")))
    return items.select("landed_at", "item_pos", F.col("item").alias("doc"),
                        payload.video_id(F.get_json_object("item", "$.id")).alias("video_id"))


def stream_ingest(spark: SparkSession, pages_path: str, pages_schema: StructType, stored: DataFrame,
                  table_root: str, lake_root: str, checkpoint: str, source: str = "youtube", buckets: int = 64,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Store each relevant arriving document whose key was never stored (by
    the table before the stream, or by an earlier batch); the first arriving
    document of a key wins.  Rows with all columns of the raw table go to ``table_root``, and
    their documents to the raw lake, one folder per batch id; returns ``external_id, landed_at`` of stored keys.

    Keys are kept partitioned by a hash bucket: the keys of the table before
    the stream are written once per start under ``table_root/batch_id=-1``,
    and each batch reads back only the buckets of its own candidate keys, so
    a batch's work follows its size, not the number of keys ever stored."""
    pages = file_stream(spark, pages_path, pages_schema, max_files_per_trigger)
    keyed = StructType(STORED_SCHEMA.fields + [StructField("bucket", IntegerType())])
    before = stored.where(F.col("source") == source).select("external_id").distinct()
    write_batch(before.select(F.lit(None).cast("long").alias("id"), F.lit(source).alias("source"), "external_id",
                              F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("payload"), key_bucket(buckets)),
                table_root, -1, partition_by="bucket")

    def each(df: DataFrame, batch_id: int) -> None:
        docs = judge(arriving_documents(df)).where((F.col("video_id") != "") & F.col("is_relevant"))
        firsts = first_seen(docs, "video_id", [F.col("landed_at"), F.col("item_pos")])
        rows = firsts.select(F.lit(source).alias("source"), F.col("video_id").alias("external_id"),
                             F.col("landed_at").alias("fetched_at"), F.col("doc").alias("payload")).withColumn("bucket", key_bucket(buckets))
        hit = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        seen = read_batches(spark, table_root, keyed, below=batch_id).where(F.col("bucket").isin(hit))
        new = sinks.new_rows(rows, seen, ["external_id"])
        new = with_batch_ids(new, table_root, keyed, batch_id, stored)
        write_batch(new, table_root, batch_id, partition_by="bucket")
        written = spark.read.schema(keyed).parquet(f"{table_root.rstrip('/')}/batch_id={batch_id}")
        (written.select(F.col("payload").alias("value"), F.lit(source).alias("source"),
                        F.date_format("fetched_at", "yyyy-MM-dd").alias("dt"))
         .write.mode("overwrite").partitionBy("source", "dt").text(f"{lake_root.rstrip('/')}/batch_id={batch_id}"))

    q = pages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    stored_rows = read_batches(spark, table_root, keyed).where(F.col("batch_id") >= 0)
    return stored_rows.select("external_id", F.col("fetched_at").alias("landed_at"))


def key_bucket(buckets: int) -> Column:
    """Hash bucket of a video id (stable across runs and batches)."""
    return F.pmod(F.xxhash64("external_id"), F.lit(buckets)).cast("int").alias("bucket")


def stream_filter_funnel(spark: SparkSession, pages_path: str, pages_schema: StructType, counts_root: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running funnel counts as a stateful streaming aggregation (state in the
    checkpoint, so a restart resumes without double counting).  Every batch
    writes the updated totals under its batch id; the result is the totals
    of the latest batch."""
    pages = file_stream(spark, pages_path, pages_schema, max_files_per_trigger)
    judged = judge(arriving_documents(pages))
    titled = F.col("titled")
    counts = judged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~titled).alias("untitled"),
        F.count_if(titled & ~F.col("language_ok")).alias("language_failed"),
        F.count_if(titled & ~F.col("category_ok")).alias("category_failed"),
        F.count_if(titled & ~F.col("topics_ok")).alias("topic_failed"),
        F.count_if(F.col("is_relevant")).alias("passed"))

    def each(df: DataFrame, batch_id: int) -> None:
        write_batch(df, counts_root, batch_id)

    q = (counts.writeStream.outputMode("complete").foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    written = read_batches(spark, counts_root, FUNNEL_SCHEMA)
    latest = written.agg(F.max("batch_id").alias("b"))
    return funnel_pct(written.join(latest, written["batch_id"] == latest["b"]).select(*FUNNEL_SCHEMA.fieldNames()))
