"""Streams equal their batch jobs, whatever the batch boundaries and across a
stop and restart from the checkpoint."""

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsight.plans import ingest
from reelsight.plans.relevance import filter_funnel
from reelsight.session import shared_dir
from reelsight.sources import tables as T
from reelsight.streaming import ingest as stream_ingest
from tests.compare import spark_rows


def landed_in_parts(df, order_col, folder, parts):
    """Write the table as ``parts`` files in arrival order (one file each)."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_two_phases(spark, table, order_col, start, parts=4):
    """Land half the parts, run the stream, land the rest, run it again."""
    base = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    staged = landed_in_parts(table, order_col, f"{base}/all", parts)
    inbox = f"{base}/inbox"
    for p in staged[: parts // 2]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)
    start(inbox, base)
    for p in staged[parts // 2:]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)
    return start(inbox, base)


def test_stream_ingest_stores_each_key_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    landed, stored = T.api_pages(spark, root), T.raw_content(spark, root)

    def start(inbox, base):
        return stream_ingest.stream_ingest(spark, inbox, landed.schema, stored, f"{base}/table", f"{base}/lake",
                                           f"{base}/ckpt", max_files_per_trigger=1)

    got = run_two_phases(spark, landed, "landed_at", start)
    docs = ingest.judge(stream_ingest.arriving_documents(landed)).where(
        (F.col("video_id") != "") & F.col("is_relevant"))
    first = docs.groupBy("video_id").agg(F.min("landed_at").alias("landed_at"))
    want = first.join(stored.where(F.col("source") == "youtube").select(F.col("external_id").alias("video_id")),
                      "video_id", "left_anti").select(F.col("video_id").alias("external_id"), "landed_at")
    assert spark_rows(got) == spark_rows(want)
    assert got.groupBy("external_id").count().where("count > 1").count() == 0


def test_stream_funnel_equals_batch(spark, data_dir):
    landed = T.api_pages(spark, f"{data_dir}/sf0.01")

    def start(inbox, base):
        return stream_ingest.stream_filter_funnel(spark, inbox, landed.schema, f"{base}/counts", f"{base}/ckpt",
                                                  max_files_per_trigger=1)

    got = run_two_phases(spark, landed, "landed_at", start)
    want = filter_funnel(ingest.judge(stream_ingest.arriving_documents(landed)))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
