"""Related jobs agree with each other on the same tables."""

from pyspark.sql import functions as F

from reelsight import jobs
from reelsight.plans import ingest
from reelsight.sources import tables as T


def test_funnel_report_and_ingest_agree(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    funnel = jobs.filter_funnel(spark, root).first()
    relevant = jobs.relevance_filter(spark, root)
    assert funnel["passed"] == relevant.count()
    assert funnel["total"] == jobs.merge_programs(spark, root).count()
    assert funnel["untitled"] + funnel["passed"] <= funnel["total"]
    report = {r["program"]: r for r in jobs.ingest_report(spark, root).collect()}
    # The report forecasts an ingest, which reads the first pages of each request only.
    first_pages = ingest.relevant_documents(T.api_pages(spark, root), ingest.INGEST_PAGES)
    assert sum(r["after_filter"] for r in report.values()) == first_pages.where("is_relevant").count() <= funnel["passed"]
    stored = jobs.ingest_run(spark, root)
    per_program = {r["program"]: r["n"] for r in stored.groupBy("program").agg(F.count("*").alias("n")).collect()}
    assert per_program == {p: r["new_videos"] for p, r in report.items() if r["new_videos"]}


def test_upload_candidates_carry_resolved_channels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    resolved = {r["handle"].lower(): r["channel_id"] for r in jobs.resolve_handles(spark, root).collect()}
    found = jobs.channel_upload_candidates(spark, root).collect()
    assert found
    for r in found:
        key = "@" + r["request"].strip().lstrip("@").lower()
        assert r["channel_id"] == resolved[key] is not None


def test_stage_view_and_mart_keys(spark, data_dir):
    root = f"{data_dir}/odd"
    staged = jobs.stage_videos(spark, root)
    assert spark.table("stg_youtube").count() == staged.count()
    mart = jobs.engagement_features(spark, root)
    assert mart.count() == staged.count() == staged.select("video_id").distinct().count()
    assert mart.where(F.col("is_trending").isNull() | F.col("vph_pct_in_category").isNull()).count() == 0
