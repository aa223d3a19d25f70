"""Plan shape of the core jobs: no Python evaluation, no window without a
partition key, filters and column choices pushed into the scans."""

import re

import pytest

from reelsight import jobs

CORE = ["stage_videos", "engagement_features", "trending_videos", "relevance_recheck", "keyword_topics",
        "view_deltas", "latest_snapshot", "video_daily_views", "channel_daily_growth", "snapshot_gaps",
        "engagement_by_segment", "deduplicate", "trending_top_per_category"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plan_stays_in_the_jvm_and_partitions_windows(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF", plan)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # The second bracket group is the partition spec; it must name a column.
            groups = re.findall(r"\], \[([^\]]*)\]", line)
            assert groups and groups[0].strip(), line


@pytest.mark.parametrize("name", ["stage_videos", "relevance_recheck", "view_deltas", "keyword_topics"])
def test_source_filter_reaches_the_scan(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("EqualTo(source,youtube)" in ln for ln in scans)


def test_staging_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical_plan(jobs.stage_videos(spark, f"{data_dir}/sf0.01"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert {c.split(":")[0] for c in schema.split(",")} == {"id", "source", "external_id", "fetched_at", "payload"}
    plan = physical_plan(jobs.view_deltas(spark, f"{data_dir}/sf0.01"))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "like_count" not in schema and "comment_count" not in schema
