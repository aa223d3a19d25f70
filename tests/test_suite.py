"""The declared checks on made-up rows that break them."""

from reelsight import jobs
from reelsight.plans import suite


def test_each_violation_is_counted_and_stored(spark, tmp_path):
    raw = spark.createDataFrame([("youtube", "a", "{}"), (None, None, "{}"), ("youtube", "b", None)],
                                "source string, external_id string, payload string")
    mart = spark.createDataFrame([("a", "high", True), ("a", "huge", None), (None, None, False), (None, "low", True)],
                                 "video_id string, engagement_tier string, is_trending boolean")
    path = str(tmp_path / "violations")
    found = {r.check_name: r.failures for r in suite.run_checks({suite.RAW: raw, suite.MART: mart}, path).collect()}
    assert found == {
        "raw_content.source.not_null": 1, "raw_content.external_id.not_null": 1, "raw_content.payload.not_null": 1,
        "features_content_engagement.video_id.not_null": 2, "features_content_engagement.video_id.unique": 1,
        "features_content_engagement.engagement_tier.accepted_values": 1, "features_content_engagement.is_trending.not_null": 1}
    stored = spark.read.parquet(path).where("check_name like '%accepted_values'").collect()
    assert [r.row for r in stored] == ['{"video_id":"a","engagement_tier":"huge"}']


def test_clean_tables_have_no_failures(spark, tmp_path):
    raw = spark.createDataFrame([("youtube", "a", "{}")], "source string, external_id string, payload string")
    assert {r.failures for r in suite.run_checks({suite.RAW: raw}, str(tmp_path / "none")).collect()} == {0}


def test_the_mart_is_published_with_its_checks(spark, data_dir):
    mart = jobs.engagement_features(spark, f"{data_dir}/sf0.001")
    assert spark.table("features_content_engagement").count() == mart.count() > 0
    failures = {r.check_name: r.failures for r in jobs.dq_suite(spark, f"{data_dir}/odd").collect()}
    assert len(failures) == 13 and failures["features_content_engagement.video_id.unique"] == 0
