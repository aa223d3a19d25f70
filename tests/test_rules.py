"""Boundary cases of the staging, mart and relevance rules on small built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelsight.operators.ranking import cohort_percent_rank
from reelsight.functions import metrics, text
from reelsight.plans import features, relevance, staging

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)


def raw_rows(spark, docs, source="youtube"):
    rows = [(i + 1, source, d.get("id", f"v{i}"), dt.datetime(2026, 11, 1, tzinfo=UTC), json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "id long, source string, external_id string, fetched_at timestamp, payload string")


def test_duration_seconds(spark):
    df = spark.createDataFrame([("PT18M2S",), ("PT1H",), ("PT59S",), ("P1DT2H",), ("P0D",), (None,), ("PT",)], "d string")
    got = [r[0] for r in df.select(metrics.duration_seconds(F.col("d"))).collect()]
    assert got == [1082, 3600, 59, 0, 0, None, 0]


def test_engagement_rate_exact_rounding(spark):
    df = spark.createDataFrame([(1234, 56, 7), (160, 23, 0), (0, 5, 5), (10, 20, 0)], "v long, l long, c long")
    got = [r[0] for r in df.select(metrics.engagement_rate(F.col("v"), F.col("l"), F.col("c"))).collect()]
    assert got == [5.11, 14.38, 0.0, 200.0]


def test_shorts_detection(spark):
    docs = [
        {"id": "a", "snippet": {"title": "plain"}, "contentDetails": {"duration": "PT59S"}},
        {"id": "b", "snippet": {"title": "plain"}, "contentDetails": {"duration": "PT1M"}},
        {"id": "c", "snippet": {"title": "plain", "tags": ["shorts"]}},
        {"id": "d", "snippet": {"title": "plain", "tags": ["Shorts", None]}},
        {"id": "e", "snippet": {"title": "x" * 44 + "shorts"}},
        {"id": "f", "snippet": {"title": "x" * 45 + "shorts"}},
        {"id": "g", "snippet": {"title": "Long title #SHORTS " + "y" * 60}},
        {"id": "h"},
    ]
    staged = staging.stage_videos(raw_rows(spark, docs), AS_OF)
    got = {r["video_id"]: r["is_short"] for r in staged.collect()}
    assert got == {"a": True, "b": False, "c": True, "d": False, "e": True, "f": False, "g": True, "h": False}


def test_staging_defaults_and_bad_values(spark):
    docs = [
        {"id": "a", "snippet": {"title": "t", "publishedAt": "yesterday", "localized": {"title": "loc"}},
         "statistics": {"viewCount": "1.2K", "likeCount": 7, "commentCount": "n/a"}},
        {"id": "b", "snippet": {"publishedAt": "2026-11-30T05:30:00+05:30", "description": "d" * 1500},
         "_channel_metadata": None, "_source_flags": {"youtube_trending": True}},
    ]
    rows = {r["video_id"]: r for r in staging.stage_videos(raw_rows(spark, docs), AS_OF).collect()}
    a, b = rows["a"], rows["b"]
    assert (a["title"], a["view_count"], a["like_count"], a["comment_count"]) == ("loc", 0, 7, 0)
    assert a["published_at"] is None and a["days_since_published"] is None
    assert a["tags"] == [] and a["yt_trending_seen"] is False
    assert b["published_at"] == dt.datetime(2026, 11, 30, 0, 0) and b["days_since_published"] == 1
    assert len(b["description"]) == 1000 and b["channel_subscriber_count"] is None and b["yt_trending_seen"] is True
    issues = {(r["id"], r["field"]) for r in staging.parse_issues(raw_rows(spark, docs)).collect()}
    assert issues == {(1, "viewCount"), (1, "commentCount"), (1, "publishedAt")}


def test_age_buckets_and_velocity_floor(spark):
    docs = [{"id": f"h{h}", "snippet": {"publishedAt": (AS_OF - dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ")},
             "statistics": {"viewCount": "600"}} for h in (-1, 3, 24, 72, 168)]
    docs.append({"id": "none", "statistics": {"viewCount": "600"}})
    enriched = features.enrich(staging.stage_videos(raw_rows(spark, docs), AS_OF), AS_OF)
    got = {r["video_id"]: (r["age_bucket"], r["age_hours"], r["age_hours_capped"], r["views_per_hour"])
           for r in enriched.collect()}
    assert got["h-1"] == ("0_24h", 0.0, 6.0, 100.0)
    assert got["h3"] == ("0_24h", 3.0, 6.0, 100.0)
    assert got["h24"][0] == "24_72h" and got["h72"][0] == "3_7d" and got["h168"][0] == "7d_plus"
    assert got["none"] == ("7d_plus", 0.0, 6.0, 100.0)


def test_title_lexicons_whole_words(spark):
    docs = [{"id": "a", "snippet": {"title": "Your BEST setup, don't wait: NOW!"}},
            {"id": "b", "snippet": {"title": "YOUR bestseller is nowhere"}},
            {"id": "c", "snippet": {"title": "you won't believe the truth about it"}}]
    rows = {r["video_id"]: r for r in features.enrich(staging.stage_videos(raw_rows(spark, docs), AS_OF), AS_OF).collect()}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a["has_personal_pronouns"], a["has_emotional_words"], a["has_negative_words"], a["has_urgency_words"]) == \
        (False, True, True, True)
    assert a["has_question_mark"] is True
    assert (b["has_personal_pronouns"], b["has_emotional_words"], b["has_urgency_words"]) == (False, False, False)
    assert (c["has_personal_pronouns"], c["has_clickbait_phrases"]) == (True, True)


def test_cohort_percentile_ties_and_lone_rows(spark):
    rows = [("a", "c1", 1.0), ("b", "c1", 1.0), ("c", "c1", 2.0), ("d", "c1", 3.0), ("e", "c2", 5.0), ("f", None, 1.0)]
    df = spark.createDataFrame(rows, "video_id string, cohort string, v double")
    got = {r["video_id"]: r["p"] for r in cohort_percent_rank(df, ["cohort"], "v", "p").collect()}
    assert got == pytest.approx({"a": 0.0, "b": 0.0, "c": 2 / 3, "d": 1.0, "e": 0.0, "f": 0.0})


def test_keyword_topics(spark):
    df = spark.createDataFrame([("n8n workflow automation", ""), ("training", None), (None, None)], "t string, d string")
    got = [(r["topics"], r["top_score"]) for r in text.with_keyword_topics(df, F.col("t"), F.col("d")).collect()]
    assert got[0] == (["Workflow Automation", "N8N", "Automation", "Tech Productivity", "Workflow Optimization"], 4)
    assert got[1] == (["Artificial Intelligence"], 1)
    assert got[2] == ([], 0)


def test_relevance_cases(spark):
    """Audio gate and topic/category cases of the relevance rules."""
    base = ("AI automation programming tutorial", "Learn AI and automation programming with Python", "28")
    rows = [(i, *base, lang) for i, lang in enumerate(["hi", "en", "en-US", None, "zxx", "", "EN-gb"])]
    rows += [(10, "Cooking Recipe - Pasta Carbonara", "Delicious pasta recipe with eggs and cheese", "26", None),
             (11, "AI tools on the go", "stuff", "10", None), (12, "", "the ai", "28", None)]
    df = spark.createDataFrame(rows, "id int, t string, d string, c string, a string")
    got = {r["id"]: r["is_relevant"] for r in
           relevance.verdicts(df, F.col("t"), F.col("d"), F.col("c"), F.col("a")).collect()}
    assert got == {0: False, 1: True, 2: True, 3: True, 4: True, 5: True, 6: True, 10: False, 11: False, 12: False}


def test_category_names(spark):
    df = spark.createDataFrame([("28",), ("99",), (None,)], "c string")
    assert [r[0] for r in df.select(relevance.category_name(F.col("c"))).collect()] == \
        ["Science & Technology", "Unknown", "Unknown"]
