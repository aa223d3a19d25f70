"""The trend rule at its limits, the reports on the mart, and values that are easy to get wrong, from hand-made rows."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelsight import jobs, rules
from reelsight.functions import metrics, payload, text
from reelsight.plans import features, ingest, pages
from reelsight.plans.maintenance import add_json_key

COLUMNS = ("is_short boolean, age_bucket string, vph_pct_in_category double, vph_pct_in_channel double, "
           "engagement_ratio_raw double, views_per_hour double, view_count long")


@pytest.mark.parametrize("short", [True, False])
def test_trending_needs_every_floor(spark, short):
    rows, want = [], []
    for bucket, floor in rules.VELOCITY_FLOORS[short].items():
        met = [short, bucket, rules.CATEGORY_PERCENTILE_FLOOR, 0.0, rules.TRENDING_MIN_RATIO, float(floor), rules.VIEW_FLOORS[short]]
        channel = met[:2] + [0.0, rules.CHANNEL_PERCENTILE_FLOOR] + met[4:]
        rows += [met, channel]
        want += [True, True]
        for column in (2, 4, 5, 6):
            rows.append([v - 1 if i == column == 6 else v - 1e-6 if i == column else v for i, v in enumerate(met)])
            want.append(False)
        rows.append(met[:5] + [None] + met[6:])
        want.append(False)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, " + COLUMNS)
    assert [r.t for r in df.select("i", features.trending_flag().alias("t")).orderBy("i").collect()] == want


def test_reports_from_mart_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    mart = jobs.engagement_features(spark, root).collect()
    trending = sorted(r.video_id for r in mart if r.is_trending)
    assert trending and sorted(r.video_id for r in jobs.trending_videos(spark, root).collect()) == trending
    segments = defaultdict(list)
    for r in mart:
        segments[r.content_type, r.age_bucket].append(r)
    found = jobs.engagement_by_segment(spark, root).collect()
    assert len(found) == len(segments)
    for r in found:
        own = segments[r.content_type, r.age_bucket]
        assert (r.videos, r.trending, r.total_views) == (len(own), sum(v.is_trending for v in own), sum(v.view_count or 0 for v in own))
        assert r.median_ratio == pytest.approx(statistics.median([v.engagement_ratio_raw for v in own]))


def one(spark, column, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(column(F.col("v"))).first()[0]


def test_engagement_rate_is_exact(spark):
    rate = lambda views: metrics.engagement_rate(views, F.lit(100), F.lit(0))
    assert [one(spark, rate, v, "long") for v in (2_000_001, 2_000_000, 1_999_999, 0, None)] == [0.0, 0.01, 0.01, 0.0, 0.0]


def test_a_time_alone_is_no_timestamp(spark):
    assert one(spark, payload.try_timestamp, "12:30") is None
    assert one(spark, payload.try_timestamp, "2026-08-01T12:30:00Z") is not None


def test_stop_words_between_no_break_spaces(spark):
    assert one(spark, text.english_by_stop_words, "zzz the zzz") == "en"


def test_bodies_with_text_after_the_object_are_unparsable(spark):
    for body, ok in (('{"items": []} oops', False), (' {"items": []} ', True), ('{"a": 1}, {"b": 2}', False), ("[1]", False), (None, False),
                     ('{"items": []}] oops', False), ('{"a":1}]', False), ("{} , 5]", False), ('{"a": "]"}', True)):
        assert (one(spark, pages.body_keys, body) is not None) is ok


def test_a_json_key_is_set_once(spark):
    put = lambda doc: add_json_key(doc, "_channel_metadata", F.lit('{"n": "$1"}'))
    assert one(spark, put, '{"a": 1, "_channel_metadata": null}') == '{"a": 1, "_channel_metadata": {"n": "$1"}}'
    assert one(spark, put, '{"_channel_metadata": {"n": 2}, "a": 1}') == '{"_channel_metadata": {"n": "$1"}, "a": 1}'
    assert one(spark, put, '{"a": 1}') == '{"a": 1, "_channel_metadata": {"n": "$1"}}'
    # The same key in a nested object is another field.
    nested = '"snippet": {"_channel_metadata": null}'
    assert one(spark, put, f'{{{nested}}}') == f'{{{nested}, "_channel_metadata": {{"n": "$1"}}}}'
    for order in ('{%s, "_channel_metadata": %s}', '{"_channel_metadata": %s, %s}'):
        texts = [order % ((nested, value) if order.startswith("{%s") else (value, nested)) for value in ('{"n": 3}', '{"n": "$1"}')]
        assert one(spark, put, texts[0]) == texts[1]


def test_pages_after_the_second_count(spark, data_dir):
    """Without a cap a video found only on page three is a candidate."""
    landed = spark.read.parquet(f"{data_dir}/sf0.01/api_pages.parquet")
    everything = {r.video_id for r in ingest.merge_programs(ingest.candidates(landed)).collect()}
    capped = {r.video_id for r in ingest.merge_programs(ingest.candidates(landed, 2)).collect()}
    assert capped < everything


def test_ingest_twice_stores_once(spark, data_dir, tmp_path):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/api_pages.parquet")
    stored = spark.read.parquet(f"{data_dir}/sf0.001/raw_content.parquet").limit(0)
    places = [str(tmp_path / name) for name in ("raw", "lake", "staging")]
    first = ingest.ingest_run(landed, stored, *places, fetched_at=jobs.AS_OF)[1]["inserted"]
    assert first > 0 and ingest.ingest_run(landed, stored, *places, fetched_at=jobs.AS_OF)[1]["inserted"] == 0
    assert spark.read.parquet(places[0]).count() == first


def test_distances_from_home(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    places = {r.id: r for r in spark.read.parquet(f"{root}/video_places.parquet").collect()}
    found = jobs.haversine(spark, root).collect()
    assert len(found) == len(places)
    for r in found:
        p = places[r.id]
        ends = [(p.latitude, p.longitude), (p.home_latitude, p.home_longitude)]
        if (0, 0) in ends or any(v is None for end in ends for v in end):
            assert r.distance_mi is None and r.distance_km is None
            continue
        (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, end)) for end in ends]
        half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        miles = 2 * 3961.0 * math.asin(min(1, math.sqrt(half)))
        assert (r.distance_mi, r.distance_km) == pytest.approx((miles, miles * 1.60934))
