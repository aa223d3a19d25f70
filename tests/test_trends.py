"""Week-by-week jobs, competitors and lake repair: hand-made rows and plain recomputation."""

import datetime as dt
import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
import regex

from reelsight import jobs
from reelsight.plans import competitors, maintenance, trends
from reelsight.sources import tables

RAW = "id long, source string, external_id string, fetched_at timestamp, payload string"
SNAPS = "id long, source string, external_id string, fetched_at timestamp, view_count long, like_count long, comment_count long"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def stored(i, video, channel, published="2026-08-01T00:00:00Z"):
    """A stored video made up for the tests."""
    doc = {"id": video, "snippet": {"channelId": channel, "publishedAt": published, "categoryId": "1", "title": video},
           "contentDetails": {"duration": "PT10M"}}
    return (i, "youtube", video, at("2026-08-02T00:00:00"), json.dumps(doc))


def snapshot(i, video, time, views, likes=None):
    return (i, "youtube", video, at(time), views, likes, None)


@pytest.fixture
def observed(spark):
    """Two channels over three weeks; video b is polled late in one of them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw = spark.createDataFrame([stored(1, "a", "X"), stored(2, "b", "X"), stored(3, "c", "Y"), stored(4, "d", None)], RAW)
    snaps = spark.createDataFrame([
        snapshot(1, "a", "2026-08-03T00:00:00", 4_800, 480), snapshot(2, "a", "2026-08-04T00:00:00", 720_000, 72_000),
        snapshot(3, "a", "2026-08-05T00:00:00", None), snapshot(4, "b", "2026-08-09T00:00:00", 19_200),
        snapshot(5, "a", "2026-08-11T00:00:00", 960_000), snapshot(6, "a", "2026-08-12T00:00:00", 999_999),
        snapshot(7, "c", "2026-08-04T00:00:00", 72), snapshot(8, "c", "2026-08-17T00:00:00", 384),
        snapshot(9, "d", "2026-08-04T00:00:00", 72), snapshot(10, "b", "2026-08-16T00:00:00", 2_400)], SNAPS)
    return trends.weekly_observations(raw, snaps), snaps


def test_velocity_by_channel_and_week(observed):
    found = {(r.channel_id, str(r.week)): r for r in trends.channel_velocity_trend(observed[0]).collect()}
    assert set(found) == {("X", "2026-08-03"), ("X", "2026-08-10"), ("Y", "2026-08-03"), ("Y", "2026-08-17")}
    first, second = found["X", "2026-08-03"], found["X", "2026-08-10"]
    # a: 720,000 views in 72 hours; b: 19,200 in 192.
    assert (first.videos, first.median_vph, first.trending_share, first.vph_ratio) == (2, (10_000 + 100) / 2, 0.5, None)
    a, b = 999_999 / 264, 2_400 / 360
    assert second.median_vph == pytest.approx((a + b) / 2) and second.vph_ratio == pytest.approx((a + b) / 10_100)
    assert found["Y", "2026-08-17"].vph_ratio is None


def test_observations_store_only_the_columns_asked_for(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw, snaps = tables.raw_content(spark, root), tables.snapshots(spark, root)
    whole = trends.weekly_observations(raw, snaps).select("video_id", "is_trending", "week", "observed_at")
    narrow = trends.weekly_observations(raw, snaps, columns=["video_id", "is_trending"])
    assert narrow.columns == whole.columns and sorted(narrow.collect()) == sorted(whole.collect())
    stored_columns = narrow._jdf.queryExecution().analyzed().toString()
    assert "description" not in stored_columns and "title" not in stored_columns


def test_velocity_stores_no_more_than_it_reads(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw, snaps = tables.raw_content(spark, root), tables.snapshots(spark, root)
    columns = ["channel_id", "views_per_hour", "is_trending"]
    narrow = trends.weekly_observations(raw, snaps, columns=columns, keep=[])
    assert narrow.columns == [*columns, "week"]
    assert sorted(narrow.collect(), key=str) == sorted(trends.weekly_observations(raw, snaps).select(*narrow.columns).collect(), key=str)
    plan = narrow._jdf.queryExecution().analyzed().toString()
    assert not [name for name in ("video_id", "observed_at", "view_count", "engagement_ratio_raw", "yt_trending_seen") if name in plan]


def test_gain_of_the_week_after(observed):
    gains = {r.video_id: r for r in trends.observation_gains(*observed).collect()}
    # The snapshot of 12 August lies more than seven days after a's observation, that of 11 August exactly seven.
    assert set(gains) == {"a", "b"}
    assert gains["a"].gain == pytest.approx(240_000 / 168) and gains["a"].is_trending
    assert gains["b"].gain == pytest.approx(-16_800 / 168)
    rows = trends.trend_backtest(trends.observation_gains(*observed)).collect()
    assert sorted((r.is_trending, r.observations, r.videos) for r in rows) == [(False, 1, 1), (True, 1, 1)]


def test_title_features_from_mart_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    mart = jobs.engagement_features(spark, root).collect()
    found = jobs.title_feature_effect(spark, root).collect()
    assert len(found) == 7 * len({r.content_type for r in mart})
    for r in found:
        for side, flag in (("with", True), ("without", False)):
            own = [v for v in mart if v.content_type == r.content_type and v[r.feature] is flag]
            assert r[f"videos_{side}"] == len(own)
            if own:
                assert r[f"percentile_{side}"] == pytest.approx(statistics.median(v.vph_pct_in_category for v in own))
                assert r[f"trending_{side}"] == pytest.approx(statistics.mean(v.is_trending for v in own))
            else:
                assert r[f"percentile_{side}"] is None and r[f"trending_{side}"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_phrases_by_week(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    totals, counts = Counter(), Counter()
    for r in jobs.stage_videos(spark, root).where("published_at is not null").select("published_at", "title").collect():
        week = r.published_at.date() - dt.timedelta(r.published_at.weekday())
        words = [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", r.title or "")]
        totals[week] += 1
        counts.update({(week, f"{a} {b}") for a, b in zip(words, words[1:])})
    found = jobs.rising_title_phrases(spark, root).collect()
    assert {(r.week, r.phrase): r.videos for r in found} == counts
    for r in found:
        before = [r.week - dt.timedelta(7 * i) for i in range(1, 5)]
        earlier = sum(totals[w] for w in before)
        assert r.share == r.videos / totals[r.week]
        if earlier:
            assert r.earlier_share == pytest.approx(sum(counts[w, r.phrase] for w in before) / earlier)
            assert r.rise == pytest.approx(r.share - r.earlier_share)
        else:
            assert r.earlier_share is None and r.rise is None


def test_phrases_ignore_case_and_punctuation(spark):
    title = spark.createDataFrame([("Go-GO, go! Äpfel",), ("one",), (None,), ("",)], "t string")
    assert [r[0] for r in title.select(trends.title_phrases(title.t)).collect()] == [["go go", "go äpfel"], [], [], []]


def test_catalogue_lists_latest_details(spark):
    """Landed pages made up for the test."""
    def page(kind, request, hour, items, order=0):
        return ("run", "competitors", kind, request, order, 1, at(f"2026-08-01T{hour:02}:00:00"), json.dumps({"items": items}))

    upload = lambda *ids: [{"contentDetails": {"videoId": i}} for i in ids]
    channel = lambda i, handle: {"id": i, "snippet": {"customUrl": handle}}
    pages = spark.createDataFrame([
        page("channels", "x", 1, [channel("C1", "@one"), channel("C2", "@two")]),
        page("playlistItems", "@ONE", 1, upload("b", "a", "gone")), page("playlistItems", "one", 2, upload("a", "")),
        page("playlistItems", "@ghost", 1, upload("a")),
        page("videos", "a,b", 1, [{"id": "a", "n": None}, {"id": "b", "n": 1}]), page("videos", "a", 3, [{"id": "a", "n": None, "m": [2]}]),
    ], "run_id string, program string, kind string, request string, request_ord int, page_no int, landed_at timestamp, body string")
    seeds = spark.createDataFrame([("One",), ("@two",), ("ghost",), (None,)], "channel_handle string")
    found = {r.handle: r for r in competitors.competitor_catalogue(seeds, pages.union(pages)).collect()}
    assert set(found) == {"@One", "@two", "@ghost"}
    assert found["@One"].video_ids == ["a", "b"]
    assert [json.loads(d) for d in found["@One"].documents] == [{"id": "a", "n": None, "m": [2]}, {"id": "b", "n": 1}]
    assert found["@two"].video_ids == found["@two"].documents == found["@ghost"].video_ids == []


def test_suggestions_by_cosine(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    seeds = {r.channel_id for r in jobs.resolve_handles(spark, root).collect()} - {None}
    videos, profiles = Counter(), defaultdict(Counter)
    for r in jobs.stage_videos(spark, root).where("channel_id is not null").select("channel_id", "tags").collect():
        videos[r.channel_id] += 1
        profiles[r.channel_id].update({t.strip().lower() for t in r.tags if t and t.strip()})

    def cosine(a, b):
        product = sum(n * b[tag] for tag, n in a.items())
        return product / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values())) if product else 0

    want = {c: max((cosine(p, profiles[s]) for s in seeds if s in profiles), default=0) for c, p in profiles.items() if c not in seeds}
    found = {r.channel_id: r for r in jobs.competitor_suggestions(spark, root).collect()}
    assert {c: r.similarity for c, r in found.items()} == pytest.approx({c: s for c, s in want.items() if s})
    for c, r in found.items():
        assert r.videos == videos[c] and cosine(profiles[c], profiles[r.nearest_seed]) == pytest.approx(r.similarity)


def test_lost_videos_come_back_once(spark, tmp_path):
    """Lake objects made up for the test."""
    objects = spark.createDataFrame([
        ("raw/youtube/1.json", at("2026-08-02T00:00:00"), '{"id": "lost", "n": 2}'),
        ("raw/youtube/2.json", at("2026-08-01T00:00:00"), '{"id": {"videoId": "lost"}, "n": null}'),
        ("raw/youtube/3.json", at("2026-08-01T00:00:00"), '{"id": "kept"}'),
        ("raw/youtube/4.json", at("2026-08-01T00:00:00"), '{"id": "broken"} oops'),
        ("raw/youtube/5.json", at("2026-08-01T00:00:00"), '{"id": ""}'),
        ("raw/youtube/6.json", at("2026-08-01T00:00:00"), None),
        ("raw/youtube/7.tmp", at("2026-08-01T00:00:00"), '{"id": "temporary"}'),
        ("archive/raw/youtube/8.json", at("2026-08-01T00:00:00"), '{"id": "archived"}'),
        ("raw/youtube/9.json", at("2026-08-01T00:00:00"), '{"id": "KEPT"}')], "key string, last_modified timestamp, body string")
    raw = spark.createDataFrame([stored(7, "kept", "X")], RAW)
    table = str(tmp_path / "raw")
    rows, report = maintenance.restore_from_lake(objects, raw, table, str(tmp_path / "first"))
    assert {(r.external_id, r.key, r.payload) for r in rows.collect()} == {
        ("lost", "raw/youtube/2.json", '{"id": {"videoId": "lost"}, "n": null}'), ("KEPT", "raw/youtube/9.json", '{"id": "KEPT"}')}
    assert report == {"scanned": 7, "unusable": 3, "restored": 2}
    ids = [r.id for r in spark.read.parquet(table).collect()]
    assert len(set(ids)) == 2 and min(ids) > 7
    assert maintenance.restore_from_lake(objects, raw, table, str(tmp_path / "second"))[1]["restored"] == 0
