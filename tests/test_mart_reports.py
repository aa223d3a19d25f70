"""Each trend reason at its limits, and the reports on the mart worked out again from its rows."""

from collections import defaultdict

import pytest

from reelsight import jobs
from reelsight.plans import features


def test_first_reason_that_fits(spark):
    cases = [
        # seen on the chart, short, ratio, views, reason
        (True, True, 0.0, 0, "yt_most_popular"),
        (True, False, 0.5, 10**6, "yt_most_popular"),
        (False, True, 0.0049, 10**6, "shorts_low_engagement"),
        (False, True, 0.005, 999, "shorts_low_views"),
        (False, True, 0.005, 1000, "velocity_percentile"),
        (False, False, 0.0099, 10**6, "regular_low_engagement"),
        (False, False, 0.0099, 0, "regular_low_engagement"),
        (False, False, 0.01, 2999, "regular_low_views"),
        (False, False, 0.01, 3000, "velocity_percentile"),
        (None, False, 0.01, 3000, "velocity_percentile"),
    ]
    df = spark.createDataFrame(cases, "yt_trending_seen boolean, is_short boolean, engagement_ratio_raw double, "
                                      "view_count long, wanted string")
    for row in df.withColumn("found", features.trending_reason()).collect():
        assert row.found == row.wanted, row


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_leaderboard_heatmap_and_category_tops(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    mart = jobs.engagement_features(spark, root).collect()
    channels, hours, categories = defaultdict(list), defaultdict(list), defaultdict(list)
    for row in mart:
        if row.channel_id is not None:
            channels[row.channel_id].append(row)
        if row.published_at is not None:
            hours[row.day_of_week, row.hour_of_day].append(row)
        if row.is_trending:
            categories[row.category_id].append(row)

    leaders = sorted((-sum(r.view_count for r in rows), channel) for channel, rows in channels.items())[:50]
    wanted = [(i, channel, len(channels[channel]), -views, sum(r.is_trending for r in channels[channel]),
               max(r.views_per_hour for r in channels[channel])) for i, (views, channel) in enumerate(leaders, 1)]
    assert sorted(map(tuple, jobs.channel_leaderboard(spark, root).collect())) == wanted

    assert {(r.day_of_week, r.hour_of_day): (r.videos, r.trending) for r in jobs.publish_heatmap(spark, root).collect()} == {
        hour: (len(rows), sum(r.is_trending for r in rows)) for hour, rows in hours.items()}

    tops = {(category, i): (video, -speed) for category, rows in categories.items()
            for i, (speed, video) in enumerate(sorted((-r.views_per_hour, r.video_id) for r in rows)[:10], 1)}
    found = jobs.trending_top_per_category(spark, root).collect()
    assert {(r.category_id, r.rank): (r.video_id, r.views_per_hour) for r in found} == tops and len(found) == len(tops)
