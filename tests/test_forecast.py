"""The view forecast: rows that it chooses, its error on later videos, and too little to learn from."""

from reelsight.plans import forecast
from tests.test_trends import RAW, SNAPS, snapshot, stored


def test_choice_of_snapshots(spark):
    raw = spark.createDataFrame([stored(1, "a", "X"), stored(2, "b", "X", "2026-11-01T00:00:00Z"), stored(3, "c", "X"),
                                 stored(4, "d", "X", None)], RAW)
    snaps = spark.createDataFrame([
        snapshot(1, "a", "2026-08-01T00:00:00", 1), snapshot(2, "a", "2026-08-02T00:00:00", 20), snapshot(3, "a", "2026-08-02T00:00:00", 30),
        snapshot(4, "a", "2026-08-02T01:00:00", 40), snapshot(5, "a", "2026-08-08T00:00:00", 50), snapshot(6, "a", "2026-08-08T00:00:00", 60),
        snapshot(7, "a", "2026-08-09T00:00:00", 70), snapshot(8, "b", "2026-11-01T05:00:00", 0), snapshot(9, "b", "2026-11-16T00:00:00", 9),
        snapshot(10, "c", "2026-08-03T00:00:00", 5), snapshot(11, "d", "2026-08-01T05:00:00", 5)], SNAPS)
    rows = forecast.first_day_and_week(raw, snaps)
    assert {tuple(r) for r in rows.collect()} == {("a", "train", 30, 24.0, 60), ("b", "test", 0, 5.0, None)}
    assert all(r.predicted_views >= 0 for r in forecast.with_forecast(rows).collect())
    alone = forecast.with_forecast(rows.where("split = 'test'")).collect()
    assert [r.predicted_views for r in alone] == [0.0]


def test_error_on_later_videos(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = forecast.first_day_and_week(*[spark.read.parquet(f"{root}/{name}.parquet") for name in ("raw_content", "raw_metrics_snapshots")])
    errors = forecast.forecast_errors(forecast.with_forecast(rows)).first()
    assert errors.videos >= 100 and errors.error < 0.8 * errors.baseline_error
