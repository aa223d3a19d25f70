"""Views one week after publishing, forecast from a video's first day.

A linear model predicts how much the logarithm of the views still grows, from
the views so far and the age at which they were counted. It learns from videos
published before ``TEST_FROM``; later ones measure its error.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.operators.ranking import exact_median
from reelsight.plans.staging import stage_videos

TEST_FROM = "2026-11-01"
INPUTS = ["log_views", "log_hours"]


def first_day_and_week(raw: DataFrame, snaps: DataFrame, source: str = "youtube") -> DataFrame:
    """``video_id, split, early_views, early_hours, actual_views`` of videos with a snapshot on their first day.

    ``early_views`` is the last count of the first 24 hours, ``actual_views`` the
    first one from 7 to 14 days after publishing, NULL if there is none."""
    published = stage_videos(raw, source=source).where("published_at is not null").select("video_id", "published_at")
    counts = snaps.where((F.col("source") == source) & F.col("view_count").isNotNull()).select(
        F.col("external_id").alias("video_id"), "fetched_at", F.col("view_count").alias("views"))
    hours = (F.unix_micros("fetched_at") - F.unix_micros("published_at")) / F.lit(3_600_000_000)
    aged = counts.join(published, "video_id").withColumn("hours", hours).where("hours > 0 and hours <= 336")
    return (aged.groupBy("video_id", "published_at")
            .agg(F.max(F.when(F.col("hours") <= 24, F.struct("hours", "views"))).alias("early"),
                 F.min(F.when(F.col("hours") >= 168, F.struct("hours", (-F.col("views")).alias("views")))).alias("late"))
            .where("early is not null")
            .select("video_id", F.when(F.col("published_at") < F.lit(TEST_FROM).cast("timestamp"), "train").otherwise("test").alias("split"),
                    F.col("early.views").alias("early_views"), F.col("early.hours").alias("early_hours"),
                    (-F.col("late.views")).alias("actual_views")))


def _log(views: str):
    return F.log1p(F.greatest(F.col(views), F.lit(0)).cast("double"))


def with_forecast(videos: DataFrame) -> DataFrame:
    """Add ``predicted_views``. Without any video to learn from, views are expected to stay as they are."""
    rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(
        videos.withColumns({"log_views": _log("early_views"), "log_hours": F.log("early_hours")}))
    known = rows.where("split = 'train' and actual_views is not null").withColumn("growth", _log("actual_views") - F.col("log_views"))
    if known.isEmpty():
        grown = rows.withColumn("predicted_growth", F.lit(0.0))
    else:
        model = LinearRegression(featuresCol="inputs", labelCol="growth", predictionCol="predicted_growth", regParam=0.001)
        grown = model.fit(known).transform(rows)
    predicted = F.greatest(F.expm1(F.col("log_views") + F.col("predicted_growth")), F.lit(0.0))
    return grown.select(*videos.columns, predicted.alias("predicted_views"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean error of the logarithm over the test videos, beside that of adding the usual growth to every video."""
    known = forecast.where("actual_views is not null").withColumn("growth", _log("actual_views") - _log("early_views"))
    usual = exact_median(known.where("split = 'train'"), ["split"], "growth", "usual").first()
    expected = F.lit(usual["usual"] if usual else 0.0)
    return known.where("split = 'test'").agg(
        F.count("*").alias("videos"), F.avg(F.abs(_log("predicted_views") - _log("actual_views"))).alias("error"),
        F.avg(F.abs(F.col("growth") - expected)).alias("baseline_error"))
