"""What landed and stored data tell over time: snapshots thinned out and checked for jumps, how videos did on the
regional charts, and the statistics of channels as periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions import payload
from reelsight.operators.dedup import top_row_per_key
from reelsight.plans.pages import PAGE_COLUMNS, page_items, usable_pages
from reelsight.plans.staging import as_of_literal

# Gains that an outlier is compared with, and the days of a video that one task orders at most.
EARLIER_GAINS = 10
STRETCH_DAYS = 30


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3.6e9)


# --- snapshots ------------------------------------------------------------------

def thin_snapshots(snaps: DataFrame, as_of: dt.datetime | str, keep_days: int = 30) -> DataFrame:
    """All snapshots of the last ``keep_days`` days, and before that the last one of each video and UTC day.

    A snapshot with views goes before one without, so daily series stay as they were. Ties go to the highest view count,
    then to the smallest id. Rows without a time stay."""
    recent = F.coalesce(F.col("fetched_at") >= as_of_literal(as_of) - F.make_dt_interval(days=F.lit(keep_days)), F.lit(True))
    older = snaps.where(~recent).withColumn("__day", F.to_date("fetched_at"))
    closing = top_row_per_key(older, ["source", "external_id", "__day"], [
        F.col("view_count").isNull(), F.col("fetched_at").desc(), F.col("view_count").desc_nulls_last(), F.col("id")])
    return snaps.where(recent).unionByName(closing.drop("__day"))


def _with_earlier(points: DataFrame, rows: int) -> DataFrame:
    """Cut each video's timeline into stretches, each led by the last ``rows`` points before it (``own`` is false there).

    Every stretch that exists has a point, so these leading points lie in as many stretches before at most."""
    stretch = F.floor(F.unix_date(F.to_date("fetched_at")) / STRETCH_DAYS)
    placed = points.withColumn("stretch", stretch)
    newest = Window.partitionBy("external_id", "stretch").orderBy(F.desc("fetched_at"))
    ends = (placed.withColumn("__n", F.row_number().over(newest)).where(F.col("__n") <= rows)
            .groupBy("external_id", "stretch").agg(F.collect_list(F.struct("fetched_at", "view_count")).alias("ends")))
    before = Window.partitionBy("external_id").orderBy("stretch").rowsBetween(-rows, -1)
    lead = F.slice(F.sort_array(F.flatten(F.collect_list("ends").over(before)), asc=False), 1, rows)
    leading = (ends.select("external_id", "stretch", lead.alias("lead"))
               .select("external_id", "stretch", F.inline("lead")).withColumn("own", F.lit(False)))
    return placed.withColumn("own", F.lit(True)).unionByName(leading)


def snapshot_outliers(snaps: DataFrame, factor: float = 10, min_gains: int = 3, source: str = "youtube") -> DataFrame:
    """Snapshots whose views grew over ``factor`` times faster than usual: bought views or a faulty counter.

    Usual is the median hourly gain of the ten snapshots before, as a video's growth slows with its age. A gain of at most
    a hundredth of the views, or with fewer than ``min_gains`` gains before it, isn't judged."""
    points = (snaps.where((F.col("source") == source) & F.col("view_count").isNotNull())
              .groupBy("external_id", "fetched_at").agg(F.max("view_count").alias("view_count")))
    timeline = Window.partitionBy("external_id", "stretch").orderBy("fetched_at")
    previous = F.lag(F.struct("fetched_at", "view_count")).over(timeline)
    gains = (_with_earlier(points, EARLIER_GAINS + 1).withColumn("previous", previous)
             .withColumn("gain", F.col("view_count") - F.col("previous.view_count"))
             .withColumn("gain_per_hour", F.col("gain") / hours_between(F.col("previous.fetched_at"), F.col("fetched_at"))))
    earlier = F.array_sort(F.collect_list("gain_per_hour").over(timeline.rowsBetween(-EARLIER_GAINS, -1)))
    count = F.size("earlier")
    middle = [F.get("earlier", F.floor((count - odd) / 2).cast("int")) for odd in (1, 0)]
    return (gains.withColumn("earlier", earlier).withColumn("usual_per_hour", (middle[0] + middle[1]) / 2)
            .where(F.col("own") & (count >= min_gains) & (F.col("gain") > 0)
                   & (100 * F.col("gain") > F.col("previous.view_count"))
                   & (F.col("gain_per_hour") > factor * F.col("usual_per_hour")))
            .select("external_id", "fetched_at", "view_count", "gain", "gain_per_hour", "usual_per_hour"))


# --- charts ---------------------------------------------------------------------

def chart_history(pages: DataFrame, raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Per region and video: in how many charts it was, when and how high, its latest document there, and for how many
    hours it had been stored before.

    The pages of one fetch run and region are one chart. A video listed twice in it has its first place."""
    landed = usable_pages(pages.where(F.col("kind") == "chart")).dropDuplicates(PAGE_COLUMNS)
    listed = (page_items(landed).withColumn("external_id", payload.video_id(F.get_json_object("item", "$.id")))
              .withColumn("region", F.upper("request")).where(F.col("external_id") != ""))
    charted = listed.groupBy("region", "run_id", "external_id").agg(
        F.min(F.struct("page_no", "landed_at", "item_pos")).alias("place"), F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"), F.max_by("item", "landed_at").alias("item"))
    position = F.row_number().over(Window.partitionBy("region", "run_id").orderBy("place", "external_id"))
    videos = charted.withColumn("position", position).groupBy("region", "external_id").agg(
        F.count(F.lit(1)).alias("charts"), F.min("first").alias("first_charted_at"), F.max("last").alias("last_charted_at"),
        F.min("position").alias("best_position"), F.max_by("item", "last").alias("document"))
    known = raw.where(F.col("source") == source).groupBy("external_id").agg(F.min("fetched_at").alias("stored_at"))
    return videos.join(known, "external_id", "left").select(
        "region", "external_id", "charts", "first_charted_at", "last_charted_at", "best_position", "document",
        hours_between(F.col("stored_at"), F.col("first_charted_at")).alias("stored_hours_before"))


# --- channels -------------------------------------------------------------------

CHANNEL_STATS = ["subscriber_count", "video_count", "hidden_subscribers"]


def channel_readings(pages: DataFrame) -> DataFrame:
    """``channel_id, landed_at`` and the channel's statistics on each landed details page."""
    stats = F.from_json("item", payload.CHANNEL_SCHEMA)
    read = page_items(usable_pages(pages.where(F.col("kind") == "channels"))).select("landed_at", stats.alias("c"))
    return read.where(F.col("c.id") != "").select(
        F.col("c.id").alias("channel_id"), "landed_at",
        payload.try_bigint(F.col("c.statistics.subscriberCount")).alias("subscriber_count"),
        payload.try_bigint(F.col("c.statistics.videoCount")).alias("video_count"),
        payload.try_boolean(F.col("c.statistics.hiddenSubscriberCount")).alias("hidden_subscribers")).distinct()


def channel_periods(readings: DataFrame) -> DataFrame:
    """Each unbroken run of equal readings of a channel as one period; the last one has no end.

    Of several readings at one time the highest counts. The periods follow from all readings, so it doesn't matter in which
    order or how often these were added."""
    moments = readings.groupBy("channel_id", "landed_at").agg(F.max(F.struct(*CHANNEL_STATS)).alias("stats"))
    timeline = Window.partitionBy("channel_id").orderBy("landed_at")
    # The first reading has none before it, which differs from one whose values are all missing.
    changes = moments.withColumn("__before", F.lag("stats").over(timeline)).where(~F.col("stats").eqNullSafe(F.col("__before")))
    return changes.select("channel_id", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(timeline).alias("valid_to"),
                          "stats.*")


def extend_channel_history(pages: DataFrame, path: str) -> DataFrame:
    """Add the readings on ``pages`` to the table at ``path`` and return the periods of all readings there."""
    channel_readings(pages).write.mode("append").parquet(path)
    return channel_periods(pages.sparkSession.read.parquet(path))
