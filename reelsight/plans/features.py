"""The engagement feature mart and the trend rule.

One row per staged video: title shape and word-list flags, publish calendar,
content and engagement bands, age and view velocity, the velocity percentile
of the video within its (category, age bucket) and (channel, age bucket)
cohorts, a trending flag and a reason label.  Age is measured from an explicit
``as_of`` so a rebuild is reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import text
from reelsight.operators.ranking import cohort_percent_rank
from reelsight.plans.staging import as_of_literal, stage_videos
from reelsight.session import stored
from reelsight.sources import versions

MART_COLUMNS = [
    "video_id", "title", "description", "channel_id", "channel_title", "published_at", "category_id",
    "default_audio_language", "tags", "topic_categories", "detected_topics", "detected_language",
    "category_name", "view_count", "like_count", "comment_count", "engagement_rate", "engagement_ratio_raw",
    "duration_seconds", "is_short", "days_since_published", "channel_subscriber_count", "yt_trending_seen",
    "title_len", "title_has_numbers", "hour_of_day", "day_of_week", "has_question_mark",
    "has_personal_pronouns", "has_emotional_words", "has_negative_words", "has_urgency_words",
    "has_clickbait_phrases", "content_type", "content_length_bucket", "engagement_tier", "age_hours",
    "age_hours_capped", "age_bucket", "views_per_hour", "views_per_hour_per_1k_subs",
    "vph_pct_in_category", "vph_pct_in_channel", "is_trending", "trending_reason",
]

# What the percentiles and the reason are worked out from.
RANKED_BY = {"category_id", "channel_id", "age_bucket", "views_per_hour"}
REASONED_BY = {"engagement_ratio_raw", "view_count", "is_short", "yt_trending_seen"}

HOURS_MICROS = 3_600_000_000


def _bands(col: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    out = None
    for bound, label in bands:
        out = F.when(col < bound, F.lit(label)) if out is None else out.when(col < bound, F.lit(label))
    return out.otherwise(F.lit(otherwise))


def enrich(staged: DataFrame, as_of: dt.datetime | str | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Row-wise features (everything except the cohort percentiles), and the columns in ``keep``."""
    now = as_of_literal(as_of)
    title = F.col("title")
    hours = (F.unix_micros(now) - F.unix_micros(F.col("published_at"))).cast("double") / HOURS_MICROS
    capped = F.greatest(hours, F.lit(6.0))
    views_per_hour = F.col("view_count").cast("double") / capped
    subs = F.col("channel_subscriber_count")
    ratio = F.col("engagement_ratio_raw")
    duration = F.col("duration_seconds")
    return staged.select(
        *MART_COLUMNS[:23],
        F.length(title).alias("title_len"),
        F.coalesce(title.rlike(r"[0-9]"), F.lit(False)).alias("title_has_numbers"),
        F.hour("published_at").alias("hour_of_day"),
        (F.dayofweek("published_at") - 1).alias("day_of_week"),
        F.coalesce(title.rlike(r"[?!]"), F.lit(False)).alias("has_question_mark"),
        text.has_whole_word(title, rules.PRONOUN_WORDS, ignore_case=False).alias("has_personal_pronouns"),
        text.has_whole_word(title, rules.EMOTIONAL_WORDS, ignore_case=True).alias("has_emotional_words"),
        text.has_whole_word(title, rules.NEGATIVE_WORDS, ignore_case=True).alias("has_negative_words"),
        text.has_whole_word(title, rules.URGENCY_WORDS, ignore_case=True).alias("has_urgency_words"),
        text.has_whole_word(title, rules.CLICKBAIT_PHRASES, ignore_case=True).alias("has_clickbait_phrases"),
        F.when(F.col("is_short"), F.lit("shorts")).otherwise(F.lit("regular")).alias("content_type"),
        F.when(duration.isNull(), F.lit("unknown"))
        .when(duration < 60, F.lit("short"))
        .when(duration < 300, F.lit("medium"))
        .when(duration < 900, F.lit("long"))
        .otherwise(F.lit("very_long")).alias("content_length_bucket"),
        F.when(ratio >= 0.10, F.lit("high"))
        .when(ratio >= 0.05, F.lit("medium"))
        .when(ratio >= 0.01, F.lit("low"))
        .otherwise(F.lit("very_low")).alias("engagement_tier"),
        F.greatest(hours, F.lit(0.0)).alias("age_hours"),
        capped.alias("age_hours_capped"),
        _bands(hours, [(24, "0_24h"), (72, "24_72h"), (168, "3_7d")], "7d_plus").alias("age_bucket"),
        views_per_hour.alias("views_per_hour"),
        F.when(subs.isNotNull() & (subs > 0), views_per_hour / (subs.cast("double") / 1000.0))
        .alias("views_per_hour_per_1k_subs"),
        *keep,
    )


def _floor_by_bucket(floors: dict[str, int]) -> Column:
    b = F.col("age_bucket")
    return (F.when(b == "0_24h", F.lit(floors["0_24h"]))
            .when(b == "24_72h", F.lit(floors["24_72h"]))
            .when(b == "3_7d", F.lit(floors["3_7d"]))
            .otherwise(F.lit(floors["7d_plus"])))


def above_floors() -> Column:
    """Engagement, velocity and view floors, all required of a trending video."""
    short = F.col("is_short")
    vph_floor = F.when(short, _floor_by_bucket(rules.VELOCITY_FLOORS[True])).otherwise(
        _floor_by_bucket(rules.VELOCITY_FLOORS[False]))
    view_floor = F.when(short, F.lit(rules.VIEW_FLOORS[True])).otherwise(F.lit(rules.VIEW_FLOORS[False]))
    return F.coalesce((F.col("engagement_ratio_raw") >= rules.TRENDING_MIN_RATIO)
                      & (F.col("views_per_hour") >= vph_floor)
                      & (F.col("view_count") >= view_floor), F.lit(False))


def trending_flag(floors: Column | None = None) -> Column:
    """A high percentile in one of the cohorts, for a video above all floors. ``floors`` is ``above_floors`` if worked out before."""
    return (above_floors() if floors is None else floors) & F.coalesce(
        (F.col("vph_pct_in_category") >= rules.CATEGORY_PERCENTILE_FLOOR)
        | (F.col("vph_pct_in_channel") >= rules.CHANNEL_PERCENTILE_FLOOR), F.lit(False))


def trending_reason() -> Column:
    """First matching label; independent of the trending flag."""
    short = F.col("is_short")
    ratio = F.col("engagement_ratio_raw")
    views = F.col("view_count")
    return (F.when(F.col("yt_trending_seen"), F.lit("yt_most_popular"))
            .when(short & (ratio < 0.005), F.lit("shorts_low_engagement"))
            .when(~short & (ratio < 0.01), F.lit("regular_low_engagement"))
            .when(short & (views < 1000), F.lit("shorts_low_views"))
            .when(~short & (views < 3000), F.lit("regular_low_views"))
            .otherwise(F.lit("velocity_percentile")))


def score(enriched: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = (),
          columns: Sequence[str] = MART_COLUMNS) -> DataFrame:
    """Add both cohort percentiles, the flag and the reason. Cohorts are split further by the columns in ``within``.

    Ranking reads the rows several times, so they are written to the shared folder first: raw documents are parsed once.
    Of the mart only ``columns`` are returned, and others are neither stored nor exchanged: two bytes of a hash
    tell videos apart, and one flag stands for all floors."""
    reason = {"trending_reason": trending_reason()} if "trending_reason" in columns else {}
    read = RANKED_BY.union(columns, REASONED_BY if reason else ())
    rows = stored(enriched.select(*[name for name in MART_COLUMNS[:-4] if name in read], *within, *keep,
                                  above_floors().alias("__above"), (F.xxhash64("video_id") % 1024).cast("short").alias("__deal")), "enriched")
    ranked = cohort_percent_rank(rows, ("category_id", "age_bucket", *within), "views_per_hour", "vph_pct_in_category",
                                 deal_by=["__deal"])
    ranked = cohort_percent_rank(ranked, ("channel_id", "age_bucket", *within), "views_per_hour", "vph_pct_in_channel", rows,
                                 deal_by=["__deal"])
    scored = ranked.withColumns({"is_trending": trending_flag(F.col("__above")), **reason})
    return scored.select(*columns, *within, *keep)


def engagement_features(raw: DataFrame, as_of: dt.datetime | str | None = None,
                        columns: Sequence[str] = MART_COLUMNS) -> DataFrame:
    """The mart from stored raw documents, with all its columns or those named."""
    return score(enrich(stage_videos(raw, as_of), as_of), columns=columns)


def trending_videos(mart: DataFrame) -> DataFrame:
    """Trending rows with their cohort and velocity evidence."""
    return mart.where(F.col("is_trending")).select(
        "video_id", "category_id", "channel_id", "age_bucket", "views_per_hour",
        "vph_pct_in_category", "vph_pct_in_channel", "engagement_ratio_raw", "trending_reason")


def publish_mart(mart: DataFrame, path: str, view_name: str = "features_content_engagement") -> DataFrame:
    """Publish a full rebuild of the mart as the current version of the table at ``path``, and point the view at it.

    Other sessions get the whole old or the whole new mart from ``sources.versions.read_current``."""
    published = versions.publish(mart, path)
    published.createOrReplaceTempView(view_name)
    return published
