"""Staging: flatten stored raw video documents into one typed row per video.

Reads ``raw_content`` rows of one source, keeps the first write of each key
(smallest ``id``), parses only the JSON paths the columns need, and derives
the 27 staging columns.  Every cast is a ``try_cast``: one malformed counter
or timestamp becomes a default or NULL instead of failing the job, and
:func:`parse_issues` lists the rows where that happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import metrics, payload
from reelsight.operators.dedup import top_row_per_key
from reelsight.sources.tables import spread

DEFAULT_AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)

STAGING_COLUMNS = [
    "video_id", "title", "description", "channel_id", "channel_title", "published_at", "category_id",
    "default_audio_language", "audio_language_is_english", "view_count", "like_count", "comment_count",
    "duration_seconds", "is_short", "tags", "detected_topics", "detected_language", "category_name",
    "topic_categories", "engagement_ratio_raw", "engagement_rate", "fetched_date", "days_since_published",
    "channel_subscriber_count", "channel_hidden_subscribers", "channel_video_count", "yt_trending_seen",
]


def as_of_literal(as_of: dt.datetime | str | Column | None) -> Column:
    """A timestamp literal for ``as_of`` (UTC); the default is 2026-12-01 00:00. A column stays as it is."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def first_writes(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Rows of one source, the first write (smallest id) of each key."""
    rows = raw.where(F.col("source") == source)
    return top_row_per_key(rows, ["external_id"], [F.col("id").asc()])


def audio_language_is_english(lang: Column, empty_ok: bool = False) -> Column:
    """NULL, ``zxx`` or a prefix ``en`` passes, ignoring case.  An empty
    string passes only with ``empty_ok``."""
    low = F.lower(lang)
    ok = lang.isNull() | (low == "zxx") | low.startswith("en")
    if empty_ok:
        ok = ok | (lang == "")
    return ok


def is_short(tags: Column, title: Column, duration: Column, duration_secs: Column) -> Column:
    """Shorts: a Shorts tag (case-sensitive), a Shorts title pattern, or a
    parsed duration under 60 s.  Never NULL."""
    tag_hit = F.coalesce(F.arrays_overlap(tags, F.array(*[F.lit(t) for t in rules.SHORTS_TAGS])), F.lit(False))
    t = F.coalesce(title, F.lit(""))
    title_hit = (
        t.ilike("%#shorts%")
        | t.ilike("%| shorts%")
        | (t.ilike("%shorts%") & (F.length(t) >= 1) & (F.length(t) <= 50))
    )
    duration_hit = duration.isNotNull() & (duration_secs < 60)
    return tag_hit | title_hit | F.coalesce(duration_hit, F.lit(False))


def stage_videos(raw: DataFrame, as_of: dt.datetime | str | None = None, source: str = "youtube") -> DataFrame:
    """The staging table: one typed row per stored video of ``source``."""
    now = as_of_literal(as_of)
    doc = payload.parse_video(F.col("payload"))
    rows = spread(raw.where(F.col("source") == source).select("id", "source", "external_id", "fetched_at", "payload"))
    # Parse before the dedupe shuffle: the shuffle then carries typed fields,
    # not whole documents, and parsing runs in the scan tasks.
    parsed = first_writes(rows.select("id", "source", "external_id", "fetched_at", doc.alias("d")), source).select(
        F.col("external_id").alias("video_id"), "fetched_at", "d")

    sn = F.col("d.snippet")
    st = F.col("d.statistics")
    cm = F.col("d._channel_metadata")
    title = F.coalesce(sn["localized"]["title"], sn["title"])
    description = F.substring(F.coalesce(sn["localized"]["description"], sn["description"], F.lit("")), 1, 1000)
    views = F.coalesce(payload.try_bigint(st["viewCount"]), F.lit(0))
    likes = F.coalesce(payload.try_bigint(st["likeCount"]), F.lit(0))
    comments = F.coalesce(payload.try_bigint(st["commentCount"]), F.lit(0))
    duration = F.col("d.contentDetails.duration")
    published = payload.try_timestamp(sn["publishedAt"])
    tags = payload.string_array(sn["tags"])

    flat = parsed.select(
        "video_id",
        title.alias("title"),
        description.alias("description"),
        sn["channelId"].alias("channel_id"),
        sn["channelTitle"].alias("channel_title"),
        published.alias("published_at"),
        sn["categoryId"].alias("category_id"),
        sn["defaultAudioLanguage"].alias("default_audio_language"),
        audio_language_is_english(sn["defaultAudioLanguage"]).alias("audio_language_is_english"),
        views.alias("view_count"),
        likes.alias("like_count"),
        comments.alias("comment_count"),
        metrics.duration_seconds(duration).alias("duration_seconds"),
        tags.alias("tags"),
        title.alias("__title_for_shorts"),
        duration.alias("__duration"),
        payload.string_array(F.col("d._filter_metadata.detected_topics")).alias("detected_topics"),
        F.col("d._filter_metadata.detected_language").alias("detected_language"),
        F.col("d._filter_metadata.category_name").alias("category_name"),
        payload.string_array(F.col("d.topicDetails.topicCategories")).alias("topic_categories"),
        F.date_trunc("day", "fetched_at").alias("fetched_date"),
        ((F.unix_micros(now) - F.unix_micros(published)) / F.lit(86_400_000_000)).cast("long").alias("days_since_published"),
        payload.try_bigint(cm["subscriberCount"]).alias("channel_subscriber_count"),
        payload.try_boolean(cm["hiddenSubscriberCount"]).alias("channel_hidden_subscribers"),
        payload.try_bigint(cm["videoCount"]).alias("channel_video_count"),
        F.coalesce(payload.try_boolean(F.col("d._source_flags.youtube_trending")), F.lit(False)).alias("yt_trending_seen"),
    )
    return flat.select(
        *STAGING_COLUMNS[:13],
        is_short(F.col("tags"), F.col("__title_for_shorts"), F.col("__duration"), F.col("duration_seconds")).alias("is_short"),
        *STAGING_COLUMNS[14:19],
        metrics.engagement_ratio(F.col("view_count"), F.col("like_count"), F.col("comment_count")).alias("engagement_ratio_raw"),
        metrics.engagement_rate(F.col("view_count"), F.col("like_count"), F.col("comment_count")).alias("engagement_rate"),
        *STAGING_COLUMNS[21:],
    )


def parse_issues(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Stored first-write rows whose counters or publish time did not parse:
    ``id, external_id, field, raw_value``, one row per bad field."""
    doc = payload.parse_video(F.col("payload"))
    fields = {name: doc["statistics"][name] for name in ("viewCount", "likeCount", "commentCount")}
    fields["publishedAt"] = doc["snippet"]["publishedAt"]
    rows = first_writes(raw.select("id", "source", "external_id", *[v.alias(name) for name, v in fields.items()]), source)
    checks = []
    for name in fields:
        value = F.col(name)
        parsed = payload.try_timestamp(value) if name == "publishedAt" else payload.try_bigint(value)
        checks.append(F.when(value.isNotNull() & parsed.isNull(),
                             F.struct(F.lit(name).alias("field"), value.alias("raw_value"))))
    return (rows.select("id", "external_id", F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("bad"))
            .select("id", "external_id", "bad.field", "bad.raw_value"))


def publish_staging(staged: DataFrame, view_name: str = "stg_youtube") -> DataFrame:
    """Publish the staging rows as a session view (lazy, like a SQL view)."""
    staged.createOrReplaceTempView(view_name)
    return staged
