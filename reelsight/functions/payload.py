"""Schemas and accessors for the stored JSON video document.

Every scalar is declared as a string: ``from_json`` then keeps the raw text
of numbers and booleans, and each consumer casts with ``try_cast`` so one bad
value becomes NULL instead of failing the job.  Only declared paths are
materialised; the JSON reader skips the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIDEO_SCHEMA = (
    "id STRING, "
    "snippet STRUCT<title: STRING, description: STRING, localized: STRUCT<title: STRING, description: STRING>, "
    "channelId: STRING, channelTitle: STRING, publishedAt: STRING, categoryId: STRING, "
    "defaultAudioLanguage: STRING, tags: ARRAY<STRING>>, "
    "statistics STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>, "
    "contentDetails STRUCT<duration: STRING>, "
    "topicDetails STRUCT<topicCategories: ARRAY<STRING>>, "
    "_channel_metadata STRUCT<channelId: STRING, subscriberCount: STRING, videoCount: STRING, hiddenSubscriberCount: STRING>, "
    "_filter_metadata STRUCT<detected_language: STRING, category_name: STRING, detected_topics: ARRAY<STRING>>, "
    "_source_flags STRUCT<youtube_trending: STRING>"
)

# Landed channel resources (channel-details pages).
CHANNEL_SCHEMA = (
    "id STRING, snippet STRUCT<title: STRING, customUrl: STRING>, "
    "statistics STRUCT<viewCount: STRING, subscriberCount: STRING, videoCount: STRING, hiddenSubscriberCount: STRING>, "
    "contentDetails STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>"
)


def parse_video(payload: Column | str) -> Column:
    """Parse a video document into the declared struct (NULL fields when absent)."""
    return F.from_json(payload, VIDEO_SCHEMA)


def video_id(id_text: Column) -> Column:
    """Normalise the ``id`` field: ``id.videoId`` when it is an object, else the
    string itself, else ``''``."""
    is_object = F.ltrim(id_text).startswith("{")
    return F.coalesce(
        F.when(is_object, F.get_json_object(id_text, "$.videoId")).otherwise(id_text),
        F.lit(""),
    )


def try_bigint(text: Column) -> Column:
    """Integer text (or a JSON integer) to bigint; anything else is NULL."""
    return _try_cast(text, "bigint")


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def try_boolean(text: Column) -> Column:
    return _try_cast(text, "boolean")


def try_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; offsets are honoured, bad text is NULL,
    and so is text without a full date, which would become a time of today."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), _try_cast(text, "timestamp"))


def string_array(arr: Column) -> Column:
    """A JSON array of strings, ``[]`` when missing."""
    return F.coalesce(arr, F.array().cast("array<string>"))
