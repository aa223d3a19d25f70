"""Reports over the feature mart and stored documents: trend leaders,
channel rankings, tag and topic volumes, publish heatmap, segment summaries,
velocity quantiles, description links and stored-copy drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions import payload, text
from reelsight.operators.dedup import top_rows_per_key
from reelsight.operators.ranking import exact_median
from reelsight.sources.tables import spread


def trending_top_per_category(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` trending videos per category by views per hour (then id).
    The row_number filter is planned as a per-task limit before the shuffle."""
    trending = mart.where(F.col("is_trending")).select("category_id", "video_id", "views_per_hour")
    ranked = top_rows_per_key(trending, ["category_id"], [F.col("views_per_hour").desc(), F.col("video_id").asc()],
                              k, rank_col="rank")
    return ranked.select("category_id", F.col("rank").cast("int"), "video_id", "views_per_hour")


def channel_leaderboard(mart: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` channels with the most total views, with video and trending
    counts and peak velocity.  Aggregates map-side; only channel rows are
    sorted, and the top-k is a bounded ``limit`` after the sort."""
    per_channel = mart.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").cast("long").alias("total_views"),
        F.count_if(F.col("is_trending")).alias("trending"), F.max("views_per_hour").alias("peak_vph"))
    top = per_channel.orderBy(F.col("total_views").desc(), F.col("channel_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_views").desc(), F.col("channel_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "channel_id", "videos", "total_views",
                      "trending", "peak_vph")


def tag_frequency(staged: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tags carried by the most distinct videos (tags exact as stored)."""
    tags = staged.select("video_id", F.explode(F.array_distinct("tags")).alias("tag")).where(F.col("tag").isNotNull())
    counted = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("videos"))
    top = counted.orderBy(F.col("videos").desc(), F.col("tag").asc()).limit(k)
    w = Window.orderBy(F.col("videos").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "videos")


def publish_heatmap(mart: DataFrame) -> DataFrame:
    """Videos and trending videos by publish weekday (Sunday = 0) and UTC hour."""
    return mart.where(F.col("published_at").isNotNull()).groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(F.col("is_trending")).alias("trending"))


def engagement_by_segment(mart: DataFrame) -> DataFrame:
    """Per content type and age bucket: videos, exact median ratio, trending count and total views."""
    keys = ["content_type", "age_bucket"]
    sums = mart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(F.col("is_trending")).alias("trending"),
        F.sum("view_count").cast("long").alias("total_views"))
    medians = exact_median(mart, keys, "engagement_ratio_raw", "median_ratio")
    return sums.join(medians, keys, "left").select(*keys, "videos", "median_ratio", "trending", "total_views")


def approx_velocity_quantiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of views per hour per category (rank
    error at most n / accuracy), aggregated map-side."""
    q = F.percentile_approx("views_per_hour", [0.5, 0.9, 0.99], accuracy)
    return mart.groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"), q.alias("q")).select(
        "category_id", "videos", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def topic_daily_volume(staged: DataFrame, topics: DataFrame) -> DataFrame:
    """Per lexicon topic and publish day: videos and their views.  ``topics``
    is the keyword-topic table keyed by ``external_id`` of the same rows."""
    rows = staged.where(F.col("published_at").isNotNull()).select(
        "video_id", F.to_date("published_at").alias("day"), "view_count")
    labelled = rows.join(topics.select(F.col("external_id").alias("video_id"), "topics"), "video_id")
    return (labelled.select(F.explode(F.array_distinct("topics")).alias("topic"), "day", "view_count")
            .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").cast("long").alias("views")))


def url_parts(raw: DataFrame, parameter: str = "utm_source", source: str = "youtube") -> DataFrame:
    """Links in descriptions (tokens containing '://' or starting 'www.'),
    split into host, path and one query parameter."""
    desc = F.get_json_object("payload", "$.snippet.description")
    tokens = spread(raw.where(F.col("source") == source)).select(
        "id", F.posexplode(text.whitespace_tokens(desc)).alias("pos", "url"))
    links = tokens.where(F.col("url").contains("://") | F.col("url").startswith("www."))
    return links.select("id", F.col("pos").cast("int"), "url", text.url_host(F.col("url")).alias("host"),
                        text.url_path(F.col("url")).alias("path"),
                        text.url_parameter(F.col("url"), parameter).alias(parameter))


def stored_document_drift(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Videos stored more than once: first copy (smallest id) against the
    latest (greatest fetched_at, id): copies, view change, title change.
    Both ends come from one map-side aggregate."""
    doc = F.from_json("payload", "snippet STRUCT<title: STRING>, statistics STRUCT<viewCount: STRING>")
    rows = spread(raw.where(F.col("source") == source)).select(
        "external_id", "id", "fetched_at", doc.alias("d"))
    rows = rows.select("external_id", "id", "fetched_at", F.col("d.snippet.title").alias("title"),
                       payload.try_bigint(F.col("d.statistics.viewCount")).alias("views"))
    per_key = rows.groupBy("external_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("fetched_at", "views", "title"), "id").alias("first"),
        F.max(F.struct("fetched_at", "id", "views", "title")).alias("latest"))
    return per_key.where(F.col("copies") >= 2).select(
        "external_id", "copies", F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("latest.fetched_at").alias("latest_fetched_at"),
        (F.col("latest.views") - F.col("first.views")).alias("view_change"),
        (~F.col("first.title").eqNullSafe(F.col("latest.title"))).alias("title_changed"))
