"""The competitors' uploads, and channels that resemble the competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.functions import payload
from reelsight.operators.dedup import top_row_per_key
from reelsight.plans.pages import body_keys, normalize_handle, page_items, resolve_handles, trim_white_space


def competitor_catalogue(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Per seed handle, the ids of its uploads and their latest details, both in the order of the ids.

    Handles without a channel or without uploads have empty lists."""
    items = lambda kind: page_items(pages.where((F.col("kind") == kind) & body_keys(F.col("body")).isNotNull()))
    handles = resolve_handles(seeds, pages)
    uploads = items("playlistItems").select(
        F.lower(normalize_handle(F.col("request"))).alias("_request"),
        F.get_json_object("item", "$.contentDetails.videoId").alias("video_id")).where("video_id <> ''").distinct()
    details = items("videos").withColumn("video_id", payload.video_id(F.get_json_object("item", "$.id"))).where("video_id <> ''")
    details = top_row_per_key(details, ["video_id"], [F.col(name).desc() for name in
                                                      ("landed_at", "request_ord", "page_no", "item_pos", "item")])
    found = uploads.join(details.select("video_id", "item"), "video_id").groupBy("_request").agg(
        F.array_sort(F.collect_list(F.struct("video_id", "item"))).alias("uploads"))
    known = F.col("channel_id").isNotNull() & F.col("uploads").isNotNull()
    column = lambda name: F.when(known, F.col(f"uploads.{name}")).otherwise(F.array().cast("array<string>"))
    return handles.join(found, F.lower("handle") == F.col("_request"), "left").select(
        "handle", "channel_id", column("video_id").alias("video_ids"), column("item").alias("documents"))


def tag_profiles(staged: DataFrame) -> DataFrame:
    """``channel_id, tag, videos``: how many of a channel's videos carry each tag. The row without a tag counts all."""
    tags = F.array_distinct(F.transform("tags", lambda tag: F.lower(trim_white_space(tag))))
    tags = F.filter(tags, lambda tag: tag.isNotNull() & (tag != ""))
    rows = staged.where("channel_id is not null").select(
        "channel_id", F.explode(F.concat(tags, F.array(F.lit(None).cast("string")))).alias("tag"))
    return rows.groupBy("channel_id", "tag").agg(F.count("*").alias("videos"))


def competitor_suggestions(profiles: DataFrame, seed_channels: DataFrame) -> DataFrame:
    """Channels that share a tag with a seed channel: their greatest cosine similarity with one, and which.

    Only the seeds' tags are compared, so the pairs made are channels times seeds at most."""
    seeds = seed_channels.where("channel_id is not null").select("channel_id").distinct()
    tagged = profiles.where("tag is not null")
    lengths = tagged.groupBy("channel_id").agg(F.sqrt(F.sum(F.col("videos") * F.col("videos"))).alias("length"))
    of_seeds = tagged.join(seeds, "channel_id").select(F.col("channel_id").alias("seed"), "tag", F.col("videos").alias("seed_videos"))
    shared = tagged.join(seeds, "channel_id", "left_anti").join(of_seeds, "tag").groupBy("channel_id", "seed").agg(
        F.sum(F.col("videos") * F.col("seed_videos")).alias("product"))
    similar = (shared.join(lengths, "channel_id")
               .join(lengths.select(F.col("channel_id").alias("seed"), F.col("length").alias("seed_length")), "seed")
               .withColumn("similarity", F.col("product") / (F.col("length") * F.col("seed_length"))))
    best = similar.groupBy("channel_id").agg(F.max("similarity").alias("similarity"), F.max_by("seed", "similarity").alias("nearest_seed"))
    return profiles.where("tag is null").select("channel_id", "videos").join(best, "channel_id")
