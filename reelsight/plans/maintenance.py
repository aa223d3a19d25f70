"""Repairs and housekeeping of stored data: channel-metadata backfill, audio
retention of the raw lake, lake listings and lake/table reconciliation.

Stored tables are never rewritten in place: a repair reads the current
version and writes a complete new version to another path, which the caller
then publishes (write new, then swap).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelsight.functions import payload
from reelsight.operators.dedup import top_row_per_key
from reelsight.plans.pages import body_keys, latest_channels
from reelsight.plans.relevance import audio_ok
from reelsight.sources.sinks import append_raw, with_appended, with_insert_ids

RAW_PREFIX = "raw/youtube/"
ARCHIVE_PREFIX = "archive/raw/youtube/"


def lacks_key(doc: Column, key: str) -> Column:
    """The JSON object has no such top-level key (a key holding null counts as present)."""
    keys = F.json_object_keys(doc)
    return keys.isNotNull() & ~F.array_contains(keys, key)


def metadata_targets(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Stored rows of ``source`` without ``_channel_metadata`` and with a channel id."""
    rows = raw.where((F.col("source") == source) & lacks_key(F.col("payload"), "_channel_metadata"))
    return rows.withColumn("channel_id", F.get_json_object("payload", "$.snippet.channelId")) \
        .where(F.col("channel_id").isNotNull())


def channels_missing_metadata(raw: DataFrame, limit: int | None = None, source: str = "youtube") -> DataFrame:
    """Distinct channel ids of stored videos lacking channel metadata, with row
    counts; ``limit`` keeps the smallest ids."""
    counted = metadata_targets(raw, source).groupBy("channel_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.orderBy("channel_id").limit(limit) if limit is not None else counted


def channel_metadata(channels: DataFrame) -> DataFrame:
    """``channel_id`` and the ``_channel_metadata`` struct from channel items:
    counts are integers when the text is one, else NULL; the hidden flag is
    copied, NULL when absent."""
    st = F.col("c.statistics")
    return channels.select("channel_id", F.struct(
        F.col("channel_id").alias("channelId"),
        payload.try_bigint(st["subscriberCount"]).alias("subscriberCount"),
        payload.try_bigint(st["videoCount"]).alias("videoCount"),
        payload.try_boolean(st["hiddenSubscriberCount"]).alias("hiddenSubscriberCount"),
    ).alias("meta"))


def add_json_key(doc: Column, key: str, value_json: Column) -> Column:
    """Set the top-level ``key`` in a JSON object's text: in place of its flat value if it has
    one, else before the closing brace; every other byte stays as it was."""
    def in_place(before: str) -> Column:
        found = rf'(?s)^({before})"{key}"\s*:\s*(?:\{{[^{{}}]*\}}|null)'
        rest = F.substr(doc, F.length(F.regexp_extract(doc, found, 0)) + 1)
        return F.concat(F.regexp_extract(doc, found, 1), F.lit(f'"{key}": '), value_json, rest)

    def is_set(text: Column) -> Column:
        wanted = F.concat(F.lit(f'{{"{key}": '), value_json, F.lit("}"))
        return F.get_json_object(text, f"$.{key}").eqNullSafe(F.get_json_object(wanted, f"$.{key}"))

    # A nested object may have the key too, before or after.
    last, first = in_place(".*"), in_place(".*?")
    empty = doc.rlike(r"^\s*\{\s*\}\s*$")
    body = F.regexp_replace(doc, r"\}\s*$", "")
    entry = F.concat(F.lit(f'"{key}": '), value_json, F.lit("}"))
    present = F.coalesce(F.array_contains(F.json_object_keys(doc), key), F.lit(False))
    return F.when(present, F.when(is_set(last), last).otherwise(first)).when(empty, F.concat(F.lit("{"), entry)).otherwise(F.concat(body, F.lit(", "), entry))


def meta_json(meta: Column) -> Column:
    return F.to_json(meta, {"ignoreNullFields": "false"})


def backfill_updates(raw: DataFrame, pages: DataFrame, source: str = "youtube") -> DataFrame:
    """Rows the backfill updates: targets whose channel has landed details,
    with the patched payload in ``new_payload``."""
    details = channel_metadata(latest_channels(pages))
    joined = metadata_targets(raw, source).join(details, "channel_id")
    return joined.select(
        "id", "external_id", "channel_id",
        F.col("meta.subscriberCount").alias("subscriber_count"),
        F.col("meta.videoCount").alias("video_count"),
        F.col("meta.hiddenSubscriberCount").alias("hidden_subscriber_count"),
        add_json_key(F.col("payload"), "_channel_metadata", meta_json(F.col("meta"))).alias("new_payload"))


def backfill_channel_metadata(raw: DataFrame, pages: DataFrame, out_path: str, source: str = "youtube") -> int:
    """Write a new version of the raw table to ``out_path`` with channel metadata
    filled in where the key is absent; return the rows updated.

    One join and one write. Rows that need nothing join on their own id, which
    matches no channel, so they do not meet in one task."""
    details = channel_metadata(latest_channels(pages)).select(F.col("channel_id").alias("__channel"), F.col("meta").alias("__meta"))
    lacking = (F.col("source") == source) & lacks_key(F.col("payload"), "_channel_metadata")
    channel = F.when(lacking, F.get_json_object("payload", "$.snippet.channelId"))
    joined = raw.join(details, F.coalesce(channel, F.concat(F.lit("row "), F.col("id"))) == F.col("__channel"), "left")
    patched = F.when(F.col("__meta").isNotNull(), add_json_key(F.col("payload"), "_channel_metadata", meta_json(F.col("__meta"))))
    updated = Observation()
    (joined.observe(updated, F.count_if(F.col("__meta").isNotNull()).alias("rows"))
     .withColumn("payload", F.coalesce(patched, F.col("payload"))).select(*raw.columns)
     .write.mode("errorifexists").parquet(out_path))
    return updated.get["rows"]


# --- audio retention -------------------------------------------------------------

def archive_key() -> Column:
    """Where an object of the raw lake goes if its audio language is not English, else NULL."""
    lang = F.get_json_object("body", "$.snippet.defaultAudioLanguage")
    moves = F.col("key").startswith(RAW_PREFIX) & body_keys(F.col("body")).isNotNull() & ~audio_ok(lang, empty_ok=True)
    return F.when(moves, F.concat(F.lit(ARCHIVE_PREFIX), F.substring("key", len(RAW_PREFIX) + 1, 1 << 30)))


def audio_candidates(objects: DataFrame) -> DataFrame:
    """Lake objects under ``raw/youtube/`` whose JSON body has a non-English
    audio language: ``key, audio_language, archive_key``.  Bodies that are not
    JSON objects are skipped (they stay)."""
    lang = F.get_json_object("body", "$.snippet.defaultAudioLanguage").alias("audio_language")
    return objects.select("key", lang, archive_key().alias("archive_key")).where("archive_key is not null")


def audio_retention(objects: DataFrame, out_path: str | None = None, dry_run: bool = False) -> dict:
    """Move non-English objects from ``raw/`` to ``archive/raw/``.

    Writes the new lake listing (kept objects unchanged, candidates under their
    archive key) to ``out_path`` unless ``dry_run``.  Returns counts and, for
    a dry run, ten example keys."""
    cands = audio_candidates(objects)
    stats = objects.agg(F.count_if(F.col("key").startswith(RAW_PREFIX)).alias("scanned")).first()
    report = {"scanned": int(stats["scanned"]), "candidates": cands.count()}
    if dry_run:
        report["examples"] = [r["key"] for r in cands.orderBy("key").select("key").limit(10).collect()]
        return report
    if out_path is None:
        raise ValueError("out_path is required unless dry_run")
    objects.withColumn("key", F.coalesce(archive_key(), F.col("key"))).write.mode("errorifexists").parquet(out_path)
    after = objects.sparkSession.read.parquet(out_path)
    report["kept"] = after.where(F.col("key").startswith(RAW_PREFIX)).count()
    report["archived"] = report["candidates"]
    return report


def raw_lake_scan(objects: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Objects under ``prefix``: ``key, parsable, video_id, audio_language``.
    A body that does not parse as a JSON object has ``parsable`` false."""
    rows = objects.where(F.col("key").startswith(prefix))
    parsable = F.coalesce(body_keys(F.col("body")).isNotNull(), F.lit(False))
    return rows.select(
        "key", parsable.alias("parsable"),
        F.when(parsable, payload.video_id(F.get_json_object("body", "$.id"))).alias("video_id"),
        F.when(parsable, F.get_json_object("body", "$.snippet.defaultAudioLanguage")).alias("audio_language"))


# --- restoring lost videos ---------------------------------------------------------

def lost_videos(objects: DataFrame, stored: DataFrame, source: str = "youtube") -> DataFrame:
    """``external_id, fetched_at, key, payload`` of videos that the raw lake holds and ``stored`` lacks.

    A video comes from its earliest object (ties: smallest key). Objects that are
    not one whole JSON object with a video id restore nothing."""
    found = usable_objects(objects).select(video_id_of_body().alias("external_id"), F.col("last_modified").alias("fetched_at"),
                                           "key", F.col("body").alias("payload"))
    known = stored.where(F.col("source") == source).select("external_id").distinct()
    return top_row_per_key(found.join(known, "external_id", "left_anti"), ["external_id"],
                           [F.col("fetched_at").asc(), F.col("key").asc()])


def video_id_of_body() -> Column:
    return payload.video_id(F.get_json_object("body", "$.id"))


def usable_objects(objects: DataFrame) -> DataFrame:
    """Video files of the raw lake that hold one JSON object with a video id."""
    files = objects.where(F.col("key").startswith(RAW_PREFIX) & F.col("key").endswith(".json"))
    return files.where(body_keys(F.col("body")).isNotNull() & (video_id_of_body() != ""))


def restore_from_lake(objects: DataFrame, stored: DataFrame, table_path: str, staging_path: str,
                      source: str = "youtube") -> tuple[DataFrame, dict]:
    """Append the lost videos to the raw table at ``table_path``; return them and the counts.

    Rows that ``table_path`` has from an earlier run count as stored, so a second
    run restores nothing. The rows are staged once and appended from there."""
    known = with_appended(stored, table_path)
    lost = lost_videos(objects, known, source).withColumn("source", F.lit(source))
    with_insert_ids(lost, known, F.col("fetched_at")).write.parquet(staging_path)
    restored = objects.sparkSession.read.parquet(staging_path)
    append_raw(restored, table_path)
    scanned = objects.where(F.col("key").startswith(RAW_PREFIX) & F.col("key").endswith(".json")).count()
    report = {"scanned": scanned, "unusable": scanned - usable_objects(objects).count(), "restored": restored.count()}
    return restored.select("external_id", "fetched_at", "key", "payload"), report


# --- listings ---------------------------------------------------------------------

def lake_inventory(objects: DataFrame, prefix: str = RAW_PREFIX, recursive: bool = True) -> DataFrame:
    """Objects under ``prefix`` (recursive), or its direct children: folders
    marked ``is_prefix`` with summed size and latest time."""
    under = objects.where(F.col("key").startswith(prefix)).select("key", "size", "last_modified")
    if recursive:
        return under.withColumn("is_prefix", F.lit(False))
    rest = F.substring("key", len(prefix) + 1, 1 << 30)
    slash = F.instr(rest, "/")
    child = F.when(slash > 0, F.concat(F.lit(prefix), F.substring(rest, 1, slash))).otherwise(F.col("key"))
    return under.groupBy(child.alias("key"), (slash > 0).alias("is_prefix")).agg(
        F.sum("size").cast("long").alias("size"), F.max("last_modified").alias("last_modified")) \
        .select("key", "size", "last_modified", "is_prefix")


def lake_table_reconcile(objects: DataFrame, raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Video ids present in only one of the raw lake and the raw table."""
    lake = objects.where((F.col("key").startswith(RAW_PREFIX) | F.col("key").startswith(ARCHIVE_PREFIX))
                         & body_keys(F.col("body")).isNotNull())
    lake_ids = (lake.select(payload.video_id(F.get_json_object("body", "$.id")).alias("video_id"))
                .where(F.col("video_id") != "").groupBy("video_id").agg(F.count(F.lit(1)).alias("lake_objects")))
    table_ids = raw.where((F.col("source") == source) & (F.col("external_id") != "")).select(
        F.col("external_id").alias("video_id")).distinct().withColumn("__t", F.lit(True))
    both = lake_ids.join(table_ids, "video_id", "full_outer")
    return both.where(F.col("lake_objects").isNull() | F.col("__t").isNull()).select(
        "video_id",
        F.when(F.col("__t").isNull(), F.lit("lake_only")).otherwise(F.lit("table_only")).alias("side"),
        F.coalesce(F.col("lake_objects"), F.lit(0)).cast("long").alias("lake_objects"))
