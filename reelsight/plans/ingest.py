"""Replay of landed API pages into the raw table.

Discovery (search, channel uploads, chart), hydration from video-detail
pages, channel enrichment, a priority merge, the relevance filter and an
insert of keys not stored yet.  Each step is a join or a grouping, so a run
over many landed pages is one Spark plan.  The new rows are staged once under
the shared folder and then appended to both sinks, so both get the same set.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import payload
from reelsight.operators.dedup import first_seen, top_row_per_key
from reelsight.plans.maintenance import add_json_key, channel_metadata, meta_json
from reelsight.plans.pages import body_keys, discovered_ids, latest_channels, page_items, usable_pages
from reelsight.plans.relevance import filter_funnel, verdicts
from reelsight.plans.staging import as_of_literal
from reelsight.sources import sinks

# Pages per request that one ingest reads.
INGEST_PAGES = 2
PROGRAM_PRIORITY = {"keywords": 0, "competitors": 1, "trending": 2}


def within(found: DataFrame, max_pages: int | None) -> DataFrame:
    """Rows found on the first ``max_pages`` pages of a request; all rows without a cap."""
    return found if max_pages is None else found.where(F.col("page_no") <= max_pages)


def program_candidates(pages: DataFrame, program: str, max_pages: int | None = None) -> DataFrame:
    """Ids one discovery program found within the page cap, first seen wins
    (by request order, page, item position), with where they were found.
    For the chart the request (a region code) is upper-cased."""
    found = within(discovered_ids(pages), max_pages).where(F.col("program") == program)
    firsts = first_seen(found, "video_id", [F.col("landed_at"), F.col("request_ord"), F.col("page_no"),
                                            F.col("item_pos")])
    request = F.upper(F.trim("request")) if program == "trending" else F.col("request")
    return firsts.select("video_id", request.alias("request"), "request_ord", "page_no", "item_pos", "landed_at")


def hydrate(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Search and upload ids with their full documents from the detail pages;
    ids without details vanish."""
    found = within(discovered_ids(pages), max_pages).where(F.col("program") != "trending")
    ids = found.select("video_id").distinct()
    return ids.join(video_details(pages), "video_id")


def video_details(pages: DataFrame) -> DataFrame:
    """Latest-landed document per video id from video-detail pages."""
    items = page_items(usable_pages(pages).where(F.col("kind") == "videos"))
    docs = items.select(payload.video_id(F.get_json_object("item", "$.id")).alias("video_id"),
                        "item", "landed_at", "request_ord", "page_no", "item_pos").where(F.col("video_id") != "")
    return top_row_per_key(docs, ["video_id"], [F.col("landed_at").desc(), F.col("request_ord").desc(),
                                               F.col("page_no").desc(), F.col("item_pos").desc()]) \
        .select("video_id", F.col("item").alias("doc"))


def candidates(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Discovered ids within the page cap, each with its document: hydrated
    details for search and upload ids (unknown ids vanish), the chart item
    itself for trending."""
    found = within(discovered_ids(pages), max_pages)
    details = video_details(pages)
    hydrated = found.where(F.col("program") != "trending").join(details, "video_id")
    chart = found.where(F.col("program") == "trending").withColumn("doc", F.col("item"))
    cols = ["program", "video_id", "landed_at", "request_ord", "page_no", "item_pos", "doc"]
    return hydrated.select(*cols).unionByName(chart.select(*cols))


def merge_programs(cands: DataFrame) -> DataFrame:
    """One document per id: keywords before competitors before trending, the
    earliest (landed_at, request_ord, page_no, item_pos) within a program;
    ``trending`` is true when any chart item had the id."""
    prio = F.create_map(*[F.lit(x) for kv in PROGRAM_PRIORITY.items() for x in kv])
    ranked = cands.withColumn("__prio", prio[F.col("program")])
    chart_ids = cands.where(F.col("program") == "trending").select("video_id").distinct() \
        .withColumn("trending", F.lit(True))
    merged = first_seen(ranked, "video_id", [F.col("__prio"), F.col("landed_at"), F.col("request_ord"),
                                             F.col("page_no"), F.col("item_pos")])
    return merged.join(chart_ids, "video_id", "left").select(
        "video_id", "program", "doc", F.coalesce(F.col("trending"), F.lit(False)).alias("trending"))


def attach_channel_stats(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``_channel_metadata`` from the latest channel details by the
    document's channel id; unmatched documents stay unchanged."""
    meta = channel_metadata(latest_channels(pages))
    keyed = docs.withColumn("channel_id", F.get_json_object("doc", "$.snippet.channelId"))
    joined = keyed.join(meta, "channel_id", "left")
    return joined.withColumn(
        "doc", F.when(F.col("meta").isNotNull(), add_json_key(F.col("doc"), "_channel_metadata", meta_json(F.col("meta"))))
        .otherwise(F.col("doc"))).drop("meta", "channel_id")


def judge(docs: DataFrame, allowed_languages: Sequence[str] = rules.ALLOWED_LANGUAGES,
          allowed_categories: Sequence[str] = rules.ALLOWED_CATEGORIES,
          denied_categories: Sequence[str] = rules.DENIED_CATEGORIES) -> DataFrame:
    """Relevance verdicts on the non-localized snippet of each document. One that can't be read
    isn't relevant, and ``error`` says why; it is NULL for all others."""
    sn = F.from_json("doc", "snippet STRUCT<title: STRING, description: STRING, categoryId: STRING, "
                            "defaultAudioLanguage: STRING>")["snippet"]
    unreadable = F.when(body_keys(F.col("doc")).isNull(), F.lit("not a JSON object"))
    with_sn = docs.withColumns({"__s": sn, "error": unreadable})
    return verdicts(with_sn, F.col("__s.title"), F.col("__s.description"), F.col("__s.categoryId"),
                    F.col("__s.defaultAudioLanguage"), allowed_languages, allowed_categories, denied_categories)


def filter_metadata(filtered_at: Column) -> Column:
    return F.struct(
        F.col("language").alias("detected_language"), F.col("category_name"),
        F.col("topics").alias("detected_topics"), F.col("__s.defaultAudioLanguage").alias("default_audio_language"),
        F.col("audio_ok").alias("audio_language_ok"), filtered_at.alias("filtered_at"))


def recent_keys(stored: DataFrame, as_of: dt.datetime, days: int, source: str = "youtube") -> DataFrame:
    """``external_id`` of stored rows fetched in the ``days`` days before ``as_of``."""
    since = as_of_literal(as_of) - F.make_dt_interval(days=F.lit(days))
    return stored.where((F.col("source") == source) & (F.col("fetched_at") >= since)).select("external_id").distinct()


def relevant_documents(pages: DataFrame, max_pages: int | None = None, skip: DataFrame | None = None, **rule_args) -> DataFrame:
    """Merged, enriched and judged documents (all of them, with verdicts), but for the keys in ``skip``."""
    merged = merge_programs(candidates(pages, max_pages))
    if skip is not None:
        merged = merged.join(skip, F.col("video_id") == skip["external_id"], "left_anti")
    return judge(attach_channel_stats(merged, pages), **rule_args)


def new_documents(judged: DataFrame, stored: DataFrame, fetched_at: dt.datetime, source: str = "youtube") -> DataFrame:
    """Relevant judged documents whose key is not stored yet, as raw-table
    rows with ``_filter_metadata`` and the trending flag spliced into the
    payload."""
    stamp = F.lit(fetched_at.astimezone(dt.timezone.utc).isoformat())
    kept = judged.where(F.col("is_relevant"))
    with_meta = kept.withColumn("doc", add_json_key(F.col("doc"), "_filter_metadata",
                                                    F.to_json(filter_metadata(stamp), {"ignoreNullFields": "false"})))
    with_meta = with_meta.withColumn("doc", F.when(
        F.col("trending"), add_json_key(F.col("doc"), "_source_flags", F.lit('{"youtube_trending": true}')))
        .otherwise(F.col("doc")))
    rows = with_meta.select(F.lit(source).alias("source"), F.col("video_id").alias("external_id"),
                            F.col("doc").alias("payload"), "program", F.col("trending").alias("yt_trending_seen"),
                            "category_name", F.col("topics").alias("detected_topics"))
    stored_keys = stored.where(F.col("source") == source).select("source", "external_id")
    return sinks.new_rows(rows, stored_keys, ["source", "external_id"])


def plan_ingest(pages: DataFrame, stored: DataFrame, fetched_at: dt.datetime, max_pages: int = INGEST_PAGES,
                source: str = "youtube", **rule_args) -> DataFrame:
    """New relevant documents not stored yet (the whole plan, unstaged)."""
    return new_documents(relevant_documents(pages, max_pages, **rule_args), stored, fetched_at, source)


def ingest_run(pages: DataFrame, stored: DataFrame, raw_table_path: str, lake_path: str, staging_root: str,
               fetched_at: dt.datetime | None = None, max_pages: int = INGEST_PAGES, source: str = "youtube",
               skip_recent_days: int | None = None, **rule_args) -> tuple[DataFrame, dict]:
    """Run one ingest. Videos that were stored in the last ``skip_recent_days`` days are neither judged nor counted.

    The judged documents are written once under ``staging_root`` (cutting the
    lineage of the page parsing and joins); the new rows are derived from
    them, staged too, and only then appended to the raw table and the raw
    lake, so both sinks receive the same set even though the first append
    changes what is stored.  Keys that ``raw_table_path`` already holds count as
    stored, so a repeated run adds nothing.  Returns the stored rows and a report: fetched,
    after-filter and inserted counts per program, the filter funnel, and five
    sample keys."""
    fetched_at = fetched_at or dt.datetime.now(dt.timezone.utc)
    spark = pages.sparkSession
    run = f"{staging_root.rstrip('/')}/ingest-{uuid.uuid4().hex[:12]}"
    judged_cols = ["video_id", "program", "doc", "trending", "language", "category_name", "topics", "titled",
                   "audio_ok", "language_ok", "category_ok", "topics_ok", "is_relevant", "__s"]
    skip = None if skip_recent_days is None else recent_keys(stored, fetched_at, skip_recent_days, source)
    relevant_documents(pages, max_pages, skip, **rule_args).select(*judged_cols).write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")

    stored = sinks.with_appended(stored, raw_table_path)
    delta = new_documents(judged, stored, fetched_at, source)
    stamp = F.lit(fetched_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    sinks.with_insert_ids(delta, stored, stamp).write.parquet(f"{run}/new")
    staged = spark.read.parquet(f"{run}/new")
    sinks.append_raw(staged, raw_table_path)
    sinks.write_raw_lake(staged, lake_path)

    fetched = judged.groupBy("program").agg(F.count(F.lit(1)).alias("fetched"),
                                             F.count_if(F.col("is_relevant")).alias("after_filter"))
    inserted = staged.groupBy("program").agg(F.count(F.lit(1)).alias("inserted"))
    per_program = fetched.join(inserted, "program", "left").fillna(0, ["inserted"])
    programs = [r.asDict() for r in per_program.orderBy("program").collect()]
    report = {
        "per_program": programs,
        "funnel": filter_funnel(judged).first().asDict(),
        "inserted": int(sum(p["inserted"] for p in programs)),
        "sample_keys": [r["external_id"] for r in staged.orderBy("external_id").limit(5).collect()],
    }
    return staged.select("external_id", "program", "yt_trending_seen", "category_name", "detected_topics"), report
