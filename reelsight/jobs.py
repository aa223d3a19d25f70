"""Runnable jobs: each takes a session and the folder holding the stored
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that publish something (tables, lake files, checkpoints) write under a
fresh folder inside the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, so every run is independent and repeatable.
"""

from __future__ import annotations

import datetime as dt
import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import metrics
from reelsight.operators import quality, reshape
from reelsight.operators.dedup import top_row_per_key
from reelsight.plans import (competitors, export, features, forecast, history, inference, ingest, maintenance, pages, relevance, reports,
                             snapshots, staging, suite, topic_model, trends)
from reelsight.session import DEFAULT_CONF, scratch_path, stored
from reelsight.sources import tables as T
from reelsight.sources import versions
from reelsight.streaming import ingest as stream_ing
from reelsight.streaming import snapshots as stream_snap

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


# UTC, as all stored timestamps are. One video can own a large share of all snapshots, so Spark has to split a hot
# key's join even where that costs a further shuffle.
JOB_CONF = ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
            "spark.sql.adaptive.forceOptimizeSkewedJoin")


def job(fn):
    """Mark a job: the settings in ``JOB_CONF`` hold before its plan is built, whatever session the caller brings."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str) -> DataFrame:
        for key in JOB_CONF:
            spark.conf.set(key, DEFAULT_CONF[key])
        return fn(spark, root)

    return run


def _store_report(spark: SparkSession, report: dict, path: str) -> None:
    """Keep the counts of a job beside its output, as one line of JSON."""
    spark.createDataFrame([(json.dumps(report),)], "value string").write.text(path)


PROGRAMS = ("keywords", "competitors", "trending")
PAGE_KINDS = ("search", "channels", "playlistItems", "chart", "videos")


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return features.engagement_features(T.raw_content(spark, root), AS_OF)


# --- staging, mart and trend reports ------------------------------------------

@job
def stage_videos(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows; published as the ``stg_youtube`` view.  Parse failures
    are available from :func:`reelsight.plans.staging.parse_issues`."""
    return staging.publish_staging(staging.stage_videos(T.raw_content(spark, root), AS_OF))


@job
def staging_parse_issues(spark: SparkSession, root: str) -> DataFrame:
    """Stored first-write rows whose counters or publish time did not parse,
    one row per bad field: the staging job's data-repair worklist."""
    return staging.parse_issues(T.raw_content(spark, root))


@job
def engagement_features(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the mart in a fresh folder, publish it, and store the results of its checks beside it."""
    path = scratch_path(spark, "mart")
    mart = features.publish_mart(_mart(spark, root), path)
    suite.run_checks({suite.MART: mart}, f"{path}-violations").write.parquet(f"{path}-checks")
    return mart


@job
def trending_videos(spark: SparkSession, root: str) -> DataFrame:
    return features.trending_videos(_mart(spark, root))


@job
def trending_top_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.trending_top_per_category(_mart(spark, root))


@job
def channel_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_leaderboard(_mart(spark, root))


@job
def publish_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.publish_heatmap(_mart(spark, root))


@job
def engagement_by_segment(spark: SparkSession, root: str) -> DataFrame:
    mart = _mart(spark, root).select("content_type", "age_bucket", "engagement_ratio_raw", "is_trending", "view_count")
    return reports.engagement_by_segment(stored(mart, "segments"))


@job
def approx_velocity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_velocity_quantiles(_mart(spark, root))


@job
def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.tag_frequency(staging.stage_videos(T.raw_content(spark, root), AS_OF))


@job
def topic_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    raw = T.raw_content(spark, root)
    topics = top_row_per_key(relevance.keyword_topics(raw), ["external_id"], [F.col("id").asc()])
    return reports.topic_daily_volume(staging.stage_videos(raw, AS_OF), topics)


@job
def features_write(spark: SparkSession, root: str) -> DataFrame:
    """Export the mart to a fresh lake folder, all publish days."""
    return export.features_write(_mart(spark, root), scratch_path(spark, "features"))


@job
def dq_suite(spark: SparkSession, root: str) -> DataFrame:
    """Failures of each declared check; staging and mart are built once, and the violating rows are stored."""
    path = scratch_path(spark, "checks")
    raw = T.raw_content(spark, root)
    staging.stage_videos(raw, AS_OF).write.parquet(f"{path}/staging")
    staged = spark.read.parquet(f"{path}/staging")
    mart = features.publish_mart(features.score(features.enrich(staged, AS_OF)), f"{path}/mart")
    return suite.run_checks({suite.RAW: raw, suite.STAGING: staged, suite.MART: mart}, f"{path}/violations")


# --- relevance and labelling ----------------------------------------------------

@job
def relevance_recheck(spark: SparkSession, root: str) -> DataFrame:
    return relevance.relevance_recheck(T.raw_content(spark, root))


@job
def keyword_topics(spark: SparkSession, root: str) -> DataFrame:
    return relevance.keyword_topics(T.raw_content(spark, root))


@job
def language_label(spark: SparkSession, root: str) -> DataFrame:
    return inference.label_documents(T.documents(spark, root))


@job
def topic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Zero-shot scores of each stored video's title + description."""
    sn = F.from_json("payload", "snippet STRUCT<title: STRING, description: STRING>")["snippet"]
    rows = T.spread(T.raw_content(spark, root).where(F.col("source") == "youtube")).select(
        "id", F.concat_ws(" ", F.coalesce(sn["title"], F.lit("")), F.coalesce(sn["description"], F.lit(""))).alias("text"))
    return inference.with_learned_scores(rows, "text", inference.train_topics(rows, "text")).drop("text")


@job
def classify_videos(spark: SparkSession, root: str) -> DataFrame:
    return inference.classify_videos(T.raw_content(spark, root))


@job
def learned_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic of each video that its words beside the lexicon's keywords suggest; the test accuracy lies beside the rows."""
    predicted = topic_model.learned_topics(T.raw_content(spark, root))
    topic_model.topic_accuracy(predicted).write.json(scratch_path(spark, "topic-accuracy"))
    return predicted


@job
def url_parts(spark: SparkSession, root: str) -> DataFrame:
    return reports.url_parts(T.raw_content(spark, root))


@job
def stored_document_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.stored_document_drift(T.raw_content(spark, root))


# --- landed pages ------------------------------------------------------------------

@job
def seed_lists(spark: SparkSession, root: str) -> DataFrame:
    return pages.seed_lists(T.channel_seeds(spark, root), T.search_terms(spark, root))


@job
def resolve_handles(spark: SparkSession, root: str) -> DataFrame:
    return pages.resolve_handles(T.channel_seeds(spark, root), T.api_pages(spark, root))


@job
def program_overlap(spark: SparkSession, root: str) -> DataFrame:
    return pages.program_overlap(T.api_pages(spark, root))


@job
def keyword_yield(spark: SparkSession, root: str) -> DataFrame:
    return pages.keyword_yield(T.api_pages(spark, root), T.raw_content(spark, root))


@job
def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "landing")
    return pages.quarantine_pages(T.api_pages(spark, root), f"{base}/quarantine", f"{base}/clean")


@job
def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Relevance funnel over every merged candidate of the landed pages:
    total, untitled, language / category / topic failures, passed, pass %."""
    return relevance.filter_funnel(ingest.relevant_documents(T.api_pages(spark, root)))


@job
def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per discovery program: candidates fetched, relevant after the filter,
    and new (not yet stored) videos an ingest of the landed pages would add."""
    landed, stored = T.api_pages(spark, root), T.raw_content(spark, root)
    judged = ingest.relevant_documents(landed, max_pages=ingest.INGEST_PAGES)
    fetched = judged.groupBy("program").agg(F.count(F.lit(1)).alias("fetched"),
                                             F.count_if(F.col("is_relevant")).alias("after_filter"))
    new = ingest.new_documents(judged, stored, AS_OF).groupBy("program").agg(F.count(F.lit(1)).alias("new_videos"))
    return fetched.join(new, "program", "left").select(
        "program", "fetched", "after_filter", F.coalesce(F.col("new_videos"), F.lit(0)).alias("new_videos"))


@job
def search_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Video ids found by the search terms first seen wins."""
    return ingest.program_candidates(T.api_pages(spark, root), "keywords")


@job
def channel_upload_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Video ids from the competitors' upload playlists, with the channel each
    seed handle resolves to, first seen wins. Handles without a channel find nothing."""
    landed = T.api_pages(spark, root)
    handles = pages.resolve_handles(T.channel_seeds(spark, root), landed).where("channel_id is not null").select(
        F.lower("handle").alias("__h"), "channel_id").distinct()
    of_handle = F.lower(pages.normalize_handle(F.col("request"))) == F.col("__h")
    found = ingest.program_candidates(landed.join(handles, of_handle, "left_semi"), "competitors")
    return found.join(handles, of_handle).drop("__h")


@job
def trending_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Video ids on the regional charts (regions upper-cased), first seen wins."""
    return ingest.program_candidates(T.api_pages(spark, root), "trending")


@job
def hydrate(spark: SparkSession, root: str) -> DataFrame:
    """Discovered search and upload ids with their latest landed documents."""
    return ingest.hydrate(T.api_pages(spark, root)).select("video_id", F.col("doc").alias("payload"))


@job
def attach_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hydrated documents with ``_channel_metadata`` from the latest channel details."""
    landed = T.api_pages(spark, root)
    docs = ingest.hydrate(landed)
    return ingest.attach_channel_stats(docs, landed).select("video_id", F.col("doc").alias("payload"))


@job
def merge_programs(spark: SparkSession, root: str) -> DataFrame:
    """One candidate per id across programs (keywords, then competitors, then
    trending), with the chart flag OR-ed over all programs."""
    return ingest.merge_programs(ingest.candidates(T.api_pages(spark, root))).select("video_id", "program", "trending")


@job
def relevance_filter(spark: SparkSession, root: str) -> DataFrame:
    """Merged, enriched candidates that pass the relevance rules, with their verdict fields."""
    judged = ingest.relevant_documents(T.api_pages(spark, root))
    return judged.where(F.col("is_relevant")).select("video_id", "program", "trending", "language", "category_name",
                                                     "topics")


@job
def skip_recent(spark: SparkSession, root: str) -> DataFrame:
    """Stored YouTube keys fetched in the 7 days before the as-of time: an
    ingest can skip them."""
    return ingest.recent_keys(T.raw_content(spark, root), AS_OF, 7)


@job
def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """One ingest replay into a fresh raw-table folder and lake folder; the
    stored keys are the existing raw table plus anything already appended."""
    base = scratch_path(spark, "ingest")
    stored = T.raw_content(spark, root)
    out, report = ingest.ingest_run(T.api_pages(spark, root), stored, f"{base}/raw_content_appends",
                                    f"{base}/lake", f"{base}/staging", fetched_at=AS_OF)
    _store_report(spark, report, f"{base}/report")
    return out


# --- snapshots -----------------------------------------------------------------------

@job
def snapshot_append(spark: SparkSession, root: str) -> DataFrame:
    rows = snapshots.snapshot_rows(T.api_pages(spark, root))
    path = scratch_path(spark, "snapshots")
    snapshots.append_snapshots(rows, T.snapshots(spark, root), path)
    return spark.read.parquet(path).select(*snapshots.SNAPSHOT_COLUMNS)


@job
def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_snapshot(T.snapshots(spark, root))


@job
def view_deltas(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.view_deltas(T.snapshots(spark, root), 24)


@job
def video_daily_views(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.video_daily_views(T.snapshots(spark, root), "2026-11-30")


@job
def channel_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.channel_daily_growth(T.snapshots(spark, root), T.raw_content(spark, root))


@job
def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_gaps(T.snapshots(spark, root))


@job
def approx_daily_distinct_videos(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.approx_daily_distinct_videos(T.snapshots(spark, root))


@job
def column_values(spark: SparkSession, root: str) -> DataFrame:
    return reshape.column_values(T.snapshots(spark, root), "external_id", 100)


@job
def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every UTC day from the first snapshot day up to, not including, the last."""
    bounds = T.snapshots(spark, root).agg(F.min(F.to_date("fetched_at")).alias("s"),
                                          F.max(F.to_date("fetched_at")).alias("e"))
    return bounds.select(F.explode(F.sequence("s", "e")).alias("date_day"), "e").where(
        F.col("date_day") < F.col("e")).select("date_day")


@job
def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_keys(T.snapshots(spark, root))


@job
def safe_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.counter_arithmetic(T.snapshots(spark, root))


@job
def width_bucket(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.view_buckets(T.snapshots(spark, root), 0, 1_000_000, 10)


@job
def unpivot(spark: SparkSession, root: str) -> DataFrame:
    return reshape.unpivot(T.snapshots(spark, root), ["id", "external_id", "fetched_at"], ["source"])


# --- maintenance and lake --------------------------------------------------------------

@job
def channels_missing_metadata(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.channels_missing_metadata(T.raw_content(spark, root))


@job
def backfill_channel_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Write the backfilled raw table to a fresh folder, the count beside it; return the updated rows."""
    raw, landed = T.raw_content(spark, root), T.api_pages(spark, root)
    path = scratch_path(spark, "raw_content_backfilled")
    _store_report(spark, {"updated": maintenance.backfill_channel_metadata(raw, landed, path)}, f"{path}-report")
    return maintenance.backfill_updates(raw, landed).drop("new_payload")


@job
def audio_retention(spark: SparkSession, root: str) -> DataFrame:
    objects = T.lake_objects(spark, root)
    path = scratch_path(spark, "lake_retained")
    _store_report(spark, maintenance.audio_retention(objects, path), f"{path}-report")
    return maintenance.audio_candidates(objects)


@job
def raw_lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every raw-lake object under raw/youtube/ with its video id and audio
    language; bodies that are not JSON objects are flagged, not dropped."""
    return maintenance.raw_lake_scan(T.lake_objects(spark, root))


@job
def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.lake_inventory(T.lake_objects(spark, root), "raw/youtube/", True)


@job
def lake_table_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.lake_table_reconcile(T.lake_objects(spark, root), T.raw_content(spark, root))


# --- table utilities ----------------------------------------------------------------------

@job
def pivot(spark: SparkSession, root: str) -> DataFrame:
    return reshape.pivot_counts(T.api_pages(spark, root), "program", "kind", PAGE_KINDS)


@job
def deduplicate(spark: SparkSession, root: str) -> DataFrame:
    return top_row_per_key(T.raw_content(spark, root), ["source", "external_id"],
                           [F.col("fetched_at").desc(), F.col("id").desc()])


@job
def union_relations(spark: SparkSession, root: str) -> DataFrame:
    return reshape.union_relations([(T.RAW_CONTENT, T.raw_content(spark, root)),
                                    (T.SNAPSHOTS, T.snapshots(spark, root))])


def list_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> path for every ``<name>.parquet`` entry under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            out[name[: -len(".parquet")]] = status.getPath().toString()
    return out


@job
def union_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    return reshape.union_by_pattern(spark, list_tables(spark, root), "raw%")


@job
def select_except(spark: SparkSession, root: str) -> DataFrame:
    return reshape.select_except(T.raw_content(spark, root), ["PAYLOAD"], prefix="rc_")


@job
def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return reshape.blank_to_null(T.channel_seeds(spark, root))


# --- data checks ------------------------------------------------------------------------------

@job
def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null(T.snapshots(spark, root), "view_count", ["id", "external_id", "fetched_at"])


@job
def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique(T.raw_content(spark, root), "external_id")


@job
def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_values(T.api_pages(spark, root), "program", PROGRAMS)


@job
def dq_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_range(T.api_pages(spark, root), "page_no", 1, 10).select(
        "run_id", "program", "kind", "request", "page_no")


@job
def dq_not_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_accepted_values(T.raw_content(spark, root), "source", ["reddit", "x"])


@job
def dq_not_empty_string(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_empty_string(T.search_terms(spark, root), "term", True).select("term_ord", "term")


@job
def dq_expression(spark: SparkSession, root: str) -> DataFrame:
    return quality.expression_is_true(T.snapshots(spark, root), F.col("like_count") <= F.col("view_count")).select(
        "id", "like_count", "view_count")


@job
def dq_at_least_one(spark: SparkSession, root: str) -> DataFrame:
    return quality.at_least_one(T.snapshots(spark, root), "view_count", ["external_id"])


@job
def dq_not_constant(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_constant(T.snapshots(spark, root), "view_count", ["external_id"])


@job
def dq_not_null_proportion(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_proportion(T.snapshots(spark, root), "like_count", ["source"], 0.99, 1.0)


@job
def dq_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_combination(T.snapshots(spark, root), ["source", "external_id", "fetched_at"])


@job
def dq_recency(spark: SparkSession, root: str) -> DataFrame:
    return quality.recency(T.raw_content(spark, root), "fetched_at", ["source"], staging.as_of_literal(AS_OF), "1 day")


@job
def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.relationships(T.snapshots(spark, root), "external_id", T.raw_content(spark, root), "external_id",
                                 F.col("source") == "youtube", F.col("source") == "youtube").select("id", "external_id")


@job
def dq_equal_rowcount(spark: SparkSession, root: str) -> DataFrame:
    return quality.equal_rowcount(T.raw_content(spark, root), T.snapshots(spark, root), ["source"])


@job
def dq_fewer_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.fewer_rows_than(T.raw_content(spark, root), T.snapshots(spark, root), ["source"])


@job
def dq_equality(spark: SparkSession, root: str) -> DataFrame:
    a = T.search_terms(spark, root).select(F.col("term").alias("value"))
    b = T.api_pages(spark, root).where(F.col("program") == "keywords").select(F.col("request").alias("value"))
    return quality.equality(a, b, ["value"])


@job
def dq_exclusive_ranges(spark: SparkSession, root: str) -> DataFrame:
    ranges = T.api_pages(spark, root).groupBy("run_id", "program").agg(
        F.min("landed_at").alias("lower_bound"), F.max("landed_at").alias("upper_bound"))
    return quality.mutually_exclusive_ranges(ranges, "lower_bound", "upper_bound", ["run_id"]).select(
        "run_id", "program", "lower_bound", "upper_bound")


@job
def dq_sequential(spark: SparkSession, root: str) -> DataFrame:
    return quality.sequential_values(T.api_pages(spark, root), "page_no", ["run_id", "program", "kind", "request"]) \
        .select("run_id", "program", "kind", "request", "page_no", "previous_page_no")


@job
def dq_cardinality_equality(spark: SparkSession, root: str) -> DataFrame:
    return quality.cardinality_equality(T.raw_content(spark, root), "external_id", T.snapshots(spark, root), "external_id")


# --- streams -------------------------------------------------------------------------------------

@job
def stream_snapshot_append(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-snapshots")
    return stream_snap.stream_snapshot_append(spark, T.table_path(root, T.API_PAGES), T.api_pages(spark, root).schema,
                                              f"{base}/table", f"{base}/checkpoint", stored=T.snapshots(spark, root))


@job
def stream_view_deltas(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-deltas")
    return stream_snap.stream_view_deltas(spark, T.table_path(root, T.SNAPSHOTS), T.snapshots(spark, root).schema,
                                          f"{base}/received", f"{base}/deltas", f"{base}/checkpoint")


@job
def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-ingest")
    return stream_ing.stream_ingest(spark, T.table_path(root, T.API_PAGES), T.api_pages(spark, root).schema,
                                    T.raw_content(spark, root), f"{base}/table", f"{base}/lake", f"{base}/checkpoint")


@job
def stream_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-funnel")
    return stream_ing.stream_filter_funnel(spark, T.table_path(root, T.API_PAGES), T.api_pages(spark, root).schema,
                                           f"{base}/counts", f"{base}/checkpoint")


@job
def snapshot_freshness(spark: SparkSession, root: str, limit_hours: float = 24) -> DataFrame:
    """Per video, the hours since its latest snapshot as of the as-of time, and
    whether that is above the limit. Stored videos that were never polled are
    stale. Tasks keep one row per video before rows are exchanged."""
    as_of = staging.as_of_literal(AS_OF)
    known = (F.col("source") == "youtube") & (F.col("fetched_at") <= as_of)
    polled = T.snapshots(spark, root).where(known).select("external_id", F.col("fetched_at").alias("polled_at"))
    stored = T.raw_content(spark, root).where(known).select("external_id", F.lit(None).cast("timestamp").alias("polled_at"))
    latest = polled.unionByName(stored).groupBy("external_id").agg(F.max("polled_at").alias("last_fetched_at"))
    hours = (F.unix_micros(as_of) - F.unix_micros("last_fetched_at")) / 3.6e9
    return latest.withColumn("hours_since", hours).withColumn(
        "is_stale", F.coalesce(F.col("hours_since") > limit_hours, F.lit(True)))


# --- places --------------------------------------------------------------------------

@job
def haversine(spark: SparkSession, root: str) -> DataFrame:
    """How far from its channel's base each tagged video was recorded. A point
    that is missing or left at 0, 0 gives no distance."""
    places = T.read_table(spark, root, "video_places")
    points = [F.col(c) for c in ("latitude", "longitude", "home_latitude", "home_longitude")]
    unset = ((points[0] == 0) & (points[1] == 0)) | ((points[2] == 0) & (points[3] == 0))
    return places.select("id", "external_id", *[F.when(~unset, metrics.haversine(*points, unit=unit)).alias(f"distance_{unit}")
                                                for unit in ("mi", "km")])


# --- week by week ----------------------------------------------------------------------

def _observations(spark: SparkSession, root: str, columns: list[str], **options) -> DataFrame:
    raw, snaps = T.raw_content(spark, root), T.snapshots(spark, root)
    return stored(trends.weekly_observations(raw, snaps, columns=columns, **options), "observations")


@job
def channel_velocity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Which channels are rising: median views per hour and trending share per channel and week."""
    return trends.channel_velocity_trend(_observations(spark, root, ["channel_id", "views_per_hour", "is_trending"], keep=[]))


@job
def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether videos flagged as trending gained more views in the week after than others."""
    observed = _observations(spark, root, ["video_id", "view_count", "content_type", "age_bucket", "is_trending"])
    gains = trends.observation_gains(observed, T.snapshots(spark, root))
    return trends.trend_backtest(stored(gains, "gains"))


@job
def category_engagement_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each category's median engagement ratio changes from week to week."""
    return trends.category_engagement_drift(T.raw_content(spark, root))


@job
def title_feature_effect(spark: SparkSession, root: str) -> DataFrame:
    """Which title features go with success, within each format."""
    columns = ["content_type", "vph_pct_in_category", "is_trending", *trends.TITLE_FEATURES]
    mart = features.engagement_features(T.raw_content(spark, root), AS_OF, columns)
    return trends.title_feature_effect(stored(mart, "title-features"))


@job
def rising_title_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Two-word phrases that titles use more often than in the four weeks before."""
    return trends.rising_title_phrases(staging.stage_videos(T.raw_content(spark, root), AS_OF))


@job
def view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Views of each video a week after publishing, forecast from its first day; the test error lies beside the rows."""
    videos = stored(forecast.first_day_and_week(T.raw_content(spark, root), T.snapshots(spark, root)), "first-days")
    predicted = forecast.with_forecast(videos)
    forecast.forecast_errors(predicted).write.json(scratch_path(spark, "forecast-errors"))
    return predicted.drop("early_hours")


# --- history ---------------------------------------------------------------------------

@job
def thin_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Replace the snapshot table by all recent snapshots and the last one a day before that; the counts lie beside it."""
    snaps, path = T.snapshots(spark, root), scratch_path(spark, "thinned")
    table = versions.publish(history.thin_snapshots(snaps, AS_OF), path)
    _store_report(spark, {"before": snaps.count(), "after": table.count()}, f"{path}-report")
    return table


@job
def snapshot_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose views grew far faster than the video's usual pace."""
    return history.snapshot_outliers(T.snapshots(spark, root))


@job
def chart_history(spark: SparkSession, root: str) -> DataFrame:
    """How long and how high each video was on each region's charts, with its full document."""
    return history.chart_history(T.api_pages(spark, root), T.raw_content(spark, root))


@job
def channel_history(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every channel over time, as periods."""
    return history.extend_channel_history(T.api_pages(spark, root), scratch_path(spark, "channel-readings"))


# --- competitors and repairs -----------------------------------------------------------

@job
def competitor_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """All uploads of each competitor with their details."""
    return competitors.competitor_catalogue(T.channel_seeds(spark, root), T.api_pages(spark, root))


@job
def competitor_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Channels worth adding to the competitors: those tagged most like them."""
    profiles = competitors.tag_profiles(staging.stage_videos(T.raw_content(spark, root), AS_OF))
    return competitors.competitor_suggestions(stored(profiles, "tag-profiles"), resolve_handles(spark, root))


@job
def restore_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """Append stored videos that only the raw lake still holds to a fresh raw-table folder; the counts lie beside it."""
    base = scratch_path(spark, "restore")
    restored, report = maintenance.restore_from_lake(T.lake_objects(spark, root), T.raw_content(spark, root),
                                                     f"{base}/raw_content_appends", f"{base}/staging")
    _store_report(spark, report, f"{base}/report")
    return restored
