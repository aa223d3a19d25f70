"""Landed API pages: classification, item extraction, seeds and handle
resolution, and the discovery reports built on them.

A page body is JSON text ``{nextPageToken, items[]}``.  Pages are tiny in
number but items are many, so every job explodes items with ``posexplode``
(keeping the item's position) and works on item rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions import payload

PAGE_COLUMNS = ["run_id", "program", "kind", "request", "request_ord", "page_no", "landed_at", "body"]
QUARANTINE_REASONS = ("unparsable", "error", "duplicate", "ok")
WHITE_SPACE_TRIM = r"(?U)^\s+|\s+$"


def body_keys(body: Column) -> Column:
    """Top-level keys of a JSON object body; NULL when the body is not one.

    The key reader stops at the closing brace, so the text is also read as the only item of an array. A text that
    closes this array itself has as many items with another one after it, and a whole text has one more."""
    items = [F.json_array_length(F.concat(F.lit("["), body, F.lit(end))) for end in ("]", ", 1]")]
    whole = (items[0] == 1) & (items[1] == 2)
    return F.when(whole, F.json_object_keys(body))


def is_usable(body: Column) -> Column:
    """A JSON object without a top-level ``error`` field."""
    keys = body_keys(body)
    return keys.isNotNull() & ~F.array_contains(keys, "error")


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages that parse as JSON objects and are not error bodies."""
    return pages.where(is_usable(F.col("body")))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of each page: the page envelope, ``item_pos``
    (0-based) and ``item`` (the item's JSON text)."""
    items = F.from_json("body", "items ARRAY<STRING>")["items"]
    exploded = pages.select(*[c for c in pages.columns if c != "body"], F.posexplode(items).alias("item_pos", "item"))
    return exploded.where(F.col("item").isNotNull())


def classify_pages(pages: DataFrame) -> DataFrame:
    """Every page with ``reason``: unparsable, error, duplicate (each copy
    after the first of rows equal in all columns) or ok.

    Copies are counted with one aggregate over all columns, so a page retried
    many times collapses map-side; the copies are then regenerated for the
    duplicate rows."""
    keys = body_keys(F.col("body"))
    grouped = pages.groupBy(*PAGE_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    base = (F.when(keys.isNull(), F.lit("unparsable"))
            .when(F.array_contains(keys, "error"), F.lit("error")))
    return grouped.select(
        *PAGE_COLUMNS,
        F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"),
        base.alias("__base")).select(
        *PAGE_COLUMNS,
        F.coalesce(F.col("__base"), F.when(F.col("__copy") > 1, F.lit("duplicate")).otherwise(F.lit("ok")))
        .alias("reason"))


def reason_counts(classified: DataFrame) -> DataFrame:
    """Row count per reason, reasons with no rows included."""
    spark = classified.sparkSession
    reasons = spark.createDataFrame([(r,) for r in QUARANTINE_REASONS], "reason STRING")
    counts = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("pages"))
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"))


def quarantine_pages(pages: DataFrame, quarantine_path: str, clean_path: str) -> DataFrame:
    """Write non-ok pages with their reason to the quarantine table and ok
    pages to the clean landing table; return the count per reason."""
    classified = pages.transform(classify_pages)
    classified.where(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine_path)
    classified.where(F.col("reason") == "ok").drop("reason").write.mode("overwrite").parquet(clean_path)
    spark = pages.sparkSession
    written = spark.read.parquet(quarantine_path).select("reason").unionByName(
        spark.read.parquet(clean_path).select(F.lit("ok").alias("reason")))
    return reason_counts(written)


# --- discovered ids ------------------------------------------------------------

def search_video_ids() -> Column:
    """``id.videoId`` of a search item (channel results have none)."""
    return F.get_json_object("item", "$.id.videoId")


def discovered_ids(pages: DataFrame) -> DataFrame:
    """``(program, video_id, request, request_ord, page_no, item_pos, landed_at)``
    for every discovered id: keywords from search items, competitors from
    playlist items, trending from chart items.  Empty ids are dropped."""
    items = page_items(usable_pages(pages))
    vid = (F.when((F.col("program") == "keywords") & (F.col("kind") == "search"),
                  F.get_json_object("item", "$.id.videoId"))
           .when((F.col("program") == "competitors") & (F.col("kind") == "playlistItems"),
                 F.get_json_object("item", "$.contentDetails.videoId"))
           .when((F.col("program") == "trending") & (F.col("kind") == "chart"),
                 payload.video_id(F.get_json_object("item", "$.id"))))
    return (items.select("program", vid.alias("video_id"), "request", "request_ord", "page_no", "item_pos",
                         "landed_at", "run_id", "item")
            .where(F.col("video_id").isNotNull() & (F.col("video_id") != "")))


def program_overlap(pages: DataFrame) -> DataFrame:
    """Distinct ids per combination of programs that found them."""
    per_id = (discovered_ids(pages).select("video_id", "program").distinct()
              .groupBy("video_id").agg(F.array_join(F.array_sort(F.collect_set("program")), "+").alias("programs")))
    return per_id.groupBy("programs").agg(F.count(F.lit(1)).alias("videos"))


def detail_ids(pages: DataFrame) -> DataFrame:
    """Distinct ids of items on parsable video-detail pages."""
    items = page_items(usable_pages(pages).where(F.col("kind") == "videos"))
    return items.select(payload.video_id(F.get_json_object("item", "$.id")).alias("video_id")) \
        .where(F.col("video_id") != "").distinct()


def keyword_yield(pages: DataFrame, raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Per search term: distinct ids found, how many had details, and how many
    of those are not stored yet."""
    parsable = pages.where((F.col("program") == "keywords") & (F.col("kind") == "search") & body_keys(F.col("body")).isNotNull())
    terms = parsable.select(F.col("request").alias("term")).distinct()
    search = usable_pages(parsable)
    found = (page_items(search).select(F.col("request").alias("term"), search_video_ids().alias("video_id"))
             .where(F.col("video_id").isNotNull() & (F.col("video_id") != "")).distinct())
    hydrated = detail_ids(pages).withColumn("__h", F.lit(True))
    stored = raw.where(F.col("source") == source).select(F.col("external_id").alias("video_id")).distinct() \
        .withColumn("__s", F.lit(True))
    flags = found.join(hydrated, "video_id", "left").join(stored, "video_id", "left")
    counts = flags.groupBy("term").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("__h").isNotNull()).alias("hydrated"),
        F.count_if(F.col("__h").isNotNull() & F.col("__s").isNull()).alias("new"))
    return terms.join(counts, "term", "left").select(
        "term", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("found", "hydrated", "new")])


# --- seeds and handles ----------------------------------------------------------

def trim_white_space(col: Column) -> Column:
    return F.regexp_replace(col, WHITE_SPACE_TRIM, "")


def with_stored_order(df: DataFrame, name: str = "ord") -> DataFrame:
    """0-based position of each row in the table's stored order."""
    w = Window.orderBy(F.monotonically_increasing_id())
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def seed_lists(seeds: DataFrame, terms: DataFrame) -> DataFrame:
    """Competitor handles and search terms as ordered lists, trimmed, blanks
    dropped, repeats and case kept.  Seed files are small fixed lists, so the
    global order over the handle file is a single small task."""
    handles = with_stored_order(seeds.select("channel_handle")).select(
        F.lit("handle").alias("kind"), "ord", trim_white_space(F.col("channel_handle")).alias("value"))
    words = terms.select(F.lit("term").alias("kind"), F.col("term_ord").cast("int").alias("ord"),
                         trim_white_space(F.col("term")).alias("value"))
    both = handles.unionByName(words)
    return both.where(F.col("value").isNotNull() & (F.col("value") != ""))


def normalize_handle(col: Column) -> Column:
    """Trim, drop every leading '@', add exactly one."""
    return F.concat(F.lit("@"), F.regexp_replace(trim_white_space(col), r"^@+", ""))


def channel_items(pages: DataFrame) -> DataFrame:
    """Channel resources from parsable channel-detail pages, with landing time."""
    items = page_items(usable_pages(pages).where(F.col("kind") == "channels"))
    return items.select("landed_at", "item_pos", "page_no", "request_ord",
                        F.from_json("item", payload.CHANNEL_SCHEMA).alias("c"), "item") \
        .where(F.col("c.id").isNotNull())


def latest_channels(pages: DataFrame) -> DataFrame:
    """One row per channel id: the item from the latest-landed page."""
    from reelsight.operators.dedup import top_row_per_key

    ch = channel_items(pages).select(F.col("c.id").alias("channel_id"), "c", "landed_at", "request_ord",
                                     "page_no", "item_pos")
    return top_row_per_key(ch, ["channel_id"], [F.col("landed_at").desc(), F.col("request_ord").desc(),
                                               F.col("page_no").desc(), F.col("item_pos").desc()])


def resolve_handles(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Each distinct normalised seed handle (ignoring case; the first in stored
    order is shown) with the smallest matching channel id, NULL if none."""
    handles = with_stored_order(seeds.select("channel_handle"), "__ord").where(
        F.col("channel_handle").isNotNull() & (trim_white_space(F.col("channel_handle")) != ""))
    handles = handles.select(normalize_handle(F.col("channel_handle")).alias("handle"), "__ord") \
        .withColumn("__key", F.lower("handle"))
    firsts = handles.groupBy("__key").agg(F.min_by("handle", "__ord").alias("handle"))
    channels = (channel_items(pages).where(F.col("c.snippet.customUrl").isNotNull())
                .select(F.lower(normalize_handle(F.col("c.snippet.customUrl"))).alias("__key"),
                        F.col("c.id").alias("channel_id"))
                .groupBy("__key").agg(F.min("channel_id").alias("channel_id")))
    return firsts.join(channels, "__key", "left").select("handle", "channel_id")
