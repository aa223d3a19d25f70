"""Jobs that write: ingest replay, backfill, audio retention, feature export
and page quarantine.  Each is run twice where the second run must change
nothing."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from reelsight.plans import export, features, ingest, maintenance, pages
from reelsight.session import shared_dir
from reelsight.sources import tables as T

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_ingest_second_run_inserts_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = fresh(spark, "ingest")
    landed, stored = T.api_pages(spark, root), T.raw_content(spark, root)
    out, report = ingest.ingest_run(landed, stored, f"{base}/raw", f"{base}/lake", f"{base}/staging", fetched_at=AS_OF)
    first = {r["external_id"] for r in out.collect()}
    assert first and report["inserted"] == len(first)
    assert sum(p["inserted"] for p in report["per_program"]) == len(first)
    appended = spark.read.parquet(f"{base}/raw")
    assert {r[0] for r in appended.select("external_id").collect()} == first
    lake_ids = {r[0] for r in spark.read.text(f"{base}/lake").select(F.get_json_object("value", "$.id")).collect()}
    assert lake_ids == first
    stored_now = stored.unionByName(appended)
    again, report2 = ingest.ingest_run(landed, stored_now, f"{base}/raw", f"{base}/lake", f"{base}/staging",
                                       fetched_at=AS_OF)
    assert again.count() == 0 and report2["inserted"] == 0
    # Stored documents carry the verdict metadata, and are not already in the table.
    doc = appended.select(F.get_json_object("payload", "$._filter_metadata.audio_language_ok").alias("a")).collect()
    assert all(r["a"] == "true" for r in doc)
    assert stored.where(F.col("external_id").isin(list(first))).where(F.col("source") == "youtube").count() == 0


def test_backfill_is_idempotent_and_lossless(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw, landed = T.raw_content(spark, root), T.api_pages(spark, root)
    out1 = fresh(spark, "bf1")
    n1 = maintenance.backfill_channel_metadata(raw, landed, out1)
    assert n1 == maintenance.backfill_updates(raw, landed).count() > 0
    patched = spark.read.parquet(out1)
    assert patched.count() == raw.count()
    untouched = raw.join(maintenance.backfill_updates(raw, landed).select("id"), "id", "left_anti")
    assert untouched.exceptAll(patched.join(untouched.select("id"), "id", "left_semi")).count() == 0
    changed = patched.join(maintenance.backfill_updates(raw, landed).select("id"), "id", "left_semi")
    assert changed.where(F.json_object_keys("payload").isNull()).count() == 0
    assert maintenance.backfill_channel_metadata(patched, landed, fresh(spark, "bf2")) == 0


def test_audio_retention_moves_and_counts(spark, data_dir):
    objects = T.lake_objects(spark, f"{data_dir}/sf0.01")
    dry = maintenance.audio_retention(objects, dry_run=True)
    assert dry["candidates"] > 0 and len(dry["examples"]) == min(10, dry["candidates"])
    out = fresh(spark, "lake")
    report = maintenance.audio_retention(objects, out)
    assert report["kept"] + report["archived"] == report["scanned"]
    after = spark.read.parquet(out)
    assert after.count() == objects.count()
    assert maintenance.audio_candidates(after).count() == 0


def test_features_write_replaces_only_requested_days(spark, data_dir):
    mart = features.engagement_features(T.raw_content(spark, f"{data_dir}/sf0.001"), AS_OF)
    base = fresh(spark, "features")
    first = {r["dt"]: r["row_count"] for r in export.features_write(mart, base).collect()}
    again = {r["dt"]: r["row_count"] for r in export.features_write(mart, base).collect()}
    assert first == again and sum(first.values()) == mart.count()
    day = sorted(d for d in first if d != "unknown")[0]
    other = sorted(d for d in first if d != "unknown")[1]
    emptied = export.features_write(mart.where(F.lit(False)), base, days=[day]).collect()
    assert [(r["dt"], r["row_count"]) for r in emptied] in ([], [(day, 0)])
    back = spark.read.option("basePath", base).parquet(base)
    counts = {r["dt"]: r["n"] for r in back.groupBy(F.col("dt").cast("string").alias("dt")).agg(F.count("*").alias("n")).collect()}
    assert counts.get(day, 0) == 0 and counts[other] == first[other]


def test_quarantine_classifies_every_page_once(spark, data_dir):
    landed = T.api_pages(spark, f"{data_dir}/odd")
    base = fresh(spark, "landing")
    counts = {r["reason"]: r["pages"] for r in pages.quarantine_pages(landed, f"{base}/q", f"{base}/c").collect()}
    assert set(counts) == {"unparsable", "error", "duplicate", "ok"}
    assert sum(counts.values()) == landed.count()
    assert spark.read.parquet(f"{base}/c").count() == counts["ok"] == landed.distinct().where(
        pages.is_usable(F.col("body"))).count()
