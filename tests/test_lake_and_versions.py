"""Lake jobs on real folders, and tables that are replaced in one step."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsight.plans import ingest, maintenance
from reelsight.sources import lake, tables as T, versions

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_lake_jobs_read_a_folder_of_files(spark, tmp_path):
    """Made-up files: two documents, one cut off, one that isn't text, and odd names."""
    files = {"raw/youtube/dt=2026-01-01/page 1+2%.json": '{\n "id": "a",\n "snippet": {"defaultAudioLanguage": "fr"}\n}'.encode(),
             "raw/youtube/dt=2026-01-01/page_2.json": b'{"id": {"videoId": "b"}}', "raw/youtube/cut.json": b'{"id": "c", ',
             "raw/youtube/image.json": b"\xff\xfe\x00", "archive/old.json": b"{}"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    for folder in (str(tmp_path), f"file://{tmp_path}/"):
        assert {r.key: r.size for r in lake.lake_listing(spark, folder).collect()} == {k: len(v) for k, v in files.items()}
        scanned = {r.key: (r.parsable, r.video_id, r.audio_language) for r in
                   maintenance.raw_lake_scan(lake.lake_documents(spark, folder)).collect()}
        assert scanned == {k: (False, None, None) for k in files if k.startswith("raw")} | {
            "raw/youtube/dt=2026-01-01/page 1+2%.json": (True, "a", "fr"), "raw/youtube/dt=2026-01-01/page_2.json": (True, "b", None)}
    children = maintenance.lake_inventory(lake.lake_listing(spark, str(tmp_path)), recursive=False)
    assert {(r.key, r.size, r.is_prefix) for r in children.collect()} == {
        ("raw/youtube/dt=2026-01-01/", sum(len(v) for k, v in files.items() if "dt=" in k), True), ("raw/youtube/cut.json", 12, False),
        ("raw/youtube/image.json", 3, False)}


def test_the_lake_of_an_ingest_can_be_scanned(spark, data_dir, tmp_path):
    root, base = f"{data_dir}/sf0.001", str(tmp_path)
    landed, stored = T.api_pages(spark, root), T.raw_content(spark, root)
    # Nothing is stored yet but one recent video, which the run skips unjudged.
    first = ingest.relevant_documents(landed, ingest.INGEST_PAGES).where("is_relevant").first()["video_id"]
    recent = stored.limit(1).withColumns({"source": F.lit("youtube"), "external_id": F.lit(first), "fetched_at": F.lit(AS_OF)})
    added, report = ingest.ingest_run(landed, recent, f"{base}/raw", f"{base}/lake", f"{base}/staging", fetched_at=AS_OF, skip_recent_days=7)
    ids = {r.external_id for r in added.collect()}
    full = ingest.relevant_documents(landed, ingest.INGEST_PAGES)
    assert report["funnel"]["total"] == full.count() - 1
    assert ids == {r.video_id for r in full.where("is_relevant").collect()} - {first}
    scanned = maintenance.raw_lake_scan(lake.lake_documents(spark, f"{base}/lake"), prefix="source=youtube/").collect()
    assert len(scanned) == len(ids) and {r.video_id for r in scanned} == ids
    days = maintenance.lake_inventory(lake.lake_listing(spark, f"{base}/lake"), "source=youtube/", recursive=False).collect()
    assert [r.key for r in days] == ["source=youtube/dt=2026-12-01/"]


def test_verdicts_say_what_they_rest_on(spark):
    docs = spark.createDataFrame([("a", '{"snippet": {"title": "The game", "description": ""}}'), ("b", '{"snippet": {}}'),
                                  ("c", '{"snippet": '), ("d", None)], "video_id string, doc string")
    found = {r.video_id: (r.title_length, r.has_description, r.error, r.is_relevant) for r in ingest.judge(docs).collect()}
    bad = (0, False, "not a JSON object", False)
    assert found == {"a": (8, True, None, found["a"][3]), "b": (0, False, None, False), "c": bad, "d": bad}
    assert ingest.judge(docs).where(F.size("topics") != F.col("topic_count")).isEmpty()


def test_a_table_is_replaced_in_one_step(spark, tmp_path):
    path = str(tmp_path / "table")
    versions.publish(spark.range(5), path)
    other = spark.newSession()
    reading = versions.read_current(other, path)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        versions.publish(broken, path)
    assert versions.read_current(other, path).count() == 5
    versions.publish(spark.range(7), path)
    assert versions.read_current(other, path).count() == 7 and reading.count() == 5
