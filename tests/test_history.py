"""Charts and channel periods against a plain-Python reading of the same pages; thinned snapshots keep the daily series;
outliers and view deltas of a video that holds most rows."""

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelsight import jobs
from reelsight.plans import history
from reelsight.sources import tables as T

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
SNAPSHOTS = "id long, source string, external_id string, fetched_at timestamp, view_count long, like_count long, comment_count long"


def landed(data_dir, folder, kind):
    """Usable pages of a kind with their items, equal rows once."""
    for row in pd.read_parquet(f"{data_dir}/{folder}/api_pages.parquet").drop_duplicates().itertuples():
        try:
            body = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        if row.kind == kind and isinstance(body, dict) and "error" not in body:
            yield row, body.get("items") or []


def integer(value):
    try:
        return int(str(value))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chart_history(spark, data_dir, folder):
    charts, pages = {}, {}
    for row, items in landed(data_dir, folder, "chart"):
        region = None if row.request is None else row.request.upper()
        for at, item in enumerate(items):
            found = (item or {}).get("id")
            found = found.get("videoId") if isinstance(found, dict) else found
            if found:
                charts.setdefault((row.run_id, region), []).append((row.page_no, row.landed_at, at, found))
                pages.setdefault((region, found), []).append((row.landed_at, item))
    places = {}
    for (_, region), listed in charts.items():
        for place, found in enumerate(dict.fromkeys(entry[-1] for entry in sorted(listed)), 1):
            places.setdefault((region, found), []).append(place)
    raw = pd.read_parquet(f"{data_dir}/{folder}/raw_content.parquet")
    stored = raw[raw.source == "youtube"].groupby("external_id").fetched_at.min()
    rows = {(r.region, r.external_id): r for r in jobs.chart_history(spark, f"{data_dir}/{folder}").withColumns(
        {name: F.unix_micros(name) for name in ("first_charted_at", "last_charted_at")}).collect()}
    assert rows.keys() == places.keys() and rows
    for key, row in rows.items():
        times = [time for time, _ in pages[key]]
        assert (row.charts, row.best_position) == (len(places[key]), min(places[key]))
        assert (row.first_charted_at, row.last_charted_at) == tuple(t.value // 1000 if t.unit == "ns" else int(t.timestamp() * 1e6) for t in (min(times), max(times)))
        assert json.loads(row.document) in [item for time, item in pages[key] if time == max(times)]
        if key[1] in stored:
            assert row.stored_hours_before == pytest.approx((min(times) - stored[key[1]]).total_seconds() / 3600)
        else:
            assert row.stored_hours_before is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channel_history(spark, data_dir, folder):
    readings = {}
    for row, items in landed(data_dir, folder, "channels"):
        for item in items:
            if (item or {}).get("id"):
                stats = item.get("statistics") or {}
                read = (integer(stats.get("subscriberCount")), integer(stats.get("videoCount")), stats.get("hiddenSubscriberCount"))
                readings.setdefault(item["id"], {}).setdefault(row.landed_at, []).append(read)
    want = set()
    for channel, moments in readings.items():
        best = [(time, max(found, key=lambda read: [(v is not None, v or 0) for v in read])) for time, found in sorted(moments.items())]
        starts = [(time, read) for i, (time, read) in enumerate(best) if i == 0 or best[i - 1][1] != read]
        ends = [time for time, _ in starts[1:]] + [None]
        want |= {(channel, time.timestamp(), end and end.timestamp(), *read) for (time, read), end in zip(starts, ends)}
    periods = jobs.channel_history(spark, f"{data_dir}/{folder}").withColumns(
        {name: F.unix_micros(name) / 1e6 for name in ("valid_from", "valid_to")})
    assert set(map(tuple, periods.collect())) == want


def test_channel_history_in_several_runs(spark, tmp_path):
    """Made-up readings arrive out of order and twice; a value that returns starts a new period."""
    def page(day, subscribers):
        body = json.dumps({"items": [{"id": "c", "statistics": {"subscriberCount": subscribers, "videoCount": "n/a"}}]})
        return ("r", "enrich", "channels", "b", 1, 1, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc), body)

    pages = [page(1, "5"), page(2, 5), page(3, "7"), page(4, "5"), page(5, "5"), page(6, None), page(7, None)]
    columns = "run_id string, program string, kind string, request string, request_ord int, page_no int, landed_at timestamp, body string"
    for batch in (pages[4:], pages[:2] + pages[5:6], pages[2:4]):
        periods = history.extend_channel_history(spark.createDataFrame(batch, columns), str(tmp_path / "readings"))
    rows = periods.orderBy("valid_from").select(F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "subscriber_count", "video_count")
    assert list(map(tuple, rows.collect())) == [(1, 3, 5, None), (3, 4, 7, None), (4, 6, 5, None), (6, None, None, None)]
