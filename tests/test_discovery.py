"""Discovery, hydration and merge of landed pages against a plain-Python
reading of the same pages."""

import json

import pandas as pd

from reelsight import jobs


def _pages(data_dir, folder="sf0.001"):
    df = pd.read_parquet(f"{data_dir}/{folder}/api_pages.parquet")
    out = []
    for row in df.itertuples():
        try:
            body = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or "error" in body:
            continue
        out.append((row, body.get("items") or []))
    return out


def _vid(item):
    v = item.get("id")
    if isinstance(v, dict):
        return v.get("videoId") or ""
    return "" if v is None else str(v)


def test_search_candidates_first_seen(spark, data_dir):
    seen = {}
    for row, items in _pages(data_dir):
        if row.program != "keywords" or row.kind != "search":
            continue
        for pos, item in enumerate(items):
            vid = ((item or {}).get("id") or {}).get("videoId") if isinstance((item or {}).get("id"), dict) else None
            if not vid:
                continue
            key = (row.landed_at, row.request_ord, row.page_no, pos)
            if vid not in seen or key < seen[vid][0]:
                seen[vid] = (key, row.request)
    got = {r["video_id"]: r["request"] for r in jobs.search_candidates(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {v: req for v, (_, req) in seen.items()}


def test_hydrate_latest_documents(spark, data_dir):
    pages = _pages(data_dir)
    wanted = set()
    latest = {}
    for row, items in pages:
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            if row.program == "keywords" and row.kind == "search":
                vid = (item.get("id") or {}).get("videoId") if isinstance(item.get("id"), dict) else None
                if vid:
                    wanted.add(vid)
            if row.program == "competitors" and row.kind == "playlistItems":
                vid = (item.get("contentDetails") or {}).get("videoId")
                if vid:
                    wanted.add(vid)
            if row.kind == "videos" and _vid(item):
                key = (row.landed_at, row.request_ord, row.page_no, pos)
                if _vid(item) not in latest or key > latest[_vid(item)][0]:
                    latest[_vid(item)] = (key, item)
    got = {r["video_id"]: json.loads(r["payload"]) for r in jobs.hydrate(spark, f"{data_dir}/sf0.001").collect()}
    assert set(got) == {v for v in wanted if v in latest}
    assert all(got[v] == latest[v][1] for v in got)


def test_merge_prefers_keywords_and_ors_the_chart_flag(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    merged = {r["video_id"]: (r["program"], r["trending"]) for r in jobs.merge_programs(spark, root).collect()}
    kw = {r["video_id"] for r in jobs.search_candidates(spark, root).where("page_no <= 2").collect()}
    charts = {r["video_id"] for r in jobs.trending_candidates(spark, root).where("page_no <= 2").collect()}
    hydrated = {r["video_id"] for r in jobs.hydrate(spark, root).collect()}
    assert all(merged[v][0] == "keywords" for v in kw & hydrated)
    assert all(merged[v][1] for v in charts if v in merged)
    assert {v for v, (_, t) in merged.items() if t} == charts & set(merged)
