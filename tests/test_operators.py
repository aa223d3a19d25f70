"""Golden cases of the table utilities and data checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsight.functions import metrics, text
from reelsight.operators import quality, reshape
from reelsight.operators.dedup import top_row_per_key


def test_deduplicate_keeps_top_version(spark):
    df = spark.createDataFrame([(1, "play", 1), (1, "play", 2), (1, "pause", 1), (2, "stop", 5)],
                               "user_id int, event string, version int")
    got = sorted(tuple(r) for r in top_row_per_key(df, ["user_id"], [F.col("version").desc(), F.col("event")]).collect())
    assert got == [(1, "play", 2), (2, "stop", 5)]


def test_pivot_fills_absent_cells_with_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    got = {r["size"]: (r["red"], r["blue"]) for r in reshape.pivot_counts(df, "size", "color", ["red", "blue"]).collect()}
    assert got == {"S": (1, 1), "M": (1, 0)}


def test_union_relations_pads_and_unifies(spark):
    a = spark.createDataFrame([(1, "a", 3)], "id int, name string, favorite_number int")
    b = spark.createDataFrame([(2, "green", "7")], "ID int, favorite_color string, favorite_number string")
    out = reshape.union_relations([("a", a), ("b", b)])
    assert out.columns == ["_dbt_source_relation", "id", "name", "favorite_number", "favorite_color"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a", 1, "a", 3, None), ("b", 2, None, 7, "green")]


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 5, None, "x")], "id int, a int, b int, drop_me string")
    got = sorted(tuple(r) for r in reshape.unpivot(df, ["id"], ["DROP_ME"]).collect())
    assert got == [(1, "a", "5"), (1, "b", None)]


def test_select_except_and_blank_to_null(spark):
    df = spark.createDataFrame([(1, "", " ", None)], "id int, a string, b string, c string")
    assert reshape.select_except(df, ["A"], prefix="p_").columns == ["p_id", "p_b", "p_c"]
    assert tuple(reshape.blank_to_null(df).first()) == (1, None, " ", None)


def test_column_values_top_k(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",)], "v string")
    got = [tuple(r) for r in reshape.column_values(df, "v", 2).collect()]
    assert got == [("a", 2), ("b", 2)]


def test_surrogate_key_golden(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(metrics.surrogate_key([F.col("x"), F.col("y"), F.col("z")])).first()[0] == \
        "4f32a73dc87b7bbb7a654d8898d58c7e"


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    got = [r[0] for r in df.select(metrics.safe_add(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [4, 0]
    df2 = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "n int, d int")
    assert [r[0] for r in df2.select(metrics.safe_divide(F.col("n"), F.col("d"))).collect()] == [None, 0.25, None]


def test_width_bucket(spark):
    df = spark.createDataFrame([(190000,), (400000,), (99999,), (100000,), (1000000,), (None,), (-5,)], "v long")
    got = [r[0] for r in df.select(metrics.width_bucket(F.col("v"), 200000, 600000, 4)).collect()]
    assert got[:2] == [0, 3]
    got = [r[0] for r in df.select(metrics.width_bucket(F.col("v"), 0, 1000000, 10)).collect()]
    assert got[2:] == [1, 2, 11, None, 0]


def test_haversine_paris_amsterdam(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = df.select(metrics.haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), unit="km")).first()[0]
    assert km == pytest.approx(430, abs=1)


def test_url_parts(spark):
    df = spark.createDataFrame([
        ("https://www.example.com:8080/a/b?utm_source=yt&x=1#frag",),
        ("android-app://com.example.app/path",),
        ("example.com?utm_source=",), ("www.site.org",)], "u string")
    got = [tuple(r) for r in df.select(text.url_host(F.col("u")), text.url_path(F.col("u")),
                                        text.url_parameter(F.col("u"), "utm_source")).collect()]
    assert got == [("www.example.com:8080", "a/b", "yt"), ("com.example.app", "/com.example.app/path", None),
                   ("example.com", "", None), ("www.site.org", "www.site.org", None)]


def test_exclusive_ranges_and_sequence(spark):
    ok = spark.createDataFrame([(0, 1), (1, 2), (2, 4)], "lo int, hi int")
    assert quality.mutually_exclusive_ranges(ok, "lo", "hi", gaps="not_allowed").count() == 0
    bad = spark.createDataFrame([(0, 2), (1, 3), (5, 5)], "lo int, hi int")
    assert sorted(tuple(r) for r in quality.mutually_exclusive_ranges(bad, "lo", "hi").collect()) == [(0, 2), (5, 5)]
    seq = spark.createDataFrame([("a", 2), ("a", 4), ("a", 6), ("a", 9), ("b", 1)], "g string, v int")
    got = [tuple(r) for r in quality.sequential_values(seq, "v", ["g"], interval=2).collect()]
    assert got == [("a", 9, 6)]


def test_checks_fail_on_bad_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", 5), (3, None, 5)], "id int, k string, v int")
    assert quality.not_null(df, "v").count() == 1
    assert [tuple(r) for r in quality.unique(df, "k").collect()] == [("a", 2)]
    assert quality.at_least_one(df, "v", ["k"]).count() == 0
    assert sorted((tuple(r) for r in quality.not_constant(df, "v", ["k"]).collect()), key=str) == [("a", 5, 2), (None, 5, 1)]
    now = dt.datetime(2026, 12, 1)
    ts = spark.createDataFrame([("s", dt.datetime(2026, 11, 20))], "g string, t timestamp")
    assert quality.recency(ts, "t", ["g"], now, "1 day").count() == 1


def test_date_spine_and_series(spark):
    spine = reshape.date_spine(spark, "day", "2018-01-01", "2018-01-10")
    assert spine.count() == 9
    assert [r[0] for r in reshape.number_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        reshape.number_series(spark, 0)


def test_row_counts_with_and_without_groups(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("y",), (None,)], "g string")
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert rows(quality.equal_rowcount(a, b)) == [] and rows(quality.fewer_rows_than(a, b)) == [(1,)]
    assert rows(quality.equal_rowcount(a, b, ["g"])) == [("x", 2, 1, 1), ("y", 0, 1, -1)]
    assert rows(quality.fewer_rows_than(a, b, ["g"])) == [("x", 1), (None, 1)]
    assert rows(quality.equal_rowcount(a.limit(0), b)) == [(0, 3, -3)] and rows(quality.fewer_rows_than(a.limit(0), b)) == []


def test_sequence_of_days_and_months(spark):
    days = spark.createDataFrame([(dt.date(2026, 1, 31),), (dt.date(2026, 2, 1),), (dt.date(2026, 2, 3),)], "d date")
    assert [r.d for r in quality.sequential_values(days, "d", [], interval="1 day").collect()] == [dt.date(2026, 2, 3)]
    months = spark.createDataFrame([(dt.datetime(2026, 1, 1),), (dt.datetime(2026, 2, 1),), (dt.datetime(2026, 4, 1),)], "t timestamp")
    assert [r.t for r in quality.sequential_values(months, "t", [], interval="1 month").collect()] == [dt.datetime(2026, 4, 1)]
