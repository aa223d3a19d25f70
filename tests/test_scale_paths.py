"""Sliced ranks and medians equal the plain window and aggregate, whatever the cohort's size."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsight import jobs
from reelsight.operators import ranking
from reelsight.operators.ranking import cohort_percent_rank, cohort_slices, exact_median


@pytest.mark.parametrize("large", [0, 500, ranking.LARGE])
def test_percent_rank_with_nulls_ties_and_a_hot_cohort(spark, monkeypatch, large):
    monkeypatch.setattr(ranking, "LARGE", large)
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else rnd.choice(["a", "b", None]), rnd.choice([None, 0.0, rnd.uniform(-5, 9000), float(rnd.randint(0, 40))]))
            for i in range(3000)] + [("three", 1.0), ("three", 2.0), ("three", None), ("lone", None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "rid int, cohort string, v double")
    plain = F.percent_rank().over(Window.partitionBy("cohort").orderBy(F.col("v").asc_nulls_last()))
    want = {r.rid: r.p for r in df.select("rid", plain.alias("p")).collect()}
    assert {r.rid: r.p for r in cohort_percent_rank(df, ["cohort"], "v", "p").collect()} == pytest.approx(want)
    assert [want[i] for i in (3000, 3001, 3002, 3003)] == [0, 0.5, 1, 0]


def test_exact_median(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.random() * 100) for g in ("x", "y", None) for _ in range(rnd.randint(1, 400))]
    rows += [("x", 0.5)] * 50 + [("even", 1.0), ("even", 4.0), ("even", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {g: statistics.median([v for k, v in rows if k == g and v is not None]) for g in ("x", "y", None, "even")}
    assert {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()} == pytest.approx(want)


def test_medians_never_broadcast_the_rows(spark, tmp_path):
    """Many rows can lie in a small file. Even where the sketches are larger than that, the rows stay where they are."""
    spark.range(20000).selectExpr("id % 1000 / 8 as v").repartition(1).sortWithinPartitions("v").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows").selectExpr("explode(array('a', 'b', 'c', 'd')) as part", "v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        median = exact_median(rows, ["part"], "v")
        assert [r.median for r in median.collect()] == [999 / 16] * 4
        assert "BuildLeft" not in median._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 10, 999, 1000, 1001, 2000, 30000])
def test_exact_median_at_any_size(spark, size):
    rnd = random.Random(size)
    values = [rnd.choice([0.0, rnd.random() / 10]) for _ in range(size)]
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double")
    found = exact_median(df, ["g"], "v", "m", count="n").first()
    assert (found.m, found.n) == (pytest.approx(statistics.median(values)), size)


def test_small_ratios_are_sliced_evenly(spark):
    """A third of the ratios are 0 and the others lie below 0.1: no task sorts more than a few hundredths of the cohort."""
    ratio = F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.rand(1) / 10)
    rows = spark.range(60000).select(F.lit("all").alias("cohort"), ratio.alias("v"))
    sizes = {part["slice"]: part["size"] for part in cohort_slices(rows, ["cohort"], "v").first()["__sizes"]}
    assert sum(sizes.values()) == 60000
    assert max(n for part, n in sizes.items() if part % 2 == 0) < 60000 * 0.03
    assert sizes[1] == 20000  # equal values need no sorting


def test_the_mart_parses_raw_documents_once(spark, data_dir):
    """The enriched rows are stored before both cohorts are ranked, so what is left to run reads no raw document."""
    plan = jobs.trending_videos(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "payload" not in plan and "from_json" not in plan
