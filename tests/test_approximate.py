"""Approximate aggregates stay within their stated error."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsight import jobs


def test_daily_distinct_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.approx_daily_distinct_videos(spark, root)
    exact = spark.read.parquet(f"{root}/raw_metrics_snapshots.parquet").groupBy(
        F.to_date("fetched_at").alias("day")).agg(F.count("*").alias("n"), F.count_distinct("external_id").alias("d"))
    rows = got.join(exact, "day", "full_outer").collect()
    assert rows and all(r["snapshots"] == r["n"] for r in rows)
    assert all(abs(r["approx_videos"] - r["d"]) <= 0.05 * r["d"] for r in rows)


def test_velocity_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    mart = jobs.engagement_features(spark, root).select("category_id", "views_per_hour")
    ranked = mart.withColumn("r", F.row_number().over(Window.partitionBy("category_id").orderBy("views_per_hour")))
    values = {}
    for r in ranked.collect():
        values.setdefault(r["category_id"], []).append(r["views_per_hour"])
    for row in jobs.approx_velocity_quantiles(spark, root).collect():
        vals = sorted(values[row["category_id"]])
        n = len(vals)
        assert row["videos"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (row["category_id"], col)
            slack = max(1, 0.01 * n)
            assert any(abs(rk - q * n) <= slack + 1 for rk in ranks)
