"""Laws that hold whatever the data: report totals, bot counts bounded by
page counts, and the distributed rank equal to a plain row number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pagewatch.operators import reports
from pagewatch.operators.ranking import global_rank
from pagewatch.plans import batch


def test_report_laws(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        window = batch.trailing_window_job(spark, d)
        hourly = reports.hourly_domain_counts(window)
        total = hourly.agg(F.sum("created_pages")).first()[0] or 0
        assert total == window.where(F.col("domain").isNotNull()).count()
        per_domain = dict(hourly.groupBy("domain").agg(F.sum("created_pages")).collect())
        bots = dict(reports.bot_counts_by_domain(window).collect())
        assert set(bots) == set(per_domain)
        assert all(v is None or v <= per_domain[k] for k, v in bots.items())


def test_distributed_rank_equals_row_number(spark):
    rng = random.Random(3)
    data = [(rng.randrange(5), rng.randrange(30), i) for i in range(500)]
    df = spark.createDataFrame(data, "g int, n int, id int").repartition(7)
    order = [F.desc("n"), F.asc("id")]
    got = {r["id"]: r["rank"] for r in global_rank(df, order, num_partitions=6).collect()}
    want = {r["id"]: r["rank"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank"))
            .collect()}
    assert got == want
    got_g = {r["id"]: r["rank"] for r in global_rank(df, order, num_partitions=6, group=["g"]).collect()}
    want_g = {r["id"]: r["rank"] for r in df.select(
        "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank")).collect()}
    assert got_g == want_g


def test_one_group_larger_than_a_partition(spark):
    df = spark.createDataFrame([(1, i % 13, i) for i in range(300)] + [(2, 1, 1000)], "g int, n int, id int")
    got = global_rank(df, [F.desc("n"), F.asc("id")], num_partitions=8, group=["g"])
    ranks = sorted(r["rank"] for r in got.where("g = 1").collect())
    assert ranks == list(range(1, 301))
    assert got.where("g = 2").first()["rank"] == 1
