"""Connected components of an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.text import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): every node with the smallest node it is connected to,
    as (node, label). Large-star and small-star steps take turns until each
    component is a star around its smallest node; the number of turns grows
    with the logarithm of the longest path."""
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node without larger neighbours keeps its edge to the smallest one.
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
