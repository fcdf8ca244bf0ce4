"""Connected components of a large graph, by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import fresh_work_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component) for all nodes of (a, b) links.

    Alternates two steps until nothing changes: every node hands the smallest
    of its neighbours and itself to its larger neighbours, then to its smaller
    ones. Links keep their number or shrink to stars, chains halve, and a hub
    with very many links is summed before it is shuffled. Each round is
    written to the shared folder, so a lost executor costs one step.
    """
    spark = links.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    ordered = lambda frame: frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = written(ordered(links.dropna()), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = written(ordered(small), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
