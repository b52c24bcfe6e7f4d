"""Connected components of a link table, with every step a Spark join or aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet


def _starred(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Point the neighbours of each node at the node's least neighbour.

    With ``all_neighbours`` off, only the lesser neighbours and the node itself move.
    """
    near = links if not all_neighbours else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    moved = near.join(least, "high")
    if all_neighbours:
        pairs = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        pairs = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low")))
    return pairs.where("low < high").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(high, low)``, where ``low < high``.

    The component is the least node that links reach. Two steps alternate until nothing changes:
    larger neighbours move to a node's least neighbour, then lesser ones do. The number of rounds
    grows with the logarithm of the longest chain. Each step is a written table, so a lost
    executor costs at most one step, and no node's neighbours are gathered in one place.
    """
    spark = links.sparkSession
    written = lambda table: write_parquet(table, run_folder(spark, "components"))
    links, before = written(links), None
    while True:
        links = written(_starred(written(_starred(links, True)), False))
        state = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
