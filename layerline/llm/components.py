"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.tables import kept


def _stars(links: DataFrame) -> DataFrame:
    """Both star steps over links (high, low) with high > low: neighbours move to the smallest node in reach."""
    ends = links.union(links.select("low", "high")).toDF("node", "near")
    least = ends.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    large = ends.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    large = large.distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("link"))
    return small.select(F.col("link.high").alias("high"), F.col("link.least").alias("low")).where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links of two long columns: each linked node with the smallest node it reaches, (``node``, ``component``).

    Alternating large-star and small-star steps until the links form stars;
    the number of rounds grows with the logarithm of the longest chain. Every
    round is a table in the shared folder. Links of a node to itself and
    repeated links have no effect; an empty table gives an empty result.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, before = kept(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = kept(_stars(links), "links"), state
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())
