"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kubecast.llm.texts import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands the smallest node it knows to
    its larger neighbours, then to its smaller ones.  Paths shrink by about half each time.
    Both steps are a minimum per node (combined before the shuffle) and a join back, so a node
    with very many neighbours is never gathered; each round is checkpointed.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links = checkpointed(links)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy("node").agg(F.min("root").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        joined = larger.join(least, "node")
        links = joined.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = checkpointed(links.unionByName(least.select("node", F.col("low").alias("root"))).distinct())
