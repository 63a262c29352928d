"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach: ``node``, ``component``.

    Each round takes the smallest label among a node and its neighbours, then
    follows labels of labels, so that chains shorten by half or more. Nodes
    without edges have no row.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components", "edges")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "components", "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("next"))
        step = store(lower.join(jump, "lower").select("node", "old", F.least("lower", "next").alias("component")), "components", "labels")
        labels = step.select("node", "component")
        if step.filter("component != old").isEmpty():
            return labels
