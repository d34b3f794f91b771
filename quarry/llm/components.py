"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the undirected ``links(a, b)``; a component is named by its smallest node.

    Every node takes the smallest label among its neighbours, then the label of
    that label, until nothing changes; chains shorten by half per step. Steps
    are joins and grouped minima over staged tables, so a node with very many
    links is split or pre-aggregated and no component is ever gathered.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    nodes = both.select("a").distinct()
    edges = stage(both.union(nodes.select("a", F.col("a").alias("b"))), "component-links")
    labels = stage(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "component-labels")
    total = None
    while True:
        lowest = (
            edges.join(labels, edges.a == labels.node)
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("component").alias("component"))
        )
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stage(lowest.join(jumps, "component").select("node", F.col("next").alias("component")), "component-labels")
        # Labels only ever get smaller, so an unchanged sum means that none has changed.
        before, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
