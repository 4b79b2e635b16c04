"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.work_tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Each round a node, and the node that it has as its label, take the smallest
    label among the node's neighbours and then that label's own label. Both
    halve long chains. Labels are written after each round; rounds end when no
    label has changed.
    """
    edges = edges.where("a <> b").distinct()
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    both = written(edges.select(ways).select("way.*").distinct(), "edges")
    labels = written(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    changed = not labels.isEmpty()
    while changed:
        of_neighbour = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = both.join(of_neighbour, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        told = labels.join(nearest, "node").select(F.explode(F.array_distinct(F.array("node", "component"))).alias("node"), "near")
        lower = (
            labels.join(told.groupBy("node").agg(F.min("near").alias("near")), "node")
            .select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        )
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        after = written(lower.join(of_label, "label").select("node", "old", F.least("label", "beyond").alias("component")), "labels")
        changed = not after.where("component <> old").isEmpty()
        labels = after.drop("old")
    return labels
