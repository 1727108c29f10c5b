"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach, itself included: node, component.

    Each round every node takes the smallest label around it and then that label's own label, so paths
    shorten by half and more. A node with very many edges is combined before the shuffle.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("around"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "around").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("further"))
        step = stored(lower.join(jump, "lower", "left").select("node", F.coalesce("further", "lower").alias("component"), (F.coalesce("further", "lower") != F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.filter("moved").isEmpty():
            return labels
