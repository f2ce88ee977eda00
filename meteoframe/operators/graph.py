"""Connected components by hooking and pointer jumping.

Each round points every node at its smallest neighbour, follows these pointers to
their ends by doubling, and joins the edges' ends that have met. A chain of n links
needs about log n joins. Every step is checkpointed, so a lost executor never
replays the rounds before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _followed(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent) with each parent replaced by the end of its chain."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = (parents.join(above, "parent")
                   .select("node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved"))
                   .checkpoint())
        moved = parents.filter("moved").limit(1).count()
        parents = parents.drop("moved")
        if not moved:
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (left, right).

    A component is named for its smallest node. Edges with a null end are left out.
    """
    left = (edges.select("left", "right").union(edges.select("right", "left"))
            .filter("left IS NOT NULL AND right IS NOT NULL").distinct().checkpoint())
    labels = None
    while True:
        parents = _followed(left.groupBy("left").agg(F.min("right").alias("right"))
                            .select(F.col("left").alias("node"), F.least("left", "right").alias("parent"))
                            .checkpoint())
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = (labels.join(parents.withColumnRenamed("node", "component"), "component", "left")
                      .select("node", F.coalesce("parent", "component").alias("component"))).checkpoint()
        ends = parents.withColumnRenamed("parent", "end")
        left = (left.join(ends.toDF("left", "new_left"), "left").join(ends.toDF("right", "new_right"), "right")
                .filter("new_left != new_right")
                .select(F.col("new_left").alias("left"), F.col("new_right").alias("right"))
                .distinct().checkpoint())
        if left.isEmpty():
            return labels
