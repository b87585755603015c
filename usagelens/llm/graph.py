"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node with an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops don't matter, and
    an empty table gives an empty one.  Each round hangs every node under its smallest
    neighbour, follows these links up to their roots and contracts the edges to the roots, so
    the graph shrinks quickly.  Results between rounds are checkpointed on shared storage:
    the lineage stays short and a lost executor costs no earlier round.
    """
    checkpoint_root(edges.sparkSession)
    live = edges.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct().checkpoint()
    found = live.selectExpr("a AS node", "a AS component").limit(0)
    first = True
    while not live.isEmpty():
        ends = live.union(live.select("b", "a"))
        up = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")).checkpoint()
        moved = True
        while moved:
            above = up.select(F.col("node").alias("root"), F.col("root").alias("next"))
            twice = above.select(F.col("root").alias("next"), F.col("next").alias("top"))
            up = up.join(above, "root").join(twice, "next").select("node", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")).checkpoint()
            moved = not up.where("moved").isEmpty()
        up = up.select("node", "root")
        left, right = up.toDF("a", "a_root"), up.toDF("b", "b_root")
        live = live.join(left, "a").join(right, "b").where("a_root <> b_root").selectExpr("least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b").distinct().checkpoint()
        if first:
            found, first = up.toDF("node", "component"), False
        else:
            found = found.join(up.toDF("component", "higher"), "component", "left").select("node", F.coalesce("higher", "component").alias("component")).checkpoint()
    return found
