"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import materialize


def _hung_under_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them instead of to the node.

    With ``larger_only`` those above the node are moved, otherwise those below it and the node itself.
    """
    up = links.select(F.col("least").alias("node"), F.col("node").alias("other"))
    around = links.select("node", F.col("least").alias("other"))
    if larger_only:
        around = around.unionByName(up)
    least = around.groupBy("node").agg(F.min("other").alias("below")).select("node", F.least("node", "below").alias("least"))
    if larger_only:
        moved = up.join(least, "node").select(F.col("other").alias("node"), "least")
    else:
        moved = around.join(least, "node").select(F.col("other").alias("node"), "least").unionByName(least)
    return moved.where("node != least").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(``node``, ``group_id``) for every node of ``links``, whose two columns each row links; null links nothing.

    ``group_id`` is the least node that can be reached.  Nodes linked only to themselves are left out.

    Each turn hangs nodes under the least of their neighbours, first those above a node, then those below
    it, until all nodes of a group hang under one.  The number of turns grows with the logarithm of the longest chain,
    links never become more, and a node with very many links is reduced in its tasks before the shuffle.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).distinct())
    while True:
        ends = links.select(F.explode(F.array(F.struct("node", F.lit(1).alias("below"), F.lit(0).alias("above")),
                                              F.struct(F.col("least").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("end"))
        unsettled = ends.groupBy("end.node").agg(F.sum("end.below").alias("below"), F.max("end.above").alias("above")).where("below > 1 or below + above > 1")
        if unsettled.isEmpty():
            break
        links = materialize(_hung_under_least(_hung_under_least(links, larger_only=True), larger_only=False))
    heads = links.select(F.col("least").alias("node"), F.col("least").alias("group_id")).distinct()
    return links.select("node", F.col("least").alias("group_id")).unionByName(heads)
