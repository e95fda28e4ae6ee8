"""Trees stored as (id, parent id) rows: root, depth and number of descendants of every node.

Pointers are doubled: after k rounds each node points 2^k levels up, or to its
root if that is nearer.  A tree of depth d takes about log2(d) rounds, each one
join and one aggregation over one row per node, and no list of ancestor pairs
is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_root


def lines_of_descent(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """``key``, ``root``, ``depth`` and ``descendants`` of every row of ``nodes``.

    A root's parent is null, itself or not in the table.  Nodes on a loop of
    parents, and all below them, have no root: their other columns are null.
    Keys are unique; a row with a null key is nobody's parent and gets nulls.
    """
    scratch_root(nodes.sparkSession)  # checkpoints go there
    rows = nodes.select(F.col(key).alias("id"), F.when(F.col(parent) != F.col(key), F.col(parent)).alias("up"))
    known = rows.select(F.col("id").alias("up"), F.lit(1).cast("long").alias("steps"))
    # ``up`` is ``steps`` levels above; ``below`` counts the node and its descendants less than 2^k levels down.
    lines = (rows.where("id IS NOT NULL").join(known, "up", "left")
             .select("id", F.when(F.col("steps") == 1, F.col("up")).otherwise(F.col("id")).alias("up"), F.coalesce("steps", F.lit(0)).alias("steps"),
                     F.lit(1).cast("long").alias("below"))).checkpoint()
    reach, finished, total = 1, lines.where("steps < 1").count(), lines.count()
    while finished < total:
        climbing = lines.where(F.col("steps") == reach)
        passed_up = climbing.groupBy(F.col("up").alias("id")).agg(F.sum("below").alias("more"))
        above = lines.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("further"))
        climbed = climbing.join(above, "up").select("id", F.col("next").alias("up"), (F.col("steps") + F.col("further")).alias("steps"), "below")
        lines = (climbed.union(lines.where(F.col("steps") < reach)).join(passed_up, "id", "left")
                 .select("id", "up", "steps", (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"))).checkpoint()
        reach *= 2
        now = lines.where(F.col("steps") < reach).count()
        if now == finished:  # no node lies this deep, so none lies deeper: the rest go round in loops
            break
        finished = now
    found = lines.where(F.col("steps") < reach)
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.col("up").alias("root"), F.col("steps").cast("int").alias("depth"), (F.col("below") - 1).alias("descendants"))
