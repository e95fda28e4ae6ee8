"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``node``, ``near``).

    Each step joins nodes to the smallest neighbour, first towards larger and
    then towards smaller ones, until only stars are left; the number of steps
    grows with the logarithm of the longest chain.  Minima are combined before
    they are shuffled and joins may be split, so a very large component is no
    task of its own.  Links of a node to itself and repeated links are harmless.
    """
    links = written(links.where("node <> near")
                    .select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
                    .distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("near", "node"))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("near").alias("root"))
        small = (large.join(least, "node").where("near <> root").select(F.col("near").alias("node"), F.col("root").alias("near"))
                 .union(least).distinct())
        links = written(small, "links")
        before, state = state, _state(links)
        if state == before:
            return links.select("node", F.col("near").alias("component")).union(
                links.select("near", "near").distinct())
