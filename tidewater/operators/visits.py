"""Grouping rows into visits: runs of rows of one key with no long gap between them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.global_windows import lag_lead, prefix_sums


def visits(rows: DataFrame, key: str, time: str, gap: str, measures: Mapping[str, Column]) -> DataFrame:
    """One row per visit: ``key``, ``visit_no`` (1, 2, ... in order of time), ``started_at``, ``ended_at`` and the ``measures``.

    A row belongs to the visit of the row before it if it follows by at most
    ``gap`` (an interval such as ``30 minutes``).  Rows without key or time
    belong to none.  Rows of one time are folded first, by ``measures``, which
    are sums.  The rest runs over range buckets, so a key with a large share of
    all rows is worked on by many tasks.
    """
    moments = (rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
               .groupBy(key, F.col(time).alias("_at")).agg(*[F.sum(m).alias(name) for name, m in measures.items()]))
    after = lag_lead(moments, ["_at"], "_at", "_before", "_after", [key]).drop("_after")
    starts = F.col("_before").isNull() | (F.col("_at") > F.col("_before") + F.expr(f"INTERVAL {gap}"))
    numbered = prefix_sums(after.withColumn("_starts", starts.cast("long")), [F.asc("_at")], {"visit_no": "_starts"}, [key])
    return numbered.groupBy(key, "visit_no").agg(
        F.min("_at").alias("started_at"), F.max("_at").alias("ended_at"), *[F.sum(name).alias(name) for name in measures])
