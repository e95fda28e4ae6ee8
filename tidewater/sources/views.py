"""Running Spark SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query``, which names each frame in braces: ``SELECT * FROM {sales}``.

    Spark gives every frame a temporary view under a name of its own for the
    time of the call, so views of the session stay as they are.  The SQL is
    optimized together with the frames' plans.
    """
    return spark.sql(query, **frames)
