"""Loading the raw tables.

Each raw table is one Parquet dataset named ``<name>.parquet`` under a tables
root.  Loading is lazy; projections and filters written later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORED_ORDER = "_stored_order"


def table_path(root: str, name: str) -> str:
    """Path of the Parquet dataset of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder of part files rather than one file, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table."""
    return spark.read.parquet(table_path(root, name))


def read_table_in_stored_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table and tag each row with its stored position.

    The tag is ``struct(file path, row index within the file)``, taken from the
    scan's hidden ``_metadata`` column, so it is exact and independent of how
    Spark splits or schedules the files: "first in file order" becomes
    "smallest tag".
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(STORED_ORDER),
    )


class Tables:
    """Attribute access to the raw tables under one root: ``Tables(spark, root).staff``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def ordered(self, name: str) -> DataFrame:
        return read_table_in_stored_order(self.spark, self.root, name)
