"""Port activity extract: files chosen by name prefix -> staging table -> target table.

Only files directly inside the root folder whose names start with the
prefix are loaded (no recursion, so an archive sub-folder is never read).
The staging table's contents are replaced; then the target table is
replaced by a query keeping the chosen ports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.catalog import query_to_table, replace_table

PORT_SCHEMA = {"call_id": "bigint", "call_date": "date", "portname": "string", "tonnage": "double"}


def list_prefixed_files(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Paths of the files directly in ``folder`` whose names start with ``prefix`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.startswith(prefix):
            found.append(status.getPath().toString())
    return sorted(found)


def extract(spark: SparkSession, folder: str, prefix: str, ports: Sequence[str], staging: str, target: str,
            location: str) -> DataFrame:
    """Load the prefixed files into ``staging``, then replace ``target`` with the chosen ports' rows."""
    files = list_prefixed_files(spark, folder, prefix)
    if not files:
        raise FileNotFoundError(f"no file starting with {prefix!r} in {folder}")
    loaded = spark.read.csv(files, header=True)
    typed = loaded.select(*[F.col(c).cast(t).alias(c) for c, t in PORT_SCHEMA.items()])
    replace_table(typed, staging, f"{location.rstrip('/')}/{staging}")
    chosen = ", ".join("'" + p.replace("'", "''") + "'" for p in ports)
    return query_to_table(spark, f"SELECT * FROM `{staging}` WHERE portname IN ({chosen})", target,
                          f"{location.rstrip('/')}/{target}")
