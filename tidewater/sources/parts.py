"""Stored tables in parts, where a change rewrites only the parts it touches.

Rows are dealt to a fixed number of parts by a hash of their key:

    <home>/<table>-<id>/part=<n>/   the rows of part n as one change left them
    <home>/_changes/                one record per change: where each part it touched now lies

A change may cover several tables.  It takes effect with its record, which is
written last, in one piece.  So a stop at any point leaves all tables as the
last recorded change left them, and the change can be made again.  There is
one writer at a time, and no file is ever removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
_RECORD = "change long, place int, parts int, table string, part int, folder string"


class PartedTables:
    """The tables under ``home``; ``keys`` names each table's key column and ``schemas`` its columns."""

    def __init__(self, spark: SparkSession, home: str, keys: Mapping[str, str], schemas: Mapping[str, str], parts: int):
        self.spark, self.home, self.keys, self.schemas = spark, home.rstrip("/"), dict(keys), dict(schemas)
        stored, place = self._records().agg(F.max("parts"), F.max("place")).first()
        self.parts = stored or parts  # a stored table keeps its number of parts
        self.place = -1 if place is None else place  # changes count in the order in which they were made

    def _records(self) -> DataFrame:
        try:
            return self.spark.read.schema(_RECORD).parquet(f"{self.home}/_changes")
        except AnalysisException as err:  # nothing recorded yet; a damaged record is an error
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _RECORD)

    def changes(self) -> list[int]:
        """Numbers of the changes that took effect."""
        return sorted(r[0] for r in self._records().select("change").distinct().collect())

    def part_of(self, key: Column) -> Column:
        """The part that a key belongs to; null is a key like any other."""
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def touched(self, keys: DataFrame) -> set[int]:
        """Parts of the keys in the first column of ``keys``: at most as many numbers as there are parts."""
        return {r[0] for r in keys.select(self.part_of(F.col(keys.columns[0]))).distinct().collect()}

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The table, or some of its parts, as the last change left it."""
        records = self._records().where(F.col("table") == table)
        if parts is not None:
            records = records.where(F.col("part").isin(sorted(parts)))
        latest = records.groupBy("part").agg(F.max_by("folder", "place").alias("folder")).where("folder IS NOT NULL").collect()
        if not latest:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*[f"{r.folder}/{PART}={r.part}" for r in latest])

    def write(self, table: str, rows: DataFrame) -> str:
        """Store the new contents of the parts that ``rows`` belong to and return their folder; nothing refers to it yet.

        Small parts get one file and large ones several, as Spark balances them.
        """
        folder = f"{self.home}/{table}-{uuid.uuid4().hex[:16]}"
        (rows.withColumn(PART, self.part_of(F.col(self.keys[table]))).hint("rebalance", PART)
         .write.partitionBy(PART).parquet(folder))
        return folder

    def stored(self, folder: str, schema: str) -> DataFrame:
        """The rows that ``write`` put into ``folder``."""
        return self.spark.read.schema(schema).parquet(folder).drop(PART)

    def record(self, change: int, written: Mapping[str, tuple[str, Iterable[int]]]) -> None:
        """Let a change take effect: for each table its new folder and the parts it replaces, also those left empty."""
        rows = []
        for table, (folder, parts) in written.items():
            files = self.spark.read.schema(self.schemas[table]).parquet(folder).inputFiles()
            filled = {int(n) for f in files for n in re.findall(rf"/{PART}=(\d+)/", f)}
            rows += [(change, self.place + 1, self.parts, table, part, folder if part in filled else None) for part in sorted({*parts, *filled})]
        rows = rows or [(change, self.place + 1, self.parts, None, None, None)]
        self.spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").parquet(f"{self.home}/_changes")
        self.place += 1
