"""Monthly files loaded into a stored table, where a later delivery replaces the months it holds.

Each calendar month is a part of the stored table (``sources.parts``).  A
delivery is written beside the table and takes effect with one small record,
so a stop at any point leaves the table as the last whole delivery left it,
and loading a delivery again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.parts import PartedTables

MONTH = "load_month"


class MonthlyTables(PartedTables):
    """Stored tables whose parts are calendar months instead of hashed keys; rows without a month are part 0."""

    def part_of(self, key: Column) -> Column:
        return F.coalesce(12 * F.year(key) + F.month(key), F.lit(0)).cast("int")


def load_months(spark: SparkSession, path: str, table: str, location: str, schema: str, date: str,
                date_format: str = "yyyy-MM-dd", source: str = "parquet") -> DataFrame:
    """Load all files of a delivery under ``path`` and return the stored table.

    Rows belong to the month of their ``date`` text, or to none if it can't be
    read.  All stored rows of a delivered month are replaced by the delivered
    ones, copies included; other months keep their files.  The table has the
    columns of ``schema`` and ``load_month``, the first day of the month.  A
    delivery without rows changes nothing.
    """
    stored = MonthlyTables(spark, location, {table: MONTH}, {table: f"{schema}, {MONTH} date"}, 1)
    month = F.trunc(F.try_to_date(F.col(date), date_format), "month")
    rows = spark.read.schema(schema).format(source).load(path).withColumn(MONTH, month)
    stored.record(stored.place + 1, {table: (stored.write(table, rows), ())})
    return stored.read(table)
