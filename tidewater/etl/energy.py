"""Energy readings extract: light-load June Saturdays from a day-first CSV.

Reads a CSV with a header, upper-cases the column names, parses DATE_TIME as
day/month/year hour:minute, keeps one load type, one month and one stored
weekday label (the weekday is the file's own column, not derived from the
date), and writes the result as CSV with a header and no index column.  A
DATE_TIME that does not parse fails the job, wherever the row would have
gone, as the whole column is parsed before filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import read_csv_strings, write_csv

DATE_TIME_FORMAT = "d/M/yyyy H:m"
OUTPUT_SCHEMA = "READING_ID bigint, DATE_TIME timestamp_ntz, LOAD_TYPE string, DAY_OF_WEEK string"


def uppercase_headers(df: DataFrame) -> DataFrame:
    """The same rows with every column name upper-cased (values untouched)."""
    return df.toDF(*[c.upper() for c in df.columns])


def extract(spark: SparkSession, source: str, target: str, load_type: str = "Light_Load", month: int = 6,
            weekday: str = "Saturday") -> DataFrame:
    """Run the extract from ``source`` (CSV file or folder) to the CSV folder ``target``; return the rows written.

    An existing ``target`` is an error and stays as it is.
    """
    raw = uppercase_headers(read_csv_strings(spark, source))
    parsed = F.try_to_timestamp(F.col("DATE_TIME"), F.lit(DATE_TIME_FORMAT)).cast("timestamp_ntz")
    unparseable = parsed.isNull() & F.col("DATE_TIME").isNotNull()
    keep = ((F.col("LOAD_TYPE") == F.lit(load_type)) & (F.month(parsed) == F.lit(month))
            & (F.col("DAY_OF_WEEK") == F.lit(weekday)))
    # One CASE expression, so every row is parsed (and may fail the job)
    # before the load type or weekday can exclude it.
    failure = F.raise_error(F.concat(F.lit("unparseable DATE_TIME: "), F.col("DATE_TIME")))
    checked = F.when(unparseable, failure).otherwise(keep)
    out = raw.where(checked.cast("boolean")).select(
        F.col("READING_ID").cast("bigint").alias("READING_ID"), parsed.alias("DATE_TIME"),
        "LOAD_TYPE", "DAY_OF_WEEK")
    write_csv(out, target, header=True)
    return spark.read.csv(target, header=True, schema=OUTPUT_SCHEMA)
