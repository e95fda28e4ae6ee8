"""Type 1 upserts into stored tables, a change batch at a time and resumably.

A table is kept in parts (``sources.parts``).  A batch reads and rewrites only
the parts that hold its keys, so its cost follows the batch and not the table.
It counts as applied once it is recorded, which is the last step.  A stop at
any point neither loses nor repeats a batch, and a batch that is refused leaves
the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.upsert import key_buckets, merge
from tidewater.sources.parts import PartedTables


def committed(spark: SparkSession, location: str) -> list[int]:
    """Numbers of the applied batches in ascending order."""
    return PartedTables(spark, location, {}, {}, 1).changes()


def stored_table(spark: SparkSession, table: str, location: str, key: str, schema: str) -> PartedTables:
    """The table of that name under ``location``, parted by ``key``."""
    return PartedTables(spark, location, {table: key}, {table: schema}, key_buckets(spark))


def store(tables: PartedTables, table: str, rows: DataFrame, change: int) -> None:
    """Replace all that ``table`` holds."""
    tables.record(change, {table: (tables.write(table, rows), range(tables.parts))})


def upsert(tables: PartedTables, table: str, source: DataFrame, change: int) -> None:
    """Merge ``source`` into ``table`` by its key; see ``operators.upsert`` for the rules."""
    key = tables.keys[table]
    touched = tables.touched(source.select(key))
    merged = merge(tables.read(table, touched), source, [key])
    tables.record(change, {table: (tables.write(table, merged), touched)})


def apply_batches(spark: SparkSession, changes: DataFrame, batch_col: str, columns: Sequence[str], schema: str, key: str,
                  table: str, location: str, stop_after: int | None = None) -> DataFrame:
    """Apply every batch of ``changes`` that isn't yet, in ascending ``batch_col`` order.

    The table starts empty.  ``stop_after`` stops after that many newly
    applied batches (to resume later).  Returns the stored table.
    """
    tables = stored_table(spark, table, location, key, schema)
    applied = set(tables.changes())
    # The batch numbers are a handful of small ints: the list of them is the
    # only thing brought to the driver.
    batches = sorted(r[0] for r in changes.select(batch_col).distinct().collect() if r[0] is not None)
    for batch in [b for b in batches if b not in applied][:stop_after]:
        upsert(tables, table, changes.where(F.col(batch_col) == F.lit(batch)).select(*columns), batch)
    return tables.read(table)
