"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import job_folder


_KEPT: dict = {}
_BATCH_ROWS = 1000


def kept(key: object, make: Callable[[], object]):
    """A large lookup table that a worker process keeps from task to task.

    There is one at a time: workers serve several operators in turn, and the
    next one's table takes the place of the last.
    """
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]


def release() -> None:
    """Free the last operator's lookup table in a worker that needs none itself."""
    if _KEPT:
        _KEPT.clear()
        give_back()


def give_back() -> None:
    """Return memory that a worker has freed to the machine, which the other workers and the JVM need.

    Worth a call after each batch of work that takes tens of megabytes.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)


def send_small_batches(spark: SparkSession) -> None:
    """Let the session send at most 1000 rows at a time to Python workers; ten times as many whole texts take too much memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= _BATCH_ROWS:
        spark.conf.set(setting, _BATCH_ROWS)


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` stored as Parquet in the shared scratch folder and read back.

    Later steps then depend on files that every executor can reach, not on
    work that would have to be repeated after an executor is lost.
    """
    send_small_batches(df.sparkSession)
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def part_count(texts: DataFrame, column: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the texts in ``column`` fill."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-total // part_bytes))


def unsigned_hex(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def summed(values: DataFrame, rows: int, width: int, add: Callable[[np.ndarray, list[bytes]], None],
           together: int = 64, slice_rows: int = 512) -> np.ndarray:
    """Sum over all rows of ``values`` (one binary column) of a table of ``rows`` x ``width`` numbers.

    ``add(total, values)`` adds the part of some values.  Tasks send partial
    sums in slices of the table, other tasks add these up, and only the
    finished table, whose size the caller sets, reaches the driver.
    """
    schema, names = "slice int, sums binary", ["slice", "sums"]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, width))
        for batch in batches:
            found = batch.column(0).to_pylist()
            for i in range(0, len(found), together):
                add(total, found[i: i + together])
        slices = {i // slice_rows: total[i: i + slice_rows] for i in range(0, rows, slice_rows) if total[i: i + slice_rows].any()}
        yield pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int32()), pa.array([x.tobytes() for x in slices.values()], pa.binary())], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[i] = totals.get(i, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names)

    out = np.zeros((rows, width))
    for row in values.mapInArrow(partial, schema).repartition("slice").mapInArrow(add_up, schema).collect():
        part = np.frombuffer(row["sums"]).reshape(-1, width)
        out[row["slice"] * slice_rows:][: len(part)] = part
    return out
