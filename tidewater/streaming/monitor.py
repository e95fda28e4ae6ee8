"""Hourly figures of the member message stream: deliveries, new messages, repeats and rejections.

A message is new in the hour of its earliest delivery.  A late delivery may
turn out to be the earliest; the message then moves to that hour.  Two tables
are kept in parts (``sources.parts``), and each micro-batch changes both at
once and under its own number, so one that runs again changes nothing:

    first   the earliest publish time of every message ever seen
    hours   the figures so far
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.upsert import key_buckets
from tidewater.plans import members
from tidewater.sources.parts import PartedTables
from tidewater.streaming.members import read_messages

FIRST = "message_id string, seen timestamp_ntz"
HOURS = "hour timestamp_ntz, deliveries long, new_messages long, rejected long"


def monitor_tables(spark: SparkSession, home: str) -> PartedTables:
    """The stored tables under ``home``."""
    return PartedTables(spark, home, {"first": "message_id", "hours": "hour"}, {"first": FIRST, "hours": HOURS}, key_buckets(spark))


def _figures(rows: DataFrame, hour: str, **counts) -> DataFrame:
    """Rows of ``hours`` with the given counts and zero for the others."""
    return rows.select(F.date_trunc("hour", hour).cast("timestamp_ntz").alias("hour"),
                       *[F.coalesce(counts.get(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in ("deliveries", "new_messages", "rejected")])


def count_messages(tables: PartedTables, messages: DataFrame, change: int) -> None:
    """Add one micro-batch to the figures, unless change number ``change`` did so before."""
    if change in tables.changes():
        return
    checked = members.validation(messages)
    came = _figures(checked, "publish_time", deliveries=F.lit(1), rejected=(~F.col("accepted")).cast("long"))
    seen = messages.groupBy("message_id").agg(F.min("publish_time").cast("timestamp_ntz").alias("seen"))
    message_parts = tables.touched(messages.select("message_id"))
    known = tables.read("first", message_parts)
    both = (known.withColumn("before", F.col("seen")).unionByName(seen, allowMissingColumns=True)
            .groupBy("message_id").agg(F.min("seen").alias("seen"), F.min("before").alias("before")))
    first_in = tables.write("first", both)
    moved = tables.stored(first_in, f"{FIRST}, before timestamp_ntz").where("before IS NULL OR seen < before")
    new = _figures(moved, "seen", new_messages=F.lit(1)).union(_figures(moved.where("before IS NOT NULL"), "before", new_messages=F.lit(-1)))
    # There is a row for each hour, so all of them are few enough to be written again.
    hours = tables.read("hours").unionByName(came).unionByName(new).groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("deliveries", "new_messages", "rejected")])
    tables.record(change, {"first": (first_in, message_parts), "hours": (tables.write("hours", hours), range(tables.parts))})


def monitor(spark: SparkSession, folder: str, home: str, name_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Count what has arrived in ``folder`` since the last run and return one row per hour.

    State and stream progress lie under ``home`` and belong together.
    """
    tables = monitor_tables(spark, home)
    query = (read_messages(spark, folder, name_glob, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, number: count_messages(tables, batch, number))
             .option("checkpointLocation", f"{home.rstrip('/')}/_progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read("hours").select("hour", "deliveries", "new_messages", (F.col("deliveries") - F.col("new_messages")).alias("redeliveries"), "rejected")
