"""The current state of every member, kept up to date from the message stream.

Messages arrive late, more than once and in any order.  Of one message's
deliveries the earliest published counts, whenever it arrives.  It may replace a later
delivery that named another member; then both members are worked out again.
Three tables are kept, in parts (``sources.parts``):

    messages   the delivery that counts, for every message ever seen
    members    the same rows by member, to fall back on
    current    each member's latest message as a typed row

A micro-batch changes all three at once and under its own number, so one that
runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.upsert import key_buckets
from tidewater.plans import members
from tidewater.sources.parts import PartedTables
from tidewater.streaming.members import MESSAGE_SCHEMA, read_messages

MESSAGES = "message_id string, publish_time timestamp_ntz, data string, row_key string"
KEYS = {"messages": "message_id", "members": "row_key", "current": "row_key"}


def typed_members(latest: DataFrame, as_of: str) -> DataFrame:
    """Typed member rows of accepted messages, with the message's id and time."""
    others = [c for c in members.MEMBER_COLUMNS if c != "row_key"]
    found = members.accepted(latest).select("message_id", F.col("publish_time").cast("timestamp_ntz").alias("publish_time"), *members.member_columns(as_of))
    return found.select("row_key", "message_id", "publish_time", *others)


def member_tables(spark: SparkSession, home: str, as_of: str = members.DEFAULT_AS_OF) -> PartedTables:
    """The stored tables under ``home``."""
    current = typed_members(spark.createDataFrame([], MESSAGE_SCHEMA), as_of).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in current)
    return PartedTables(spark, home, KEYS, {"messages": MESSAGES, "members": MESSAGES, "current": columns}, key_buckets(spark))


def earliest_deliveries(messages: DataFrame) -> DataFrame:
    """Of each accepted message the delivery with the earliest time, ties by smallest text."""
    rows = members.accepted(messages).select(
        "message_id", F.col("publish_time").cast("timestamp_ntz").alias("publish_time"), "data", members.identity_columns()["row_key"].alias("row_key"))
    return rows.groupBy("message_id").agg(F.min(F.struct("publish_time", "data", "row_key")).alias("_best")).select("message_id", "_best.*")


def apply_messages(tables: PartedTables, messages: DataFrame, change: int, as_of: str) -> None:
    """Work one micro-batch into the tables, unless change number ``change`` did so before."""
    if change in tables.changes():
        return
    # Parsed once, read several times.
    arrived = tables.stored(tables.write("messages", earliest_deliveries(messages)), MESSAGES)
    message_parts = tables.touched(arrived.select("message_id"))
    known = tables.read("messages", message_parts)
    before = known.select(F.col("message_id").alias("_id"), F.struct("publish_time", "data").alias("_before"), F.col("row_key").alias("_old_key"))
    changed_in = tables.write("messages", (
        arrived.join(before, F.col("message_id") == F.col("_id"), "left")
        .where(F.col("_before").isNull() | (F.struct("publish_time", "data") < F.col("_before"))).drop("_id", "_before")))
    changed = tables.stored(changed_in, f"{MESSAGES}, _old_key string")
    ids, news = changed.select("message_id"), changed.drop("_old_key")

    named = news.where("row_key != ''")
    member_parts = tables.touched(named.select("row_key").union(changed.where("_old_key != ''").select("_old_key")))
    messages_in = tables.write("messages", known.join(ids, "message_id", "left_anti").unionByName(news))
    members_in = tables.write("members", tables.read("members", member_parts).join(ids, "message_id", "left_anti").unionByName(named))
    latest = (tables.stored(members_in, MESSAGES).groupBy("row_key")
              .agg(F.max(F.struct("publish_time", "message_id", "data")).alias("_last")).select("_last.*"))
    current_in = tables.write("current", typed_members(latest, as_of))
    tables.record(change, {"messages": (messages_in, message_parts), "members": (members_in, member_parts), "current": (current_in, member_parts)})


def follow_members(spark: SparkSession, folder: str, home: str, name_glob: str = "*", as_of: str = members.DEFAULT_AS_OF,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has arrived in ``folder`` since the last run and return one row per member.

    State and stream progress lie under ``home`` and belong together.
    """
    tables = member_tables(spark, home, as_of)
    query = (read_messages(spark, folder, name_glob, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, number: apply_messages(tables, batch, number, as_of))
             .option("checkpointLocation", f"{home.rstrip('/')}/_progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read("current")
