"""The table of current members against a plain-Python statement of its rules, for any order of arrival."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import member_rules
import pytest

from tidewater.jobs import members as jobs
from tidewater.plans.members import DEFAULT_AS_OF
from tidewater.sources.parts import PartedTables
from tidewater.sources.tables import read_table
from tidewater.streaming.current_members import follow_members
from tidewater.streaming.members import MESSAGE_SCHEMA

AS_OF = dt.datetime.fromisoformat(DEFAULT_AS_OF)


@pytest.fixture(autouse=True)
def few_parts(spark):
    spark.conf.set("tidewater.upsert.buckets", "2")
    yield
    spark.conf.unset("tidewater.upsert.buckets")


def by_hand(messages: list[tuple]) -> dict:
    """Current row of each member from (message_id, publish_time, data) in any order."""
    first: dict = {}
    for message, time, data in messages:
        if member_rules.accepted(data):
            first[message] = min(first.get(message, (time, data)), (time, data))
    latest: dict = {}
    for message, (time, data) in first.items():
        key = member_rules.member_row(data, AS_OF)["row_key"]
        if key:
            latest[key] = max(latest.get(key, (time, message, data)), (time, message, data))
    return {key: {**member_rules.member_row(data, AS_OF), "message_id": message, "publish_time": time.replace(tzinfo=None)}
            for key, (time, message, data) in latest.items()}


def found(table) -> dict:
    rows = [r.asDict() for r in table.collect()]
    assert len({r["row_key"] for r in rows}) == len(rows)
    return {r["row_key"]: r for r in rows}


# Made-up messages.  The late delivery of m1 is the earlier one and names another member.
MADE_UP = [
    ("m1", "10:05", {"row_key": "a", "name": "ann"}), ("m1", "10:01", {"row_key": "b", "name": "bob"}), ("m2", "10:02", {"row_key": "a", "name": "old ann"}),
    ("m3", "10:03", {"row_key": "b", "name": "bea"}), ("m4", "10:03", {"row_key": "b", "name": "ben"}), ("m5", "10:04", {"row_key": ""}),
    ("m6", "10:04", {"row_key": None}), ("m7", "10:09", "not json"), ("m8", "10:06", {"row_key": "c", "age": 5}), ("m8", "10:06", {"row_key": "c", "age": 4}),
]


def messages() -> list[tuple]:
    time = lambda text: dt.datetime.fromisoformat(f"2024-03-01T{text}:00+00:00")
    return [(m, time(t), d if isinstance(d, str) else json.dumps(d)) for m, t, d in MADE_UP]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 0, 3, 2]])
def test_any_order_of_arrival_gives_the_same_members(spark, tmp_path, order):
    rows, source = messages(), tmp_path / "in"
    want = by_hand(rows)
    assert want["a"]["name"] == "Old Ann" and want["b"]["message_id"] == "m4" and want["c"]["age"] == 4
    for step, piece in enumerate(order):
        spark.createDataFrame(rows[piece::4], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        if step % 2:  # two deliveries, then a stop
            got = found(follow_members(spark, str(source), str(tmp_path / "home"), max_files_per_trigger=1))
    assert got == want
    assert found(follow_members(spark, str(source), str(tmp_path / "home"))) == want


def test_a_stop_before_the_record_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    rows, source, home = messages(), str(tmp_path / "in"), str(tmp_path / "home")
    spark.createDataFrame(rows[:5], MESSAGE_SCHEMA).coalesce(1).write.parquet(source)
    follow_members(spark, source, home)
    spark.createDataFrame(rows[5:] + rows[:2], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    record = PartedTables.record
    with monkeypatch.context() as stopped, pytest.raises(Exception, match="made-up stop"):
        stopped.setattr(PartedTables, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up stop")))
        follow_members(spark, source, home)
    assert PartedTables.record is record
    assert found(follow_members(spark, source, home)) == by_hand(rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_equals_the_rules_on_whole_tables(spark, data_root, which):
    root = f"{data_root}/{which}"
    rows = [(r.message_id, r.publish_time, r.data) for r in read_table(spark, root, "member_messages").collect()]
    got = found(jobs.member_current(spark, root))
    want = by_hand(rows)
    assert got.keys() == want.keys()
    for key in itertools.islice(want, None):
        assert got[key] == want[key]
