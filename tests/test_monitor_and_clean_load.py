"""The stream monitor for any order of arrival, and the clean load of the shop tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import member_rules
import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import members, shop_loads
from tidewater.sources.tables import read_table
from tidewater.streaming.members import MESSAGE_SCHEMA
from tidewater.streaming.monitor import monitor


@pytest.fixture(autouse=True)
def few_parts(spark):
    spark.conf.set("tidewater.upsert.buckets", "2")
    yield
    spark.conf.unset("tidewater.upsert.buckets")


def by_hand(rows: list[tuple]) -> set[tuple]:
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    first: dict = {}
    for message, time, _ in rows:
        first[message] = min(first.get(message, time), time)
    came, bad = Counter(hour(t) for _, t, _ in rows), Counter(hour(t) for _, t, d in rows if not member_rules.accepted(d))
    new = Counter(map(hour, first.values()))
    return {(h, n, new[h], n - new[h], bad[h]) for h, n in came.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_monitor_equals_the_rules_on_whole_tables(spark, data_root, which):
    root = f"{data_root}/{which}"
    rows = [(r.message_id, r.publish_time, r.data) for r in read_table(spark, root, "member_messages").collect()]
    assert {tuple(r) for r in members.member_stream_monitor(spark, root).collect()} == by_hand(rows)


def test_a_late_first_delivery_moves_its_message(spark, tmp_path):
    at = lambda hour, minute: dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    rows = [("a", at(11, 5), "{}"), ("b", at(11, 6), "made up: no message"), ("a", at(9, 1), "{}"), ("b", at(11, 1), "{}"), ("a", at(10, 0), "{}")]
    source, home = str(tmp_path / "in"), str(tmp_path / "home")
    for n in range(0, len(rows), 2):  # a stop after every file
        spark.createDataFrame(rows[n: n + 2], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        assert {tuple(r) for r in monitor(spark, source, home).collect()} == by_hand(rows[: n + 2])
    assert {tuple(r) for r in monitor(spark, source, home).collect()} == by_hand(rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_clean_load_matches_sql_and_its_references_hold(spark, data_root, which):
    root = f"{data_root}/{which}"
    for _ in range(2):
        counts = shop_loads.shop_clean_load(spark, root)
    assert_same_bag(counts, duck(root), shop_loads.CLEAN_LOAD_SQL)
    kept = defaultdict(int, {r.table_name: r.kept_rows for r in counts.collect()})
    for table, n in kept.items():
        clean = spark.table(f"clean_{table}")
        assert clean.columns == read_table(spark, root, table).columns and clean.count() == n == clean.distinct().count()
    lines = spark.table("clean_shop_order_items")
    assert lines.join(spark.table("clean_shop_orders"), "order_id", "left_anti").count() == 0
    assert spark.table("clean_shop_quarantine").count() == sum(r.quarantined_rows for r in counts.collect())
