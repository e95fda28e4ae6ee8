"""Reporting lines and type 2 history against their SQL and against plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import staff, upserts
from tidewater.operators.hierarchy import lines_of_descent
from tidewater.plans.staff import HISTORY_SCHEMA, history


def by_hand(rows: list[tuple]) -> dict:
    """Root, depth and descendants by walking up from every node."""
    up, walks = {i: p for i, p in rows}, {}
    for node in up:
        walk, at = [node], node
        while up[at] in up and up[at] != at and len(walk) <= len(up):
            at = up[at]
            walk.append(at)
        walks[node] = None if len(walk) > len(up) else walk
    below = dict.fromkeys(up, 0)
    for walk in walks.values():
        for boss in (walk or [])[1:]:
            below[boss] += 1
    return {n: (w[-1], len(w) - 1, below[n]) if w else (None, None, None) for n, w in walks.items()}


SHAPES = {
    "empty": [],
    "alone": [(1, None)],
    "own manager": [(1, 1), (2, 1), (3, 2), (4, 99)],
    "loop with people below": [(1, 2), (2, 3), (3, 1), (4, 3), (5, 4), (6, None), (7, 6)],
    "chain": [(i, i - 1) for i in range(1000)],
    "wide and deep": [(0, None)] + [(i, (i - 1) // 3 if i % 5 else i - 1) for i in range(1, 400)] + [(i, 7) for i in range(1000, 1300)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_lines_equal_walking_up(spark, shape):
    rows = SHAPES[shape]
    got = lines_of_descent(spark.createDataFrame(rows, "id long, parent long"), "id", "parent").collect()
    assert len(got) == len(rows) and {r.id: tuple(r)[1:] for r in got} == by_hand(rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reporting_lines_match_sql(spark, data_root, which):
    assert_same_bag(staff.staff_reporting_lines(spark, f"{data_root}/{which}"), duck(f"{data_root}/{which}"), staff.REPORTING_LINES_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_matches_sql_and_a_rerun_adds_nothing(spark, data_root, which):
    root = f"{data_root}/{which}"
    for _ in range(2):
        assert_same_bag(upserts.staff_history(spark, root), duck(root), upserts.HISTORY_SQL)


def test_current_versions_equal_the_upserts(spark, sf0001):
    from tidewater.operators.upsert import merge
    from tidewater.sources.tables import read_table
    people, changes = (read_table(spark, sf0001, t) for t in ("staff", "staff_updates"))
    table = people.select(*upserts.CHANGE_COLUMNS)
    for batch in (1, 2, 3):
        table = merge(table, changes.where(f"batch_no = {batch}").select(*upserts.CHANGE_COLUMNS), ["emp_id"])
    current = history(people, changes.where("batch_no <= 3")).where("is_current").select(*upserts.CHANGE_COLUMNS)
    assert current.exceptAll(table).count() == 0 and table.exceptAll(current).count() == 0


def test_history_rules(spark):
    people = spark.createDataFrame([(1, "a", 10, None), (2, "b", 20, "x")], "emp_id long, emp_name string, salary long, department string")
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [(9, 2, 1, "a", 11, None, day(9)), (3, 1, 1, "a", 10, None, day(2)), (4, 3, 1, "a", 10, None, day(10)), (5, 1, 2, None, None, None, day(2)),
         (6, 1, None, "n", 1, "y", day(2)), (7, 2, None, "n", 1, "y", day(9)), (8, 2, 3, "c", 5, "z", day(9)), (10, 3, 3, "c", 5, "z", day(10))],
        "change_id long, batch_no int, emp_id long, emp_name string, salary long, department string, changed_at timestamp_ntz")
    got = {tuple(r) for r in history(people, changes).collect()}
    assert got == {
        (1, "a", 10, None, None, day(9), False), (1, "a", 11, None, day(9), day(10), False), (1, "a", 10, None, day(10), None, True),
        (2, "b", 20, "x", None, day(2), False), (2, None, None, None, day(2), None, True), (3, "c", 5, "z", day(9), None, True),
        (None, "n", 1, "y", day(2), None, True), (None, "n", 1, "y", day(9), None, True)}
    assert history(people.limit(0), changes.limit(0)).count() == 0
