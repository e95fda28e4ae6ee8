"""Monthly deliveries into a stored table; all rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from tidewater.etl import month_files

SCHEMA = "id long, day string, note string"
FIRST = [(1, "2024-01-05", "a"), (1, "2024-01-05", "a"), (2, "2024-02-01", " b "), (3, "2025-01-31", ""), (4, "no date", None), (5, None, "c")]
JANUARY = [(1, "2024-01-05", "mended"), (6, "2024-01-31", None)]


@pytest.fixture
def load(spark, tmp_path):
    home = str(tmp_path / "table")

    def one(name: str, rows: list[tuple] | None = None) -> Counter:
        path = str(tmp_path / name)
        if rows is not None:
            spark.createDataFrame(rows, SCHEMA).write.parquet(path)
        return Counter(tuple(r) for r in month_files.load_months(spark, path, "notes", home, SCHEMA, "day").drop("load_month").collect())
    return one


def test_a_later_delivery_replaces_its_months_only(load):
    assert load("first", FIRST) == Counter(FIRST)
    mended = Counter([*FIRST[2:], *JANUARY])  # January 2025 stays
    assert load("second", JANUARY) == mended
    assert load("second") == mended


def test_rows_without_a_month_are_replaced_together(load):
    load("first", FIRST)
    assert load("undated", [(7, "31/12/2024", "d")]) == Counter([*FIRST[:4], (7, "31/12/2024", "d")])


def test_an_empty_delivery_changes_nothing(load):
    assert load("none", []) == Counter()
    load("first", FIRST)
    assert load("none") == Counter(FIRST)


def test_a_delivery_that_fails_leaves_the_table(load, spark, tmp_path, monkeypatch):
    load("first", FIRST)
    with monkeypatch.context() as stopped:
        stopped.setattr(month_files.MonthlyTables, "record", lambda *_: 1 / 0)  # a stop before the record
        with pytest.raises(ZeroDivisionError):
            load("second", JANUARY)
    stored = month_files.MonthlyTables(spark, str(tmp_path / "table"), {"notes": "load_month"}, {"notes": f"{SCHEMA}, load_month date"}, 1)
    assert Counter(tuple(r)[:3] for r in stored.read("notes").collect()) == Counter(FIRST)
    assert load("second") == Counter([*FIRST[2:], *JANUARY])
