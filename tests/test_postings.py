"""The import of packed postings, on made-up lists."""

from __future__ import annotations

from tidewater.etl.postings import import_postings


def test_postings_keep_their_order_and_are_raised_exactly(spark):
    people = spark.createDataFrame(
        [(1, ["Sales,10", "R, D & Engineering,35", "Sales,10", ",", "no comma", " ,-7"]), (2, ["Engineering,9007199254740993", "Engineering,x1"]), (3, []), (4, None),
         (5, [None, "engineering,1.5"])], "emp_id long, postings array<string>")
    got = sorted((tuple(r) for r in import_postings(people).collect()), key=lambda r: r[:2])
    assert got == [
        (1, 0, "Sales", 12, False), (1, 1, "R, D & Engineering", 42, False), (1, 2, "Sales", 12, False), (1, 3, None, None, False), (1, 4, None, None, False),
        (1, 5, " ", -8, False), (2, 0, "Engineering", 10808639105689191, True), (2, 1, "Engineering", None, True), (5, 0, None, None, False),
        (5, 1, "engineering", 1, False)]
