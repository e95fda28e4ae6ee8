"""Import of a nested personnel file: one ordered list of packed postings per employee.

A posting is the text ``department,salary``; the department may hold commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import scale_to_int


def _salary_text(posting: Column) -> Column:
    return F.substring_index(posting, ",", -1)


def _department(posting: Column) -> Column:
    """The text before the last comma as it stands; null when there is none."""
    before = F.left(posting, F.length(posting) - F.length(_salary_text(posting)) - 1)
    return F.when(before != "", before)


def import_postings(people: DataFrame, factor: float = 1.2, department: str = "Engineering",
                    key: str = "emp_id", postings: str = "postings") -> DataFrame:
    """One row per list entry: ``key``, zero-based ``position``, ``department``, ``raised_salary`` and ``ever_in_department``.

    The salary is raised by ``factor`` exactly and cut off to a whole number;
    text that is no number gives null.  ``ever_in_department`` tells whether
    any posting of the employee's list was in ``department``.  Null and empty
    lists give no rows.
    """
    ever = F.array_contains(F.transform(F.col(postings), lambda p: F.coalesce(_department(p), F.lit(""))), department)
    rows = people.select(F.col(key), ever.alias("ever_in_department"), F.posexplode(postings).alias("position", "_posting"))
    posting = F.col("_posting")
    return rows.select(key, "position", _department(posting).alias("department"),
                       scale_to_int(_salary_text(posting), factor, "bigint").alias("raised_salary"), "ever_in_department")
