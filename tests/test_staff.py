"""Staff reports against their SQL statements, plus round trips and schema checks."""

from __future__ import annotations

import json
import os

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import staff

CASES = [
    (staff.staff_age_bands, staff.AGE_BANDS_SQL),
    (staff.staff_department_fix, staff.DEPARTMENT_FIX_SQL),
    (staff.staff_manager_lookup, staff.MANAGER_LOOKUP_SQL),
    (staff.staff_salary_summary, staff.SALARY_SUMMARY_SQL),
    (staff.staff_same_age_pair_counts, staff.SAME_AGE_PAIR_COUNTS_SQL),
    (staff.staff_department_stats, staff.DEPARTMENT_STATS_SQL),
    (staff.staff_department_avg_filtered, staff.DEPARTMENT_AVG_FILTERED_SQL),
    (staff.staff_ages_by_department, staff.AGES_BY_DEPARTMENT_SQL),
    (staff.staff_salary_share, staff.SALARY_SHARE_SQL),
    (staff.staff_department_context, staff.DEPARTMENT_CONTEXT_SQL),
    (staff.staff_running_salary_by_age, staff.RUNNING_SALARY_BY_AGE_SQL),
    (staff.staff_top_paid, staff.TOP_PAID_SQL),
    (staff.staff_department_ranks, staff.DEPARTMENT_RANKS_SQL),
    (staff.staff_global_ranks, staff.GLOBAL_RANKS_SQL),
    (staff.staff_global_neighbours, staff.GLOBAL_NEIGHBOURS_SQL),
    (staff.staff_global_running, staff.GLOBAL_RUNNING_SQL),
    (staff.staff_email_parts, staff.EMAIL_PARTS_SQL),
    (staff.staff_union_all, staff.UNION_ALL_SQL),
    (staff.staff_union_distinct, staff.UNION_DISTINCT_SQL),
    (staff.staff_schema_enforce, staff.SCHEMA_ENFORCE_SQL),
    (staff.staff_csv_round_trip, staff.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_staff_job_matches_sql(spark, job, sql, which):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_messages_round_trip(spark, which, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    out = staff.staff_json_messages(spark, root, folder=str(tmp_path / "msgs"))
    got = sorted((json.dumps(json.loads(r.value), sort_keys=True) for r in out.collect()))
    con = duck(root)
    want = []
    cols = [d[0] for d in con.execute("SELECT * FROM staff LIMIT 0").description]
    for row in con.execute("SELECT * FROM staff").fetchall():
        want.append(json.dumps(dict(zip(cols, row)), sort_keys=True))
    assert got == sorted(want)
    assert all(len(json.loads(v)) == 8 for v in got)


def test_exploding_department_ages_gives_back_the_ages(spark, odd):
    from pyspark.sql import functions as F

    from tidewater.sources.tables import read_table
    lists = staff.staff_ages_by_department(spark, odd)
    exploded = lists.select("department", F.explode("ages").alias("age"))
    raw = read_table(spark, odd, "staff").where(F.col("age").isNotNull()).select("department", "age")
    assert exploded.exceptAll(raw).count() == 0 and raw.exceptAll(exploded).count() == 0
    assert lists.where(F.col("age_count") != F.size("ages")).count() == 0
    assert lists.where(~F.array_contains("ages", F.get("ages", 0)) & (F.size("ages") > 0)).count() == 0
