"""Staff jobs and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import staff
from tidewater.plans.schemas import STAFF_SCHEMA, enforce_schema
from tidewater.session import job_folder, scratch_root
from tidewater.sources.catalog import replace_table
from tidewater.sources.files import read_csv_inferred, to_json_text, write_csv, write_json_lines
from tidewater.sources.tables import Tables


def _staff(spark, root):
    return Tables(spark, root).staff


def staff_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Age band (Young, middle, Old) of every employee."""
    return staff.age_bands(_staff(spark, root))


AGE_BANDS_SQL = """
SELECT emp_id, age, CASE WHEN age <= 30 THEN 'Young' WHEN age < 50 THEN 'middle' ELSE 'Old' END AS age_band FROM staff
"""


def staff_department_fix(spark: SparkSession, root: str) -> DataFrame:
    """Staff with known department misspellings corrected."""
    return staff.department_fix(_staff(spark, root))


DEPARTMENT_FIX_SQL = """
SELECT emp_id, emp_name, age, email, salary,
       CASE department WHEN 'Enginering' THEN 'Engineering' WHEN 'Finanse' THEN 'Finance' ELSE department END
         AS department, mgr_id, location
FROM staff
"""


def staff_manager_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with the manager's name and salary."""
    return staff.manager_lookup(_staff(spark, root))


MANAGER_LOOKUP_SQL = """
SELECT e.emp_id, e.emp_name, e.mgr_id, m.emp_name AS manager_name, m.salary AS manager_salary
FROM staff e JOIN staff m ON e.mgr_id = m.emp_id
"""


def staff_same_age_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Employees and ordered peer pairs per (manager, age)."""
    return staff.same_age_pair_counts(_staff(spark, root))


SAME_AGE_PAIR_COUNTS_SQL = """
SELECT mgr_id, age, COUNT(*) AS employees, COUNT(*) * COUNT(*) AS ordered_pairs
FROM staff WHERE mgr_id IS NOT NULL AND age IS NOT NULL GROUP BY mgr_id, age
"""


def staff_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, total, count and mean salary over all staff."""
    return staff.salary_summary(_staff(spark, root))


SALARY_SUMMARY_SQL = """
SELECT MIN(salary) AS min_salary, MAX(salary) AS max_salary, SUM(salary)::BIGINT AS total_salary,
       COUNT(salary) AS salary_count, COUNT(*) AS employee_count, AVG(salary) AS avg_salary
FROM staff
"""


def staff_department_stats(spark: SparkSession, root: str) -> DataFrame:
    """Head count and salary statistics per department."""
    return staff.department_stats(_staff(spark, root))


DEPARTMENT_STATS_SQL = """
SELECT department, COUNT(*) AS employee_count, MIN(salary) AS min_salary, MAX(salary) AS max_salary,
       SUM(salary)::BIGINT AS total_salary, AVG(salary) AS avg_salary
FROM staff GROUP BY department
"""


def staff_department_avg_filtered(spark: SparkSession, root: str, min_age: int = 30) -> DataFrame:
    """Mean salary per department over employees older than min_age."""
    return staff.department_avg_filtered(_staff(spark, root), min_age)


DEPARTMENT_AVG_FILTERED_SQL = """
SELECT department, AVG(salary) AS avg_salary FROM staff WHERE age > 30 GROUP BY department
"""


def staff_ages_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Sorted list of each department's ages and its length."""
    return staff.ages_by_department(_staff(spark, root))


AGES_BY_DEPARTMENT_SQL = """
SELECT department, COALESCE(LIST(age ORDER BY age) FILTER (WHERE age IS NOT NULL), []) AS ages,
       COUNT(age)::INT AS age_count
FROM staff GROUP BY department
"""


def staff_salary_share(spark: SparkSession, root: str) -> DataFrame:
    """Each salary beside the company total and its percent share."""
    return staff.salary_share(_staff(spark, root))


SALARY_SHARE_SQL = """
SELECT emp_id, salary, (SELECT SUM(salary) FROM staff)::BIGINT AS total_salary,
       CASE WHEN (SELECT SUM(salary) FROM staff) = 0 THEN NULL
            ELSE salary * 100.0 / (SELECT SUM(salary) FROM staff) END AS salary_pct
FROM staff
"""


def staff_department_context(spark: SparkSession, root: str) -> DataFrame:
    """Each salary beside its department's total, mean, count and minimum."""
    return staff.department_context(_staff(spark, root))


DEPARTMENT_CONTEXT_SQL = """
SELECT emp_id, department, salary, SUM(salary) OVER w::BIGINT AS dept_total, AVG(salary) OVER w AS dept_avg,
       COUNT(salary) OVER w AS dept_count, MIN(salary) OVER w AS dept_min
FROM staff WINDOW w AS (PARTITION BY department)
"""


def staff_running_salary_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Running salary per department in age order, equal ages sharing a value."""
    return staff.running_salary_by_age(_staff(spark, root))


RUNNING_SALARY_BY_AGE_SQL = """
SELECT emp_id, department, age, salary,
       SUM(salary) OVER (PARTITION BY department ORDER BY age ASC NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_salary
FROM staff
"""


def staff_top_paid(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Employees holding the top n distinct salaries of each department."""
    return staff.top_paid(_staff(spark, root), n)


TOP_PAID_SQL = """
SELECT * FROM (
  SELECT emp_id, emp_name, department, salary,
         DENSE_RANK() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INT AS salary_rank
  FROM staff) WHERE salary_rank <= 3
"""


def staff_department_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank, dense rank and row number by salary within each department."""
    return staff.department_ranks(_staff(spark, root))


DEPARTMENT_RANKS_SQL = """
SELECT emp_id, department, salary,
       RANK() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INT AS salary_rank,
       DENSE_RANK() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INT AS salary_dense_rank,
       ROW_NUMBER() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST, emp_id)::INT AS row_no
FROM staff
"""


def staff_global_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank, dense rank and row number by salary over the whole company."""
    return staff.global_ranks(_staff(spark, root))


GLOBAL_RANKS_SQL = """
SELECT emp_id, salary, RANK() OVER (ORDER BY salary DESC NULLS LAST) AS salary_rank,
       DENSE_RANK() OVER (ORDER BY salary DESC NULLS LAST) AS salary_dense_rank,
       ROW_NUMBER() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS row_no
FROM staff
"""


def staff_global_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next salary in employee-id order over the whole company."""
    return staff.global_neighbours(_staff(spark, root))


GLOBAL_NEIGHBOURS_SQL = """
SELECT emp_id, salary, LAG(salary) OVER (ORDER BY emp_id) AS prev_salary,
       LEAD(salary) OVER (ORDER BY emp_id) AS next_salary
FROM staff
"""


def staff_global_running(spark: SparkSession, root: str) -> DataFrame:
    """Running salary total and mean over the whole company in age order."""
    return staff.global_running(_staff(spark, root))


GLOBAL_RUNNING_SQL = """
SELECT emp_id, age, salary, SUM(salary) OVER w::BIGINT AS running_total, AVG(salary) OVER w AS running_avg
FROM staff WINDOW w AS (ORDER BY age ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def staff_email_parts(spark: SparkSession, root: str) -> DataFrame:
    """Mailbox and domain of each email."""
    return staff.email_parts(_staff(spark, root))


EMAIL_PARTS_SQL = """
SELECT emp_id, split_part(email, '@', 1) AS mailbox,
       CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS domain
FROM staff
"""


def staff_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Staff and change rows stacked by column position."""
    t = Tables(spark, root)
    return staff.union_all(t.staff, t.staff_updates)


UNION_ALL_SQL = """
SELECT emp_id, emp_name, salary, department FROM staff
UNION ALL SELECT emp_id, emp_name, salary, department FROM staff_updates
"""


def staff_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Staff and change rows stacked, exact duplicates removed."""
    t = Tables(spark, root)
    return staff.union_distinct(t.staff, t.staff_updates)


UNION_DISTINCT_SQL = """
SELECT emp_id, emp_name, salary, department FROM staff
UNION SELECT emp_id, emp_name, salary, department FROM staff_updates
"""


def staff_schema_enforce(spark: SparkSession, root: str, quarantine: str | None = None,
                         table: str = "staff_quarantine") -> DataFrame:
    """Rows satisfying the declared staff schema; the others go to the quarantine table.

    The quarantine (values plus the null required column) is written as a
    new version of ``table`` under ``quarantine`` (default: the scratch root).
    """
    passed, rejected = enforce_schema(_staff(spark, root), STAFF_SCHEMA)
    replace_table(rejected, table, quarantine or f"{scratch_root(spark).rstrip('/')}/tables/{table}")
    return passed


SCHEMA_ENFORCE_SQL = """
SELECT * FROM staff WHERE emp_id IS NOT NULL AND emp_name IS NOT NULL AND email IS NOT NULL
  AND salary IS NOT NULL AND department IS NOT NULL
"""


def staff_csv_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write staff as CSV with a header and read it back with detected types.

    An existing ``path`` is an error and stays as it is.
    Without ``path`` a fresh folder under the scratch root is used.
    """
    target = path or job_folder(spark, "staff_csv")
    write_csv(_staff(spark, root), target, header=True)
    back = read_csv_inferred(spark, target).select(
        *[F.col(f.name).cast(f.dataType) for f in STAFF_SCHEMA.fields])
    return back


CSV_ROUND_TRIP_SQL = "SELECT * FROM staff"


def staff_json_messages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append one JSON message per staff row to the text files in ``folder`` and return this run's messages.

    Without ``folder`` a fresh one under the scratch root is used.
    """
    people = _staff(spark, root)
    write_json_lines(people, folder or job_folder(spark, "staff_messages"))
    return to_json_text(people)


def staff_reporting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Top manager, level and team size of every employee."""
    return staff.reporting_lines(_staff(spark, root))


REPORTING_LINES_SQL = """
WITH RECURSIVE up AS (
  SELECT s.emp_id, CASE WHEN m.emp_id = s.emp_id THEN NULL ELSE m.emp_id END AS mgr_id
  FROM staff s LEFT JOIN staff m ON s.mgr_id = m.emp_id),
lines(emp_id, top_id, level) AS (
  SELECT emp_id, emp_id, 0 FROM up WHERE mgr_id IS NULL
  UNION ALL SELECT u.emp_id, l.top_id, l.level + 1 FROM up u JOIN lines l ON u.mgr_id = l.emp_id),
above(emp_id, boss) AS (
  SELECT emp_id, mgr_id FROM up WHERE mgr_id IS NOT NULL AND emp_id IN (SELECT emp_id FROM lines)
  UNION ALL SELECT a.emp_id, u.mgr_id FROM above a JOIN up u ON a.boss = u.emp_id WHERE u.mgr_id IS NOT NULL)
SELECT s.emp_id, l.top_id, l.level, CASE WHEN l.top_id IS NOT NULL THEN (SELECT COUNT(*) FROM above WHERE boss = s.emp_id) END AS team_size
FROM staff s LEFT JOIN lines l ON s.emp_id = l.emp_id
"""
