"""Staff upsert jobs over versioned Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.etl.batches import apply_batches, store, stored_table, upsert
from tidewater.operators.upsert import key_buckets, map_source
from tidewater.plans import staff
from tidewater.session import scratch_root
from tidewater.sources.catalog import insert_rows, replace_table, table_exists, truncate_table
from tidewater.sources.tables import Tables

CHANGE_COLUMNS = ["emp_id", "emp_name", "salary", "department"]
CHANGE_SCHEMA = "emp_id bigint, emp_name string, salary bigint, department string"
STAFF_COLUMNS = ("emp_id bigint, emp_name string, age int, email string, salary bigint, department string, "
                 "mgr_id bigint, location string")


def _home(spark: SparkSession, root: str, name: str) -> str:
    tag = hashlib.md5(root.encode()).hexdigest()[:10]
    return f"{scratch_root(spark).rstrip('/')}/tables/{name}-{tag}"


def _batch(updates: DataFrame, batch: int) -> DataFrame:
    return updates.where(F.col("batch_no") == F.lit(batch)).select(*CHANGE_COLUMNS)


def _upserted(people: DataFrame, source: DataFrame, schema: str, table: str, location: str) -> DataFrame:
    """Store ``people`` as the table and merge one batch into it."""
    tables = stored_table(people.sparkSession, table, location, "emp_id", schema)
    store(tables, table, people, tables.place + 1)
    upsert(tables, table, source, tables.place + 1)
    return tables.read(table)


def staff_upsert(spark: SparkSession, root: str, batch: int = 1, table: str = "staff_current") -> DataFrame:
    """Store the staff table (four columns), apply one change batch and commit the new version."""
    t = Tables(spark, root)
    return _upserted(t.staff.select(*CHANGE_COLUMNS), _batch(t.staff_updates, batch), CHANGE_SCHEMA, table, _home(spark, root, table))


UPSERT_SQL = """
WITH src AS (SELECT emp_id, emp_name, salary, department FROM staff_updates WHERE batch_no = 1)
SELECT s.emp_id,
       CASE WHEN m.emp_id IS NOT NULL THEN m.emp_name ELSE s.emp_name END AS emp_name,
       CASE WHEN m.emp_id IS NOT NULL THEN m.salary ELSE s.salary END AS salary,
       CASE WHEN m.emp_id IS NOT NULL THEN m.department ELSE s.department END AS department
FROM staff s LEFT JOIN src m ON s.emp_id = m.emp_id
UNION ALL
SELECT * FROM src WHERE emp_id IS NULL OR emp_id NOT IN (SELECT emp_id FROM staff WHERE emp_id IS NOT NULL)
"""


def staff_upsert_mapped(spark: SparkSession, root: str, batch: int = 1,
                        table: str = "staff_full_current") -> DataFrame:
    """Upsert one change batch into the full staff table, touching only the mapped columns."""
    t = Tables(spark, root)
    mapping = {"emp_id": "emp_id", "emp_name": "emp_name", "salary": "salary", "department": "department"}
    source = map_source(t.staff_updates.where(F.col("batch_no") == F.lit(batch)), mapping)
    return _upserted(t.staff, source, STAFF_COLUMNS, table, _home(spark, root, table))


UPSERT_MAPPED_SQL = """
WITH src AS (SELECT emp_id, emp_name, salary, department FROM staff_updates WHERE batch_no = 1)
SELECT s.emp_id,
       CASE WHEN m.emp_id IS NOT NULL THEN m.emp_name ELSE s.emp_name END AS emp_name, s.age, s.email,
       CASE WHEN m.emp_id IS NOT NULL THEN m.salary ELSE s.salary END AS salary,
       CASE WHEN m.emp_id IS NOT NULL THEN m.department ELSE s.department END AS department,
       s.mgr_id, s.location
FROM staff s LEFT JOIN src m ON s.emp_id = m.emp_id
UNION ALL
SELECT emp_id, emp_name, NULL::INTEGER, NULL::VARCHAR, salary, department, NULL::BIGINT, NULL::VARCHAR FROM src
WHERE emp_id IS NULL OR emp_id NOT IN (SELECT emp_id FROM staff WHERE emp_id IS NOT NULL)
"""


def staff_upsert_batches(spark: SparkSession, root: str, table: str = "staff_from_batches",
                         location: str | None = None) -> DataFrame:
    """Build the employee table from empty by applying every change batch in order; resumable."""
    t = Tables(spark, root)
    where = location or _home(spark, root, table)
    return apply_batches(spark, t.staff_updates, "batch_no", CHANGE_COLUMNS, CHANGE_SCHEMA, "emp_id", table, where)


UPSERT_BATCHES_SQL = """
SELECT emp_id, emp_name, salary, department FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY batch_no DESC) AS rn
  FROM staff_updates WHERE emp_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT emp_id, emp_name, salary, department FROM staff_updates WHERE emp_id IS NULL
"""


def staff_history(spark: SparkSession, root: str, table: str = "staff_history") -> DataFrame:
    """Empty the stored type 2 history and fill it again with every version of every employee."""
    t = Tables(spark, root)
    if table_exists(spark, table):
        truncate_table(spark, table)
    else:
        empty = spark.createDataFrame([], staff.HISTORY_SCHEMA)
        replace_table(empty, table, _home(spark, root, table), bucket_by=(key_buckets(spark), ["emp_id"]))
    insert_rows(staff.history(t.staff, t.staff_updates), table)
    return spark.table(table)


HISTORY_SQL = """
WITH steps AS (
  SELECT emp_id, emp_name, salary, department, NULL::TIMESTAMP AS valid_from, 0 AS batch_no, 0 AS change_id FROM staff
  UNION ALL SELECT emp_id, emp_name, salary, department, changed_at, batch_no, change_id FROM staff_updates),
told AS (
  SELECT *, ROW_NUMBER() OVER w AS n, LAG(emp_name) OVER w AS old_name, LAG(salary) OVER w AS old_salary, LAG(department) OVER w AS old_department
  FROM steps WHERE emp_id IS NOT NULL WINDOW w AS (PARTITION BY emp_id ORDER BY batch_no, valid_from NULLS FIRST, change_id)),
versions AS (
  SELECT * FROM told WHERE n = 1 OR emp_name IS DISTINCT FROM old_name OR salary IS DISTINCT FROM old_salary
    OR department IS DISTINCT FROM old_department)
SELECT emp_id, emp_name, salary, department, valid_from, LEAD(valid_from) OVER w AS valid_to, LEAD(n) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY emp_id ORDER BY n)
UNION ALL SELECT emp_id, emp_name, salary, department, valid_from, NULL, TRUE FROM steps WHERE emp_id IS NULL
"""
