"""Staff reports.

Departments are compared as exact text and a null department is a group of
its own.  Per-department figures are aggregated first and joined back (or
computed on bucketed ranges), never by sending a whole department to one
task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import classify, update_where
from tidewater.operators import global_windows as gw
from tidewater.operators.hierarchy import lines_of_descent

# Misspellings rewritten by the department fix (wrong text -> right text).
DEPARTMENT_FIXES = {"Enginering": "Engineering", "Finanse": "Finance"}


def age_bands(staff: DataFrame) -> DataFrame:
    """Young (<= 30), middle (< 50) or Old (everything else, null age included)."""
    age = F.col("age")
    band = classify([(age <= 30, "Young"), (age < 50, "middle")], "Old")
    return staff.select("emp_id", "age", band.alias("age_band"))


def department_fix(staff: DataFrame, fixes: Mapping[str, str] = DEPARTMENT_FIXES) -> DataFrame:
    """Rewrite departments exactly equal to a known misspelling; keep every other value."""
    return staff.withColumn("department", update_where("department", fixes))


def manager_lookup(staff: DataFrame) -> DataFrame:
    """Each employee with their manager's name and salary, one level up; no manager, no row."""
    managers = staff.select(F.col("emp_id").alias("_mgr"), F.col("emp_name").alias("manager_name"),
                            F.col("salary").alias("manager_salary"))
    return (staff.select("emp_id", "emp_name", "mgr_id")
            .join(managers, F.col("mgr_id") == F.col("_mgr"))
            .select("emp_id", "emp_name", "mgr_id", "manager_name", "manager_salary"))


def same_age_pair_counts(staff: DataFrame) -> DataFrame:
    """Per (manager, age), the number of employees n and of ordered peer pairs n * n.

    The pairs themselves grow with the square of a group, so only their
    number is produced; self-pairs and both orders are counted.
    """
    return (staff.where(F.col("mgr_id").isNotNull() & F.col("age").isNotNull())
            .groupBy("mgr_id", "age").agg(F.count(F.lit(1)).alias("employees"))
            .withColumn("ordered_pairs", F.col("employees") * F.col("employees")))


def salary_summary(staff: DataFrame) -> DataFrame:
    """One row of salary minimum, maximum, total, count and mean, plus the head count."""
    return staff.agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
        F.sum("salary").cast("bigint").alias("total_salary"), F.count("salary").alias("salary_count"),
        F.count(F.lit(1)).alias("employee_count"), F.avg("salary").alias("avg_salary"))


def department_stats(staff: DataFrame) -> DataFrame:
    """Head count and salary statistics per department (exact text, null is a group)."""
    return staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.sum("salary").cast("bigint").alias("total_salary"),
        F.avg("salary").alias("avg_salary"))


def department_avg_filtered(staff: DataFrame, min_age: int = 30) -> DataFrame:
    """Average salary per department over employees older than ``min_age``."""
    return (staff.where(F.col("age") > F.lit(min_age))
            .groupBy("department").agg(F.avg("salary").alias("avg_salary")))


def ages_by_department(staff: DataFrame) -> DataFrame:
    """Sorted list of the department's non-null ages (duplicates kept) and its length.

    Only distinct (department, age) pairs with their counts travel through
    the shuffle; each list is expanded from those pairs in its output row.
    """
    pairs = (staff.groupBy("department", "age").agg(F.count(F.lit(1)).alias("_n")))
    per_dept = pairs.groupBy("department").agg(
        F.sort_array(F.collect_list(F.when(F.col("age").isNotNull(), F.struct("age", "_n")))).alias("_pairs"))
    ages = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["age"], p["_n"].cast("int"))))
    return (per_dept.select("department", ages.alias("ages"))
            .withColumn("age_count", F.size("ages").cast("int")))


def salary_share(staff: DataFrame) -> DataFrame:
    """Each salary beside the company total and its percent share (total as a scalar subquery)."""
    total = staff.agg(F.sum("salary")).scalar()
    return staff.select(
        "emp_id", "salary", total.cast("bigint").alias("total_salary"),
        F.try_divide(F.col("salary") * F.lit(100.0), total.cast("double")).alias("salary_pct"))


def department_context(staff: DataFrame) -> DataFrame:
    """Each salary beside its department's total, average, count and minimum."""
    stats = staff.groupBy(F.col("department").alias("_dept")).agg(
        F.sum("salary").cast("bigint").alias("dept_total"), F.avg("salary").alias("dept_avg"),
        F.count("salary").alias("dept_count"), F.min("salary").alias("dept_min"))
    return (staff.select("emp_id", "department", "salary")
            .join(stats, F.col("department").eqNullSafe(F.col("_dept")))
            .select("emp_id", "department", "salary", "dept_total", "dept_avg", "dept_count", "dept_min"))


def running_salary_by_age(staff: DataFrame) -> DataFrame:
    """Running salary total per department in age order; equal ages share a value, null ages first."""
    rows = staff.select("emp_id", "department", "age", "salary")
    return gw.running_totals_by_key(rows, "age", "salary", total_col="running_salary", avg_col=None,
                                    partition_by=["department"], total_type="bigint")


def top_paid(staff: DataFrame, n: int = 3) -> DataFrame:
    """Employees holding the top n distinct salaries of each department (nulls rank last)."""
    order = Window.partitionBy("_department").orderBy(F.desc_nulls_last("_salary"))
    top = (staff.select(F.col("department").alias("_department"), F.col("salary").alias("_salary")).distinct()
           .withColumn("salary_rank", F.dense_rank().over(order)).where(F.col("salary_rank") <= n))
    same = F.col("department").eqNullSafe(F.col("_department")) & F.col("salary").eqNullSafe(F.col("_salary"))
    return staff.join(top, same).select("emp_id", "emp_name", "department", "salary", "salary_rank")


def department_ranks(staff: DataFrame) -> DataFrame:
    """Rank, dense rank and row number by salary (desc, nulls last) within each department."""
    rows = staff.select("emp_id", "department", "salary")
    ranked = gw.ranks(rows, "salary", partition_by=["department"], rank_col="salary_rank",
                      dense_col="salary_dense_rank")
    numbered = gw.row_numbers(ranked, [F.desc_nulls_last("salary"), F.asc("emp_id")], "row_no",
                              partition_by=["department"])
    return numbered.select("emp_id", "department", "salary", F.col("salary_rank").cast("int"),
                           F.col("salary_dense_rank").cast("int"), F.col("row_no").cast("int"))


def global_ranks(staff: DataFrame) -> DataFrame:
    """Rank, dense rank and row number by salary (desc, nulls last) over the whole company."""
    rows = staff.select("emp_id", "salary")
    ranked = gw.ranks(rows, "salary", rank_col="salary_rank", dense_col="salary_dense_rank")
    numbered = gw.row_numbers(ranked, [F.desc_nulls_last("salary"), F.asc("emp_id")], "row_no")
    return numbered.select("emp_id", "salary", "salary_rank", "salary_dense_rank", "row_no")


def global_neighbours(staff: DataFrame) -> DataFrame:
    """Previous and next salary in emp_id order over the whole company."""
    return gw.lag_lead(staff.select("emp_id", "salary"), ["emp_id"], "salary", "prev_salary", "next_salary")


def global_running(staff: DataFrame) -> DataFrame:
    """Running total and mean of salary over the whole company in age order (ties share values)."""
    rows = staff.select("emp_id", "age", "salary")
    return gw.running_totals_by_key(rows, "age", "salary", total_col="running_total", avg_col="running_avg",
                                    total_type="bigint")


def email_parts(staff: DataFrame) -> DataFrame:
    """Mailbox before the first '@' and domain up to any next '@' (null when there is no '@')."""
    parts = F.split(F.col("email"), "@")
    has_at = F.instr(F.col("email"), "@") > 0
    return staff.select("emp_id", F.get(parts, 0).alias("mailbox"),
                        F.when(has_at, F.get(parts, 1)).alias("domain"))


UNION_COLUMNS = ["emp_id", "emp_name", "salary", "department"]


def union_all(staff: DataFrame, updates: DataFrame) -> DataFrame:
    """Staff rows then change rows, matched by column position; duplicates kept."""
    return staff.select(*UNION_COLUMNS).union(updates.select(*UNION_COLUMNS))


def union_distinct(staff: DataFrame, updates: DataFrame) -> DataFrame:
    """The stacked staff and change rows without exact duplicates."""
    return union_all(staff, updates).distinct()


def reporting_lines(staff: DataFrame) -> DataFrame:
    """Top manager, levels below the top and size of the team underneath, for every employee.

    All three are null for employees in a loop of managers and for those below them.
    """
    lines = lines_of_descent(staff, "emp_id", "mgr_id")
    return lines.select("emp_id", F.col("root").alias("top_id"), F.col("depth").alias("level"), F.col("descendants").alias("team_size"))


HISTORY_SCHEMA = ("emp_id bigint, emp_name string, salary bigint, department string, "
                  "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")


def history(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of an employee's name, salary and department with the time it held (type 2 history).

    An employee starts as in ``staff``, without a start time, or with the
    first change.  A change that changes nothing makes no version.  A change
    without an employee id is a version of its own that stays current.
    """
    state = ["emp_name", "salary", "department"]
    place = F.struct("batch_no", "changed_at", "change_id")
    changed = changes.select("emp_id", *state, F.col("changed_at").cast("timestamp_ntz").alias("valid_from"), place.alias("_place"))
    start = staff.select("emp_id", *state, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast(changed.schema["_place"].dataType).alias("_place"))
    rows = start.unionByName(changed)
    in_order = Window.partitionBy("emp_id").orderBy(F.asc_nulls_first("_place"))
    now = F.struct(*state)
    versions = (rows.where("emp_id IS NOT NULL")
                .withColumn("_before", F.lag(now).over(in_order))
                .where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
                .withColumn("valid_to", F.lead("valid_from").over(in_order))
                .withColumn("is_current", F.lead(F.lit(True)).over(in_order).isNull()))
    nobodys = rows.where("emp_id IS NULL").withColumns({"valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)})
    columns = ["emp_id", *state, "valid_from", "valid_to", "is_current"]
    return versions.select(*columns).unionByName(nobodys.select(*columns))
