"""Bulk changes to the staff tables: raises, reclassification, resets,
budget updates, deletions, archiving, key patches, changes through a
restricted view and schema evolution.

Each job returns one row per affected key with old and new values; jobs that
replace a table also write the next state as a new version under the run
folder (``tessera.session.run_dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import round_half_up, rounded_quotient
from tessera.operators.changes import (add_column, change_type, insert_rows, insert_through_view, split_where,
                                       update_where)
from tessera.operators.relational import patch_by_key, when_true
from tessera.plans.sqltext import duck_round_div
from tessera.plans.staff_queries import employee_counts
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import as_tables


def _times(col: str, factor: str) -> F.Column:
    """``col * factor`` exactly (a decimal literal), rounded half up to 2 places."""
    return round_half_up(F.col(col) * F.lit(factor).cast(f"decimal({len(factor)},{len(factor.split('.')[1])})"), 2)


def raise_all(employees: DataFrame, factor: str = "1.1") -> DataFrame:
    """Next employees table with every salary raised by ``factor``."""
    return update_where(employees, {"salary": _times("salary", factor)}, F.lit(True))


def salary_raise_all(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raise every salary by ten percent; write the new table version."""
    e = as_tables(spark, folder).employees
    new = raise_all(e)
    path = store.write_version(new, (out_dir or run_dir(spark, "salary_raise_all")) + "/employees")
    after = spark.read.parquet(path).select("emp_id", F.col("salary").alias("new_salary"))
    return e.select("emp_id", F.col("salary").alias("old_salary")).join(after, "emp_id")


SALARY_RAISE_ALL_SQL = """
SELECT emp_id, salary AS old_salary, CAST(round(salary * 1.1, 2) AS DECIMAL(10,2)) AS new_salary FROM employees
"""


def promote_senior(spark: SparkSession, folder: str) -> DataFrame:
    """Status 'Senior' for long-serving well-paid employees."""
    e = as_tables(spark, folder).employees
    cond = (F.col("salary") > 60000) & (F.col("hire_date") < F.lit(dt.date(2020, 1, 1)))
    return update_where(e, {"status": F.lit("Senior")}, cond, flag="changed").select("emp_id", "status", "changed")


PROMOTE_SENIOR_SQL = """
SELECT emp_id, CASE WHEN coalesce(salary > 60000 AND hire_date < DATE '2020-01-01', false) THEN 'Senior' ELSE status END AS status,
       coalesce(salary > 60000 AND hire_date < DATE '2020-01-01', false) AS changed
FROM employees
"""


def reclassify_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Level by salary band: Management, Senior or Junior (NULL is Junior)."""
    e = as_tables(spark, folder).employees
    level = (F.when(F.col("salary") > 80000, "Management").when(F.col("salary").between(50000, 80000), "Senior")
             .otherwise("Junior"))
    return e.select("emp_id", "salary", level.alias("level"))


# Column defaults of the employees table; dept_id has none, so a reset sets NULL.
EMPLOYEE_DEFAULTS: dict[str, object] = {"status": "Active"}


def reset_department_default(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the department of inactive employees to the column default."""
    e = as_tables(spark, folder).employees
    new = update_where(e, {"dept_id": F.lit(EMPLOYEE_DEFAULTS.get("dept_id"))}, F.col("status") == "Inactive")
    return new.select("emp_id", "status", "dept_id")


RESET_DEPARTMENT_DEFAULT_SQL = """
SELECT emp_id, status, CASE WHEN status = 'Inactive' THEN NULL ELSE dept_id END AS dept_id FROM employees
"""


def budget_from_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Budget = 1.2 x mean non-NULL salary of the department; NULL if none."""
    t = as_tables(spark, folder)
    s = (t.employees.where(F.col("dept_id").isNotNull()).groupBy(F.col("dept_id").alias("_k"))
         .agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c")))
    d = t.departments
    j = d.join(s, d["dept_id"] == s["_k"], "left")
    scaled = F.col("_s") * F.lit("1.2").cast("decimal(2,1)")
    new = F.when(F.col("_c") > 0, rounded_quotient(scaled, F.col("_c"), 2))
    return j.select("dept_id", F.col("budget").alias("old_budget"), new.cast("decimal(12,2)").alias("new_budget"))


BUDGET_FROM_SALARIES_SQL = f"""
SELECT d.dept_id, d.budget AS old_budget,
       (SELECT CASE WHEN count(salary) = 0 THEN NULL
                    ELSE {duck_round_div('sum(salary) * 1.2', 3, 'count(salary)', 2, 'DECIMAL(12,2)')} END
        FROM employees e WHERE e.dept_id = d.dept_id) AS new_budget
FROM departments d
"""


def raise_by_department_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Ten percent raise where the department budget exceeds 100,000, else five."""
    t = as_tables(spark, folder)
    d = t.departments.select(F.col("dept_id").alias("_k"), F.col("budget").alias("_budget"))
    e = t.employees
    j = e.join(d, e["dept_id"] == d["_k"], "left")
    new = F.when(when_true(F.col("_budget") > 100000), _times("salary", "1.10")).otherwise(_times("salary", "1.05"))
    return j.select("emp_id", F.col("salary").alias("old_salary"), new.cast("decimal(10,2)").alias("new_salary"))


RAISE_BY_DEPARTMENT_BUDGET_SQL = """
SELECT e.emp_id, e.salary AS old_salary,
       CAST(CASE WHEN coalesce(d.budget > 100000, false) THEN round(e.salary * 1.10, 2)
                 ELSE round(e.salary * 1.05, 2) END AS DECIMAL(10,2)) AS new_salary
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def extend_busy_projects(spark: SparkSession, folder: str, min_budget: float = 50000, min_staff: int = 3,
                         days: int = 30) -> DataFrame:
    """Push back the end of well-funded projects in departments of more than
    ``min_staff`` employees (head counts aggregated, then joined)."""
    t = as_tables(spark, folder)
    c = employee_counts(t.employees)
    p = t.projects
    j = p.join(c, p["dept_id"] == c["_c_dept"], "left")
    test = when_true((F.col("budget") > F.lit(min_budget)) & (F.col("_n") > F.lit(min_staff)))
    return j.select("project_id", "end_date",
                    F.when(test, F.date_add("end_date", days)).otherwise(F.col("end_date")).alias("new_end_date"),
                    test.alias("extended"))


EXTEND_BUSY_PROJECTS_SQL = """
WITH c AS (SELECT dept_id, count(*) AS n FROM employees GROUP BY dept_id)
SELECT p.project_id, p.end_date,
       CASE WHEN coalesce(p.budget > 50000 AND c.n > 3, false) THEN CAST(p.end_date + INTERVAL 30 DAY AS DATE)
            ELSE p.end_date END AS new_end_date,
       coalesce(p.budget > 50000 AND c.n > 3, false) AS extended
FROM projects p LEFT JOIN c ON c.dept_id = p.dept_id
"""


def sales_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen percent raise and status 'Promoted' for Sales, in one change."""
    t = as_tables(spark, folder)
    d = t.departments.select(F.col("dept_id").alias("_k"), F.col("dept_name").alias("_name"))
    e = t.employees
    j = e.join(d, e["dept_id"] == d["_k"], "left")
    new = update_where(j, {"salary": _times("salary", "1.15"), "status": F.lit("Promoted")}, F.col("_name") == "Sales")
    return new.select("emp_id", "salary", "status")


SALES_PROMOTION_SQL = """
SELECT e.emp_id,
       CASE WHEN d.dept_name = 'Sales' THEN CAST(round(e.salary * 1.15, 2) AS DECIMAL(10,2)) ELSE e.salary END AS salary,
       CASE WHEN d.dept_name = 'Sales' THEN 'Promoted' ELSE e.status END AS status
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def delete_terminated(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Remove terminated staff and low-paid recent hires without a department.

    Writes the remaining employees as a new version and returns the removed
    rows with the first reason that holds.
    """
    e = as_tables(spark, folder).employees
    terminated = F.col("status") == "Terminated"
    unassigned = (F.col("salary") < 40000) & (F.col("hire_date") > F.lit(dt.date(2023, 1, 1))) & F.col("dept_id").isNull()
    remaining, removed = split_where(e, terminated | unassigned)
    store.write_version(remaining, (out_dir or run_dir(spark, "delete_terminated")) + "/employees")
    reason = F.when(when_true(terminated), "terminated").otherwise("low_recent_unassigned")
    return removed.select("emp_id", "status", reason.alias("reason"))


DELETE_TERMINATED_SQL = """
SELECT emp_id, status,
       CASE WHEN coalesce(status = 'Terminated', false) THEN 'terminated' ELSE 'low_recent_unassigned' END AS reason
FROM employees
WHERE status = 'Terminated' OR (salary < 40000 AND hire_date > DATE '2023-01-01' AND dept_id IS NULL)
"""


def delete_unreferenced_departments(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Remove departments no employee belongs to (NULL dept_ids ignored)."""
    t = as_tables(spark, folder)
    used = t.employees.where(F.col("dept_id").isNotNull()).select(F.col("dept_id").alias("_k")).distinct()
    d = t.departments
    removed = d.join(used, d["dept_id"] == used["_k"], "left_anti")
    remaining = d.join(used, d["dept_id"] == used["_k"], "left_semi")
    store.write_version(remaining, (out_dir or run_dir(spark, "delete_unreferenced_departments")) + "/departments")
    return removed.select("dept_id", "dept_name")


DELETE_UNREFERENCED_DEPARTMENTS_SQL = """
SELECT dept_id, dept_name FROM departments
WHERE dept_id NOT IN (SELECT dept_id FROM employees WHERE dept_id IS NOT NULL)
"""


def archive_ended_projects(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2023, 1, 1),
                           out_dir: str | None = None) -> DataFrame:
    """Move projects that ended before the cutoff to the archive table.

    Both outputs come from one materialized split of the same snapshot, so a
    project lands in exactly one of them.
    """
    p = as_tables(spark, folder).projects.select(
        "project_id", "project_name", "dept_id", "budget", "start_date", "end_date", "status")
    out_dir = out_dir or run_dir(spark, "archive_ended_projects")
    tagged = p.withColumn("_moved", when_true(F.col("end_date") < F.lit(cutoff)))
    staged = store.write_version(tagged, out_dir + "/staging")
    snap = spark.read.parquet(staged)
    moved = snap.where("_moved").drop("_moved")
    store.append_new(moved, out_dir + "/project_archive", ["project_id"])
    store.write_version(snap.where(~F.col("_moved")).drop("_moved"), out_dir + "/projects")
    return moved


ARCHIVE_ENDED_PROJECTS_SQL = """
SELECT project_id, project_name, dept_id, budget, start_date, end_date, status
FROM projects WHERE end_date < DATE '2023-01-01'
"""


def assign_department_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Patch each employee's manager with its department's manager, by key."""
    t = as_tables(spark, folder)
    patched = patch_by_key(t.employees, t.departments.select("dept_id", "manager_id"), ("dept_id", "dept_id"),
                           {"manager_id": "manager_id"})
    return patched.select("emp_id", "manager_id", "patched")


ASSIGN_DEPARTMENT_MANAGERS_SQL = """
SELECT e.emp_id, CASE WHEN d.dept_id IS NOT NULL THEN d.manager_id ELSE e.manager_id END AS manager_id,
       d.dept_id IS NOT NULL AS patched
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def change_through_view(spark: SparkSession, folder: str, cap: float = 50000, factor: str = "1.10",
                        check_option: bool = True) -> DataFrame:
    """A salary change applied through the view ``salary < cap``.

    Only visible rows change; with the check option a row whose new salary
    would leave the view is rejected and keeps its old salary.
    """
    e = as_tables(spark, folder).employees
    visible = when_true(F.col("salary") < F.lit(cap))
    new = _times("salary", factor).cast("decimal(10,2)")
    stays = when_true(new < F.lit(cap))
    rejected = visible & ~stays if check_option else F.lit(False)
    outcome = F.when(rejected, "rejected").when(visible, "changed").otherwise("untouched")
    salary = F.when(visible & ~rejected, new).otherwise(F.col("salary"))
    return e.select("emp_id", salary.alias("salary"), outcome.alias("outcome"))


CHANGE_THROUGH_VIEW_SQL = """
WITH e AS (SELECT emp_id, salary, coalesce(salary < 50000, false) AS visible,
                  CAST(round(salary * 1.10, 2) AS DECIMAL(10,2)) AS new_salary FROM employees)
SELECT emp_id,
       CASE WHEN visible AND coalesce(new_salary < 50000, false) THEN new_salary ELSE salary END AS salary,
       CASE WHEN visible AND NOT coalesce(new_salary < 50000, false) THEN 'rejected'
            WHEN visible THEN 'changed' ELSE 'untouched' END AS outcome
FROM e
"""


def refill_terminated_posts(spark: SparkSession, folder: str, cap: float = 50000, factor: str = "0.90",
                            out_dir: str | None = None) -> DataFrame:
    """Enter a successor for each terminated employee through the view ``salary < cap``.

    A successor takes the department at ``factor`` times the old salary and the
    defaults of all other columns; the view rejects those it would not show.
    Its id is the old one counted on from the highest id, so no numbering of all
    rows is needed.  Writes the next employees table and returns every successor.
    """
    e = as_tables(spark, folder).employees
    highest = e.agg(F.max("emp_id")).first()[0] or 0
    posts = e.where(F.col("status") == "Terminated").select(
        (F.col("emp_id") + highest).alias("emp_id"), "dept_id", _times("salary", factor).alias("salary"))
    entered, rejected = insert_through_view(e, posts, F.col("salary") < F.lit(cap), EMPLOYEE_DEFAULTS)
    store.write_version(e.unionByName(entered), (out_dir or run_dir(spark, "refill_terminated_posts")) + "/employees")
    return entered.withColumn("outcome", F.lit("entered")).unionByName(
        rejected.withColumn("outcome", F.lit("rejected"))).select("emp_id", "dept_id", "salary", "status", "outcome")


# Defaults of the evolved employees table, used by later inserts.
EVOLVED_EMPLOYEE_DEFAULTS: dict[str, object] = {"status": "Active", "is_remote": False}


def evolve_schema(employees: DataFrame) -> DataFrame:
    """Add phone and is_remote, widen salary, trim first names, drop email."""
    out = add_column(employees, "phone", "string")
    out = add_column(out, "is_remote", "boolean", False)
    out = change_type(out, "salary", "decimal(12,2)")
    out = change_type(out, "first_name", "string", F.trim(F.col("first_name")))
    return out.drop("email")


def evolve_employee_schema(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the employees table under the new schema and return it."""
    evolved = evolve_schema(as_tables(spark, folder).employees)
    path = store.write_version(evolved, (out_dir or run_dir(spark, "evolve_employee_schema")) + "/employees")
    return spark.read.parquet(path)


def insert_employees(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert into the evolved employees table with its column defaults."""
    return insert_rows(table, rows, EVOLVED_EMPLOYEE_DEFAULTS)


EVOLVE_EMPLOYEE_SCHEMA_SQL = """
SELECT emp_id, trim(first_name) AS first_name, last_name, dept_id, CAST(salary AS DECIMAL(12,2)) AS salary,
       hire_date, manager_id, status, CAST(NULL AS VARCHAR) AS phone, false AS is_remote
FROM employees
"""
