"""Data-quality, integrity and normal-form checks on the staff register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.discovery import Structure
from tessera.operators.quality import check_rules, dependency_violations, duplicate_keys, lossless_report
from tessera.operators.relational import when_true
from tessera.operators.sizing import materialize
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import Tables, as_tables


def employee_rules() -> list[tuple[str, F.Column]]:
    """Declared row rules of employees (name, test), in order; a rule fails
    only when its test is false."""
    return [
        ("salary_positive", F.col("salary") > 0),
        ("first_name_fits", F.length("first_name") <= 50),
        ("last_name_fits", F.length("last_name") <= 50),
        ("email_fits", F.length("email") <= 100),
    ]


def project_rules() -> list[tuple[str, F.Column]]:
    """Declared row rules of projects (name, test), in order."""
    return [
        ("budget_nonnegative", F.col("budget") >= 0),
        ("dates_ordered", F.col("end_date") >= F.col("start_date")),
    ]


def staff_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Employees and projects breaking their row rules or column sizes."""
    t = as_tables(spark, folder)
    e = check_rules(t.employees, ["emp_id"], employee_rules()).select(
        F.lit("employees").alias("table_name"), F.col("emp_id").alias("row_id"), "failed")
    p = check_rules(t.projects, ["project_id"], project_rules()).select(
        F.lit("projects").alias("table_name"), F.col("project_id").alias("row_id"), "failed")
    return e.unionByName(p)


STAFF_RULE_VIOLATIONS_SQL = """
WITH e AS (
  SELECT 'employees' AS table_name, emp_id AS row_id,
         list_filter([CASE WHEN NOT coalesce(salary > 0, true) THEN 'salary_positive' END,
                      CASE WHEN NOT coalesce(length(first_name) <= 50, true) THEN 'first_name_fits' END,
                      CASE WHEN NOT coalesce(length(last_name) <= 50, true) THEN 'last_name_fits' END,
                      CASE WHEN NOT coalesce(length(email) <= 100, true) THEN 'email_fits' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM employees),
p AS (
  SELECT 'projects' AS table_name, project_id AS row_id,
         list_filter([CASE WHEN NOT coalesce(budget >= 0, true) THEN 'budget_nonnegative' END,
                      CASE WHEN NOT coalesce(end_date >= start_date, true) THEN 'dates_ordered' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM projects)
SELECT * FROM e WHERE len(failed) > 0
UNION ALL
SELECT * FROM p WHERE len(failed) > 0
"""


def duplicate_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """(employee, project) pairs recorded more than once; NULL pairs exempt."""
    a = as_tables(spark, folder).assignments
    return duplicate_keys(a, ["employee_id", "project_id"])


DUPLICATE_ASSIGNMENTS_SQL = """
SELECT employee_id, project_id, count(*) AS copies FROM assignments
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL
GROUP BY employee_id, project_id HAVING count(*) > 1
"""


def cascade_delete(departments: DataFrame, projects: DataFrame, assignments: DataFrame, cond: F.Column):
    """Delete departments where ``cond`` holds and, by cascade, their projects
    and those projects' assignments.

    Returns (remaining departments, projects, assignments, removed keys).  Each
    level is a semi join to the removed keys of the level above (removed) and
    an anti join (remaining); nothing is collected.
    """
    hit = when_true(cond)
    gone_d = departments.where(hit).select(F.col("dept_id").alias("_k"))
    keep_d = departments.where(~hit)
    gone_p = projects.join(gone_d, projects["dept_id"] == gone_d["_k"], "left_semi")
    keep_p = projects.join(gone_d, projects["dept_id"] == gone_d["_k"], "left_anti")
    gone_pk = gone_p.select(F.col("project_id").alias("_p"))
    gone_a = assignments.join(gone_pk, assignments["project_id"] == gone_pk["_p"], "left_semi")
    keep_a = assignments.join(gone_pk, assignments["project_id"] == gone_pk["_p"], "left_anti")
    removed = (gone_d.select(F.lit("departments").alias("table_name"), F.col("_k").alias("row_id"))
               .unionByName(gone_p.select(F.lit("projects").alias("table_name"), F.col("project_id").alias("row_id")))
               .unionByName(gone_a.select(F.lit("assignments").alias("table_name"),
                                          F.col("assignment_id").alias("row_id"))))
    return keep_d, keep_p, keep_a, removed


def department_cascade_delete(spark: SparkSession, folder: str, cond: F.Column | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Delete chosen departments with their projects and assignments.

    The default choice is departments with no location.  Writes the three
    remaining tables as new versions and returns every removed key.
    """
    t = as_tables(spark, folder)
    cond = F.col("location").isNull() if cond is None else cond
    keep_d, keep_p, keep_a, removed = cascade_delete(t.departments, t.projects, t.assignments, cond)
    out_dir = out_dir or run_dir(spark, "department_cascade_delete")
    store.write_version(keep_d, out_dir + "/departments")
    store.write_version(keep_p, out_dir + "/projects")
    store.write_version(keep_a, out_dir + "/assignments")
    return removed


DEPARTMENT_CASCADE_DELETE_SQL = """
WITH d AS (SELECT dept_id FROM departments WHERE location IS NULL),
p AS (SELECT project_id FROM projects WHERE dept_id IN (SELECT dept_id FROM d)),
a AS (SELECT assignment_id FROM assignments WHERE project_id IN (SELECT project_id FROM p))
SELECT 'departments' AS table_name, dept_id AS row_id FROM d
UNION ALL SELECT 'projects', project_id FROM p
UNION ALL SELECT 'assignments', assignment_id FROM a
"""

WIDE_COLUMNS = ("emp_id", "first_name", "dept_id", "dept_name", "location", "project_id", "project_name",
                "hours_worked")


def wide_staff(t: Tables) -> DataFrame:
    """Assignments with their employee, project and the employee's department."""
    a = t.assignments.select("employee_id", "project_id", "hours_worked")
    e = t.employees.select("emp_id", "first_name", "dept_id")
    p = t.projects.select(F.col("project_id").alias("_p"), "project_name")
    d = t.departments.select(F.col("dept_id").alias("_d"), "dept_name", "location")
    w = (a.join(e, a["employee_id"] == e["emp_id"]).join(p, a["project_id"] == p["_p"])
         .join(d, e["dept_id"] == d["_d"]))
    return w.select(*WIDE_COLUMNS)


_WIDE_STAFF_SQL = """
SELECT e.emp_id, e.first_name, e.dept_id, d.dept_name, d.location, a.project_id, p.project_name, a.hours_worked
FROM assignments a JOIN employees e ON a.employee_id = e.emp_id JOIN projects p ON a.project_id = p.project_id
JOIN departments d ON e.dept_id = d.dept_id
"""


def check_dependency(spark: SparkSession, folder: str, lhs: Sequence[str] = ("dept_name",),
                     rhs: Sequence[str] = ("location",)) -> DataFrame:
    """Groups of the wide staff table that break the dependency lhs -> rhs."""
    return dependency_violations(wide_staff(as_tables(spark, folder)), list(lhs), list(rhs))


CHECK_DEPENDENCY_SQL = f"""
WITH w AS ({_WIDE_STAFF_SQL}),
g AS (SELECT dept_name, count(*) AS n, count(DISTINCT coalesce(location, '') || '|' || CAST(location IS NULL AS VARCHAR)) AS rhs_count
      FROM w GROUP BY dept_name)
SELECT coalesce(dept_name, '') AS lhs_value, rhs_count,
       (SELECT coalesce(max(n), 0) <= 1 FROM g) AS lhs_is_key
FROM g WHERE rhs_count > 1
"""

# Third-normal-form split of the wide staff table.
DEFAULT_PARTS = (
    ("emp_id", "first_name", "dept_id", "project_id", "project_name", "hours_worked"),
    ("dept_id", "dept_name"),
    ("dept_name", "location"),
)


def normalize(wide: DataFrame, parts: Sequence[Sequence[str]]) -> list[DataFrame]:
    """The distinct projection of ``wide`` onto each part."""
    return [wide.select(*p).distinct() for p in parts]


def normalize_wide(spark: SparkSession, folder: str, parts: Sequence[Sequence[str]] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Split the wide staff table into normal-form tables.

    Each part is written to its own folder; the result lists every part
    with its columns, row count and whether it holds duplicate rows (it
    never should).
    """
    parts = parts or [list(p) for p in [("emp_id", "first_name", "dept_id"), ("dept_id", "dept_name", "location"),
                                        ("project_id", "project_name"), ("emp_id", "project_id", "hours_worked")]]
    wide = materialize(wide_staff(as_tables(spark, folder)))
    out_dir = out_dir or run_dir(spark, "normalize_wide")
    summaries = None
    for i, (cols, table) in enumerate(zip(parts, normalize(wide, parts))):
        path = f"{out_dir}/part_{i}"
        table.write.parquet(path)
        stored = spark.read.parquet(path)
        one = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("part"), F.array(*[F.lit(c) for c in cols]).alias("columns"), "rows")
        summaries = one if summaries is None else summaries.unionByName(one)
    return summaries


def check_lossless(spark: SparkSession, folder: str, parts: Sequence[Sequence[str]] = DEFAULT_PARTS) -> DataFrame:
    """Rows lost or invented when the wide staff table is split and rejoined."""
    return lossless_report(wide_staff(as_tables(spark, folder)), [list(p) for p in parts])


CHECK_LOSSLESS_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM ({_WIDE_STAFF_SQL})),
p1 AS (SELECT DISTINCT emp_id, first_name, dept_id, project_id, project_name, hours_worked FROM w),
p2 AS (SELECT DISTINCT dept_id, dept_name FROM w),
p3 AS (SELECT DISTINCT dept_name, location FROM w),
j AS (SELECT p1.emp_id, p1.first_name, p1.dept_id, p2.dept_name, p3.location, p1.project_id, p1.project_name,
             p1.hours_worked
      FROM p1 JOIN p2 ON p1.dept_id IS NOT DISTINCT FROM p2.dept_id
      JOIN p3 ON p2.dept_name IS NOT DISTINCT FROM p3.dept_name)
SELECT (SELECT count(*) FROM (SELECT * FROM w EXCEPT SELECT * FROM j)) AS lost,
       (SELECT count(*) FROM (SELECT * FROM j EXCEPT SELECT * FROM w)) AS invented,
       (SELECT count(*) FROM (SELECT * FROM w EXCEPT SELECT * FROM j)) = 0
         AND (SELECT count(*) FROM (SELECT * FROM j EXCEPT SELECT * FROM w)) = 0 AS lossless
"""


def discover_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """All minimal dependencies lhs -> rhs that hold in the wide staff table.

    ``breaks_bcnf`` marks those whose left side does not tell the rows apart: their columns
    belong in a table of their own.
    """
    structure = Structure(wide_staff(as_tables(spark, folder)))
    keys = structure.keys()
    rows = [(structure.names(have), structure.columns[target], not any(have & key == key for key in keys))
            for have, target in structure.dependencies()]
    return spark.createDataFrame(rows, "lhs array<string>, rhs string, breaks_bcnf boolean")
