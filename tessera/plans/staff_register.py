"""The staff register as a whole: its management tree, and a feed of changes to it."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.hierarchy import roll_up
from tessera.plans.staff_changes import EMPLOYEE_DEFAULTS
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import as_tables

# the change rules travel with the job, so executors need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def org_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's level and top manager, and the number and pay of everyone below.

    Chains of any length take one round per doubling of their length.  Employees on or below
    a loop of managers have no top; their level and totals are NULL.
    """
    employees = as_tables(spark, folder).employees.select(
        "emp_id", "manager_id", F.coalesce("salary", F.lit(0)).cast("decimal(38,2)").alias("salary"))
    tree = roll_up(employees.select(F.col("emp_id").alias("node"), F.col("manager_id").alias("parent"),
                                    F.lit(1).cast("bigint").alias("people"), F.col("salary").alias("pay")), ["people", "pay"])
    below = lambda total, own: F.when(F.col("top").isNotNull(), F.col(total) - own)
    return tree.join(employees, F.col("node") == F.col("emp_id")).select(
        "emp_id", F.col("level").cast("int").alias("level"), F.col("top").alias("top_id"),
        below("people", F.lit(1)).cast("bigint").alias("reports"), below("pay", F.col("salary")).cast("decimal(38,2)").alias("payroll"))


# --- change feed ------------------------------------------------------------------------

def _refusal(op: str, exists: bool, dept: int | None, view: int | None, dept_after: int | None) -> str | None:
    """Why a change to an employee in department ``dept`` is refused, if it is."""
    if op == "INSERT":
        if exists:
            return "employee exists"
    elif not exists:
        return "no such employee"
    elif view is not None and dept != view:
        return "not visible"
    if op != "DELETE" and view is not None and dept_after != view:
        return "would leave the view"
    return None


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in ``reason`` for changes sorted by employee and change id.  Only whether the
    employee exists and its department are carried along, so any number of changes to one
    employee passes through."""
    current, exists, dept = None, False, None
    for batch in batches:
        reasons = []
        for emp, op, view, moves, to, was_there, old_dept in zip(*(batch.column(c).to_pylist() for c in (
                "emp_id", "op", "view_dept", "_moves", "dept_id", "_exists", "_old_dept"))):
            if emp != current:
                current, exists, dept = emp, was_there, old_dept
            after = to if moves else dept if op == "UPDATE" else None
            reason = _refusal(op, exists, dept, view, after)
            reasons.append(reason)
            if reason is None:
                exists, dept = op != "DELETE", after
        yield batch.set_column(batch.schema.get_field_index("reason"), "reason", pa.array(reasons, pa.string()))


def decided_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` with the ``reason`` why each is refused, NULL if it is accepted.

    Each change sees what the accepted ones before it left of the same employee.
    """
    known = F.col("op").isin("INSERT", "UPDATE", "DELETE")
    reason = F.when(F.coalesce(~known, F.lit(True)), "unknown operation").when(F.col("emp_id").isNull(), "no employee id")
    changes = changes.withColumn("reason", reason.cast("string"))
    before = employees.select("emp_id", F.lit(True).alias("_there"), F.col("dept_id").alias("_old_dept"))
    usable = changes.where(F.col("reason").isNull()).join(before, "emp_id", "left").select(
        *changes.columns, F.coalesce("_there", F.lit(False)).alias("_exists"), "_old_dept",
        F.coalesce(F.array_contains("given", "dept_id"), F.lit(False)).alias("_moves"))
    decided = usable.repartition("emp_id").sortWithinPartitions("emp_id", "change_id").mapInArrow(_decide, usable.schema)
    return decided.select(*changes.columns).union(changes.where(F.col("reason").isNotNull()))


def changed_employees(employees: DataFrame, accepted: DataFrame) -> DataFrame:
    """``employees`` after the ``accepted`` changes, with their number as ``applied``.

    A column has the value of the last change that gave it one.  An insert gives all of
    them, as supplied or by default, so nothing of a deleted employee comes back.
    """
    columns = [c for c in employees.columns if c != "emp_id"]
    types = dict(employees.dtypes)

    def latest(c: str):
        supplied = F.coalesce(F.array_contains("given", c), F.lit(False))
        value = F.when(supplied, F.col(c)).otherwise(F.lit(EMPLOYEE_DEFAULTS.get(c)).cast(types[c]))
        return F.max_by(F.struct(value.alias("value")), F.when(supplied | (F.col("op") == "INSERT"), F.col("change_id"))).alias(f"_{c}")

    per = accepted.groupBy(F.col("emp_id").alias("_emp")).agg(
        F.count("*").alias("_applied"), F.max_by("op", "change_id").alias("_op"), *[latest(c) for c in columns])
    joined = employees.join(per, F.col("emp_id") == F.col("_emp"), "full").where("_op is null or _op <> 'DELETE'")
    return joined.select(
        F.coalesce("emp_id", "_emp").alias("emp_id"),
        *[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) for c in columns],
        F.coalesce("_applied", F.lit(0)).cast("bigint").alias("applied"))


def apply_staff_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the employees, in order of change id.

    Inserts fill in column defaults; updates and deletes may go through a view that shows one
    department only.  The changed table is stored as a new version of ``employees``, and
    refused changes with their reason as ``staff_changes_quarantine``.
    """
    t = as_tables(spark, folder)
    out_dir = out_dir or run_dir(spark, "apply_staff_changes")
    decided = spark.read.parquet(store.write_version(decided_changes(t.employees, t.staff_changes), out_dir + "/staging"))
    refused = decided.where(F.col("reason").isNotNull())
    store.append_new(refused, out_dir + "/staff_changes_quarantine", ["change_id"])
    path = store.write_version(changed_employees(t.employees, decided.where(F.col("reason").isNull())), out_dir + "/employees")
    return spark.read.parquet(path)
