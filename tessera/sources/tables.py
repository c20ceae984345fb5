"""Declared schemas of the bank, staff and shop tables and their readers.

Tables are stored as Parquet, one folder (or file) per table, named
``<folder>/<table>.parquet``.  Reading with the declared schema skips schema
inference and keeps every job's input types fixed (money is decimal, times are
timestamps without zone).  Column pruning and filters still reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

_DDL = {
    # bank
    "account_holders": "customer_id bigint, iin string, full_name string, phone string, email string, "
    "status string, created_at timestamp_ntz, daily_limit_kzt decimal(18,2)",
    "accounts": "account_id bigint, customer_id bigint, account_number string, currency string, "
    "balance decimal(18,2), is_active boolean, opened_at timestamp_ntz, closed_at timestamp_ntz",
    "exchange_rates": "rate_id bigint, from_currency string, to_currency string, rate decimal(18,6), "
    "valid_from timestamp_ntz, valid_to timestamp_ntz",
    "bank_transactions": "transaction_id bigint, from_account_id bigint, to_account_id bigint, "
    "amount decimal(18,2), currency string, exchange_rate decimal(18,6), amount_kzt decimal(18,2), "
    "type string, status string, created_at timestamp_ntz, completed_at timestamp_ntz, description string",
    "audit_log": "log_id bigint, table_name string, record_id bigint, action string, old_values string, "
    "new_values string, changed_by string, changed_at timestamp_ntz, ip_address string",
    "transfer_requests": "seq bigint, requested_at timestamp_ntz, from_account string, to_account string, "
    "amount decimal(18,2), currency string, description string, ignore_daily_limit boolean",
    "payroll_batches": "batch_id bigint, submitted_at timestamp_ntz, company_account_number string, "
    "payments string",
    # staff
    "departments": "dept_id bigint, dept_name string, location string, budget decimal(12,2), manager_id bigint",
    "employees": "emp_id bigint, first_name string, last_name string, dept_id bigint, salary decimal(10,2), "
    "hire_date date, manager_id bigint, email string, status string",
    "projects": "project_id bigint, project_name string, dept_id bigint, budget decimal(12,2), "
    "start_date date, end_date date, status string, created_date timestamp_ntz",
    "assignments": "assignment_id bigint, employee_id bigint, project_id bigint, hours_worked decimal(5,1), "
    "assignment_date date",
    "staff_changes": "change_id bigint, changed_at timestamp_ntz, op string, view_dept bigint, emp_id bigint, "
    "given array<string>, first_name string, last_name string, dept_id bigint, salary decimal(10,2), hire_date date, "
    "manager_id bigint, email string, status string",
    # shop
    "shop_customers": "line_no bigint, load_no bigint, customer_id bigint, name string, email string, phone string, "
    "registration_date date",
    "shop_products": "line_no bigint, load_no bigint, product_id bigint, name string, regular_price decimal(12,2), "
    "discount_price decimal(12,2), stock_quantity bigint, last_updated timestamp_ntz",
    "shop_orders": "line_no bigint, load_no bigint, order_id bigint, customer_id bigint, order_date date, "
    "total_amount decimal(14,2), status string",
    "shop_order_lines": "line_no bigint, load_no bigint, order_detail_id bigint, order_id bigint, product_id bigint, "
    "quantity bigint, unit_price decimal(12,2)",
}

SCHEMAS: dict[str, str] = dict(_DDL)  # table name -> DDL schema string

BANK_TABLES = ("account_holders", "accounts", "exchange_rates", "bank_transactions", "audit_log",
               "transfer_requests", "payroll_batches")
STAFF_TABLES = ("departments", "employees", "projects", "assignments")


def as_tables(spark: SparkSession, folder) -> "Tables":
    """``folder`` as table readers: a folder path or an existing ``Tables``."""
    return folder if isinstance(folder, Tables) else Tables(spark, folder)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def unique_ledger(raw: DataFrame) -> DataFrame:
    """The ledger with each transaction id once.

    The delivered feed repeats some rows as whole copies, so any row of an id
    is the row.  ``dropDuplicates`` becomes a hash aggregate keyed by
    transaction id: partial deduplication runs before the shuffle, the shuffle
    is keyed by a near-unique id (no skew), and unused columns are pruned
    before it.
    """
    return raw.dropDuplicates(["transaction_id"])


class Tables:
    """Lazy readers for the tables of one folder.

    ``overrides`` replaces named tables by DataFrames, so that a chain of
    jobs can hand the state one job leaves to the next.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})

    def read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.folder, name)

    def with_tables(self, **tables: DataFrame) -> "Tables":
        """The same folder with some tables replaced."""
        return Tables(self.spark, self.folder, {**self.overrides, **tables})

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    @cached_property
    def ledger(self) -> DataFrame:
        """bank_transactions counted once per transaction id."""
        return unique_ledger(self.read("bank_transactions"))

    def ledger_rows(self, *cols: str, where=None) -> DataFrame:
        """The unique ledger restricted to ``cols`` and rows passing ``where``.

        Copies of a transaction are identical rows, so a row filter gives the
        same answer before or after deduplication; applying it (and the
        projection) first lets Parquet skip data and shrinks the shuffle.
        """
        raw = self.read("bank_transactions")
        if where is not None:
            raw = raw.where(where)
        keep = ["transaction_id"] + [c for c in cols if c != "transaction_id"]
        return unique_ledger(raw.select(*keep))
