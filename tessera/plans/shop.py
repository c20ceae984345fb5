"""The shop: loading deliveries of related tables under their declared constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.acceptance import first_come
from tessera.operators.sizing import materialize
from tessera.session import run_dir
from tessera.sources import store
from tessera.sources.tables import SCHEMAS, as_tables

ORDER_STATUSES = ("pending", "processing", "delivered", "cancelled")
BEFORE_ALL = -1  # delivery number of rows that were stored by an earlier run

# columns that must be there, tests that must not fail, references, and keys
_positive = lambda *names: [F.col(c) > 0 for c in names]
RULES = {
    "shop_customers": lambda: [],
    "shop_products": lambda: [*_positive("regular_price", "discount_price", "stock_quantity"),
                              F.col("discount_price") < F.col("regular_price")],
    "shop_orders": lambda: [F.col("total_amount") >= 0, F.col("status").isin(*ORDER_STATUSES)],
    "shop_order_lines": lambda: _positive("quantity", "unit_price"),
}
REQUIRED = {
    "shop_customers": ["customer_id", "name", "email", "registration_date"],
    "shop_products": ["product_id", "name"],
    "shop_orders": ["order_id", "order_date"],
    "shop_order_lines": ["order_detail_id"],
}
REFERENCES = {
    "shop_orders": {"customer_id": "shop_customers"},
    "shop_order_lines": {"order_id": "shop_orders", "product_id": "shop_products"},
}
KEYS = {
    "shop_customers": ["customer_id", "email"],
    "shop_products": ["product_id"],
    "shop_orders": ["order_id"],
    "shop_order_lines": ["order_detail_id"],
}


def checked_rows(rows: DataFrame, name: str, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of the table ``name`` with the ``reason`` why each is refused, NULL if it is
    loaded.  ``stored`` holds the table's earlier rows, and ``parents`` the key of each
    loaded row of the other tables with the ``_load`` it came in."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in REQUIRED[name]])
    broken = reduce(Column.__or__, [F.coalesce(~test, F.lit(False)) for test in RULES[name]()], F.lit(False))
    lost = F.lit(False)
    checked = rows
    for column, parent in REFERENCES.get(name, {}).items():
        known = parents[parent].select(F.col(KEYS[parent][0]).alias(f"_{column}"), F.col("_load").alias(f"_load_{column}"))
        checked = checked.join(known, F.col(column) == F.col(f"_{column}"), "left")
        lost = lost | (F.col(column).isNotNull() & ~F.coalesce(F.col(f"_load_{column}") <= F.col("load_no"), F.lit(False)))
    reason = F.when(missing, "required").when(broken, "rule").when(lost, "reference")
    for key in KEYS[name]:
        held = stored.select(F.col(key).alias(f"_held_{key}")).where(F.col(f"_held_{key}").isNotNull()).distinct()
        checked = checked.join(held, F.col(key) == F.col(f"_held_{key}"), "left")
        reason = reason.when(F.col(f"_held_{key}").isNotNull(), "duplicate")
    checked = materialize(checked.select(*rows.columns, reason.cast("string").alias("_reason")))
    order = ["load_no", "line_no"]
    accepted = first_come(checked.where("_reason is null"), order, KEYS[name]).withColumn("_loaded", F.lit(True))
    return materialize(checked.join(accepted, order, "left").select(
        *rows.columns, F.when(F.col("_loaded").isNull(), F.coalesce("_reason", F.lit("duplicate"))).alias("reason")))


def load_shop_feed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all deliveries of the shop's four tables; one row per delivered row.

    Deliveries are taken in order, and in each the customers, products, orders and order
    lines.  A row is refused if a column is missing (``required``), a rule fails (``rule``),
    what it refers to is not loaded yet (``reference``), or its key is (``duplicate``).
    Loaded rows are appended to the tables in ``out_dir``, which a later run checks against
    as well, and refused ones with their reason to ``<table>_quarantine``.  All rows are
    decided before any is stored.
    """
    t = as_tables(spark, folder)
    out_dir = out_dir or run_dir(spark, "load_shop_feed")
    parents, decided = {}, {}
    for name, keys in KEYS.items():
        stored = store.read_latest_or_folder(spark, f"{out_dir}/{name}", SCHEMAS[name])
        decided[name] = checked_rows(t.read(name), name, stored, parents)
        parents[name] = decided[name].where("reason is null").select(keys[0], F.col("load_no").alias("_load")).union(
            stored.select(keys[0], F.lit(BEFORE_ALL).cast("bigint")))
    for name, rows in decided.items():
        store.append(rows.where("reason is null").drop("reason"), f"{out_dir}/{name}")
        store.append(rows.where("reason is not null"), f"{out_dir}/{name}_quarantine")
    return reduce(DataFrame.union, [rows.select(F.lit(name).alias("table_name"), "line_no", F.col("reason").isNull().alias("loaded"),
                                                "reason") for name, rows in decided.items()])
