"""Bulk table changes as DataFrame transformations.

Parquet tables are immutable, so each change returns the next state of the
table (and the changed rows); the caller writes it as a new version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import when_true


def update_where(df: DataFrame, sets: Mapping[str, Column], cond: Column, flag: str | None = None) -> DataFrame:
    """``UPDATE df SET col = expr, ... WHERE cond``.

    Every right-hand side sees the old row; rows where ``cond`` is false or
    unknown keep their values; each new value is cast to the column's type.
    """
    hit = when_true(cond)
    types = dict(df.dtypes)
    out = [F.when(hit, sets[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)
           for c in df.columns]
    if flag:
        out.append(hit.alias(flag))
    return df.select(*out)


def split_where(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE ... WHERE cond``: (remaining rows, removed rows); unknown stays."""
    hit = when_true(cond)
    return df.where(~hit), df.where(hit)


def add_column(df: DataFrame, name: str, type_: str, default=None) -> DataFrame:
    """``ADD COLUMN IF NOT EXISTS``: existing rows get the default or NULL."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(type_))


def change_type(df: DataFrame, name: str, type_: str, using: Column | None = None) -> DataFrame:
    """``ALTER COLUMN ... TYPE ... USING``: convert a column through an expression."""
    expr = F.col(name) if using is None else using
    return df.withColumn(name, expr.cast(type_))


def insert_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """``INSERT``: rows missing a column get its default (NULL without one);
    an explicit NULL stays NULL.  Values are cast to the table's types."""
    defaults = defaults or {}
    present = set(rows.columns)
    cols = []
    for name, typ in table.dtypes:
        if name in present:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(typ).alias(name))
    return table.unionByName(rows.select(*cols))


def insert_through_view(table: DataFrame, rows: DataFrame, visible: Column,
                        defaults: Mapping[str, object] | None = None) -> tuple[DataFrame, DataFrame]:
    """``INSERT`` through a view ``WHERE visible`` with its check option.

    Returns the rows that enter the table and the rejected ones, which the view
    would not show; both have the table's columns, with defaults filled in.
    """
    rejected, entered = split_where(insert_rows(table.limit(0), rows, defaults), visible)
    return entered, rejected


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose key is not yet in ``target`` (first per key).

    A NULL key never conflicts.  Repeated keys within ``rows`` keep one row.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    fresh = rows.where(present).dropDuplicates(keys)
    existing = target.select(*keys).distinct()
    return fresh.join(existing, keys, "left_anti").unionByName(rows.where(~present))
