"""Pieces of DuckDB SQL text for the SQL that states what jobs return.

DuckDB divides decimals in floating point, so an exactly rounded quotient is
written with integer arithmetic: round half away from zero of num / den.
"""

from __future__ import annotations


def duck_round_div(num: str, num_scale: int, den: str, scale: int, typ: str) -> str:
    """SQL for round_half_away(num / den, scale) cast to ``typ``.

    ``num`` is an exact decimal expression with ``num_scale`` fraction digits
    and ``den`` a positive integer expression; NULL when ``den`` is 0.
    """
    i = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** scale})"
    d = f"(CAST({den} AS HUGEINT) * {10 ** num_scale})"
    q = f"(CASE WHEN {i} >= 0 THEN ({i} * 2 + {d}) // ({d} * 2) ELSE -((-{i} * 2 + {d}) // ({d} * 2)) END)"
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    value = f"CAST({q} AS DECIMAL(30,0)) * CAST({unit} AS DECIMAL({max(scale, 1) + 1},{scale}))"
    return f"(CASE WHEN {den} = 0 THEN NULL ELSE CAST({value} AS {typ}) END)"


def duck_mean(col: str, col_scale: int, scale: int, typ: str) -> str:
    """SQL aggregate: exact mean of non-NULL ``col`` rounded half up."""
    return duck_round_div(f"sum({col})", col_scale, f"count({col})", scale, typ)
