"""Building blocks for the DuckDB statements that restate each report.

Every report ships with a short SQL statement that says what it returns,
written for DuckDB over the source tables registered under their own names.
The tests run both and compare. These helpers spell the exact arithmetic of
``shoplens.functions.measures`` in DuckDB's dialect, so the statements stay
readable.
"""

from __future__ import annotations


def units(x: str, scale: int = 2) -> str:
    return f"CAST(round({x} * {10 ** scale}) AS BIGINT)"


def amount(unit_expr: str, scale: int = 2) -> str:
    return f"(CAST({unit_expr} AS DOUBLE) / {10 ** scale})"


def money(x: str = "total_amount") -> str:
    """Exact sum of a two-place money column, as a double."""
    return amount(f"sum({units(x)})")


def quotient(num: str, den: str, places: int = 2, num_scale: int = 0,
             den_scale: int = 0) -> str:
    """``(num / 10**num_scale) / (den / 10**den_scale)`` rounded half away from zero."""
    up = den_scale + places
    common = min(up, num_scale)
    n = f"(CAST({num} AS HUGEINT) * {10 ** (up - common)})"
    d = f"(CAST({den} AS HUGEINT) * {10 ** (num_scale - common)})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST({q} * {sign} AS DOUBLE) / {10 ** places} END)")


def avg_money(x: str = "total_amount", places: int = 2) -> str:
    return quotient(f"sum({units(x)})", f"count({x})", places, num_scale=2)


def percent(part: str, whole: str, places: int = 2) -> str:
    return quotient(f"({part}) * 100", whole, places)


def round_units(unit_expr: str, scale: int, places: int) -> str:
    return quotient(unit_expr, "1", places, num_scale=scale)


COMPLETED = "status = 'Completed'"

DISCOUNT_BAND = """CASE WHEN discount = 0 THEN 'No Discount'
            WHEN discount > 0 AND discount <= CAST(0.10 AS DOUBLE) THEN '1-10%'
            WHEN discount > CAST(0.10 AS DOUBLE) AND discount <= CAST(0.20 AS DOUBLE) THEN '11-20%'
            WHEN discount > CAST(0.20 AS DOUBLE) AND discount <= CAST(0.30 AS DOUBLE) THEN '21-30%'
            ELSE '31%+' END"""


def whole_half_up(num: str, den: str, num_scale: int = 0) -> str:
    """``(num / 10**num_scale) / den`` rounded half up to a whole number."""
    n = f"(CAST({num} AS HUGEINT))"
    d = f"(CAST({den} AS HUGEINT) * {10 ** num_scale})"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(floor((2 * {n} + {d}) / (2 * {d})) AS BIGINT) END)")
