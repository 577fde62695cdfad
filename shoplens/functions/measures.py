"""Exact money and ratio arithmetic shared by every report.

Money is stored as doubles with at most two decimal places and sensor
readings with at most three. Adding doubles drifts, and rounding a drifted
double can land on the wrong cent, so measures are computed on whole units
(cents, thousandths) held in 64-bit integers. Every rounded ratio is an
integer division rounded half away from zero. All of it is made of Spark's
own expressions, so it compiles into whole-stage code and the integer sums
are partial-aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Status text of a completed order, compared exactly (case and spaces count).
COMPLETED = "Completed"

#: Decimal places of money columns and of sensor readings.
MONEY_SCALE = 2
READING_SCALE = 3


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completed(tx: DataFrame) -> DataFrame:
    """Purchases rows whose status is exactly ``Completed``.

    A plain equality, so it is pushed into the Parquet/ORC scan.
    """
    return tx.filter(F.col("status") == F.lit(COMPLETED))


def units(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """A decimal-place double as whole units of ``10**-scale`` (12.34 -> 1234)."""
    return F.rint(col(c) * float(10 ** scale)).cast("long")


def unit_sum(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of the non-null values, in units; null when there are none."""
    return F.sum(units(c, scale))


def as_amount(unit_col: Column, scale: int = MONEY_SCALE) -> Column:
    """Whole units back to the nearest double (1234 -> 12.34)."""
    return unit_col.cast("double") / float(10 ** scale)


def div_half_away(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero; null if ``den`` is 0."""
    q = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    return (F.when(den == 0, F.lit(None).cast("long"))
            .when(negative, -q).otherwise(q))


def wide(c: Column) -> Column:
    """A whole number with room for 38 digits, for the few products taken once per group."""
    return c.cast("decimal(38,0)")


def rounded_quotient(num: Column, den: Column, places: int = 2,
                     num_scale: int = 0, den_scale: int = 0) -> Column:
    """``(num / 10**num_scale) / (den / 10**den_scale)`` rounded to ``places``.

    ``num`` and ``den`` are integer columns (counts or unit sums). The result
    is a double equal to the exactly rounded decimal; null if ``den`` is 0.
    """
    up = den_scale + places
    common = min(up, num_scale)
    n = wide(num) * F.lit(10 ** (up - common)) if up > common else wide(num)
    down = num_scale - common
    d = wide(den) * F.lit(10 ** down) if down else wide(den)
    return as_amount(div_half_away(n, d), places)


def money(c: str | Column = "total_amount") -> Column:
    """Exact sum of a money column as a double (sum of cents / 100)."""
    return as_amount(unit_sum(c))


def avg_money(c: str | Column = "total_amount", places: int = 2) -> Column:
    """Exact average of the non-null values, rounded half away from zero."""
    return rounded_quotient(unit_sum(c), F.count(col(c)), places, num_scale=MONEY_SCALE)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero."""
    return rounded_quotient(wide(part) * 100, whole, places)


def round_units(unit_col: Column, scale: int, places: int) -> Column:
    """Round a value held in units of ``10**-scale`` to ``places`` decimals."""
    return rounded_quotient(unit_col, F.lit(1), places, num_scale=scale)


def count_true(c: str | Column) -> Column:
    """Rows where a boolean column is true (0, not null, when none are)."""
    return F.count_if(col(c))


def orders(c: str = "transaction_id") -> Column:
    """Count of non-null order ids."""
    return F.count(col(c))


def rows() -> Column:
    return F.count(F.lit(1))


def div_half_up(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half up (toward +inf on ties); null if ``den`` is 0.

    This is the rounding of a dashboard's whole-number figures, where -2.5
    becomes -2 rather than -3.
    """
    n = F.when(den < 0, -num).otherwise(num) * 2 + F.abs(den)
    d = F.abs(den) * 2
    floor_q = F.call_function("div", n - F.pmod(n, d), d)
    return F.when(den == 0, F.lit(None).cast("long")).otherwise(floor_q)


def whole_half_up(num: Column, den: Column, num_scale: int = 0) -> Column:
    """``(num / 10**num_scale) / den`` rounded half up to a whole number (long)."""
    return div_half_up(wide(num), wide(den) * F.lit(10 ** num_scale))
