"""Numeric and formatting column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly as decimal(18,2), then returned as a double.
MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths_c_to_f(c: Column | str) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: v * 0.1 * 1.8 + 32."""
    return _col(c).cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def round_to(c: Column | str, places: int = 2) -> Column:
    """Round half-up (2.675 -> 2.68, 0.125 -> 0.13)."""
    return F.round(_col(c), places)


def money(c: Column | str) -> Column:
    """An amount as exact two-place decimal."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum of two-place amounts, returned as a double."""
    return F.sum(money(c)).cast("double")


def band(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by the first upper bound it is below; the last label takes the rest.

    ``band(salary, [60000, 100000], ['Low', 'Medium', 'High'])`` gives Low under
    60,000, Medium under 100,000 and High otherwise.  Null stays null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for bound, label in zip(bounds, labels):
        expr = expr.when(col < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


SALARY_BOUNDS = (60000, 100000)
SALARY_LABELS = ("Low", "Medium", "High")


def salary_band(c: Column | str) -> Column:
    """Low under 60,000, Medium under 100,000, else High; null stays null."""
    return band(c, SALARY_BOUNDS, SALARY_LABELS)


def age_label(name: Column | str, age: Column | str) -> Column:
    """``<name> (<age> years old)``; null when the age is null."""
    a = _col(age)
    return F.when(a.isNotNull(), F.concat(_col(name), F.lit(" ("), a.cast("string"), F.lit(" years old)")))


def format_fixed(c: Column | str, places: int = 2, suffix: str = "") -> Column:
    """Fixed decimals and a unit suffix, e.g. ``-4.00F``; null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string(f"%.{places}f{suffix}", col))
