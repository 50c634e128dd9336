"""Rounding and NULL/NaN conventions shared by every report.

Three conventions coexist and are never mixed up by a global ``fillna``:
means skip NULL, some sums and report values count NULL as zero, and the
peer ranks place NULL first or last per measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money-like report values: two decimals, half-up.
CENTS = T.DecimalType(10, 2)
# Exact working type for measured values (they carry at most a few decimals).
EXACT = T.DecimalType(18, 6)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL where the double is NaN, the value otherwise."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def exact(c: Column | str) -> Column:
    """A measured double as an exact decimal, NaN as NULL.

    Spark converts a double to decimal through its shortest decimal text,
    so 0.1 becomes exactly 0.1 and sums and means carry no binary noise.
    """
    return nan_to_null(c).cast(EXACT)


def to_cents(c: Column | str) -> Column:
    """Round half-up to 2 places as ``decimal(10,2)``; a value that does not fit fails the job.

    A silent NULL would keep the value's alert from ever firing.
    """
    value = col_of(c).cast(T.DecimalType(38, 2))
    too_large = F.raise_error(F.concat(F.lit("value does not fit decimal(10,2): "), value.cast("string")))
    return F.when(F.abs(value) >= F.lit(100_000_000), too_large.cast(CENTS)).otherwise(value.try_cast(CENTS))


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` to 19 decimals, NULL when ``den`` is 0 or NULL.

    Both have at most two decimals. The quotient keeps enough of them that
    rounding it to cents afterwards is rounding once.
    """
    n = col_of(num).cast(T.DecimalType(16, 2))
    d = col_of(den).cast(T.DecimalType(16, 2))
    return F.when(d != 0, n / d)


def half_up(c: Column | str, places: int) -> Column:
    """Round a double half-up on its decimal value (1066/60 gives 17.8)."""
    return F.round(col_of(c), places)


def whole_half_up(c: Column | str) -> Column:
    """Round to a whole number with halves going up, as ``floor(x + 0.5)``."""
    return F.floor(col_of(c) + F.lit(0.5)).cast("int")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Double division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(0))
