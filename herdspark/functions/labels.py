"""Display text for the reports: day-first dates, ranges, fixed decimals, signed gaps.

Only a missing value prints as a dash; zero prints as a number. Decimals are
formatted with ``format_string`` (half-up on the value's decimal text),
never ``format_number``, which rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "-"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first(c: Column | str) -> Column:
    """``dd-MM-yyyy``, or a dash."""
    return F.coalesce(F.date_format(_c(c), "dd-MM-yyyy"), F.lit(DASH))


def day_month(c: Column | str) -> Column:
    """``dd/MM`` (chart axis labels), or a dash."""
    return F.coalesce(F.date_format(_c(c), "dd/MM"), F.lit(DASH))


def period_range(start: Column | str, end: Column | str) -> Column:
    """``dd-MM-yyyy - dd-MM-yyyy``, or a dash when either end is missing."""
    s, e = _c(start), _c(end)
    return F.when(s.isNull() | e.isNull(), F.lit(DASH)).otherwise(
        F.concat(F.date_format(s, "dd-MM-yyyy"), F.lit(" - "), F.date_format(e, "dd-MM-yyyy")))


def fixed(c: Column | str, places: int) -> Column:
    """A number with ``places`` decimals, or a dash."""
    v = _c(c).cast("double")
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.format_string(f"%.{places}f", v))


def signed(c: Column | str, places: int) -> Column:
    """A gap with an explicit sign (``+1.50``, ``-0.25``), or a dash."""
    v = _c(c).cast("double")
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.format_string(f"%+.{places}f", v))
