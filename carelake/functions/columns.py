"""Column expressions: ratios, date ranges, ages, bands and case folding.

All are built-in Spark expressions, so they run inside whole-stage code
generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_year(c: str | Column, year: int) -> Column:
    """The date falls in the calendar year.

    Written as a range so Parquet row-group statistics can skip the other
    years; ``year(c) = y`` is not pushed to the scan.
    """
    return col(c).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def in_years(c: str | Column, years: Iterable[int]) -> Column:
    cond = None
    for y in sorted(set(years)):
        cond = in_year(c, y) if cond is None else (cond | in_year(c, y))
    return cond if cond is not None else F.lit(False)


def between_dates(c: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive date range."""
    return col(c).between(F.lit(to_date(start)), F.lit(to_date(end)))


def is_gender(c: str | Column, gender: str) -> Column:
    """Gender test ignoring case; NULL gender is never a match."""
    return F.coalesce(F.lower(col(c)) == F.lit(gender.lower()), F.lit(False))


def completed_years(born: str | Column, on: str | Column | dt.date) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts.

    Computed from yyyymmdd numbers, so a 29 February birth completes its year
    on 1 March in non-leap years.
    """
    on_col = F.lit(to_date(on)) if isinstance(on, (str, dt.date)) and not isinstance(on, Column) else col(on)

    def ymd(c: Column) -> Column:
        return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)

    return F.floor((ymd(on_col) - ymd(col(born))) / 10000).cast("int")


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitudes)."""
    return F.round(col(c), scale)


def line_quantity_total(lines: str | Column = "lines") -> Column:
    """Sum of the non-null quantities of a prescription's line array.

    NULL when the array is NULL, empty, or holds only NULL quantities. Runs
    on the array in place: no explode and no shuffle.
    """
    quantities = F.filter(col(lines), lambda x: x["quantity"].isNotNull())
    return F.aggregate(quantities, F.lit(None).cast("long"),
                       lambda acc, x: F.coalesce(acc, F.lit(0).cast("long")) + x["quantity"].cast("long"))


def has_lines(lines: str | Column = "lines") -> Column:
    """The prescription has at least one line element."""
    return F.coalesce(F.size(col(lines)) > 0, F.lit(False))


def quantity_tag(total: str | Column, null_is_high: bool = False) -> Column:
    """Prescription size: below 20 low, below 50 medium, otherwise high."""
    t = col(total)
    tag = (F.when(t < 20, "Low Quantity")
           .when(t < 50, "Medium Quantity"))
    if null_is_high:
        return tag.otherwise("High Quantity")
    return tag.when(t >= 50, "High Quantity")


def birth_band(dob: str | Column) -> Column:
    """Birth-year band: 2005 on Young, 1985 on Adult, 1970 on MidAge, else Elder."""
    y = F.year(col(dob))
    return (F.when(y >= 2005, "Young").when(y >= 1985, "Adult")
            .when(y >= 1970, "MidAge").when(y.isNotNull(), "Elder"))
