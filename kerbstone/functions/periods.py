"""Date and calendar period expressions.

Rows are grouped by integer period keys, which are cheap to compute and hash. String labels are
added only after aggregation. None of these expressions depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.exact import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25

_EPOCH = date(1970, 1, 1)


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index: the number of months since January 1970."""
    return (F.year(date_col) - _EPOCH.year) * 12 + F.month(date_col) - 1


def month_number_of(year: int, month: int) -> int:
    """Return the :func:`month_number` for a given year and month."""
    return (year - _EPOCH.year) * 12 + month - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.add_months(F.lit(_EPOCH), month_index)


def month_label(month_index: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return F.substring(month_start(month_index).cast("string"), 1, 7)


def year_label(year: ColumnOrName) -> Column:
    return F.lpad(as_column(year).cast("string"), 4, "0")


def fiscal_year_number(date_col: ColumnOrName) -> Column:
    """Return a date's fiscal year (July to June), identified by the calendar year it ends in."""
    return F.year(F.add_months(date_col, 6))


def fiscal_year_label(year: ColumnOrName) -> Column:
    return F.concat(F.lit("FY"), as_column(year).cast("string"))


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in 365.25-day years; negative if ``end`` is before ``start``."""
    return F.datediff(end, start) / DAYS_PER_YEAR


def is_in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check whether a date is in a calendar year, using a range to allow predicate pushdown."""
    return as_column(date_col).between(date(year, 1, 1), date(year, 12, 31))


def mean_date(date_col: ColumnOrName) -> Column:
    """Return the mean of a group's non-null dates, rounded to the nearest day."""
    return F.date_from_unix_date(F.rint(F.avg(F.unix_date(date_col))).cast("int"))
