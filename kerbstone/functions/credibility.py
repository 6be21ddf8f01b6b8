"""Expressions that replace placeholder values in the registers with null, for estimates and audits.

Reports do not use these expressions; they use the stored values as is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.periods import years_between

_PLACEHOLDER_YEAR = 1900
_MAX_LIFE_YEARS = 300
_MAX_LABOUR_HOURS = 120


def valid_life_years() -> Column:
    """Return the expected life in years, or null for out-of-range values such as 0, -1 and 999."""
    life_years = F.col("expected_life_years")
    return F.when(life_years.between(1, _MAX_LIFE_YEARS), life_years)


def valid_date(column: str) -> Column:
    """Return the date, or null if it falls in the placeholder year used for unknown dates."""
    return F.when(F.year(column) != _PLACEHOLDER_YEAR, F.col(column))


def valid_age_years(as_of: Column) -> Column:
    """Return the age in years at ``as_of``; null if the install date is later or a placeholder."""
    age = years_between(valid_date("install_date"), as_of)
    return F.when(age >= 0, age)


def clean_labour_hours() -> Column:
    """Return absolute labour hours, treating values over the maximum as minutes; null for 0."""
    hours = F.abs("labor_hours").cast("double")
    converted_hours = F.least(hours / 60, F.lit(_MAX_LABOUR_HOURS))
    return F.when(hours > _MAX_LABOUR_HOURS, converted_hours).when(hours > 0, hours)
