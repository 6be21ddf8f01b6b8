"""Decimal arithmetic whose results do not depend on partitioning or on binary floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

MONEY_TOTAL = DecimalType(30, 2)

_LIMB_BASE = 10**9


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return zero_if_null(F.sum(value if where is None else F.when(where, value)))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a monetary column exactly. Rows that do not match ``where`` contribute 0.

    Like SQL's ``SUM``, returns null when every term is null. Cents are summed as two 64-bit limbs
    because Spark's wide decimal aggregation buffers dominate the cost of rollups with several sums.
    """
    cents = (as_column(amount) * 100).cast("long")
    limbs = F.call_function("div", cents, F.lit(_LIMB_BASE)), cents % _LIMB_BASE
    high, low = (
        F.sum(limb if where is None else F.when(where, limb).otherwise(0))
        for limb in limbs
    )
    return ((high.cast("decimal(19,0)") * _LIMB_BASE + low) * Decimal("0.01")).cast(
        MONEY_TOTAL
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is 0.

    Decimal division already rounds, so rounding its result risks a double-rounding error. To avoid
    this, the remainder is subtracted first, truncating the quotient to ``places + 1`` decimals.
    """
    scale_factor = Decimal(10 ** (places + 1))
    scaled = as_column(numerator) * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated * (1 / scale_factor), places)


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole`` to 2 decimal places; null if ``whole`` is 0."""
    return rounded_ratio(as_column(part) * Decimal(100), whole)


def rounded_mean(value: ColumnOrName) -> Column:
    """Return the exact mean of non-null values to 2 decimal places, or null if there are none."""
    return rounded_ratio(F.sum(value), F.count(value))


def unrounded_mean(value: ColumnOrName) -> Column:
    """Return the mean of non-null decimals as a double, computed from their exact sum."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def round_estimate(estimate: ColumnOrName, places: int) -> Column:
    """Round a double using ``rint``, which avoids the per-row string conversion in ``round``."""
    return F.rint(as_column(estimate) * 10**places) / 10**places


def clamp(value: Column, low: Decimal | float, high: Decimal | float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
