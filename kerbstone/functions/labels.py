"""Lookup and bucketing expressions, and label predicates shared by the reports.

Labels are matched exactly. Register values are never cleaned implicitly.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.exact import ColumnOrName, as_column

OPERATIONAL = "Operational"
CAPITAL = "Capital"
PLANNED_CAPITAL = "Capital Planned"


def lookup(
    label: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up a label in ``mapping``, returning ``default`` if the label is null or unmapped."""
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, label), F.lit(default))


def band(
    value: ColumnOrName, thresholds: Mapping[str, Decimal], lowest_label: str
) -> Column:
    """Return the label of the highest threshold met, else ``lowest_label``. Preserves nulls."""
    value = as_column(value)
    case_expr = F.when(value.isNull(), None)
    for label in sorted(thresholds, key=thresholds.get, reverse=True):
        case_expr = case_expr.when(value >= thresholds[label], label)
    return case_expr.otherwise(lowest_label)


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_reactive_work() -> Column:
    return F.col("planned_unplanned") == "Unplanned"


def is_planned_work() -> Column:
    return F.col("planned_unplanned") == "Planned"


def has_work_order_id() -> Column:
    """Check whether a cost line has a non-empty work order ID. The work order need not exist."""
    return F.col("linked_work_order_id") != ""


def has_cost_type(*cost_types: str) -> Column:
    return F.col("cost_type").isin(*cost_types)


def in_high_flood_zone() -> Column:
    return F.col("flood_risk_zone") == "High"
