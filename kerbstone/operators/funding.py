"""Paying for a queue of works out of yearly budgets."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate as running_totals

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.exact import ColumnOrName
from kerbstone.toolkit.ordering import add_running_totals
from kerbstone.toolkit.workspace import materialised


def allocate_budgets_in_order(
    works: DataFrame,
    order: Sequence[ColumnOrName],
    cost: Column,
    budgets: Sequence[Decimal],
    earliest_year: str | None = None,
) -> DataFrame:
    """Add each work's ``queue_position`` and its ``funded_year``, from 0; null if it gets none.

    A year pays for works in ``order`` and ends at the first that no longer fits, which opens the
    next year. Unspent money lapses. A work without a positive cost is passed over, and so is one
    that would block a year, by costing more than the smallest positive budget. If ``earliest_year``
    names a column, the queue is sorted by it first and no work is paid for before its year.
    """
    years = len(budgets)
    dearest = min(filter(None, budgets), default=Decimal(0))
    leading = [earliest_year] if earliest_year else []
    queue = add_running_totals(
        works.withColumn(
            "_charge", F.when((cost > 0) & (cost <= dearest), cost).otherwise(0)
        ),
        [*leading, *order],
        {"queue_position": F.lit(1), "_charged": F.col("_charge")},
    )
    queue = materialised(queue)
    due = (
        _get_eligible_cost_by_year(queue, earliest_year, years)
        if earliest_year
        else [Decimal("Inf")] * years
    )

    spent, ceilings = Decimal(0), []
    for budget, due_so_far in zip(budgets, due, strict=True):
        ceilings.append(min(spent + budget, due_so_far))
        spent = _get_spend_within_limit(queue, ceilings[-1], dearest)
    waited = sum((F.col("_charged") > ceiling).cast("int") for ceiling in ceilings)
    is_funded = (F.col("_charge") > 0) & (waited < years)
    return queue.withColumn("funded_year", F.when(is_funded, waited)).drop(
        "_charge", "_charged"
    )


def _get_eligible_cost_by_year(
    queue: DataFrame, earliest_year: str, years: int
) -> list[Decimal]:
    """For each year, the total of all works that may start by then."""
    charges = (
        queue.filter(F.col(earliest_year) < years).groupBy(earliest_year).sum("_charge")
    )
    by_year = dict(charges.collect())
    return list(running_totals(by_year.get(year, Decimal(0)) for year in range(years)))


def _get_spend_within_limit(
    queue: DataFrame, ceiling: Decimal, dearest: Decimal
) -> Decimal:
    """The running total at which the queue stops, if it may not pass ``ceiling``.

    At most one work straddles the ceiling, and file statistics skip the rest of the sorted queue.
    """
    after = F.col("_charged")
    before = after - F.col("_charge")
    straddles = (after > ceiling) & (after <= ceiling + dearest) & (before <= ceiling)
    found = queue.filter(straddles).select(before).collect()
    return found[0][0] if found else ceiling
