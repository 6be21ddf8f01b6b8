"""Compare capital budgets with actual spend, planned capital and renewals due."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.credibility import valid_date, valid_life_years
from kerbstone.functions.exact import money_sum, total
from kerbstone.functions.labels import CAPITAL, PLANNED_CAPITAL, has_cost_type
from kerbstone.functions.parsing import parse_fiscal_year
from kerbstone.functions.periods import fiscal_year_label, fiscal_year_number
from kerbstone.functions.scoring import renewal_cost
from kerbstone.policy import DEFAULT_POLICY, Policy


def aggregate_yearly_budgets(allocations: DataFrame) -> DataFrame:
    """Return ``budget_aud`` per parsed fiscal ``year``; unparseable labels get a null year."""
    year = parse_fiscal_year(F.col("fiscal_year")).alias("year")
    return allocations.groupBy(year).agg(total("amount_aud").alias("budget_aud"))


def get_upcoming_budgets(
    allocations: DataFrame, years: int, policy: Policy
) -> list[Decimal]:
    """Return budgets for the next ``years`` fiscal years, using 0 for missing or negative totals."""
    plan_years = range(policy.next_fiscal_year, policy.next_fiscal_year + years)
    budget_by_year = dict(
        aggregate_yearly_budgets(allocations)
        .filter(F.col("year").isin(*plan_years))
        .collect()
    )
    return [
        max(budget_by_year.get(year, Decimal(0)), Decimal(0)) for year in plan_years
    ]


def capital_budget_outlook(
    allocations: DataFrame,
    cost_lines: DataFrame,
    assets: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return capital spend, planned capital and renewals due for each budgeted fiscal year.

    Renewal is due at the end of an asset's expected life, or in the first plan year if overdue.
    From that year on, ``backlog_aud`` is the unfunded renewal cost at year end, assuming the entire
    budget goes to renewals and unspent funds do not carry over. Allocations with an unparseable
    year are grouped under a null year. The window functions process only one row per year.
    """
    year = F.col("year")
    first_plan_year = policy.next_fiscal_year
    capital_totals = (
        cost_lines.filter(
            has_cost_type(CAPITAL, PLANNED_CAPITAL) & F.col("cost_date").isNotNull()
        )
        .groupBy(fiscal_year_number("cost_date").alias("year"))
        .agg(
            money_sum("amount_aud", has_cost_type(CAPITAL)).alias("capital_spend_aud"),
            money_sum("amount_aud", has_cost_type(PLANNED_CAPITAL)).alias(
                "planned_capital_aud"
            ),
        )
    )
    end_of_life = fiscal_year_number(valid_date("install_date")) + valid_life_years()
    renewals_due = (
        assets.filter(end_of_life.isNotNull())
        .groupBy(F.greatest(end_of_life, F.lit(first_plan_year)).alias("year"))
        .agg(F.round(F.sum(renewal_cost(policy)), 2).alias("renewals_due_aud"))
    )
    entries = aggregate_yearly_budgets(allocations).withColumn("budgeted", F.lit(True))
    for df in (capital_totals, renewals_due):
        entries = entries.unionByName(df, allowMissingColumns=True)

    amount_columns = [name for name in entries.columns if name.endswith("_aud")]
    sums = [total(name).alias(name) for name in amount_columns]
    cumulative_window = Window.partitionBy(year >= first_plan_year).orderBy(year)
    shortfall = F.col("renewals_due_aud") - F.greatest("budget_aud", F.lit(0))
    lapsed_funds = F.least(F.min("balance").over(cumulative_window), F.lit(0))
    return (
        entries.groupBy(year)
        .agg(*sums, F.bool_or("budgeted").alias("budgeted"))
        .withColumn(
            "balance",
            F.when(year >= first_plan_year, F.sum(shortfall).over(cumulative_window)),
        )
        .withColumn("backlog_aud", F.col("balance") - lapsed_funds)
        .filter("budgeted")
        .orderBy(year)
        .select(
            fiscal_year_label(year).alias("fiscal_year"), *amount_columns, "backlog_aud"
        )
    )
