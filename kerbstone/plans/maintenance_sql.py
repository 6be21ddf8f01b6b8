"""DuckDB reference SQL for the ``maintenance`` queries, excluding the approximate ones."""

from kerbstone.plans.business_rules_sql import ESTIMATE_WORK_COSTS
from kerbstone.plans.dashboard_sql import MONTHLY_MAINTENANCE_TREND
from kerbstone.plans.sql_terms import fiscal_year, month, percent, ratio, total

COSTED_ORDERS = """
SELECT work_orders.*, asset_type,
    (SELECT sum(amount_aud) FROM cost_lines WHERE linked_work_order_id = work_order_id) AS spend
FROM work_orders LEFT JOIN assets USING (asset_id)
"""

REACTIVE_SHARE_ALERTS = f"""
FROM ({MONTHLY_MAINTENANCE_TREND})
WHERE work_month IS NOT NULL AND reactive_share_pct > 50 ORDER BY work_month
"""

SUSTAINED_REACTIVE_SHARE = f"""
WITH monthly AS (
    SELECT asset_type, date_trunc('month', work_date) AS opening, {total("spend")} AS spent,
        {total("spend", "planned_unplanned = 'Unplanned'")} AS reactive
    FROM ({COSTED_ORDERS}) WHERE work_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, ['ok', 'watch', 'review']
    [1 + (reactive_share_pct > 30)::INT + (reactive_share_pct > 35)::INT] AS review_level
FROM (
    SELECT now.asset_type, {month("now.opening")} AS work_month,
        sum(past.spent) AS spend_12m_aud, sum(past.reactive) AS reactive_12m_aud,
        {percent("reactive_12m_aud", "spend_12m_aud")} AS reactive_share_pct
    FROM monthly AS now JOIN monthly AS past
        ON now.asset_type IS NOT DISTINCT FROM past.asset_type
        AND date_diff('month', past.opening, now.opening) BETWEEN 0 AND 11
    GROUP BY 1, 2
)
"""

PREVENTIVE_COVERAGE = f"""
SELECT asset_type, coalesce(served, false) AS covered, count() AS asset_count,
    {percent("count()", "sum(count()) OVER (PARTITION BY asset_type)")} AS share_of_type_pct,
    {total("failures")}::BIGINT AS reactive_orders, {total("repairs")} AS reactive_cost_aud,
    {ratio(total("repairs"), "count()")} AS reactive_cost_per_asset_aud
FROM assets LEFT JOIN (
    SELECT asset_id, bool_or(planned_unplanned = 'Planned' AND year(work_date) = 2024) AS served,
        count() FILTER (planned_unplanned = 'Unplanned' AND year(work_date) = 2025) AS failures,
        sum(spend) FILTER (planned_unplanned = 'Unplanned' AND year(work_date) = 2025) AS repairs
    FROM ({COSTED_ORDERS}) GROUP BY 1
) USING (asset_id)
GROUP BY 1, 2
"""

WORK_COST_VARIANCE = f"""
SELECT asset_type, maintenance_type, count() AS work_orders,
    sum(estimated_cost_aud) AS estimated_aud, sum(spend) AS actual_aud,
    {percent("actual_aud - estimated_aud", "estimated_aud")} AS variance_pct,
    count() FILTER (spend > estimated_cost_aud) AS overrun_orders
FROM ({COSTED_ORDERS}) JOIN ({ESTIMATE_WORK_COSTS}) USING (work_order_id)
WHERE spend + estimated_cost_aud IS NOT NULL GROUP BY 1, 2
"""

FISCAL_YEAR_SPEND = f"""
SELECT {fiscal_year("cost_date")} AS fiscal_year, owner_department, funding_source,
    count() AS line_count,
    {total("amount_aud", "cost_type = 'Operational'")} AS operational_aud,
    {total("amount_aud", "cost_type = 'Capital'")} AS capital_aud,
    {total("amount_aud", "cost_type = 'Capital Planned'")} AS planned_capital_aud,
    {total("amount_aud", "cost_type IN ('Operational', 'Capital', 'Capital Planned') IS NOT TRUE")}
        AS other_aud,
    operational_aud + capital_aud + planned_capital_aud + other_aud AS total_aud
FROM cost_lines LEFT JOIN assets USING (asset_id) GROUP BY 1, 2, 3
"""
