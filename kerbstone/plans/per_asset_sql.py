"""DuckDB reference SQL for the ``per_asset`` queries."""

from kerbstone.plans.sql_terms import AS_OF, sum_amount_if, ratio

ASSET_LIFECYCLE = f"""
SELECT asset_id, install_date, expected_life_years,
    {ratio(f"{AS_OF} - install_date", "365.25", 1)} AS age_years,
    {ratio(f"100 * ({AS_OF} - install_date)", "365.25 * expected_life_years", 1)}
        AS life_consumed_pct
FROM assets
"""

LATEST_CONDITION = """
SELECT * EXCLUDE (inspector) FROM inspections
WHERE asset_id IS NOT NULL
QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY asset_id)
"""

CURRENT_SCORES = """
SELECT DISTINCT ON (asset_id) asset_id, condition_score AS current_score FROM inspections
WHERE inspection_date IS NOT NULL
ORDER BY inspection_date DESC, inspection_id DESC
"""

WORK_ORDER_COSTS = """
SELECT work_order_id, cost_id, work_orders.asset_id, work_date, maintenance_type, planned_unplanned,
    cost_date, cost_type, coalesce(amount_aud, 0) AS amount_aud
FROM work_orders LEFT JOIN cost_lines ON linked_work_order_id = work_order_id
"""

COST_ROLLUP = f"""
SELECT asset_id, sum(amount_aud) AS total_cost_aud,
    {sum_amount_if("linked_work_order_id <> ''")} AS maintenance_spend_aud,
    {sum_amount_if("cost_type = 'Operational'")} AS operational_cost_aud,
    {sum_amount_if("cost_type = 'Capital'")} AS capital_cost_aud,
    {sum_amount_if("cost_type = 'Capital Planned'")} AS capital_pipeline_aud
FROM cost_lines GROUP BY ALL
"""

MAINTENANCE_ROLLUP = """
SELECT asset_id, count() AS work_order_count,
    count() FILTER (planned_unplanned = 'Unplanned') AS reactive_work_order_count,
    max(work_date) AS last_work_date
FROM work_orders GROUP BY ALL
"""

REACTIVE_ROLLUP = f"""
SELECT asset_id, count() AS reactive_work_orders, sum(amount_aud) AS reactive_cost_aud
FROM ({WORK_ORDER_COSTS}) WHERE planned_unplanned = 'Unplanned' GROUP BY ALL
"""

RECENT_REACTIVE_ROLLUP = f"""
SELECT asset_id, sum(amount_aud) AS reactive_cost_24m_aud
FROM ({WORK_ORDER_COSTS})
WHERE planned_unplanned = 'Unplanned' AND year(work_date) >= 2024 GROUP BY ALL
"""

SPEND_ROLLUP = f"""
SELECT cost_lines.asset_id, sum(amount_aud) AS total_spend_aud,
    {sum_amount_if("linked_work_order_id <> ''")} AS maintenance_spend_aud,
    {sum_amount_if("planned_unplanned = 'Unplanned'")} AS reactive_spend_aud,
    {sum_amount_if("cost_type = 'Capital Planned'")} AS capital_pipeline_aud
FROM cost_lines LEFT JOIN work_orders ON linked_work_order_id = work_order_id GROUP BY ALL
"""
