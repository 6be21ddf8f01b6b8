"""DuckDB SQL equivalents of the ``streams`` job outputs after all input has been processed."""

from kerbstone.plans.feed_loading_sql import CLEAN_COST
from kerbstone.plans.sql_terms import month, percent, total

STREAM_COST_INGEST = f"""
SELECT DISTINCT *,
    CASE WHEN coalesce(cost_id, '') = '' THEN 'missing_key' WHEN cost_date IS NULL THEN 'bad_date'
        WHEN amount_aud IS NULL THEN 'bad_amount' ELSE 'accepted' END AS outcome
FROM ({CLEAN_COST})
"""

STREAM_LATEST_CONDITION = """
SELECT asset_id, inspection_id, inspection_date, condition_score,
    lag(condition_score) OVER history AS previous_score,
    row_number() OVER history AS inspection_count,
    coalesce(condition_score < 2.5 AND previous_score >= 2.5, false) AS turned_poor
FROM inspections WHERE asset_id IS NOT NULL AND inspection_date IS NOT NULL
WINDOW history AS (PARTITION BY asset_id ORDER BY inspection_date, inspection_id)
QUALIFY lead(inspection_id) OVER history IS NULL
"""

STREAM_MONTHLY_REACTIVE_SHARE = f"""
SELECT {month("work_date")} AS work_month, count() AS line_count,
    {total("amount_aud")} AS total_spend_aud,
    {total("amount_aud", "planned_unplanned = 'Unplanned'")} AS reactive_spend_aud,
    {percent("reactive_spend_aud", "total_spend_aud")} AS reactive_share_pct,
    coalesce(reactive_share_pct > 50, false) AS is_peak
FROM cost_lines JOIN work_orders ON linked_work_order_id = work_order_id
WHERE work_date IS NOT NULL GROUP BY 1
"""

STREAM_ORDER_COST_MATCH = """
SELECT cost_id, work_order_id, work_orders.asset_id, work_date, cost_date, amount_aud,
    (cost_date - work_date)::INT AS lag_days,
    work_orders.asset_id IS DISTINCT FROM cost_lines.asset_id AS asset_differs
FROM cost_lines JOIN work_orders ON linked_work_order_id = work_order_id
WHERE lag_days BETWEEN 0 AND 90
"""

STREAM_REPEAT_FAILURES = f"""
WITH failures AS (
    SELECT asset_id, work_date, labor_hours,
        work_date - lag(work_date) OVER (PARTITION BY asset_id ORDER BY work_date) AS pause
    FROM work_orders
    WHERE planned_unplanned = 'Unplanned' AND asset_id IS NOT NULL AND work_date IS NOT NULL
)
SELECT asset_id, min(work_date) AS first_date, max(work_date) AS last_date, count() AS work_orders,
    {total("labor_hours")} AS labor_hours
FROM (
    SELECT *, count() FILTER (pause > 30) OVER (PARTITION BY asset_id ORDER BY work_date) AS episode
    FROM failures
)
GROUP BY asset_id, episode HAVING count() > 1
"""
