"""DuckDB reference SQL for the ``condition_history`` queries."""

from kerbstone.plans.dashboard_sql import ANNUAL_CONDITION_TREND
from kerbstone.plans.sql_terms import AS_OF, mean, state, total

CONDITION_CHANGE = f"""
SELECT asset_type, min(avg_condition_score) FILTER (inspection_year = '2022') AS from_score,
    min(avg_condition_score) FILTER (inspection_year = '2025') AS to_score,
    to_score - from_score AS score_change
FROM ({ANNUAL_CONDITION_TREND}) WHERE inspection_year IN ('2022', '2025') GROUP BY 1
"""

QUARTER_END_BACKLOG = f"""
SELECT quarter_end, asset_type, count() AS inspected_assets,
    {mean("condition_score")} AS avg_condition_score,
    count() FILTER (condition_score < 2.5) AS poor_critical_assets,
    {total("replacement_value_aud", "condition_score < 2.5")} AS poor_value_aud
FROM (
    SELECT DISTINCT ON (quarter_end, asset_id) quarter_end, asset_id, condition_score
    FROM (SELECT last_day(DATE '2022-03-01' + to_months(3 * range)) AS quarter_end FROM range(16))
    JOIN inspections ON inspection_date <= quarter_end
    ORDER BY inspection_date DESC, inspection_id DESC
)
JOIN assets USING (asset_id) GROUP BY 1, 2
"""

DETERIORATION_RATES = f"""
SELECT asset_id, asset_type, count() AS inspection_count, min(inspection_date) AS first_date,
    max(inspection_date) AS last_date, avg(condition_score) AS mean_score,
    regr_slope(condition_score, (inspection_date - {AS_OF}) / 365.25) AS score_per_year
FROM inspections JOIN assets USING (asset_id)
WHERE inspection_date BETWEEN DATE '2000-01-01' AND {AS_OF} AND condition_score BETWEEN 1 AND 5
GROUP BY 1, 2 HAVING count(DISTINCT inspection_date) > 1
"""

CONDITION_TRANSITIONS = f"""
WITH yearly AS (
    SELECT DISTINCT ON (asset_id, seen) asset_id, year(inspection_date) AS seen,
        {state("condition_score")} AS band
    FROM inspections WHERE inspection_date IS NOT NULL AND condition_score IS NOT NULL
    ORDER BY inspection_date DESC, inspection_id DESC
)
SELECT asset_type, earlier.band AS from_state, later.band AS to_state, count() AS transitions,
    count() / sum(count()) OVER (PARTITION BY asset_type, earlier.band) AS probability
FROM assets JOIN yearly AS earlier USING (asset_id) JOIN yearly AS later USING (asset_id)
WHERE later.seen = earlier.seen + 1 GROUP BY 1, 2, 3
"""

WORK_ORDER_CONDITION_EFFECT = """
WITH daily AS (
    SELECT asset_id, inspection_date AS seen, arg_max(condition_score, inspection_id) AS score
    FROM inspections WHERE inspection_date IS NOT NULL AND condition_score IS NOT NULL GROUP BY ALL
)
SELECT work_order_id, work.asset_id, work_date, maintenance_type,
    earlier.seen AS before_date, earlier.score AS before_score,
    later.seen AS after_date, later.score AS after_score, after_score - before_score AS score_change
FROM work_orders AS work
ASOF LEFT JOIN daily AS earlier ON work.asset_id = earlier.asset_id AND work_date >= earlier.seen
ASOF LEFT JOIN daily AS later ON work.asset_id = later.asset_id AND work_date < later.seen
"""

OVERDUE_INSPECTIONS = f"""
SELECT * EXCLUDE (install_date),
    coalesce(last_inspection_date, install_date) + cycle_days AS due_date,
    ({AS_OF} - due_date)::INT AS days_overdue
FROM (
    SELECT asset_id, asset_type, criticality, install_date,
        if(asset_id IN (SELECT asset_id FROM locations WHERE flood_risk_zone = 'High'), 183, 365)
            AS cycle_days,
        (SELECT max(inspection_date) FROM inspections
            WHERE inspections.asset_id = assets.asset_id AND inspection_date <= {AS_OF})
            AS last_inspection_date
    FROM assets
)
WHERE coalesce(days_overdue > 0, true)
"""
