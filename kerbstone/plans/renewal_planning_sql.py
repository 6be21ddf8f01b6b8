"""DuckDB SQL equivalents of the non-iterative queries in ``renewal_planning``."""

from kerbstone.plans import per_asset_sql as per_asset
from kerbstone.plans.business_rules_sql import MODEL_CONDITION
from kerbstone.plans.condition_history_sql import OVERDUE_INSPECTIONS
from kerbstone.plans.dashboard_sql import ASSET_BASE, ASSET_TYPE_SUMMARY
from kerbstone.plans.sql_terms import (
    AS_OF,
    likelihood,
    priority,
    ratio,
    recommendation,
    total,
)

_RENEWAL_COST_EXPR = "0.4 * replacement_value_aud::DECIMAL(30, 2)"

PRIORITY_SCORES = f"""
SELECT asset_id, suburb, latest_condition_score, capital_pipeline_aud,
    {priority("latest_condition_score")} AS priority_score
FROM ({ASSET_BASE})
"""

RECOMMENDATIONS = f"""
SELECT asset_id, latest_condition_score, reactive_cost_24m_aud,
    {recommendation("latest_condition_score")} AS recommendation
FROM ({ASSET_BASE})
"""

SUBURB_RENEWAL_SHORTLIST = f"""
SELECT suburb,
    row_number() OVER (
        PARTITION BY suburb ORDER BY max(priority_score) DESC, capital_pipeline_aud DESC, asset_id
    )::INT AS suburb_rank,
    asset_id, max(priority_score) AS priority_score, capital_pipeline_aud
FROM ({PRIORITY_SCORES}) WHERE suburb IS NOT NULL AND priority_score IS NOT NULL
GROUP BY suburb, asset_id, capital_pipeline_aud QUALIFY suburb_rank <= 25
"""

UNINSPECTED_ASSET_PRIORITIES = f"""
SELECT asset_id, location_id, modelled_score, {priority("modelled_score")} AS priority_score,
    {recommendation("modelled_score")} AS recommendation
FROM (
    SELECT modelled.*, criticality, replacement_value_aud, flood_risk_zone, life_consumed_pct,
        coalesce(recent.reactive_cost_24m_aud, 0) AS reactive_cost_24m_aud
    FROM ({MODEL_CONDITION}) AS modelled
    JOIN assets USING (asset_id)
    JOIN ({per_asset.ASSET_LIFECYCLE}) USING (asset_id)
    LEFT JOIN ({per_asset.RECENT_REACTIVE_ROLLUP}) AS recent USING (asset_id)
    LEFT JOIN locations USING (location_id)
)
ANTI JOIN (FROM inspections WHERE inspection_date IS NOT NULL AND condition_score IS NOT NULL)
    USING (asset_id)
"""

RENEWAL_CANDIDATES = f"""
SELECT asset_id, inspection_id, condition_score, {likelihood("condition_score")} AS likelihood,
    round({_RENEWAL_COST_EXPR}, 2) AS renewal_estimate_aud
FROM assets JOIN ({per_asset.LATEST_CONDITION}) USING (asset_id) WHERE likelihood > 0
"""

RENEWAL_FUNDING_GAP = f"""
SELECT asset_id, current_score, {likelihood("current_score")} AS likelihood,
    if(likelihood = 0, 0, round(likelihood * {_RENEWAL_COST_EXPR}, 2)) AS need_aud,
    coalesce(capital_pipeline_aud, 0) AS planned_aud, need_aud - planned_aud AS gap_aud
FROM assets
LEFT JOIN ({per_asset.CURRENT_SCORES}) USING (asset_id)
LEFT JOIN ({per_asset.COST_ROLLUP}) USING (asset_id)
WHERE likelihood <> 0 OR planned_aud <> 0
"""

RENEWAL_PROGRAMS = f"""
SELECT asset_type, poor_critical_assets, capital_pipeline_aud,
    rank() OVER (ORDER BY poor_critical_assets DESC)::INT AS backlog_rank,
    rank() OVER (ORDER BY capital_pipeline_aud DESC)::INT AS value_rank,
    if(asset_type IN ('Bridge', 'Community Building'),
        'High-value capital program', 'Service backlog program') AS program
FROM ({ASSET_TYPE_SUMMARY})
"""

END_OF_LIFE_PROFILE = f"""
SELECT *,
    if(due_year IS NULL, NULL,
        sum(replacement_value_aud) OVER (PARTITION BY asset_type ORDER BY due_year NULLS LAST)
    ) AS cumulative_value_aud
FROM (
    SELECT asset_type,
        if(install_date IS NOT NULL AND expected_life_years > 0,
            greatest(year(install_date) + expected_life_years, 2026), NULL) AS due_year,
        count() AS asset_count, {total("replacement_value_aud")} AS replacement_value_aud
    FROM assets GROUP BY 1, 2
)
"""

UNECONOMIC_REPAIRS = f"""
SELECT *, {ratio("renewal_estimate_aud", "yearly_repairs_aud", 1)} AS payback_years
FROM (
    SELECT asset_id, asset_type, round({_RENEWAL_COST_EXPR}, 2) AS renewal_estimate_aud,
        {ratio(_RENEWAL_COST_EXPR, "expected_life_years")} AS yearly_renewal_aud,
        {ratio("365.25 * repairs", f"{AS_OF} - DATE '2023-12-31'")} AS yearly_repairs_aud
    FROM assets JOIN (
        SELECT asset_id, sum(amount_aud) AS repairs FROM ({per_asset.WORK_ORDER_COSTS})
        WHERE planned_unplanned = 'Unplanned' AND work_date BETWEEN DATE '2024-01-01' AND {AS_OF}
        GROUP BY 1
    ) USING (asset_id)
    WHERE expected_life_years BETWEEN 1 AND 300
)
WHERE renewal_estimate_aud > 0 AND yearly_repairs_aud > yearly_renewal_aud
"""

FLOOD_RESILIENCE_REVIEW = f"""
SELECT suburb, count() AS exposed_assets, {total("replacement_value_aud")} AS exposed_value_aud,
    count() FILTER (current_score < 2.5) AS poor_assets,
    {total("replacement_value_aud", "current_score < 2.5")} AS poor_value_aud,
    count() FILTER (current_score < 2.5 AND assets.asset_type = 'Drainage Line')
        AS poor_drainage_lines,
    count(cycle_days) AS overdue_assets
FROM (SELECT DISTINCT asset_id, suburb FROM locations WHERE flood_risk_zone = 'High')
JOIN assets USING (asset_id)
LEFT JOIN ({per_asset.CURRENT_SCORES}) USING (asset_id)
LEFT JOIN ({OVERDUE_INSPECTIONS}) USING (asset_id)
GROUP BY 1 ORDER BY poor_value_aud DESC, suburb NULLS FIRST
"""
