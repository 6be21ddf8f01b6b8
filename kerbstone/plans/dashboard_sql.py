"""DuckDB reference SQL for the ``dashboard`` queries."""

from kerbstone.plans import per_asset_sql as per_asset
from kerbstone.plans.sql_terms import (
    mean,
    month,
    percent,
    priority,
    recommendation,
    total,
)

_SCORE_COLUMN = "latest_condition_score"
_POOR_COUNT_EXPR = f"count() FILTER ({_SCORE_COLUMN} < 2.5)"
_CONDITION_AGGREGATES = f"""count() AS asset_count, {mean(_SCORE_COLUMN)} AS avg_condition_score,
    {_POOR_COUNT_EXPR} AS poor_critical_assets"""
_MONEY_AGGREGATES = """sum(maintenance_spend_aud) AS maintenance_spend_aud,
    sum(reactive_cost_aud) AS reactive_cost_aud, sum(capital_pipeline_aud) AS capital_pipeline_aud
"""

USABLE_SITES = """
FROM locations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
"""

ASSET_BASE = rf"""
SELECT assets.* EXCLUDE (status), suburb, ward, precinct, flood_risk_zone,
    COLUMNS(latest.* EXCLUDE (inspection_id, asset_id)) AS 'latest_\0',
    age_years, life_consumed_pct,
    coalesce(COLUMNS(costs.* EXCLUDE (asset_id)), 0),
    coalesce(COLUMNS('^reactive_'), 0)
FROM assets
JOIN ({per_asset.ASSET_LIFECYCLE}) USING (asset_id)
LEFT JOIN locations USING (asset_id)
LEFT JOIN ({per_asset.LATEST_CONDITION}) AS latest USING (asset_id)
LEFT JOIN ({per_asset.COST_ROLLUP}) AS costs USING (asset_id)
LEFT JOIN ({per_asset.REACTIVE_ROLLUP}) USING (asset_id)
LEFT JOIN ({per_asset.RECENT_REACTIVE_ROLLUP}) USING (asset_id)
"""

KPI_SUMMARY = f"""
SELECT line[1] AS metric, coalesce(line[2], '0.00') AS value, line[3] AS note
FROM (
    SELECT unnest([
        ['Total assets', count()::TEXT, 'Current active portfolio'],
        ['Total replacement value (AUD)', sum(replacement_value_aud)::TEXT,
            'Portfolio replacement value'],
        ['Average latest condition score', {mean(_SCORE_COLUMN)}::TEXT, '5 = excellent, 1 = critical'],
        ['Poor or critical assets', ({_POOR_COUNT_EXPR})::TEXT, 'Assets requiring intervention'],
        ['Poor or critical share (%)', {percent(_POOR_COUNT_EXPR, "count()")}::TEXT,
            'Risk exposure in current portfolio'],
        ['Total maintenance spend (AUD)', sum(maintenance_spend_aud)::TEXT,
            'Completed work order spend'],
        ['Reactive maintenance share (%)',
            {percent("sum(reactive_cost_aud)", "sum(maintenance_spend_aud)")}::TEXT,
            'Share of maintenance spend that is unplanned'],
        ['Assets past 80% of expected life', (count() FILTER (life_consumed_pct >= 80))::TEXT,
            'Age-based renewal pressure'],
        ['Planned capital pipeline (AUD)', sum(capital_pipeline_aud)::TEXT,
            'Forward renewal estimate']
    ]) AS line
    FROM ({ASSET_BASE})
)
"""

ASSET_TYPE_SUMMARY = f"""
SELECT asset_type, {_CONDITION_AGGREGATES}, {_MONEY_AGGREGATES}
FROM ({ASSET_BASE}) GROUP BY asset_type
ORDER BY capital_pipeline_aud DESC, reactive_cost_aud DESC, asset_type NULLS FIRST
"""

SUBURB_RISK_SUMMARY = f"""
SELECT suburb, {_CONDITION_AGGREGATES},
    count() FILTER (flood_risk_zone = 'High') AS high_flood_risk_assets, {_MONEY_AGGREGATES}
FROM ({ASSET_BASE}) GROUP BY suburb
ORDER BY poor_critical_assets DESC, reactive_cost_aud DESC, suburb NULLS FIRST
"""

MONTHLY_MAINTENANCE_TREND = f"""
SELECT {month("work_date")} AS work_month, count() AS total_work_orders,
    sum(amount_aud) AS total_cost_aud,
    {percent(total("amount_aud", "planned_unplanned = 'Unplanned'"), "sum(amount_aud)")}
        AS reactive_share_pct
FROM ({per_asset.WORK_ORDER_COSTS}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ANNUAL_CONDITION_TREND = f"""
SELECT strftime(inspection_date, '%Y') AS inspection_year, asset_type,
    {mean("condition_score")} AS avg_condition_score,
    count() FILTER (condition_score < 2.5) AS poor_critical_assets
FROM inspections JOIN assets USING (asset_id)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

RENEWAL_PRIORITY_REGISTER = f"""
FROM (
    SELECT asset_id, asset_name, asset_type, suburb, criticality, flood_risk_zone, {_SCORE_COLUMN},
        latest_condition_state, latest_risk_rating, age_years, life_consumed_pct,
        reactive_cost_24m_aud, capital_pipeline_aud,
        {priority(_SCORE_COLUMN)} AS priority_score, {recommendation(_SCORE_COLUMN)} AS recommendation
    FROM ({ASSET_BASE})
)
ORDER BY priority_score DESC, capital_pipeline_aud DESC, COLUMNS(*) LIMIT 25
"""

PORTFOLIO_DRILLDOWN = f"""
SELECT ['suburb', 'ward', 'portfolio'][1 + grouping(ward) + grouping(suburb)] AS place_level,
    grouping(asset_type) = 0 AS by_type, ward, suburb, asset_type, count() AS asset_count,
    {total("replacement_value_aud")} AS replacement_value_aud,
    {mean(_SCORE_COLUMN)} AS avg_condition_score, {_POOR_COUNT_EXPR} AS poor_critical_assets,
    sum(reactive_cost_aud) AS reactive_cost_aud, sum(capital_pipeline_aud) AS capital_pipeline_aud
FROM ({ASSET_BASE}) GROUP BY ROLLUP (ward, suburb), ROLLUP (asset_type) HAVING count() > 0
"""

CONDITION_MAP_GRID = f"""
SELECT cell_row, cell_col, count() AS asset_count, {mean("current_score")} AS avg_condition_score,
    count() FILTER (current_score < 2.5) AS poor_critical_assets,
    count() FILTER (exposed) AS high_flood_risk_assets
FROM (
    SELECT asset_id,
        floor(latitude * 100)::INT AS cell_row, floor(longitude * 100)::INT AS cell_col,
        bool_or(flood_risk_zone = 'High') AS exposed
    FROM ({USABLE_SITES}) SEMI JOIN assets USING (asset_id) GROUP BY ALL
)
LEFT JOIN ({per_asset.CURRENT_SCORES}) USING (asset_id)
GROUP BY 1, 2
"""
