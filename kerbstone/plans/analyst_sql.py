"""DuckDB reference SQL for the queries in ``analyst``."""

from kerbstone.plans import per_asset_sql as per_asset
from kerbstone.plans.dashboard_sql import ASSET_BASE
from kerbstone.plans.sql_terms import mean, month, percent, total

_REACTIVE_SPEND_EXPR = total("amount_aud", "planned_unplanned = 'Unplanned'")

ANALYST_ASSET_TABLE = f"""
SELECT asset_id, asset_name, asset_type, install_date, expected_life_years, age_years,
    life_consumed_pct, replacement_value_aud, criticality, suburb, ward, precinct, flood_risk_zone,
    latest_inspection_date, latest_condition_score AS condition_score,
    latest_condition_state AS condition_state, latest_defect_count AS defect_count,
    latest_risk_rating AS risk_rating, coalesce(COLUMNS('work_order_count'), 0), last_work_date,
    total_cost_aud, maintenance_spend_aud, operational_cost_aud,
    capital_cost_aud + capital_pipeline_aud AS capital_cost_aud
FROM ({ASSET_BASE}) LEFT JOIN ({per_asset.MAINTENANCE_ROLLUP}) USING (asset_id)
ORDER BY condition_score NULLS FIRST, capital_cost_aud DESC, asset_id
"""

PORTFOLIO_KPIS = f"""
SELECT count() AS total_assets, sum(replacement_value_aud) AS total_replacement_value_aud,
    {mean("latest_condition_score")} AS average_condition_score,
    count() FILTER (latest_condition_score < 2.5) AS poor_critical_assets,
    {percent("poor_critical_assets", "total_assets")} AS poor_critical_share_pct,
    count() FILTER (life_consumed_pct >= 80) AS assets_past_80pct_life,
    {total("base.maintenance_spend_aud")} AS total_maintenance_spend_aud,
    {percent(total("reactive_spend_aud"), "total_maintenance_spend_aud")}
        AS reactive_maintenance_share_pct,
    {total("base.capital_pipeline_aud")} AS planned_capital_pipeline_aud
FROM ({ASSET_BASE}) AS base LEFT JOIN ({per_asset.SPEND_ROLLUP}) USING (asset_id)
"""

ASSET_TYPE_KPIS = f"""
SELECT asset_type, count() AS asset_count, {mean("condition_score")} AS avg_condition_score,
    count() FILTER (condition_score < 2.5) AS poor_critical_assets,
    {total("COLUMNS(spend.* EXCLUDE (asset_id, total_spend_aud))")}
FROM assets
LEFT JOIN ({per_asset.LATEST_CONDITION}) USING (asset_id)
LEFT JOIN ({per_asset.SPEND_ROLLUP}) AS spend USING (asset_id)
GROUP BY asset_type
ORDER BY capital_pipeline_aud DESC, reactive_spend_aud DESC, asset_type NULLS FIRST
"""

MONTHLY_SPEND_TREND = f"""
SELECT {month("work_date")} AS work_month, count() AS work_orders,
    sum(amount_aud) AS total_spend_aud, {_REACTIVE_SPEND_EXPR} AS reactive_spend_aud,
    {percent("reactive_spend_aud", "total_spend_aud")} AS reactive_share_pct
FROM ({per_asset.WORK_ORDER_COSTS}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SUBURB_FLOOD_RISK = f"""
SELECT suburb, flood_risk_zone, count() AS asset_count,
    {mean("latest_condition_score")} AS avg_condition_score,
    count() FILTER (latest_risk_rating IN ('High', 'Critical')) AS high_risk_assets,
    sum(reactive_cost_aud) AS reactive_spend_aud
FROM ({ASSET_BASE}) SEMI JOIN locations USING (asset_id)
WHERE latest_inspection_date IS NOT NULL
GROUP BY 1, 2 ORDER BY high_risk_assets DESC, reactive_spend_aud DESC, 1 NULLS FIRST, 2 NULLS FIRST
"""
