"""DuckDB reference SQL for the ``business_rules`` queries, using the default rule tables."""

from kerbstone.plans.per_asset_sql import LATEST_CONDITION
from kerbstone.plans.sql_terms import AS_OF, fiscal_year, ratio, state

_ASSET_SITES_JOIN = "assets LEFT JOIN locations USING (asset_id)"
_IS_STRUCTURE = "asset_type IN ('Bridge', 'Community Building')"
_IS_CAPITAL_WORK = "maintenance_type IN ('Minor Renewal', 'Emergency Repair')"

LABEL_FISCAL_YEARS = f"""
SELECT cost_id, cost_date, cost_lines.fiscal_year AS recorded_fiscal_year,
    {fiscal_year("cost_date")} AS fiscal_year,
    ({fiscal_year("cost_date")}) IS DISTINCT FROM recorded_fiscal_year AS differs
FROM cost_lines
"""

CLASSIFY_CONDITION = f"""
SELECT inspection_id, condition_score, inspections.condition_state AS recorded_state,
    {state("condition_score")} AS condition_state,
    {state("condition_score")} IS DISTINCT FROM recorded_state AS differs
FROM inspections
"""

RATE_INSPECTION_RISK = """
SELECT inspection_id, location_id, asset_id, condition_score,
    ['Low', 'Moderate', 'High', 'Critical']
        [1 + (risk >= 1.8)::INT + (risk >= 2.9)::INT + (risk >= 4)::INT] AS risk_rating
FROM (
    SELECT inspection_id, location_id, asset_id, condition_score,
        5 - condition_score::DOUBLE
        + MAP {'Medium': 0, 'High': 0.35, 'Critical': 0.65}[criticality]::DOUBLE
        + MAP {'Low': 0, 'Moderate': 0.2, 'High': 0.45}[flood_risk_zone]::DOUBLE AS risk
    FROM inspections LEFT JOIN assets USING (asset_id) LEFT JOIN locations USING (asset_id)
)
"""

ASSIGN_CRITICALITY = f"""
SELECT asset_id, location_id, assets.criticality AS recorded_criticality,
    if({_IS_STRUCTURE}, 'Critical',
        if(asset_type IN ('Road Segment', 'Drainage Line') AND key_centre, 'High', 'Medium')
    ) AS criticality
FROM {_ASSET_SITES_JOIN} LEFT JOIN suburbs USING (suburb)
"""

CLASSIFY_FLOOD_EXPOSURE = f"""
SELECT asset_id, location_id, locations.flood_risk_zone AS recorded_zone,
    flood_bias + if(asset_type IN ('Bridge', 'Drainage Line'), 0.12, 0) AS exposure,
    ['Low', 'Moderate', 'High'][1 + (exposure >= 0.38)::INT + (exposure >= 0.68)::INT]
        AS flood_risk_zone
FROM {_ASSET_SITES_JOIN} LEFT JOIN suburbs USING (suburb)
"""

MODEL_CONDITION = f"""
SELECT asset_id, location_id, if(score < 1, 1, if(score > 5, 5, score)) AS modelled_score
FROM (
    SELECT asset_id, location_id, 365.25 * expected_life_years AS life_days,
        MAP {{'Road Segment': 0.30, 'Footpath': 0.20, 'Drainage Line': 0.28, 'Bridge': 0.35,
            'Park Facility': 0.16, 'Community Building': 0.22}}[asset_type]
        + MAP {{'Low': 0, 'Moderate': 0.25, 'High': 0.55}}[flood_risk_zone]
        + MAP {{'Medium': 0, 'High': 0.12, 'Critical': 0.18}}[criticality] AS penalty,
        {ratio(f"(5.1 - penalty) * life_days - 3.8 * ({AS_OF} - install_date)", "life_days", 1)}
            AS score
    FROM {_ASSET_SITES_JOIN}
)
"""

MAINTENANCE_DEMAND = f"""
SELECT asset_id, inspection_id, condition_score, factor AS maintenance_factor,
    if(chance < 0.18, 0.18, if(chance > 0.78, 0.78, chance)) AS reactive_probability,
    if(orders < 1, 1, orders)::BIGINT AS expected_orders
FROM (
    SELECT asset_id, inspection_id, condition_score,
        MAP {{'Road Segment': 1.30, 'Footpath': 0.95, 'Drainage Line': 1.15, 'Bridge': 1.45,
            'Park Facility': 0.85, 'Community Building': 1.10}}[asset_type]
        + (condition_score < 3.4)::INT * 0.55 * (3.4 - condition_score) AS factor,
        0.22 + 0.18 * (3 - condition_score) AS chance,
        {ratio("if(condition_score >= 2.6, 3, 4) * factor", "1.4", 0)} AS orders
    FROM assets JOIN ({LATEST_CONDITION}) USING (asset_id)
)
"""

CLASSIFY_WORK_ORDERS = f"""
SELECT work_order_id,
    CASE WHEN planned THEN 'Planned' WHEN unplanned THEN 'Unplanned' END AS planned_unplanned,
    if({_IS_STRUCTURE} OR labor_hours > 16, 'Yes', 'No') AS contractor_used,
    if(planned OR unplanned, if({_IS_CAPITAL_WORK}, 'Capital', 'Operational'), NULL) AS cost_type,
    CASE WHEN planned THEN 'Operating Budget' WHEN unplanned THEN 'Reactive Maintenance Reserve' END
        AS funding_source
FROM (
    SELECT *,
        maintenance_type IN ('Preventive Maintenance', 'Routine Servicing', 'Minor Renewal')
            AS planned,
        maintenance_type IN ('Emergency Repair', 'Reactive Repair', 'Defect Rectification')
            AS unplanned
    FROM work_orders
)
LEFT JOIN assets USING (asset_id)
"""

ESTIMATE_WORK_COSTS = f"""
SELECT work_order_id, asset_id,
    round(
        (labor_hours::DECIMAL(20, 1) * if(contractor_used = 'No', 110, 155)
            + 1450 * MAP {{'Preventive Maintenance': 0.55, 'Routine Servicing': 0.40,
                'Reactive Repair': 1.00, 'Defect Rectification': 0.95, 'Emergency Repair': 1.65,
                'Minor Renewal': 2.25}}[maintenance_type])
        * coalesce(MAP {{'Bridge': 1.55, 'Community Building': 1.35}}[asset_type],
            if(asset_type = 'Drainage Line' AND {_IS_CAPITAL_WORK}, 1.25, 1)),
        2
    ) AS estimated_cost_aud
FROM work_orders LEFT JOIN assets USING (asset_id)
"""
