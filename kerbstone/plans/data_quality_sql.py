"""DuckDB reference SQL for the ``data_quality`` queries."""

from kerbstone.plans import per_asset_sql as per_asset
from kerbstone.plans.sql_terms import AS_OF

ORPHAN_REFERENCES = """
WITH links (table_name, row_id, column_name, referenced_id) AS (
    SELECT 'locations', location_id, 'asset_id', asset_id FROM locations
    UNION ALL SELECT 'inspections', inspection_id, 'asset_id', asset_id FROM inspections
    UNION ALL SELECT 'work_orders', work_order_id, 'asset_id', asset_id FROM work_orders
    UNION ALL SELECT 'cost_lines', cost_id, 'asset_id', asset_id FROM cost_lines
    UNION ALL SELECT 'cost_lines', cost_id, 'linked_work_order_id', linked_work_order_id
        FROM cost_lines WHERE linked_work_order_id <> ''
), known (target, id) AS (
    SELECT 'asset_id', asset_id FROM assets
    UNION ALL SELECT 'linked_work_order_id', work_order_id FROM work_orders
)
SELECT links.*,
    CASE WHEN coalesce(trim(referenced_id, ' '), '') = '' THEN 'missing'
        WHEN EXISTS (FROM known WHERE target = column_name AND id = trim(referenced_id, ' '))
        THEN 'padded' ELSE 'unknown' END AS problem
FROM links ANTI JOIN known ON target = column_name AND id = referenced_id
"""

DOUBLE_COUNTED_ASSETS = f"""
SELECT asset_id, coalesce(sites, 0) AS location_count, coalesce(tied, 0) AS latest_inspections,
    greatest(location_count, 1) * greatest(latest_inspections, 1) AS base_rows,
    (base_rows - 1) * replacement_value_aud AS excess_value_aud,
    (base_rows - 1) * coalesce(maintenance_spend_aud, 0) AS excess_spend_aud
FROM assets
LEFT JOIN (SELECT asset_id, count() AS sites FROM locations GROUP BY 1) USING (asset_id)
LEFT JOIN (SELECT asset_id, count() AS tied FROM ({per_asset.LATEST_CONDITION}) GROUP BY 1)
    USING (asset_id)
LEFT JOIN ({per_asset.COST_ROLLUP}) USING (asset_id)
WHERE base_rows > 1
"""

REACTIVE_SPEND_RECONCILIATION = f"""
SELECT coalesce(by_order.asset_id, by_line.asset_id) AS asset_id,
    coalesce(reactive_cost_aud, 0) AS by_work_order_aud,
    coalesce(reactive_spend_aud, 0) AS by_cost_line_aud,
    by_work_order_aud - by_cost_line_aud AS difference_aud
FROM ({per_asset.REACTIVE_ROLLUP}) AS by_order
FULL JOIN ({per_asset.SPEND_ROLLUP}) AS by_line
    ON by_order.asset_id IS NOT DISTINCT FROM by_line.asset_id
WHERE difference_aud <> 0
"""

DUPLICATE_COST_POSTINGS = """
SELECT cost_id,
    min(cost_id) OVER (
        PARTITION BY asset_id, cost_date, cost_type, amount_aud, nullif(linked_work_order_id, '')
    ) AS original_cost_id,
    asset_id, cost_date, amount_aud
FROM cost_lines WHERE cost_date IS NOT NULL AND amount_aud > 0
QUALIFY cost_id <> original_cost_id
"""

# SQL predicates that define the plausible values of each validated column.
_VALIDITY_PREDICATES = {
    "assets": {
        "asset_type": """IN ('Road Segment', 'Footpath', 'Drainage Line', 'Bridge',
            'Park Facility', 'Community Building')""",
        "install_date": f"<= {AS_OF} AND year(install_date) <> 1900",
        "expected_life_years": "BETWEEN 1 AND 300",
        "replacement_value_aud": "> 0",
        "criticality": "IN ('Medium', 'High', 'Critical')",
    },
    "locations": {
        "latitude": "<> 0 AND abs(latitude) <= 90",
        "longitude": "<> 0 AND abs(longitude) <= 180",
        "flood_risk_zone": "IN ('Low', 'Moderate', 'High')",
    },
    "inspections": {
        "inspection_date": f"BETWEEN DATE '2000-01-01' AND {AS_OF}",
        "condition_score": "BETWEEN 1 AND 5",
        "condition_state": "IN ('Excellent', 'Good', 'Fair', 'Poor', 'Critical')",
        "defect_count": ">= 0",
        "risk_rating": "IN ('Low', 'Moderate', 'High', 'Critical')",
    },
    "work_orders": {
        "work_date": ">= DATE '2000-01-01'",
        "maintenance_type": """IN ('Preventive Maintenance', 'Routine Servicing', 'Minor Renewal',
            'Emergency Repair', 'Reactive Repair', 'Defect Rectification')""",
        "planned_unplanned": "IN ('Planned', 'Unplanned')",
        "labor_hours": "BETWEEN 0.1 AND 120",
        "contractor_used": "IN ('Yes', 'No')",
    },
    "cost_lines": {
        "cost_date": ">= DATE '2000-01-01'",
        "cost_type": "IN ('Operational', 'Capital', 'Capital Planned')",
        "amount_aud": "<> 0",
    },
}

REGISTER_VALUE_FAULTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count() AS row_count,
        count() FILTER (coalesce(trim({column}::TEXT, ' '), '') = '') AS blank_values,
        row_count - blank_values - count() FILTER ({column} {predicate}) AS suspect_values
    FROM {table}"""
    for table, predicates in _VALIDITY_PREDICATES.items()
    for column, predicate in predicates.items()
)
