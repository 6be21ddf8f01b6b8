"""DuckDB reference SQL for the round-trip results of the ``csv_exchange`` exports."""

from kerbstone.plans.analyst_sql import ANALYST_ASSET_TABLE

WRITE_TABLE_CSV = "SELECT nullif(COLUMNS(*)::TEXT, '') FROM assets"

WRITE_REPORT_CSV = f"""
SELECT row_number() OVER (ORDER BY condition_score NULLS FIRST, capital_cost_aud DESC, asset_id)
        AS row_position,
    asset_id, condition_score, capital_cost_aud
FROM ({ANALYST_ASSET_TABLE})
"""
