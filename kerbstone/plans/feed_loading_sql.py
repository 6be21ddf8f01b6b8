"""DuckDB reference SQL for the ``feed_loading`` queries."""

from kerbstone import schemas
from kerbstone.plans.dashboard_sql import ASSET_BASE
from kerbstone.plans.sql_terms import parse_date, parse_decimal, parse_integer
from kerbstone.schemas import REGISTERS, Register

_CANONICAL_FLAG_VALUES = {
    "flood_risk_zone": ["High", "Moderate", "Low"],
    "planned_unplanned": ["Unplanned", "Planned"],
    "contractor_used": ["Yes", "No"],
}


def _is_not_blank(column: str) -> str:
    return f"coalesce(trim({column}, ' '), '') <> ''"


def _normalise_flag(column: str) -> str:
    values = _CANONICAL_FLAG_VALUES[column]
    return f"{values}[list_position({[v.lower() for v in values]}, lower(trim({column}, ' ')))]"


def _clean_column(register: Register, column: str) -> str:
    data_type = register.schema[column].dataType
    if column in _CANONICAL_FLAG_VALUES:
        return f"coalesce({_normalise_flag(column)}, '{_CANONICAL_FLAG_VALUES[column][-1]}')"
    if column == "linked_work_order_id":
        return f"nullif(trim({column}, ' '), '')"
    if data_type == schemas.TEXT:
        return f"trim({column}, ' ')"
    if data_type == schemas.DATE:
        return parse_date(column)
    if data_type == schemas.INTEGER:
        return parse_integer(column)
    return parse_decimal(column, data_type.precision, data_type.scale)


def _build_clean_sql(register: Register) -> str:
    exprs = ", ".join(
        f"{_clean_column(register, name)} AS {name}" for name in register.columns
    )
    return f"SELECT record_id, {exprs} FROM {register.feed_name} AS feed"


def _build_latest_records_sql(register: Register) -> str:
    return f"""{_build_clean_sql(register)} WHERE {_is_not_blank(f"feed.{register.key}")}
        QUALIFY row_number() OVER (
            PARTITION BY trim(feed.{register.key}, ' ') ORDER BY exported_at DESC, record_id DESC
        ) = 1"""


def _build_upsert_sql(register: Register) -> str:
    return f"""WITH winners AS ({_build_latest_records_sql(register)})
        SELECT * EXCLUDE (record_id), record_id AS source_record_id FROM winners
        UNION ALL SELECT *, NULL FROM {register.name} ANTI JOIN winners USING ({register.key})"""


def _build_merge_counts_sql(register: Register) -> str:
    is_unchanged = " AND ".join(
        f"old.{c} IS NOT DISTINCT FROM new.{c}" for c in register.columns
    )
    return f"""
        SELECT '{register.name}' AS table_name, count() - count(old.{register.key}) AS inserted,
            count(old.{register.key}) FILTER (NOT ({is_unchanged})) AS updated,
            count() FILTER ({is_unchanged}) AS unchanged,
            (SELECT count(DISTINCT record_id) FROM {register.feed_name}
                WHERE NOT {_is_not_blank(register.key)}) AS rejected,
            (SELECT count() FROM ({_build_upsert_sql(register)})) AS row_count
        FROM ({_build_latest_records_sql(register)}) AS new
        LEFT JOIN {register.name} AS old USING ({register.key})"""


def _build_value_faults_sql(register: Register, column: str) -> str:
    if column == register.key:
        fault = "missing_key"
        predicate = f"NOT {_is_not_blank(column)}"
    elif column in _CANONICAL_FLAG_VALUES:
        fault = "defaulted"
        predicate = f"{_normalise_flag(column)} IS NULL"
    else:
        fault = "unreadable"
        predicate = (
            f"{_is_not_blank(column)} AND {_clean_column(register, column)} IS NULL"
        )
    return f"""
        SELECT '{register.feed_name}' AS table_name, record_id, '{column}' AS column_name,
            '{fault}' AS fault, {column} AS raw_value
        FROM {register.feed_name} WHERE {predicate}"""


CLEAN_ASSETS = (
    f"{_build_clean_sql(schemas.ASSETS)} WHERE {_is_not_blank('feed.asset_id')}"
)
CLEAN_LOCATIONS = _build_clean_sql(schemas.LOCATIONS)
CLEAN_CONDITION = _build_clean_sql(schemas.INSPECTIONS)
CLEAN_MAINTENANCE = _build_clean_sql(schemas.WORK_ORDERS)
CLEAN_COST = _build_clean_sql(schemas.COST_LINES)

CLEANING_ROW_COUNTS = f"""
UNPIVOT (
    SELECT (SELECT count() FROM ({CLEAN_ASSETS})) AS assets_clean,
        (SELECT count() FROM location_feed) AS locations_clean,
        (SELECT count() FROM inspection_feed) AS condition_clean,
        (SELECT count() FROM work_order_feed) AS maintenance_clean,
        (SELECT count() FROM cost_feed) AS cost_clean
) ON * INTO NAME cleaned_table VALUE row_count
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{register.feed_name}' AS table_name, {register.key} AS key, count() AS row_count
        FROM {register.feed_name} GROUP BY 2 HAVING count({register.key}) > 1"""
    for register in REGISTERS
)

FEED_VALUE_FAULTS = " UNION ".join(
    _build_value_faults_sql(register, column)
    for register in REGISTERS
    for column in register.columns
)

MERGE_FEEDS = " UNION ALL ".join(
    _build_merge_counts_sql(register) for register in REGISTERS
)

UPSERT_COST_LINES = _build_upsert_sql(schemas.COST_LINES)

_MERGED_REGISTER_CTES = ", ".join(
    f"""merged_{register.name} AS ({_build_upsert_sql(register)}),
        {register.name} AS (SELECT * EXCLUDE (source_record_id) FROM merged_{register.name})"""
    for register in REGISTERS
)

REFRESH_PORTFOLIO = f"WITH {_MERGED_REGISTER_CTES} {ASSET_BASE}"

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER timeline, '{name}', NULL)"
    for name in schemas.ASSETS.columns[1:]
)

ASSET_REGISTER_HISTORY = f"""
WITH exports AS (
    SELECT * EXCLUDE (record_id) FROM ({_build_clean_sql(schemas.ASSETS)})
    JOIN (SELECT DISTINCT record_id, exported_at AS valid_from FROM asset_feed) USING (record_id)
    WHERE asset_id <> ''
    QUALIFY row_number() OVER (PARTITION BY asset_id, valid_from ORDER BY record_id DESC) = 1),
states AS (
    SELECT *,
        if(row_number() OVER timeline > 1, concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed
    FROM (FROM assets UNION ALL BY NAME FROM exports)
    WINDOW timeline AS (PARTITION BY asset_id ORDER BY valid_from NULLS FIRST))
SELECT asset_id, row_number() OVER versions AS version, valid_from,
    lead(valid_from) OVER versions AS valid_to, replacement_value_aud, criticality, status,
    changed AS changed_columns
FROM states WHERE changed IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY asset_id ORDER BY valid_from NULLS FIRST)"""
