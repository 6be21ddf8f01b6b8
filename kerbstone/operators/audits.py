"""Data quality checks for issues that would otherwise silently affect the reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kerbstone.errors import DuplicateKeyError
from kerbstone.functions.credibility import (
    valid_age_years,
    clean_labour_hours,
    valid_life_years,
)
from kerbstone.functions.exact import money_sum, zero_if_null
from kerbstone.functions.labels import (
    CAPITAL,
    OPERATIONAL,
    PLANNED_CAPITAL,
    differs,
    has_work_order_id,
)
from kerbstone.functions.parsing import is_blank
from kerbstone.functions.scoring import condition_states, is_valid_score
from kerbstone.operators.condition import latest_condition
from kerbstone.operators.rollups import cost_rollup, join_reactive_orders
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.schemas import (
    COST_LINES,
    INSPECTIONS,
    LOCATIONS,
    TEXT,
    WORK_ORDERS,
    Register,
)
from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.skew import find_hot_keys, salted_join
from kerbstone.toolkit.workspace import materialised

_MAX_ERROR_EXAMPLES = 5
_CHARGE_DEDUP_COLUMNS = (
    "asset_id",
    "cost_date",
    "cost_type",
    "amount_aud",
    "linked_work_order_id",
)


def _find_duplicate_keys(tables: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """Return duplicate non-null keys and their counts for each (name, key column, table) tuple."""
    keys = union_all(
        df.select(F.lit(name).alias("table_name"), F.col(key).alias("key"))
        for name, key, df in tables
    )
    return (
        keys.filter(F.col("key").isNotNull())
        .groupBy("table_name", "key")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_keys(feeds: Mapping[Register, DataFrame]) -> DataFrame:
    """Return duplicate primary keys in the raw feeds that would cause a standard load to fail."""
    return _find_duplicate_keys(
        (register.feed_name, register.key, feed) for register, feed in feeds.items()
    )


def require_unique_keys(portfolio: Portfolio) -> None:
    """Raise :class:`DuplicateKeyError`, with a few examples, if any primary key is duplicated."""
    duplicates = _find_duplicate_keys(
        (register.name, register.key, table) for register, table in portfolio.items()
    )
    examples = duplicates.orderBy("table_name", "key").take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DuplicateKeyError(examples)


def orphan_references(portfolio: Portfolio) -> DataFrame:
    """Return unmatched asset and work order foreign keys, with the reason for each mismatch."""
    asset_refs = union_all(
        _select_foreign_keys(portfolio[register], register, "asset_id")
        for register in (LOCATIONS, INSPECTIONS, WORK_ORDERS, COST_LINES)
    )
    linked_lines = portfolio.cost_lines.filter(has_work_order_id())
    order_refs = _select_foreign_keys(linked_lines, COST_LINES, "linked_work_order_id")
    return _find_orphan_references(
        asset_refs, portfolio.assets, "asset_id"
    ).unionByName(
        _find_orphan_references(order_refs, portfolio.work_orders, "work_order_id")
    )


def _select_foreign_keys(df: DataFrame, register: Register, column: str) -> DataFrame:
    return df.select(
        F.lit(register.name).alias("table_name"),
        F.col(register.key).alias("row_id"),
        F.lit(column).alias("column_name"),
        F.col(column).alias("id"),
    )


def _find_orphan_references(
    references: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Find references with no exact match, then rejoin on trimmed IDs to detect whitespace padding."""
    target_keys = target.select(F.col(key).alias("id"), F.lit(True).alias("found"))
    hot_keys = find_hot_keys(references, [F.trim("id")], "row_id")
    unmatched = (
        salted_join(references, target_keys, ["id"], "left", left_hot=hot_keys)
        .filter(F.col("found").isNull())
        .withColumns({"referenced_id": F.col("id"), "id": F.trim("id")})
        .drop("found")
    )
    problem = (
        F.when(is_blank(F.col("id")), "missing")
        .when(F.col("found"), "padded")
        .otherwise("unknown")
    )
    return salted_join(
        unmatched, target_keys, ["id"], "left", left_hot=hot_keys
    ).select(
        "table_name", "row_id", "column_name", "referenced_id", problem.alias("problem")
    )


def register_value_faults(
    portfolio: Portfolio, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count blank and suspect values in each column that the reports interpret.

    A label is suspect if it does not exactly match a known value, and a date or number if it is
    outside its valid range. The reports use these values unchanged, so the counts indicate how
    reliable the reports are.
    """
    validity_checks = _build_validity_checks(policy)

    def count_faults(field: StructField) -> Column:
        value = F.col(field.name)
        is_missing = is_blank(value) if field.dataType == TEXT else value.isNull()
        is_suspect = ~is_missing & ~validity_checks[field.name]
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("blank_values"),
            F.count_if(is_suspect).alias("suspect_values"),
        )

    def audit_table(register: Register, table: DataFrame) -> DataFrame:
        checks = F.array(
            [
                count_faults(field)
                for field in register.schema
                if field.name in validity_checks
            ]
        )
        table_name = F.lit(register.name).alias("table_name")
        return table.agg(checks.alias("checks")).select(table_name, F.inline("checks"))

    return union_all(
        audit_table(register, table) for register, table in portfolio.items()
    )


def _build_validity_checks(policy: Policy) -> dict[str, Column]:
    allowed_labels = {
        "asset_type": policy.curve.type_penalty,
        "criticality": policy.risk.criticality_boost,
        "flood_risk_zone": policy.risk.flood_boost,
        "condition_state": condition_states(policy),
        "risk_rating": [*policy.risk.rating_floors, "Low"],
        "maintenance_type": policy.work.planned_types + policy.work.unplanned_types,
        "planned_unplanned": ["Planned", "Unplanned"],
        "contractor_used": ["Yes", "No"],
        "cost_type": [OPERATIONAL, CAPITAL, PLANNED_CAPITAL],
    }
    return {
        **{name: F.col(name).isin(*labels) for name, labels in allowed_labels.items()},
        "install_date": valid_age_years(F.lit(policy.as_of)).isNotNull(),
        "expected_life_years": valid_life_years().isNotNull(),
        "replacement_value_aud": F.col("replacement_value_aud") > 0,
        "latitude": (F.abs("latitude") <= 90) & (F.col("latitude") != 0),
        "longitude": (F.abs("longitude") <= 180) & (F.col("longitude") != 0),
        "inspection_date": F.col("inspection_date").between(
            policy.plausible_since, policy.as_of
        ),
        "condition_score": is_valid_score("condition_score"),
        "defect_count": F.col("defect_count") >= 0,
        "work_date": F.col("work_date") >= policy.plausible_since,
        "labor_hours": clean_labour_hours().eqNullSafe(F.col("labor_hours")),
        "cost_date": F.col("cost_date") >= policy.plausible_since,
        "amount_aud": F.col("amount_aud") != 0,
    }


def double_counted_assets(portfolio: Portfolio) -> DataFrame:
    """Return assets duplicated by join fan-out in ``asset_base``, with the excess value and spend."""

    def count_rows_per_asset(table: DataFrame, alias: str) -> DataFrame:
        return table.groupBy("asset_id").agg(F.count("*").alias(alias))

    site_counts = count_rows_per_asset(portfolio.locations, "sites")
    inspection_counts = count_rows_per_asset(
        latest_condition(portfolio.inspections), "ties"
    )
    base_rows = F.coalesce("sites", F.lit(1)) * F.coalesce("ties", F.lit(1))
    return (
        portfolio.assets.join(site_counts, "asset_id", "left")
        .join(inspection_counts, "asset_id", "left")
        .filter(base_rows > 1)
        .join(cost_rollup(portfolio.cost_lines), "asset_id", "left")
        .select(
            "asset_id",
            zero_if_null("sites").alias("location_count"),
            zero_if_null("ties").alias("latest_inspections"),
            base_rows.alias("base_rows"),
            ((base_rows - 1) * F.col("replacement_value_aud")).alias(
                "excess_value_aud"
            ),
            ((base_rows - 1) * zero_if_null("maintenance_spend_aud")).alias(
                "excess_spend_aud"
            ),
        )
    )


def reactive_spend_reconciliation(
    work_orders: DataFrame, cost_lines: DataFrame
) -> DataFrame:
    """Return assets whose reactive spend differs when attributed by work order versus cost line."""
    has_asset_mismatch = differs("asset_id", "order_asset_id")
    is_line_side = F.col("side") == 0
    # Attribute each line to its own asset, and also to its work order's asset if they differ.
    entries = join_reactive_orders(cost_lines, work_orders, "inner").withColumn(
        "side",
        F.explode(F.when(has_asset_mismatch, F.lit([0, 1])).otherwise(F.lit([0]))),
    )
    attributed_asset_id = F.when(is_line_side, F.col("asset_id")).otherwise(
        F.col("order_asset_id")
    )
    return (
        entries.groupBy(attributed_asset_id.alias("asset_id"))
        .agg(
            zero_if_null(
                money_sum("amount_aud", ~is_line_side | ~has_asset_mismatch)
            ).alias("by_work_order_aud"),
            zero_if_null(money_sum("amount_aud", is_line_side)).alias(
                "by_cost_line_aud"
            ),
        )
        .withColumn(
            "difference_aud", F.col("by_work_order_aud") - F.col("by_cost_line_aud")
        )
        .filter(F.col("difference_aud") != 0)
    )


def duplicate_cost_postings(cost_lines: DataFrame) -> DataFrame:
    """Return cost lines that duplicate a charge, treating its lowest ``cost_id`` as the original.

    Counting hashes first reduces the ledger to a small set of candidate duplicates. The charge
    fields are then compared directly, so hash collisions cannot cause false matches.
    """
    charges = (
        cost_lines.filter(F.col("cost_date").isNotNull() & (F.col("amount_aud") > 0))
        .fillna({"linked_work_order_id": ""})
        .select("cost_id", F.struct(*_CHARGE_DEDUP_COLUMNS).alias("charge"))
        .withColumn("digest", F.xxhash64("charge"))
    )
    hot_keys = find_hot_keys(charges, ["digest"], "cost_id")
    duplicate_hashes = materialised(
        charges.groupBy("digest").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = materialised(
        salted_join(charges, duplicate_hashes, ["digest"], "inner", left_hot=hot_keys)
    )
    originals = candidates.groupBy("digest", "charge").agg(
        F.min("cost_id").alias("original_cost_id")
    )
    return (
        salted_join(
            candidates, originals, ["digest", "charge"], "inner", left_hot=hot_keys
        )
        .filter(F.col("cost_id") != F.col("original_cost_id"))
        .select("cost_id", "original_cost_id", "charge.*")
        .drop("cost_type", "linked_work_order_id")
    )
