"""Shared DuckDB expressions for the SQL queries. All assume the default policy."""

AS_OF = "DATE '2026-03-24'"


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL that divides with exact integer arithmetic and rounds half away from zero."""
    dividend = f"(({numerator})::DECIMAL(38, 6) * 1000000)::HUGEINT"
    divisor = f"(({denominator})::DECIMAL(38, 6) * 1000000)::HUGEINT"
    unscaled = f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"((sign({dividend}) * sign({divisor}) * ({unscaled}))::DECIMAL(32) * {10**-scale:.{scale}f})"


def mean(expr: str) -> str:
    return ratio(f"sum({expr})", f"count({expr})")


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator)


def total(expr: str, predicate: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({predicate}), 0)"


def sum_amount_if(predicate: str) -> str:
    """Build SQL that sums ``amount_aud``, using 0 for rows that do not match ``predicate``."""
    return f"sum(if({predicate}, amount_aud, 0))"


def month(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y-%m')"


def fiscal_year(date_expr: str) -> str:
    return f"'FY' || (year({date_expr}) + (month({date_expr}) > 6)::INT)"


def state(score: str) -> str:
    thresholds_met = " + ".join(
        f"({score} >= {threshold})::INT" for threshold in (1.5, 2.5, 3.5, 4.5)
    )
    return f"['Critical', 'Poor', 'Fair', 'Good', 'Excellent'][1 + {thresholds_met}]"


def priority(score: str) -> str:
    points = f"""24 * (5 - {score})
        + coalesce(MAP {{'Critical': 18, 'High': 11}}[criticality], 6)
        + coalesce(MAP {{'High': 12, 'Moderate': 6}}[flood_risk_zone], 1)
        + if(life_consumed_pct > 100, 18, life_consumed_pct * 0.125)"""
    numerator = f"({points}) * replacement_value_aud + 140 * reactive_cost_24m_aud"
    return ratio(numerator, "replacement_value_aud")


def recommendation(score: str) -> str:
    return f"""coalesce(
        if({score} < 2, 'Immediate renewal or major intervention', NULL),
        if({score} < 2.5, 'Prioritise in next capital works program', NULL),
        if(reactive_cost_24m_aud > 20000, 'Review maintenance strategy and scope renewal', NULL),
        'Monitor through annual inspection cycle')"""


def likelihood(score: str) -> str:
    return f"if({score} <= 2.2, 1, if(criticality = 'Critical' AND {score} <= 2.6, 0.55, 0))"


def parse_date(expr: str) -> str:
    is_iso_date = (
        rf"regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'"
    )
    return f"if({is_iso_date}, try_cast(left({expr}, 10) AS DATE), NULL)"


def _parse_number(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"if({is_numeric}, try_cast({expr} AS DECIMAL(38, 18)), NULL)"


def parse_decimal(expr: str, precision: int, scale: int) -> str:
    return f"try_cast(round({_parse_number(expr)}, {scale}) AS DECIMAL({precision}, {scale}))"


def parse_integer(expr: str) -> str:
    return f"try_cast(trunc({_parse_number(expr)}) AS INT)"
