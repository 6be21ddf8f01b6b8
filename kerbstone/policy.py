"""Report configuration: dates, thresholds, weights and rule tables.

Operators take a :class:`Policy`, so a different reporting date or organisation's rules need no
code change: use ``dataclasses.replace(DEFAULT_POLICY, as_of=...)`` or :func:`load_policy`.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from decimal import Decimal

from kerbstone.errors import PolicyError

Rates = Mapping[str, Decimal]


def _rates_field(values: Mapping[str, str]) -> Rates:
    return field(
        default_factory=lambda: {label: Decimal(rate) for label, rate in values.items()}
    )


@dataclass(frozen=True)
class PriorityWeights:
    """Weights for the additive components of an asset's renewal priority score."""

    per_condition_point: Decimal = Decimal(24)
    criticality: Rates = _rates_field({"Critical": "18", "High": "11"})
    other_criticality: Decimal = Decimal(6)
    flood_zone: Rates = _rates_field({"High": "12", "Moderate": "6"})
    other_flood_zone: Decimal = Decimal(1)
    past_expected_life: Decimal = Decimal(18)
    per_life_percent: Decimal = Decimal("0.125")
    reactive_burden: Decimal = Decimal(140)


@dataclass(frozen=True)
class RiskRules:
    """Adjustments to an inspection's risk index, and the minimum index for each rating."""

    criticality_boost: Rates = _rates_field(
        {"Medium": "0", "High": "0.35", "Critical": "0.65"}
    )
    flood_boost: Rates = _rates_field({"Low": "0", "Moderate": "0.2", "High": "0.45"})
    rating_floors: Rates = _rates_field(
        {"Critical": "4.0", "High": "2.9", "Moderate": "1.8"}
    )


@dataclass(frozen=True)
class FloodRules:
    """Additional flood exposure for waterway assets, and the minimum exposure for each zone."""

    waterway_types: tuple[str, ...] = ("Bridge", "Drainage Line")
    waterway_exposure: Decimal = Decimal("0.12")
    zone_floors: Rates = _rates_field({"High": "0.68", "Moderate": "0.38"})


@dataclass(frozen=True)
class ConditionCurve:
    """Parameters and score penalties for linear deterioration over an asset's life."""

    new_score: Decimal = Decimal("5.1")
    loss_over_life: Decimal = Decimal("3.8")
    type_penalty: Rates = _rates_field(
        {
            "Road Segment": "0.30",
            "Footpath": "0.20",
            "Drainage Line": "0.28",
            "Bridge": "0.35",
            "Park Facility": "0.16",
            "Community Building": "0.22",
        }
    )
    flood_penalty: Rates = _rates_field(
        {"Low": "0", "Moderate": "0.25", "High": "0.55"}
    )
    criticality_penalty: Rates = _rates_field(
        {"Medium": "0", "High": "0.12", "Critical": "0.18"}
    )


@dataclass(frozen=True)
class DemandRules:
    """Parameters for how work volume and reactive work probability rise as condition declines."""

    type_rate: Rates = _rates_field(
        {
            "Road Segment": "1.30",
            "Footpath": "0.95",
            "Drainage Line": "1.15",
            "Bridge": "1.45",
            "Park Facility": "0.85",
            "Community Building": "1.10",
        }
    )
    wear_below_score: Decimal = Decimal("3.4")
    wear_per_point: Decimal = Decimal("0.55")
    typical_factor: Decimal = Decimal("1.4")
    sound_from_score: Decimal = Decimal("2.6")
    orders_when_sound: int = 3
    orders_when_worn: int = 4
    reactive_pivot_score: Decimal = Decimal(3)
    reactive_at_pivot: Decimal = Decimal("0.22")
    reactive_per_point: Decimal = Decimal("0.18")
    reactive_floor: Decimal = Decimal("0.18")
    reactive_ceiling: Decimal = Decimal("0.78")


@dataclass(frozen=True)
class WorkRules:
    """Maintenance types, the contractor assignment threshold and standard costs in AUD."""

    planned_types: tuple[str, ...] = (
        "Preventive Maintenance",
        "Routine Servicing",
        "Minor Renewal",
    )
    unplanned_types: tuple[str, ...] = (
        "Emergency Repair",
        "Reactive Repair",
        "Defect Rectification",
    )
    capital_types: tuple[str, ...] = ("Minor Renewal", "Emergency Repair")
    contractor_above_hours: Decimal = Decimal(16)
    in_house_rate: Decimal = Decimal(110)
    contractor_rate: Decimal = Decimal(155)
    materials: Decimal = Decimal(1450)
    materials_multiplier: Rates = _rates_field(
        {
            "Preventive Maintenance": "0.55",
            "Routine Servicing": "0.40",
            "Reactive Repair": "1.00",
            "Defect Rectification": "0.95",
            "Emergency Repair": "1.65",
            "Minor Renewal": "2.25",
        }
    )
    uplift: Rates = _rates_field({"Bridge": "1.55", "Community Building": "1.35"})
    capital_work_uplift: Rates = _rates_field({"Drainage Line": "1.25"})


@dataclass(frozen=True)
class RenewalRules:
    """Score and cost thresholds for action, and renewal cost as a fraction of replacement value."""

    immediate_below_score: Decimal = Decimal("2.0")
    review_above_reactive_cost: Decimal = Decimal(20000)
    certain_up_to_score: Decimal = Decimal("2.2")
    critical_up_to_score: Decimal = Decimal("2.6")
    critical_likelihood: Decimal = Decimal("0.55")
    cost_fraction: Decimal = Decimal("0.40")


@dataclass(frozen=True)
class Policy:
    """Business rules and assumptions shared by all reports.

    ``as_of`` is the reference date for calculating ages; it does not filter out later records.
    Reactive work counts as recent on or after ``recent_since``, with no end date.
    """

    as_of: date = date(2026, 3, 24)
    recent_since: date = date(2024, 1, 1)
    plausible_since: date = date(2000, 1, 1)
    trend_length_years: int = 4
    poor_below_score: Decimal = Decimal("2.5")
    state_floors: Rates = _rates_field(
        {"Excellent": "4.5", "Good": "3.5", "Fair": "2.5", "Poor": "1.5"}
    )
    structure_types: tuple[str, ...] = ("Bridge", "Community Building")
    network_types: tuple[str, ...] = ("Road Segment", "Drainage Line")
    reactive_watch_pct: Decimal = Decimal(30)
    reactive_review_pct: Decimal = Decimal(35)
    reactive_peak_pct: Decimal = Decimal(50)
    inspection_cycle_days: int = 365
    flood_inspection_cycle_days: int = 183
    priority: PriorityWeights = field(default_factory=PriorityWeights)
    risk: RiskRules = field(default_factory=RiskRules)
    flood: FloodRules = field(default_factory=FloodRules)
    curve: ConditionCurve = field(default_factory=ConditionCurve)
    demand: DemandRules = field(default_factory=DemandRules)
    work: WorkRules = field(default_factory=WorkRules)
    renewal: RenewalRules = field(default_factory=RenewalRules)

    @property
    def last_full_year(self) -> int:
        """The calendar year before ``as_of``, used as the last trend year and for backtesting."""
        return self.as_of.year - 1

    @property
    def trend_years(self) -> tuple[int, int]:
        """The first and last full calendar years of the trend lookback window, inclusive."""
        return self.last_full_year - self.trend_length_years + 1, self.last_full_year

    @property
    def next_fiscal_year(self) -> int:
        """The first July-to-June fiscal year starting after ``as_of``, given as its end year."""
        return self.as_of.year + (2 if self.as_of.month > 6 else 1)


DEFAULT_POLICY = Policy()


def load_policy(path: str) -> Policy:
    """Load TOML overrides on top of the default policy. Rule tables are replaced, not merged."""
    try:
        with open(path, "rb") as file:
            overrides = tomllib.load(file, parse_float=Decimal)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise PolicyError(f"Cannot read {path}: {error}") from error
    return _apply_override(DEFAULT_POLICY, overrides, "policy")


def _apply_override(default: object, override: object, name: str) -> object:
    """Recursively validate and apply ``override``, coercing it to the type of ``default``."""
    if is_dataclass(default) and isinstance(override, dict):
        if unknown_keys := override.keys() - {
            setting.name for setting in fields(default)
        }:
            raise PolicyError(
                f"{name} has no setting {', '.join(sorted(unknown_keys))}"
            )
        changes = {
            key: _apply_override(getattr(default, key), override[key], key)
            for key in override
        }
        return replace(default, **changes)
    if isinstance(default, Mapping) and isinstance(override, dict):
        return {
            label: _apply_override(Decimal(), rate, label)
            for label, rate in override.items()
        }
    if type(override) is type(default):
        return override
    if (type(default), type(override)) in ((Decimal, int), (tuple, list)):
        return type(default)(override)
    raise PolicyError(f"{name} must be a {type(default).__name__}, not {override!r}")
