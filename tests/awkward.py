"""A small synthetic test portfolio in which edge cases are common.

Values sit on the rules' thresholds or at the limits of their types, a tenth of them are null, and
one asset, one work order and one feed key each hold about a third of their tables' rows.
"""

import random
from datetime import date, timedelta

from kerbstone import DEFAULT_POLICY
from kerbstone.schemas import DATE, REGISTERS, TEXT, Register

_ROW_COUNTS = {
    "assets": 80,
    "locations": 90,
    "inspections": 360,
    "work_orders": 360,
    "cost_lines": 720,
}
_WORK_RULES = DEFAULT_POLICY.work
_EDGE_CASE_DATES = [
    *"1900-01-01 2021-12-31 2022-03-31 2022-04-01 2023-12-31 2024-01-01 2024-01-31".split(),
    *"2024-03-02 2024-03-31 2024-04-01 2025-06-30 2025-07-01 2026-03-24 2026-03-25".split(),
]
_VALUES_BY_COLUMN = {
    "asset_name": [
        "Pier",
        " padded ",
        'a "quoted", name',
        "two\nlines",
        "cr\r\nlf",
        "é\\",
        "",
    ],
    "asset_type": [*DEFAULT_POLICY.curve.type_penalty, "bridge", "Boat Ramp", ""],
    "install_date": [
        *_EDGE_CASE_DATES[:3],
        "2027-01-01",
        "1986-05-05",
        "2006-03-24",
        "2014-03-24",
    ],
    "expected_life_years": [20, 25, 64, 50, 0, -1, 999, 2**31 - 1],
    "replacement_value_aud": [
        "0",
        "0.01",
        "-5",
        "45000",
        "123456.79",
        "840000000",
        "2800",
    ],
    "criticality": ["Medium", "High", "Critical", "critical", ""],
    "owner_department": ["Roads", "Parks", ""],
    "status": ["Active", "Retired", "Open", " "],
    "suburb": ["Ashby", "Brook", "Cove", "Dale", "ashby", ""],
    "ward": ["North", "South", ""],
    "precinct": ["Old Town", "Docks"],
    "latitude": [
        "0",
        "-30",
        "-30.0003",
        "-30.0006",
        "-30.01",
        "-29.999999",
        "90",
        "141",
    ],
    "longitude": ["0", "141", "141.0003", "141.0007", "-180", "181"],
    "flood_risk_zone": ["Low", "Moderate", "High", " hIGH ", "severe"],
    "condition_score": "0 1 1.5 1.9 2 2.2 2.3 2.4 2.5 2.6 2.7 3.2 3.4 3.5 4.5 5 9.9 -99.9".split(),
    "condition_state": ["Excellent", "Good", "Fair", "Poor", "Critical", "fair"],
    "defect_count": [0, 3, -1],
    "risk_rating": ["Low", "High", "Critical", "high"],
    "inspector": ["A. Field", "O'Site"],
    "maintenance_type": [
        *_WORK_RULES.planned_types,
        *_WORK_RULES.unplanned_types,
        "Storm Clean-up",
        "",
    ],
    "priority": ["Low", "Urgent"],
    "planned_unplanned": ["Planned", "Unplanned", "Unplanned", " UNPLANNED", ""],
    "labor_hours": ["0", "-2.5", "3.3", "16", "16.1", "480", "99999999.9"],
    "contractor_used": ["Yes", "No", "no", "Y"],
    "defect_category": ["Crack", "Leak, slow"],
    "cost_type": ["Operational", "Capital", "Capital Planned", "capital", ""],
    "amount_aud": [
        "0",
        "0.01",
        "-100",
        "100",
        "100",
        "20000",
        "1234.55",
        "98765432109.87",
    ],
    "funding_source": ["Rates", "Grant", ""],
    "fiscal_year": ["FY2024", "FY2026", "FY24", "2023-24"],
}
_RAW_DATES = [
    "31/01/2026",
    "2026-1-5",
    "2026",
    "2026-02-30",
    "2026-02-03 10:00",
    " 2026-02-03",
    "",
]
_RAW_NUMBERS = [
    "1.005",
    "-1.95",
    " +3.9 ",
    "2.5e1",
    "1,200.50",
    "NaN",
    "12 est",
    "9" * 22,
    " ",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for the registers, their feeds and the suburbs table."""
    rng = random.Random(seed)
    tables = {
        "suburbs": [
            {"suburb": "Ashby", "flood_bias": "0.56", "key_centre": True},
            {"suburb": "Brook", "flood_bias": "0.26", "key_centre": False},
            {"suburb": "Cove"},
            {"suburb": "Unbuilt", "flood_bias": "0.68", "key_centre": True},
        ]
    }
    for register in REGISTERS:
        rows = [
            _row(rng, register, index) for index in range(_ROW_COUNTS[register.name])
        ]
        if register.name == "cost_lines":
            rows += [
                {**rng.choice(rows[:40]), "cost_id": f"again{n}"} for n in range(120)
            ]
        tables[register.name] = rows
        tables[register.feed_name] = _generate_feed(rng, register, rows)
    return tables


def generate_skewed_asset(row_count: int) -> dict[str, list[dict]]:
    """Generate one bridge with ``row_count`` locations in two suburbs and as many same-day inspections."""
    asset = {"asset_id": "A", "asset_type": "Bridge", "replacement_value_aud": 100}
    return {
        "assets": [asset | {"install_date": "1990-01-01", "expected_life_years": 10}],
        "locations": [
            {
                "location_id": f"L{index}",
                "asset_id": "A",
                "suburb": ["Brook", "Ashby"][index % 2],
            }
            for index in range(row_count)
        ],
        "inspections": [
            {
                "inspection_id": f"I{index}",
                "asset_id": "A",
                "inspection_date": "2025-01-01",
            }
            | {"condition_score": [4, 2][index % 2]}
            for index in range(row_count)
        ],
    }


def _id(table_name: str, index: int) -> str:
    return f"{table_name[0].upper()}{index}"


def _random_foreign_key(rng: random.Random, table_name: str) -> str | None:
    valid_key = _id(table_name, rng.randrange(_ROW_COUNTS[table_name]))
    invalid_key = rng.choice(
        [
            None,
            "",
            " ",
            f" {valid_key}",
            valid_key.lower(),
            _id(table_name, _ROW_COUNTS[table_name]),
        ]
    )
    return rng.choices([_id(table_name, 1), valid_key, invalid_key], weights=[4, 7, 1])[
        0
    ]


def _random_value(rng: random.Random, column: str) -> object:
    if column == "asset_id":
        return _random_foreign_key(rng, "assets")
    if column == "linked_work_order_id":
        return _random_foreign_key(rng, "work_orders")
    if rng.random() < 0.1:
        return None
    random_date = date(2022, 1, 1) + timedelta(rng.randrange(1461))
    return rng.choice(
        _VALUES_BY_COLUMN.get(column) or [rng.choice(_EDGE_CASE_DATES), random_date]
    )


def _row(rng: random.Random, register: Register, index: int) -> dict:
    values = {column: _random_value(rng, column) for column in register.columns[1:]}
    return {register.key: _id(register.name, index), **values}


def _generate_feed(
    rng: random.Random, register: Register, existing_rows: list[dict]
) -> list[dict]:
    records = []
    for record_id in range(len(existing_rows) // 3):
        index = 1 if rng.random() < 0.3 else rng.randrange(len(existing_rows) + 20)
        row = (
            rng.choice(existing_rows)
            if rng.random() < 0.2
            else _row(rng, register, index)
        )
        raw = {
            column: None if value is None else str(value)
            for column, value in row.items()
        }
        for field in register.schema:
            if rng.random() < 0.1:
                dirty_text = [
                    None,
                    "",
                    "  ",
                    f" {raw[field.name]} ",
                    f"\t{raw[field.name]}\xa0",
                ]
                dirty_values = {TEXT: dirty_text, DATE: _RAW_DATES}.get(
                    field.dataType, _RAW_NUMBERS
                )
                raw[field.name] = rng.choice(dirty_values)
        exported_at = rng.choice(["2026-01-31 23:59:59", "2026-02-01 00:00:00"])
        records.append({"record_id": record_id, "exported_at": exported_at, **raw})
    records += rng.choices(records, k=len(records) // 4)
    rng.shuffle(records)
    return records
