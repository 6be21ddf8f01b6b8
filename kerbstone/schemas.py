"""Schema definitions for all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INTEGER = IntegerType()
MONEY = DecimalType(18, 2)
SCORE = DecimalType(3, 1)
HOURS = DecimalType(9, 1)
DEGREES = DecimalType(9, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Register:
    """Metadata for one of the five register tables.

    ``alias`` is the table's alternative name in CSV files and SQL views, and ``feed_name`` names
    the raw export that updates it. The first column of ``schema`` is the primary key.
    """

    name: str
    alias: str
    feed_name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def feed_schema(self) -> StructType:
        """The raw feed schema: export metadata followed by every register column as a string."""
        string_columns = dict.fromkeys(self.columns, TEXT)
        return build_schema(
            record_id=LongType(), exported_at=TimestampNTZType(), **string_columns
        )


ASSETS = Register(
    name="assets",
    alias="assets",
    feed_name="asset_feed",
    schema=build_schema(
        asset_id=TEXT,
        asset_name=TEXT,
        asset_type=TEXT,
        install_date=DATE,
        expected_life_years=INTEGER,
        replacement_value_aud=MONEY,
        criticality=TEXT,
        owner_department=TEXT,
        status=TEXT,
    ),
)

LOCATIONS = Register(
    name="locations",
    alias="locations",
    feed_name="location_feed",
    schema=build_schema(
        location_id=TEXT,
        asset_id=TEXT,
        suburb=TEXT,
        ward=TEXT,
        precinct=TEXT,
        latitude=DEGREES,
        longitude=DEGREES,
        flood_risk_zone=TEXT,
    ),
)

INSPECTIONS = Register(
    name="inspections",
    alias="condition",
    feed_name="inspection_feed",
    schema=build_schema(
        inspection_id=TEXT,
        asset_id=TEXT,
        inspection_date=DATE,
        condition_score=SCORE,
        condition_state=TEXT,
        defect_count=INTEGER,
        risk_rating=TEXT,
        inspector=TEXT,
    ),
)

WORK_ORDERS = Register(
    name="work_orders",
    alias="maintenance",
    feed_name="work_order_feed",
    schema=build_schema(
        work_order_id=TEXT,
        asset_id=TEXT,
        work_date=DATE,
        maintenance_type=TEXT,
        priority=TEXT,
        planned_unplanned=TEXT,
        status=TEXT,
        labor_hours=HOURS,
        contractor_used=TEXT,
        defect_category=TEXT,
    ),
)

COST_LINES = Register(
    name="cost_lines",
    alias="cost",
    feed_name="cost_feed",
    schema=build_schema(
        cost_id=TEXT,
        asset_id=TEXT,
        cost_date=DATE,
        cost_type=TEXT,
        amount_aud=MONEY,
        funding_source=TEXT,
        linked_work_order_id=TEXT,
        fiscal_year=TEXT,
    ),
)

REGISTERS = (ASSETS, LOCATIONS, INSPECTIONS, WORK_ORDERS, COST_LINES)

SUBURBS_SCHEMA = build_schema(
    suburb=TEXT,
    ward=TEXT,
    precinct=TEXT,
    flood_bias=DecimalType(3, 2),
    key_centre=BooleanType(),
)

UPLOADS_SCHEMA = build_schema(
    file_id=LongType(), file_name=TEXT, uploaded_at=TimestampNTZType(), content=TEXT
)

BUDGETS_SCHEMA = build_schema(
    budget_id=LongType(), fiscal_year=TEXT, funding_source=TEXT, amount_aud=MONEY
)
