"""Strict parsers for raw strings. Malformed values become null instead of failing the job."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StructType

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_UNDERFLOW_THRESHOLD = 1e-30
_OVERFLOW_THRESHOLD = 1e38


def is_blank(text: Column) -> Column:
    """Check for null, empty or space-only text. Tabs and non-breaking spaces are not blank."""
    return text.isNull() | (F.trim(text) == "")


def matches_any_word(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text is one of ``words``, ignoring surrounding spaces and ASCII case."""
    return text.rlike(rf"\A *(?i:{'|'.join(words)}) *\z")


def ascii_upper(text: Column) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def parse_fiscal_year(label: Column) -> Column:
    """Parse the end year from ``FY2027``, ``FY27`` or ``2026-27``, ignoring case and padding."""

    def extract_int(pattern: str) -> Column:
        return F.regexp_extract(label, rf"\A *(?i:{pattern}) *\z", 1).try_cast("int")

    return F.coalesce(
        extract_int(r"FY(\d{4})"),
        extract_int(r"FY(\d\d)") + 2000,
        extract_int(r"(\d{4})-\d\d") + 1,
    )


def parse_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse an ASCII number as ``data_type``, rounding half away from zero; null on overflow.

    The magnitude is checked first because a decimal cast would expand extreme exponents in full.
    """
    magnitude = F.abs(text.try_cast("double"))
    parsed = F.when(magnitude < _UNDERFLOW_THRESHOLD, F.lit(0).cast(data_type)).when(
        magnitude < _OVERFLOW_THRESHOLD, text.try_cast(data_type)
    )
    return F.when(text.rlike(_NUMBER_PATTERN), parsed)


def parse_integer(text: Column) -> Column:
    """Parse an ASCII number as a 32-bit integer, truncating any fraction; null on overflow."""
    # For in-range values, an eleventh consecutive 9 must be a fractional digit. Replace it with 0
    # so that the decimal cast cannot round up into the integer part.
    no_carry = F.regexp_replace(text, "9{11}", "99999999990")
    return parse_decimal(no_carry, DecimalType(38, 28)).try_cast("int")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the given register column type. String columns are returned unchanged."""
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, IntegerType):
        return parse_integer(text)
    return text


def typed_columns(schema: StructType) -> list[Column]:
    """Return expressions that parse string columns into the types declared in ``schema``."""
    return [
        parse_as(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
