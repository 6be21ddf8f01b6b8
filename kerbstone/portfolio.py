"""Container for the five register DataFrames."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbstone.schemas import REGISTERS, Register


@dataclass(frozen=True)
class Portfolio:
    """Typed registers with unique primary keys. No other data quality guarantees are assumed."""

    assets: DataFrame
    locations: DataFrame
    inspections: DataFrame
    work_orders: DataFrame
    cost_lines: DataFrame

    @classmethod
    def load(cls, read_register: Callable[[Register], DataFrame]) -> "Portfolio":
        """Build a portfolio by calling ``read_register`` once for each register."""
        return cls(**{register.name: read_register(register) for register in REGISTERS})

    def __getitem__(self, register: Register) -> DataFrame:
        return getattr(self, register.name)

    def items(self) -> Iterator[tuple[Register, DataFrame]]:
        return ((register, self[register]) for register in REGISTERS)
