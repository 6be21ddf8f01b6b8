"""The list of ready-made queries."""

import pkgutil
from collections.abc import Callable
from functools import wraps
from importlib import import_module
from typing import ParamSpec

from pyspark.sql import DataFrame

from kerbstone.toolkit.frames import cast_decimals_to_double

Arguments = ParamSpec("Arguments")

_QUERIES: dict[str, Callable[..., DataFrame]] = {}


def query(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """List a function under its name, and deliver its exact decimals as doubles."""

    @wraps(build)
    def deliver(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return cast_decimals_to_double(build(*args, **kwargs))

    _QUERIES[build.__name__] = deliver
    return deliver


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query of this package, by name."""
    for module in pkgutil.iter_modules(import_module(__package__).__path__):
        import_module(f"{__package__}.{module.name}")
    return dict(sorted(_QUERIES.items()))
