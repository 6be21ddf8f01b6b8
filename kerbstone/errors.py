"""Exceptions raised when a job's input is invalid or its output location is unsafe."""

from collections.abc import Iterable


class KerbstoneError(Exception):
    """Base class for errors that a user can fix without changing code."""


class MissingInputError(KerbstoneError):
    """A required table was not found at the input path."""


class MissingColumnError(KerbstoneError):
    """A CSV header is missing a column required by the register's schema."""


class DuplicateKeyError(KerbstoneError):
    """A register contains duplicate primary keys."""

    def __init__(self, examples: Iterable[tuple[str, str, int]]):
        details = "; ".join(
            f"{key!r} in {count} rows of {table}" for table, key, count in examples
        )
        super().__init__(f"Primary keys repeat, for example {details}")


class UnsafeOutputError(KerbstoneError):
    """Writing to a directory would overwrite files that are not output from a previous run."""


class NoSharedFolderError(KerbstoneError):
    """A cluster session has no shared directory configured that all executors can access."""


class PolicyError(KerbstoneError):
    """A policy file is unreadable or contains an unknown setting."""
