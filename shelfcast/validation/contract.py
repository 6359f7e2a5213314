"""Classes and built-in checks for declaring data contracts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A validation rule applied to each value of a column.

    Attributes:
        rule: The rule type, reported with each failure.
        passes: Builds the predicate that valid values satisfy. A null result is not a failure,
            so comparisons skip null values.
        message: A human-readable description of the constraint.
    """

    rule: str
    passes: Callable[[Column], Column]
    message: str


@dataclass(frozen=True)
class RowCheck:
    """A validation rule that spans multiple columns of a row.

    Attributes:
        rule: The rule name, reported with each failure.
        columns: The columns passed to the predicate, after any type coercion.
        passes: Builds the predicate that valid rows satisfy. A null result is not a failure.
    """

    rule: str
    columns: Sequence[str]
    passes: Callable[..., Column]


@dataclass(frozen=True)
class Field:
    """A required column: its name, its SQL type and the checks on its values."""

    name: str
    dtype: str
    checks: Sequence[Check] = ()
    nullable: bool = False

    @property
    def all_checks(self) -> list[Check]:
        """The declared checks, preceded by a not-null check if the column is non-nullable."""
        return [*self.checks] if self.nullable else [check_not_null(), *self.checks]


@dataclass(frozen=True)
class Contract:
    """The schema and constraints that a table must satisfy.

    Attributes:
        name: The contract name used in reports.
        fields: The required columns.
        strict: Whether to reject extra columns.
        coerce: Whether to cast columns to their declared types instead of requiring a match.
        unique: The columns that form a unique key. Nulls compare as equal.
        row_checks: Cross-column checks applied to each row.
    """

    name: str
    fields: Sequence[Field]
    strict: bool = False
    coerce: bool = False
    unique: Sequence[str] = ()
    row_checks: Sequence[RowCheck] = ()

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.fields]


def check_not_null() -> Check:
    """Build a check that values are not null."""
    return Check("not_null", F.isnotnull, "must not be null")


def check_range(low: Any = None, high: Any = None, message: str | None = None) -> Check:
    """Build an inclusive range check. A bound of ``None`` leaves that side unbounded."""
    if low is None and high is None:
        raise ValueError("a range needs at least one bound")
    if high is None:
        return Check(
            "range", lambda value: value >= low, message or f"must be >= {low}"
        )
    if low is None:
        return Check(
            "range", lambda value: value <= high, message or f"must be <= {high}"
        )
    range_message = message or f"must be in [{low}, {high}]"
    return Check("range", lambda value: value.between(low, high), range_message)


def check_isin(allowed: Collection[Any]) -> Check:
    """Build a check that values are in ``allowed``."""
    values = list(allowed)
    return Check("isin", lambda value: value.isin(values), f"must be one of {values}")


def check_predicate(predicate: Callable[[Column], Column], message: str) -> Check:
    """Build a check that non-null values satisfy a custom predicate."""
    return Check(
        "predicate", lambda value: F.when(value.isNotNull(), predicate(value)), message
    )
