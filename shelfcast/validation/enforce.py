"""Data contract enforcement. All value checks are evaluated per row, without a shuffle."""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfcast.functions.parsing import (
    FLOATING_TYPES,
    INTEGER_TYPES,
    try_convert,
    missing_to_null,
)
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.operators.shaping import with_columns_evaluated_once
from shelfcast.sources.workspace import materialize
from shelfcast.validation.contract import Contract, Field, RowCheck

logger = logging.getLogger(__name__)

RAW_VALUES = "delivered_values"
FAILED_COLUMNS = "failed_columns"
FAILURES = "failures"
PASSED = "passed"
IS_DUPLICATE = "repeated"
SCHEMA_INDEX = "schema_index"

_FAILURES_TYPE = (
    "array<struct<column_name: string, rule: string, failure_case: string>>"
)
_MAX_CASES_IN_ERROR = 20


class ValidationError(ValueError):
    """Raised when a table violates a contract.

    Attributes:
        schema_index: The index of the violated contract in the list of contracts.
        failure_count: The total number of failures.
        cases: The first few failure cases.
        failures: All failures as a DataFrame, or ``None`` for a schema mismatch.
    """

    def __init__(
        self,
        dataset_name: str,
        schema_index: int,
        failure_count: int,
        cases: Sequence[Row],
        failures: DataFrame | None = None,
    ) -> None:
        self.schema_index = schema_index
        self.failure_count = failure_count
        self.cases = list(cases)
        self.failures = failures
        super().__init__(
            f"{dataset_name} has {failure_count} failures of contract {schema_index}, "
            f"among them {[case.asDict() for case in cases]}"
        )


class ValidationSplit(NamedTuple):
    """The rows that passed validation, and the rows that failed along with their ``failures``."""

    passed: DataFrame
    failed: DataFrame


class _Rule(NamedTuple):
    column_name: str
    name: str
    broken: Column
    case: Column


def check_structure(
    df: DataFrame, contract: Contract, ignore: Collection[str] = ()
) -> list[Row]:
    """Return errors for missing, mistyped and extra columns, using only the schema.

    Columns in ``ignore``, such as row IDs, are allowed even under a strict contract.
    """
    error_row = Row("column_name", "rule", "failure_case")
    dtypes = dict(df.dtypes)
    errors = []
    for field in contract.fields:
        if field.name not in dtypes:
            errors.append(error_row(field.name, "missing_column", None))
        elif not contract.coerce and dtypes[field.name] != _type_name(field):
            errors.append(error_row(field.name, "type", dtypes[field.name]))
    referenced = [
        *contract.unique,
        *(col for check in contract.row_checks for col in check.columns),
    ]
    missing = sorted(set(referenced) - {*dtypes, *contract.column_names})
    errors += [error_row(name, "missing_column", None) for name in missing]
    if contract.strict:
        allowed = {*contract.column_names, *ignore}
        errors += [
            error_row(name, "extra_column", None)
            for name in dtypes
            if name not in allowed
        ]
    return errors


def require_structure(
    df: DataFrame, contract: Contract, ignore: Collection[str] = (), index: int = 0
) -> None:
    """Raise :class:`ValidationError` for contract ``index`` if the schema does not match it."""
    if errors := check_structure(df, contract, ignore):
        raise ValidationError(
            f"the table under {contract.name}", index, len(errors), errors
        )


def coerce_to_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast columns to the contract's types. Missing values and failed casts become null.

    Strings are trimmed of spaces first. ``failed_columns`` lists the columns whose value was
    present but could not be cast, and the ``delivered_values`` struct preserves the raw values.
    """
    typed_df, cast_failed = _coerce(df, replace(contract, coerce=True))
    names = F.array(*(F.when(flag, name) for name, flag in cast_failed.items())).cast(
        "array<string>"
    )
    failed = F.when(_any_true(cast_failed.values()), F.array_compact(names)).otherwise(
        F.array()
    )
    return typed_df.select(*df.columns, RAW_VALUES, failed.alias(FAILED_COLUMNS))


def check_unique(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``keys`` uniquely identify every row.

    If the last key is an integer, such as a month, each range of 64 consecutive values is
    aggregated into one bitmap. For a panel, this gives one group per pair instead of one per row.
    """
    *leading_keys, last_key = keys
    if dict(df.dtypes)[last_key] in INTEGER_TYPES:
        groups = df.groupBy(*leading_keys, F.shiftright(last_key, 6))
        n_distinct = F.expr(
            f"coalesce(bit_count(bit_or(shiftleft(1L, int(`{last_key}` & 63)))), 1)"
        )
    else:
        groups, n_distinct = df.groupBy(*keys), F.lit(1)
    return (
        groups.agg((F.count("*") > n_distinct).alias("_repeats"))
        .filter("_repeats")
        .count()
        == 0
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    name: str = IS_DUPLICATE,
) -> DataFrame:
    """Flag every row after the first for each key as a duplicate. Nulls compare as equal.

    Ties in ``order_by`` are broken by read order. That order is materialized, so exactly one row
    per key stays unflagged even if tasks are retried.
    """
    indexed_df = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "numbered"
    )
    first_row_id = F.min_by("_serial", F.struct(*order_by, "_serial")).alias("_first")
    joined_df = join_group_aggregates(indexed_df, keys, [first_row_id])
    return joined_df.withColumn(name, F.col("_serial") != F.col("_first")).drop(
        "_serial", "_first"
    )


def add_passed_flag(
    df: DataFrame, contract: Contract, ids: Sequence[str] = ()
) -> DataFrame:
    """Coerce rows and add a ``passed`` flag, so valid and invalid rows can be split in one pass."""
    require_structure(df, contract, ids)
    typed_df, rules = _coerce_and_build_rules(df, contract, ids)
    return typed_df.select(
        *df.columns, (~_any_true(rule.broken for rule in rules)).alias(PASSED)
    )


def split_by_contract(
    df: DataFrame, contract: Contract, ids: Sequence[str] = ()
) -> ValidationSplit:
    """Split rows into those that satisfy the contract and those that violate it.

    Passing rows have the contract's types. Failing rows keep their raw values and gain an array
    of ``failures``, each with a ``column_name``, ``rule`` and ``failure_case``. ``ids`` identify a
    row. Among duplicates of a unique key, the row with the lowest IDs passes, with ties broken by
    read order.

    Unique keys are checked eagerly, to avoid a join when the table has no duplicates.

    Raises:
        ValidationError: If the schema does not match the contract.
    """
    require_structure(df, contract, ids)
    typed_df, rules = _coerce_and_build_rules(df, contract, ids)
    raw_columns = [_raw_value_path(typed_df, name) for name in df.columns]
    is_invalid = _any_true(rule.broken for rule in rules)
    return ValidationSplit(
        typed_df.filter(~is_invalid).select(*df.columns),
        typed_df.filter(is_invalid).select(
            *raw_columns, _build_failures_array(rules).alias(FAILURES)
        ),
    )


def failure_cases(
    df: DataFrame, contract: Contract, ids: Sequence[str] = ()
) -> DataFrame:
    """Return one row per failure, with ``ids``, ``column_name``, ``rule`` and ``failure_case``."""
    return split_by_contract(df, contract, ids).failed.select(
        *ids, F.inline_outer(FAILURES)
    )


def flag_first_failing(
    df: DataFrame,
    contracts: Sequence[Contract],
    ids: Sequence[str] = (),
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Coerce each row and add the ``schema_index`` and ``failures`` of its first failed contract.

    Each contract receives the values coerced by the previous one. Both columns are null for rows
    that satisfy all contracts. Uniqueness is checked per dataset, identified by ``group_keys``.

    Raises:
        ValidationError: For the first contract that does not match its input schema.
    """
    result_df = df.withColumns(
        {SCHEMA_INDEX: F.lit(None).cast("int"), FAILURES: F.lit(None)}
    )
    for index, contract in enumerate(contracts):
        require_structure(result_df.select(*df.columns), contract, ids, index)
        result_df, rules = _coerce_and_build_rules(result_df, contract, ids, group_keys)
        is_invalid = _any_true(rule.broken for rule in rules)
        result_df = result_df.withColumns(
            {
                SCHEMA_INDEX: F.coalesce(SCHEMA_INDEX, F.when(is_invalid, index)),
                FAILURES: F.coalesce(
                    FAILURES, F.when(is_invalid, _build_failures_array(rules))
                ),
            }
        )
    return result_df.select(*df.columns, SCHEMA_INDEX, FAILURES)


def first_failures(
    df: DataFrame, contracts: Sequence[Contract], ids: Sequence[str] = ()
) -> DataFrame:
    """Return the failures that :func:`validate` would raise, with their ``schema_index``."""
    flagged_df = flag_first_failing(df, contracts, ids).filter(
        F.isnotnull(SCHEMA_INDEX)
    )
    failed_df = materialize(
        flagged_df.select(SCHEMA_INDEX, *ids, FAILURES), "failing-rows"
    )
    first_df = failed_df.filter(
        F.col(SCHEMA_INDEX) == failed_df.agg(F.min(SCHEMA_INDEX)).scalar()
    )
    return first_df.select(SCHEMA_INDEX, *ids, F.inline(FAILURES))


def check_verdicts(df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per declared check, with checked and failed counts and a pass flag."""
    typed_df, _ = _coerce(df, contract)
    check_results = []
    for field in contract.fields:
        value = F.col(field.name)
        for check in field.checks:
            failure_count = F.count_if(~check.passes(value))
            check_results.append(
                F.struct(
                    F.lit(f"{field.name} {check.message}").alias("rule"),
                    F.count(value).alias("values_checked"),
                    failure_count.alias("values_failed"),
                    (failure_count == 0).alias("passed"),
                )
            )
    if not check_results:
        raise ValueError(f"{contract.name} declares no checks")
    return typed_df.agg(F.array(*check_results).alias("verdicts")).select(
        F.inline("verdicts")
    )


def validate(
    df: DataFrame,
    contracts: Contract | Sequence[Contract],
    dataset_name: str = "dataset",
    ids: Sequence[str] = (),
) -> DataFrame:
    """Apply each contract to the output of the previous one and return the coerced DataFrame.

    Raises:
        ValidationError: For the first contract that fails, with all of its failures.
    """
    for index, contract in enumerate(
        [contracts] if isinstance(contracts, Contract) else contracts
    ):
        if errors := check_structure(df, contract, ids):
            raise ValidationError(dataset_name, index, len(errors), errors)
        df, failed_df = split_by_contract(df, contract, ids)
        failure_cases_df = failed_df.select(*ids, F.inline_outer(FAILURES))
        if failure_count := failure_cases_df.count():
            cases = failure_cases_df.take(_MAX_CASES_IN_ERROR)
            raise ValidationError(
                dataset_name, index, failure_count, cases, failure_cases_df
            )
        logger.info("%s keeps contract %d, %s", dataset_name, index, contract.name)
    return df


def _type_name(field: Field) -> str:
    """Return the field's type name as it appears in ``DataFrame.dtypes``, resolving aliases."""
    if field.dtype in (*INTEGER_TYPES, *FLOATING_TYPES, "string", "date", "boolean"):
        return field.dtype
    return DataType.fromDDL(field.dtype).simpleString()


def _raw_value_path(typed_df: DataFrame, name: str) -> str:
    """Return the path to a column's raw values, before type coercion."""
    raw_fields = (
        typed_df.schema[RAW_VALUES].dataType.names
        if RAW_VALUES in typed_df.columns
        else ()
    )
    return f"{RAW_VALUES}.`{name}`" if name in raw_fields else f"`{name}`"


def _coerce(df: DataFrame, contract: Contract) -> tuple[DataFrame, dict[str, Column]]:
    """Return the coerced rows, with NaN replaced by null, and a failure flag per cast column."""
    dtypes = dict(df.dtypes)
    target_types = {field.name: _type_name(field) for field in contract.fields}
    mismatched = [
        name
        for name, target_type in target_types.items()
        if dtypes[name] != target_type
    ]
    checked_floats = [
        field.name
        for field in contract.fields
        if field.all_checks and dtypes[field.name] in FLOATING_TYPES
    ]
    to_coerce = dict.fromkeys([*mismatched, *checked_floats])
    if contract.coerce and RAW_VALUES not in dtypes:
        df = df.withColumn(RAW_VALUES, F.struct(*contract.column_names))
    clean_df = df.withColumns(
        {name: missing_to_null(F.col(name), dtypes[name]) for name in to_coerce}
    )
    casts = {
        name: try_convert(F.col(name), dtypes[name], target_types[name])
        for name in to_coerce
    }
    had_value = {f"_had_{name}": F.isnotnull(name) for name in mismatched}
    cast_failed = {name: F.col(f"_had_{name}") & F.isnull(name) for name in mismatched}
    return with_columns_evaluated_once(clean_df, {**casts, **had_value}), cast_failed


def _coerce_and_build_rules(
    df: DataFrame,
    contract: Contract,
    ids: Sequence[str],
    group_keys: Sequence[str] = (),
) -> tuple[DataFrame, list[_Rule]]:
    """Return the coerced rows and the contract's rules. A failed cast violates only ``type``."""
    typed_df, cast_failed = _coerce(df, contract)
    rules = []
    for field in contract.fields:
        value, case = F.col(field.name), F.expr(
            f"string({_raw_value_path(typed_df, field.name)})"
        )
        violations = [(check.rule, ~check.passes(value)) for check in field.all_checks]
        if field.name in cast_failed:
            cast_ok = ~cast_failed[field.name]
            violations = [
                ("type", ~cast_ok),
                *((rule, fails & cast_ok) for rule, fails in violations),
            ]
        rules += [_Rule(field.name, rule, fails, case) for rule, fails in violations]

    row_checks = [*contract.row_checks]
    keys = [*group_keys, *contract.unique]
    if contract.unique and not check_unique(
        typed_df if cast_failed.keys() & keys else df, keys
    ):
        typed_df = flag_duplicates(
            typed_df, keys, [name for name in ids if name not in keys], "_repeat"
        )
        row_checks.append(
            RowCheck("unique", contract.unique, lambda *key: ~F.col("_repeat"))
        )
    for check in row_checks:
        fails, case = ~check.passes(*map(F.col, check.columns)), F.concat_ws(
            ", ", *check.columns
        )
        rules.append(_Rule(", ".join(check.columns), check.rule, fails, case))
    return typed_df, rules


def _any_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, treating null as false."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def _build_failures_array(rules: Sequence[_Rule]) -> Column:
    cases = [
        F.when(
            rule.broken, F.struct(F.lit(rule.column_name), F.lit(rule.name), rule.case)
        )
        for rule in rules
    ]
    return F.array_compact(F.array(*cases).cast(_FAILURES_TYPE))
