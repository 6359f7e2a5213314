"""Data contracts: declared columns and rules, and the operators that enforce them."""

from shelfcast.validation.contract import (
    Check,
    Contract,
    Field,
    RowCheck,
    check_isin,
    check_not_null,
    check_predicate,
    check_range,
)
from shelfcast.validation.enforce import (
    ValidationError,
    check_structure,
    check_unique,
    check_verdicts,
    coerce_to_contract,
    failure_cases,
    first_failures,
    split_by_contract,
    validate,
)
from shelfcast.validation.presets import (
    features_contract,
    legacy_sales_contract,
    sales_contract,
    sales_rows_contract,
)

__all__ = [
    "Check",
    "Contract",
    "Field",
    "RowCheck",
    "ValidationError",
    "check_isin",
    "check_not_null",
    "check_predicate",
    "check_range",
    "check_structure",
    "check_unique",
    "check_verdicts",
    "coerce_to_contract",
    "failure_cases",
    "features_contract",
    "first_failures",
    "legacy_sales_contract",
    "sales_contract",
    "sales_rows_contract",
    "split_by_contract",
    "validate",
]
