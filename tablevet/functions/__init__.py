"""Column expressions shared by the checks and repairs."""

from tablevet.functions.exprs import (
    INTEGER_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
    base_form,
    is_symbol_only,
    nan_to_null,
    round_half_even,
    seeded_hash,
)

__all__ = [
    "INTEGER_PATTERN",
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "base_form",
    "is_symbol_only",
    "nan_to_null",
    "round_half_even",
    "seeded_hash",
]
