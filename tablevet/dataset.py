"""The labelled dataset and the assessment settings."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

NUMERIC_SEMANTIC = frozenset({"numeric", "floating", "integer"})
CATEGORICAL_SEMANTIC = frozenset({"categorical", "boolean"})
SEMANTIC_TYPES = (
    "numeric", "categorical", "datetime", "sentence", "url", "embedded-number",
    "list", "not-generalizable", "context-specific", "boolean",
)


@dataclass(frozen=True)
class Settings:
    """Thresholds and allow switches of the readiness scoring (all defaults as shipped)."""

    max_missing_pct: float = 5.0
    max_duplicate_pct: float = 1.0
    max_outlier_pct: float = 1.0
    max_correlation: float = 0.9
    allow_duplicate_columns: bool = False
    allow_single_value: bool = False
    allow_mixed_types: bool = False
    allow_special_characters: bool = False
    allow_string_mismatch: bool = False
    allow_conflicting_labels: bool = False


@dataclass(frozen=True)
class Dataset:
    """A table with its semantic types, optional target and row identity.

    `order_col` is the column whose smallest value marks the "first" row of a group
    (a unique id, an arrival time or `_row_id`).  `ignore` lists bookkeeping columns
    (ids, arrival timestamps) that are left out of duplicate and conflict keys.
    """

    df: DataFrame
    types: dict[str, str] = field(default_factory=dict)
    target: str | None = None
    order_col: str | None = None
    ignore: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.df.columns)

    def semantic(self, column: str) -> str | None:
        return self.types.get(column)

    def numeric_features(self) -> list[str]:
        return [c for c in self.columns
                if c != self.target and self.types.get(c) in NUMERIC_SEMANTIC]

    def categorical_features(self) -> list[str]:
        return [c for c in self.columns
                if c != self.target and self.types.get(c) in CATEGORICAL_SEMANTIC]

    def categorical_columns(self) -> list[str]:
        """Categorical or boolean columns, target included."""
        return [c for c in self.columns if self.types.get(c) in CATEGORICAL_SEMANTIC]

    def key_columns(self) -> list[str]:
        """Columns that decide whether two rows are equal (target included)."""
        return [c for c in self.columns if c not in self.ignore]

    def feature_key_columns(self) -> list[str]:
        return [c for c in self.key_columns() if c != self.target]

    def with_df(self, df: DataFrame) -> "Dataset":
        types = {c: t for c, t in self.types.items() if c in df.columns}
        return replace(self, df=df, types=types)

    def is_classification(self) -> bool:
        return self.target is not None and self.types.get(self.target) in CATEGORICAL_SEMANTIC
