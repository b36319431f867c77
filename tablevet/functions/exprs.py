"""Built-in Spark expressions for the text and number rules used across the library.

Everything here is a `Column` expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A cell that reads as a number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, surrounding whitespace allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A cell that reads as a whole number for a 64-bit integer column.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Field texts a CSV reader treats as missing (the common reader defaults).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "#N/A", "<NA>"]

# Base forms of strings that stand for a missing value.
NULL_LIKE_BASE_FORMS = ["na", "nan", "null", "none"]

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def base_form(c: Column) -> Column:
    """Letters and digits only (any script), lower-cased: 'RED!' and ' Red ' give 'red'."""
    return F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]", ""))


def is_symbol_only(c: Column) -> Column:
    """A non-null, non-empty string with no Unicode letter or digit, such as '?' or ' '."""
    return c.isNotNull() & (F.length(c) > 0) & ~c.rlike(r"[\p{L}\p{N}]")


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def seeded_hash(key: Column, seed: int = 42) -> Column:
    """Deterministic per-row random number: first 15 hex digits of md5('seed:key') as a long.

    Independent of partitioning and row order, so samples and splits are reproducible.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def round_half_even(c: Column, places: int = 2) -> Column:
    return F.bround(c, places)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_integral_type(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into SQL NULL so every check sees one kind of missing value.

    Infinities are kept.  Only float columns are touched; the rest pass through unchanged.
    """
    exprs = []
    changed = False
    for f in df.schema.fields:
        if is_float_type(f.dataType):
            exprs.append(F.nanvl(col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            exprs.append(col(f.name))
    return df.select(*exprs) if changed else df


def type_name(dt: T.DataType) -> str:
    """Spark SQL type name as users see it: bigint, double, string, timestamp_ntz, ..."""
    return dt.simpleString()


def value_text(c: Column, dt: T.DataType) -> Column:
    """A value as text for long-form views; -0.0 is folded into 0.0 so equal doubles agree."""
    if is_float_type(dt):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")
