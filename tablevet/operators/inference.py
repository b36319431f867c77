"""Semantic types: the user's latest choices merged with rules over column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.functions.exprs import NUMBER_PATTERN, col, is_float_type

ISO_DATE = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$"
URL = r"^\s*(https?|ftp)://\S+\s*$|^\s*www\.\S+\s*$"
BRACKET_LIST = r"^\s*[\[\(\{].*[\]\)\}]\s*$"
UNIT_NUMBER = r"^\s*[$€£¥]?\s*[+-]?[0-9][0-9.,]*\s*[A-Za-z%$€£¥]+\.?\s*$|^\s*[$€£¥]\s*[+-]?[0-9][0-9.,]*\s*$"
BOOLEAN_PAIRS = [{"0", "1"}, {"yes", "no"}, {"true", "false"}]
MOSTLY = 0.9


def latest_choices(column_types: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, column_name, semantic_type, is_target, updated_at): the latest choice per
    existing column.  Exact repeats count once; names that match no column are dropped.
    """
    spark = column_types.sparkSession
    known = spark.createDataFrame([(d, c) for d, df in tables.items() for c in df.columns],
                                  "dataset string, column_name string")
    ct = column_types.distinct().join(F.broadcast(known), ["dataset", "column_name"], "left_semi")
    w = Window.partitionBy("dataset", "column_name").orderBy(F.desc("updated_at"), F.asc("semantic_type"))
    return (ct.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
              .select("dataset", "column_name", "semantic_type", "is_target", "updated_at"))


def rejected_choices(column_types: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the type log naming a column that does not exist (exact name)."""
    spark = column_types.sparkSession
    known = spark.createDataFrame([(d, c) for d, df in tables.items() for c in df.columns],
                                  "dataset string, column_name string")
    return column_types.join(F.broadcast(known), ["dataset", "column_name"], "left_anti")


def column_statistics(df: DataFrame) -> dict[str, dict]:
    """One aggregate over the table with everything the type rules need, per column.

    Distinct counts come from the shared value-count grouping; the rest (non-null
    counts, shares of text patterns, token counts, integrality and ranges) are plain
    aggregates in a single pass.  Only one row per column reaches the driver.
    """
    from tablevet.operators.stats import distinct_counts_frame
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        x = col(f.name)
        aggs.append(F.count(x).alias(f"nn{i}"))
        dt = f.dataType
        if isinstance(dt, T.StringType):
            aggs += [F.count_if(x.rlike(NUMBER_PATTERN)).alias(f"num{i}"),
                     F.count_if(x.rlike(ISO_DATE)).alias(f"date{i}"),
                     F.count_if(x.rlike(URL)).alias(f"url{i}"),
                     F.count_if(x.rlike(BRACKET_LIST)).alias(f"list{i}"),
                     F.count_if(x.rlike(UNIT_NUMBER)).alias(f"unit{i}"),
                     F.avg(F.size(F.split(F.trim(x), r"\s+"))).alias(f"tok{i}")]
        elif isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        elif is_float_type(dt):
            aggs += [F.count_if(x.isNotNull() & (x == F.floor(x))).alias(f"whole{i}")]
    row = df.agg(*aggs).collect()[0]
    distinct = {r["column"]: r["n_distinct"] for r in distinct_counts_frame(df).collect()}
    # Values of two-level columns, to recognise 0/1, yes/no and true/false pairs.
    two = [f.name for f in fields if distinct.get(f.name) == 2]
    pairs = {}
    if two:
        from tablevet.operators.stats import value_counts
        for r in value_counts(df, two).collect():
            pairs.setdefault(r["column"], set()).add(str(r["value"]).strip().lower())
    out = {}
    for i, f in enumerate(fields):
        s = {"n": row["_n"], "nn": row[f"nn{i}"], "distinct": distinct.get(f.name, 0), "type": f.dataType}
        for k in ("num", "date", "url", "list", "unit", "tok", "lo", "hi", "whole"):
            if f"{k}{i}" in row.__fields__:
                s[k] = row[f"{k}{i}"]
        s["levels"] = pairs.get(f.name)
        out[f.name] = s
    return out


def infer_type(name: str, s: dict) -> str:
    """First matching rule over column statistics; 'mostly' means 90% of non-null cells."""
    dt, n, nn, d = s["type"], s["n"], s["nn"], s["distinct"]
    if d <= 1:
        return "not-generalizable"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(dt, T.ArrayType):
        return "list"
    if isinstance(dt, (T.MapType, T.StructType, T.BinaryType)):
        return "context-specific"
    if d == 2 and s.get("levels") and any(s["levels"] == p for p in BOOLEAN_PAIRS):
        return "boolean"
    integral = isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if integral and d == nn == n and n >= 20:
        gap_free = s.get("lo") is not None and (s["hi"] - s["lo"] + 1) == d
        if gap_free or name.lower().endswith(("id", "key")):
            return "not-generalizable"
    numeric = integral or is_float_type(dt) or isinstance(dt, T.DecimalType)
    if numeric:
        whole = integral or (nn > 0 and s.get("whole", 0) == nn)
        if whole and d <= 20 and d <= n / 10:
            return "categorical"
        return "numeric"
    if isinstance(dt, T.StringType) and nn > 0:
        if s.get("num", 0) >= MOSTLY * nn:
            return "numeric"
        if s.get("date", 0) >= MOSTLY * nn:
            return "datetime"
        if s.get("url", 0) >= MOSTLY * nn:
            return "url"
        if s.get("list", 0) >= MOSTLY * nn:
            return "list"
        if (s.get("tok") or 0) >= 5:
            return "sentence"
        if d > 100 and s.get("unit", 0) >= MOSTLY * nn:
            return "embedded-number"
    if d <= n / 2:
        return "categorical"
    if d == nn:
        return "not-generalizable"
    return "context-specific"


def infer_feature_types(df: DataFrame, overrides: dict[str, str] | None = None) -> dict[str, tuple[str, str]]:
    """{column: (semantic_type, source)} with source 'choice' for user choices, else
    'inferred'.  Statistics are gathered only for the columns without a choice."""
    overrides = overrides or {}
    rest = [c for c in df.columns if c not in overrides]
    stats = column_statistics(df.select(*[col(c) for c in rest])) if rest else {}
    out = {}
    for c in df.columns:
        if c in overrides:
            out[c] = (overrides[c], "choice")
        else:
            out[c] = (infer_type(c, stats[c]), "inferred")
    return out
