"""Missing values and duplicates (checks 1-4): one aggregate or one grouping each."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.dataset import Dataset
from tablevet.functions.exprs import (
    NULL_LIKE_BASE_FORMS,
    base_form,
    col,
    is_float_type,
    is_numeric_type,
    round_half_even,
)
from tablevet.operators.stats import null_counts


def missing_values(df: DataFrame, columns=None) -> DataFrame:
    """(column, n_missing, pct_missing): true nulls per column, percent of all rows."""
    nc = null_counts(df, columns)
    return nc.select(
        "column", "n_missing",
        round_half_even(F.try_divide(F.col("n_missing") * 100.0, F.col("n_rows")), 2).alias("pct_missing"),
    )


def missing_overall(df: DataFrame) -> DataFrame:
    """(n_cells, n_missing, pct_missing) over the whole table: the scored figure."""
    c = len(df.columns)
    total_nulls = sum((F.count_if(col(x).isNull()) for x in df.columns), F.lit(0)) if c else F.lit(0)
    agg = df.agg((F.count(F.lit(1)) * c).cast("bigint").alias("n_cells"),
                 total_nulls.cast("bigint").alias("n_missing"))
    return agg.select("n_cells", "n_missing",
                      round_half_even(F.try_divide(F.col("n_missing") * 100.0, F.col("n_cells")), 2)
                      .alias("pct_missing"))


def disguised_missing(df: DataFrame, columns=None) -> DataFrame:
    """(column, token, n, pct, potential_total_pct): nulls and values that stand for missing.

    Each cell gets at most one token, first that applies: 'null'; for strings 'null-like'
    (blank or a base form such as 'na'), then '?' and '-'; for numbers 'zero'.
    """
    columns = list(columns if columns is not None else df.columns)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_n")]
    specs = []
    for i, c in enumerate(columns):
        x = col(c)
        dt = dtypes[c]
        isnull = x.isNull() | (F.isnan(x) if is_float_type(dt) else F.lit(False))
        conds = [("null", isnull)]
        if isinstance(dt, T.StringType):
            nulllike = (F.trim(x) == "") | base_form(x).isin(NULL_LIKE_BASE_FORMS)
            conds += [("null-like", ~isnull & nulllike),
                      ("?", ~isnull & ~nulllike & (x == "?")),
                      ("-", ~isnull & ~nulllike & (x == "-"))]
        elif is_numeric_type(dt):
            conds.append(("zero", ~isnull & (x == 0)))
        for j, (tok, cond) in enumerate(conds):
            name = f"_c{i}_{j}"
            aggs.append(F.count_if(cond).alias(name))
            specs.append((c, i + 1, tok, j, name))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(pos).alias("col_pos"), F.lit(tok).alias("token"),
                        F.lit(j).alias("token_pos"), F.col(name).alias("n"), F.col("_n").alias("n_rows"))
               for c, pos, tok, j, name in specs]
    long = wide.select(F.inline(F.array(*structs))).where(F.col("n") > 0)
    long = long.withColumn("pct", round_half_even(F.col("n") * 100.0 / F.col("n_rows"), 2))
    totals = long.groupBy("column").agg(F.sum("pct").alias("potential_total_pct"))
    return (long.join(totals, "column")
                .select("column", "token", "n", "pct",
                        round_half_even(F.col("potential_total_pct"), 2).alias("potential_total_pct"),
                        "col_pos", "token_pos"))


def infinite_values(df: DataFrame) -> DataFrame:
    """(column, n_infinite) for every floating-point column, zero counts included."""
    floats = [f.name for f in df.schema.fields if is_float_type(f.dataType)]
    if not floats:
        return df.sparkSession.createDataFrame([], "column string, n_infinite bigint")
    inf = float("inf")
    aggs = [F.count_if(col(c).isin(inf, -inf)).alias(f"_i{i}") for i, c in enumerate(floats)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_i{i}").alias("n_infinite"))
               for i, c in enumerate(floats)]
    return wide.select(F.inline(F.array(*structs)))


def duplicate_rows(ds: Dataset) -> DataFrame:
    """Groups of equal rows over the key columns (nulls match only nulls).

    One row per group of two or more: the key values, `first_<order>` (smallest order
    value), `n_rows` and `n_duplicates = n_rows − 1`.  One grouping with partial
    aggregation; a group of any size costs one combined row per map task.
    """
    keys = ds.key_columns()
    order = ds.order_col
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if order:
        aggs.insert(0, F.min(col(order)).alias(f"first_{order}"))
    g = ds.df.groupBy(*[col(k) for k in keys]).agg(*aggs).where(F.col("n_rows") > 1)
    return g.withColumn("n_duplicates", F.col("n_rows") - 1)


def duplicate_column_pairs(df: DataFrame) -> DataFrame:
    """(column, duplicate_column): same-typed columns equal in every row, earlier first.

    Candidates come from one aggregate of per-column fingerprints (xor of a row-salted
    hash); each candidate pair is then confirmed exactly with a null-safe comparison.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    if len(fields) < 2:
        return spark.createDataFrame([], "column string, duplicate_column string")
    salted = df.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.bit_xor(F.xxhash64(F.col("_salt"), F.lit(1), col(f.name))).alias(f"_h{i}"))
    row = salted.agg(*aggs).collect()[0]
    by_key = defaultdict(list)
    for i, f in enumerate(fields):
        by_key[(f.dataType.simpleString(), row[f"_h{i}"])].append(i)
    candidates = []
    for idx in by_key.values():
        for a in range(len(idx)):
            for b in range(a + 1, len(idx)):
                candidates.append((idx[a], idx[b]))
    if not candidates:
        return spark.createDataFrame([], "column string, duplicate_column string")
    checks = [F.bool_and(col(fields[a].name).eqNullSafe(col(fields[b].name))).alias(f"_p{k}")
              for k, (a, b) in enumerate(candidates)]
    confirmed = df.agg(*checks).collect()[0]
    pairs = [(fields[a].name, fields[b].name) for k, (a, b) in enumerate(candidates)
             if confirmed[f"_p{k}"] is not False]
    return spark.createDataFrame(pairs, "column string, duplicate_column string")
