"""Type integrity (checks 8-11): single-value, mixed-type, symbol-only and
inconsistently spelled columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablevet.functions.exprs import (
    NUMBER_PATTERN,
    base_form,
    col,
    is_symbol_only,
    round_half_even,
)
from tablevet.operators.stats import (
    cells,
    columns_frame,
    distinct_counts_frame,
    string_columns,
    value_counts,
)


def distinct_counts(df: DataFrame, columns=None, vc: DataFrame | None = None) -> DataFrame:
    """(column, n_distinct, is_single_value) over non-null exact values."""
    return distinct_counts_frame(df, columns, vc).select(
        "column", "n_distinct", (F.col("n_distinct") == 1).alias("is_single_value"), "col_pos")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """(column, n_distinct_est, is_single_value) from HyperLogLog++ sketches in one pass.

    Columns whose estimate is small are recounted exactly from a bounded per-column set
    (a sketch of at most `exact_below` · 4 values), so small counts are never estimates.
    """
    columns = df.columns
    long = cells(df, columns).where(F.col("value").isNotNull())
    est = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("est"))
    # Columns whose estimate is small are recounted exactly.  Their value-count shuffle
    # is bounded by the estimate (a few hundred rows per map task), so the second pass
    # stays cheap however large the table is.
    cap = exact_below * 10
    est_rows = {r["column"]: r["est"] for r in est.collect()}
    small_cols = [c for c in columns if est_rows.get(c, 0) <= cap]
    names = columns_frame(df.sparkSession, columns)
    if small_cols:
        small = value_counts(df, small_cols).groupBy("column").agg(F.count(F.lit(1)).alias("exact"))
    else:
        small = df.sparkSession.createDataFrame([], "column string, exact bigint")
    out = (names.join(est, "column", "left").join(small, "column", "left")
                .select("column", "col_pos",
                        F.when(F.col("column").isin(small_cols) if small_cols else F.lit(False),
                               F.coalesce("exact", F.lit(0)))
                         .otherwise(F.coalesce("est", F.lit(0))).cast("bigint").alias("n_distinct_est")))
    return out.select("column", "n_distinct_est", (F.col("n_distinct_est") == 1).alias("is_single_value"),
                      "col_pos")


def mixed_types(df: DataFrame, columns=None, vc: DataFrame | None = None) -> DataFrame:
    """(column, string_share, number_share, is_mixed, string_examples, number_examples).

    For string columns: the shares of non-null cells that read as numbers and as text,
    with the three smallest distinct values of each kind as examples.
    """
    columns = list(columns if columns is not None else string_columns(df))
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame(
            [], "column string, string_share double, number_share double, is_mixed boolean, "
                "string_examples array<string>, number_examples array<string>")
    vc = value_counts(df, columns) if vc is None else vc.where(F.col("column").isin(columns))
    vc = vc.withColumn("is_number", F.col("value").rlike(NUMBER_PATTERN))
    shares = vc.groupBy("column").agg(
        F.sum("n").alias("_nn"), F.sum(F.when(F.col("is_number"), F.col("n")).otherwise(0)).alias("_num"))
    w = Window.partitionBy("column", "is_number").orderBy("value")
    ex = (vc.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 3)
            .groupBy("column")
            .agg(F.array_sort(F.collect_list(F.when(~F.col("is_number"), F.col("value")))).alias("string_examples"),
                 F.array_sort(F.collect_list(F.when(F.col("is_number"), F.col("value")))).alias("number_examples")))
    names = columns_frame(spark, columns)
    out = (names.join(shares, "column", "left").join(ex, "column", "left")
                .withColumn("number_share", F.try_divide(F.col("_num").cast("double"), F.col("_nn")))
                .withColumn("string_share", F.try_divide((F.col("_nn") - F.col("_num")).cast("double"), F.col("_nn"))))
    return out.select(
        "column", "string_share", "number_share",
        F.coalesce((F.col("string_share") > 0) & (F.col("string_share") < 1), F.lit(False)).alias("is_mixed"),
        F.coalesce("string_examples", F.array().cast("array<string>")).alias("string_examples"),
        F.coalesce("number_examples", F.array().cast("array<string>")).alias("number_examples"),
        "col_pos")


def special_characters(df: DataFrame, columns=None, top: int = 5, n_rows: int | None = None,
                       vc: DataFrame | None = None) -> DataFrame:
    """(column, pct_special, rank, token, n): symbol-only cells per string column.

    pct_special is the share of all rows; the `top` most common symbol-only values are
    listed, ties by value.
    """
    columns = list(columns if columns is not None else string_columns(df))
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, pct_special double, rank int, token string, n bigint")
    n_rows = df.count() if n_rows is None else n_rows
    if vc is None:
        long = cells(df, columns).where(is_symbol_only(F.col("value")))
        vc = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    else:
        vc = vc.where(F.col("column").isin(columns) & is_symbol_only(F.col("value")))
    totals = vc.groupBy("column").agg(F.sum("n").alias("_special"))
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    top_rows = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = columns_frame(spark, columns)
    return top_rows.join(totals, "column").join(names, "column").select(
        "column",
        round_half_even(F.col("_special") * 100.0 / F.lit(max(n_rows, 1)), 2).alias("pct_special"),
        F.col("rank").cast("int").alias("rank"),
        F.col("value").alias("token"), "n", "col_pos")


def string_mismatch(df: DataFrame, columns, n_rows: int | None = None, vc: DataFrame | None = None) -> DataFrame:
    """(column, base_form, value, n, pct): spellings that share a non-empty base form.

    A base form keeps letters and digits only and lower-cases them; two or more distinct
    exact values with one base form in one column form a group.
    """
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, base_form string, value string, n bigint, pct double")
    n_rows = df.count() if n_rows is None else n_rows
    vc = value_counts(df, columns) if vc is None else vc.where(F.col("column").isin(columns))
    vc = vc.withColumn("base_form", base_form(F.col("value"))).where(F.length("base_form") > 0)
    groups = vc.groupBy("column", "base_form").agg(F.count(F.lit(1)).alias("_spellings")) \
        .where(F.col("_spellings") > 1)
    names = columns_frame(spark, columns)
    return (vc.join(groups, ["column", "base_form"], "left_semi")
              .join(names, "column")
              .select("column", "base_form", "value", "n",
                      round_half_even(F.col("n") * 100.0 / F.lit(max(n_rows, 1)), 2).alias("pct"), "col_pos"))


def mismatch_map(df: DataFrame, columns) -> DataFrame:
    """(column, value, base_form) for every spelling that belongs to a mismatch group."""
    return string_mismatch(df, columns, n_rows=1).select("column", "value", "base_form")
