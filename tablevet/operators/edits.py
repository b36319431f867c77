"""The edit log: validation, quarantine and application of accepted cell edits,
row deletions and column deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.functions.exprs import INTEGER_PATTERN, NUMBER_PATTERN, col

EDIT_COLUMNS = ["edit_seq", "dataset", "action", "row_id", "column_name", "new_value", "edited_at"]


def _schema_frame(spark, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        for f in df.schema.fields:
            rows.append((name, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "dataset string, column_name string, col_type string")


def validate_edits(edits: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct edits with `reason`: null when the edit can be applied, else the first of
    'unknown_row', 'unknown_column', 'bad_value'.

    The row id of each dataset is its first column.  Row existence is one semi join per
    dataset on the distinct edited ids; column names and types come from the schemas
    (bounded by the column count).
    """
    spark = edits.sparkSession
    e = edits.select(*EDIT_COLUMNS).distinct()
    names = list(tables)
    e = e.where(F.col("dataset").isin(names)) if names else e
    found = None
    for name, df in tables.items():
        idc = df.columns[0]
        wanted = e.where((F.col("dataset") == name) & F.col("row_id").isNotNull()).select("row_id").distinct()
        present = (wanted.join(df.select(col(idc).cast("bigint").alias("row_id")).distinct(), "row_id", "left_semi")
                         .withColumn("dataset", F.lit(name)))
        found = present if found is None else found.unionByName(present)
    schema = _schema_frame(spark, tables)
    j = (e.join(found.withColumn("_row_ok", F.lit(True)), ["dataset", "row_id"], "left")
          .join(F.broadcast(schema), ["dataset", "column_name"], "left"))
    needs_row = F.col("action").isin("set_cell", "delete_row")
    needs_col = F.col("action").isin("set_cell", "drop_column")
    v = F.col("new_value")
    misfit = (F.col("col_type").isin("bigint", "int") & ~v.rlike(INTEGER_PATTERN)
              | (F.col("col_type") == "double") & ~v.rlike(NUMBER_PATTERN))
    # A value fits only if it survives the cast: numbers in range, dates that exist.
    for kind in {f.dataType.simpleString(): f.dataType for df in tables.values() for f in df.schema.fields}.values():
        misfit = misfit | (F.col("col_type") == kind.simpleString()) & _typed(v, kind).isNull()
    bad = (F.col("action") == "set_cell") & v.isNotNull() & misfit
    reason = (F.when(needs_row & F.col("_row_ok").isNull(), F.lit("unknown_row"))
               .when(needs_col & F.col("col_type").isNull(), F.lit("unknown_column"))
               .when(bad, F.lit("bad_value")))
    return j.withColumn("reason", reason).drop("_row_ok")


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("edit_seq", "dataset", "action", "reason")


def _typed(value, dt: T.DataType):
    if isinstance(dt, T.StringType):
        return value
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return (F.trim(value)).try_cast(dt.simpleString())
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return (F.trim(value)).try_cast(dt.simpleString())
    return (value).try_cast(dt.simpleString())


def apply_edits(df: DataFrame, id_col: str, valid: DataFrame) -> DataFrame:
    """Apply valid edits of one dataset: the last set_cell per cell wins (by edit_seq),
    then delete_row ids go, then drop_column columns go.

    Edits are reduced to one map of new values per edited row (bounded by the column
    count) and a mark for deleted rows, and joined once on the row id; no scan per edit.
    """
    is_cell, is_delete = F.col("action") == "set_cell", F.col("action") == "delete_row"
    columns = valid.where(is_cell & (F.col("column_name") == id_col) | (F.col("action") == "drop_column"))
    columns = columns.select("action", "column_name").distinct().collect()
    last = (valid.where(is_cell | is_delete)
                 .groupBy("row_id", F.when(is_cell, F.col("column_name")).alias("column_name"))
                 .agg(F.max(F.struct("edit_seq", "new_value")).alias("_last")))
    value = F.when(F.col("column_name").isNotNull(), F.struct("column_name", F.col("_last.new_value")))
    changes = last.groupBy("row_id").agg(F.map_from_entries(F.collect_list(value)).alias("_edits"),
                                         F.max(F.col("column_name").isNull()).alias("_deleted"))
    joined = df.join(changes, col(id_col).cast("bigint") == F.col("row_id"), "left")
    new_ids = any(r["action"] == "set_cell" for r in columns)
    if not new_ids:
        joined = joined.where(~F.coalesce("_deleted", F.lit(False)))
    exprs = []
    for f in df.schema.fields:
        c = f.name
        has = F.coalesce(F.map_contains_key("_edits", F.lit(c)), F.lit(False))
        exprs.append(F.when(has, _typed(F.element_at("_edits", F.lit(c)), f.dataType)).otherwise(col(c)).alias(c))
    out = joined.select(*exprs)
    if new_ids:
        # Deletions name the ids that rows have after the edits.
        deletes = valid.where(is_delete).select("row_id").distinct()
        out = out.join(deletes, col(id_col).cast("bigint") == F.col("row_id"), "left_anti")
    return out.drop(*[r["column_name"] for r in columns if r["action"] == "drop_column" and r["column_name"] in df.columns])
