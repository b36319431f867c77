"""The default repairs on many uploaded files at once.

Files have different columns, so their cells are held in one long table, (file_name, line_no,
position, column_name, text).  Each repair is one aggregate or join keyed by file and column:
the number of Spark jobs is the same for one file and for a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.dataset import CATEGORICAL_SEMANTIC, NUMERIC_SEMANTIC
from tablevet.functions.exprs import NUMBER_PATTERN, base_form, is_symbol_only
from tablevet.operators import inference
from tablevet.session import run_dir, ship_package
from tablevet.sources.uploads import infer_csv_types

COLUMN = ["file_name", "position"]
_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _number(c: str) -> F.Column:
    return F.when(F.col(c).rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def typed_cells(cells: DataFrame) -> DataFrame:
    """Cells with their column's physical type and `value`, their text as that type prints it."""
    types = infer_csv_types(cells.withColumnRenamed("text", "value")).select(*COLUMN, "spark_type")
    value = (F.when(F.col("spark_type") == "bigint", F.col("text").try_cast("bigint").cast("string"))
             .when(F.col("spark_type") == "double", (_number("text") + F.lit(0.0)).cast("string")).otherwise(F.col("text")))
    return cells.join(types, COLUMN).withColumn("value", value)


def column_types(typed: DataFrame) -> DataFrame:
    """(file_name, position, semantic_type, in_key) of every column, by the rules for dataset tables.

    `in_key` is false for columns that tell rows apart only by numbering them.
    """
    ship_package(typed.sparkSession)
    v = F.col("value")
    whole = F.when(F.col("spark_type") == "bigint", v.try_cast("bigint"))
    number = F.when(F.col("spark_type") == "double", v.try_cast("double"))
    patterns = {"num": NUMBER_PATTERN, "date": inference.ISO_DATE, "url": inference.URL,
                "list": inference.BRACKET_LIST, "unit": inference.UNIT_NUMBER}
    stats = typed.groupBy(*COLUMN, "column_name", "spark_type").agg(
        F.count("*").alias("n"), F.count("value").alias("nn"), F.count_distinct("value").alias("distinct"),
        *[F.count_if(v.rlike(p)).alias(k) for k, p in patterns.items()],
        F.avg(F.size(F.split(F.trim(v), r"\s+"))).alias("tok"), F.min(whole).alias("lo"), F.max(whole).alias("hi"),
        F.count_if(number == F.floor(number)).alias("whole"), F.min("value").alias("first"), F.max("value").alias("last"))

    def infer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for s in part.astype(object).where(part.notna(), None).to_dict("records"):
                levels = {s["first"].strip().lower(), s["last"].strip().lower()} if s["distinct"] == 2 else None
                found.append(inference.infer_type(s["column_name"], s | {"type": _TYPES[s["spark_type"]], "levels": levels}))
            numbered = (part["distinct"] == part["nn"]) & (part["n"] - part["nn"] <= 1)
            yield part[COLUMN].assign(semantic_type=found, in_key=[t != "not-generalizable" or not u for t, u in zip(found, numbered)])

    return stats.mapInPandas(infer, "file_name string, position int, semantic_type string, in_key boolean")


def drop_repeated_rows(typed: DataFrame) -> DataFrame:
    """Of the rows of a file that are equal in all `in_key` columns, the one with the smallest line_no."""
    kept = [c for c in typed.columns if c not in ("file_name", "line_no")]
    rows = (typed.groupBy("file_name", "line_no")
            .agg(F.array_sort(F.collect_list(F.struct("position", *[c for c in kept if c != "position"]))).alias("cells")))
    key = F.expr("transform(filter(cells, c -> c.in_key), c -> struct(c.position, c.value))")
    # Without such columns, no two rows are equal.
    rows = rows.withColumn("key", key).withColumn("own", F.when(F.size("key") == 0, F.col("line_no")))
    first = rows.groupBy("file_name", "key", "own").agg(F.min_by("cells", "line_no").alias("cells"), F.min("line_no").alias("line_no"))
    return first.select("file_name", "line_no", F.explode("cells").alias("c")).select("file_name", "line_no", "c.*")


def unify_spellings(typed: DataFrame) -> DataFrame:
    """Spellings that share a base form become that form, and cells of symbols only become null."""
    worded = F.col("semantic_type").isin(*CATEGORICAL_SEMANTIC) & (F.col("spark_type") == "string")
    spellings = (typed.where(worded & F.col("value").isNotNull()).select(*COLUMN, "value").distinct()
                 .withColumn("base", base_form(F.col("value"))).where("base <> ''"))
    shared = F.count("*").over(Window.partitionBy(*COLUMN, "base"))
    variants = spellings.withColumn("n", shared).where("n > 1").select(*COLUMN, "value", "base")
    written = typed.join(variants, [*COLUMN, "value"], "left").withColumn("new", F.coalesce("base", "value"))
    new = F.when(~F.coalesce(is_symbol_only(F.col("new")), F.lit(False)), F.col("new"))
    text = F.when(F.col("spark_type") == "string", new).otherwise(F.col("text"))
    return written.withColumn("text", text).withColumn("value", new).select(typed.columns)


def useful_columns(typed: DataFrame) -> DataFrame:
    """(file_name, position, mean): columns without single-value ones and later twins, with the mean of their numbers.

    Columns are twins if two 64-bit fingerprints of their cells agree.
    """
    cell = [F.col("line_no"), F.col("value").isNull(), F.col("value")]
    number = _number("value")
    columns = typed.groupBy(*COLUMN, "spark_type").agg(
        F.count_distinct("value").alias("distinct"), F.bit_xor(F.xxhash64(*cell)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("again"), *cell)).alias("b"),
        F.avg(F.when(F.abs(number) < float("inf"), number)).alias("mean"))
    twin = F.row_number().over(Window.partitionBy("file_name", "spark_type", "a", "b").orderBy("position"))
    return columns.withColumn("twin", twin).where("twin = 1 and distinct <> 1").select(*COLUMN, "mean")


def fill_missing(typed: DataFrame, columns: DataFrame) -> DataFrame:
    """(file_name, line_no, position, column_name, text, number) of the given columns, nulls filled.

    Numeric columns take their mean, categorical and boolean ones their most frequent value, the
    smallest among equals; other nulls stay.  Numbers of numeric columns are in `number`, all else in `text`.
    """
    number = _number("value")
    order = F.struct((-F.col("n")).alias("n"), F.when(F.col("spark_type") != "string", number).alias("number"), "value", "text")
    common = (typed.where(F.col("semantic_type").isin(*CATEGORICAL_SEMANTIC) & F.col("value").isNotNull())
              .groupBy(*COLUMN, "spark_type", "value").agg(F.count("*").alias("n"), F.min("text").alias("text"))
              .groupBy(*COLUMN).agg(F.min(order)["text"].alias("common")))
    fills = columns.join(common, COLUMN, "left")
    filled = F.when(F.col("semantic_type").isin(*NUMERIC_SEMANTIC), F.when(F.col("value").isNull(), F.col("mean")).otherwise(number))
    return (typed.join(fills, COLUMN).withColumn("number", filled)
            .select("file_name", "line_no", "position", "column_name",
                    F.when(F.col("number").isNull(), F.coalesce("text", "common")).alias("text"), "number"))


def clean_files(cells: DataFrame) -> DataFrame:
    """The default repairs of every file: repeated rows, spellings, symbols, useless columns, gaps."""
    typed = _stored(typed_cells(cells), "file-cells")
    kept = _stored(drop_repeated_rows(typed.join(column_types(typed), COLUMN)), "file-rows")
    spelled = _stored(unify_spellings(kept), "file-spellings")
    return fill_missing(spelled, useful_columns(spelled))


def write_files(cells: DataFrame, path: str) -> None:
    """Write each file's cells as CSV with a header, into a folder of its own under `path`.

    All files are written by one job.  A large file becomes several parts in the order of its lines.
    """
    raw = F.coalesce("text", F.col("number").cast("string"), F.lit(""))
    quoted = lambda c: F.when(c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    header = cells.select("file_name", F.lit(0).cast("long").alias("line_no"), "position", quoted(F.col("column_name")).alias("field")).distinct()
    body = cells.select("file_name", "line_no", "position", quoted(raw).alias("field"))
    lines = (body.union(header).groupBy("file_name", "line_no")
             .agg(F.array_sort(F.collect_list(F.struct("position", "field"))).alias("fields"))
             .select("file_name", "line_no", F.array_join("fields.field", ",").alias("value")))
    (lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.partitionBy("file_name").text(path))
