"""Reading dataset tables, giving rows a stable identity and writing cleaned tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.functions.exprs import col, nan_to_null

ROW_ID = "_row_id"
BOOKKEEPING_COLUMNS = (ROW_ID,)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with its stored schema; NaN becomes null, infinities stay."""
    return nan_to_null(spark.read.parquet(path))


def with_row_id(df: DataFrame, key: str | None = None, persist: bool = True) -> DataFrame:
    """Add `_row_id`, a unique, non-null 64-bit id that survives filters, edits and repairs.

    With a unique integer `key`, the id is that key.  Otherwise it is derived from the
    source file and the row's position inside it (`_metadata`), so a rerun over the same
    files gives every row the same id whatever the partitioning.  The numbered table is
    checkpointed to the shared folder, so later actions and lost executors reuse it.
    """
    if key is not None:
        out = df.withColumn(ROW_ID, col(key).cast("bigint"))
        return out
    path_col = F.col("_metadata.file_path")
    # The list of source files is bounded by the file count, not the row count.
    files = sorted(r[0] for r in df.select(path_col).distinct().collect())
    if not files:
        files = [""]
    # File rank in the high bits, row position in the file in the low 40 bits.
    file_rank = F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f), F.lit(i))])
    spark = df.sparkSession
    numbered = df.select(
        *[col(c) for c in df.columns],
        (F.element_at(file_rank, path_col).cast("bigint") * F.lit(1 << 40)
         + F.col("_metadata.row_index")).alias(ROW_ID),
    )
    if persist:
        from tablevet.session import shared_dir
        shared_dir(spark)
        numbered = numbered.checkpoint(eager=True)
    return numbered


def write_cleaned(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a repaired table without bookkeeping columns, replacing `path` in one step.

    The table is written to a staging folder beside `path` and renamed into place; an
    existing table at `path` is renamed aside (kept, not deleted), so readers never see
    a half-written folder.
    """
    spark = df.sparkSession
    out = df.drop(*[c for c in BOOKKEEPING_COLUMNS if c in df.columns])
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{token}"
    writer = out.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(staging)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{token}"))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not move the cleaned table into {path}")
    return path
