"""Keyed tables kept current by streaming micro-batches.

A table is a series of committed versions `v=<batch>-<attempt>` under one folder.  A
micro-batch merges its rows into the newest version and commits the next one; Spark's
commit marker (`_SUCCESS`) makes a version visible.  Re-running a batch after a stop
writes another attempt of the same version with the same content, so the table is
the same whether a batch ran once or twice; nothing is deleted.

Tables that grow with the stream are kept in hash buckets, of which a batch rewrites only
those it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hash buckets of a keyed table; changing it needs a new table folder.
BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(name[2:].split("-", 1)[0]), st.getPath().toString()))
    return sorted(out)


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (optionally the newest older than `before`)."""
    jvm, p, fs = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    numbered = sorted((int(name[2:].split("-", 1)[0]), name) for name in names if name.startswith("v="))
    for number, name in reversed(numbered):
        path = jvm.org.apache.hadoop.fs.Path(p, name)
        if (before is None or number < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            return spark.read.parquet(path.toString())
    return None


def commit(df: DataFrame, root: str, version: int) -> None:
    df.write.parquet(f"{root}/v={version}-{uuid.uuid4().hex[:8]}")


def _folders(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    listed = latest(spark, root, before)
    return {} if listed is None else {r["bucket"]: r["folder"] for r in listed.collect()}


def read_rows(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All rows of a bucketed table; none if no row was ever merged into it."""
    folders = _folders(spark, root)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def merge_rows(new: DataFrame, keys: Sequence[str], root: str, version: int,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge `new` into a table kept in hash buckets of its keys; return the rewritten buckets.

    Only buckets that hold a key of `new` are read and written: merge(old, new) gets their rows,
    None if they have none yet, and gives the rows that replace them.  A version is a list of
    bucket folders, committed once they are written.  Rows without a change commit nothing.
    """
    spark = new.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    new = new.persist()
    try:
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        if not touched:
            return merge(None, new)
        folders = _folders(spark, root, before=version)
        old = [folders[b] for b in touched if b in folders]
        merged = merge(spark.read.parquet(*old) if old else None, new)
        written = f"{root}/rows/{version}-{uuid.uuid4().hex[:8]}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(written)
    finally:
        new.unpersist()
    folders |= {b: f"{written}/bucket={b}" for b in touched}
    commit(spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1), root, version)
    return spark.read.parquet(*[folders[b] for b in touched])
