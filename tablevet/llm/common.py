"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.session import run_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Cuts the lineage at a table every executor can read, so a lost executor costs only the
    tasks it was running.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> F.Column:
    return F.coalesce(F.col(column), F.lit(""))


def partitions_for(total: float, per_partition: float) -> int:
    """How many partitions keep each one near a given amount of work."""
    return max(1, math.ceil((total or 0) / per_partition))
