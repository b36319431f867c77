"""Streaming jobs over the census table and the edit log of a folder.

Each keeps its checkpoint and tables in `state_dir`, by default a folder named after its
input, so that a call after a stop continues where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.session import job_dir, table_path
from tablevet.streaming import jobs


def stream_census_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or job_dir(spark, "census-dedup-stream", table_path(tables_dir, "census_records"))
    clean = jobs.dedup_stream(spark, table_path(tables_dir, "census_records"), out)
    return spark.read.parquet(clean)


def stream_daily_quality_census(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or job_dir(spark, "census-daily-quality-stream", table_path(tables_dir, "census_records"))
    return jobs.daily_quality_stream(spark, table_path(tables_dir, "census_records"), out)


def stream_apply_cell_edits(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or job_dir(spark, "cell-edit-stream", table_path(tables_dir, "cell_edits"))
    return jobs.cell_edit_stream(spark, table_path(tables_dir, "cell_edits"), out)
