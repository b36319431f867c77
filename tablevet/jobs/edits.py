"""Edit-log jobs: validation, application, change logs, review and resumable replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.jobs.common import dataset_tables, load, load_raw
from tablevet.jobs.repairs import issue_rows_credit
from tablevet.operators import edits, repair
from tablevet.plans.edit_log import replay
from tablevet.session import job_dir, run_dir, table_path


def quarantine_invalid_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edit of the log that cannot be applied, with its reason; the quarantine table
    is written to a run folder and read back."""
    tables = dataset_tables(spark, tables_dir)
    validated = edits.validate_edits(load_raw(spark, tables_dir, "cell_edits"), tables)
    out = f"{run_dir(spark, 'edit-quarantine')}/quarantine"
    edits.quarantine(validated).write.parquet(out)
    return spark.read.parquet(out)


def _credit_after_edits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    df = load(spark, tables_dir, "credit_applications")
    log = load_raw(spark, tables_dir, "cell_edits").where(F.col("dataset") == "credit_applications")
    validated = edits.validate_edits(log, {"credit_applications": df}).persist()
    valid = validated.where(F.col("reason").isNull())
    return df, edits.apply_edits(df, "application_id", valid)


def apply_edits_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _credit_after_edits(spark, tables_dir)[1]


def diff_tables_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    before, after = _credit_after_edits(spark, tables_dir)
    return repair.diff_tables(before, after, "application_id")


def review_rows_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of the rows flagged as label conflicts on the stored table."""
    flagged = issue_rows_credit(spark, tables_dir).where(F.col("issue") == "conflict").select("application_id")
    _, current = _credit_after_edits(spark, tables_dir)
    return current.join(flagged.distinct(), "application_id", "left_semi")


def replay_edit_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the census edits as an upsert into a stored current table, committing in
    edit_seq batches so a stopped run resumes after the last committed batch.

    The state lives in `state_dir`, by default a folder named after the two input tables.
    """
    table = load(spark, tables_dir, "census_records")
    log = load_raw(spark, tables_dir, "cell_edits").where(F.col("dataset") == "census_records")
    state_dir = state_dir or job_dir(spark, "census-edit-replay", *(
        table_path(tables_dir, t) for t in ("census_records", "cell_edits")))
    return replay(table, "record_id", log, state_dir, dataset="census_records", batches=4)
