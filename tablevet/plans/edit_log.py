"""Resumable replay of an edit log into a stored current table.

The current table lives in versions numbered by the last edit_seq they contain.  A version
counts once Spark's commit marker is written, and every attempt to write one has its own
folder, so the newest committed version is the checkpoint: a stopped run resumes from it and
applies only later edits, and a rerun with the same log changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.operators import edits
from tablevet.streaming import state


def batch_bounds(log: DataFrame, batches: int) -> list[int]:
    """Upper edit_seq of each batch (approximate quantiles; only the cut points reach
    the driver)."""
    if batches <= 1:
        top = log.agg(F.max("edit_seq")).collect()[0][0]
        return [top] if top is not None else []
    qs = [i / batches for i in range(1, batches)]
    row = log.agg(F.percentile_approx("edit_seq", qs, 10000).alias("q"), F.max("edit_seq").alias("m")).collect()[0]
    if row["m"] is None:
        return []
    return sorted(set([int(v) for v in (row["q"] or [])] + [int(row["m"])]))


def replay(table: DataFrame, id_col: str, log: DataFrame, state_dir: str, dataset: str,
           batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Apply the valid edits of `log` to `table` in edit_seq order, committing a new
    version per batch.  Rejected edits are written to `state_dir/quarantine` with their
    reason.  `stop_after` ends the run after that many batches (to exercise resuming).
    Returns the newest committed version.
    """
    spark = table.sparkSession
    validated = edits.validate_edits(log, {dataset: table}).persist()
    versions = f"{state_dir}/versions"
    done = [seq for seq, _ in state.committed_versions(spark, versions)]
    if not state.committed_versions(spark, f"{state_dir}/quarantine"):
        state.commit(edits.quarantine(validated), f"{state_dir}/quarantine", 0)
    valid = validated.where(F.col("reason").isNull())
    bounds = batch_bounds(valid, batches)
    last = done[-1] if done else None
    current = state.latest(spark, versions) if last is not None else table
    applied = 0
    for upto in bounds:
        if last is not None and upto <= last:
            continue
        lo = last if last is not None else None
        chunk = valid.where(F.col("edit_seq") <= upto)
        if lo is not None:
            chunk = chunk.where(F.col("edit_seq") > lo)
        nxt = edits.apply_edits(current, id_col, chunk)
        state.commit(nxt, versions, upto)
        current = state.latest(spark, versions)
        last = upto
        applied += 1
        if stop_after is not None and applied >= stop_after:
            break
    validated.unpersist()
    return current
