"""Cases at the edges of encoders, parsers, repairs and resumable jobs, on small rows made up here."""

import math
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.jobs import edits as edit_jobs
from tablevet.jobs import prepare, streams
from tablevet.operators import edits, encoding
from tablevet.plans.edit_log import replay
from tablevet.streaming import jobs as stream_jobs


def test_one_hot_names_pool_and_mixed_columns(spark):
    rows = [("yes", "1", "x"), ("YES", "b", "x"), ("yes", "2", "y"), (None, "c", "z"), ("no", "3", "x")]
    df = spark.createDataFrame(rows, "flag string, mixed string, kind string").withColumn("y", F.lit(1))
    out = encoding.encode_one_hot(df, ["flag", "mixed", "kind"], target="y", max_categories=2)
    assert out.columns == ["flag_yes", "flag___other__", "kind_x", "kind___other__", "y"]
    wide = encoding.encode_one_hot(df, ["flag"], target="y")
    names = [c for c in wide.columns if c.lower().startswith("flag")]
    assert len({c.lower() for c in names}) == len(names) == 3
    assert {c: wide.agg(F.sum(F.col(c))).first()[0] for c in names} == {"flag_yes": 2, "flag_YES_2": 1, "flag_no": 1} or \
        sorted(wide.agg(F.sum(F.col(c))).first()[0] for c in names) == [1, 1, 2]


def test_values_that_do_not_fit_are_rejected(spark):
    table = spark.createDataFrame([(1, 5, None, 1.5)], "id long, n long, at timestamp_ntz, x double")
    given = [("n", "7", None), ("n", "99999999999999999999", "bad_value"), ("at", "2024-02-30 00:00:00", "bad_value"),
             ("at", "2024-02-28 10:00:00", None), ("x", "2e3", None), ("x", "two", "bad_value"), ("n", None, None)]
    log = spark.createDataFrame([(i, "t", "set_cell", 1, c, v, None) for i, (c, v, _) in enumerate(given)],
                                "edit_seq long, dataset string, action string, row_id long, column_name string, new_value string, edited_at timestamp_ntz")
    found = {r.edit_seq: r.reason for r in edits.validate_edits(log, {"t": table}).collect()}
    assert found == {i: reason for i, (_, _, reason) in enumerate(given)}


def test_replay_goes_on_after_a_half_written_version(spark, tmp_path):
    table = spark.createDataFrame([(i, 0) for i in range(10)], "id long, n long")
    log = spark.createDataFrame([(i, "t", "set_cell", i % 10, "n", str(i), None) for i in range(40)],
                                "edit_seq long, dataset string, action string, row_id long, column_name string, new_value string, edited_at timestamp_ntz")
    state = f"{tmp_path}/state"
    replay(table, "id", log, state, "t", batches=4, stop_after=2)
    # A version without its commit marker, as a stopped run leaves it.
    torn = tmp_path / "state" / "versions" / f"v=39-{uuid.uuid4().hex[:8]}"
    torn.mkdir()
    (torn / "part-00000.parquet").write_bytes(b"half")
    found = replay(table, "id", log, state, "t", batches=4)
    assert sorted(map(tuple, found.collect())) == [(i, 30 + i) for i in range(10)]


def test_resumable_jobs_continue_from_their_state(spark, small_dir):
    for job in (edit_jobs.replay_edit_log, streams.stream_census_dedup, prepare.merge_column_type_choices):
        first, again = job(spark, small_dir), job(spark, small_dir)
        assert first.exceptAll(again).count() == 0 and first.count() == again.count()
    assert edit_jobs.replay_edit_log(spark, small_dir).inputFiles() == edit_jobs.replay_edit_log(spark, small_dir).inputFiles()


def test_days_do_not_depend_on_the_session_zone(spark, small_dir, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = stream_jobs.daily_quality_stream(spark, f"{small_dir}/census_records.parquet", f"{tmp_path}/s")
        found = {str(r.day): r.n_rows for r in days.collect()}
        stored = spark.read.parquet(f"{small_dir}/census_records.parquet")
        want = {f"{r.d} 00:00:00": r["count"] for r in stored.groupBy(F.to_date("collected_at").alias("d")).count().collect()}
        assert found == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
