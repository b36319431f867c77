"""Edit log application, change logs, resumable replay and streaming restarts.

The tables and edit logs here are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablevet.operators import edits
from tablevet.plans.edit_log import replay
from tablevet.streaming import jobs as streams

EDIT_SCHEMA = ("edit_seq long, dataset string, action string, row_id long, column_name string, "
               "new_value string, edited_at timestamp")


@pytest.fixture()
def table(spark):
    return spark.createDataFrame([(1, "a", 1.0, 10), (2, "b", 2.0, 20), (3, "c", None, 30), (4, "d", 4.0, 40)],
                                 "id long, s string, x double, n long")


@pytest.fixture()
def log(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, "t", "set_cell", 1, "s", "A", t), (2, "t", "set_cell", 1, "s", "AA", t),
        (2, "t", "set_cell", 1, "s", "AA", t),               # exact repeat
        (3, "t", "set_cell", 2, "x", " 2.5e1 ", t), (4, "t", "set_cell", 2, "n", "forty", t),  # bad value
        (5, "t", "set_cell", 9, "s", "z", t),                 # unknown row
        (6, "t", "set_cell", 3, "S", "z", t),                 # unknown column (case)
        (7, "t", "set_cell", 3, "x", None, t), (8, "t", "delete_row", 4, None, None, t),
        (9, "t", "set_cell", 4, "s", "gone", t), (10, "t", "drop_column", None, "n", None, t),
        (11, "t", "set_cell", 2, "n", "-7", t),
    ]
    return spark.createDataFrame(rows, EDIT_SCHEMA)


def test_validation_reasons(table, log):
    q = {r["edit_seq"]: r["reason"] for r in edits.quarantine(edits.validate_edits(log, {"t": table})).collect()}
    assert q == {4: "bad_value", 5: "unknown_row", 6: "unknown_column"}


def test_replay_resumes_without_repeating(spark, table, log):
    state = tempfile.mkdtemp(prefix="replay-")
    once = replay(table, "id", log, os.path.join(state, "a"), "t", batches=1).collect()
    part = os.path.join(state, "b")
    replay(table, "id", log, part, "t", batches=3, stop_after=1)
    resumed = replay(table, "id", log, part, "t", batches=3).collect()
    again = replay(table, "id", log, part, "t", batches=3).collect()
    key = lambda rows: sorted((tuple(sorted(r.asDict().items(), key=lambda kv: kv[0])) for r in rows), key=repr)
    assert key(once) == key(resumed) == key(again)


def test_cell_edit_stream_restart_is_idempotent(spark, log):
    src = tempfile.mkdtemp(prefix="edits-src-")
    log.coalesce(1).write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="edits-out-")
    first = {tuple(r) for r in streams.cell_edit_stream(spark, src, out).collect()}
    second = {tuple(r) for r in streams.cell_edit_stream(spark, src, out).collect()}
    assert first == second
    cells = {(r[1], r[2]): (r[3], r[4], r[5]) for r in first}
    assert cells[(1, "s")] == ("AA", 2, 2)


def test_dedup_stream_keeps_each_record_once(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    rows = [(1, t, "x"), (2, t, "y"), (1, t, "x"), (3, t + dt.timedelta(days=30), "z")]
    src = tempfile.mkdtemp(prefix="dedup-src-")
    spark.createDataFrame(rows, "record_id long, loaded_at timestamp_ntz, v string").coalesce(1) \
        .write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="dedup-out-")
    clean = streams.dedup_stream(spark, src, out)
    again = streams.dedup_stream(spark, src, out)
    assert clean == again
    got = sorted(r["record_id"] for r in spark.read.parquet(clean).collect())
    assert got == [1, 2, 3]


def test_batches_rewrite_only_the_buckets_they_touch(spark):
    from pyspark.sql import functions as F

    from tablevet.streaming import state
    root = tempfile.mkdtemp(prefix="buckets-")
    keep_new = lambda old, new: new if old is None else old.join(new, "k", "left_anti").unionByName(new)
    table = lambda: dict(map(tuple, state.read_rows(spark, root, "k long, v string").collect()))
    assert table() == {}
    state.merge_rows(spark.range(1000).select(F.col("id").alias("k"), F.lit("a").alias("v")), ["k"], root, 0, keep_new)
    change = spark.createDataFrame([(5, "b"), (None, "c")], "k long, v string")
    rewritten = state.merge_rows(change, ["k"], root, 1, keep_new)
    assert 2 <= rewritten.count() < 1000 / state.BUCKETS * 5
    want = {k: "a" for k in range(1000)} | {5: "b", None: "c"}
    assert table() == want
    # A batch that runs again after a stop, and one without rows, change nothing.
    state.merge_rows(change, ["k"], root, 1, keep_new)
    state.merge_rows(change.limit(0), ["k"], root, 2, keep_new)
    assert table() == want


def test_cell_edit_stream_goes_on_where_it_stopped(spark, log):
    from pyspark.sql import functions as F
    src, out = tempfile.mkdtemp(prefix="edits-src-"), tempfile.mkdtemp(prefix="edits-out-")
    log.coalesce(1).write.mode("append").parquet(src)
    before = {tuple(r)[:3]: tuple(r)[3:] for r in streams.cell_edit_stream(spark, src, out).collect()}
    # The same edits arrive again, with one new edit of a cell that is already known.
    newer = log.where("edit_seq = 2").withColumn("edit_seq", F.lit(900).cast("long")).withColumn("new_value", F.lit("late"))
    log.unionByName(newer, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(src)
    after = {tuple(r)[:3]: tuple(r)[3:] for r in streams.cell_edit_stream(spark, src, out).collect()}
    changed = {k: v for k, v in after.items() if before.get(k) != v}
    assert list(changed.values()) == [("late", 900, before[next(iter(changed))][2] + 1)]


def test_small_files_share_a_micro_batch(spark, log):
    src, out = tempfile.mkdtemp(prefix="edits-src-"), tempfile.mkdtemp(prefix="edits-out-")
    for _ in range(4):
        log.coalesce(1).write.mode("append").parquet(src)
    cells = {(r[1], r[2]): (r[3], r[4], r[5]) for r in streams.cell_edit_stream(spark, src, out).collect()}
    assert cells[(1, "s")] == ("AA", 2, 2)
    assert len([n for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit()]) == 1


def test_daily_quality_reads_small_files_in_one_micro_batch(spark):
    import datetime as dt
    src, out = tempfile.mkdtemp(prefix="daily-src-"), tempfile.mkdtemp(prefix="daily-out-")
    day = dt.datetime(2025, 1, 1)
    for i in range(4):
        spark.createDataFrame([(i, 7301, day, day, None), (0, 1, day, day, "low")],
                              "record_id long, site_id long, collected_at timestamp_ntz, loaded_at timestamp_ntz, income string") \
            .coalesce(1).write.mode("append").parquet(src)
    assert [tuple(r) for r in streams.daily_quality_stream(spark, src, out).collect()] == [(day, 8, 4, 4, 4, 4)]
    for query in ("days", "records"):
        assert len([n for n in os.listdir(f"{out}/checkpoint_{query}/commits") if n.isdigit()]) <= 2


def test_dedup_reads_small_files_in_one_micro_batch(spark):
    import datetime as dt
    src, out = tempfile.mkdtemp(prefix="dedup-src-"), tempfile.mkdtemp(prefix="dedup-out-")
    for i in range(4):
        spark.createDataFrame([(i // 2, dt.datetime(2025, 1, 1))], "record_id long, loaded_at timestamp_ntz") \
            .coalesce(1).write.mode("append").parquet(src)
    assert sorted(r["record_id"] for r in spark.read.parquet(streams.dedup_stream(spark, src, out)).collect()) == [0, 1]
    assert len([n for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit()]) <= 2


def test_edits_and_deletions_join_the_table_once(spark):
    from tablevet.operators.edits import apply_edits
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, s string")
    schema = "edit_seq long, action string, row_id long, column_name string, new_value string"
    rows = [(1, "set_cell", 1, "s", "x"), (2, "set_cell", 1, "s", None), (3, "set_cell", 2, "s", "y"), (4, "delete_row", 2, None, None)]
    edited = apply_edits(table, "id", spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, edited.collect())) == [(1, None), (3, "c")]
    assert edited._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    # Where an edit changes an id, a deletion names the new one.
    rows += [(5, "set_cell", 3, "id", "9"), (6, "delete_row", 9, None, None)]
    assert list(map(tuple, apply_edits(table, "id", spark.createDataFrame(rows, schema)).collect())) == [(1, None)]
