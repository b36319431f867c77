"""Findings and recall on a small table with defects made up for the test."""

from pyspark.sql import functions as F

from tablevet.operators import defects


def test_findings_and_recall(spark):
    rows = [(i, float(i % 5), "ok", "red", "low") for i in range(1, 9)]
    rows += [(9, None, "?", "red", "low"), (10, 1e6, "ok", "Red!", "low"), (11, 1.0, "ok", "red", "high"), (12, None, "?", "red", "low")]
    df = spark.createDataFrame(rows, "id long, x double, note string, colour string, tier string")
    found = defects.row_findings(df, ["id"], "tier", number="x", marks="note", words="colour")
    by_id = {r.id: r for r in found.collect()}
    flagged = {d: sorted(i for i, r in by_id.items() if r[d]) for d in ("missing", "outlier", "special", "mismatch", "duplicate", "conflict")}
    assert flagged == {"missing": [9, 12], "outlier": [10], "special": [9, 12], "mismatch": list(range(1, 13)),
                       "duplicate": [6, 7, 8, 12], "conflict": [1, 6, 11]}
    recall = defects.defect_recall(found, {"missing": F.col("id") >= 9, "outlier": F.lit(False)}).collect()
    assert [tuple(r) for r in recall] == [("missing", 4, 2, 2, 0.5), ("outlier", 0, 1, 0, None)]


def test_copies_get_their_own_ids_and_values(spark):
    df = spark.createDataFrame([(1, 5), (2, 6)], "k long, v long")
    out = defects.inject_defects(df, {"id": F.col("k"), "v": -F.col("v")}, ["id"], [defects.CopyRule(F.col("k") == 2, 100, {"v": F.lit(0)})])
    assert sorted(map(tuple, out.collect())) == [(1, -5), (2, -6), (102, 0)]
