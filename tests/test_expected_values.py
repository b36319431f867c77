"""Expected values of column types, profiles, models, findings and scores.

All rows are made up here; the jobs at the end read the stored tables.
"""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tablevet.dataset import Dataset
from tablevet.jobs import prepare
from tablevet.operators import association, inference


def test_column_types(spark):
    columns = {
        "key": (lambda i: i + 1, "not-generalizable"), "flag": (lambda i: "yes" if i % 3 else "No", "boolean"),
        "age": (lambda i: i % 30 + 18, "numeric"), "level": (lambda i: i % 3, "categorical"),
        "price": (lambda i: f"{i / 2}", "numeric"), "day": (lambda i: f"2024-01-{i % 28 + 1:02d}", "datetime"),
        "link": (lambda i: f"https://example.org/{i}", "url"), "note": (lambda i: f"a note with number {i}", "sentence"),
        "colour": (lambda i: "red blue green".split()[i % 3], "categorical"), "code": (lambda i: f"k{i}x", "not-generalizable"),
        "one": (lambda i: "same", "not-generalizable"),
    }
    df = spark.createDataFrame([tuple(make(i) for make, _ in columns.values()) for i in range(40)], list(columns))
    found = inference.infer_feature_types(df, {"one": "sentence"})
    assert found == {c: (t, "inferred") for c, (_, t) in columns.items()} | {"one": ("sentence", "choice")}


def test_association_matrix_picks_the_measure_by_type(spark):
    rows = [(x, -x ** 3, "low" if x < 4 else "high", "l" if x < 4 else "h") for x in range(10)]
    df = spark.createDataFrame(rows, "x long, y long, c string, d string")
    found = association.association_matrix(df, ["x", "y"], ["c", "d"])
    x, y = np.arange(10.0), -np.arange(10.0) ** 3

    def eta(v):
        return np.sqrt(sum(len(g) * (g.mean() - v.mean()) ** 2 for g in (v[:4], v[4:])) / ((v - v.mean()) ** 2).sum())

    want = {("x", "y"): ("spearman", -1), ("c", "d"): ("theils_u", 1), ("x", "c"): ("eta", eta(x)), ("x", "d"): ("eta", eta(x)),
            ("y", "c"): ("eta", eta(y)), ("y", "d"): ("eta", eta(y))}
    got = {(r.column_a, r.column_b): (r.method, r.value) for r in found.collect()}
    assert {k: m for k, (m, _) in got.items()} == {k: m for k, (m, _) in want.items()}
    assert [got[k][1] for k in want] == pytest.approx([v for _, v in want.values()])
    high = {(r["column"], r.correlated_with) for r in association.high_correlation_pairs(found, 0.9).collect()}
    assert high == {("y", "x"), ("d", "c")}


@pytest.fixture(scope="module")
def separable(spark):
    """`a` decides the label and the number y, `b` is noise."""
    rows = spark.range(300).select("id", (F.col("id") * 37 % 100 / 100).alias("a"), (F.xxhash64("id") % 100 / 100).alias("b"))
    vector = array_to_vector(F.array("a", "b"))
    return rows.select("id", (F.col("a") >= 0.5).cast("double").alias("label"), (F.col("id") % 5).cast("int").alias("fold"),
                       (3 * F.col("a") + 1).alias("y"), vector.alias("features"), vector.alias("features_oh")).persist()


@pytest.fixture(scope="module")
def defective(spark):
    """100 rows: 6 empty cells, 2 repeated rows, a twin column, a constant one, a second spelling, a label conflict."""
    rows = [[i, None if i in (10, 20, 30) else float(i), "Red Blue Green".split()[i % 3], "same", "yes" if i * 7 % 10 < 5 else "no"]
            for i in range(100)]
    rows[3][2] = "red!"
    for copy, source in ((98, 0), (99, 1), (97, 2)):
        rows[copy][1:] = rows[source][1:]
    rows[97][4] = "no" if rows[2][4] == "yes" else "yes"
    df = spark.createDataFrame(rows, "id long, x double, colour string, constant string, y string").withColumn("twin", F.col("x"))
    types = {"x": "numeric", "twin": "numeric", "colour": "categorical", "y": "categorical", "constant": "not-generalizable"}
    return Dataset(df, types, "y", "id", ("id",))


def test_roles_of_stored_tables(spark, small_dir):
    found = prepare.column_roles(spark, small_dir).collect()
    roles = {(r.dataset, r["column"]): r.role for r in found}
    assert roles["census_records", "income"] == "target" and roles["census_records", "age"] == "numeric"
    assert roles["census_records", "gender"] == "categorical" and roles["tumor_cases", "class"] == "target"
