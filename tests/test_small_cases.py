"""Hand-computed cases for each operator, including threshold boundaries and odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from tablevet.dataset import Dataset
from tablevet.operators import association, completeness, encoding, integrity, outliers


def test_duplicate_rows_null_matches_only_null(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, " "), (4, "a")], "id long, v string")
    out = completeness.duplicate_rows(Dataset(df, {}, None, "id", ("id",))).collect()
    assert [(r["first_id"], r["n_duplicates"]) for r in out] == [(1, 1)]


def test_duplicate_columns_three_twins(spark):
    df = spark.createDataFrame([(1, 1, 1, 5), (2, 2, 2, 6), (None, None, None, 7)], "a long, b long, c long, d long")
    pairs = sorted(tuple(r) for r in completeness.duplicate_column_pairs(df).collect())
    assert pairs == [("a", "b"), ("a", "c"), ("b", "c")]
    assert len({p[0] for p in pairs}) == 2


def test_mixed_types_shares(spark):
    df = spark.createDataFrame([("1",), ("2.5",), ("x",), ("y",), (None,)], "v string")
    r = integrity.mixed_types(df).collect()[0]
    assert r["string_share"] == 0.5 and r["number_share"] == 0.5 and r["is_mixed"]
    assert r["string_examples"] == ["x", "y"] and r["number_examples"] == ["1", "2.5"]


def test_special_characters_share(spark):
    df = spark.createDataFrame([("?",), ("a?",), ("",), (None,)], "v string")
    r = integrity.special_characters(df).collect()
    assert [(x["token"], x["n"], x["pct_special"]) for x in r] == [("?", 1, 25.0)]


def test_bin_equal_width_right_closed(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate((0, 2, 4, 5, 10))], "id long, x double")
    out, _ = encoding.bin_equal_width(df, ["x"], 5)
    assert [r["x_bin"] for r in out.orderBy("id").collect()] == [0, 0, 1, 2, 4]


def test_spearman_with_ties(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 2.0, 4.0], [1.0, 3.0, 2.0, 4.0])), "a double, b double")
    v = association.spearman_correlation(df, ["a", "b"]).collect()[0]["value"]
    assert v == pytest.approx(0.948683, abs=1e-6)


def test_correlation_ratio(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), ("b", 4.0)], "g string, x double")
    v = association.correlation_ratio(df, [("g", "x")]).collect()[0]["value"]
    assert v == pytest.approx(0.894427, abs=1e-6)


def test_theils_u(spark):
    df = spark.createDataFrame(list(zip("aabb", "xxxy")), "a string, b string")
    v = association.theils_u(df, ["a", "b"]).collect()[0]["value"]
    assert v == pytest.approx(0.343711, abs=1e-6)


def test_outlier_probability_single_column(spark):
    rows = [(i, float(i)) for i in range(29)] + [(29, 1000.0)]
    df = spark.createDataFrame(rows, "id long, x double")
    assert outliers.neighbour_count(30) == 5
    scores = {r["id"]: r["score"] for r in outliers.outlier_scores(df, "id", ["x"]).collect()}
    assert [i for i, s in scores.items() if s > 0.8] == [29]
    assert scores[29] == pytest.approx(0.9321, abs=1e-4)


def test_basic_clean_drops_mostly_null_column(spark):
    df = spark.createDataFrame([(i, None if i < 4 else 1.0, "a" if i else None) for i in range(5)],
                               "id long, sparse double, s string")
    out = encoding.basic_clean(df)
    assert out.columns == ["id", "s"]
    assert out.where("s is null").count() == 0


def test_empty_table_and_all_null_column(spark):
    df = spark.createDataFrame([], "a long, b string")
    assert completeness.missing_values(df).count() == 2
    assert integrity.distinct_counts(df).where("n_distinct = 0").count() == 2
    nulls = spark.createDataFrame([(1, None), (2, None)], "a long, b string")
    r = {x["column"]: x["n_distinct"] for x in integrity.distinct_counts(nulls).collect()}
    assert r == {"a": 2, "b": 0}


def test_nan_beside_null_counts_once(spark):
    from tablevet.functions.exprs import nan_to_null
    df = nan_to_null(spark.createDataFrame([(float("nan"),), (None,), (1.0,), (float("inf"),)], "x double"))
    r = completeness.missing_values(df).collect()[0]
    assert r["n_missing"] == 2
    assert completeness.infinite_values(df).collect()[0]["n_infinite"] == 1


def test_odd_column_names(spark):
    df = spark.createDataFrame([(1, "x", "y"), (2, "x", "y")], "`a.b` long, `c d` string, `e``f` string")
    pairs = completeness.duplicate_column_pairs(df).collect()
    assert [(r["column"], r["duplicate_column"]) for r in pairs] == []
    assert integrity.distinct_counts(df).count() == 3
    assert integrity.special_characters(df).count() == 0


def test_non_ascii_letters_are_not_symbols(spark):
    df = spark.createDataFrame([("Ärger",), ("日本",), ("¿?",), ("😀",)], "v string")
    tokens = [r["token"] for r in integrity.special_characters(df).collect()]
    assert sorted(tokens) == ["¿?", "😀"]
