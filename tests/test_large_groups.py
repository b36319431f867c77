"""Ranks, quantiles, codes and grids that must not depend on how many distinct values a column has.

All rows are made up here.
"""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablevet.operators import association, labels, stats


def test_exact_quantiles_of_many_distinct_values(spark):
    rng = random.Random(4)
    skewed = [math.exp(rng.gauss(0, 20)) for _ in range(60_000)]
    few = [rng.choice([None, math.nan, 1, 2, 2, 7]) for _ in skewed]
    tied = [5.0 if i % 3 else float(i) for i in range(len(skewed))]
    rows = [(x, None if y is None else float(y), z, None) for x, y, z in zip(skewed, few, tied)]
    df = spark.createDataFrame(rows, "`a.b` double, few double, tied double, nothing double")
    probs = [0.0, 0.1234, 0.25, 0.5, 0.75, 0.99999, 1.0]
    found = stats.exact_quantiles(df, df.columns, probs)
    present = [y for y in few if y is not None and not math.isnan(y)]
    for name, values in (("a.b", skewed), ("few", present), ("tied", tied)):
        assert found[name] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12), name
    assert found["nothing"] == [None] * len(probs)


def test_exact_quantiles_of_few_and_infinite_values(spark):
    df = spark.createDataFrame([(3, math.inf), (None, -math.inf), (None, 1.0), (None, math.inf)], "n int, x double")
    assert stats.exact_quantiles(df, ["n", "x"], [0.0, 0.5, 1.0])["n"] == [3.0, 3.0, 3.0]
    assert stats.exact_quantiles(df, ["x"], [0.0, 1.0])["x"] == [-math.inf, math.inf]
    assert stats.exact_quantiles(df.limit(0), ["n"], [0.5]) == {"n": [None]}


def test_cumulative_counts_agree_in_one_task_and_in_ranges(spark):
    rng = random.Random(8)
    rows = [(g, f"{g}é{i:04d}", rng.randint(1, 5)) for g in "ab" for i in range(700)] + [("c", None, 2), ("c", "x", 1)]
    vc = spark.createDataFrame(rows, "g string, v string, n long")
    one = stats.cumulative_counts(vc, ["g"], "v", "n")
    cut = stats.cumulative_counts(vc, ["g"], "v", "n", window_limit=100)
    assert sorted(map(str, one.select("g", "v", "below", "total").collect())) == \
        sorted(map(str, cut.select("g", "v", "below", "total").collect()))


def test_subgroup_counts_cover_every_combination(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["f", "m", None]), rng.choice(["old", "young", "mid"]), rng.choice(["no", "yes"])) for _ in range(12)]
    df = spark.createDataFrame([*rows, ("x", "old", "no"), ("x", "old", None)], "`a.b` string, c string, y string")
    kept = [r for r in [*rows, ("x", "old", "no")] if None not in r]
    want = {(f"{a}, {c}", y, kept.count((a, c, y)), sum(r[:2] == (a, c) for r in kept))
            for a, c, y in itertools.product(*[{r[i] for r in kept} for i in range(3)])}
    found = labels.subgroup_label_counts(df, ["a.b", "c"], "y").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert labels.subgroup_label_counts(df.limit(0), ["a.b", "c"], "y").count() == 0


def test_predictive_power_with_many_classes(spark):
    df = spark.range(8000).select("id", (F.col("id") % 400).cast("string").alias("y"), (F.col("id") % 400 * 7).alias("same"),
                                  F.lit("one").alias("constant"), F.lit(None).cast("string").alias("nothing"))
    found = dict(map(tuple, association.predictive_power(df, "y", ["same", "constant", "nothing"], [], "id").collect()))
    assert found["same"] > 0.95 and found["constant"] == 0 and found["nothing"] == 0
