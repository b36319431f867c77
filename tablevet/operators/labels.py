"""Label purity and bias (checks 5, 6, 7 and 16)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablevet.functions.exprs import col, round_half_even
from tablevet.operators.stats import cumulative_counts


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """(label, n, share, ratio, is_severe, is_warning, is_skewed) over non-null labels.

    ratio = smallest / largest class count (4 places); severe at ratio ≤ 0.01, warning at
    round(100·ratio) ≤ 10, skewed when any share is below 0.1 or above 0.9.
    """
    counts = (df.where(col(target).isNotNull())
                .groupBy(col(target).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy()
    # The window spans one row per class: bounded by the class count.
    out = (counts.withColumn("_t", F.sum("n").over(w)).withColumn("_mn", F.min("n").over(w))
                 .withColumn("_mx", F.max("n").over(w))
                 .withColumn("share", F.col("n") / F.col("_t"))
                 .withColumn("_r", F.col("_mn") / F.col("_mx"))
                 .withColumn("_skew", F.max(((F.col("share") < 0.1) | (F.col("share") > 0.9)).cast("int")).over(w)))
    return out.select(
        "label", "n", "share", round_half_even(F.col("_r"), 4).alias("ratio"),
        (F.col("_r") <= 0.01).alias("is_severe"),
        (F.bround(F.col("_r") * 100, 0) <= 10).alias("is_warning"),
        (F.col("_skew") == 1).alias("is_skewed"))


def conflicting_labels(df: DataFrame, features: Sequence[str], target: str, order_col: str) -> DataFrame:
    """Groups of rows with equal features (nulls equal) holding more than one label.

    One row per group: the feature values, first_id (smallest `order_col`), n_rows,
    labels (sorted distinct labels) and pct_total, the share of labelled rows in conflict.
    The label set of a group is gathered from its distinct labels only, which is bounded
    by the class count.
    """
    labelled = df.where(col(target).isNotNull())
    keys = [col(c) for c in features]
    per_label = labelled.groupBy(*keys, col(target).alias("_y")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(col(order_col)).alias("_first"))
    groups = (per_label.groupBy(*keys)
              .agg(F.sum("_n").alias("n_rows"), F.min("_first").alias("first_id"),
                   F.array_sort(F.collect_list(F.col("_y").cast("string"))).alias("labels"))
              .where(F.size("labels") > 1))
    groups = groups.persist()
    n_labelled = labelled.count()
    total = groups.agg(F.sum("n_rows").alias("s")).collect()[0]["s"] or 0
    pct = 100.0 * total / n_labelled if n_labelled else 0.0
    return (groups.withColumn("pct_total", F.bround(F.lit(pct), 2))
                  .withColumn("n_rows", F.col("n_rows").cast("bigint")))


def conflict_rows(df: DataFrame, features: Sequence[str], target: str, order_col: str) -> DataFrame:
    """(order_col, first_id) of every labelled row that belongs to a conflicting group."""
    labelled = df.where(col(target).isNotNull())
    rk = [f"_k{i}" for i in range(len(features))]
    per_label = labelled.groupBy(*[col(c).alias(r) for c, r in zip(features, rk)], col(target).alias("_y")) \
        .agg(F.min(col(order_col)).alias("_f"))
    groups = (per_label.groupBy(*rk).agg(F.count(F.lit(1)).alias("_k"), F.min("_f").alias("first_id"))
              .where(F.col("_k") > 1).drop("_k"))
    return (labelled.join(groups, [col(c).eqNullSafe(F.col(r)) for c, r in zip(features, rk)], "inner")
                    .select(col(order_col), F.col("first_id")))


def subgroup_label_counts(df: DataFrame, sensitive: Sequence[str], target: str) -> DataFrame:
    """(subgroup, label, n, subgroup_total) over the full product of observed values.

    Sensitive values must already be binned or categorical.  Rows with a null in a
    sensitive feature or the label are left out.  Empty combinations appear with n = 0.
    Combinations are numbered, and each number is decoded into one value per column.
    """
    cols = list(sensitive) + [target]
    keys = [f"_c{i}" for i in range(len(cols))]
    counts = (df.select(*[col(c).cast("string").alias(k) for c, k in zip(cols, keys)]).dropna()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).persist())
    levels = counts.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column"), F.col(k).alias("value"))
                                              for i, k in enumerate(keys)]))).distinct()
    numbered = cumulative_counts(levels.withColumn("one", F.lit(1)), ["column"], "value", "one")
    sizes = {r["column"]: r["n"] for r in levels.groupBy("column").agg(F.count("*").alias("n")).collect()}
    full = df.sparkSession.range(math.prod(sizes.get(i, 0) for i in range(len(cols))))
    step = 1
    for i, k in enumerate(keys):
        values = numbered.where(F.col("column") == i).select(F.col("below").alias(f"_at{i}"), F.col("value").alias(k))
        full = full.withColumn(f"_at{i}", F.expr(f"id div {step} % {sizes.get(i, 1)}")).join(values, f"_at{i}")
        step *= sizes.get(i, 1)
    full = full.join(counts, keys, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy(*keys[:-1])).cast("bigint")
    return full.select(F.concat_ws(", ", *keys[:-1]).alias("subgroup"), F.col(keys[-1]).alias("label"), "n",
                       total.alias("subgroup_total"))


def label_issues(probs: DataFrame, id_col: str, label_col: str = "label", probs_col: str = "probs") -> DataFrame:
    """Confident learning over out-of-fold probabilities.

    Input rows: id, given label code, probability vector (position = class code).
    Output: (id, label, predicted, label_quality, is_label_issue).  t_j is the mean p_j
    over rows given j; a row's confident class is its most probable class among those
    with p_j ≥ t_j.  The confident joint is rescaled to the given class sizes and
    rounded; for each off-diagonal (i, j) that many rows given i with the largest
    p_j − p_i are flagged, never a row whose top class is i.
    """
    base = probs.select(col(id_col).alias("_id"), F.col(label_col).cast("int").alias("i"),
                        F.col(probs_col).alias("p")).where(F.col("i").isNotNull())
    k = base.select(F.max(F.size("p")).alias("k")).collect()[0]["k"] or 0
    spark = probs.sparkSession
    # Class thresholds: the mean probability of class j over rows given j (bounded by K).
    t_rows = base.groupBy("i").agg(F.avg(F.element_at("p", F.col("i") + 1)).alias("t")).collect()
    thresholds = [None] * k
    for r in t_rows:
        if 0 <= r["i"] < k:
            thresholds[r["i"]] = r["t"]
    t_arr = F.array(*[F.lit(float(t) if t is not None else float("inf")) for t in thresholds])
    idx = F.sequence(F.lit(0), F.lit(k - 1))
    # Top class (ties to the smaller code) and confident class.
    keyed = F.transform(idx, lambda j: F.struct((-F.element_at("p", j + 1)).alias("neg"), j.alias("j")))
    top = F.array_min(keyed)["j"]
    conf_keys = F.filter(keyed, lambda s: -s["neg"] >= F.element_at(t_arr, s["j"] + 1))
    confident = F.when(F.size(conf_keys) > 0, F.array_min(conf_keys)["j"])
    rows = (base.withColumn("top", top).withColumn("conf", confident)
                .withColumn("p_i", F.element_at("p", F.col("i") + 1)).persist())
    n_i = rows.groupBy("i").agg(F.count(F.lit(1)).alias("n_i"))
    joint = rows.where(F.col("conf").isNotNull()).groupBy("i", "conf").agg(F.count(F.lit(1)).alias("c"))
    row_tot = joint.groupBy("i").agg(F.sum("c").alias("ct"))
    cal = (joint.join(row_tot, "i").join(n_i, "i")
                .withColumn("m", F.bround(F.col("c") / F.col("ct") * F.col("n_i"), 0).cast("bigint"))
                .where((F.col("i") != F.col("conf")) & (F.col("m") > 0))
                .select("i", F.col("conf").alias("j"), "m"))
    # Candidate rows for each off-diagonal cell: rows given i whose top class is not i,
    # ranked by margin p_j − p_i (largest first, ties by id).  The rank is read off
    # distributed cumulative counts of the margins, so a class holding most of the table
    # is not ranked in one task; only rows tied on one margin value share a window.
    cand = (rows.where(F.col("top") != F.col("i")).join(F.broadcast(cal), "i")
                .withColumn("neg_margin", F.col("p_i") - F.element_at("p", F.col("j") + 1))
                .select("_id", "i", "j", "m", "neg_margin"))
    vc = cand.groupBy("i", "j", "neg_margin").agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_counts(vc, ["i", "j"], "neg_margin", "n").select("i", "j", "neg_margin", "below", "n")
    within = Window.partitionBy("i", "j", "neg_margin").orderBy("_id")
    ranked = (cand.join(cum, ["i", "j", "neg_margin"])
                  .where(F.col("below") < F.col("m"))
                  .withColumn("_rk", F.when(F.col("below") + F.col("n") <= F.col("m"), F.lit(0))
                              .otherwise(F.row_number().over(within)))
                  .where(F.col("below") + F.col("_rk") <= F.col("m")))
    flagged = ranked.select("_id").distinct().withColumn("is_label_issue", F.lit(True))
    return (rows.join(flagged, "_id", "left")
                .select(F.col("_id").alias(id_col), F.col("i").alias("label"), F.col("top").alias("predicted"),
                        F.col("p_i").alias("label_quality"),
                        F.coalesce("is_label_issue", F.lit(False)).alias("is_label_issue")))
