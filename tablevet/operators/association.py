"""Associations between columns (checks 12, 13 and target leakage).

Every pairwise measure stacks the column pairs into one long table and reduces it with
a single grouping, so the number of Spark jobs does not grow with the column count.
Rank statistics are computed on joint value counts, never by sorting the rows in one
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablevet.functions.exprs import col, seeded_hash
from tablevet.operators.stats import columns_frame, cumulative_counts

INF = float("inf")


def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    columns = list(columns)
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def _present_double(c: str):
    x = col(c).cast("double")
    return F.when(~F.isnan(x), x)


def spearman_correlation(df: DataFrame, columns: Sequence[str], pairs=None) -> DataFrame:
    """(column_a, column_b, value): Pearson correlation of average ranks per column pair.

    Each pair uses the rows where both values are present and ranks within them, ties
    averaged.  Ranks come from distributed cumulative counts of the marginal value counts,
    and the co-moment is weighted by the joint value counts.
    """
    spark = df.sparkSession
    pairs = list(pairs) if pairs is not None else _pairs(columns)
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, value double")
    used = list(dict.fromkeys(c for pair in pairs for c in pair))
    ix = {c: i for i, c in enumerate(used)}
    # Values in their own projection first, then one stacked row per pair and row.
    vals = df.select(*[_present_double(c).alias(f"_x{i}") for i, c in enumerate(used)])
    structs = [F.struct(F.lit(k).alias("pair"), F.col(f"_x{ix[a]}").alias("va"), F.col(f"_x{ix[b]}").alias("vb"))
               for k, (a, b) in enumerate(pairs)]
    long = vals.select(F.inline(F.array(*structs))).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    joint = long.groupBy("pair", "va", "vb").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        # Marginal value counts of both sides, ranked in one pass (side 0 = a, 1 = b).
        margins = (joint.select("pair", F.lit(0).alias("side"), F.col("va").alias("v"), "n")
                   .unionByName(joint.select("pair", F.lit(1).alias("side"), F.col("vb").alias("v"), "n"))
                   .groupBy("pair", "side", "v").agg(F.sum("n").alias("n")))
        ranked = cumulative_counts(margins, ["pair", "side"], "v", "n").select(
            "pair", "side", "v",
            (F.col("below") + (F.col("n") + 1) / 2.0 - (F.col("total") + 1) / 2.0).alias("r")).persist()
        ra = ranked.where("side = 0").select("pair", F.col("v").alias("va"), F.col("r").alias("r_va"))
        rb = ranked.where("side = 1").select("pair", F.col("v").alias("vb"), F.col("r").alias("r_vb"))
        j = joint.join(ra, ["pair", "va"]).join(rb, ["pair", "vb"])
        agg = j.groupBy("pair").agg(
            F.sum(F.col("n") * F.col("r_va") * F.col("r_vb")).alias("sxy"),
            F.sum(F.col("n") * F.col("r_va") * F.col("r_va")).alias("sxx"),
            F.sum(F.col("n") * F.col("r_vb") * F.col("r_vb")).alias("syy"),
            F.sum("n").alias("w"))
        value = F.when((F.col("w") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                       F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
        res = agg.select("pair", F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)).alias("value")).collect()
    finally:
        joint.unpersist()
    got = {r["pair"]: r["value"] for r in res}
    rows = [(a, b, got.get(k)) for k, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "column_a string, column_b string, value double")


def correlation_ratio(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(categorical, numeric, value): η = sqrt(between-group SS / total SS) per pair.

    Rows where both values are present and the number is finite.  The table is stacked
    once per categorical column (not per pair); one grouping gives count, mean and
    variance of every numeric column per level, and the total is their exact
    decomposition.
    """
    spark = df.sparkSession
    pairs = list(pairs)
    if not pairs:
        return spark.createDataFrame([], "categorical string, numeric string, value double")
    cats = list(dict.fromkeys(c for c, _ in pairs))
    nums = list(dict.fromkeys(x for _, x in pairs))

    def fin(x):
        v = col(x).cast("double")
        return F.when(~F.isnan(v) & ~v.isin(INF, -INF), v)

    base = df.select(*[col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cats)],
                     *[fin(x).alias(f"x{j}") for j, x in enumerate(nums)])
    structs = [F.struct(F.lit(i).alias("ci"), F.col(f"c{i}").alias("g")) for i in range(len(cats))]
    long = base.select(*[f"x{j}" for j in range(len(nums))], F.inline(F.array(*structs))) \
        .where(F.col("g").isNotNull())
    aggs = []
    for j in range(len(nums)):
        aggs += [F.count(f"x{j}").alias(f"n{j}"), F.avg(f"x{j}").alias(f"m{j}"), F.var_pop(f"x{j}").alias(f"v{j}")]
    groups = long.groupBy("ci", "g").agg(*aggs)
    stacked = groups.select("ci", F.inline(F.array(*[
        F.struct(F.lit(j).alias("xi"), F.col(f"n{j}").alias("n"), F.col(f"m{j}").alias("m"), F.col(f"v{j}").alias("v"))
        for j in range(len(nums))]))).where(F.col("n") > 0)
    tot = stacked.groupBy("ci", "xi").agg((F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mu"))
    ss = stacked.join(tot, ["ci", "xi"]).groupBy("ci", "xi").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("mu")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"))
    value = F.when(F.col("ssb") + F.col("ssw") > 0,
                   F.least(F.sqrt(F.col("ssb") / (F.col("ssb") + F.col("ssw"))), F.lit(1.0)))
    got = {(cats[r["ci"]], nums[r["xi"]]): r["value"] for r in ss.select("ci", "xi", value.alias("value")).collect()}
    rows = [(c, x, got.get((c, x))) for c, x in pairs]
    return spark.createDataFrame(rows, "categorical string, numeric string, value double")


def theils_u(df: DataFrame, columns: Sequence[str], pairs=None) -> DataFrame:
    """(column_a, column_b, value): symmetric uncertainty 2·I(A;B) / (H(A) + H(B)).

    One contingency grouping over all pairs; entropies from empirical frequencies.
    """
    spark = df.sparkSession
    pairs = list(pairs) if pairs is not None else _pairs(columns)
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, value double")
    used = list(dict.fromkeys(c for pair in pairs for c in pair))
    ix = {c: i for i, c in enumerate(used)}
    vals = df.select(*[col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(used)])
    structs = [F.struct(F.lit(k).alias("pair"), F.col(f"_s{ix[a]}").alias("a"), F.col(f"_s{ix[b]}").alias("b"))
               for k, (a, b) in enumerate(pairs)]
    long = vals.select(F.inline(F.array(*structs))).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    joint = long.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        def plogp(n, total):
            p = n / total
            return -p * F.log(p)
        tot = joint.groupBy("pair").agg(F.sum("n").alias("t"))
        ha = (joint.groupBy("pair", "a").agg(F.sum("n").alias("n")).join(tot, "pair")
                   .groupBy("pair").agg(F.sum(plogp(F.col("n"), F.col("t"))).alias("ha")))
        hb = (joint.groupBy("pair", "b").agg(F.sum("n").alias("n")).join(tot, "pair")
                   .groupBy("pair").agg(F.sum(plogp(F.col("n"), F.col("t"))).alias("hb")))
        hab = joint.join(tot, "pair").groupBy("pair").agg(F.sum(plogp(F.col("n"), F.col("t"))).alias("hab"))
        h = ha.join(hb, "pair").join(hab, "pair")
        value = F.when(F.col("ha") + F.col("hb") > 0,
                       F.least(F.greatest(2 * (F.col("ha") + F.col("hb") - F.col("hab")) / (F.col("ha") + F.col("hb")),
                                          F.lit(0.0)), F.lit(1.0)))
        got = {r["pair"]: r["value"] for r in h.select("pair", value.alias("value")).collect()}
    finally:
        joint.unpersist()
    rows = [(a, b, got.get(k)) for k, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "column_a string, column_b string, value double")


def association_matrix(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(column_a, column_b, method, value) for every feature pair, in table order.

    numeric × numeric → 'spearman', categorical × numeric → 'eta',
    categorical × categorical → 'theils_u'.
    """
    spark = df.sparkSession
    numeric, categorical = set(numeric), set(categorical)
    feats = [c for c in df.columns if c in numeric or c in categorical]
    nn, cn, cc = [], [], []
    for a, b in _pairs(feats):
        if a in numeric and b in numeric:
            nn.append((a, b))
        elif a in categorical and b in categorical:
            cc.append((a, b))
        else:
            cn.append((a, b))
    parts = []
    if nn:
        parts.append(spearman_correlation(df, [], nn).withColumn("method", F.lit("spearman")))
    if cc:
        parts.append(theils_u(df, [], cc).withColumn("method", F.lit("theils_u")))
    if cn:
        eta_pairs = [(a, b) if a in categorical else (b, a) for a, b in cn]
        eta = correlation_ratio(df, eta_pairs)
        order = spark.createDataFrame([(c, x, a, b) for (c, x), (a, b) in zip(eta_pairs, cn)],
                                      "categorical string, numeric string, column_a string, column_b string")
        parts.append(eta.join(order, ["categorical", "numeric"])
                        .select("column_a", "column_b", "value").withColumn("method", F.lit("eta")))
    if not parts:
        return spark.createDataFrame([], "column_a string, column_b string, method string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pos = {c: i for i, c in enumerate(df.columns)}
    ordered = spark.createDataFrame([(a, b, pos[a], pos[b]) for a, b in _pairs(feats)],
                                    "column_a string, column_b string, pos_a int, pos_b int")
    return out.join(ordered, ["column_a", "column_b"]).select("column_a", "column_b", "method", "value",
                                                              "pos_a", "pos_b")


def high_correlation_pairs(assoc: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(column, correlated_with, method, value): pairs above `threshold` in absolute value;
    the later column of each pair is the one flagged."""
    return assoc.where(F.abs("value") > threshold).select(
        F.col("column_b").alias("column"), F.col("column_a").alias("correlated_with"), "method", "value")


def code_target(df: DataFrame, target: str) -> DataFrame:
    """(target value, code): distinct non-null target values coded 0..K−1 by code-point order."""
    distinct = df.select(col(target)).where(col(target).isNotNull()).distinct()
    one = distinct.select(F.lit(0).alias("_all"), col(target).alias("_t"), F.lit(1).alias("_n"))
    return cumulative_counts(one, ["_all"], "_t", "_n").select(F.col("_t").alias(target), F.col("below").cast("int").alias("code"))


def target_leakage(df: DataFrame, target: str, features: Sequence[str], threshold: float = 0.9,
                   coded: bool = True) -> DataFrame:
    """(column, abs_corr, is_leak): absolute Pearson correlation of each numeric feature
    with the (coded) target; a leak above `threshold`."""
    spark = df.sparkSession
    features = list(features)
    if not features:
        return spark.createDataFrame([], "column string, abs_corr double, is_leak boolean")
    if coded:
        codes = code_target(df, target)
        base = df.join(codes, target).withColumn("_y", F.col("code").cast("double"))
    else:
        base = df.withColumn("_y", col(target).cast("double"))
    def fin(c):
        v = col(c).cast("double")
        return F.when(~F.isnan(v) & ~v.isin(INF, -INF), v)

    vals = base.select("_y", *[fin(c).alias(f"_x{k}") for k, c in enumerate(features)])
    structs = [F.struct(F.lit(k).alias("k"), F.col(f"_x{k}").alias("x"), F.col("_y").alias("y"))
               for k in range(len(features))]
    long = vals.select(F.inline(F.array(*structs))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("k").agg(F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
                                F.regr_sxy("y", "x").alias("sxy"))
    value = F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                   F.least(F.abs(F.col("sxy")) / F.sqrt(F.col("sxx") * F.col("syy")), F.lit(1.0)))
    got = {r["k"]: r["v"] for r in agg.select("k", value.alias("v")).collect()}
    rows = [(c, got.get(k), (got.get(k) is not None and got.get(k) > threshold)) for k, c in enumerate(features)]
    return spark.createDataFrame(rows, "column string, abs_corr double, is_leak boolean")


def predictive_power(df: DataFrame, target: str, categorical: Sequence[str], numeric: Sequence[str],
                     order_col: str | None = None, folds: int = 4, bins: int = 32, seed: int = 42) -> DataFrame:
    """(column, score): how well each feature alone predicts the class label, 0 to 1.

    A one-feature decision rule written as aggregates: each bucket of the feature (its
    levels, or up to `bins` quantile bins for numbers) predicts the majority label of
    the other folds.  score = max(0, (F1 − base) / (1 − base)) with class-weighted F1;
    base is the better of always predicting the majority class and Σ p².
    """
    spark = df.sparkSession
    feats = [c for c in df.columns if c in set(categorical) | set(numeric) and c != target]
    if not feats:
        return spark.createDataFrame([], "column string, score double")
    numeric = [c for c in feats if c in set(numeric)]
    edges = {}
    if numeric:
        qs = [i / bins for i in range(1, bins)]
        row = df.agg(*[F.percentile_approx(_present_double(c), qs, 10000).alias(f"_q{i}")
                       for i, c in enumerate(numeric)]).collect()[0]
        for i, c in enumerate(numeric):
            edges[c] = sorted(set(row[f"_q{i}"] or []))
    key = col(order_col) if order_col else F.xxhash64(*[col(c) for c in df.columns])
    num_feats = [c for c in feats if c in edges]
    base = df.where(col(target).isNotNull()).select(
        *[col(c) for c in feats if c not in edges],
        *[F.coalesce(_present_double(c), F.lit(float("nan"))).alias(f"_x{i}") for i, c in enumerate(num_feats)],
        col(target).cast("string").alias("_y"),
        F.pmod(seeded_hash(key, seed), F.lit(folds)).cast("int").alias("_fold"))
    if num_feats:
        # Quantile bins by binary search over the edges (Bucketizer, on the JVM);
        # missing values fall into the extra NaN bucket and are dropped below.
        from pyspark.ml.feature import Bucketizer
        splits = [[float("-inf")] + [float(v) for v in edges[c]] + [float("inf")] for c in num_feats]
        base = Bucketizer(splitsArray=splits, inputCols=[f"_x{i}" for i in range(len(num_feats))],
                          outputCols=[f"_b{i}" for i in range(len(num_feats))], handleInvalid="keep").transform(base)
    structs = []
    for c in feats:
        if c in edges:
            i = num_feats.index(c)
            bucket = F.when(~F.isnan(F.col(f"_x{i}")), F.col(f"_b{i}").cast("bigint"))
        else:
            # Levels are grouped by a 64-bit hash of their text, so long free-text
            # values are never shuffled as keys.
            bucket = F.when(col(c).isNotNull(), F.xxhash64(col(c).cast("string")))
        structs.append(bucket)
    buckets = base.select("_y", "_fold", *[b.alias(f"_k{i}") for i, b in enumerate(structs)])
    long = buckets.select("_y", "_fold", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_k{i}").alias("bucket")) for i, c in enumerate(feats)]))) \
        .where(F.col("bucket").isNotNull())
    # How often each fold holds a label in a bucket; a fold is predicted from the others' counts.
    cells = long.groupBy("column", "bucket", "_y").agg(
        *[F.count_if(F.col("_fold") == f).alias(f"n{f}") for f in range(folds)])
    held = [F.col(f"n{f}") for f in range(folds)]

    def majority(f):
        """The commonest label outside fold f, the smallest among equals."""
        return F.min(F.struct((held[f] - sum(held, F.lit(0))).alias("minus_n"), "_y"))

    of_bucket = Window.partitionBy("column", "bucket")
    overall = (cells.groupBy("column", "_y").agg(*[F.sum(n).alias(f"n{f}") for f, n in enumerate(held)])
               .groupBy("column").agg(*[majority(f)["_y"].alias(f"all{f}") for f in range(folds)]))
    guesses = (cells.select("*", *[majority(f).over(of_bucket).alias(f"best{f}") for f in range(folds)])
               .join(F.broadcast(overall), "column"))  # one row per feature
    guess = [F.when(F.col(f"best{f}.minus_n") < 0, F.col(f"best{f}._y")).otherwise(F.col(f"all{f}")) for f in range(folds)]
    outcomes = (guesses.select("column", "_y", *held, *[g.alias(f"guess{f}") for f, g in enumerate(guess)])
                .select("column", "_y", F.inline(F.array(*[F.struct(F.col(f"guess{f}").alias("guess"), n.alias("n"))
                                                           for f, n in enumerate(held)])))
                .where("n > 0").groupBy("column", "_y", "guess").agg(F.sum("n").alias("n")))
    hit = F.when(F.col("_y") == F.col("guess"), F.col("n")).otherwise(0)
    classes = outcomes.select("column", F.inline(F.array(
        F.struct(F.col("_y").alias("label"), F.col("n").alias("given"), F.lit(0).alias("guessed"), hit.alias("hits")),
        F.struct(F.col("guess").alias("label"), F.lit(0).alias("given"), F.col("n").alias("guessed"), F.lit(0).alias("hits"))))) \
        .groupBy("column", "label").agg(*[F.sum(c).alias(c) for c in ("given", "guessed", "hits")])
    sums = classes.groupBy("column").agg(
        F.sum("given").alias("n"), F.max("given").alias("most"), F.sum(F.col("given").cast("double") ** 2).alias("squares"),
        F.sum(F.col("given") * 2 * F.col("hits") / (F.col("given") + F.col("guessed"))).alias("f1"))
    share = F.col("most") / F.col("n")
    f1 = F.col("f1") / F.col("n")
    base_f1 = F.greatest(share * 2 * share / (1 + share), F.col("squares") / F.col("n") ** 2)
    score = F.when(base_f1 < 1, F.round(F.greatest((f1 - base_f1) / (1 - base_f1), F.lit(0.0)), 3)).otherwise(0.0)
    scores = sums.select("column", score.alias("score"))
    return (columns_frame(spark, feats).join(scores, "column", "left")
            .select("column", F.coalesce("score", F.lit(0.0)).alias("score")))
