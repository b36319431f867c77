"""Sampling, splitting, binning and encoding (projections and filters over the table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.functions.exprs import col, seeded_hash
from tablevet.operators.stats import cumulative_counts


def sample_rows(df: DataFrame, key: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """The `n` rows with the smallest seeded hash of `key` (ties by key): the same sample
    on every run and every partitioning.  A top-k, never a full sort."""
    h = seeded_hash(col(key), seed)
    return df.withColumn("_h", h).orderBy("_h", col(key)).limit(n).drop("_h")


def split_train_test(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Add `split`: 'test' when pmod(h, 10000) < test_share·10000, else 'train'."""
    h = seeded_hash(col(key), seed)
    cut = int(round(test_share * 10000))
    return df.withColumn("split", F.when(F.pmod(h, F.lit(10000)) < cut, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, label: str, order: str, k: int = 5) -> DataFrame:
    """Add `fold`: within each class, rows numbered 1, 2, ... by `order`, fold = (n − 1) mod k.

    The running number comes from distributed cumulative counts of `order` within each
    class, so a class holding most of the table is not numbered in one task.
    """
    labelled = df.where(col(label).isNotNull())
    vc = labelled.groupBy(col(label).alias("_y"), col(order).alias("_o")).agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_counts(vc, ["_y"], "_o", "_n").select("_y", "_o", "below")
    joined = labelled.join(cum, [col(label).eqNullSafe(F.col("_y")), col(order) == F.col("_o")])
    return joined.withColumn("fold", F.pmod(F.col("below"), F.lit(k)).cast("int")).drop("_y", "_o", "below")


def encode_label(df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Code the target 0..K−1 in sorted (code point) order of its distinct values.

    Returns the table with `label_code` and `n_classes`, and the mapping (value, code).
    """
    from tablevet.operators.association import code_target
    mapping = code_target(df, target)
    k = mapping.count()
    out = (df.join(mapping.withColumnRenamed(target, "_t"), col(target) == F.col("_t"), "left")
             .drop("_t").withColumnRenamed("code", "label_code")
             .withColumn("n_classes", F.lit(k).cast("int")))
    return out, mapping


def encode_ordinal(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """(column, value, code, first_id): codes from 0 in order of first appearance.

    Appearance order is ascending `order`; first_id is the smallest `order` holding the
    value.  Codes come from cumulative counts of first appearances within each column.
    """
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, value string, code int, first_id bigint")
    vals = df.select(col(order).alias("_o"), *[col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_s{i}").alias("value")) for i, c in enumerate(columns)]
    long = vals.select("_o", F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    first = long.groupBy("column", "value").agg(F.min("_o").alias("first_id"))
    # Distinct values never share a first id within a column unless one row holds both,
    # which cannot happen; count first appearances strictly before each one.
    firsts = first.groupBy("column", F.col("first_id").alias("_f")).agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_counts(firsts, ["column"], "_f", "_n").select(F.col("column").alias("_c"), "_f", "below")
    return (first.join(cum, (F.col("column") == F.col("_c")) & (F.col("first_id") == F.col("_f")))
                 .select("column", "value", F.col("below").cast("int").alias("code"),
                         F.col("first_id").cast("bigint").alias("first_id")))


def encode_one_hot(df: DataFrame, columns: Sequence[str], target: str | None = None,
                   max_categories: int = 100, pooled: str = "__other__") -> DataFrame:
    """One 0/1 column per level of each string feature, target last.

    At most `max_categories` outputs per feature: the most frequent levels (ties by
    value) and one pooled column for the rest.  Levels are chosen from value counts with
    a bounded per-column top-k; the projection itself needs no shuffle.  Columns that mix
    numbers and text are left out, as their levels have no common meaning.  Column names are
    unique regardless of case: of levels that differ only in case, later ones get a number.
    """
    from tablevet.operators.integrity import mixed_types
    from tablevet.operators.stats import value_counts
    columns = [c for c in columns if c != target]
    mixed = {r["column"] for r in mixed_types(df, columns).where("is_mixed").select("column").collect()}
    df = df.drop(*mixed)
    columns = [c for c in columns if c not in mixed]
    keep = [c for c in df.columns if c not in columns and c != target]
    if not columns:
        return df
    vc = value_counts(df, columns)
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    n_levels = {r["column"]: r["d"] for r in vc.groupBy("column").agg(F.count(F.lit(1)).alias("d")).collect()}
    limit = max_categories - 1
    top = vc.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= max_categories).collect()
    chosen: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(top, key=lambda r: (r["column"], r["_rk"])):
        chosen[r["column"]].append((r["_rk"], r["value"]))
    exprs = [col(c) for c in keep]
    taken = {c.lower() for c in keep} | ({target.lower()} if target is not None else set())

    def unique(name: str) -> str:
        out, number = name, 2
        while out.lower() in taken:
            out, number = f"{name}_{number}", number + 1
        taken.add(out.lower())
        return out

    for c in columns:
        levels = [v for _, v in sorted(chosen[c])]
        needs_pool = n_levels.get(c, 0) > max_categories
        if needs_pool:
            levels = levels[:limit]
        x = col(c).cast("string")
        for v in levels:
            exprs.append(F.when(x == F.lit(v), 1).otherwise(0).alias(unique(f"{c}_{v}")))
        if needs_pool:
            exprs.append(F.when(x.isNotNull() & ~x.isin(levels), 1).otherwise(0).alias(unique(f"{c}_{pooled}")))
    if target is not None:
        exprs.append(col(target))
    return df.select(*exprs)


def target_mean_table(df: DataFrame, columns: Sequence[str], y: str, smoothing_mid: float = 20.0,
                      smoothing_width: float = 10.0) -> DataFrame:
    """(column, level, n, level_mean, encoded): smoothed target means per level.

    encoded = w·level_mean + (1 − w)·prior with w = 1 / (1 + exp(−(n − 20)/10)); null is
    its own level.  One grouping over all columns.
    """
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, level string, n bigint, level_mean double, encoded double")
    prior = df.agg(F.avg(col(y)).alias("p")).collect()[0]["p"]
    vals = df.select(col(y).cast("double").alias("_y"), *[col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_s{i}").alias("level")) for i, c in enumerate(columns)]
    long = vals.select("_y", F.inline(F.array(*structs)))
    g = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("level_mean"))
    w = 1 / (1 + F.exp(-(F.col("n") - smoothing_mid) / smoothing_width))
    return g.withColumn("encoded", w * F.col("level_mean") + (1 - w) * F.lit(prior))


def apply_target_mean(df: DataFrame, table: DataFrame, columns: Sequence[str], prior: float) -> DataFrame:
    """Replace each listed column by its encoded level value (unseen levels take the prior).

    One join per column against a table bounded by the column's level count.
    """
    out = df
    for c in columns:
        m = table.where(F.col("column") == c).select(F.col("level").alias("_lv"), F.col("encoded").alias("_enc"))
        out = (out.join(m, col(c).cast("string").eqNullSafe(F.col("_lv")), "left")
                  .withColumn(c, F.coalesce(F.col("_enc"), F.lit(prior)))
                  .drop("_lv", "_enc"))
    return out


def bin_equal_width(df: DataFrame, columns: Sequence[str], bins: int = 5, suffix: str = "_bin") -> tuple[DataFrame, dict]:
    """Equal-width, right-closed bins over [min, max]; the minimum falls in bin 0.

    bin = number of inner edges strictly below the value; a constant column is all bin 0.
    Returns the table with `<column><suffix>` and the edges per column.
    """
    columns = list(columns)
    r = df.agg(*[F.min(col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(columns)],
               *[F.max(col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(columns)]).collect()[0]
    out = df
    edges = {}
    for i, c in enumerate(columns):
        lo, hi = r[f"_lo{i}"], r[f"_hi{i}"]
        x = col(c).cast("double")
        if lo is None:
            b = F.lit(None).cast("int")
            edges[c] = []
        elif hi == lo:
            b = F.when(x.isNotNull(), F.lit(0))
            edges[c] = [lo, hi]
        else:
            inner = [lo + k * (hi - lo) / bins for k in range(1, bins)]
            b = F.when(x.isNotNull(), sum((F.when(x > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0)))
            edges[c] = [lo] + inner + [hi]
        out = out.withColumn(c + suffix, b.cast("int"))
    return out, edges


def upsample_rare_classes(df: DataFrame, label: str, order: str, min_rows: int = 5) -> DataFrame:
    """Keep every row (copy_no 0) and add copies so each class reaches `min_rows`.

    Copies cycle through the class's rows in ascending `order`; copy_no counts copies per
    source row.  Only classes under `min_rows` are touched, so the copied rows are bounded
    by `min_rows` times the class count.  Adds n_rare_classes.
    """
    counts = (df.where(col(label).isNotNull()).groupBy(col(label).alias("_y"))
                .agg(F.count(F.lit(1)).alias("_r")))
    rare = counts.where(F.col("_r") < min_rows)
    n_rare = rare.count()
    rare_rows = df.join(F.broadcast(rare), col(label) == F.col("_y"))
    w = Window.partitionBy("_y").orderBy(col(order))
    # Rows of rare classes: fewer than min_rows per class by construction.
    numbered = rare_rows.withColumn("_pos", F.row_number().over(w) - 1)
    # Copy t (0-based) goes to source position t mod r and is that source's copy number
    # t div r + 1.
    copies = (numbered.withColumn("_t", F.explode(F.sequence(F.lit(0), F.lit(min_rows - 1))))
                      .where((F.col("_t") < F.lit(min_rows) - F.col("_r")) & (F.pmod(F.col("_t"), F.col("_r")) == F.col("_pos")))
                      .withColumn("copy_no", (F.floor(F.col("_t") / F.col("_r")) + 1).cast("int"))
                      .drop("_y", "_r", "_pos", "_t"))
    originals = df.withColumn("copy_no", F.lit(0))
    return originals.unionByName(copies).withColumn("n_rare_classes", F.lit(n_rare).cast("int"))


def mode_values(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value per column (ties to the smallest), as typed values.

    One value-count grouping per column type; only one row per column reaches the driver.
    """
    out = {}
    columns = list(columns)
    if not columns:
        return out
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    by_type: dict[str, list[str]] = {}
    for c in columns:
        by_type.setdefault(dtypes[c].simpleString(), []).append(c)
    for tname, cols in by_type.items():
        structs = [F.struct(F.lit(c).alias("column"), col(c).alias("v")) for c in cols]
        long = df.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())
        if isinstance(dtypes[cols[0]], (T.FloatType, T.DoubleType)):
            long = long.where(~F.isnan("v"))
        vc = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("v"))
        for r in vc.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).collect():
            out[r["column"]] = r["v"]
    return out


def basic_clean(df: DataFrame, max_null_share: float = 0.8, exclude: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose null share is `max_null_share` or more; fill every other null
    with the column's most frequent value (smallest on ties).  Types are kept."""
    n = df.count()
    if n == 0:
        return df
    nulls = df.agg(*[F.count_if(col(c).isNull() | (F.isnan(col(c)) if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else F.lit(False))).alias(f"_{i}")
                     for i, c in enumerate(df.columns)]).collect()[0]
    keep = [c for i, c in enumerate(df.columns) if c in exclude or nulls[f"_{i}"] / n < max_null_share]
    need = [c for i, c in enumerate(df.columns) if c in keep and c not in exclude and nulls[f"_{i}"] > 0]
    modes = mode_values(df, need)
    exprs = []
    for c in keep:
        if c in modes:
            exprs.append(F.coalesce(F.nanvl(col(c), F.lit(None)) if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else col(c),
                                    F.lit(modes[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            exprs.append(col(c))
    return df.select(*exprs)
