"""Typing, sampling, splitting and encoding jobs over the dataset tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.dataset import CATEGORICAL_SEMANTIC, NUMERIC_SEMANTIC
from tablevet.functions.exprs import col
from tablevet.jobs.common import DATASETS, choices_for, dataset_tables, load, load_raw
from tablevet.operators import encoding
from tablevet.operators.inference import infer_feature_types, latest_choices, rejected_choices
from tablevet.operators.stats import string_columns
from tablevet.session import job_dir
from tablevet.streaming import state


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored census row once with a stable `_row_id` (file and position based),
    checkpointed so the ids do not change between actions."""
    from tablevet.sources.tables import with_row_id
    return with_row_id(load_raw(spark, tables_dir, "census_records"))


def merge_column_type_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the type log into the current type table: latest choice per existing column.

    The current table is kept in the shared folder, one per folder of tables; each call
    merges the log into its newest version and commits the next.  Rows naming unknown
    columns go to a quarantine table beside it.
    """
    tables = dataset_tables(spark, tables_dir)
    log = load_raw(spark, tables_dir, "column_types")
    out = job_dir(spark, f"column-types-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}")
    versions = state.committed_versions(spark, f"{out}/current")
    following = versions[-1][0] + 1 if versions else 0
    state.commit(rejected_choices(log, tables), f"{out}/quarantine", following)
    current = state.latest(spark, f"{out}/current")
    merged = latest_choices(log if current is None else log.unionByName(current, allowMissingColumns=True), tables)
    state.commit(merged, f"{out}/current", following)
    return state.latest(spark, f"{out}/current")


def infer_feature_types_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic type of every column of the five dataset tables, choices winning."""
    rows = []
    for name in DATASETS:
        df = load(spark, tables_dir, name)
        chosen, _ = choices_for(spark, tables_dir, name, df)
        for c, (t, src) in infer_feature_types(df, chosen).items():
            rows.append((name, c, t, src))
    return spark.createDataFrame(rows, "dataset string, column string, semantic_type string, source string")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each column (target, categorical, numeric, other) and the task per dataset."""
    rows = []
    for name in DATASETS:
        df = load(spark, tables_dir, name)
        chosen, target = choices_for(spark, tables_dir, name, df)
        types = {c: t for c, (t, _) in infer_feature_types(df, chosen).items()}
        task = None
        if target is not None:
            t = df.select(col(target).cast("string").alias("t")).where("t is not null").distinct().limit(3).count()
            if t == 2:
                task = "binary"
            elif t > 2 and types.get(target) in CATEGORICAL_SEMANTIC:
                task = "multiclass"
            else:
                task = "regression"
        for c in df.columns:
            if c == target:
                role = "target"
            elif types[c] in CATEGORICAL_SEMANTIC:
                role = "categorical"
            elif types[c] in NUMERIC_SEMANTIC:
                role = "numeric"
            else:
                role = "other"
            rows.append((name, c, role, task))
    return spark.createDataFrame(rows, "dataset string, column string, role string, task string")


def sample_screening_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.sample_rows(load(spark, tables_dir, "screening_visits"), "visit_id", 10_000, 42)


def split_train_test_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "screening_visits")
    return encoding.split_train_test(df, "visit_id", 0.3, 42).select("visit_id", "split")


def stratified_folds_tumor(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "tumor_cases")
    return encoding.stratified_folds(df, "class", "case_id", 5).select("case_id", "class", "fold")


def basic_clean_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.basic_clean(load(spark, tables_dir, "credit_applications"))


def encode_label_tumor(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = encoding.encode_label(load(spark, tables_dir, "tumor_cases"), "class")
    return out.select("case_id", "class", F.col("label_code").cast("int").alias("label_code"), "n_classes")


def encode_ordinal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "credit_applications")
    return encoding.encode_ordinal(df, string_columns(df), "application_id")


def encode_one_hot_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "credit_applications")
    feats = [c for c in string_columns(df) if c != "class"]
    return encoding.encode_one_hot(df, feats, target="class", max_categories=100)


def encode_target_mean_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "credit_applications").where(col("class").isNotNull())
    df = df.withColumn("_y", F.when(col("class") == "good", 1.0).when(col("class") == "bad", 0.0))
    feats = [c for c in string_columns(df) if c != "class"]
    return encoding.target_mean_table(df, feats, "_y")


def bin_equal_width_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "screening_visits")
    out, _ = encoding.bin_equal_width(df, ["age", "bmi"], 5)
    return out.select("visit_id", "age_bin", "bmi_bin")


def upsample_rare_tumor_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "tumor_cases")
    return encoding.upsample_rare_classes(df, "class", "case_id", 5)
