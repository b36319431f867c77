"""Single-check jobs over the dataset tables of a folder.

Each function takes a SparkSession and the folder holding the tables and returns the
check's result as a DataFrame in the library's documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.dataset import CATEGORICAL_SEMANTIC, NUMERIC_SEMANTIC, Dataset
from tablevet.functions.exprs import col, round_half_even
from tablevet.jobs.common import load, load_raw, physical_types, typed_dataset
from tablevet.operators import association, completeness, integrity, labels, outliers, profile
from tablevet.operators.encoding import basic_clean
from tablevet.operators.stats import string_columns
from tablevet.plans.assessment import assessment_features

SCREENING_FEATURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
                      "pedigree", "age"]


def census(spark: SparkSession, tables_dir: str) -> Dataset:
    """census_records with its chosen types, target income; replays and arrival time are
    left out of row keys."""
    return typed_dataset(spark, tables_dir, "census_records", ignore=("record_id", "loaded_at"), infer_rest=True)


def credit(spark: SparkSession, tables_dir: str) -> Dataset:
    """credit_applications typed by physical type, target class."""
    df = load(spark, tables_dir, "credit_applications")
    ids = ("application_id", "submitted_at")
    return Dataset(df, physical_types(df, ids), "class", "application_id", ids)


def load_census_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """census_records as stored, NaN turned into null."""
    return load(spark, tables_dir, "census_records")


def missing_values_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.missing_values(load(spark, tables_dir, "census_records"))


def missing_overall_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.missing_overall(load(spark, tables_dir, "census_records"))


def infinite_values_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.infinite_values(load(spark, tables_dir, "census_records"))


def distinct_counts_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.distinct_counts(load(spark, tables_dir, "census_records")).drop("col_pos")


def approx_distinct_counts_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.approx_distinct_counts(load(spark, tables_dir, "census_records")).drop("col_pos")


def duplicate_rows_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(load(spark, tables_dir, "census_records"), {}, "income", "record_id", ("record_id", "loaded_at"))
    return completeness.duplicate_rows(ds).select("first_record_id", "n_rows", "n_duplicates", "income",
                                                  "collected_at", *[c for c in ds.key_columns()
                                                                    if c not in ("income", "collected_at")])


def duplicate_columns_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.duplicate_column_pairs(load_raw(spark, tables_dir, "census_records"))


def mixed_types_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.mixed_types(load(spark, tables_dir, "census_records")).drop("col_pos")


def special_characters_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.special_characters(load(spark, tables_dir, "census_records")).drop("col_pos")


def string_mismatch_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    strings = set(string_columns(ds.df))
    return integrity.string_mismatch(ds.df, [c for c in ds.categorical_columns() if c in strings]).drop("col_pos")


def column_profile_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(load(spark, tables_dir, "credit_applications")).drop("col_pos")


def id_and_constant_columns_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.id_and_constant_columns(load(spark, tables_dir, "census_records")).drop("col_pos")


def rare_categories_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    return profile.rare_categories(ds.df, ds.categorical_columns())


def high_cardinality_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    return profile.high_cardinality(ds.df, ds.categorical_columns()).drop("col_pos")


def iqr_outliers_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.iqr_outliers(load(spark, tables_dir, "census_records"))


def approx_iqr_outliers_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_iqr_outliers(load(spark, tables_dir, "census_records"))


def box_stats_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = basic_clean(load(spark, tables_dir, "house_listings"))
    numeric = [f.name for f in df.schema.fields
               if f.dataType.simpleString() in ("bigint", "double") and f.name != "listing_id"]
    return profile.box_stats(df, numeric)


def disguised_missing_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_raw(spark, tables_dir, "screening_visits")
    cols = [c for c in df.columns if c not in ("visit_id", "patient_ref", "visited_at")]
    return completeness.disguised_missing(df, cols).drop("col_pos", "token_pos")


def class_balance_tumor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.class_balance(load(spark, tables_dir, "tumor_cases"), "class")


def conflicting_labels_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = credit(spark, tables_dir)
    return labels.conflicting_labels(ds.df, ds.feature_key_columns(), "class", "application_id") \
        .select("first_id", "n_rows", "labels", "pct_total", *ds.feature_key_columns())


def spearman_correlation_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    return association.spearman_correlation(ds.df, ds.numeric_features())


def correlation_ratio_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    pairs = [(c, x) for c in ds.categorical_features() for x in ds.numeric_features()]
    return association.correlation_ratio(ds.df, pairs)


def theils_u_tumor(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "tumor_cases")
    feats = [c for c in string_columns(df) if c != "class"]
    return association.theils_u(df, feats)


def association_matrix_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = credit(spark, tables_dir)
    num = [c for c in ds.numeric_features() if c not in ds.ignore]
    cat = [c for c in ds.categorical_features() if c not in ds.ignore]
    return association.association_matrix(ds.df, num, cat).drop("pos_a", "pos_b")


def high_correlation_pairs_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    assoc = association.association_matrix(ds.df, ds.numeric_features(), ds.categorical_features())
    return association.high_correlation_pairs(assoc, 0.9)


def target_leakage_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    return association.target_leakage(ds.df, "income", ds.numeric_features())


def predictive_power_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = census(spark, tables_dir)
    feats = [c for c in ds.columns if c not in ("income", "record_id")]
    num = [c for c in feats if ds.types.get(c) in NUMERIC_SEMANTIC]
    cat = [c for c in feats if c not in num]
    return association.predictive_power(ds.df, "income", cat, num, "record_id")


def outlier_scores_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "screening_visits")
    return outliers.outlier_scores(df, "visit_id", SCREENING_FEATURES)


def outlier_rows_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load(spark, tables_dir, "screening_visits")
    scores = outliers.outlier_scores(df, "visit_id", SCREENING_FEATURES).persist()
    return outliers.outlier_rows(df, scores, "visit_id", 0.8)


def census_outlier_features(ds: Dataset) -> tuple[list[str], list[str]]:
    """Numeric and categorical census features that the outlier check compares."""
    mixed = {r["column"] for r in integrity.mixed_types(ds.df).where("is_mixed").collect()}
    return assessment_features(ds, mixed)


def outlier_rows_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census rows whose outlier probability exceeds 0.8, with their stored values."""
    rows = outliers.number_rows(load_raw(spark, tables_dir, "census_records"), "record_id")
    scores = outliers.outlier_scores(rows, "_row_id", *census_outlier_features(census(spark, tables_dir)))
    return outliers.outlier_rows(rows, scores, "_row_id", 0.8).drop("_row_id")


def approx_outlier_scores_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier probability of every census row, neighbours among 10,000 anchor rows."""
    rows = outliers.number_rows(load(spark, tables_dir, "census_records"), "record_id")
    features = census_outlier_features(census(spark, tables_dir))
    scores = outliers.approx_outlier_scores(rows, "_row_id", *features, anchors=10_000)
    return rows.select("_row_id", "record_id").join(scores, "_row_id")


def label_conflict_groups_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census rows with equal answers but different incomes: one row per group and income,
    to review before correcting labels.

    Rows are first counted per answers and income, so a group has one entry per label.
    """
    df = load(spark, tables_dir, "census_records").where("income is not null")
    answers = [c for c in df.columns if c not in ("record_id", "loaded_at", "income")]
    by_label = df.groupBy(*answers, "income").agg(
        F.count("*").alias("n_rows"), F.count_distinct("record_id").alias("n_records"), F.min("record_id").alias("first"))
    groups = by_label.groupBy(*answers).agg(
        F.min("first").alias("first_record_id"), F.sum("n_rows").alias("group_rows"),
        F.collect_list(F.struct("income", "n_rows", "n_records")).alias("incomes")).where("size(incomes) > 1")
    return groups.select("first_record_id", F.inline("incomes"), "group_rows", *answers)
