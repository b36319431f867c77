"""Loading the dataset tables of a folder with their type choices and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablevet.dataset import Dataset
from tablevet.functions.exprs import is_float_type, is_numeric_type
from tablevet.operators.inference import infer_feature_types, latest_choices
from tablevet.session import table_path
from tablevet.sources.tables import read_parquet

# The five labelled dataset tables, with the columns that record arrival rather than content.
DATASETS = {
    "census_records": ("loaded_at",),
    "credit_applications": ("submitted_at",),
    "house_listings": ("listed_at",),
    "screening_visits": ("visited_at",),
    "tumor_cases": ("registered_at",),
}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table read from Parquet with NaN turned into null."""
    return read_parquet(spark, table_path(tables_dir, name))


def load_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def dataset_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, tables_dir, name) for name in DATASETS}


def choices_for(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> tuple[dict[str, str], str | None]:
    """The latest semantic-type choice per existing column and the chosen target column."""
    ct = load_raw(spark, tables_dir, "column_types").where(f"dataset = '{name}'")
    rows = latest_choices(ct, {name: df}).collect()
    types = {r["column_name"]: r["semantic_type"] for r in rows}
    targets = [r["column_name"] for r in rows if r["is_target"]]
    return types, (targets[0] if targets else None)


def typed_dataset(spark: SparkSession, tables_dir: str, name: str, df: DataFrame | None = None,
                  ignore: tuple[str, ...] | None = None, infer_rest: bool = True) -> Dataset:
    """A dataset table with its latest type choices (inferred types for the rest), its
    target, first-column row id and bookkeeping columns left out of row keys."""
    df = load(spark, tables_dir, name) if df is None else df
    types, target = choices_for(spark, tables_dir, name, df)
    if infer_rest:
        full = infer_feature_types(df, types)
        types = {c: t for c, (t, _) in full.items()}
    first = df.columns[0]
    if ignore is None:
        ignore = (first, *DATASETS.get(name, ()))
    return Dataset(df, types, target, first, tuple(c for c in ignore if c in df.columns))


def physical_types(df: DataFrame, not_generalizable: tuple[str, ...] = ()) -> dict[str, str]:
    """Types by physical type: strings categorical, numbers numeric."""
    out = {}
    for f in df.schema.fields:
        if f.name in not_generalizable:
            out[f.name] = "not-generalizable"
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = "categorical"
        elif is_numeric_type(f.dataType) or is_float_type(f.dataType):
            out[f.name] = "numeric"
        elif isinstance(f.dataType, T.BooleanType):
            out[f.name] = "boolean"
        else:
            out[f.name] = "datetime"
    return out
