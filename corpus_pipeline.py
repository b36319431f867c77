"""From raw documents to training tokens, in five stages.

Each stage takes what the one before kept; `run` writes every result to the shared folder and
reads it back, so a stage starts from a table and not from a long plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablevet.llm import decontamination, jobs, line_quality, mixing, simhash_dedup, token_store
from tablevet.llm.common import read_table, stored
from tablevet.session import run_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are long enough, not repetitive and mostly content lines."""
    field = line_quality.train(docs, read_table(spark, tables_dir, "labels"))
    judged = line_quality.line_quality(docs, field)
    return judged.where("line_quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.keep_one_of_each(docs, shingle=4, max_bits=4)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Select documents so that forms, languages and sources have their target weights."""
    return mixing.mix(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the mix into token files and list what they hold."""
    path = run_dir(spark, "training-tokens")
    token_store.write_token_files(docs, path, jobs.tokenizer_file())
    return token_store.read_token_files(spark, path)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
