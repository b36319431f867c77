"""One function per question about the corpus tables, `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.llm import line_quality as lines
from tablevet.llm import (decontamination, mixing, packing, page_language, phrases, pii, repeated_text,
                          simhash_dedup, token_store, toxicity, warc)
from tablevet.llm.common import read_table
from tablevet.session import run_dir


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and list what the files hold for each."""
    path = run_dir(spark, "tokens")
    token_store.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_store.read_token_files(spark, path)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records that the archives hold."""
    path = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, share of content lines and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    field = lines.train(docs, read_table(spark, tables_dir, "labels"))
    found = lines.line_quality(docs.select("doc_id", "text"), field)
    return found.select("doc_id", *[f"line_quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all findings."""
    found = pii.personal_data(read_table(spark, tables_dir, "documents"))
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    every = F.array_sort(F.concat(F.transform("entities", place), F.transform("terms", place)))
    counts = [F.expr(f"cast(size(filter(entities, e -> e.kind = {k})) as long)").alias(f"n_{name}")
              for k, name in enumerate(pii.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("entities")), 256).alias("base_sha256"),
                        pii.listed(every).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    found = decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_hash")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that leaves a fifth of the labels out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after passages that occur elsewhere are cut out."""
    left = repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page from its text, markup, address suffix and host."""
    model = page_language.train_letters(read_table(spark, tables_dir, "documents"))
    return page_language.page_languages(read_table(spark, tables_dir, "pages"), *model)


#: The mix that the corpus is trained on: long texts first, English for half of each part.
MIX_WEIGHTS = {"form": {"long": 0.7, "short": 0.3}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def mix_levels() -> dict[str, F.Column]:
    long_text = F.length(F.coalesce("text", F.lit(""))) >= 2000
    return {"form": F.when(long_text, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the training mix; a document appears once for each epoch that takes it."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences and list where each piece of each one stands."""
    sequences = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return packing.sequence_pieces(sequences).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two and three words of every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
