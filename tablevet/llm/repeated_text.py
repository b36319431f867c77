"""Removal of passages that the corpus holds more than once, byte for byte.

A string of LENGTH bytes is repeated when it also starts anywhere else.  Suffix arrays find
such strings, but no machine can sort all suffixes of a corpus, so the work is dealt out by
content: every string is assigned to the GRAM-byte piece in it with the lowest hash.  Equal
strings have the same lowest piece, so they meet under its hash.  Neighbouring strings
mostly share that piece and travel together, as one stretch of text.

1. List the stretches of every document: the hash of the piece, where, and a digest.
2. Under each hash that occurs twice, take every different stretch at most twice; further
   equal ones add nothing to whether a string is repeated.
3. Sort the suffixes of these stretches and compare neighbours in the order.
4. Pass the findings to all equal stretches, join them per document and cut them out.

A hash with very many different stretches, as around a passage that half of all documents
quote, would fill a task.  Its strings are counted by digest instead, which gives the same
answer and can be summed in parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import stored, text_or_empty
from tablevet.llm.suffixes import common_prefixes, suffix_order
from tablevet.session import ship_package

LENGTH = 400
GRAM = 32
#: Different stretches under one hash that one suffix array takes.
STRETCHES_AT_ONCE = 2000
#: Bytes of text in one suffix array, apart from the last group in it.
TEXT_AT_ONCE = 1 << 21
#: Starts that are listed at once in a long document.
STARTS_AT_ONCE = 1 << 22
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _gram_hashes(text: bytes, gram: int) -> np.ndarray:
    """A 64-bit hash of the `gram` bytes (a multiple of 8) from each position on."""
    n = len(text) - gram + 1
    words = np.ndarray((len(text) - 7,), "<u8", buffer=text, strides=(1,))
    out = np.zeros(n, np.uint64)
    for k in range(0, gram, 8):
        out ^= words[k:k + n]
        out *= np.uint64(_MULTIPLIERS[k // 8 % 4])
        out ^= out >> np.uint64(29)
    return out


def stretches(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, first start, number of starts, starts before the piece) of every stretch of a text."""
    span = length - gram + 1
    for base in range(0, len(text) - length + 1, STARTS_AT_ONCE):
        part = text[base:base + STARTS_AT_ONCE + length - 1]
        hashes = _gram_hashes(part, gram)
        n = len(part) - length + 1
        # The low bits hold the position, so that the least value names the leftmost lowest piece.
        packed = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(packed) // span) * span, np.uint64(2**64 - 1))
        blocks[:len(packed)] = packed
        blocks = blocks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        piece = (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        yield (hashes[piece[first]], base + first, np.diff(np.append(first, n)), piece[first] - first)


def _list_stretches(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def listed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            held, rows = [], 0
            for doc, text_hash, text in zip(part["doc_id"].astype("Int64"), part["text_hash"], part["text"]):
                for h, first, count, lead in stretches(text, length, gram):
                    ends = (first + count + length - 1).tolist()
                    digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends)),
                                          np.uint64, len(first))
                    held.append(pd.DataFrame({
                        "piece": h.view(np.int64), "doc_id": pd.array([doc] * len(first), "Int64"), "text_hash": text_hash,
                        "first": first, "starts": count.astype(np.int32), "lead": lead.astype(np.int32),
                        "digest": digests.view(np.int64)}))
                    rows += len(first)
                    if rows > 50_000:
                        yield pd.concat(held)
                        held, rows = [], 0
            if held:
                yield pd.concat(held)

    return docs.mapInPandas(listed, "piece long, doc_id long, text_hash long, first long, starts int, lead int, digest long")


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of `length` bytes also start elsewhere in these texts."""
    joined = b"".join(texts)
    ends = np.cumsum([len(x) for x in texts])
    wanted = np.ones(len(joined), bool)
    for end in ends.tolist():
        wanted[max(0, end - length + 1):end] = False
    order = suffix_order(joined, wanted, length)
    same = common_prefixes(joined, order, length) >= length
    found = np.zeros(len(joined), bool)
    found[order[same]] = True
    found[order[np.flatnonzero(same) - 1]] = True
    return [part[:max(0, len(part) - length + 1)] for part in np.split(found, ends[:-1])]


def _runs(found: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last position of each run of true values."""
    edges = np.diff(np.concatenate(([0], found.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, text_hash, spans): runs of starts of repeated strings, for documents that have any.

    `docs` holds doc_id, text (binary) and text_hash.  Each span has the first and the last
    start of a run.
    """
    found = stored(_list_stretches(docs, length, gram), "stretches")
    kind = ["piece", "lead", "starts", "digest"]
    place = F.struct("doc_id", "text_hash", "first")
    kinds = found.groupBy(kind).agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n"))
    groups = kinds.groupBy("piece").agg(F.sum("n").alias("total"), F.count("*").alias("different")).where("total > 1")
    kinds = stored(kinds.join(groups, "piece").drop("total"), "stretch-kinds")
    # Repeated rows have equal places; such a stretch is taken twice from its one place.
    takes = (kinds.select(*kind, "different", F.explode(F.expr(
        "if(n > 1, array(struct(a.*, if(a = b, 2, 1) as times), if(a = b, null, struct(b.*, 1 as times))), "
        "array(struct(a.*, 1 as times)))")).alias("at")).where("at is not null").select(*kind, "different", "at.*"))
    wanted = takes.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct(*kind, "different", "first", "times")).alias("takes"))
    rows = docs.alias("d").join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id and d.text_hash = w.text_hash"))
    cut = rows.select("text", F.explode("takes").alias("k")).select(
        "k.*", F.expr(f"substring(text, int(k.first) + 1, k.starts + {length - 1})").alias("text"))
    few = cut.where(F.col("different") <= STRETCHES_AT_ONCE)
    spans = "array<struct<first:int,last:int>>"
    schema = f"piece long, lead int, starts int, digest long, spans {spans}"

    def sorted_groups(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: list[tuple]) -> pd.DataFrame:
            texts = [r[4] for r in rows for _ in range(r[5])]
            keys = [r[:4] for r in rows for _ in range(r[5])]
            out = {}
            for key, marks in zip(keys, repeated_starts(texts, length)):
                if key not in out and marks.any():
                    out[key] = [{"first": a, "last": b} for a, b in zip(*_runs(marks))]
            return pd.DataFrame([(*k, v) for k, v in out.items()], columns=[*kind, "spans"])

        held, size = [], 0
        for part in parts:
            for row in zip(*(part[c] for c in (*kind, "text", "times"))):
                if size > TEXT_AT_ONCE and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4]) * row[5]
        if held:
            yield solve(held)

    by_order = few.repartition("piece").sortWithinPartitions("piece").mapInPandas(sorted_groups, schema)
    # The rest: digests of single strings, summed in parts.
    many = cut.where(F.col("different") > STRETCHES_AT_ONCE)
    strings = many.select(*kind, "times", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)).alias("s"), "text").select(
        *kind, "times", "s", F.md5(F.expr(f"substring(text, s + 1, {length})")).alias("string"))
    twice = strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
    by_digest = strings.join(twice, "string").groupBy(kind).agg(
        F.transform(F.collect_set("s"), lambda s: F.struct(s.alias("first"), s.alias("last"))).alias("spans"))
    marks = stored(by_order.unionByName(by_digest), "repeated-stretches")
    return (found.join(marks, kind).select("doc_id", "text_hash", F.transform("spans", lambda s: F.struct(
        (F.col("first") + s["first"]).alias("first"), (F.col("first") + s["last"]).alias("last"))).alias("spans"))
        .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every document without the bytes that repeated strings cover.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (binary: the bytes left).  Texts are
    UTF-8 bytes; a null text counts as empty; strings never reach into another document.  All
    copies of a repeated string go, the first one too.  Repeated rows are documents of their
    own, so they remove each other.  Texts under `length` bytes stay whole.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(rows, length, gram)
    joined = rows.alias("d").join(
        spans.alias("s"), F.expr("d.doc_id <=> s.doc_id and d.text_hash = s.text_hash"), "left")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut_out(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, all_spans in parts:
            out = []
            for text, runs in zip(texts, all_spans):
                kept, at, count = [], 0, 0
                for r in sorted(((r["first"], r["last"]) for r in runs) if runs is not None else ()):
                    if r[0] > at or not count:
                        kept.append(text[at:r[0]])
                        count += 1
                    at = max(at, r[1] + length)
                kept.append(text[at:])
                left = b"".join(kept)
                out.append((len(text) - len(left), count, left))
            yield pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return joined.select("d.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut_out("text", "spans").alias("r")).select(
        "doc_id", "n_bytes", "r.*")
