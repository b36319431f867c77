"""Benchmark items that leaked into documents.

A window of a document as long as an item is compared with it in three steps.  Both get a
64-bit SimHash of their words.  Fingerprints within RADIUS bits are found through the eight
bytes of the fingerprint: 23 differing bits leave at least one byte with at most two of
them, so an item is listed under each of its bytes and under every variant of up to two bits.
Candidates are then verified by the exact similarity of their word shingles, weighted by
letters.

A window that shares no shingle with an item cannot be similar to it.  Only windows that
place a shared shingle where the item has it are therefore formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import stored, text_or_empty

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
#: Rows of the table of item shingles up to which each executor gets a copy (24 bytes a row).
BROADCAST_ROWS = 1_000_000


def words(text: F.Column) -> F.Column:
    """Lower-case runs of letters and digits, so that markup and punctuation do not matter."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]++"), lambda w: w != "")


def _shingles(tokens: str, length: F.Column | None = None) -> F.Column:
    """Hashes of the word shingles of an array column; a shorter text is one shingle."""
    size = F.least(F.lit(SHINGLE), F.greatest(F.size(tokens), F.lit(1))) if length is None else length
    return F.when(F.size(tokens) >= size, F.transform(
        F.sequence(F.lit(1), F.size(tokens) - size + 1), lambda i: F.xxhash64(F.slice(tokens, i, size))))


def _simhash(tokens: str) -> F.Column:
    """64 majority bits over the hashes of the words."""
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    bits = [F.expr(f"if(2 * aggregate(h, 0, (n, x) -> n + int(shiftrightunsigned(x, {b}) & 1)) > size(h), {1 << b if b < 63 else -(1 << 63)}L, 0L)"
                   .replace("-9223372036854775808L", "shiftleft(1L, 63)")) for b in range(64)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return hashes, total


def _weighted_shingles(tokens: str) -> F.Column:
    """Distinct shingles as text; a shingle weighs as much as it has letters."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens) - SHINGLE + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(tokens, i, F.lit(SHINGLE)), " ")))


def _letters(shingles: F.Column) -> F.Column:
    return F.aggregate(shingles, F.lit(0), lambda n, s: n + F.length(s))


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    hashes, total = _simhash("tokens")
    return rows.withColumn("h", hashes).withColumn("print", total).drop("h")


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_hash, item_id, first_word, n_words, similarity) of every item found in a document.

    `docs` has doc_id and text, `benchmark` item_id and text.  An item found several times in
    a document is listed once, at its most similar place, the first one among equals.  Null
    texts and texts without words match nothing.  Repeated rows give one result; `text_hash`
    tells apart different texts under one doc_id.  Empty tables give an empty result.
    """
    items = stored(benchmark.where("text is not null").select("item_id", words(F.col("text")).alias("tokens"))
                   .where("size(tokens) > 0").distinct(), "benchmark-items")
    seeds = (items.select(F.size("tokens").alias("n"), F.posexplode(_shingles("tokens")).alias("offset", "shingle"))
             .groupBy("shingle").agg(F.collect_set(F.struct("offset", "n")).alias("places")))
    seeds = stored(seeds, "benchmark-shingles")
    # Items shorter than a shingle are looked up by their own length.
    short = [r.n for r in items.select(F.size("tokens").alias("n")).where(f"n < {SHINGLE}").distinct().collect()]
    key = F.xxhash64("text")
    texts = docs.where("text is not null").select("doc_id", "text", key.alias("text_hash"))
    tokens = texts.select("text_hash", words(F.col("text")).alias("tokens"))
    hashed = [_shingles("tokens", F.lit(k)) for k in [SHINGLE, *sorted(short)]]
    rows = None
    for column in hashed:
        part = tokens.select("text_hash", F.posexplode(column).alias("at", "shingle"))
        rows = part if rows is None else rows.unionByName(part)
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    starts = (rows.join(seeds, "shingle").select("text_hash", "at", F.explode("places").alias("p"))
              .select("text_hash", F.greatest(F.col("at") - F.col("p.offset"), F.lit(0)).alias("first_word"), F.col("p.n").alias("n"))
              .distinct())
    starts = stored(starts.groupBy("text_hash").agg(F.collect_list(F.struct("first_word", "n")).alias("starts")), "leak-seeds")
    found = (texts.join(starts, "text_hash")
             .select("doc_id", "text_hash", words(F.col("text")).alias("all"), "starts")
             .select("doc_id", "text_hash", F.explode(F.transform("starts", lambda s: F.struct(
                 s["first_word"].alias("first_word"), s["n"].alias("n"),
                 F.slice("all", s["first_word"] + 1, s["n"]).alias("tokens")))).alias("w"))
             .select("doc_id", "text_hash", "w.*"))
    found = stored(found.withColumn("window", F.xxhash64("n", "tokens")), "leak-windows")
    windows = _with_fingerprint(found.groupBy("window", "n").agg(F.any_value("tokens").alias("tokens")))
    listed = _with_fingerprint(items)
    octets = lambda p: F.array(*[F.shiftrightunsigned(p, 8 * k).bitwiseAND(F.lit(255)) for k in range(8)])
    flips = F.array(*[F.lit(x) for x in range(256) if x.bit_count() <= 2])
    windows = windows.select("window", "n", F.col("print").alias("own"), _weighted_shingles("tokens").alias("have"),
                             F.posexplode(octets("print")).alias("block", "octet"))
    listed = (listed.select("item_id", F.xxhash64("tokens").alias("item"), F.size("tokens").alias("n"), "print", _weighted_shingles("tokens").alias("want"),
                            F.posexplode(octets("print")).alias("block", "near"))
              .withColumn("flip", F.explode(flips)).withColumn("octet", F.col("near").bitwiseXOR(F.col("flip"))))
    pairs = (windows.join(listed, ["n", "block", "octet"])
             .where(F.bit_count(F.col("own").bitwiseXOR(F.col("print"))) <= RADIUS)
             .dropDuplicates(["window", "n", "item_id", "item"]))
    shared = _letters(F.array_intersect("have", "want"))
    alike = pairs.withColumn("similarity", shared / (_letters(F.col("have")) + _letters(F.col("want")) - shared))
    alike = alike.where(F.col("similarity") >= similarity).select("window", "n", "item_id", "similarity")
    best = F.max_by(F.struct("first_word", "n", "similarity"), F.struct("similarity", -F.col("first_word")))
    return (found.select("doc_id", "text_hash", "first_word", "n", "window").join(alike, ["window", "n"])
            .groupBy("doc_id", "text_hash", "item_id").agg(best.alias("b"))
            .select("doc_id", "text_hash", "item_id", "b.first_word", F.col("b.n").alias("n_words"), "b.similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; all other rows stay as they are."""
    found = leaks(docs, benchmark, similarity).select(F.col("text_hash").alias("_leaked")).distinct()
    return docs.join(found, F.xxhash64(text_or_empty()) == F.col("_leaked"), "left_anti")
