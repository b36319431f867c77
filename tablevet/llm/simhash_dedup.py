"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most r bits have a common variant within r/2 bits of
both.  Every distinct fingerprint therefore emits all its variants within half the radius,
variants meet by value, and fingerprints that share a variant are linked.

The variants are not shuffled one by one: they are dealt out by their leading bits, and a
fingerprint travels once to each group of leading bits that its variants reach.  The task
that receives a group forms the remaining bits itself.  The number of leading bits follows
the number of fingerprints, so a group stays the same size on any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablevet.llm.common import stored, text_or_empty
from tablevet.llm.components import connected_components
from tablevet.session import ship_package

HASH_SEED = 42
#: Variants that a task holds at once.
VARIANTS_AT_ONCE = 4_000_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMNS = (np.arange(8, dtype=np.int64) * 256)[None, :]


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of a text's word shingles, 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    n = len(words) - k + 1
    pieces = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[k - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(2048, np.int64)
    for i in range(0, n, 1 << 17):
        part = hashes[i:i + (1 << 17)].view(np.uint8).reshape(-1, 8)
        counts += np.bincount((part + _COLUMNS).ravel(), minlength=2048)
    ones = np.einsum("cv,vb->cb", counts.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> F.Column:
    """Fingerprint column (a long holding 64 bits) of the text column of `docs`."""
    ship_package(docs.sparkSession)

    @pandas_udf("long")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            found = np.fromiter((fingerprint(t, shingle) for t in part), np.uint64, len(part))
            yield pd.Series(found.view(np.int64))

    return of_texts(text_or_empty().cast("binary"))


def _flips(bits: int, most: int) -> list[int]:
    """All masks over `bits` low bits with at most `most` of them set."""
    return [sum(1 << b for b in chosen) for d in range(most + 1) for chosen in combinations(range(bits), d)]


def _shared_variants(points: np.ndarray, ids: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple]:
    """Pairs of ids whose points share a variant in the lowest `bits` bits.

    `left` is how many bits each point may still flip.  While too many variants would come
    at once, the next leading bit splits them in two halves; a point enters the other half
    by spending one flip.
    """
    sizes = [sum(math.comb(bits, d) for d in range(b + 1)) for b in range(int(left.max(initial=0)) + 1)]
    if len(points) < 2:
        return
    if bits > 8 and np.asarray(sizes)[left].sum() > VARIANTS_AT_ONCE:
        top = np.uint64(1 << (bits - 1))
        high = (points & top) != 0
        for half in (False, True):
            stay = high == half
            cross = ~stay & (left > 0)
            keep = stay | cross
            yield from _shared_variants(points[keep], ids[keep], (left - cross)[keep], bits - 1)
        return
    low = np.uint64((1 << bits) - 1)
    variants, owners = [], []
    for budget in range(len(sizes)):
        own = left == budget
        if own.any():
            masks = np.array(_flips(bits, budget), np.uint64)
            variants.append(((points[own] & low)[:, None] ^ masks[None, :]).ravel())
            owners.append(np.repeat(ids[own], len(masks)))
    value, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(value)
    value, owner = value[order], owner[order]
    same = value[1:] == value[:-1]
    yield owner[:-1][same], owner[1:][same]


def _least_members(n: int, pairs: Iterator[tuple]) -> np.ndarray:
    """For each of n members the least member it is linked with, through any chain."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` bits of one another.

    `prints` has one column of distinct fingerprints.  The links span every group without
    listing all its pairs.  An odd radius is searched with the next even one and then
    verified bit by bit, like every link.
    """
    half = (max_bits + 1) // 2
    name = prints.columns[0]
    ball = sum(math.comb(64, d) for d in range(half + 1))
    lead = max(1, math.ceil(math.log2(max(2.0, prints.count() * ball / VARIANTS_AT_ONCE))))
    lead = min(lead, 40)
    ship_package(prints.sparkSession)

    def link_group(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(part["p"].to_numpy().view(np.uint64))
        away = np.bitwise_count((points >> np.uint64(64 - lead)) ^ np.uint64(key[0])).astype(np.int64)
        pairs = _shared_variants(points, np.arange(len(points)), half - away, 64 - lead)
        if max_bits % 2:
            found = ((a, b, np.bitwise_count(points[a] ^ points[b]) <= max_bits) for a, b in pairs)
            close = [np.unique(np.stack((a[ok], b[ok]), 1), axis=0) for a, b, ok in found]
            edges = np.concatenate(close or [np.zeros((0, 2), np.int64)])
            a, b = edges[:, 0], edges[:, 1]
        else:
            b = _least_members(len(points), pairs)
            a = np.arange(len(points))
        linked = a != b
        signed = points.view(np.int64)
        return pd.DataFrame({"a": signed[a[linked]], "b": signed[b[linked]]})

    masks = F.array(*[F.lit(m) for m in _flips(lead, half)])
    dealt = prints.select(
        F.explode(masks).alias("flip"), F.col(name).alias("p")).select(
        F.shiftrightunsigned("p", 64 - lead).bitwiseXOR(F.col("flip")).alias("g"), "p")
    return dealt.groupBy("g").applyInPandas(link_group, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, first) of every document; `first` is its group's least (doc_id, text_hash)."""
    prints = stored(docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"),
                                fingerprints(docs, shingle).alias("fingerprint")), "fingerprints")
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    first = prints.groupBy("fingerprint").agg(F.min(named).alias("own_first"))
    found = connected_components(links(first.select("fingerprint"), max_bits))
    members = found.select(F.col("node").alias("fingerprint"), "least")
    grouped = first.join(members, "fingerprint", "left").withColumn("least", F.coalesce("least", "fingerprint"))
    lowest = grouped.groupBy("least").agg(F.min("own_first").alias("first"))
    groups = grouped.join(lowest, "least").select("fingerprint", "first")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    Texts are lower-cased (A-Z), cut at white space and hashed in shingles of `shingle`
    words.  Documents are linked when their fingerprints differ in at most `max_bits` bits;
    `component_id` is the smallest doc_id reachable through links.  A null text counts as
    empty; texts without words have fingerprint 0 and are linked like any other.  Repeated
    rows stay repeated.  A null doc_id never names a group unless the group has no other.
    An empty table gives an empty result; further columns are ignored.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest doc_id.

    Equal doc_ids within a group count as one document, of which one row stays; different
    texts that share a doc_id are judged each by its own group.  Rows whose doc_id is null
    stay, as nothing can name them as copies.
    """
    key = ["doc_id", "_text_hash"]
    groups = _grouped(docs, shingle, max_bits).withColumnRenamed("text_hash", "_text_hash")
    is_first = F.struct(*key) == F.col("first")
    named = groups.where("doc_id is not null")
    copies = named.where(~is_first).select(key).distinct()
    repeated = named.where(is_first).groupBy(key).count().where("count > 1").select(key)
    left = docs.withColumn("_text_hash", F.xxhash64(text_or_empty())).join(copies, key, "left_anti")
    again = left.join(repeated, key, "left_semi").dropDuplicates(key)
    return left.join(repeated, key, "left_anti").unionByName(again).select(docs.columns)
