"""Words that stand together more often than chance: collocations of a corpus, by language.

Every phrase of a text is known by a Rabin-Karp fingerprint.  Prefix sums of a polynomial over
the bytes of a text give the fingerprint of any stretch of it by one subtraction, so NumPy
hashes all phrases at once and no phrase becomes a string.

1. Tasks count fingerprints and shuffle only these, four bytes each.  A part of the
   fingerprints is summed in one task, which marks the frequent ones in its part of a bit
   table.  The table has a fixed size at any scale.
2. Tasks go over the texts again and follow the marked fingerprints to where they occur.
   Occurrences of one fingerprint are compared with each other in the text, and only then is
   the phrase cut out, once for all its occurrences in a stretch of text.

So the counts are those of texts, not of fingerprints: a collision only lets a rare phrase into
the second step, whose exact count then leaves it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablevet.llm.common import stored, text_or_empty
from tablevet.session import ship_package

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
BYTES_AT_ONCE = 2 << 20
#: Size of the table of frequent fingerprints, as a power of two: 32 MB.  Where more phrases are
#: frequent than it can tell apart, more rare phrases travel in the second step.
TABLE_BITS = 28
FINGERPRINTS_PER_PART = 1 << 22
NO_LANGUAGE = "und"

#: Upper case to lower case, tabs to spaces, ends of pieces to line ends.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def stretches(text: bytes, words: int, limit: int) -> Iterator[tuple[bytes, int]]:
    """Parts of a text of about `limit` bytes, each with how many of its first words are repeated.

    Parts end where pieces end.  A piece longer than a part is cut between words, and the next
    part repeats its last words, so that no phrase of up to `words` words is lost.
    """
    start = new = repeated = 0
    while len(text) - start > limit:
        cut = text.rfind(b"\n", new + 1, start + limit)
        if cut < 0:
            cut = text.rfind(b" ", new + 1, start + limit)
        if cut < 0:  # a very long word
            after = max(new + 1, start + limit)
            cut = min((e for e in (text.find(b" ", after), text.find(b"\n", after)) if e >= 0), default=len(text))
        yield text[start:cut], repeated
        last = text[start:cut].rpartition(b"\n")[2].split(b" ") if text[cut:cut + 1] == b" " else []
        last = last[max(len(last) - words + 1, 0):]
        start, new, repeated = cut - len(b" ".join(last)), cut, sum(map(bool, last))
    yield text[start:], repeated


def _powers(factor: int, n: int) -> np.ndarray:
    found = np.full(n, factor, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class Hasher:
    """Fingerprints of all phrases of a text."""

    def __init__(self, words: int):
        self.words = words
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, text: bytes, repeated: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(fingerprints, starts, ends) of the phrases of one word, of two words and so on."""
        if len(self.up) < len(text):
            size = max(len(text), BYTES_AT_ONCE)
            self.up, self.down = _powers(BASE, size), _powers(_INVERSE, size)
        data = np.frombuffer(text, np.uint8)
        word = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        goes_on = (starts[1:] - ends[:-1] == 1) & (data[ends[:-1]] == 32)
        whole = np.ones(len(starts), bool)
        for n in range(1, self.words + 1):
            if n > 1:
                whole = whole[:-1] & goes_on[n - 2:]
            # The last word of a phrase must lie behind the repeated ones.
            place = np.flatnonzero(whole)
            place = place[np.searchsorted(place, repeated - n + 1):]
            first, last = starts[place], ends[place + n - 1]
            found = (sums[last] - sums[first]) * self.down[first] + np.uint64(seed)
            found ^= found >> np.uint64(32)
            found *= np.uint64(0xD6E8FEB86659FD93)
            found ^= found >> np.uint64(32)
            yield found, first, last


def texts_by_language(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[str, int, bytes, int]]:
    """(language, its seed, text, repeated words) of texts joined up to BYTES_AT_ONCE."""
    import xxhash

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            own = batch["text"].filter(pc.equal(batch["lang"], lang))
            text = "\n".join(own.to_pylist()).encode().translate(_LETTERS)
            while b"  " in text:
                text = text.replace(b"  ", b" ")
            seed = xxhash.xxh64_intdigest(lang)
            for part, repeated in stretches(text, words, BYTES_AT_ONCE):
                yield lang, seed, part, repeated


def _equal_text(text: bytes, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether text[a : a + length] equals text[b : b + length], eight bytes at a time."""
    eight = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    equal, rest = np.ones(len(a), bool), np.arange(len(a))
    done = 0
    while len(rest):
        differ = eight[a[rest] + done] ^ eight[b[rest] + done]
        spare = np.maximum(done + 8 - length[rest], 0).astype(np.uint64)
        same = differ << (spare * np.uint64(8)) == 0
        equal[rest[~same]] = False
        done += 8
        rest = rest[same & (length[rest] > done)]
    return equal


def _cut_out(text: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of a text as an array of strings."""
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    data = np.frombuffer(text, np.uint8)[place]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))


def frequent_fingerprints(texts: DataFrame, words: int, min_count: int) -> np.ndarray:
    """Bit table over the leading TABLE_BITS of fingerprints that occur min_count times or more."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one word for six bytes, and that many phrases of each length.
    entries = size * words / 6
    part_bits = min(TABLE_BITS - 3, max(5, int(np.ceil(np.log2(max(entries, 1) / FINGERPRINTS_PER_PART)))))
    most = min(min_count, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(words)
        for _, seed, text, repeated in texts_by_language(batches, words):
            found = np.sort(np.concatenate([f for f, _, _ in hasher(text, repeated, seed)]))
            if not len(found):
                continue
            first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            times = np.minimum(np.diff(np.append(first, len(found))), most).astype(np.uint8)
            found = found[first]
            keys = (found >> np.uint64(32 - part_bits)).astype(np.uint32)
            cuts = np.searchsorted(found, np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits))
            cuts = [0, *cuts, len(found)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in parts], pa.int32()), pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                pa.array([times[a:b].tobytes() for _, a, b in parts], pa.binary())], ["part", "keys", "times"])

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), np.uint32)
        times = np.frombuffer(b"".join(group["times"]), np.uint8)
        both = np.sort(keys.astype(np.uint64) << np.uint64(8) | times)
        keys = both >> np.uint64(8)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        total = np.add.reduceat(both & np.uint64(255), first)
        own_bits = TABLE_BITS - part_bits
        marked = np.zeros(1 << own_bits, bool)
        # Counts end at 255 in a task; a sum that reaches that is frequent in any case to look at.
        marked[keys[first[total >= most]] >> np.uint64(32 - own_bits)] = True
        return pd.DataFrame({"part": [int(group["part"].iloc[0])], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    rows = (texts.mapInArrow(count, "part int, keys binary, times binary")
            .groupBy("part").applyInPandas(mark, "part int, bits binary"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    width = len(table) >> part_bits
    # The rows hold the table and nothing else; collecting them marks all parts side by side.
    for row in rows.collect():
        table[row.part * width:(row.part + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return table


def phrase_counts(docs: DataFrame, words: int = 3, min_count: int = 10) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to `words` words found min_count times or more.

    Upper-case A-Z counts as lower case.  Phrases do not cross punctuation or line ends; their
    words are joined by one space.  Overlapping occurrences all count.  The row without words
    holds the number of all words of its language.  A null text is empty, a null language is
    `und`; repeated rows count again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), text_or_empty().alias("text"))
    table = spark.sparkContext.broadcast(frequent_fingerprints(texts, words, min_count))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(words)
        for lang, seed, text, repeated in texts_by_language(batches, words):
            for n, (found, starts, ends) in enumerate(hasher(text, repeated, seed), 1):
                phrases, times = [pa.array([""])] if n == 1 else [], [np.array([len(found)])] if n == 1 else []
                bit = found >> np.uint64(64 - TABLE_BITS)
                kept = np.flatnonzero(table.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                if len(kept):
                    kept = kept[np.argsort(found[kept])]
                    found, starts, ends = found[kept], starts[kept], ends[kept]
                    length = ends - starts
                    same = (found[1:] == found[:-1]) & (length[1:] == length[:-1])
                    again = np.flatnonzero(same)
                    same[again] = _equal_text(text, starts[again], starts[again + 1], length[again])
                    first = np.append(0, np.flatnonzero(~same) + 1)
                    phrases.append(_cut_out(text, starts[first], ends[first]))
                    times.append(np.diff(np.append(first, len(found))))
                if phrases:
                    phrase, n_times = pa.concat_arrays(phrases), np.concatenate(times)
                    order = np.full(len(phrase), n, np.int32)
                    if n == 1:
                        order[0] = 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrase)), phrase, pa.array(order), pa.array(n_times.astype(np.int64))],
                        ["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(cut_out, "lang string, phrase string, words int, n long")
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def collocations(docs: DataFrame, words: int = 3, min_count: int = 10, top: int = 2000, inner_share: int = 50) -> DataFrame:
    """The best phrases of two or more words: (lang, rank, phrase, a, l, r, n, score).

    A phrase found `a` times is cut in two; its parts occur l and r times, and the score is
    a * a / (l * r) in millionths, rounded down.  The cut with the lowest score counts, the
    first one among equals.  A phrase inside a longer one that has at least inner_share
    percent of its occurrences is left out.  Each language gives its `top` best phrases, by
    score, then by a, then in the order of their bytes.

    See `phrase_counts` for missing values.  An empty table gives no phrases.
    """
    counts = stored(phrase_counts(docs, words, min_count), "phrase-counts")
    number = lambda c: F.col(c).cast("decimal(15,0)")
    part = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    several = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))
    known = counts.where("words > 0")
    cut = (several.select("lang", "phrase", F.col("n").alias("a"), "parts", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
           .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                   part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
           .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
           .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
           .select("lang", "phrase", number("a").alias("a"), "k", number("l").alias("l"), number("r").alias("r")))
    scored = (cut.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("(a * a * 1000000) div (l * r)").alias("score"), "k", "l", "r")).alias("cut")))
    inner = (several.where("words > 2")
             .select("lang", "n", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
             .select("lang", "n", "parts", "length", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inner_share * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = F.broadcast(counts.where("words = 0").select("lang", F.col("n").alias("total")))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("a").cast("long").alias("a"),
                    F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"),
                    F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score")))
