"""Spelling variants: words of a corpus that differ by one letter from a far more common word.

Words one edit apart are found by dynamic programming over a sorted word list.  Each word is
compared with the prefixes that the list's words share, not with the words: a row of the edit
matrix, of which only the three cells within one edit matter, is computed once for all words
behind a shared prefix, and where all three exceed one edit the whole range is skipped.  NumPy
moves all words through the list together, one letter at a time.

To spread the list over tasks, words are dealt by what one edit cannot change: the edit lies in
one half of a word, so the other half is equal.  Groups that are still large are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import stored, text_or_empty
from tablevet.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Larger groups of words with an equal half are dealt by three quarters of the word, and so on.
GROUP_WORDS = 20_000
WORDS_AT_ONCE = 30_000
FAR = 2


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): runs of letters of at least min_length, with A-Z in lower case.  Null texts have none."""
    text = F.translate(text_or_empty(), UPPER, LOWER)
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def pairs_one_edit_apart(codes: np.ndarray, first: np.ndarray, size: np.ndarray, group: np.ndarray
                         ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word, other, at_end) of all pairs of strings in one group that are exactly one edit apart.

    String i is codes[first[i] : first[i] + size[i]].  Strings are sorted within their groups,
    which stand one after the other, and no group holds a string twice.  Each pair comes in
    both orders; at_end tells whether the longer string only goes on where the shorter ends.
    """
    n = len(size)
    codes = np.append(codes, np.uint32(0))
    letter = lambda word, at: np.where((at >= 0) & (at < size[word]), codes[np.minimum(first[word] + np.maximum(at, 0), len(codes) - 1)], 0)
    # Length of the prefix that each string shares with the one before it, -1 between groups.
    shared = np.full(n, -1)
    going = np.flatnonzero(group[1:] == group[:-1]) + 1
    shared[going] = 0
    depth = 0
    while len(going):
        going = going[(size[going] > depth) & (size[going - 1] > depth)]
        going = going[codes[first[going] + depth] == codes[first[going - 1] + depth]]
        depth += 1
        shared[going] = depth

    starts = np.flatnonzero(shared < 0)
    lengths = np.diff(np.append(starts, n))
    word = np.arange(n)
    low, high = np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)
    # Edits between the shared prefix, of length `depth`, and the word's first depth - 1, depth and depth + 1 letters.
    less, even, more = np.full(n, FAR), np.zeros(n, np.int64), np.ones(n, np.int64)
    longer, depth = np.arange(n), 0

    # An empty string is one edit from every string of one letter.
    empty = np.flatnonzero(size[low] == 0)
    empty = empty[size[empty] == 1]
    if len(empty):
        yield empty, low[empty], np.ones(len(empty), bool)

    while len(word):
        # Ranges of strings that also share their next letter.
        longer = longer[size[longer] > depth]
        heads = longer[shared[longer] <= depth]
        a, b = np.searchsorted(heads, low), np.searchsorted(heads, high)
        count = b - a
        parent = np.repeat(np.arange(len(word)), count)
        child = np.arange(len(parent)) + np.repeat(a - (np.cumsum(count) - count), count)
        word, low = word[parent], heads[child]
        high = np.minimum(np.append(heads[1:], n)[child], high[parent])
        less, before, more = less[parent], even[parent], more[parent]
        added = codes[first[low] + depth]
        new_less = np.minimum(less + (letter(word, depth - 1) != added), before + 1)
        even = np.minimum(np.minimum(before + (letter(word, depth) != added), more + 1), new_less + 1)
        more = np.minimum(more + (letter(word, depth + 1) != added), even + 1)
        less = new_less
        depth += 1
        more[size[word] <= depth] = FAR
        even[size[word] < depth] = FAR
        near = np.minimum(np.minimum(less, even), more) < FAR
        word, low, high, less, even, more, before = (x[near] for x in (word, low, high, less, even, more, before))
        # Strings that end here head their range.
        over = size[word] - depth
        distance = np.select([over == -1, over == 0, over == 1], [less, even, more], FAR)
        found = np.flatnonzero((size[low] == depth) & (distance == 1))
        at_end = np.where(over[found] == 1, even[found] == 0, (over[found] == -1) & (before[found] == 0))
        yield word[found], low[found], at_end


def _deal(words: DataFrame) -> DataFrame:
    """Words with the group they are compared in: the length of the shorter word of a pair, how many
    letters at the start and at the end are equal, and these letters."""
    rows = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter"),
                        F.lit(0).alias("head"), F.lit(0).alias("tail"))
    return _halve(rows)


def _halve(rows: DataFrame) -> DataFrame:
    half = F.expr("(shorter - head - tail) div 2").cast("int")
    either = F.explode(F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail")),
        F.struct("head", (F.col("shorter") - F.col("head") - half).alias("tail")))).alias("part")
    key = F.expr("concat_ws(' ', shorter, head, tail, left(word, head), right(word, tail))")
    return (rows.select("word", "n", "shorter", either).select("word", "n", "shorter", "part.head", "part.tail")
            .withColumn("key", key))


def _comparison_groups(words: DataFrame) -> DataFrame:
    rows, done = _deal(words), None
    while True:
        large = (rows.where("shorter - head - tail > 1").groupBy("key").agg(F.count("*").alias("size"))
                 .where(F.col("size") > GROUP_WORDS).select("key"))
        large = stored(large, "large-word-groups")
        small = rows if large.isEmpty() else rows.join(large, "key", "left_anti").select(rows.columns)
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        rows = _halve(rows.join(large, "key", "left_semi"))


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by group and rest: each word's number of near words, and the most common one."""
    for table in _whole_groups(batches):
        rest, words, counts = (table[c].combine_chunks() for c in ("rest", "word", "n"))
        size = pc.utf8_length(rest).to_numpy().astype(np.int64)
        codes = np.frombuffer("".join(rest.to_pylist()).encode("utf-32-le"), np.uint32)
        long, tail = (table[c].to_numpy() for c in ("long", "tail"))
        group = np.cumsum(_changes(table["key"]))
        found = list(pairs_one_edit_apart(codes, np.cumsum(size) - size, size, group))
        word, other, at_end = (np.concatenate([f[i] for f in found]) for i in range(3))
        # Two longer words meet in the group of their own length; and where the edit can be placed in
        # either half of a word, only the last half counts.
        once = ~(long[word] & long[other]) & ~(at_end & (tail[word] > 0))
        word, other = word[once], other[once]
        if not len(word):
            continue
        n = counts.to_numpy()
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort((rank[other], -n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(word[first])), pa.array(np.diff(np.append(first, len(word)))),
             pa.array(n[other[first]]), words.take(pa.array(other[first]))], ["word", "n_near", "form_n", "form"])


def _changes(keys: pa.ChunkedArray) -> np.ndarray:
    keys = keys.combine_chunks()
    return np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in tables of at least WORDS_AT_ONCE that end where a group ends."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < WORDS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        cut = int(np.flatnonzero(_changes(table["key"]))[-1])
        if cut:
            yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form_n, form) for each different word of (word, n).

    n_near counts the words one inserted, deleted or replaced letter away; `form` is the most
    common of them, the first in code-point order among equals.
    """
    ship_package(words.sparkSession)
    dealt = _comparison_groups(words).select(
        "key", F.expr("substring(word, head + 1, length(word) - head - tail)").alias("rest"), "word", "n",
        (F.length("word") > F.col("shorter")).alias("long"), "tail")
    found = (dealt.repartition("key").sortWithinPartitions("key", "rest")
             .mapInArrow(_nearest, "word string, n_near long, form_n long, form string"))
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                         F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (every.unionByName(found.select("word", F.lit(None).cast("long").alias("n"), "n_near", "form_n", "form"))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Words of the texts with the common word they vary: (word, form, root, n, n_near, form_n).

    `form` is the most common word one edit away, if it is at least `times` as common; `root` is
    reached by going from form to form, and is the word itself if it has no form.  `n_near` counts
    all words one edit away.  Only words of min_length letters and min_count occurrences take part.

    Null and empty texts have no words, repeated rows count again, other columns are ignored.
    An empty table gives no rows.
    """
    words = stored(word_counts(docs, min_length, min_count), "words")
    found = near_words(words)
    common = F.col("form_n") >= times * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(common, F.col("form")).alias("form"),
                                F.when(common, F.col("form_n")).alias("form_n")), "near-words")
    # Each step is `times` as common as the last, so chains are short; each round doubles their reach.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(steps.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")), "word-roots")
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
