"""Training sequences of at most a fixed number of tokens, with next to no padding.

Each task packs the documents of its partition online, by the sum-of-squares rule.  A level
array counts the partially filled windows by how many tokens they hold.  A document goes to
the level, or to a new window, that leaves the smallest sum of squared counts: so no fill
level piles up, and for most documents a window that they fill to the end is at hand.

Documents longer than a window give full windows first; only their rest is placed.  Windows
still open at the end are poured together, which cuts one document per window at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import text_or_empty
from tablevet.llm.token_store import encoded
from tablevet.session import ship_package

SEQUENCE_TOKENS = 1024
#: Open windows are poured together beyond this number, which bounds the memory of a task.
OPEN_WINDOWS = 8192
ROWS_AT_ONCE = 2048

#: A piece of a document: (doc_id, ids of the document before it, its ids, ids of the document).
Piece = tuple[int | None, int, np.ndarray, int]


class LevelPacker:
    """Places pieces into windows of `size` tokens; yields windows, as lists of pieces, once done."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def level_for(self, length: int) -> int:
        """The fill level whose choice leaves the smallest sum of squares; 0 is a new window.

        Moving a window from level h to h + length changes the sum by 1 - 2 n(h) and by
        1 + 2 n(h + length).  Levels 0 and `size` hold no partially filled windows.  Among
        equals the fullest window is taken.
        """
        n = self.count[:self.size - length + 1]
        change = 2 * (self.count[length:] - n) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][n[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        length = len(piece[2])
        if length == self.size:
            yield [piece]
            return
        level = self.level_for(length)
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append(piece)
        if level + length == self.size:
            yield window
            return
        self.open[level + length].append(window)
        self.count[level + length] += 1
        if self.count.sum() > OPEN_WINDOWS:
            yield from self.pour()

    def pour(self) -> Iterator[list[Piece]]:
        """Close all open windows.

        Sequences may be as long as a power of two without padding, so windows filled to one
        stay as they are.  The others flow into full windows, and what is left after the last
        full one is cut into powers of two.
        """
        loose = []
        for level in reversed(range(1, self.size)):
            if level & (level - 1):
                loose += [piece for window in self.open[level] for piece in window]
            else:
                yield from self.open[level]
        left = sum(len(piece[2]) for piece in loose)
        self.count[:] = 0
        self.open = [[] for _ in range(self.size)]
        window, room = [], 0
        for doc_id, start, ids, total in loose:
            while len(ids):
                if not room:
                    room = min(self.size, 1 << (left.bit_length() - 1))
                taken = ids[:room]
                window.append((doc_id, start, taken, total))
                start, ids = start + len(taken), ids[len(taken):]
                room, left = room - len(taken), left - len(taken)
                if not room:
                    yield window
                    window = []


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of the documents: (sequence_id, ids, doc_ids, starts, lengths, doc_tokens).

    `size` is a power of two.  `ids` holds the tokens as little-endian unsigned 32-bit
    integers, without padding; only the last four columns tell documents apart, one entry for
    each piece in the order of its tokens: the document, how many of its tokens come before,
    the length of the piece and the length of the document.  END_ID follows each document.

    A null text counts as empty and gives one token.  Null and repeated doc_ids are kept as
    they are; other columns are ignored.  An empty table gives no sequences.  The packing
    depends on how rows are dealt to partitions: write the result before using it twice.
    """
    if size < 2 or size & (size - 1):
        raise ValueError("size must be a power of two")
    ship_package(docs.sparkSession)

    def pieces(parts: Iterator[pd.DataFrame]) -> Iterator[Piece]:
        for doc_id, ids in encoded(parts, tokenizer_file):
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            for start in range(0, len(ids), size):
                # Copied, so that a waiting rest does not hold the ids of its whole batch.
                yield doc_id, start, ids[start:start + size].copy(), len(ids)

    def windows(parts: Iterator[pd.DataFrame]) -> Iterator[list[Piece]]:
        packer = LevelPacker(size)
        for piece in pieces(parts):
            yield from packer.add(piece)
        yield from packer.pour()

    def frame(rows: list[list[Piece]]) -> pd.DataFrame:
        return pd.DataFrame({
            "ids": [np.concatenate([p[2] for p in row]).astype("<u4").tobytes() for row in rows],
            "doc_ids": [[p[0] for p in row] for row in rows], "starts": [[p[1] for p in row] for row in rows],
            "lengths": [[len(p[2]) for p in row] for row in rows], "doc_tokens": [[p[3] for p in row] for row in rows]})

    def sequences(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for window in windows(parts):
            rows.append(window)
            if len(rows) == ROWS_AT_ONCE:
                yield frame(rows)
                rows = []
        if rows:
            yield frame(rows)

    packed = docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        sequences, "ids binary, doc_ids array<long>, starts array<long>, lengths array<long>, doc_tokens array<long>")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece of packed sequences, with its place, `offset`, and its own ids."""
    before = F.expr("transform(lengths, (n, i) -> aggregate(slice(lengths, 1, i), 0L, (a, b) -> a + b))")
    piece = F.explode(F.arrays_zip("doc_ids", "starts", "lengths", "doc_tokens", before.alias("offsets"))).alias("p")
    return sequences.select("sequence_id", "ids", piece).select(
        F.col("p.doc_ids").alias("doc_id"), F.col("p.starts").alias("start"), F.col("p.lengths").alias("length"),
        F.col("p.doc_tokens").alias("doc_tokens"), "sequence_id", F.col("p.offsets").alias("offset"),
        F.expr("substring(ids, cast(4 * p.offsets + 1 as int), cast(4 * p.lengths as int))").alias("ids"))
