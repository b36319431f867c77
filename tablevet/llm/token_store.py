"""Token ids of a corpus in word-aligned binary files.

Ids are packed by Simple-8b: a 64-bit word holds a 4-bit selector and 60 bits with as many
ids as fit at one width.  Ids from ESCAPE on would force wide slots on their neighbours, so
the word stores ESCAPE in their place and the block lists them apart.

A file is a row of blocks.  Each block holds whole documents:

    bytes 0-3    "S8B1"
    bytes 4-31   documents (u32), ids (u64), words (u64), escaped ids (u64)
    then         doc_id (i64), 1 if it is null (u8) and first id within the block (u64), per document
    then         words (u64), escaped ids (u32), one zero byte

All numbers are little-endian.  The first-id offsets and the selectors let a reader decode a
whole block with a few array operations.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.llm.common import partitions_for, stored, text_or_empty
from tablevet.llm.raw_files import read_raw, write_raw
from tablevet.session import ship_package

#: Simple-8b: ids per word and bits per id, by selector.
PACKING = ((240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
           (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = (1 << 15) - 1
END_ID = 0
BLOCK_IDS = 1 << 18
BLOCKS_PER_FILE = 64
TEXT_BYTES_PER_TASK = 48 << 20
KNOWN_WORDS = 1_000_000
#: The tokenizer needs about 1 kB for each word that it encodes in one call.
WORDS_AT_ONCE = 1 << 16
TEXT_CHARS_AT_ONCE = 8 << 20
_HEAD = struct.Struct("<4sIQQQ")
#: Texts that are empty or have other white space than single spaces and line ends between words are encoded whole.
_ODD_SPACE = r"^$|^[ \n]|[ \n]$|[ \n][ \n]|[^\P{Z} ]|[\t\x0b-\r\x1c-\x1f\x{85}]"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escaped ids) of an array of unsigned 32-bit ids."""
    escaped = ids[ids >= ESCAPE].astype(np.uint32)
    small = np.minimum(ids, ESCAPE).astype(np.uint16)
    n = len(small)
    widest = PACKING.index((4, 15))
    step, chosen = np.full(n, 4, np.uint8), np.full(n, widest, np.uint8)
    # Ids that fit a denser selector also fit the ones before it, so ever fewer places are tried.
    places = None
    for selector in reversed(range(widest)):
        count, width = PACKING[selector]
        wide = np.zeros(n + count + 1, np.int32)
        np.cumsum(small >> width != 0, out=wide[1:n + 1])
        wide[n + 1:] = wide[n]
        if places is None:
            places = np.flatnonzero(wide[count:count + n] == wide[:n])
        else:
            places = places[wide[places + count] == wide[places]]
        if width == 0:
            places = places[places + count <= n]
        if not len(places):
            break
        step[places], chosen[places] = count, selector
    values = small.astype(np.uint64)
    starts, at, steps = [], 0, step.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    selectors = chosen[first].astype(np.uint64)
    words = selectors << np.uint64(60)
    padded = np.concatenate((values, np.zeros(240, np.uint64)))
    for selector in np.unique(selectors).tolist():
        count, width = PACKING[selector]
        if width:
            own = np.flatnonzero(selectors == selector)
            for slot in range(count):
                words[own] |= padded[first[own] + slot] << np.uint64(slot * width)
    return words, escaped


def unpack(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The n ids that `pack` put into these words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in PACKING])[selectors]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint32)
    for selector in np.unique(selectors).tolist():
        count, width = PACKING[selector]
        if width:
            own = np.flatnonzero(selectors == selector)
            mask = np.uint64((1 << width) - 1)
            for slot in range(count):
                out[first[own] + slot] = (words[own] >> np.uint64(slot * width)) & mask
    out = out[:n]
    out[out == ESCAPE] = escaped
    return out


def block_bytes(doc_ids: list, ids: list[np.ndarray]) -> bytes:
    """One block holding these documents' ids."""
    lengths = np.array([len(x) for x in ids], np.uint64)
    words, escaped = pack(np.concatenate(ids))
    missing = np.array([x is None for x in doc_ids], np.uint8)
    return b"".join((
        _HEAD.pack(b"S8B1", len(ids), int(lengths.sum()), len(words), len(escaped)),
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(), missing.tobytes(),
        (np.cumsum(lengths) - lengths).astype("<u8").tobytes(),
        words.astype("<u8").tobytes(), escaped.astype("<u4").tobytes(), b"\0"))


def read_blocks(content: bytes) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(doc_ids, offsets with the end, ids) of every block of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        magic, docs, n, words, escaped = _HEAD.unpack_from(content, at)
        if magic != b"S8B1":
            raise ValueError(f"no token block at byte {at}")
        at += _HEAD.size
        doc_ids, missing, offsets = take("<i8", docs), take("u1", docs), take("<u8", docs)
        packed = take("<u8", words)
        ids = unpack(packed, take("<u4", escaped), n)
        at += 1
        yield ([None if m else d for d, m in zip(doc_ids.tolist(), missing.tolist())],
               np.append(offsets, n).astype(np.int64), ids)


def _gather(flat: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[first : first + length], one after the other."""
    ends = np.cumsum(lengths)
    shift = np.repeat(first - (ends - lengths), lengths)
    return flat[np.arange(len(shift)) + shift]


class WordEncoder:
    """Encodes many texts at once with a byte-level BPE tokenizer, each different word once.

    Such a tokenizer never joins characters across a single space or line end between two
    words, so the ids of a text are those of its words in a row.  A word is kept with the line
    end or else the space before it.  The ids of known words lie in one array, from
    `first[i]` to `first[i + 1]`; Arrow finds the words, so none becomes a Python object.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # In this vocabulary a space is written \u0120 and a line end \u010a.
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token[0] in "\u0120\u010a"]] = True
        self.words = pa.array([], pa.string())
        self.first, self.known = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Places of different words among the known ones, after learning the new ones."""
        at = pc.index_in(words, self.words)
        if not at.null_count:
            return at.to_numpy()
        missing = at.is_null().to_numpy(zero_copy_only=False)
        at = at.fill_null(0).to_numpy().astype(np.int64)
        if len(self.words) > KNOWN_WORDS:  # keep the words met now
            used = at[~missing]
            lengths = np.diff(self.first)[used]
            self.known = _gather(self.known, self.first[used], lengths)
            self.words, self.first = self.words.take(pa.array(used)), np.append(0, np.cumsum(lengths))
            at[~missing] = np.arange(len(used))
        new = words.filter(pa.array(missing))
        # One text of all new words; the tokens that hold a space or line end part them.
        spaced = pc.if_else(pc.starts_with(new, "\n"), new, pc.binary_join_element_wise(" ", new, ""))
        ids = np.concatenate([self._plain("".join(spaced.slice(i, WORDS_AT_ONCE).to_pylist()))
                              for i in range(0, len(spaced), WORDS_AT_ONCE)])
        starts = np.flatnonzero(self.starts_word[ids])
        if len(starts) != len(new):
            raise ValueError("this tokenizer joins words; only byte-level BPE vocabularies fit")
        at[missing] = len(self.words) + np.arange(len(new))
        self.first = np.concatenate((self.first[:-1], len(self.known) + starts, [len(self.known) + len(ids)]))
        self.known = np.concatenate((self.known, ids))
        self.words = pa.concat_arrays([self.words, new])
        return at

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        column = pa.array(texts, pa.string())
        whole = pc.match_substring_regex(column, _ODD_SPACE).to_numpy(zero_copy_only=False)
        if whole.all():
            return [self._plain(text) for text in texts]
        # A line end goes before the first word; its token is left out again below.
        simple = pc.replace_substring(column.filter(pa.array(~whole)), "\n", " \n")
        split = pc.split_pattern(pc.binary_join_element_wise("\n", simple, ""), " ")
        coded = split.flatten().dictionary_encode()
        number = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        size = self.first[number + 1] - self.first[number]
        ids = _gather(self.known, self.first[number], size)
        ends = np.append(0, np.cumsum(size))[split.offsets.to_numpy()].tolist()
        found = iter([ids[a + 1:b] for a, b in zip(ends, ends[1:])])
        return [self._plain(text) if odd else next(found) for text, odd in zip(texts, whole.tolist())]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def encoded(parts: Iterable[pd.DataFrame], tokenizer_file: str) -> Iterator[tuple]:
    """(doc_id, ids with END_ID) of every row of frames with doc_id and text, in their order."""
    encode = word_encoder(tokenizer_file)
    rows, held = [], 0

    def flush() -> Iterator[tuple]:
        for (doc_id, _), ids in zip(rows, encode([text for _, text in rows])):
            yield doc_id, np.append(ids, np.uint32(END_ID))

    for part in parts:
        for row in zip(part["doc_id"].astype(object), part["text"]):
            rows.append(row)
            held += len(row[1])
            if held >= TEXT_CHARS_AT_ONCE:
                yield from flush()
                rows, held = [], 0
    if rows:
        yield from flush()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode the text of every document and write the ids in ascending doc_id order.

    END_ID follows each document.  A null text counts as empty.  Null doc_ids come first and
    equal ones stand in the order of their texts.  Other columns are ignored; an empty table
    gives files without blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0]

    def to_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, ids, held = [], [], 0
        for doc_id, own in encoded(parts, tokenizer_file):
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            ids.append(own)
            held += len(own)
            if held >= BLOCK_IDS:
                yield pd.DataFrame({"data": [block_bytes(doc_ids, ids)]})
                doc_ids, ids, held = [], [], 0
        if ids:
            yield pd.DataFrame({"data": [block_bytes(doc_ids, ids)]})

    ordered = (texts.repartitionByRange(partitions_for(size, TEXT_BYTES_PER_TASK), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    write_raw(ordered.mapInPandas(to_blocks, "data binary"), path, BLOCKS_PER_FILE)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: (doc_id, start, n_tokens, ids_crc32).

    `start` counts the ids of all documents before, over all files in name order.
    """
    ship_package(spark)

    def documents(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for name, content in zip(part["path"], part["content"]):
                base = 0
                for doc_ids, offsets, ids in read_blocks(content):
                    data = memoryview(ids.astype("<u4").tobytes())
                    cuts = offsets.tolist()
                    yield pd.DataFrame({
                        "path": name, "doc_id": pd.array(doc_ids, "Int64"), "within": base + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])]})
                    base += cuts[-1]

    files = read_raw(spark, path)
    rows = files.mapInPandas(
        documents, "path string, doc_id long, within long, n_tokens long, ids_crc32 long")
    rows = stored(rows, "token-index")
    before, total = {}, 0
    sizes = rows.groupBy("path").agg(F.sum("n_tokens")).collect()
    # By the numbers in their names: part 100000 comes after part 99999.
    for name, n in sorted(sizes, key=lambda f: [int(x) for x in re.findall(r"part-(\d+)|c(\d+)\D*$", f[0]) for x in x if x]):
        before[name] = total
        total += n
    starts = spark.createDataFrame(list(before.items()), "path string, base long")
    return rows.join(starts, "path").select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
