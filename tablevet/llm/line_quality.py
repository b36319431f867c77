"""Document quality by labelling lines as content or boilerplate.

A linear-chain conditional random field scores each line from its shape and each step from
one line to the next; Viterbi decoding finds the best labels for the whole document, and a
document is kept when enough of its characters lie in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import text_or_empty
from tablevet.session import ship_package

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LOWER_AND_WIDE = bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_CONTINUED = bytes(range(128, 192))
#: Labelled documents of each kind that the field is fitted on.
TRAINING_DOCS = 1500
#: Lines of a chain in training; a longer document gives several chains.
CHAIN_LINES = 40
MIN_WORDS = 50
MIN_CONTENT = 0.5
#: Upper ends of the steps that each measure of a line is cut into.
STEPS = (("symbols", (0.02, 0.08, 0.2)), ("upper", (0.1, 0.3, 0.7)), ("digits", (0.02, 0.1, 0.3)),
         ("marks", (0.04, 0.1, 0.2)), ("variety", (0.4, 0.7, 0.9)), ("word_length", (3, 8, 14)),
         ("words", (0, 3, 12)))
FEATURES = 1 + sum(len(ends) + 1 for _, ends in STEPS) + 1


def line_features(lines: list[bytes]) -> np.ndarray:
    """Positions of the features that hold in each line: one step per measure, and repetition."""
    measures = np.empty((len(lines), len(STEPS)))
    seen, repeated = set(), np.zeros(len(lines), bool)
    for i, line in enumerate(lines):
        words = line.split()
        n = max(1, len(line) - line.count(b" "))
        upper = len(line) - len(line.translate(None, _UPPER))
        lower = len(line) - len(line.translate(None, _LOWER_AND_WIDE))
        digits = len(line) - len(line.translate(None, _DIGITS))
        symbols = len(line) - len(line.translate(None, SYMBOLS))
        count = max(1, len(words))
        measures[i] = (symbols / n, upper / n, digits / n, max(0, n - upper - lower - digits) / n,
                       len(set(words)) / count, n / count, len(words))
        repeated[i] = bool(words) and line in seen
        seen.add(line)
    at, out = 1, []
    for k, (_, ends) in enumerate(STEPS):
        out.append(at + np.searchsorted(ends, measures[:, k]))
        at += len(ends) + 1
    out.append(np.where(repeated, at, 0))
    return np.stack(out, 1)


@dataclass(frozen=True)
class LineField:
    """Weights of the field: label 1 is content, label 0 boilerplate."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, lines: list[bytes]) -> list[int]:
        """The best label sequence (Viterbi)."""
        scores = self.emit[line_features(lines)].sum(1).tolist()
        (t00, t01), (t10, t11) = self.step.tolist()
        a, b = scores[0]
        back = []
        for x, y in scores[1:]:
            from_a, from_b = a + t00 >= b + t10, a + t01 >= b + t11
            back.append((0 if from_a else 1, 0 if from_b else 1))
            a, b = x + (a + t00 if from_a else b + t10), y + (a + t01 if from_b else b + t11)
        labels = [int(b >= a)]
        for pair in reversed(back):
            labels.append(pair[labels[-1]])
        return labels[::-1]


def fit(texts: list[bytes], good: list[int], rounds: int = 150) -> LineField:
    """Maximum-likelihood weights; every line of a labelled document carries its label.

    Without documents of both kinds every line counts as content.
    """
    emit, step = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if len(set(good)) < 2:
        emit[:, 1] = 1.0
        return LineField(emit, step)
    found, owner = [], []
    for d, text in enumerate(texts):
        rows = line_features(text.split(b"\n"))
        chains = [rows[i:i + CHAIN_LINES] for i in range(0, len(rows), CHAIN_LINES)]
        found += chains
        owner += [d] * len(chains)
    n, longest = len(found), max(map(len, found))
    x = np.zeros((longest, n, found[0].shape[1]), np.int64)
    there = np.zeros((longest, n), bool)
    for d, rows in enumerate(found):
        x[:len(rows), d], there[:len(rows), d] = rows, True
    y = np.broadcast_to(np.asarray(good)[owner], (longest, n))
    weight = there / np.bincount(owner, there.sum(0))[owner] / len(texts)
    truth = np.eye(2)[y] * weight[..., None]
    flat = x.reshape(-1, x.shape[2])
    both = there[1:]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[1:][both], y[1:][both]), weight[1:][both])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (emit, step)]
    for turn in range(1, rounds + 1):
        scores = emit[x].sum(2)
        forward = np.empty((longest, n, 2))
        backward = np.zeros((longest, n, 2))
        forward[0] = scores[0]
        for t in range(1, longest):
            forward[t] = np.where(there[t, :, None], scores[t] + np.logaddexp.reduce(
                forward[t - 1][:, :, None] + step, axis=1), forward[t - 1])
        for t in range(longest - 2, -1, -1):
            backward[t] = np.where(there[t + 1, :, None], np.logaddexp.reduce(
                step + (scores[t + 1] + backward[t + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        likely = np.exp(forward + backward - total[None, :, None]) * weight[..., None]
        joint = np.exp(forward[:-1, :, :, None] + step + (scores[1:] + backward[1:])[:, :, None, :]
                       - total[None, :, None, None]) * (weight[1:] * both)[..., None, None]
        slope = np.zeros_like(emit)
        gap = (truth - likely).reshape(-1, 2)
        for k in range(flat.shape[1]):
            for label in (0, 1):
                slope[:, label] += np.bincount(flat[:, k], gap[:, label], FEATURES)
        for w, g, (m, v) in zip((emit, step), (slope - 1e-4 * emit, pairs - joint.sum((0, 1)) - 1e-4 * step), moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.1 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
    return LineField(emit, step)


def train(docs: DataFrame, labels: DataFrame, per_kind: int = TRAINING_DOCS) -> LineField:
    """Fit on at most `per_kind` labelled documents of each quality, chosen by a hash of doc_id."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    kinds = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_kind) for q in (0, 1)]
    sample = kinds[0].unionByName(kinds[1])
    rows = (docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text", "quality").limit(2 * per_kind).collect())
    return fit([bytes(r.text) for r in rows], [r.quality for r in rows])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice."""
    n = len(words)
    if n < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
    pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
    _, which, count = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    twice = count[which] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= twice
    return int(covered.sum())


def measure(text: bytes, field: LineField, min_content: float) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content share, base_failed, kept)."""
    words = text.split()
    lines = text.split(b"\n")
    chars = len(text.translate(None, SPACE + _CONTINUED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    with_word = [x for x in lines if x.strip()]
    again = repeated_words(words)
    sizes = [len(x.translate(None, SPACE)) for x in lines]
    content = sum(s for s, label in zip(sizes, field.decode(lines)) if label) / max(1, sum(sizes))
    failed = len(words) < MIN_WORDS or 100 * again > 50 * len(words)
    return (len(words), chars, symbols, len(with_word) - len(set(with_word)), again, content, failed,
            not failed and content >= min_content)


SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "content_share double, base_failed boolean, kept boolean")


def line_quality(docs: DataFrame, field: LineField, min_content: float = MIN_CONTENT) -> DataFrame:
    """`docs` with a struct column `line_quality` that holds counts, content share and verdict.

    A document fails outright with under 50 words or when over half of its words lie in
    repeated 3-word windows; otherwise its content share decides.  A null text has no words
    and fails.  Every row is judged by its own text, so repeated rows get equal verdicts; an
    existing column named `line_quality` is replaced.
    """
    ship_package(docs.sparkSession)
    names = [x.split()[0] for x in SCHEMA.split(", ")]

    @F.pandas_udf(SCHEMA)
    def judged(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([measure(t, field, min_content) for t in part], columns=names)

    return docs.withColumn("line_quality", judged(text_or_empty().cast("binary")))
