"""Toxicity by compression distance.

Text compresses better with a dictionary trained on text like it.  Two zstandard
dictionaries are trained, one with passages typical of toxic documents and one on ordinary
text; each window of a document is compressed with both.  How many windows gain how many
bytes from the toxic dictionary gives the score, through thresholds and weights calibrated
on labelled documents that neither dictionary has seen.

Both dictionaries begin with the same ordinary text, so that windows without toxic words
compress alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import text_or_empty
from tablevet.session import ship_package

#: Labelled documents of each kind that are learned from, two thirds of them by the dictionaries.
TRAINING_DOCS = 1500
#: Windows of ordinary text that a dictionary is trained on, taken evenly from all of it.
TRAINING_WINDOWS = 40_000
WINDOW_WORDS = 6
SHARED_BYTES, OWN_BYTES = 12288, 2048
PIECE = 6
#: Bytes gained that count as a hit; calibration weighs them.
GAINS = (3, 4, 6)


def windows(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary's content; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=16 if size <= OWN_BYTES else 32, d=6).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _typical_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Per toxic text, its passages made of pieces that toxic texts hold far more often."""
    def held_by(texts: list[bytes]) -> Counter:
        return Counter(p for t in texts for p in {t[i:i + PIECE] for i in range(len(t) - PIECE + 1)})

    here, there = held_by(toxic), held_by(ordinary)
    least = max(3, 0.02 * len(toxic))
    telling = {p for p, n in here.items()
               if n >= least and n / len(toxic) > 6 * (there[p] + 1) / (len(ordinary) + 1)}
    out = []
    for t in toxic:
        marked = np.zeros(len(t), bool)
        for i in range(len(t) - PIECE + 1):
            if t[i:i + PIECE] in telling:
                marked[i:i + PIECE] = True
        out.append(np.frombuffer(t, np.uint8)[marked].tobytes())
    return [x for x in out if len(x) >= 8]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[Callable[[bytes], bytes]]:
        found = []
        for content in (self.ordinary, self.toxic):
            params = zstandard.ZstdCompressionParameters.from_level(
                4, dict_size=len(content), source_size=64, min_match=5,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=params)
            found.append(zstandard.ZstdCompressor(dict_data=held, compression_params=params).compress)
        return found


def measures(text: bytes, compressors: list[Callable]) -> list[float]:
    """What calibration weighs: share and number of windows by bytes gained, and the largest gain."""
    ordinary, toxic = compressors
    gains = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)] or [0])
    shares = [float((gains >= g).mean()) for g in GAINS]
    counts = [float(np.log1p((gains >= g).sum())) for g in GAINS]
    return [1.0, *(10 * s for s in shares), *counts, min(12.0, float(gains.max())) / 4, float(np.log1p(len(gains))) / 4]


def _weights(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [0.3] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty @ w
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, slope)
    return tuple(w.tolist())


def fit(texts: list[bytes], toxic: list[int]) -> ToxicityModel:
    """Train dictionaries and calibration; with one kind of label only, every score is 0 or 1 at that kind's side."""
    kinds = {k: list(dict.fromkeys(t for t, y in zip(texts, toxic) if y == k)) for k in (0, 1)}
    if not kinds[0] or not kinds[1]:
        return ToxicityModel(b"", b"", (4.0 if kinds[1] else -4.0, *[0.0] * (2 * len(GAINS) + 2)))
    learn = {k: [b" " + b" ".join(t.lower().split()) + b" " for i, t in enumerate(own) if i % 3 or len(own) < 3]
             for k, own in kinds.items()}
    plain = [w for t in learn[0] for w in windows(t)]
    plain = plain[::-(-len(plain) // TRAINING_WINDOWS) or 1]
    shared = _dictionary(plain, SHARED_BYTES)
    typical = _typical_passages(learn[1], learn[0]) or learn[1]
    model = ToxicityModel(shared + _dictionary(typical, OWN_BYTES), shared + _dictionary(plain, OWN_BYTES), ())
    compressors = model.compressors()
    rest = [(t, k) for k, own in kinds.items() for i, t in enumerate(own) if i % 3 == 0 or len(own) < 3]
    x = np.array([measures(t, compressors) for t, _ in rest])
    return ToxicityModel(model.toxic, model.ordinary, _weights(x, np.array([k for _, k in rest], float)))


def train(docs: DataFrame, labels: DataFrame, per_kind: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on at most `per_kind` labelled documents of each kind, chosen by a hash of doc_id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    kinds = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_kind) for k in (0, 1)]
    rows = (docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
            .join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text", "toxic").limit(2 * per_kind).collect())
    return fit([bytes(r.text) for r in rows], [r.toxic for r in rows])


def toxicity(docs: DataFrame, model: ToxicityModel) -> F.Column:
    """Score column between 0 and 1 for the text column of `docs`; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.array(model.weights)
        compressors = model.compressors() if model.toxic else [lambda w: w] * 2
        for part in parts:
            yield pd.Series([1 / (1 + np.exp(-np.clip(np.dot(measures(t, compressors), weights), -30, 30))) for t in part],
                            dtype=float)

    return score(text_or_empty().cast("binary"))
