"""Language of web pages from several pieces of evidence.

The posterior of each language multiplies four parts: how likely the visible text is under
letter statistics, how often pages of the language declare what this page declares in its
markup, how often they have its address suffix, and how common the language is on its host.
The last three are learned from the pages themselves: text alone gives a first posterior,
whose sums by declaration, suffix and host are the counts.  Host counts are smoothed towards
those of the suffix, and these towards all pages, so a host with few pages follows its
surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import stored
from tablevet.session import ship_package

#: Documents of each language that the letter statistics are learned from.
TRAINING_DOCS = 1000
BUCKETS = 1 << 14
#: Letter groups of a page that count as independent; the rest repeat what they say.
MOST_GROUPS = 200.0
#: Pages' worth of weight that a host gets from its suffix, and a suffix from all pages.
PRIOR_PAGES = 5.0
_MARKUP = re.compile(rb"<(?:(script|style)\b|(!--))?|&#?\w+;", re.I)
_CLOSING = {b"script": re.compile(rb"</script\s*>", re.I), b"style": re.compile(rb"</style\s*>", re.I), b"!--": re.compile(b"-->")}
_LETTERS = np.ones(256, bool)
_LETTERS[:128] = False
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = True


def visible_text(html: bytes) -> bytes:
    """A page without tags, comments, scripts, styles and character references, each now a space.

    What is never closed counts as a plain tag, or as text without a `>` behind it.  A closing
    mark that is missing once is not looked for again, so time grows with the page's length.
    """
    kept, done, at, missing = [], 0, 0, set()
    while found := _MARKUP.search(html, at):
        at, end = found.end(), -1
        kind = (found[1] or found[2] or b"").lower()
        if found[0][:1] == b"&":
            end = at
        elif kind and kind not in missing:
            closing = _CLOSING[kind].search(html, at)
            end = closing.end() if closing else -1
            if not closing:
                missing.add(kind)
        if end < 0 and b">" not in missing:
            end = html.find(b">", found.start()) + 1 or -1
            if end < 0:
                missing.add(b">")
        if end < 0:
            at = found.start() + 1
            continue
        kept += [html[done:found.start()], b" "]
        done = at = end
    return b"".join([*kept, html[done:]])


def letter_groups(text: bytes) -> np.ndarray:
    """How often each hashed group of three bytes occurs in the words of a text."""
    t = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    t = np.where(_LETTERS[t], t, 32).astype(np.int64)
    keep = np.append(True, (t[1:] != 32) | (t[:-1] != 32))
    t = t[keep]
    groups = (t[:-2] * 65599 + t[1:-1] * 257 + t[2:]) * 2654435761 >> 12
    return np.bincount(groups & (BUCKETS - 1), minlength=BUCKETS)


def train_letters(docs: DataFrame, per_language: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """(languages, log-likelihoods by language and letter group) from labelled documents.

    At most `per_language` documents of each language are used, chosen by a hash.  Rows
    without text or language are left out.
    """
    known = docs.where("text is not null and lang is not null")
    languages = sorted(r.lang for r in known.groupBy("lang").count().collect())
    counts = np.full((len(languages), BUCKETS), 0.1)
    for k, language in enumerate(languages):
        own = known.where(F.col("lang") == language)
        # Ids are chosen first, so that only the chosen texts travel.
        chosen = own.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language).distinct()
        rows = (own.select("doc_id", F.col("text").cast("binary").alias("text"))
                .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(per_language).collect())
        for r in rows:
            counts[k] += letter_groups(bytes(r.text))
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _counts(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """Posterior sums of each language, by columns."""
    return rows.groupBy(by).agg(F.array(*[F.sum(F.col("first")[k]) for k in range(n)]).alias("own"))


def _smoothed(own: str, above: F.Column) -> F.Column:
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(own, above, lambda x, p: (x + F.lit(PRIOR_PAGES) * p) / (total + F.lit(PRIOR_PAGES)))


def page_languages(pages: DataFrame, languages: list[str], letters: np.ndarray) -> DataFrame:
    """(page_id, lang, probability, declared, suffix, host) for every page.

    A null html or url counts as empty: such a page is judged by what remains.  Ties go to
    the language that comes first in `languages`.  Repeated rows each count and each return;
    without any language, lang and probability are null.
    """
    n = len(languages)
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = pages.select(
        "page_id", F.coalesce("html", F.lit("")).cast("binary").alias("html"), host.alias("host"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1)).alias("declared"))
    if not n:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"), "declared", "suffix", "host")
    shared = spark.sparkContext.broadcast(letters.T.copy())

    @F.pandas_udf("array<double>")
    def by_text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for part in parts:
            out = []
            for html in part:
                found = letter_groups(visible_text(html))
                used = np.flatnonzero(found)
                total = max(1, found.sum())
                out.append((found[used] @ table[used]) * min(1.0, MOST_GROUPS / total))
            yield pd.Series(out)

    def normal(logs: str) -> F.Column:
        raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, y: a + y))

    rows = stored(rows.withColumn("logs", by_text("html")).drop("html").withColumn("first", normal("logs")), "page-evidence")
    overall = F.broadcast(_counts(rows, [], n).select(F.transform(
        F.coalesce("own", F.array(*[F.lit(0.0)] * n)), lambda x: (x + 1) / (F.aggregate("own", F.lit(0.0), lambda a, y: a + y) + n)).alias("all")))
    # Every table below holds one row per suffix, declaration or host, from partial sums.
    base = overall.first()[0]
    everywhere = F.array(*[F.lit(x) for x in base])
    suffixes = _counts(rows, ["suffix"], n).select("suffix", _smoothed("own", everywhere).alias("of_suffix"))
    declared = _counts(rows, ["declared"], n).select("declared", _smoothed("own", everywhere).alias("of_declared"))
    hosts = (_counts(rows, ["host", "suffix"], n).join(suffixes, "suffix")
             .select("host", "suffix", "of_suffix", _smoothed("own", F.col("of_suffix")).alias("of_host")))
    # P(declaration | language) is proportional to P(language | declaration) / P(language).
    joined = rows.join(hosts, ["host", "suffix"]).join(declared, "declared")
    fused = F.transform(F.arrays_zip("logs", "of_host", "of_declared", everywhere.alias("base")), lambda e: (
        e["logs"] + F.log(e["of_host"]) + F.log(e["of_declared"]) - F.log(e["base"])))
    scored = joined.withColumn("fused", fused).withColumn("posterior", normal("fused"))
    best = F.array_max("posterior")
    return scored.select(
        "page_id", F.array(*map(F.lit, languages))[F.array_position("posterior", best).cast("int") - 1].alias("lang"),
        best.alias("probability"), "declared", "suffix", "host")
