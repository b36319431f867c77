"""Phrases and their scores against plain counting, on small rows made up here."""

import collections
import random
import re

import pytest

from tablevet.llm import phrases


def plain_collocations(rows, words=3, least=3, top=2000, share=50):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            for n in range(1, words + 1):
                for i in range(len(own) - n + 1):
                    counts[lang][tuple(own[i:i + n])] += 1
    found = []
    for lang, own in counts.items():
        several = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in several.items():
            cuts = [(10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            longer = [b for q, b in several.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= share * a for b in longer):
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(4)
    odd = [None, "", " . ", "A  b\tc", "a b c. a b c\r\na b c", "ü ß é ü ß é ü ß é", "x" * 3000 + " y z", "a b " * 400, "\x1f \x85 q"]
    rows = [(rng.choice(["en", "de", None, "und", ""]), t) for t in odd * 2]
    for _ in range(150):
        text = "".join(rng.choice(["ka", "Lo", "mi", "neru", "é", "sto", "a"]) + rng.choice([" ", " ", " ", "  ", ". ", ",", "\n"])
                       for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "de", None]), text))
    return rows


@pytest.mark.parametrize("at_once, per_part", [(4 << 20, 1 << 23), (64, 50)])
def test_collocations_equal_plain_counting(spark, monkeypatch, at_once, per_part):
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "FINGERPRINTS_PER_PART", per_part)
    rows = made_up_rows()
    df = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    found = phrases.collocations(df, min_count=3, top=25).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, top=25)


def test_stretches_keep_every_phrase():
    rng = random.Random(6)
    for _ in range(300):
        text = b"".join(rng.choice([b"a", b"bb", b"c" * rng.randint(1, 40)]) + rng.choice([b" ", b" ", b" ", b"\n"])
                        for _ in range(rng.randint(0, 40)))
        want, found = collections.Counter(), collections.Counter()
        for piece in text.split(b"\n"):
            own = piece.split()
            want.update(tuple(own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
        hasher = phrases.Hasher(3)
        for part, repeated in phrases.stretches(text, 3, 25):
            for _, starts, ends in hasher(part, repeated, 0):
                found.update(tuple(part[a:b].split()) for a, b in zip(starts, ends))
        assert found == want


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    # Every phrase gets the same fingerprint.
    whole = phrases.Hasher.__call__
    monkeypatch.setattr(phrases.Hasher, "__call__", lambda self, *a: ((f * 0, s, e) for f, s, e in whole(self, *a)))
    import numpy as np
    text = b"a b a b c a b"
    found, starts, ends = list(phrases.Hasher(2)(text, 0, 0))[1]
    assert not found.any()
    same = phrases._equal_text(text, starts[:-1], starts[1:], ends[:-1] - starts[:-1])
    assert same.tolist() == [text[a:a + 3] == text[b:b + 3] for a, b in zip(starts, starts[1:])]
    long = b"0123456789abcdefX0123456789abcdefY0123456789abcdef"
    assert phrases._equal_text(long, np.array([0, 0]), np.array([17, 17]), np.array([16, 17])).tolist() == [True, False]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_frequent_fingerprints_take_few_jobs(spark, monkeypatch):
    # Parts are marked side by side, not in a job for each.
    monkeypatch.setattr(phrases, "FINGERPRINTS_PER_PART", 50)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    df = spark.createDataFrame(made_up_rows(), "lang string, text string").na.fill("")
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    spark.sparkContext.setJobGroup("fingerprints", "count and mark fingerprints")
    try:
        phrases.frequent_fingerprints(df, 3, 3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(coalesce, before)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fingerprints")) <= 5
