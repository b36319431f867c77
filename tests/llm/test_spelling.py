"""Spelling variants against comparing all pairs, on words made up here."""

import collections
import random
import re

import numpy as np
import pytest

from tablevet.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    p = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[p + 1:] == b[p + 1:] if len(a) == len(b) else a[p:] == b[p + 1:]


def test_pairs_equal_comparing_all():
    rng = random.Random(1)
    for _ in range(200):
        groups = [sorted({"".join(rng.choice("abé") for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 30))})
                  for _ in range(4)]
        words = [w for g in groups for w in g]
        group = np.repeat(np.arange(4), [len(g) for g in groups])
        size = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        found = []
        for a, b, at_end in spelling.pairs_one_edit_apart(codes, np.cumsum(size) - size, size, group):
            found += zip(a.tolist(), b.tolist(), at_end.tolist())
        want = []
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                if group[i] == group[j] and one_edit(a, b):
                    want.append((i, j, len(a) != len(b) and (a.startswith(b) or b.startswith(a))))
        assert sorted(found) == want


@pytest.mark.parametrize("group_words", [20_000, 3])
def test_variants_equal_comparing_all_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rng = random.Random(2)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 11))) for _ in range(12)] + ["aaaaaaa", "aaaaaaaa", "z" * 3000]
    texts = [None, "", "short Words 1234567", "×" * 7 + " " + "×" * 7]
    for _ in range(700):
        word = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "B", "É"])
        texts += ["".join(word) + rng.choice([", x", "-", "\n"])] * rng.choice([1, 1, 2, 30])
    texts += ["rrrrrrr"] * 300 + ["rrrrrrs"] * 25 + ["rrrrrss"] * 2
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = collections.Counter()
    for t in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None

    def root(w):
        return w if form[w] is None else root(form[w])

    found = spelling.spelling_variants(df).collect()
    assert sorted(map(tuple, found)) == sorted(
        (w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items())
    assert any(root(w) != form[w] for w in counts if form[w])


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
