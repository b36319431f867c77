"""Operators against independent brute-force versions on small tables built here.

The rows below are made up for the tests: random numbers, invented labels and invented
CSV/ARFF lines, with odd rows (nulls, repeats, ties, quotes) mixed in.
"""

import csv
import io
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tablevet.operators import association, labels, outliers


def lop_brute(xs, ids, k, lam=3.0):
    """Local Outlier Probability by the definition, over all pairs."""
    n = len(xs)
    cols = list(zip(*xs))
    rng = []
    for c in cols:
        vals = [v for v in c if v is not None]
        r = max(vals) - min(vals) if vals and not isinstance(vals[0], str) else 0
        rng.append(r)

    def dist(a, b):
        tot, cnt = 0.0, 0
        for f in range(len(a)):
            if a[f] is None or b[f] is None:
                continue
            cnt += 1
            if isinstance(a[f], str):
                tot += a[f] != b[f]
            elif rng[f] > 0:
                tot += abs(a[f] - b[f]) / rng[f]
        return tot / cnt if cnt else 1.0

    nbrs = []
    for i in range(n):
        cand = sorted(((dist(xs[i], xs[j]), ids[j], j) for j in range(n) if j != i))[:k]
        nbrs.append(cand)
    pdist = [lam * math.sqrt(sum(d * d for d, _, _ in c) / len(c)) for c in nbrs]
    plof = []
    for i in range(n):
        m = sum(pdist[j] for _, _, j in nbrs[i]) / len(nbrs[i])
        plof.append(pdist[i] / m - 1 if m > 0 else 0.0)
    nplof = lam * math.sqrt(sum(p * p for p in plof) / n)
    return [max(0.0, math.erf(p / (nplof * math.sqrt(2)))) if nplof > 0 else 0.0 for p in plof]


def test_outlier_scores_match_brute_force(spark):
    random.seed(7)
    rows = []
    for i in range(80):
        a = random.gauss(0, 1) if i % 11 else None
        b = float(random.randint(0, 5))
        rows.append((i * 3 + 1, a, b))
    rows.append((999, 25.0, 5.0))
    rows.append((1000, 25.0, 5.0))
    df = spark.createDataFrame(rows, "id long, a double, b double")
    k = outliers.neighbour_count(len(rows))
    got = {r["id"]: r["score"] for r in outliers.outlier_scores(df, "id", ["a", "b"]).collect()}
    want = lop_brute([(a, b) for _, a, b in rows], [i for i, _, _ in rows], k)
    for (i, _, _), w in zip(rows, want):
        assert got[i] == pytest.approx(w, abs=1e-9)


def test_outlier_scores_with_categories_and_anchor_equivalence(spark):
    random.seed(3)
    rows = [(i, random.random() if i % 7 else None, random.choice(["x", "y", None]), random.choice(["p", "q"]))
            for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a double, c string, d string")
    exact = {r["id"]: r["score"] for r in outliers.outlier_scores(df, "id", ["a"], ["c", "d"]).collect()}
    k = outliers.neighbour_count(len(rows))
    want = lop_brute([(a, c, d) for _, a, c, d in rows], [i for i, *_ in rows], k)
    for (i, *_), w in zip(rows, want):
        assert exact[i] == pytest.approx(w, abs=1e-9)
    anchored = {r["id"]: r["score"] for r in outliers.approx_outlier_scores(df, "id", ["a"], ["c", "d"], anchors=1000).collect()}
    assert exact == pytest.approx(anchored)


def predictive_power_brute(rows, folds_of, k_bins=None):
    """One-feature rule on the other folds, class-weighted F1 vs. the better baseline."""
    labels_ = sorted({y for _, y in rows})
    preds = []
    for i, (x, y) in enumerate(rows):
        f = folds_of[i]
        train = [(xx, yy) for j, (xx, yy) in enumerate(rows) if folds_of[j] != f]
        same = [yy for xx, yy in train if xx == x]
        pool = same if same else [yy for _, yy in train]
        counts = {lab: pool.count(lab) for lab in labels_}
        preds.append(max(labels_, key=lambda lab: (counts[lab], [-ord(ch) for ch in lab])))
    n = len(rows)
    wf1 = 0.0
    for lab in labels_:
        tp = sum(1 for (x, y), p in zip(rows, preds) if y == lab and p == lab)
        sup = sum(1 for _, y in rows if y == lab)
        npred = sum(1 for p in preds if p == lab)
        pr = tp / npred if npred else 0.0
        rc = tp / sup if sup else 0.0
        wf1 += sup * (2 * pr * rc / (pr + rc) if pr + rc else 0.0)
    f1 = wf1 / n
    shares = [sum(1 for _, y in rows if y == lab) / n for lab in labels_]
    pm = max(shares)
    base = max(pm * 2 * pm / (1 + pm), sum(s * s for s in shares))
    return round(max(0.0, (f1 - base) / (1 - base)), 3) if base < 1 else 0.0


def test_predictive_power_matches_brute_force(spark):
    from pyspark.sql import functions as F

    random.seed(11)
    rows = []
    for i in range(300):
        x = random.choice(["a", "b", "c", "d"])
        y = "yes" if (x in ("a", "b")) ^ (random.random() < 0.15) else "no"
        rows.append((i, x, y))
    df = spark.createDataFrame(rows, "id long, x string, y string")
    got = association.predictive_power(df, "y", ["x"], [], "id").collect()[0]["score"]
    from tablevet.functions.exprs import seeded_hash

    folds = {r["id"]: r["f"] for r in df.select("id", F.pmod(seeded_hash(F.col("id")), F.lit(4)).alias("f")).collect()}
    want = predictive_power_brute([(x, y) for _, x, y in rows], [folds[i] for i, _, _ in rows])
    assert got == pytest.approx(want, abs=1e-9)
    assert got > 0.3


def confident_learning_brute(rows):
    """rows: (id, given, probs)."""
    k = len(rows[0][2])
    t = []
    for j in range(k):
        ps = [p[j] for _, g, p in rows if g == j]
        t.append(sum(ps) / len(ps) if ps else float("inf"))
    top = {i: min(range(k), key=lambda j: (-p[j], j)) for i, _, p in rows}
    conf = {}
    for i, g, p in rows:
        ok = [j for j in range(k) if p[j] >= t[j]]
        conf[i] = min(ok, key=lambda j: (-p[j], j)) if ok else None
    flagged = set()
    for gi in range(k):
        given = [(i, p) for i, g, p in rows if g == gi]
        c = {}
        for i, _ in given:
            if conf[i] is not None:
                c[conf[i]] = c.get(conf[i], 0) + 1
        total = sum(c.values())
        for j, cnt in c.items():
            if j == gi:
                continue
            m = round(cnt / total * len(given))
            cand = sorted(((-(p[j] - p[gi]), i) for i, p in given if top[i] != gi))[:m]
            flagged |= {i for _, i in cand}
    return top, flagged


def test_label_issues_match_brute_force(spark):
    random.seed(5)
    rows = []
    for i in range(120):
        true = random.randrange(3)
        given = true if random.random() > 0.15 else (true + 1) % 3
        w = [random.random() + (3.0 if j == true else 0.0) for j in range(3)]
        s = sum(w)
        rows.append((i, given, [v / s for v in w]))
    df = spark.createDataFrame(rows, "id long, label int, probs array<double>")
    got = {r["id"]: r for r in labels.label_issues(df, "id").collect()}
    top, flagged = confident_learning_brute(rows)
    assert {i for i, r in got.items() if r["is_label_issue"]} == flagged
    assert all(got[i]["predicted"] == top[i] for i in got)
    assert all(not r["is_label_issue"] or r["predicted"] != r["label"] for r in got.values())


def test_distances_to_a_sample_equal_plain_ones():
    """Numbers and categories with gaps, and categories that the sample lacks."""
    rng = np.random.default_rng(3)
    x = np.where(rng.random((60, 3)) < 0.2, np.nan, rng.random((60, 3)))
    c = rng.integers(1, 400, (60, 2)) * 10**15
    there = rng.random((60, 2)) > 0.2
    x[:3], there[:3] = np.nan, False
    c[:, 1] = c[:, 1] % (3 * 10**15)
    ids = np.arange(60)
    batch = pa.RecordBatch.from_pydict({
        "_id": ids, "_x": pa.array([[None if np.isnan(v) else v for v in r] for r in x], pa.list_(pa.float64())),
        "_c": pa.array([[int(v) if t else None for v, t in zip(*r)] for r in zip(c, there)], pa.list_(pa.int64()))})
    sample = (ids[:40], x[:40], c[:40], there[:40])
    found = np.concatenate([d for _, d in outliers._blocks([batch], sample, np.ones(3), 3, 2)])

    def plain(i, j):
        parts = [abs(a - b) for a, b in zip(x[i], x[j]) if not np.isnan(a) and not np.isnan(b)]
        parts += [float(c[i, f] != c[j, f]) for f in range(2) if there[i, f] and there[j, f]]
        return sum(parts) / len(parts) if parts else 1.0

    assert np.allclose(found, [[plain(i, j) for j in range(40)] for i in range(60)])
    assert outliers._codes([np.array([5, 9])], np.array([[9], [7], [0]]), np.array([[True], [True], [False]]), 1).tolist() == [[1], [2], [3]]
