"""Row outliers (check 14): Local Outlier Probabilities over Gower distance.

`outlier_scores` finds the neighbours of every row among all rows (see `neighbours`);
`approx_outlier_scores` searches a bounded sample that every executor holds.  The
remaining steps are joins and aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.functions.exprs import col, seeded_hash
from tablevet.operators.neighbours import nearest_rows
from tablevet.session import ship_package

# Distance cells computed at once inside a task (rows × reference rows); few enough for the processor's cache.
BLOCK_CELLS = 80_000


def neighbour_count(n_rows: int, cap: int = 10_000) -> int:
    """k = min(m − 1, max(5, floor(fraction · m))) with m = min(N, cap).

    fraction = min(1, 5/m) below 25 rows, else √m/m rounded to 2 places.
    """
    m = min(n_rows, cap)
    if m <= 1:
        return 0
    fraction = min(1.0, 5 / m) if m < 25 else round(math.sqrt(m) / m, 2)
    return int(min(m - 1, max(5, math.floor(fraction * m))))


def _encode(df: DataFrame, id_col: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    num = [F.when(~F.isnan(col(c).cast("double")), col(c).cast("double")) for c in numeric]
    cat = [F.when(col(c).isNotNull(), F.xxhash64(col(c).cast("string"))) for c in categorical]
    return df.select(
        col(id_col).cast("bigint").alias("_id"),
        (F.array(*num) if num else F.array().cast("array<double>")).alias("_x"),
        (F.array(*cat) if cat else F.array().cast("array<bigint>")).alias("_c"),
    )


def _to_numpy(tbl: pa.Table, n_num: int, n_cat: int):
    ids = tbl.column("_id").to_numpy()
    n = len(ids)
    if n_num:
        flat = tbl.column("_x").combine_chunks().flatten()
        x = flat.to_numpy(zero_copy_only=False).astype(float).reshape(n, n_num)
    else:
        x = np.zeros((n, 0))
    if n_cat:
        flat = tbl.column("_c").combine_chunks().flatten()
        cm = (~flat.is_null().to_numpy(zero_copy_only=False)).reshape(n, n_cat)
        c = flat.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, n_cat)
    else:
        cm = np.zeros((n, 0), dtype=bool)
        c = np.zeros((n, 0), dtype=np.int64)
    return ids, x, c, cm


def _gower(x, c, cm, rx, rc, rcm, inv_range, dtype=np.float64):
    """Gower distance block: mean over features present in both rows; 1 if none shared.

    Numbers contribute |a − b| / range (a zero or infinite range contributes 0),
    categories, coded by `_codes`, 0 or 1.  Missing values are handled by counting: the shared-feature count
    is F minus each side's missing features plus the features missing on both, so only
    features with gaps on both sides cost an extra pass.  `dtype` float32 halves the
    memory traffic where distances need not be exact.
    """
    n, m = x.shape[0], rx.shape[0]
    total = np.zeros((n, m), dtype=dtype)
    buf = np.empty((n, m), dtype=dtype)
    miss_a = np.zeros(n, dtype=dtype)
    miss_b = np.zeros(m, dtype=dtype)
    both = None
    xs, rxs = x.astype(dtype, copy=False), rx.astype(dtype, copy=False)
    for f in range(x.shape[1]):
        xa, xb = xs[:, f], rxs[:, f]
        na, nb = np.isnan(xa), np.isnan(xb)
        gap_a, gap_b = na.any(), nb.any()
        if gap_a:
            miss_a += na
        if gap_b:
            miss_b += nb
        if gap_a and gap_b:
            both = np.zeros((n, m), dtype=dtype) if both is None else both
            both[na] += nb
        if inv_range[f] == 0:
            continue
        np.subtract(np.where(na, 0, xa)[:, None], np.where(nb, 0, xb)[None, :], out=buf)
        np.abs(buf, out=buf)
        if gap_a:
            buf[na] = 0
        if gap_b:
            buf *= (~nb).astype(dtype)
        total += buf
    if c.shape[1]:
        mism = np.zeros((n, m), dtype=np.uint8 if c.shape[1] < 256 else np.uint16)
        neq = np.empty((n, m), dtype=bool)
        cat_a = np.zeros(n, dtype=dtype)
        cat_b = np.zeros(m, dtype=dtype)
        cat_both = None
        for f in range(c.shape[1]):
            na, nb = ~cm[:, f], ~rcm[:, f]
            gap_a, gap_b = na.any(), nb.any()
            # Every pair with a missing side is unequal exactly once; those pairs are taken out again below.
            np.not_equal(c[:, f][:, None], rc[:, f][None, :], out=neq)
            mism += neq.view(np.uint8)
            if gap_a:
                cat_a += na
            if gap_b:
                cat_b += nb
            if gap_a and gap_b:
                cat_both = np.zeros((n, m), dtype=dtype) if cat_both is None else cat_both
                cat_both[na] += nb
        total += mism
        total -= cat_a[:, None]
        total -= cat_b[None, :]
        if cat_both is not None:
            total += cat_both
            both = cat_both if both is None else both + cat_both
        miss_a += cat_a
        miss_b += cat_b
    count = dtype(x.shape[1] + c.shape[1]) - miss_a[:, None] - miss_b[None, :]
    if both is not None:
        count += both
    if count.min() > 0:
        return np.divide(total, count, out=total)
    return np.where(count > 0, total / np.maximum(count, 1), dtype(1.0))


def _neighbours(d, bid, rid, k):
    """Indices (into the reference) and distances of the k nearest reference rows of each
    row of a distance block, ordered by (distance, id); the row itself is excluded."""
    d[bid[:, None] == rid[None, :]] = np.inf
    kk = min(k, len(rid))
    if kk < d.shape[1]:
        part = np.argpartition(d, kk - 1, axis=1)
        sel = part[:, :kk]
        kth = np.take_along_axis(d, part[:, kk - 1:kk], 1)[:, 0]
        ties = (d <= kth[:, None]).sum(axis=1) > kk
    else:
        sel = np.tile(np.arange(d.shape[1]), (d.shape[0], 1))
        kth = None
        ties = np.zeros(d.shape[0], dtype=bool)
    sel = np.take_along_axis(sel, np.argsort(rid[sel], axis=1, kind="stable"), 1)
    sel = np.take_along_axis(sel, np.argsort(np.take_along_axis(d, sel, 1), axis=1, kind="stable"), 1)
    # Rows with ties at the k-th distance choose among all tied candidates by id.
    for i in np.nonzero(ties)[0]:
        row = d[i]
        cand = np.nonzero(row <= kth[i])[0]
        sel[i] = cand[np.lexsort((rid[cand], row[cand]))[:kk]]
    return sel, np.take_along_axis(d, sel, 1)


def _scaled(x, inv_range):
    """Numbers divided by their feature's range, so a distance term is a plain |a − b|;
    a feature with zero or infinite range keeps only its missing marks."""
    out = x * np.where(inv_range == 0, 1.0, inv_range)
    for f in np.nonzero(inv_range == 0)[0]:
        out[:, f] = np.where(np.isnan(x[:, f]), np.nan, 0.0)
    return out


def _codes(levels, c, there, missing):
    """Categories as places in the reference's levels, in as few bytes as they need.

    Values that the reference lacks share a code that it never has; missing ones get the code
    `missing` places behind that.  Columns are contiguous.
    """
    out = np.empty(c.shape, dtype=np.min_scalar_type(max((len(v) for v in levels), default=0) + 2), order="F")
    for f, known in enumerate(levels):
        place = np.searchsorted(known, c[:, f])
        held = np.append(known, 0)[place] == c[:, f]
        held &= place < len(known)
        out[:, f] = np.where(there[:, f], np.where(held, place, len(known)), len(known) + missing)
    return out


def _blocks(batches, ref, inv_range, n_num, n_cat, dtype=np.float64):
    rid, rx, rc, rcm = ref
    rx = np.asfortranarray(_scaled(rx, inv_range), dtype=dtype)
    levels = [np.unique(rc[rcm[:, f], f]) for f in range(n_cat)]
    rc, rcm = _codes(levels, rc, rcm, 1), np.asfortranarray(rcm)
    for batch in batches:
        tbl = pa.Table.from_batches([batch])
        if tbl.num_rows == 0:
            continue
        ids, x, c, cm = _to_numpy(tbl, n_num, n_cat)
        x, c = _scaled(x, inv_range), _codes(levels, c, cm, 2)
        step = max(1, BLOCK_CELLS // max(1, len(rid)))
        for s in range(0, len(ids), step):
            bid = ids[s:s + step]
            yield bid, _gower(x[s:s + step], c[s:s + step], cm[s:s + step], rx, rc, rcm, inv_range, dtype)


def _pdist_batches(batches, ref, inv_range, k, n_num, n_cat, lam, ref_pdist=None, dtype=np.float64):
    """(id, pdist, mean neighbour pdist) per row: pdist = λ·sqrt(mean d²) over the k
    nearest reference rows; the neighbour mean needs the reference rows' own pdist."""
    rid = ref[0]
    ids, pds, mps = [], [], []
    for bid, d in _blocks(batches, ref, inv_range, n_num, n_cat, dtype):
        sel, dd = _neighbours(d, bid, rid, k)
        dd = dd.astype(np.float64)
        ok = np.isfinite(dd)
        sq = np.where(ok, dd * dd, 0.0).sum(axis=1)
        cnt = ok.sum(axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            pdist = lam * np.sqrt(sq / np.maximum(cnt, 1))
            if ref_pdist is not None:
                mp = np.where(ok, ref_pdist[sel], 0.0).sum(axis=1) / np.maximum(cnt, 1)
            else:
                mp = np.full(len(bid), np.nan)
        ids.append(bid)
        pds.append(pdist)
        mps.append(mp)
    if ids:
        yield pa.RecordBatch.from_pydict({"_id": pa.array(np.concatenate(ids), pa.int64()),
                                          "pdist": pa.array(np.concatenate(pds), pa.float64()),
                                          "mpj": pa.array(np.concatenate(mps), pa.float64())})


def _erf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: math.erf(v) if v is not None and not math.isnan(v) else float("nan"))


erf_udf = F.pandas_udf(_erf, T.DoubleType())


def outlier_scores(df: DataFrame, id_col: str, numeric: Sequence[str], categorical: Sequence[str] = (),
                   k: int | None = None, extent: float = 3.0, cell_rows: int | None = None) -> DataFrame:
    """(id, score): Local Outlier Probability of every row over the given features.

    Neighbours are searched among all rows.  k defaults to `neighbour_count(N)`; `cell_rows`
    sets the rows that one task owns.  Ids are distinct integers and decide ties.
    """
    n_rows = df.count()
    if n_rows < 2:
        return df.sparkSession.createDataFrame([], f"`{id_col}` bigint, score double")
    k = max(1, min(k or neighbour_count(n_rows), n_rows - 1))
    found = nearest_rows(df, id_col, numeric, categorical, k, n_rows, cell_rows)
    spread = found.select("_id", (F.lit(float(extent)) * F.col("spread")).alias("pdist"))
    around = (found.select("_id", F.explode("nearest").alias("near"))
              .join(spread.select(F.col("_id").alias("near"), F.col("pdist").alias("of_near")), "near")
              .groupBy("_id").agg(F.avg("of_near").alias("mpj")))
    return _probabilities(spread.join(around, "_id"), id_col, float(extent))


def number_rows(df: DataFrame, order_col: str) -> DataFrame:
    """`df` with distinct integers `_row_id` that ascend with `order_col`, for tables whose ids repeat.

    The numbers are stored in the checkpoint folder, so that every use sees the same ones.
    """
    placed = df.repartitionByRange(col(order_col)).sortWithinPartitions(col(order_col))
    return placed.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()


def _probabilities(spreads: DataFrame, id_col: str, lam: float) -> DataFrame:
    """Scores from each row's own spread (pdist) and its neighbours' mean (mpj)."""
    plof = spreads.select(
        "_id", F.when(F.col("mpj") > 0, F.col("pdist") / F.col("mpj") - 1).otherwise(0.0).alias("plof")).checkpoint()
    mean = plof.agg(F.avg(F.col("plof") * F.col("plof"))).first()[0] or 0.0
    scale = lam * math.sqrt(mean)
    score = F.greatest(F.lit(0.0), erf_udf(F.col("plof") / F.lit(scale * math.sqrt(2.0)))) if scale > 0 else F.lit(0.0)
    return plof.select(F.col("_id").alias(id_col), score.alias("score"))


def approx_outlier_scores(df: DataFrame, id_col: str, numeric: Sequence[str], categorical: Sequence[str] = (),
                          anchors: int = 10_000, extent: float = 3.0, seed: int = 42) -> DataFrame:
    """(id, score) like `outlier_scores`, with neighbours searched among a sample of the rows.

    The sample has the `anchors` rows with the smallest seeded hash; each executor gets a copy.
    """
    spark = df.sparkSession
    ship_package(spark)
    numeric, categorical = list(numeric), list(categorical)
    n_rows = df.count()
    if n_rows < 2:
        return spark.createDataFrame([], f"`{id_col}` bigint, score double")
    number = lambda c: F.when(~F.isnan(col(c).cast("double")), col(c).cast("double"))
    inv = np.zeros(len(numeric))
    if numeric:
        ranges = df.agg(*[F.max(number(c)) - F.min(number(c)) for c in numeric]).first()
        inv = np.array([1.0 / r if r and np.isfinite(r) else 0.0 for r in ranges])
    # Spread the rows over enough tasks for the distance work (input files may be a single row group).
    tasks = max(4 * spark.sparkContext.defaultParallelism, math.ceil(n_rows / 20_000))
    enc = _encode(df, id_col, numeric, categorical).repartition(tasks)
    sample = enc.withColumn("_h", seeded_hash(F.col("_id"), seed)).orderBy("_h", "_id").limit(anchors).drop("_h")
    n_ref = min(n_rows, anchors)
    k = max(1, min(neighbour_count(n_rows, cap=n_ref), n_ref - 1))
    nn, nc, lam = len(numeric), len(categorical), float(extent)
    dtype = np.float64 if n_ref >= n_rows else np.float32
    ref = _to_numpy(sample.toArrow(), nn, nc)
    bref = spark.sparkContext.broadcast(ref)
    schema = "_id bigint, pdist double, mpj double"

    def of_sample(batches):
        yield from _pdist_batches(batches, bref.value, inv, k, nn, nc, lam, None, dtype)

    known = {r["_id"]: r["pdist"] for r in sample.repartition(tasks).mapInArrow(of_sample, schema).collect()}
    spreads = spark.sparkContext.broadcast(np.array([known[i] for i in ref[0].tolist()], dtype=float))

    def of_all(batches):
        yield from _pdist_batches(batches, bref.value, inv, k, nn, nc, lam, spreads.value, dtype)

    return _probabilities(enc.mapInArrow(of_all, schema), id_col, lam)


def outlier_rows(df: DataFrame, scores: DataFrame, id_col: str, threshold: float | None = 0.8) -> DataFrame:
    """Rows scoring above `threshold` with their own columns, plus n_outliers and the
    highest score over all rows (None keeps every row)."""
    stats = scores.agg(F.count_if(F.col("score") > (threshold if threshold is not None else -1.0)).alias("n_outliers"),
                       F.max("score").alias("max_score")).collect()[0]
    kept = scores if threshold is None else scores.where(F.col("score") > threshold)
    return (df.join(kept, id_col)
              .withColumn("n_outliers", F.lit(stats["n_outliers"]).cast("bigint"))
              .withColumn("max_score", F.lit(stats["max_score"]).cast("double")))
