"""Planting known defects into a clean table, to measure what the checks catch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablevet.functions.exprs import col, is_symbol_only
from tablevet.operators.integrity import string_mismatch
from tablevet.operators.profile import iqr_outliers


@dataclass(frozen=True)
class CopyRule:
    """Append a copy of every row matching `where`, with `id_offset` added to the id
    columns and the given columns replaced (for example a flipped label)."""

    where: Column
    id_offset: int
    replace: dict[str, Column] = field(default_factory=dict)


def inject_defects(df: DataFrame, columns: dict[str, Column], id_cols: Sequence[str],
                   copies: Sequence[CopyRule] = ()) -> DataFrame:
    """Project `df` through the defect expressions in `columns` (in that order), then
    append the copy rules' rows.  Every step is a projection, filter or union."""
    base = df.select(*[expr.alias(name) for name, expr in columns.items()])
    out = base
    for rule in copies:
        rows = df.where(rule.where).select(*[expr.alias(name) for name, expr in columns.items()])
        for c in id_cols:
            rows = rows.withColumn(c, F.col(c) + F.lit(rule.id_offset))
        for c, expr in rule.replace.items():
            rows = rows.withColumn(c, expr)
        out = out.unionByName(rows)
    return out


def row_findings(df: DataFrame, id_cols: Sequence[str], label: str, number: str, marks: str, words: str) -> DataFrame:
    """`df` with one boolean column for each row-level check, named after the defect it looks for.

    missing: `number` is null; outlier: it lies outside its Tukey fences; special: `marks` holds
    symbols only; mismatch: the value of `words` has other spellings; duplicate: an equal row has a
    smaller id, ids aside; conflict: an otherwise equal row has another label.  Nulls are equal.
    """
    fence = iqr_outliers(df, [number]).first()
    spellings = string_mismatch(df, [words], n_rows=1).select(F.col("value").alias(words), F.lit(True).alias("mismatch"))
    content = [c for c in df.columns if c not in id_cols and c != label]
    first, key = id_cols[-1], F.struct(*[col(c) for c in content])
    rows = df.withColumn("_content", key)
    labelled = rows.groupBy("_content", label).agg(F.min(first).alias("_first"))
    groups = (labelled.groupBy(F.col("_content").alias("_same"))
              .agg(F.collect_list(F.struct(col(label).alias("_label"), "_first")).alias("_each"))
              .select("_same", F.size("_each").alias("_labels"), F.inline("_each")))
    found = rows.join(groups, F.col("_content").eqNullSafe(F.col("_same")) & col(label).eqNullSafe(F.col("_label")))
    x = col(number)
    return found.join(spellings, words, "left").select(
        *[col(c) for c in df.columns], x.isNull().alias("missing"),
        F.coalesce((x < fence["lower"]) | (x > fence["upper"]), F.lit(False)).alias("outlier"),
        F.coalesce(is_symbol_only(col(marks)), F.lit(False)).alias("special"),
        F.coalesce("mismatch", F.lit(False)).alias("mismatch"),
        (F.col(first) > F.col("_first")).alias("duplicate"), (F.col("_labels") > 1).alias("conflict"))


def defect_recall(found: DataFrame, planted: dict[str, Column]) -> DataFrame:
    """(defect, n_planted, n_flagged, n_found, recall) of boolean columns that name defects.

    `planted` tells for each of them where the defect really is; recall is null if it is nowhere.
    """
    counts = F.inline(F.array(*[
        F.struct(F.lit(d).alias("defect"), F.col(f"p{i}").alias("n_planted"), F.col(f"f{i}").alias("n_flagged"),
                 F.col(f"b{i}").alias("n_found")) for i, d in enumerate(planted)]))
    totals = found.agg(*[F.count_if(x).alias(f"{n}{i}") for i, (d, there) in enumerate(planted.items())
                         for n, x in (("p", there), ("f", F.col(d)), ("b", there & F.col(d)))])
    return totals.select(counts).withColumn("recall", F.when(F.col("n_planted") > 0, F.col("n_found") / F.col("n_planted")))
