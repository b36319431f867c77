"""Shared column statistics: long-form cells, value counts, null and distinct counts,
exact ranks and quantiles.

All of them are single aggregates over the whole table (partial aggregation on the
map side, one shuffle of at most one row per distinct value), never a job per column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablevet.functions.exprs import col, is_float_type, value_text
from tablevet.session import shared_dir

# A selection pass cuts the values around a wanted rank at this many approximate quantiles.
SELECTION_STEPS = 1000


def columns_frame(spark, names: Sequence[str]) -> DataFrame:
    """A small DataFrame listing column names with their table position (bounded by C)."""
    rows = [(n, i + 1) for i, n in enumerate(names)]
    schema = "column string, col_pos int"
    return spark.createDataFrame(rows, schema)


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long view (`keep`..., column, value) of the chosen columns, values as text, nulls kept."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string")
    # Values are computed in their own projection, then stacked: expressions inside the
    # generator would be evaluated once per output row instead of once per input row.
    texts = df.select(*[col(k) for k in keep],
                      *[value_text(col(c), dtypes[c]).alias(f"_v{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_v{i}").alias("value")) for i, c in enumerate(columns)]
    return texts.select(*[col(k) for k in keep], F.inline(F.array(*structs)))


def value_counts(df: DataFrame, columns: Sequence[str], keep_nulls: bool = False) -> DataFrame:
    """(column, value, n): how often each exact value occurs in each column."""
    long = cells(df, columns)
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, n_missing, n_rows) in one pass over the table."""
    columns = list(columns if columns is not None else df.columns)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("col_pos"),
                        F.col(f"_m{i}").alias("n_missing"), F.col("_n").alias("n_rows"))
               for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*structs)))


def distinct_counts_frame(df: DataFrame, columns: Sequence[str] | None = None,
                          vc: DataFrame | None = None) -> DataFrame:
    """(column, col_pos, n_distinct) of non-null exact values; all-null columns give 0.
    `vc` may pass precomputed value counts of these columns."""
    columns = list(columns if columns is not None else df.columns)
    vc = value_counts(df, columns) if vc is None else vc.where(F.col("column").isin(columns))
    per_col = vc.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = columns_frame(df.sparkSession, columns)
    return (names.join(per_col, "column", "left")
            .select("column", "col_pos", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


# Largest group of distinct values ranked with one window task; bigger groups are cut
# into range buckets first.
WINDOW_GROUP_LIMIT = 2_000_000


def cumulative_counts(vc: DataFrame, groups: Sequence[str], value: str, count: str,
                      window_limit: int = WINDOW_GROUP_LIMIT) -> DataFrame:
    """Add `below` (count of smaller values in the group) and `total` to a value-count table.

    Exact, for values of any type that sorts.  Groups whose distinct values fit one task are
    ranked with a plain window.  Otherwise the table is cut into value ranges of at most about
    `window_limit` rows; range totals give each range's offset, and the running sum is taken
    only inside a range.
    """
    groups = list(groups)
    sizes = vc.groupBy(*groups).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d").alias("largest"), F.sum("_d").alias("rows"))
    size = sizes.collect()[0]
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*groups)
    if (size["largest"] or 0) <= window_limit:
        below = F.coalesce(F.sum(count).over(before(*groups).orderBy(value)), F.lit(0)).cast("bigint")
        return vc.withColumn("below", below).withColumn("total", F.sum(count).over(w_all))
    shared_dir(vc.sparkSession)
    # Stored, as a range's number must not change if a task runs again.
    ranges = (vc.repartitionByRange(2 * size["rows"] // window_limit + 1, *groups, value)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    tot = (ranges.groupBy(*groups, "_range").agg(F.sum(count).alias("_rn"))
           .withColumn("_off", F.coalesce(F.sum("_rn").over(before(*groups).orderBy("_range")), F.lit(0)))
           .withColumn("total", F.sum("_rn").over(w_all)).drop("_rn"))
    inside = F.coalesce(F.sum(count).over(before(*groups, "_range").orderBy(value)), F.lit(0))
    return (ranges.withColumn("_inside", inside).join(tot, groups + ["_range"])
            .withColumn("below", (F.col("_off") + F.col("_inside")).cast("bigint")).drop("_off", "_inside", "_range"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles with linear interpolation (position p·(n−1)) per numeric column.

    Nulls and NaN are left out; a column without values gives None.  The wanted ranks are found
    by selection: approximate quantiles give a few pivots around each rank, an exact count of the
    values between pivots tells where the rank lies, and the next pass looks only there.  A pass
    leaves about 1 value in 300, so few passes are needed at any size, and only pivots and counts
    reach the driver.
    """
    columns = list(columns)
    if not columns:
        return {}
    numbers = [col(c).cast("double") for c in columns]
    values = df.select(*[F.when(~F.isnan(x), x).alias(f"x{i}") for i, x in enumerate(numbers)]).persist()
    try:
        sizes: dict[int, int] = {}
        at: dict[tuple[int, int], float] = {}
        spans = [_Span(i) for i in range(len(columns))]
        while spans:
            grid = [k / SELECTION_STEPS for k in range(SELECTION_STEPS + 1)]
            found = _in_spans(values, spans, lambda s: F.col(f"x{s.column}")).groupBy("span").agg(
                F.count("*").alias("n"), F.percentile_approx("v", grid, 10 * SELECTION_STEPS).alias("grid")).collect()
            for r in found:
                span = spans[r["span"]]
                if span.ranks is None:
                    n = sizes[span.column] = r["n"]
                    span.ranks = sorted({min(int(p * (n - 1)) + k, n - 1) for p in probs for k in (0, 1)})
                span.set_pivots(r["grid"], r["n"])
            spans = [s for s in spans if s.pivots]
            counts: dict[int, dict[int, int]] = {}
            if spans:
                for r in _in_spans(values, spans, _Span.place).groupBy("span", "v").count().collect():
                    counts.setdefault(r["span"], {})[r["v"]] = r["count"]
            spans = [rest for k, s in enumerate(spans) for rest in s.narrow(counts[k], at)]
    finally:
        values.unpersist()

    def quantile(i: int, p: float) -> float | None:
        if i not in sizes:
            return None
        pos = p * (sizes[i] - 1)
        low = int(pos)
        a, b = at[i, low], at[i, min(low + 1, sizes[i] - 1)]
        return a if pos == low or a == b else (low + 1 - pos) * a + (pos - low) * b

    return {c: [quantile(i, p) for p in probs] for i, c in enumerate(columns)}


@dataclass
class _Span:
    """The values of a column strictly between `low` and `high`, which hold the wanted `ranks`."""

    column: int
    low: float | None = None
    high: float | None = None
    below: int = 0
    ranks: list[int] | None = None
    pivots: list[float] = field(default_factory=list)

    def holds(self) -> Column:
        x = F.col(f"x{self.column}")
        inside = x.isNotNull()
        if self.low is not None:
            inside &= x > self.low
        return inside if self.high is None else inside & (x < self.high)

    def set_pivots(self, grid: list[float], n: int) -> None:
        """The approximate quantiles on both sides of each rank, one step wider than their error."""
        near = set()
        for r in self.ranks:
            k = (r - self.below) * SELECTION_STEPS // max(n - 1, 1)
            near.update(grid[max(k - 1, 0):k + 3])
        self.pivots = sorted(near)

    def place(self) -> Column:
        """2k + 1 for a value equal to pivot k, 2k for one between pivots k − 1 and k."""
        x = F.col(f"x{self.column}")
        return sum(((x >= p).cast("int") + (x > p).cast("int") for p in self.pivots), F.lit(0))

    def narrow(self, counts: dict[int, int], at: dict[tuple[int, int], float]) -> list[_Span]:
        """Note the ranks that fall on a pivot in `at`; return the spans that hold the others."""
        rest, below = [], self.below
        for place in range(2 * len(self.pivots) + 1):
            n = counts.get(place, 0)
            here = [r for r in self.ranks if below <= r < below + n]
            k = place // 2
            if place % 2:
                at.update({(self.column, r): self.pivots[k] for r in here})
            elif here:
                low = self.pivots[k - 1] if k else self.low
                high = self.pivots[k] if k < len(self.pivots) else self.high
                rest.append(_Span(self.column, low, high, below, here))
            below += n
        return rest


def _in_spans(values: DataFrame, spans: Sequence[_Span], of: Callable[[_Span], Column]) -> DataFrame:
    """(span, v): `of` each span for every value that the span holds."""
    wide = values.select(*[F.when(s.holds(), of(s)).alias(f"v{k}") for k, s in enumerate(spans)])
    pieces = [F.struct(F.lit(k).alias("span"), F.col(f"v{k}").alias("v")) for k in range(len(spans))]
    return wide.select(F.inline(F.array(*pieces))).where("v is not null")


def schema_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def physical_numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                       T.FloatType, T.DoubleType, T.DecimalType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_float_type(f.dataType)]
