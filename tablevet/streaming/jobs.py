"""Structured Streaming jobs over arriving census rows and edit-log rows.

Each job reads its source as a file stream with a checkpoint in the run folder, so a
restarted query resumes after the last committed micro-batch.  Stateful results are
kept either by Spark's own state store (deduplication, windowed aggregation with a
watermark) or by merging each micro-batch into a versioned keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.functions.exprs import col, is_float_type
from tablevet.streaming import state

# Bytes of input in one micro-batch.  Each batch has a fixed cost and rewrites the tables it merges into, so
# their number follows the size of the input and not how many files it came in.
BATCH_BYTES = 1 << 30
# Columns of a census form that are not answers.
FORM_COLUMNS = ("record_id", "site_id", "collected_at", "loaded_at")
HOT_SITE = 7301


def _source(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over the Parquet table at `path` (a folder, or one file of a folder),
    in file order, with about BATCH_BYTES of files per micro-batch."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _event_time(df: DataFrame, column: str) -> DataFrame:
    """Watermarks need a TIMESTAMP; local (no time zone) times count as UTC in any session zone."""
    c = col(column)
    seconds = F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return df.withColumn(f"_{column}_ts", F.timestamp_seconds(seconds))


def dedup_stream(spark: SparkSession, source_path: str, out_dir: str, watermark: str = "60 days") -> str:
    """Append each census record once (first copy by record_id) to a clean Parquet table.

    Deduplication state is bounded by the loaded_at watermark; the file sink and the
    checkpoint make the append exactly-once across restarts.
    """
    rows = _source(spark, source_path)
    deduped = (_event_time(rows, "loaded_at").withWatermark("_loaded_at_ts", watermark)
                   .dropDuplicatesWithinWatermark(["record_id"]).drop("_loaded_at_ts"))
    q = (deduped.writeStream.format("parquet").option("path", f"{out_dir}/clean")
               .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out_dir}/clean"


def _missing_cells(schema) -> "F.Column":
    answers = [f for f in schema.fields if f.name not in FORM_COLUMNS]
    terms = []
    for f in answers:
        x = col(f.name)
        miss = x.isNull() | F.isnan(x) if is_float_type(f.dataType) else x.isNull()
        terms.append(F.when(miss, 1).otherwise(0))
    return sum(terms, F.lit(0))


def daily_quality_stream(spark: SparkSession, source_path: str, out_dir: str, watermark: str = "60 days") -> DataFrame:
    """Per collection day: rows, distinct records, missing answer cells, null labels and
    rows of the busiest site, kept current as late rows arrive.

    Two streaming queries share the source: a windowed aggregate of every row and a
    windowed count of records deduplicated within the watermark.  Both run in update
    mode and merge changed days into versioned day tables.
    """
    rows = _source(spark, source_path)
    schema = rows.schema
    rows = _event_time(rows, "collected_at")
    day = F.window("_collected_at_ts", "1 day")
    counts = (rows.withWatermark("_collected_at_ts", watermark).groupBy(day.alias("w"))
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(_missing_cells(schema)).alias("n_missing_cells"),
                       F.count_if(col("income").isNull()).alias("n_null_income"),
                       F.count_if(col("site_id") == HOT_SITE).alias("n_hot_site")))
    records = (rows.withWatermark("_collected_at_ts", watermark)
                   .dropDuplicatesWithinWatermark(["record_id"])
                   .groupBy(day.alias("w")).agg(F.count(F.lit(1)).alias("n_records")))

    def merger(root, cols):
        def replace_days(old: DataFrame | None, new: DataFrame) -> DataFrame:
            return new if old is None else old.join(new.select("day"), "day", "left_anti").unionByName(new)

        def merge(batch: DataFrame, batch_id: int) -> None:
            day = F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int")).cast("timestamp_ntz")
            state.merge_rows(batch.select(day.alias("day"), *cols), ["day"], root, batch_id, replace_days)
        return merge

    q1 = (counts.writeStream.outputMode("update")
                .foreachBatch(merger(f"{out_dir}/days", ["n_rows", "n_missing_cells", "n_null_income", "n_hot_site"]))
                .option("checkpointLocation", f"{out_dir}/checkpoint_days").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2 = (records.writeStream.outputMode("update")
                 .foreachBatch(merger(f"{out_dir}/records", ["n_records"]))
                 .option("checkpointLocation", f"{out_dir}/checkpoint_records").trigger(availableNow=True).start())
    q2.awaitTermination()
    days = state.read_rows(spark, f"{out_dir}/days", "day timestamp_ntz, n_rows bigint, n_missing_cells bigint, "
                                                     "n_null_income bigint, n_hot_site bigint")
    recs = state.read_rows(spark, f"{out_dir}/records", "day timestamp_ntz, n_records bigint")
    return (days.join(recs, "day", "left")
                .select("day", F.col("n_rows").cast("bigint"), F.coalesce("n_records", F.lit(0)).cast("bigint")
                        .alias("n_records"), F.col("n_missing_cells").cast("bigint"),
                        F.col("n_null_income").cast("bigint"), F.col("n_hot_site").cast("bigint")))


def cell_edit_stream(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Keep a table of current cell values: per (dataset, row_id, column_name) the edit
    with the largest edit_seq wins, whenever it arrives; n_edits counts distinct edits.

    Two tables share their buckets: the distinct edits seen so far, so that a repeated row is
    counted once, and the current cells.  A micro-batch rewrites the buckets of its own cells.
    """
    edits = _source(spark, source_path)
    cells = edits.where((F.col("action") == "set_cell") & F.col("row_id").isNotNull()
                        & F.col("column_name").isNotNull())
    key = ["dataset", "row_id", "column_name"]
    cells = cells.select(*key, "edit_seq", "new_value")

    def add_edits(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return (new if old is None else old.unionByName(new)).dropDuplicates([*key, "edit_seq", "new_value"])

    def current(_: DataFrame | None, seen: DataFrame) -> DataFrame:
        last = F.max(F.struct("edit_seq", "new_value"))
        return seen.groupBy(*key).agg(last["new_value"].alias("new_value"), last["edit_seq"].alias("edit_seq"),
                                      F.count("*").alias("n_edits"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = state.merge_rows(batch, key, f"{out_dir}/seen", batch_id, add_edits)
        state.merge_rows(seen, key, f"{out_dir}/cells", batch_id, current)

    q = (cells.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out_dir}/checkpoint")
              .trigger(availableNow=True).start())
    q.awaitTermination()
    return state.read_rows(spark, f"{out_dir}/cells", cells.select(*key, "new_value", "edit_seq").schema.add("n_edits", "long"))
