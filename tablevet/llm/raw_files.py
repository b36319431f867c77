"""Binary files written and read by Spark itself, in any store that Spark reaches.

Spark's text writer copies a string's bytes as they are and puts a separator after each row.
With a zero byte as separator, rows that end in a zero byte can leave it to the writer, and
the files hold exactly the bytes of the rows.  Files are committed like any Spark output, so
tasks can be repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_raw(rows: DataFrame, path: str, rows_per_file: int) -> None:
    """Write the binary column `data`, whose values all end in a zero byte, row after row."""
    body = F.expr("substring(data, 1, octet_length(data) - 1)").cast("string").alias("value")
    (rows.select(body).write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", rows_per_file).text(path))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of every file, one row each."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
