"""Readers and writers: Parquet tables, uploaded CSV/ARFF files held as lines."""

from tablevet.sources.tables import ROW_ID, read_parquet, with_row_id, write_cleaned

__all__ = ["ROW_ID", "read_parquet", "with_row_id", "write_cleaned"]
