"""tablevet: data-quality assessment and repair of tabular ML datasets on Spark.

The library reads a labelled table, infers or applies a semantic type per column,
runs the data-quality checks (missing values, duplicates, type integrity, outliers,
associations, label purity), scores them into an A-E readiness label and applies
the repairs a user accepts.  Every operator takes and returns Spark DataFrames and
is planned by Catalyst; nothing whole is pulled to the driver.
"""

from tablevet.dataset import Dataset, Settings

__all__ = ["Dataset", "Settings"]
