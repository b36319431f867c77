"""Where jobs keep the tables they write between steps.

Written tables and checkpoints go to the shared folder the cluster names in
`spark.checkpoint.dir`.  Only when a session has none (a laptop or a test) does the
library create a private scratch folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tablevet-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder in which a resumable job keeps its state, the same on every call.

    It is named after the job and the files it reads (`inputs`, by path, size and time), so
    a job continues where it stopped, and changed input starts anew.
    """
    from pyspark.sql import functions as F

    marks = []
    for path in inputs:
        files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
        marks.append((path, str(files.agg(F.sum(F.col("h").cast("decimal(38,0)"))).first()[0])))
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(repr(marks).encode()).hexdigest()[:16]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (Arrow kernels and pandas UDFs).

    Clusters that install the package on every node need nothing; otherwise a zip of the
    package is added to the context once.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tablevet-pkg-")
    target = os.path.join(folder, "tablevet.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
