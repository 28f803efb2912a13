"""Where a job keeps its files, and how it reads the input tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Load time used when a caller names none, fixed so that reruns of a job are
# reproducible row for row.
DEFAULT_LOAD_TIME = datetime(2019, 7, 1, 0, 0, 0)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a folder under the SQL warehouse directory is used and
    registered as the checkpoint folder, so later ``checkpoint()`` calls agree.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tripstar_checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tripstar/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small text file to any storage that Spark can reach; readers see it whole or not at all."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    # Spark's readers skip names that begin with an underscore.
    unfinished, finished = hadoop.Path(folder, f"_{name}"), hadoop.Path(folder, name)
    files = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(unfinished)
    try:
        out.write(text.encode())
    finally:
        out.close()
    if not files.rename(unfinished, finished):
        raise OSError(f"{finished} could not be written")
