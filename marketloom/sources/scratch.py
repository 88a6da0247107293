"""Checkpoints and working folders, all kept in the shared folder that ``spark.checkpoint.dir`` names.

Data there outlives any executor, so a job that loses one carries on from what it has written.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.files import hadoop_path
from marketloom.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode.

    Local mode falls back to a temporary directory that is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="marketloom-")
    sc.setCheckpointDir(temp_dir)
    _remove_on_exit(spark, temp_dir)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output directory.

    Paths are grouped by application ID so that a retention policy can delete them after the application ends.
    """
    return f"{shared_folder(spark)}/marketloom-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Like ``checkpoint``, but write a Parquet table so that Spark has accurate size statistics for join planning.

    The table gets a new directory private to this application, which is deleted when the application exits.
    """
    folder = new_scratch_path(df.sparkSession, name)
    table = write_table(df, folder, name)
    _remove_on_exit(df.sparkSession, folder)
    return table


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory for intermediate tables and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    try:
        yield folder
    finally:
        fs.delete(jvm_path, True)


def _remove_on_exit(spark: SparkSession, temp_dir: str) -> None:
    fs, jvm_path = hadoop_path(spark, temp_dir)
    fs.deleteOnExit(jvm_path)
