"""The shared folder for lakes and intermediate tables, and writes that run side by side."""

from __future__ import annotations

import functools
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A task that sorts or groups the rows of a few saved files can hold them in memory.
ROWS_PER_FILE = 250_000
# Held while scans are short, so that each setting is put back as it was.
_SCANS_LOCK = threading.Lock()


@functools.cache
def _local_root(application: str) -> str:
    return tempfile.mkdtemp(prefix="tillroll-")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  A local session
    without it gets one fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for lake and checkpoint data")
    return _local_root(spark.sparkContext.applicationId)


def new_name(purpose: str) -> str:
    """A folder name that no other run uses."""
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder under the shared one."""
    return os.path.join(scratch_root(spark), new_name(purpose))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh shared folder, so later steps and lost executors read the same rows."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Let each task read at most 16 MB of stored files meanwhile, so that it can sort its rows in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    with _SCANS_LOCK:
        before = spark.conf.get(name)
        spark.conf.set(name, "16m")
        try:
            yield
        finally:
            spark.conf.set(name, before)


def at_once(*jobs: Callable[[], None]) -> None:
    """Run Spark jobs that don't depend on each other side by side, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()
