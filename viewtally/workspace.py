"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.filesystem import Location

Result = TypeVar("Result")

_LOCAL_FOLDER_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a folder that goes when Python ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _LOCAL_FOLDER_LOCK:
        return _local_temp_dir().name


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the folder for a job's tables: ``out_dir`` if set, otherwise a new shared path."""
    return str(out_dir).rstrip("/") if out_dir else _unique_path(spark, "tables")


def scratch_path(spark: SparkSession) -> str:
    """Create a shared folder that is removed on application exit and return an unused path in it."""
    folder = Location(spark, _unique_path(spark, "scratch"))
    folder.make_temporary()
    return f"{folder.path}/files"


def materialize(frame: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``frame`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. Output is partitioned by ``split_by``, if set, to enable partition pruning.
    """
    path = scratch_path(frame.sparkSession)
    frame.write.parquet(path, partitionBy=split_by)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return materialized_df.select(*frame.columns) if split_by else materialized_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so their tasks share the available cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession, total_size: float, size_per_task: int) -> int:
    """Return the task count for a target ``size_per_task``, at least the default parallelism."""
    return max(ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="viewtally-", ignore_cleanup_errors=True)


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
