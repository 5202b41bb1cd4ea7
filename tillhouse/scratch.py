"""Scratch storage that is shared by all executors and survives executor loss.

This module only deletes the randomly named folders that it created during the current run.
"""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.frames import union_by_name
from tillhouse.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_exit_stack = ExitStack()
atexit.register(_exit_stack.close)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    return _exit_stack.enter_context(tempfile.TemporaryDirectory(prefix="tillhouse-"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/tillhouse/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch folder path and delete the folder recursively on exit."""
    folder = new_scratch_path(spark, "work")
    file_system, path = resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        # If the JVM has already stopped, leave the folder rather than mask the job's outcome.
        with suppress(Py4JError, ConnectionError):
            file_system.delete(path, True)


@functools.cache
def _session_folder(spark: SparkSession) -> str:
    return _exit_stack.enter_context(working_folder(spark))


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files, kept until process exit, and read them back.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning
    and size statistics for join planning.
    """
    return _written(rows, f"{_session_folder(rows.sparkSession)}/{uuid.uuid4().hex}")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one query so that shared shuffles run only once."""
    combined = materialize(
        union_by_name(df.withColumn("_of", lit(i)) for i, df in enumerate(dfs))
    )
    return [
        combined.filter(col("_of") == i).select(*df.columns) for i, df in enumerate(dfs)
    ]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams don't accumulate files."""
    with working_folder(rows.sparkSession) as folder:
        yield _written(rows, folder)


def make_iteration_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes an iteration's result, then deletes the previous one."""
    cleanup_stack = _exit_stack.enter_context(ExitStack())

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        with cleanup_stack.pop_all():
            return cleanup_stack.enter_context(materialized(rows))

    return materialize_iteration


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at query end, ahead of garbage collection.

    Useful for jobs with several large steps that each write their result.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for multi-pass fitting. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
