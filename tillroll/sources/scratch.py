"""Intermediate tables on shared storage, where they survive executor loss."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 * 2**20
PARTITION_BYTES = 4 * 2**20

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Readers and writers buffer a whole row group in memory, so check its size every few rows.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}

# Per-session stack with one entry per active cleanup context, each holding the original setting.
_shuffle_cleanup_state: dict[SparkSession, list[str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    It must be configured except in local mode, which defaults to a directory under
    `spark.local.dir` that Spark deletes when the session ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file:{SparkFiles.getRootDirectory()}/scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    # Checkpointing loses partitioning metadata; restoring it can save later aggregations a shuffle.
    return checkpointed_df.coalesce(max(1, checkpointed_df.rdd.getNumPartitions()))


def written(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet. Use this instead of `checkpoint` for iterative self-joins.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies, so it soon
    grows to millions of digits. Reading back from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the last active context exits."""
    with _shuffle_cleanup_lock:
        stack = _shuffle_cleanup_state.setdefault(spark, [])
        stack.append(stack[0] if stack else spark.conf.get(_FREE_SHUFFLES))
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            original_setting = stack.pop()
            if not stack:
                del _shuffle_cleanup_state[spark]
                spark.conf.set(_FREE_SHUFFLES, original_setting)


def materialize_with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Materialize `frame` with `written` and immediately delete its upstream shuffle files."""
    with _enable_shuffle_cleanup(frame.sparkSession):
        return written(frame)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `written` for materializing temporary tables with large rows.

    Each write cleans up its upstream shuffle files. The tables are stored in a dedicated
    directory that is deleted when the context exits.
    """
    temp_dir = new_scratch_path(spark, "passing")

    def materialize(frame: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        frame.write.options(**_SMALL_ROW_GROUPS).parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        with _enable_shuffle_cleanup(spark):
            yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with size statistics, coalesced according to its size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def partitions(self) -> int:
        return _estimate_partition_count(self.size_bytes)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast hint if small, else a sort-merge hint so AQE handles skew."""
        return (
            F.broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )


def _estimate_partition_count(size_bytes: int) -> int:
    return max(1, math.ceil(size_bytes / PARTITION_BYTES))


def measure(
    frame: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedTable:
    """Materialize a table of scalar columns, count its rows and estimate its size in bytes."""
    stored_df = materialize(frame)
    dtypes = stored_df.dtypes
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in dtypes
        if dtype == "string"
    ]
    row_size_sql = " + ".join([str(8 * (len(dtypes) + 1)), *string_sizes])
    [(row_count, size_bytes)] = stored_df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_sql}), 0)"
    ).collect()
    return SizedTable(
        stored_df.coalesce(_estimate_partition_count(size_bytes)), row_count, size_bytes
    )
