"""File system utilities that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

import hashlib
import re

from pyspark.sql import SparkSession

from tillroll.errors import MissingInputError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `MissingInputError` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"{path} does not exist")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the path, modification time and size, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = f"{status.getPath().toString()} {status.getModificationTime()} {summary.getLength()}"
    return hashlib.sha256(metadata.encode()).hexdigest()[:10]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob `pattern`, relative to `folder`."""
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
