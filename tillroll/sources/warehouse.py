"""Versioned storage for job output: `<root>/<stage>/<version>-<run id>/<table>`.

A stage writes all its tables to a new version directory, then commits it with a publish marker.
Readers use the latest published version. Output is therefore replaced atomically, and a run that
aborts or fails validation leaves the last good version in place. This module never deletes data:
`superseded` lists the directories that a retention policy may expire.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import MissingInputError
from tillroll.session import run_concurrently
from tillroll.sources import files

_PUBLISH_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 6
_VERSION_NUMBER_GLOB = "[0-9]" * _VERSION_DIGITS
_VERSION_DIR_GLOB = f"{_VERSION_NUMBER_GLOB}-*"


@dataclass(frozen=True)
class StageOutput:
    """Writer for the version directory of a running stage."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return them in input order."""
        return run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def report(self, table: str, metrics: DataFrame) -> DataFrame:
        """Write summary metrics as a Parquet table with a human-readable JSON copy."""
        stored_df = self.write(table, metrics)
        stored_df.write.json(self.path(f"{table}_json"), ignoreNullFields=False)
        return stored_df


@dataclass(frozen=True)
class Warehouse:
    """Versioned stage outputs under `root`. Only one run at a time may publish a given stage."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.run_id):
            raise ValueError(
                f"the run id {self.run_id!r} cannot be part of a folder name"
            )

    def _current(self, stage: str) -> str | None:
        markers = files.glob_paths(
            self.spark, f"{self.root}/{stage}", f"{_VERSION_DIR_GLOB}/{_PUBLISH_MARKER}"
        )
        return markers[-1].partition("/")[0] if markers else None

    def published_by(self, stage: str) -> str | None:
        """Return the ID of the run that published the current version of `stage`, if any."""
        version = self._current(stage)
        return version and version.partition("-")[2]

    def has_published(self, stage: str) -> bool:
        """Return whether this run has published `stage`, even if that version is now superseded."""
        pattern = f"{_VERSION_NUMBER_GLOB}-{self.run_id}/{_PUBLISH_MARKER}"
        return bool(files.glob_paths(self.spark, f"{self.root}/{stage}", pattern))

    def path(self, stage: str, table: str) -> str:
        """Return the directory of a table's current version."""
        version = self._current(stage)
        if version is None:
            raise MissingInputError(
                f"the stage {stage} has not been published in {self.root}"
            )
        return files.require_path(self.spark, f"{self.root}/{stage}/{version}/{table}")

    def read(self, stage: str, table: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        return self.spark.read.parquet(self.path(stage, table))

    @contextmanager
    def publish(self, stage: str) -> Iterator[StageOutput]:
        """Open a new version of `stage` and commit it if the context exits without an error."""
        versions = files.glob_paths(
            self.spark, f"{self.root}/{stage}", _VERSION_DIR_GLOB
        )
        next_version = int(versions[-1][:_VERSION_DIGITS]) + 1 if versions else 1
        version_dir = (
            f"{self.root}/{stage}/{next_version:0{_VERSION_DIGITS}d}-{self.run_id}"
        )
        yield StageOutput(self.spark, version_dir)
        files.touch(self.spark, f"{version_dir}/{_PUBLISH_MARKER}")

    def superseded(self) -> list[str]:
        """List version directories, published or not, older than their stage's current version."""
        versions = [
            p.split("/")
            for p in files.glob_paths(self.spark, self.root, f"*/{_VERSION_DIR_GLOB}")
        ]
        current = {stage: self._current(stage) or "" for stage in dict(versions)}
        return [
            f"{self.root}/{stage}/{name}"
            for stage, name in versions
            if name < current[stage]
        ]
