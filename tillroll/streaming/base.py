"""Base classes and deduplication helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.schemas import RAW_COLUMNS
from tillroll.sources.scratch import checkpoint


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate raw lines, emitting each in the micro-batch where it first appears."""
    # The state store compares keys byte by byte, so add 0 to normalize -0.0 to 0.0.
    lines = feed.select(*RAW_COLUMNS).withColumn(
        "unit_price", F.expr("unit_price + 0D")
    )
    return deduplicate_stream(lines)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a streaming DataFrame.

    Streaming `dropDuplicates` has no partial aggregation and shuffles all copies of a frequent row
    to one state partition. Deduplicate on the map side first to limit this skew.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).cast(batch.schema).to_batches()


class FeedJob(ABC):
    """Base class for streaming jobs that read the feed and write to a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @abstractmethod
    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, feed: DataFrame, **trigger: object) -> StreamingQuery:
        """Start a background query with an optional trigger, e.g. processingTime="1 minute"."""
        writer = self._writer(feed).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.table()


class UpsertJob(FeedJob):
    """A job that upserts rows in each micro-batch. Batch 0 is reserved for the initial load."""

    def _prepare(self) -> None:
        """Run the initial load, if the job has one and no earlier run has completed it."""

    def _changes(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return feed

    @abstractmethod
    def _apply(self, batch: int, changes: DataFrame) -> None:
        """Write one micro-batch of changes. The same batch may be replayed after a restart."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        self._prepare()
        writer = self._changes(feed).writeStream.outputMode("update")
        # Checkpoint each batch so stateful operators run exactly once, however often it is read.
        return writer.foreachBatch(
            lambda changes, batch_id: self._apply(batch_id + 1, checkpoint(changes))
        )
