"""Helpers for reading a landing folder as a stream and running streaming jobs on it.

No job uses a watermark, because records can arrive months late and must still be processed. Each
job checkpoints next to its output, so restarting with the same folder resumes where it stopped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offercast.schemas import TABLE_SCHEMAS, to_ddl

_POLL_SECONDS = 1


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving under `folder`, using the declared schema of `table`."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval `every`, such as '5 minutes'.

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@dataclass(frozen=True)
class StreamJob:
    """A handle to running queries. `read` returns the current contents of their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return their output. If one fails, stop them all."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
