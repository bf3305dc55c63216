"""Base classes for streaming jobs, with checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from isoclime.sources.batch_tables import KeyedTable
from isoclime.sources.folders import Folder


class StreamJob(ABC):
    """A streaming query whose checkpoint and output are stored in one folder.

    On restart, Spark replays the last micro-batch with the same batch ID, and every job writes its
    output under that ID. Restarting a job on the same folder therefore never loses or duplicates data.
    """

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including any stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last stored batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. "5 minutes". If unset, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


class AggregateJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into `table`.

    There is no watermark, because late readings must always be included. State grows with the number
    of groups rather than readings, and Spark partially aggregates before the shuffle, as in batch mode.
    """

    output_mode = "update"
    table: KeyedTable

    def store(self, batch_df: DataFrame, batch: int) -> None:
        if self.table.changes.has(batch):
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        self.table.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self.table.read()
