"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Applies a stream to stored tables under one path, which also holds the query checkpoint.

    Each micro-batch is committed with its batch ID as the table version. A job restarted on the
    same path resumes from the checkpoint, and replaying an already committed micro-batch is a
    no-op. There is no watermark, because arbitrarily late data is accepted.
    """

    def __init__(self, source: DataFrame, path: str):
        self.spark = source.sparkSession
        self.source = source
        self.path = path

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()
