"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.workspace import create_summary_table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in a single folder.

    Restarting on the same folder resumes from the checkpoint. Spark replays the last incomplete
    micro-batch, and writes are idempotent because each table skips batch IDs it already committed.

    Attributes:
        columns: The input columns to select, since Spark cannot prune through ``foreachBatch``.
    """

    columns: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "10 minutes").

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.select(*self.columns)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df).awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # No data has arrived yet. Create the tables from an empty batch with no batch ID.
            self.process(
                create_summary_table(self.spark, [], stream_df.schema.toDDL()), None
            )
            return self.read()
