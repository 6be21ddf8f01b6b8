"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbstone.errors import MissingInputError, UnsafeOutputError
from kerbstone.toolkit.files import join_path, exists, matching
from kerbstone.toolkit.frames import create_local_dataframe


class StreamJob(ABC):
    """Applies a stream to the tables under ``folder`` with exactly-once semantics.

    Spark checkpoints each batch's input in the same folder and replays the last batch on restart.
    Table commits are tagged with their batch id, so a replay skips those already made.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the tables. Replaying the last batch is a no-op."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, with ``availableNow``."""
        checkpoint_path = join_path(self.folder, "progress")
        if matching(self.spark, self.folder, "*") and not exists(
            self.spark, checkpoint_path
        ):
            raise UnsafeOutputError(
                f"{self.folder} holds data but no record of what it came from"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: self.apply(df, f"batch{batch_id}")
            )
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return :meth:`result`."""
        self.start(stream_df).awaitTermination()
        try:
            return self.result()
        except MissingInputError:
            # No input has ever arrived, so initialise the tables with an empty batch.
            self.apply(
                create_local_dataframe(self.spark, [], stream_df.schema), "empty"
            )
            return self.result()
