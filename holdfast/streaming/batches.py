"""Process a stream with ``foreachBatch``, resuming from the last checkpoint.

Spark replays the unfinished batch after a restart, so the batch function must be idempotent. No watermark is
set: these jobs accept arbitrarily late records and keep their state in tables rather than in the state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.runtime import temporary_results


def _writer(
    stream_df: DataFrame, process: Callable[[DataFrame], None], store: str
) -> DataStreamWriter:
    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with temporary_results(batch_df.sparkSession):
            process(batch_df)

    return stream_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{store}/progress"
    )


def process_available_batches(
    stream_df: DataFrame, process: Callable[[DataFrame], None], store: str
) -> None:
    """Process all available data in micro-batches, resuming from the checkpoint in ``store``, then return."""
    _writer(stream_df, process, store).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in the ``store`` folder."""

    spark: SparkSession
    store: str

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result. Intended for scheduled runs."""
        process_available_batches(stream_df, self.process, self.store)
        return self.result()

    def start(self, stream_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process the stream in the background until the returned query is stopped."""
        return (
            _writer(stream_df, self.process, self.store)
            .trigger(processingTime=every)
            .start()
        )
