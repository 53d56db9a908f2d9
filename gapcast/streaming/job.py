"""Shared base for streaming jobs: an output directory, a checkpoint, and a ``foreachBatch`` upsert sink."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapcast.session import configured
from gapcast.sources.files import Location


def read_inbox(
    input_dir: Location, schema: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using an explicit schema."""
    reader = input_dir.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(input_dir.path, recursiveFileLookup=True)


class StreamingJob(ABC):
    """Maintains tables under ``location``. Late data is always accepted, so there are no watermarks.

    On restart, Spark replays the micro-batch that was in progress. :meth:`apply` must therefore be
    idempotent, as upserts by key are, so that a restart neither loses nor duplicates rows.
    """

    #: Spark SQL options that override the session's when the job starts.
    options: Mapping[str, str] = {}

    def __init__(self, location: Location) -> None:
        self.location = location

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Validate the stream before it starts and apply the streaming transformations."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of the prepared stream into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        with configured(stream_df.sparkSession, self.options):
            return (
                self.prepare(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(lambda batch_df, _: self.apply(batch_df))
                .option("checkpointLocation", (self.location / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
