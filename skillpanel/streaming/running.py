"""Read incoming Parquet files as a stream and run streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skillpanel.sources import files
from skillpanel.sources.tables import SCHEMAS


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``<inbox>/<table>`` using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(files.join(inbox, table))


@dataclass(frozen=True)
class StreamJob:
    """A configured but unstarted streaming query that writes to table ``name`` in ``folder``."""

    writer: DataStreamWriter
    folder: str
    name: str
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``.

        Without an interval, the query processes all available files and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = files.join(self.folder, f"{self.name}_progress")
        return (
            self.writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()
