"""Shared file source, directory layout and query startup for streaming jobs.

No job sets a watermark. Client clocks can be off by decades, so one future-dated event would close
every window, and duplicates can arrive arbitrarily late. State is therefore retained indefinitely,
on disk in RocksDB or in Parquet tables, and results do not depend on arrival order.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelmill.storage.day_tables import DayTable
from reelmill.storage.filesystem import join
from reelmill.storage.tables import VersionedTable

FILES_PER_BATCH = 1_000

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip files by age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class LiveTable(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable | DayTable

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        self.query.awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class StreamJob:
    """Table location, checkpoint location and run settings for a streaming job.

    Without `interval`, the job processes the available data and stops; with one, such as
    "1 minute", it keeps running. Restarting with the same folder resumes from the checkpoint.
    `state_partitions` overrides the session's shuffle partitions and is fixed on the first run.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        return join(self.folder, name)

    def start(
        self,
        df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query in `output_mode` that calls `batch_fn` on each micro-batch of `df`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(batch_fn)
            .trigger(**trigger)
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts.
        with _override_settings(df.sparkSession, settings):
            return writer.start(checkpointLocation=self.path("checkpoint"))

    def append_to(
        self, table: VersionedTable, df: DataFrame, output_mode: str
    ) -> LiveTable:
        """Start a query that appends each micro-batch of `df` to `table`."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_batch(table, batch_df, batch_id)

        return LiveTable(self.start(df, output_mode, write_batch), table)


def append_batch(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently. A replayed batch is still evaluated so its state is committed."""
    if not table.append(batch_df, batch_id):
        batch_df.write.format("noop").mode("append").save()


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
