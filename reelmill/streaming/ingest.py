"""Streaming ingestion of a line-delimited JSON event feed."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.validation import split
from reelmill.plans.lake import LoadFolders
from reelmill.schemas import EVENT_SCHEMA, REJECTED_EVENT_SCHEMA
from reelmill.session import run_concurrently
from reelmill.sources.hidden_files import (
    copy_with_visible_names,
    list_hidden_files,
    visible_name,
)
from reelmill.sources.json_events import read_json_lines, materialize_events
from reelmill.sources.json_records import JSON_GLOB
from reelmill.storage.day_tables import DayTable
from reelmill.storage.filesystem import FileSystem, join
from reelmill.storage.scratch import Scratch
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.runner import (
    FILES_PER_BATCH,
    LiveTable,
    StreamJob,
    file_stream_reader,
)


def ingest_events(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = JSON_GLOB,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> LiveTable:
    """Append events from each new file to the core or invalid table exactly once.

    Files stay in the landing folder and are tracked by path, so each needs a unique name.
    Hidden files (names starting with `_` or `.`) are discovered at startup and after each batch.
    """
    core_table = DayTable(spark, folders.core, EVENT_SCHEMA)
    invalid_table = VersionedTable(spark, folders.invalid, REJECTED_EVENT_SCHEMA)
    copies_path = join(folders.progress, "hidden-files")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "feed") as scratch:
            valid_df, rejected_df = split(materialize_events(batch_df, scratch=scratch))
            run_concurrently(
                spark,
                lambda: core_table.append(valid_df, batch_id),
                lambda: invalid_table.append(rejected_df, batch_id),
            )
        _copy_hidden_files(spark, folders.landing, mask, copies_path)

    core_table.create()
    _copy_hidden_files(spark, folders.landing, mask, copies_path)
    landing_df, copies_df = (
        read_json_lines(file_stream_reader(spark, files_per_batch), folder, mask)
        for folder in (folders.landing, copies_path)
    )
    query = StreamJob(folders.progress, interval).start(
        landing_df.union(copies_df), "append", write_batch
    )
    return LiveTable(query, core_table)


def _copy_hidden_files(
    spark: SparkSession, landing_path: str, mask: str, copies_path: str
) -> None:
    """Copy new hidden files, which Spark skips, via staging so the stream never sees a partial file."""
    fs = FileSystem(spark, copies_path)
    staging_path = join(copies_path, "_drafts")
    fs.make_folder(staging_path)
    copied_names = set(fs.files(copies_path))
    if new_names := [
        n
        for n in list_hidden_files(spark, landing_path, mask)
        if visible_name(n) not in copied_names
    ]:
        copy_with_visible_names(spark, landing_path, new_names, staging_path)
        fs.move_all(
            {
                join(staging_path, n): join(copies_path, n)
                for n in map(visible_name, new_names)
            }
        )
