"""Incremental load of the video catalogue, keeping one row per video."""

from pyspark.sql import SparkSession

from reelmill.domain.videos import video_rules
from reelmill.operators.merging import Merge
from reelmill.operators.validation import Rules
from reelmill.plans.full_load import LoadResult
from reelmill.plans.incremental_load import LoadTables, load_new_files
from reelmill.plans.lake import LoadFolders
from reelmill.schemas import LONG, REJECTED_VIDEO_SCHEMA, TEXT, VIDEO_SCHEMA, schema
from reelmill.sources.csv_files import CSV_GLOB
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.runner import FILES_PER_BATCH

# Catalogue rows have no update timestamp, so the source file and position are stored for ordering.
STORED_VIDEO_SCHEMA = schema(
    VIDEO_SCHEMA,
    file_name=TEXT,
    position=schema(file_path=TEXT, file_block_start=LONG, row=LONG),
)

# Keep the last row per id, ordered by file name and then position, regardless of arrival time.
LATEST_LISTING_MERGE = Merge.latest(
    STORED_VIDEO_SCHEMA.names, ["id"], ["file_name", "position"]
)


def load_videos_by_file(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = CSV_GLOB,
    rules: Rules | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LoadResult:
    """Upsert newly landed catalogue updates into the video tables and archive the files."""
    core_table = VersionedTable(
        spark, folders.core, STORED_VIDEO_SCHEMA, merge=LATEST_LISTING_MERGE
    )
    tables = LoadTables(
        spark, folders, rules or video_rules(), core_table, REJECTED_VIDEO_SCHEMA
    )
    load_new_files(spark, folders, VIDEO_SCHEMA, tables, mask, files_per_batch)
    core_table.compact(unless_small=True)
    return tables.finish()
