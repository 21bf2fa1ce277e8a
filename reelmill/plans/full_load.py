"""Full loads that read every file in a landing folder and overwrite the core and invalid tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from reelmill.domain.videos import video_rules
from reelmill.functions.sql import alias_expressions
from reelmill.operators.validation import IS_VALID, Rules, apply_rules, split
from reelmill.plans.lake import LoadFolders
from reelmill.schemas import EVENT_SCHEMA, VIDEO_SCHEMA
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import CSV_GLOB, read_csv
from reelmill.sources.json_events import (
    read_event_files,
    read_json_lines,
    materialize_events,
)
from reelmill.sources.json_records import JSON_GLOB
from reelmill.sources.text_files import get_folders_with_hidden_files
from reelmill.storage.scratch import Scratch
from reelmill.storage.tables import overwrite


class LoadResult(NamedTuple):
    """The core and invalid tables as stored after a load, and the input row counts."""

    core: DataFrame
    invalid: DataFrame
    rows_read: int
    rows_valid: int


def input_count_aggregates() -> list[Column]:
    """Return the `rows_read` and `rows_valid` aggregate expressions for validated rows."""
    return alias_expressions(rows_read="count(*)", rows_valid=f"count_if({IS_VALID})")


def write_valid_and_invalid(
    validated_df: DataFrame,
    core_columns: Sequence[str],
    core_path: str,
    invalid_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the core table with valid rows and the invalid table with the rest; return both."""
    valid_df, rejected_df = split(validated_df)
    core_df, invalid_df = run_concurrently(
        validated_df.sparkSession,
        lambda: overwrite(valid_df.selectExpr(*core_columns), core_path),
        lambda: overwrite(rejected_df, invalid_path),
    )
    return core_df, invalid_df


def load_videos(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = CSV_GLOB,
    rules: Rules | None = None,
) -> LoadResult:
    """Load the video catalogue from CSV files. Rejected rows keep their file name and raw line."""
    videos_df = read_csv(spark, folders.landing, VIDEO_SCHEMA, mask).select(
        *VIDEO_SCHEMA.names, "file_name", "line"
    )
    with Scratch(spark, "videos") as scratch:
        validated_df = scratch.save(apply_rules(videos_df, rules or video_rules())).rows
        return _overwrite_tables(validated_df, VIDEO_SCHEMA.names, folders)


def load_events(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = JSON_GLOB,
    rules: Rules | None = None,
) -> LoadResult:
    """Load JSON files in any layout. Rejected events record their position in the source file."""
    with Scratch(spark, "events") as scratch:
        validated_df = read_event_files(spark, folders.landing, mask, rules, scratch)
        return _overwrite_tables(validated_df, EVENT_SCHEMA.names, folders)


def load_event_lines(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = JSON_GLOB,
    rules: Rules | None = None,
) -> LoadResult:
    """Load JSON Lines files. A malformed line does not affect the other lines in its file.

    Valid events also keep their file name, so that a bad delivery can be traced.
    """
    records_df = read_json_lines(
        spark.read, get_folders_with_hidden_files(spark, folders.landing, mask), mask
    )
    with Scratch(spark, "events") as scratch:
        validated_df = materialize_events(records_df, rules, scratch)
        return _overwrite_tables(
            validated_df, [*EVENT_SCHEMA.names, "file_name"], folders
        )


def _overwrite_tables(
    validated_df: DataFrame, columns: Sequence[str], folders: LoadFolders
) -> LoadResult:
    """Overwrite both tables. The input is materialized, so files are parsed once, before any write."""
    tables, counts = run_concurrently(
        validated_df.sparkSession,
        lambda: write_valid_and_invalid(
            validated_df, columns, folders.core, folders.invalid
        ),
        validated_df.agg(*input_count_aggregates()).first,
    )
    return LoadResult(*tables, *counts)
