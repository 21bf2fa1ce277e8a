"""Incremental event load, whose cost scales with the new files rather than the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.domain.events import event_rules
from reelmill.functions.sql import alias_expressions
from reelmill.operators.validation import Rules
from reelmill.plans.full_load import LoadResult
from reelmill.plans.inbox import Inbox, delivery_number
from reelmill.plans.incremental_load import LoadTables
from reelmill.plans.lake import LoadFolders
from reelmill.schemas import EVENT_SCHEMA, LONG, REJECTED_EVENT_SCHEMA, schema
from reelmill.sources.json_events import read_event_files
from reelmill.sources.json_records import JSON_GLOB
from reelmill.storage.day_tables import DAY_COLUMN, TARGET_FILE_BYTES, DayTable
from reelmill.storage.filesystem import join
from reelmill.storage.scratch import Scratch
from reelmill.streaming.runner import FILES_PER_BATCH

_TRACED_REJECT_SCHEMA = schema(REJECTED_EVENT_SCHEMA, record_no=LONG, event_no=LONG)


def load_events_by_file(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = JSON_GLOB,
    rules: Rules | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LoadResult:
    """Append newly landed JSON files, in any layout, to the event tables and archive them."""
    rules = rules or event_rules()
    tables = LoadTables(
        spark,
        folders,
        rules,
        DayTable(spark, folders.core, EVENT_SCHEMA),
        _TRACED_REJECT_SCHEMA,
    )
    inbox = Inbox(spark, folders)
    for delivery in inbox.claim(mask, files_per_batch):
        with Scratch(spark, "delivery") as scratch:
            validated_df = read_event_files(
                spark, join(inbox.folder, delivery), mask, rules, scratch
            )
            tables.store(validated_df, delivery_number(delivery))
        inbox.archive(delivery)
    return tables.finish()


def compact_events(
    spark: SparkSession, table_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files in the day partitions that have received new rows.

    Returns `events`, `distinct_events`, `files` and a `rewritten` flag for each day partition.
    """
    table = DayTable(spark, table_dir, EVENT_SCHEMA)
    is_rewritten = (
        col(DAY_COLUMN).isin(table.compact(target_file_bytes)).alias("rewritten")
    )
    event_counts_df = (
        table.read_with_days().groupBy(DAY_COLUMN, *EVENT_SCHEMA.names).count()
    )
    daily_counts_df = event_counts_df.groupBy(DAY_COLUMN).agg(
        *alias_expressions(events="sum(count)", distinct_events="count(*)")
    )
    return daily_counts_df.join(table.days(), DAY_COLUMN).select(
        *daily_counts_df.columns, "files", is_rewritten
    )
