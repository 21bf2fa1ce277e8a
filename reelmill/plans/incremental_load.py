"""Incrementally load landed CSV files exactly once, in batches of whole files, then archive them.

A file stream processes the claimed files and checkpoints its progress. If a run is interrupted at
any point between claiming and archiving, the next run completes it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill import schemas
from reelmill.functions.sql import aggregate_columns
from reelmill.operators.validation import Rules, apply_rules, split
from reelmill.plans.full_load import LoadResult, input_count_aggregates
from reelmill.plans.inbox import Inbox
from reelmill.plans.lake import LoadFolders
from reelmill.schemas import LONG, TEXT
from reelmill.session import cached, run_concurrently
from reelmill.sources.csv_files import CSV_GLOB, parse_csv, drop_headers
from reelmill.sources.text_files import read_lines
from reelmill.storage.day_tables import DayTable
from reelmill.storage.filesystem import join
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.runner import FILES_PER_BATCH, StreamJob, file_stream_reader

BatchStep = Callable[[DataFrame, int], None]

LEDGER_SCHEMA = schemas.schema(file_name=TEXT, rows_read=LONG, rows_valid=LONG)


def load_new_files(
    spark: SparkSession,
    folders: LoadFolders,
    schema: StructType,
    batch_handler: BatchStep,
    mask: str = CSV_GLOB,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Pass the rows of all new files to `batch_handler` in micro-batches, then archive the files.

    Rows have the fields of `schema` plus `file_name`, `line`, `position` and `malformed`. The last
    batch may be replayed with the same ID after a restart, so `batch_handler` must be idempotent.
    """
    inbox = Inbox(spark, folders)
    deliveries = inbox.claim(mask)
    if not deliveries:
        return

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        batch_handler(parse_csv(drop_headers(lines_df), schema), batch_id)

    lines_df = read_lines(
        file_stream_reader(spark, files_per_batch), join(inbox.folder, "*"), mask
    )
    StreamJob(folders.progress).start(
        lines_df, "append", process_batch
    ).awaitTermination()
    for delivery in deliveries:
        inbox.archive(delivery)


class LoadTables:
    """A dataset's core, invalid and ledger tables, callable as the batch handler that writes them.

    Each batch appends only its own rows to `core`. If that table is stored outside the dataset's
    core folder, it is published there as plain Parquet at the end of the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: LoadFolders,
        rules: Rules,
        core: VersionedTable | DayTable,
        invalid_schema: StructType,
    ):
        self.rules = rules
        self.core = core
        self.invalid = VersionedTable(spark, folders.invalid, invalid_schema)
        self.ledger = VersionedTable(
            spark, join(folders.progress, "ledger"), LEDGER_SCHEMA
        )
        self._core_folder = folders.core

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        with cached(apply_rules(rows, self.rules)) as validated_df:
            self.store(validated_df, batch_id)

    def store(self, validated_df: DataFrame, batch_id: int) -> None:
        """Append a validated batch to the three tables, skipping any that already committed it."""
        valid_df, rejected_df = split(validated_df)
        self.ledger.append(
            validated_df.groupBy("file_name").agg(*input_count_aggregates()), batch_id
        )
        run_concurrently(
            validated_df.sparkSession,
            lambda: self.core.append(valid_df, batch_id),
            lambda: self.invalid.append(rejected_df, batch_id),
        )

    def publish(self) -> DataFrame:
        """Publish the core table to the core folder if it is stored elsewhere, and return its rows."""
        if self.core.path == self._core_folder:
            return self.core.read()
        return self.core.publish(self._core_folder)

    def finish(self) -> LoadResult:
        """Finalize the run and return both tables with cumulative row counts across all runs."""
        self.core.create()
        self.invalid.create()
        totals_df = self.ledger.read().agg(
            *aggregate_columns("sum", "rows_read", "rows_valid")
        )
        core_df, counts = run_concurrently(
            totals_df.sparkSession, self.publish, totals_df.first
        )
        return LoadResult(
            core_df, self.invalid.read(), *[count or 0 for count in counts]
        )

    def file_report(self) -> DataFrame:
        """Count the rows read, the valid rows and the rows in the invalid table per file name."""
        rejected_df = self.invalid.read().selectExpr("file_name", "1 AS rows_invalid")
        entries_df = self.ledger.read().unionByName(
            rejected_df, allowMissingColumns=True
        )
        count_exprs = aggregate_columns(
            "sum", "rows_read", "rows_valid", "rows_invalid"
        )
        return entries_df.groupBy("file_name").agg(*count_exprs).fillna(0)
