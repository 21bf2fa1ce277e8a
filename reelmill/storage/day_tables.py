"""A plain Parquet table partitioned by event day, with idempotent appends and compaction.

    day_start=86400/     rows whose `timestamp` falls on that UTC day
    _progress/           committed batches and each partition's signature at the last compaction

Any Parquet reader can open the table by its path.
"""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.functions.sql import alias_expressions
from reelmill.functions.time import DAY, floor_to
from reelmill.schemas import LONG, schema
from reelmill.storage.filesystem import FileSystem, join
from reelmill.storage.rewrites import RewriteJournal
from reelmill.storage.tables import (
    SUCCESS_MARKER,
    PROGRESS_NAME,
    is_versioned,
    write_with_success_marker,
)

DAY_COLUMN = "day_start"
TARGET_FILE_BYTES = 128 << 20


class DayTable:
    """A day-partitioned table at `path`. `columns` must include `timestamp`. Single writer only."""

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.path = path
        self._spark, self._columns = spark, columns
        self._files = FileSystem(spark, path)
        self._batches = join(path, PROGRESS_NAME, "batches")
        self._compactions = join(path, PROGRESS_NAME, "compactions")
        self._journal = RewriteJournal(spark, join(path, PROGRESS_NAME, "rewrites"))
        self._is_recovered = False
        has_success_marker = self._files.exists(join(path, SUCCESS_MARKER))
        if is_versioned(spark, path) or (
            has_success_marker and not self._files.exists(self._batches)
        ):
            raise ValueError(f"{path} holds a table that is not kept by day")

    def create(self) -> None:
        """Create the table if it does not exist, and recover any interrupted compaction."""
        if not self._is_recovered:
            self._files.make_folder(self._batches)
            self._journal.recover()
            self._is_recovered = True

    def read(self) -> DataFrame:
        return self.read_with_days().select(*self._columns.names)

    def read_with_days(self) -> DataFrame:
        table_schema = schema(self._columns, **{DAY_COLUMN: LONG})
        return self._spark.read.schema(table_schema).parquet(self.path)

    def append(self, df: DataFrame, batch_id: int, apart_by: str | None = None) -> None:
        """Append a batch idempotently.

        The batch is written to a staging folder and its files are then moved into the table, so a
        retry only has to move the remaining files. Rows with different values of the numeric
        expression `apart_by` are written to separate files.
        """
        self.create()
        staging_path = join(self._batches, str(batch_id))
        if self._files.exists(join(self._batches, str(batch_id + 1))):
            raise ValueError(
                f"{self.path} is past batch {batch_id}; "
                "the job's progress folder does not belong to this table"
            )
        if is_new_batch := not self._files.exists(join(staging_path, SUCCESS_MARKER)):
            day = f"{floor_to('timestamp', DAY)} AS {DAY_COLUMN}"
            batch_df = df.selectExpr(
                *self._columns.names, day, f"{apart_by or 0} AS lot"
            )
            partition_cols = [DAY_COLUMN, "lot"]
            write_with_success_marker(
                batch_df.hint("rebalance", *partition_cols),
                staging_path,
                partition_cols,
            )
        targets_by_source = {}
        for relative_path in self._files.glob(staging_path, "*=*/*=*/*.parquet"):
            day, lot_folder, file_name = relative_path.split("/")
            targets_by_source[join(staging_path, relative_path)] = join(
                self.path, day, f"{lot_folder.removeprefix('lot=')}-{file_name}"
            )
        self._files.move_all(targets_by_source)
        if is_new_batch:
            for empty_folder in self._files.folders(staging_path):
                self._files.remove(join(staging_path, empty_folder))

    def days(self) -> DataFrame:
        """Return each partition's count of `files`, total `bytes` and file name `signature`."""
        files_df = self._spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        day_expr = f"bigint(regexp_extract(path, '{DAY_COLUMN}=(-?[0-9]+)/[^/]+$'))"
        signature_expr = "bit_xor(xxhash64(substring_index(path, '/', -1)))"
        by_day = files_df.groupBy(*alias_expressions(**{DAY_COLUMN: day_expr}))
        return by_day.agg(
            *alias_expressions(
                files="count(*)", bytes="sum(length)", signature=signature_expr
            )
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> list[int]:
        """Compact the partitions that changed since the last compaction, and return their days.

        Each ends up with at most `ceil(bytes / file_bytes)` files. Other partitions are untouched.
        """
        self.create()
        manifests = self._files.files(self._compactions, "*.json")
        last_manifest = (
            self._files.read_text(join(self._compactions, manifests[-1]))
            if manifests
            else "{}"
        )
        day_stats, last_signatures = self.days().collect(), json.loads(last_manifest)
        pending = [
            day
            for day in day_stats
            if last_signatures.get(str(day[DAY_COLUMN])) != day.signature
        ]
        compacted_days = sorted(day[DAY_COLUMN] for day in pending)
        # Merging files reduces their total size, so a large partition may need another pass.
        while pending:
            num_files_by_day = {
                day[DAY_COLUMN]: math.ceil(day.bytes / file_bytes) for day in pending
            }
            self._rewrite(num_files_by_day)
            day_stats = self.days().collect()
            rewritten = [
                day for day in day_stats if day[DAY_COLUMN] in num_files_by_day
            ]
            pending = [
                day
                for day in rewritten
                if day.files > math.ceil(day.bytes / file_bytes)
            ]
        if compacted_days:
            manifest = json.dumps({day[DAY_COLUMN]: day.signature for day in day_stats})
            self._files.create_text(
                join(self._compactions, f"{len(manifests):09}.json"), manifest
            )
        return compacted_days

    def _rewrite(self, num_files_by_day: dict[int, int]) -> None:
        when_clauses = [
            f"WHEN {day}L THEN {num_files}"
            for day, num_files in num_files_by_day.items()
            if num_files > 1
        ]
        num_files_expr = (
            f"CASE {DAY_COLUMN} {' '.join(when_clauses)} ELSE 1 END"
            if when_clauses
            else "1"
        )
        table_df = self.read_with_days()
        partitions_df = table_df.filter(table_df[DAY_COLUMN].isin(*num_files_by_day))
        bucketed_df = partitions_df.selectExpr(
            "*", f"pmod(xxhash64(*), {num_files_expr}) AS file"
        )
        self._is_recovered = False
        self._journal.rewrite(
            bucketed_df, self.path, [DAY_COLUMN], whole=False, file_by="file"
        )
