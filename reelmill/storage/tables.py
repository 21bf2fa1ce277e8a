"""Parquet tables: plain tables that are overwritten and versioned tables that support merges.

Spark cannot overwrite a directory it is reading from, and overwriting individual partitions leaves
a stale row behind when a row changes partition. A versioned table is therefore a set of commits:

    _table.json      the schema and the merge rule for rows with the same key
    batch=7/         the rows added by batch 7
    snapshot-3-7/    the third full snapshot, which includes all batches up to 7

A commit becomes visible once Spark writes its success marker. The table consists of the latest
snapshot plus all later batches, so a failed write leaves it unchanged. It can also be published
to another path as a plain table for external tools.
"""

import json
import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.operators.merging import Merge
from reelmill.session import estimated_bytes
from reelmill.storage.filesystem import FileSystem, join

SUCCESS_MARKER = "_SUCCESS"
# Subdirectory that tracks load progress in a plain table that is loaded incrementally.
PROGRESS_NAME = "_progress"

_DEFINITION_FILE = "_table.json"
_COMPACTED_MARKER = "_FOLDED"
_PUBLISHED_VERSION = "_version"
_PUBLISHED_MARKER = "_published"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_COMMIT_NAME_PATTERN = re.compile(
    r"(?:batch=|snapshot-(?P<snapshot>\d+)-)(?P<batch>-?\d+)"
)
_NO_BATCH = -1
# Batches totaling at most this fraction of the snapshot's size count as a small change.
_SMALL_CHANGE_RATIO = 0.1

log = logging.getLogger(__name__)


def overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the plain table at `path` and return the stored rows."""
    spark = rows.sparkSession
    if is_versioned(spark, path) or FileSystem(spark, path).exists(
        join(path, PROGRESS_NAME)
    ):
        raise ValueError(
            f"{path} holds a table that is added to; its history would be lost"
        )
    write_with_success_marker(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path).selectExpr(*rows.columns)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the plain or versioned table at `path`, selecting the columns in `schema` if given."""
    if is_versioned(spark, path):
        df = VersionedTable.open(spark, path).read()
    else:
        df = spark.read.load(path, "parquet", schema)
    return df.selectExpr(*schema.names) if schema else df


class _Commit(NamedTuple):
    """A commit directory. Sorts in write order; `snapshot` is 0 for a batch commit."""

    batch: int
    snapshot: int
    path: str


class VersionedTable:
    """A single-writer table with idempotent batch appends that stays readable during writes.

    `merge` is applied on read, so an append writes only the batch itself. Every `compact_every`
    batches, the merged rows are compacted into a new snapshot. Without `merge`, the table is
    append-only and is compacted only once the batches are a significant fraction of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        merge: Merge | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self.path = path
        self.merge = merge
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._compact_every = compact_every
        self._files = FileSystem(spark, path)
        self._written: set[_Commit] = set()
        # Live commits cached at the last append, so long-running streams avoid relisting them.
        self._appended_to: list[_Commit] | None = None
        if self._files.exists(join(path, SUCCESS_MARKER)):
            raise ValueError(
                f"{path} holds a plain table, which can only be overwritten"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open the table at `path` using its stored definition."""
        definition = json.loads(
            FileSystem(spark, path).read_text(join(path, _DEFINITION_FILE))
        )
        schema = StructType.fromJson(definition["schema"])
        merge = definition["merge"] and Merge(**definition["merge"])
        return cls(
            spark, path, schema, merge=merge, partition_by=definition["partition_by"]
        )

    def create(self) -> None:
        """Write the table definition for readers, or validate the schema if it already exists."""
        definition = {
            "schema": self._schema.jsonValue(),
            "merge": self.merge and asdict(self.merge),
            "partition_by": self._partition_by,
        }
        path = join(self.path, _DEFINITION_FILE)
        if not self._files.exists(path):
            self._files.create_text(path, json.dumps(definition, indent=2))
            return
        stored_schema = StructType.fromJson(
            json.loads(self._files.read_text(path))["schema"]
        )
        if stored_schema.simpleString() != self._schema.simpleString():
            raise ValueError(
                f"{self.path} holds a table of other columns: {stored_schema.simpleString()}"
            )

    def has_commits(self) -> bool:
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit."""
        commits = self._live_commits()
        if not self.merge or all(commit.snapshot for commit in commits):
            return self._read(commits)
        if self._is_small_change(commits) and self._is_folded(commits[0]):
            return self.merge.into(self._read(commits[:1]), self._read(commits[1:]))
        return self.merge(self._read(commits))

    def read_unmerged(self) -> DataFrame:
        """Return the stored rows without applying `merge`, so callers can filter them first."""
        return self._read(self._live_commits())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, which must be the latest or newer than the last snapshot."""
        return self._read([self._batch_commit(batch_id)])

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing if it is a replay of the last batch."""
        commits, self._appended_to = self._appended_to or self._live_commits(), None
        last_batch_id = commits[-1].batch if commits else _NO_BATCH
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id} but was given batch {batch_id}; "
                "the job's progress folder does not belong to this table"
            )
        if batch_id == last_batch_id:
            return False
        new_commit = self._batch_commit(batch_id)
        self._commit(rows, new_commit)
        self._appended_to = [*commits, new_commit]
        uncompacted_count = 1 + sum(not commit.snapshot for commit in commits)
        if uncompacted_count % self._compact_every == 0:
            self.compact(unless_small=not self.merge)
        return True

    def compact(self, *, unless_small: bool = False) -> None:
        """Compact any batches written since the last snapshot into a new snapshot.

        Set `unless_small` to avoid rewriting a large table for a few changed rows.
        """
        commits = self._live_commits()
        if all(commit.snapshot for commit in commits):
            return
        if not (unless_small and self._is_small_change(commits)):
            self.replace(self.read(), is_folded=True)

    def upsert(self, rows: DataFrame) -> None:
        """Merge `rows` into the table as a new snapshot, without recording a batch."""
        updates_df = rows.selectExpr(*self._schema.names)
        commits = self._live_commits()
        if commits and self._is_folded(commits[0]):
            merged_df = self.merge.into(self.read(), updates_df)
        else:
            merged_df = self.merge(self._read(commits).unionByName(updates_df))
        self.replace(merged_df, is_folded=True)

    def replace(self, rows: DataFrame, is_folded: bool = False) -> None:
        """Replace the table's contents with `rows`, which may be derived from this table.

        Set `is_folded` if `rows` is already merged to one row per key. Otherwise the next change,
        however small, triggers a full merge. The replaced version is retained for in-flight
        readers. Older commits are deleted if this instance wrote them.
        """
        commits, self._appended_to = self._live_commits(), None
        batch_id = commits[-1].batch if commits else _NO_BATCH
        snapshot_id = commits[0].snapshot + 1 if commits else 1
        snapshot = _Commit(
            batch_id, snapshot_id, join(self.path, f"snapshot-{snapshot_id}-{batch_id}")
        )
        self._commit(rows, snapshot)
        if self.merge and is_folded:
            self._files.create_text(join(snapshot.path, _COMPACTED_MARKER), "")
        for commit in [
            written for written in self._written if commits and written < commits[0]
        ]:
            self._files.remove(commit.path)
            self._written.remove(commit)

    def publish(self, path: str) -> DataFrame:
        """Export the current rows to `path` as a plain table, unless up to date, and read it back.

        The copy is written to a staging directory and renamed into place, so a failed write leaves
        the published table unchanged. The previous copy is archived with the superseded versions.
        """
        version = ",".join(
            commit.path.rpartition("/")[2] for commit in self._live_commits()
        )
        version_file = join(path, _PUBLISHED_VERSION)
        if not (
            self._files.exists(version_file)
            and self._files.read_text(version_file) == version
        ):
            if self._files.exists(path) and not self._files.exists(
                join(self.path, _PUBLISHED_MARKER)
            ):
                raise ValueError(
                    f"{path} holds a table that was not published from {self.path}"
                )
            staging_path, archive_path = (
                join(self.path, f"copy-{uuid.uuid4().hex}") for _ in range(2)
            )
            write_with_success_marker(self.read(), staging_path, self._partition_by)
            self._files.create_text(join(staging_path, _PUBLISHED_VERSION), version)
            self._files.make_folder(join(self.path, _PUBLISHED_MARKER))
            if self._files.exists(path):
                self._files.move(path, archive_path)
            self._files.move_all({staging_path: path})
        return read_table(self._spark, path, self._schema)

    def superseded(self) -> list[str]:
        """Return directories that are no longer part of the table, for a retention job to expire."""
        live_commits = self._live_commits()
        stale_paths = [
            commit.path
            for commit in self._all_commits()
            if live_commits and commit < live_commits[0]
        ]
        copy_names = self._files.folders(self.path, "copy-*")
        return stale_paths + [join(self.path, name) for name in copy_names]

    def _commit(self, rows: DataFrame, commit: _Commit) -> None:
        if not self._written:
            self.create()
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
        write_with_success_marker(
            rows.selectExpr(*self._schema.names), commit.path, self._partition_by
        )
        self._written.add(commit)

    def _is_folded(self, commit: _Commit) -> bool:
        return self._files.exists(join(commit.path, _COMPACTED_MARKER))

    def _is_small_change(self, commits: list[_Commit]) -> bool:
        if not commits[0].snapshot:
            return False
        snapshot_df = self._read(commits[:1])
        batches_df = self._read(commits[1:])
        return estimated_bytes(batches_df) <= _SMALL_CHANGE_RATIO * estimated_bytes(
            snapshot_df
        )

    def _batch_commit(self, batch_id: int) -> _Commit:
        return _Commit(batch_id, 0, join(self.path, f"batch={batch_id}"))

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            null_exprs = [
                f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            ]
            return self._spark.range(0).selectExpr(*null_exprs).limit(0)
        snapshot_paths = [commit.path for commit in commits if commit.snapshot]
        batch_paths = [commit.path for commit in commits if not commit.snapshot]

        def read_parquet(paths: list[str], base_path: str) -> DataFrame:
            reader = self._spark.read.schema(self._schema).option("basePath", base_path)
            return reader.parquet(*paths).selectExpr(*self._schema.names)

        if not snapshot_paths:
            return read_parquet(batch_paths, self.path)
        snapshot_df = read_parquet(snapshot_paths, snapshot_paths[0])
        return (
            snapshot_df.union(read_parquet(batch_paths, self.path))
            if batch_paths
            else snapshot_df
        )

    def _all_commits(self) -> list[_Commit]:
        """Return all completed commits, oldest first."""
        folders = [
            marker.partition("/")[0]
            for marker in self._files.glob(self.path, f"*/{SUCCESS_MARKER}")
        ]
        return sorted(
            _Commit(
                int(match["batch"]),
                int(match["snapshot"] or 0),
                join(self.path, match[0]),
            )
            for match in filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, folders))
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot and the batches committed after it."""
        commits = self._all_commits()
        snapshot_indices = [i for i, commit in enumerate(commits) if commit.snapshot]
        return commits[max(snapshot_indices, default=0) :]


def is_versioned(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark, path).exists(join(path, _DEFINITION_FILE))


def write_with_success_marker(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite the entire directory at `path` with `rows` and write a success marker."""
    writer = rows.write.mode("overwrite").options(
        **_SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    log.info("Wrote %s", path)
