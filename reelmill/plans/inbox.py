"""Manage the lifecycle of input files, from the landing folder to the archive.

A run first claims the landed files by moving them into a new delivery folder. This gives each file
a unique path, so producers can reuse file names, and files that land during the run are left for
the next one. A delivery is archived as a whole once it is loaded. Deliveries left claimed by an
interrupted run are picked up by the next run.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reelmill.plans.lake import LoadFolders
from reelmill.sources.hidden_files import original_name, renamed_glob, visible_name
from reelmill.storage.filesystem import FileSystem, join

# A delivery's name is its sequence number plus the UTC claim time, which helps with manual lookup.
_TIME_FORMAT = "%Y%m%dT%H%M%S"

log = logging.getLogger(__name__)


class Inbox:
    """Tracks the deliveries of one dataset that are claimed but not yet archived."""

    def __init__(self, spark: SparkSession, folders: LoadFolders):
        self.folder = join(folders.progress, "claimed")
        self._used_numbers = join(folders.progress, "deliveries")
        self._folders = folders
        self._files = FileSystem(spark, folders.landing)

    def claim(self, mask: str, files_per_delivery: int | None = None) -> list[str]:
        """Claim the landed files matching `mask`, and return all pending deliveries, oldest first."""
        landing_dir = self._folders.landing
        if file_names := self._files.files(landing_dir, mask):
            previous_deliveries = self._files.folders(
                self.folder
            ) + self._files.folders(self._used_numbers)
            sequence_no = max(map(delivery_number, previous_deliveries), default=-1)
            batch_size = files_per_delivery or len(file_names)
            for start in range(0, len(file_names), batch_size):
                sequence_no, batch_files = (
                    sequence_no + 1,
                    file_names[start : start + batch_size],
                )
                delivery_dir = join(
                    self.folder, f"{sequence_no:09}-{datetime.now(UTC):{_TIME_FORMAT}}"
                )
                moves = {
                    join(landing_dir, name): join(delivery_dir, visible_name(name))
                    for name in batch_files
                }
                self._files.move_all(moves)
                log.info("Claimed %d files as %s", len(batch_files), delivery_dir)
        return self._files.folders(self.folder)

    def archive(self, delivery: str) -> None:
        """Archive a loaded delivery. Its number stays reserved even if the archive is purged."""
        archive_dir = join(self._folders.archive, delivery)
        self._files.make_folder(join(self._used_numbers, delivery))
        self._files.move_all({join(self.folder, delivery): archive_dir})
        renamed_files = self._files.files(archive_dir, renamed_glob("*"))
        self._files.move_all(
            {
                join(archive_dir, n): join(archive_dir, original_name(n))
                for n in renamed_files
            }
        )
        log.info("Archived %s in %s", delivery, self._folders.archive)


def delivery_number(delivery: str) -> int:
    """Return a delivery's unique sequence number, which increases regardless of the system clock."""
    return int(delivery.partition("-")[0])
