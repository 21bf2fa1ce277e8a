"""Directory layout of the data lake.

raw/<dataset>/         landing zone for incoming files
core/<dataset>/        valid rows
invalid/<dataset>/     rejected rows with their rejection reasons
processed/<dataset>/   files archived by incremental loads
progress/<dataset>/    checkpoints and state of incremental loads
datamart/<mart>/       data marts
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.schemas import EVENT_SCHEMA, USER_SCHEMA, VIDEO_SCHEMA
from reelmill.storage.filesystem import join
from reelmill.storage.tables import read_table


@dataclass(frozen=True)
class LoadFolders:
    """The folders of one dataset. Only incremental loads use `archive` and `progress`."""

    landing: str
    core: str
    invalid: str
    archive: str
    progress: str

    @property
    def versions(self) -> str:
        """Path to the version history of a core table that is published as plain Parquet."""
        return join(self.progress, "versions")


@dataclass(frozen=True)
class Lake:
    """A data lake, rooted at a path or at the URI of any storage that Spark can access."""

    root: str

    @property
    def core(self) -> str:
        return join(self.root, "core")

    @property
    def marts(self) -> str:
        return join(self.root, "datamart")

    def folders(self, dataset: str) -> LoadFolders:
        return LoadFolders(
            landing=join(self.root, "raw", dataset),
            core=join(self.core, dataset),
            invalid=join(self.root, "invalid", dataset),
            archive=join(self.root, "processed", dataset),
            progress=join(self.root, "progress", dataset),
        )


@dataclass(frozen=True)
class CoreTables:
    """Reads the three core tables in a folder, regardless of which load wrote them."""

    spark: SparkSession
    folder: str

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, join(self.folder, "users"), USER_SCHEMA)

    @property
    def videos(self) -> DataFrame:
        return read_table(self.spark, join(self.folder, "videos"), VIDEO_SCHEMA)

    @property
    def events(self) -> DataFrame:
        return read_table(self.spark, join(self.folder, "events"), EVENT_SCHEMA)
