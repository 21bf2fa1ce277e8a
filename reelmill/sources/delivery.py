"""Input tables for reports: either unvalidated delivered tables or the output of the load jobs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill import schemas
from reelmill.domain.events import event_rules, valid_events
from reelmill.domain.users import COUNTRIES, current_users, user_rules, valid_users
from reelmill.domain.videos import WATCH_URL_PREFIX, valid_videos, video_rules
from reelmill.operators.validation import Rules
from reelmill.plans.lake import Lake
from reelmill.sources.json_records import JSON_SUFFIX
from reelmill.storage.filesystem import join
from reelmill.storage.tables import read_table

# Maps each dataset to its delivered table name and schema.
_DELIVERED_TABLES = {
    "users": ("user_rows", schemas.DELIVERED_USER_SCHEMA),
    "videos": ("video_rows", schemas.DELIVERED_VIDEO_SCHEMA),
    "events": ("video_events", schemas.DELIVERED_EVENT_SCHEMA),
}


@dataclass(frozen=True)
class Site:
    """A site's table location and validation settings.

    `folder` contains delivered Parquet tables or, if `is_loaded` is set, is the load jobs' data
    folder. Loaded rows keep their load-time validation result and have no arrival time.
    """

    folder: str
    countries: Collection[str] = COUNTRIES
    url_prefix: str = WATCH_URL_PREFIX
    is_loaded: bool = False


# A plain folder path is shorthand for delivered tables with the default validation rules.
Source = Site | str


class Delivery:
    """Provides unfiltered and validated views of a site's tables."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._site = source if isinstance(source, Site) else Site(source)
        self.rules: dict[str, Rules] = {
            "users": user_rules(self._site.countries),
            "videos": video_rules(self._site.url_prefix),
            "events": event_rules(),
        }

    def rows(self, dataset: str) -> DataFrame:
        """Return all rows of `users`, `videos` or `events`, including invalid ones."""
        if self._site.is_loaded:
            return self._loaded(dataset, "core").union(self._loaded(dataset, "invalid"))
        return self._table(*_DELIVERED_TABLES[dataset])

    @property
    def user_rows(self) -> DataFrame:
        return self.rows("users")

    @property
    def video_rows(self) -> DataFrame:
        return self.rows("videos")

    @property
    def event_rows(self) -> DataFrame:
        return self.rows("events")

    @property
    def event_files(self) -> DataFrame:
        """The raw JSON event files, one row per file with `file_name` and `content`."""
        files_df = self._table("event_files", schemas.TEXT_FILE_SCHEMA)
        return files_df.filter(files_df["file_name"].endswith(JSON_SUFFIX))

    @property
    def user_versions(self) -> DataFrame:
        """All valid profile versions."""
        if self._site.is_loaded:
            return self._loaded("users", "core")
        return valid_users(self.user_rows, self.rules["users"])

    @property
    def users(self) -> DataFrame:
        """The current version of each user."""
        return current_users(self.user_versions)

    @property
    def videos(self) -> DataFrame:
        """All valid catalogue rows."""
        if self._site.is_loaded:
            return self._loaded("videos", "core")
        return valid_videos(self.video_rows, self.rules["videos"])

    @property
    def events(self) -> DataFrame:
        """All valid events, with their arrival time if available."""
        if self._site.is_loaded:
            return self._loaded("events", "core")
        return valid_events(self.event_rows)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            join(self._site.folder, f"{name}.parquet")
        )

    def _loaded(self, dataset: str, layer: str) -> DataFrame:
        fields = [
            field
            for field in _DELIVERED_TABLES[dataset][1]
            if field.name != "received_at"
        ]
        path = getattr(Lake(self._site.folder).folders(dataset), layer)
        return read_table(self._spark, path, StructType(fields))
