"""Overwrite a table with rows derived from it, without losing data if the job is interrupted.

The new rows are written to a write-ahead journal before they overwrite their source. A later run
replays any incomplete journal entries.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.storage.filesystem import FileSystem, join

_ORDER, _DONE = "order.json", "done"


class RewriteJournal:
    """A write-ahead journal of in-progress rewrites, stored in `folder`. Single writer only."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._files = FileSystem(spark, folder)

    def rewrite(
        self,
        df: DataFrame,
        target_path: str,
        partition_by: Sequence[str] = (),
        *,
        whole: bool = True,
        file_by: str | None = None,
    ) -> None:
        """Overwrite the table at `target_path`, or only the partitions in `df` if `whole` is false.

        Within a partition, rows with the same value in the `file_by` column are written to the same
        file. That column is not stored.
        """
        entry_path = join(self._folder, uuid.uuid4().hex)
        df.write.parquet(join(entry_path, "rows"))
        manifest = {
            "schema": df.schema.jsonValue(),
            "target": self._files.qualified(target_path),
            "partition_by": partition_by,
            "whole": whole,
            "file_by": file_by,
        }
        self._files.create_text(join(entry_path, _ORDER), json.dumps(manifest))
        self._carry_out(entry_path)
        self._files.remove(entry_path)

    def recover(self) -> None:
        """Replay interrupted rewrites. Their journal entries are kept and marked as done."""
        for name in self._files.folders(self._folder):
            entry_path = join(self._folder, name)
            if {_ORDER, _DONE}.intersection(self._files.files(entry_path)) == {_ORDER}:
                self._carry_out(entry_path)
                self._files.create_text(join(entry_path, _DONE), "")

    def _carry_out(self, entry_path: str) -> None:
        manifest = json.loads(self._files.read_text(join(entry_path, _ORDER)))
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        df = reader.parquet(join(entry_path, "rows"))
        if manifest["file_by"]:
            num_partitions = self._spark.sparkContext.defaultParallelism
            repartitioned_df = df.repartition(
                num_partitions, *manifest["partition_by"], manifest["file_by"]
            )
            df = repartitioned_df.drop(manifest["file_by"])
        overwrite_mode = "static" if manifest["whole"] else "dynamic"
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*manifest["partition_by"]).parquet(manifest["target"])
