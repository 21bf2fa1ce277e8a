"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing truncates the lineage of an iterative job and, unlike caching, survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from reelmill.functions.sql import alias_expressions
from reelmill.storage.filesystem import FileSystem, join


class MaterializedTable(NamedTuple):
    """A table in scratch storage, with its row count and the metrics observed during the write."""

    rows: DataFrame
    name: str
    count: int
    metrics: dict


class Scratch:
    """A temporary folder for one job, deleted when the application or a `with` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.folder = join(
            _get_checkpoint_dir(spark), f"reelmill-{label}-{uuid.uuid4().hex}"
        )
        self._files = FileSystem(spark, self.folder)
        self._files.make_folder(self.folder)
        self._files.remove_on_exit(self.folder)
        self._saved: dict[str, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove(self.folder)

    def path(self, name: str) -> str:
        return join(self.folder, name)

    def save(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metrics: str
    ) -> MaterializedTable:
        """Write `rows` and read them back. `metrics` are aggregates observed during the write."""
        name = uuid.uuid4().hex
        path = self._saved[name] = self.path(name)
        observation = Observation()
        observed_df = rows.observe(
            observation, *alias_expressions(_rows="count(*)", **metrics)
        )
        observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
        metric_values = dict(observation.get)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        return MaterializedTable(
            materialized_df, name, metric_values.pop("_rows"), metric_values
        )

    def release(self, table: MaterializedTable) -> None:
        """Delete a table saved by this instance. It must have no remaining readers."""
        self._files.remove(self._saved.pop(table.name))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` so that downstream steps can reuse them without recomputation."""
    return Scratch(rows.sparkSession, label).save(rows).rows


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
