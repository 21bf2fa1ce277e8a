"""Spark skips files whose names start with `_` or `.`, so loads read them under a prefixed name."""

import re
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from reelmill.storage.filesystem import FileSystem, join

# Reserved prefix: upstream producers must not use it in file names.
_UNHIDDEN_PREFIX = "unhidden~"


def visible_name(name: str) -> str:
    """Return the file name, prefixed if Spark would otherwise skip it as hidden."""
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return _UNHIDDEN_PREFIX + name if is_hidden else name


def original_name(name: str) -> str:
    """Strip the prefix added by `visible_name`."""
    return name.removeprefix(_UNHIDDEN_PREFIX)


def original_name_sql(name: str) -> str:
    """Return the SQL expression equivalent of `original_name`."""
    return f"if(startswith({name}, '{_UNHIDDEN_PREFIX}'), substring({name}, {len(_UNHIDDEN_PREFIX) + 1}), {name})"


def renamed_glob(pattern: str) -> str:
    """Return a glob for the hidden files matching `pattern`, under their prefixed names."""
    return _UNHIDDEN_PREFIX + pattern


def visible_glob(pattern: str) -> str:
    """Return a glob that matches `pattern` with or without the prefix."""
    return f"{{{pattern},{renamed_glob(pattern)}}}"


def list_hidden_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files in `folder` that match `pattern` but that Spark would skip."""
    names = FileSystem(spark, folder).files(folder, "[_.]*")
    return [
        name
        for name in names
        if visible_name(name) != name and fnmatchcase(name, pattern)
    ]


def copy_with_visible_names(
    spark: SparkSession, source_dir: str, names: list[str], target_dir: str
) -> None:
    """Copy the files to an existing directory under their visible names, on the executors."""
    uri_pairs = {
        "source": [_to_pyarrow_uri(spark, join(source_dir, name)) for name in names],
        "target": [
            _to_pyarrow_uri(spark, join(target_dir, visible_name(name)))
            for name in names
        ],
    }

    def copy_partition(batches):
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            (source_fs, source_path), (target_fs, target_path) = map(
                fs.FileSystem.from_uri, pair.values()
            )
            fs.copy_files(
                source_path,
                target_path,
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )
        return iter(())

    uri_pairs_df = spark.createDataFrame(pa.table(uri_pairs)).repartition(len(names))
    uri_pairs_df.mapInArrow(copy_partition, uri_pairs_df.schema).write.format(
        "noop"
    ).mode("append").save()


def _to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI that PyArrow accepts."""
    qualified_path = FileSystem(spark, path).qualified(path)
    return quote(re.sub("^s3[an]:", "s3:", qualified_path), safe="/:@")
