"""Erase user data from the core tables, quarantine tables and marts, including older versions.

Only folders that contain rows of the given owners are rewritten. Landed and archived source files
belong to the producers and are not modified, so a full load from them would restore the rows.
"""

import re
from collections import Counter
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from reelmill.functions.sql import aggregate_columns, alias_expressions, quoted
from reelmill.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from reelmill.plans.datamarts import MART_LAYOUTS, build_datamarts
from reelmill.plans.lake import Lake
from reelmill.schemas import EVENT_SCHEMA, schema
from reelmill.session import run_concurrently
from reelmill.storage.day_tables import DayTable
from reelmill.storage.filesystem import FileSystem, join
from reelmill.storage.rewrites import RewriteJournal
from reelmill.storage.scratch import MaterializedTable, Scratch
from reelmill.storage.tables import PROGRESS_NAME, is_versioned, read_table

# The column that holds the owner's user ID in each dataset.
OWNER_COLUMNS = {"users": "id", "videos": "creator_id", "events": "user_id"}

# Rewrite all country partitions of the users table together to avoid empty partition folders.
_FILE_FOLDER_SQL = "regexp_replace(url_decode(replace(file, '+', '%2B')), '(/country=[^/]*)?/[^/]*$', '')"


class _ErasureScan(NamedTuple):
    """Folders `to_rewrite` per dataset, and `stored` and `kept` row counts per unversioned table."""

    to_rewrite: dict[str, set[str]]
    stored: Counter[str]
    kept: Counter[str]


def find_dormant_owners(dataset_dfs: dict[str, DataFrame], since: str) -> DataFrame:
    """Return the owners with no row in any dataset received at or after the UTC time `since`."""
    activity_dfs = [
        df.select(OWNER_COLUMNS[dataset], "received_at")
        for dataset, df in dataset_dfs.items()
    ]
    by_owner = (
        reduce(DataFrame.union, activity_dfs)
        .toDF("user_id", "received_at")
        .groupBy("user_id")
    )
    is_dormant = f"user_id IS NOT NULL AND last_seen < TIMESTAMP_NTZ {quoted(since)}"
    return (
        by_owner.agg(*alias_expressions(last_seen="max(received_at)"))
        .filter(is_dormant)
        .select("user_id")
    )


def erase_users(
    spark: SparkSession, data_dir: str, ids: DataFrame, **mart_options
) -> DataFrame:
    """Erase all rows owned by the users in the first column of `ids`, then rebuild the marts.

    Returns `rows_before` and `rows_after` for each `table_name`. Rows without an owner are kept,
    as are other users' events on erased videos. Loads must not run concurrently, and an interrupted
    erasure must be rerun before the next load. `mart_options` are passed to `build_datamarts`.
    """
    lake = Lake(data_dir)
    fs = FileSystem(spark, data_dir)
    journals = {
        dataset: RewriteJournal(spark, join(lake.folders(dataset).progress, "erasure"))
        for dataset in OWNER_COLUMNS
    }
    for journal in journals.values():
        journal.recover()
    events_path = lake.folders("events").core
    if fs.exists(join(events_path, PROGRESS_NAME)):
        DayTable(spark, events_path, EVENT_SCHEMA).create()

    scratch = Scratch(spark, "erasure")
    owners = scratch.save(
        ids.select(ids[0].cast("long").alias("owner")).dropna().distinct()
    )
    scan_result = _scan_for_owners(spark, lake, owners)
    counts_before = _count_table_rows(spark, lake, scan_result.stored)
    rewrites = [
        partial(_erase_owner_rows, name, scan_result, owners, journals[name])
        for name in OWNER_COLUMNS
    ]
    run_concurrently(spark, *rewrites)
    build_datamarts(spark, lake.core, lake.marts, **mart_options)
    counts_after = _count_table_rows(spark, lake, scan_result.kept)
    values_sql = ", ".join(
        f"({quoted(name)}, {counts_before[name]}L, {counts_after[name]}L)"
        for name in counts_before
    )
    return spark.sql(f"VALUES {values_sql}").toDF(
        "table_name", "rows_before", "rows_after"
    )


def _join_owners(
    rows: DataFrame, owner_column: str, owners: MaterializedTable, how: str
) -> DataFrame:
    owners_df = owners.rows.selectExpr(f"owner AS {owner_column}", "true AS is_listed")
    if owners.count <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(owners_df), owner_column, how)
    return lookup_join(rows, owners_df, [owner_column], how)


def _scan_for_owners(
    spark: SparkSession, lake: Lake, owners: MaterializedTable
) -> _ErasureScan:
    """Find folders to rewrite and count unversioned table rows in one scan of the owner columns."""
    scan_dfs = []
    for dataset, owner_column in OWNER_COLUMNS.items():
        for table, folders in _folders_by_table(spark, lake, dataset).items():
            scan_df = spark.read.schema(f"{owner_column} long").parquet(
                *folders, recursiveFileLookup=True
            )
            flagged_df = _join_owners(
                scan_df.selectExpr(owner_column, "_metadata.file_path"),
                owner_column,
                owners,
                "left",
            )
            labels = alias_expressions(dataset=quoted(dataset), table=quoted(table))
            scan_dfs.append(
                flagged_df.select(
                    *labels, *alias_expressions(file="if(is_listed, file_path, NULL)")
                )
            )
    scan_result = _ErasureScan(
        {dataset: set() for dataset in OWNER_COLUMNS}, Counter(), Counter()
    )
    if not scan_dfs:
        return scan_result

    # Paths are expensive to group by and decode, so only matched rows have one, decoded per file.
    file_counts_df = (
        reduce(DataFrame.union, scan_dfs).groupBy("dataset", "table", "file").count()
    )
    folder_counts_df = file_counts_df.groupBy(
        "dataset", "table", *alias_expressions(folder=_FILE_FOLDER_SQL)
    ).sum("count")
    for dataset, table, folder, row_count in folder_counts_df.collect():
        scan_result.stored[table] += row_count
        scan_result.kept[table] += 0 if folder else row_count
        if folder:
            scan_result.to_rewrite[dataset].add(folder)
    return scan_result


def _erase_owner_rows(
    dataset: str,
    scan_result: _ErasureScan,
    owners: MaterializedTable,
    journal: RewriteJournal,
) -> None:
    spark = owners.rows.sparkSession
    for folder in sorted(scan_result.to_rewrite[dataset]):
        df = spark.read.parquet(folder)
        retained_df = _join_owners(
            df, OWNER_COLUMNS[dataset], owners, "left_anti"
        ).select(*df.columns)
        partition_by = (
            ["country"]
            if FileSystem(spark, folder).folders(folder, "country=*")
            else []
        )
        journal.rewrite(retained_df, folder, partition_by)


def _get_table_paths(lake: Lake, dataset: str) -> dict[str, str]:
    folders = lake.folders(dataset)
    return {f"core_{dataset}": folders.core, f"invalid_{dataset}": folders.invalid}


def _folders_by_table(
    spark: SparkSession, lake: Lake, dataset: str
) -> dict[str, list[str]]:
    """Map each unversioned table to its data folders. All other folders go under the key ""."""
    unassigned, by_table = set(_list_data_folders(spark, lake, dataset)), {}
    for name, path in _get_table_paths(lake, dataset).items():
        table_folders = {
            folder for folder in unassigned if f"{folder}/".startswith(f"{path}/")
        }
        data_folders = {
            folder
            for folder in table_folders
            if not folder.startswith(join(path, PROGRESS_NAME))
        }
        is_partitioned = all(
            re.fullmatch(f"{re.escape(path)}/[^/]+=[^/]*", folder)
            for folder in data_folders
        )
        if (data_folders == {path} or is_partitioned) and not is_versioned(spark, path):
            by_table[name] = data_folders
            unassigned -= data_folders
    return {
        name: sorted(folders)
        for name, folders in {**by_table, "": unassigned}.items()
        if folders
    }


def _list_data_folders(spark: SparkSession, lake: Lake, dataset: str) -> list[str]:
    """Recursively list the dataset's folders with Parquet files, skipping uncommitted task output."""
    fs = FileSystem(spark, lake.root)
    folders = lake.folders(dataset)
    candidates = [folders.core, folders.invalid, folders.progress]
    for folder in candidates:
        candidates += [
            join(folder, name) for name in fs.folders(folder) if name != "_temporary"
        ]
    return [folder for folder in candidates if fs.files(folder, "*.parquet")]


def _count_table_rows(
    spark: SparkSession, lake: Lake, known_counts: dict[str, int]
) -> dict[str, int]:
    """Return the row count of each table, scanning only the tables missing from `known_counts`."""
    paths = {mart: join(lake.marts, mart) for mart in MART_LAYOUTS}
    for dataset in OWNER_COLUMNS:
        paths |= _get_table_paths(lake, dataset)
    scan_dfs = [
        read_table(spark, path, schema()).select(*alias_expressions(table=quoted(name)))
        for name, path in paths.items()
        if name not in known_counts and FileSystem(spark, path).exists(path)
    ]
    counts = dict(known_counts)
    if scan_dfs:
        counts.update(
            reduce(DataFrame.union, scan_dfs).groupBy("table").count().collect()
        )
    return {name: counts.get(name, 0) for name in paths}
