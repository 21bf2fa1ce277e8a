"""Jobs that write the user tables.

Profiles are upserted into a versioned table in the progress folder. Every job ends by publishing
the current profiles as the core table: plain Parquet, partitioned by country, that any reader can
open. A user who changes country leaves no stale row in the old partition, and a failed job leaves
the previously published table readable.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from reelmill.domain.users import COUNTRIES, LATEST_VERSION, UPDATED_EPOCH, user_rules
from reelmill.functions.sql import alias_expressions
from reelmill.functions.text import integer
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import keep_latest_with_ties
from reelmill.operators.validation import Rules, apply_rules, split
from reelmill.plans.full_load import LoadResult, input_count_aggregates
from reelmill.plans.incremental_load import LoadTables, load_new_files
from reelmill.plans.lake import LoadFolders
from reelmill.schemas import REJECTED_USER_SCHEMA, USER_SCHEMA
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import CSV_GLOB, read_delimited
from reelmill.storage.scratch import Scratch
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.runner import FILES_PER_BATCH

_USER_STRUCT_SQL = f"struct({', '.join(USER_SCHEMA.names)})"


def user_tables(
    spark: SparkSession, folders: LoadFolders, rules: Rules | None = None
) -> LoadTables:
    """Return the `LoadTables` step that loads a batch into the user tables."""
    versioned_table = VersionedTable(
        spark,
        folders.versions,
        USER_SCHEMA,
        merge=LATEST_VERSION,
        partition_by=["country"],
    )
    return LoadTables(
        spark, folders, rules or user_rules(), versioned_table, REJECTED_USER_SCHEMA
    )


def load_users_by_file(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = CSV_GLOB,
    rules: Rules | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LoadResult:
    """Upsert newly landed CSV files into the user tables and archive the files."""
    tables = user_tables(spark, folders, rules)
    load_new_files(spark, folders, USER_SCHEMA, tables, mask, files_per_batch)
    return tables.finish()


def delimited_user_rules(countries: Collection[str] = COUNTRIES) -> Rules:
    """Return the user rules for unquoted exports, which may write a subscription as `01`."""
    return {
        **user_rules(countries),
        "subscription": f"{integer('subscription')} IN (0, 1)",
        "field_count": f"field_count <= {len(USER_SCHEMA)}",
    }


def rebuild_users(
    spark: SparkSession,
    folders: LoadFolders,
    mask: str = CSV_GLOB,
    rules: Rules | None = None,
) -> LoadResult:
    """Overwrite both user tables from all unquoted text files, without archiving the files.

    Unlike the incremental load, this keeps every row that is tied for a user's latest update.
    The next load or merge resolves all such ties, regardless of its size.
    """
    tables = user_tables(spark, folders, rules or delimited_user_rules())
    raw_df = read_delimited(spark, folders.landing, USER_SCHEMA, mask)
    with Scratch(spark, "users") as scratch:
        validated_df = scratch.save(apply_rules(raw_df, tables.rules)).rows
        counts = validated_df.agg(*input_count_aggregates()).first()
        valid_df, rejected_df = split(validated_df)
        run_concurrently(
            spark,
            lambda: tables.core.replace(
                keep_latest_with_ties(valid_df, ["id"], UPDATED_EPOCH)
            ),
            lambda: tables.invalid.replace(rejected_df),
        )
    return LoadResult(tables.publish(), tables.invalid.read(), *counts)


def merge_user_rows(
    df: DataFrame, folders: LoadFolders, rules: Rules | None = None
) -> DataFrame:
    """Upsert a batch of typed profile rows into the user tables; see `diff_users` for the result.

    Rejected rows that are already quarantined are not appended again, so the merge is idempotent
    for both tables.
    """
    tables = user_tables(df.sparkSession, folders, rules)
    before_df = tables.core.read()
    quarantined_df = tables.invalid.read()
    valid_df, rejected_df = split(
        apply_rules(df.selectExpr(*USER_SCHEMA.names), tables.rules)
    )
    run_concurrently(
        df.sparkSession,
        lambda: tables.core.upsert(valid_df),
        lambda: tables.invalid.replace(
            _append_new_rejects(quarantined_df, rejected_df)
        ),
    )
    return diff_users(before_df, tables.publish())


def replay_rejected_users(
    spark: SparkSession, folders: LoadFolders, rules: Rules
) -> DataFrame:
    """Revalidate quarantined rows against updated rules and upsert those that now pass.

    Returns the users whose row changed. The core table is written first, so a failure between the
    two writes loses no data and the job is safe to rerun.
    """
    tables = user_tables(spark, folders, rules)
    before_df = tables.core.read()
    recovered_df, still_rejected_df = split(apply_rules(tables.invalid.read(), rules))
    tables.core.upsert(recovered_df)
    tables.invalid.replace(still_rejected_df)
    return diff_users(before_df, tables.publish()).filter("action <> 'unchanged'")


def diff_users(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return `after_df` with each user's `action` and `previous_country` relative to `before_df`."""
    action_sql = f"""CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN stored = {_USER_STRUCT_SQL} THEN 'unchanged'
        ELSE 'updated'
    END AS action"""
    # If a rebuild left tied rows, compare against the maximum, which was the effective version.
    joined_df = after_df.join(
        before_df.groupBy("id").agg(
            *alias_expressions(stored=f"max({_USER_STRUCT_SQL})")
        ),
        "id",
        "left",
    )
    return joined_df.selectExpr(
        *USER_SCHEMA.names, action_sql, "stored.country AS previous_country"
    )


def _append_new_rejects(quarantined_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    existing_df = quarantined_df.selectExpr(
        f"{_USER_STRUCT_SQL} AS whole_row"
    ).distinct()
    incoming_df = rejected_df.selectExpr("*", f"{_USER_STRUCT_SQL} AS whole_row")
    new_df = lookup_join(incoming_df, existing_df, ["whole_row"], "left_anti").drop(
        "whole_row"
    )
    return quarantined_df.unionByName(new_df, allowMissingColumns=True)
