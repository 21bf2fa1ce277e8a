"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from reelmill import schemas
from reelmill.analytics import queries as analytics_queries
from reelmill.domain.users import COUNTRIES, user_rules
from reelmill.domain.videos import WATCH_URL_PREFIX, video_rules
from reelmill.learning import queries as learning_queries
from reelmill.plans import (
    daily_likes,
    datamarts,
    erasure,
    events,
    full_load,
    hourly,
    users,
    videos,
)
from reelmill.plans import queries as mart_queries
from reelmill.plans.lake import CoreTables, Lake
from reelmill.quality import queries as quality_queries
from reelmill.session import session_builder
from reelmill.sources.delivery import Site
from reelmill.storage.day_tables import TARGET_FILE_BYTES, DayTable
from reelmill.storage.tables import VersionedTable, overwrite, read_table
from reelmill.streaming import ingest
from reelmill.streaming import likes as like_streams
from reelmill.streaming import tags as tag_streams
from reelmill.streaming import users as user_streams
from reelmill.streaming.runner import FILES_PER_BATCH, StreamJob, file_stream_reader

REPORTS = {
    name: query
    for module in (mart_queries, quality_queries, analytics_queries, learning_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# These reports need arrival times or raw files, which loaded tables do not have.
DELIVERY_REPORTS = {
    "dedup_events",
    "late_event_report",
    "flatten_event_envelopes",
    "event_file_audit",
}

STREAMS = {
    "distinct_likes": like_streams.distinct_likes,
    "top_liked_videos": like_streams.top_liked_videos,
    "trending_videos": like_streams.trending_videos,
    "hourly_engagement": like_streams.hourly_engagement,
    "like_comment_pairs": like_streams.like_comment_pairs,
    "video_tags": tag_streams.video_tags,
    "likes_by_category": tag_streams.likes_by_category,
    "user_stats": user_streams.user_stats,
    "subscriber_counts": user_streams.subscriber_counts,
}

_ARGUMENTS = {
    "data_dir": {
        "help": "the data folder, with raw/, core/ and the other layers in it"
    },
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "tables_dir": {"help": "a folder of delivered Parquet tables"},
    "output": {"help": "the folder to write to"},
    "stream": {
        "choices": sorted(STREAMS),
        "metavar": "stream",
        "help": "one of %(choices)s",
    },
    "feed": {"help": "the folder in which Parquet files of delivered rows arrive"},
    "rows": {"help": "a Parquet table of delivered rows"},
    "load_no": {"type": int, "help": "the number of this load, from 0 and rising"},
    "table": {"help": "the folder of a table that is merged into"},
    "ids": {"help": "a Parquet table whose first column holds user ids"},
    "--loaded": {
        "action": "store_true",
        "help": "tables_dir is a data folder filled by the loads",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size to aim at",
    },
    "--data-dir": {
        "help": "for user_stats, the data folder with the core users and videos"
    },
    "--url-prefix": {
        "default": WATCH_URL_PREFIX,
        "help": "how a video's address must begin",
    },
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "--retry-delay": {
        "type": float,
        "default": hourly.RETRY_DELAY,
        "help": "in seconds",
    },
    "--deduplicate": {"action": "store_true", "help": "count repeated deliveries once"},
    "--credit-per-like": {"action": "store_true", "help": "count a like once per tag"},
    "--countries": {
        "nargs": "+",
        "default": COUNTRIES,
        "help": "the countries to admit",
    },
    "--new-events-only": {
        "action": "store_true",
        "help": "append and archive event files",
    },
    "--interval": {
        "help": "keep running, with this time between batches, such as '1 minute'"
    },
}
_LOAD_OPTIONS = (
    "--countries",
    "--url-prefix",
    "--new-events-only",
    "--files-per-batch",
    "--retry-delay",
)
_MART_OPTIONS = ("--deduplicate", "--credit-per-like")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    args.job(session_builder(f"reelmill {args.command}").getOrCreate(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelmill", description="Spark jobs for a video site's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    rule_options = ("--countries", "--url-prefix")
    streaming_options = ("--files-per-batch", "--interval")
    add_command("run", _run, "data_dir", *_LOAD_OPTIONS, *_MART_OPTIONS)
    add_command("load", _load, "data_dir", *_LOAD_OPTIONS)
    add_command("marts", _marts, "data_dir", *_MART_OPTIONS)
    add_command("users", _users, "data_dir", "--countries", "--files-per-batch")
    add_command("merge-users", _merge_users, "data_dir", "rows", "--countries")
    add_command("rebuild-users", _rebuild_users, "data_dir", "--countries")
    add_command("replay-users", _replay_users, "data_dir", "--countries")
    add_command("videos", _videos, "data_dir", "--url-prefix")
    add_command(
        "video-edits", _video_edits, "data_dir", "--url-prefix", "--files-per-batch"
    )
    add_command("events", _events, "data_dir")
    add_command("new-events", _new_events, "data_dir", "--files-per-batch")
    add_command("event-lines", _event_lines, "data_dir")
    add_command("event-feed", _event_feed, "data_dir", *streaming_options)
    add_command("compact-events", _compact_events, "data_dir", "--file-bytes")
    add_command("erase-users", _erase_users, "data_dir", "ids", *_MART_OPTIONS)
    add_command("daily-likes", _daily_likes, "rows", "output", "load_no")
    add_command(
        "report", _report, "report", "tables_dir", "output", "--loaded", *rule_options
    )
    add_command(
        "stream", _stream, "stream", "feed", "output", "--data-dir", *streaming_options
    )
    add_command("export", _export, "table", "output")
    add_command("compact", _compact, "table")
    add_command("superseded", _superseded, "table")
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load users, videos and events, then build the data marts."""
    _load(spark, args)
    _marts(spark, args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load users, videos and events in order, with one retry each."""
    load_results = hourly.run_loads(
        spark,
        args.data_dir,
        countries=args.countries,
        url_prefix=args.url_prefix,
        new_events_only=args.new_events_only,
        files_per_batch=args.files_per_batch,
        retry_delay=args.retry_delay,
    )
    hourly.reconcile_row_counts(load_results).show()


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four data marts from the core tables."""
    lake = Lake(args.data_dir)
    options = {"deduplicate": args.deduplicate, "credit_per_like": args.credit_per_like}
    datamarts.build_datamarts(spark, lake.core, lake.marts, **options)


def _users(spark: SparkSession, args: Namespace) -> None:
    """Upsert new user files into the user tables and archive the files."""
    options = {
        "rules": user_rules(args.countries),
        "files_per_batch": args.files_per_batch,
    }
    _load_dataset(spark, args, "users", users.load_users_by_file, **options)


def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet table of profile changes into the user tables."""
    updates = spark.read.schema(schemas.USER_SCHEMA).parquet(args.rows)
    folders = Lake(args.data_dir).folders("users")
    merge_result = users.merge_user_rows(updates, folders, user_rules(args.countries))
    merge_result.groupBy("action").count().show()


def _rebuild_users(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the user tables from all unquoted delimited files in the landing folder."""
    rules = users.delimited_user_rules(args.countries)
    _load_dataset(spark, args, "users", users.rebuild_users, rules=rules)


def _replay_users(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined users against a new country list and upsert those that pass."""
    folders = Lake(args.data_dir).folders("users")
    merge_result = users.replay_rejected_users(
        spark, folders, user_rules(args.countries)
    )
    merge_result.groupBy("action").count().show()


def _videos(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the video tables from all catalogue files."""
    _load_dataset(
        spark, args, "videos", full_load.load_videos, rules=video_rules(args.url_prefix)
    )


def _video_edits(spark: SparkSession, args: Namespace) -> None:
    """Upsert new catalogue files, keeping one row per video, and archive the files."""
    options = {
        "rules": video_rules(args.url_prefix),
        "files_per_batch": args.files_per_batch,
    }
    _load_dataset(spark, args, "videos", videos.load_videos_by_file, **options)


def _events(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the event tables from all JSON files, in any layout."""
    _load_dataset(spark, args, "events", full_load.load_events)


def _new_events(spark: SparkSession, args: Namespace) -> None:
    """Append new JSON files, in any layout, to the event tables and archive the files."""
    options = {"files_per_batch": args.files_per_batch}
    _load_dataset(spark, args, "events", events.load_events_by_file, **options)


def _event_lines(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the event tables from all JSON Lines files."""
    _load_dataset(spark, args, "events", full_load.load_event_lines)


def _event_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream new JSON Lines files into the event tables."""
    folders = Lake(args.data_dir).folders("events")
    options = {"files_per_batch": args.files_per_batch, "interval": args.interval}
    ingest.ingest_events(spark, folders, **options).wait()


def _compact_events(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in daily event partitions with new rows. Do not run during a load."""
    table_path = Lake(args.data_dir).folders("events").core
    print(
        f"Rewrote {len(DayTable(spark, table_path, schemas.EVENT_SCHEMA).compact(args.file_bytes))} days"
    )


def _erase_users(spark: SparkSession, args: Namespace) -> None:
    """Erase the listed accounts from the core tables, the quarantine and the data marts."""
    options = {"deduplicate": args.deduplicate, "credit_per_like": args.credit_per_like}
    erasure.erase_users(
        spark, args.data_dir, spark.read.parquet(args.ids), **options
    ).show()


def _daily_likes(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the like counts per video and day from a table of events."""
    events_df = spark.read.schema(schemas.EVENT_SCHEMA).parquet(args.rows)
    daily_likes.refresh_daily_likes(events_df, args.output, args.load_no)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write one report or model result as a Parquet table."""
    if args.loaded and args.report in DELIVERY_REPORTS:
        raise SystemExit(f"{args.report} needs delivered tables")
    site = Site(args.tables_dir, args.countries, args.url_prefix, args.loaded)
    overwrite(REPORTS[args.report](spark, site), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates one table from incoming Parquet files."""
    start_stream = STREAMS[args.stream]
    schema = schemas.DELIVERED_EVENT_SCHEMA
    if start_stream is user_streams.subscriber_counts:
        schema = schemas.DELIVERED_USER_SCHEMA
    elif start_stream is user_streams.user_stats:
        if not args.data_dir:
            raise SystemExit("user_stats needs --data-dir")
        core = CoreTables(spark, Lake(args.data_dir).core)
        start_stream = partial(start_stream, core.users, core.videos)
    stream_df = (
        file_stream_reader(spark, args.files_per_batch)
        .schema(schema)
        .parquet(args.feed)
    )
    start_stream(stream_df, StreamJob(args.output, args.interval)).wait()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's current rows as plain Parquet for external tools."""
    overwrite(read_table(spark, args.table), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's batches into one snapshot. Do not run while a job is writing to it."""
    VersionedTable.open(spark, args.table).compact()


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List a table's superseded versions so that a retention job can expire them."""
    for folder in VersionedTable.open(spark, args.table).superseded():
        print(folder)


def _load_dataset(
    spark: SparkSession, args: Namespace, dataset: str, load_fn: Callable, **options
):
    load_result = load_fn(spark, Lake(args.data_dir).folders(dataset), **options)
    hourly.reconcile_row_counts({dataset: load_result}).show()
