"""Helpers for building small inputs and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmill import schemas
from reelmill.sql_definitions import with_shared_ctes

DEFAULT_RECEIVED_AT = datetime(2024, 2, 1)
USER_HEADER = ",".join(schemas.USER_SCHEMA.names)
VIDEO_HEADER = ",".join(schemas.VIDEO_SCHEMA.names)
URL = "https://tube.example/video?v=abCD12"


def user(id, updated="01.02.2024T10:00:00", **overrides):
    """Build a valid synthetic user row, with optional field overrides."""
    defaults = {
        "fname": "Ida",
        "lname": "Voss",
        "email": f"u{id}@mail.example",
        "country": "US",
        "subscription": "0",
        "categories": None,
    }
    return (id, *{**defaults, **overrides}.values(), updated)


def make_video(id, name="A title", url=URL, created="100", creator=1, private=0):
    return (id, name, url, created, creator, private)


def make_event(event_type, timestamp, tags=None, user=1, video=1, comment=None):
    return (user, video, event_type, timestamp, tags, comment)


def with_received_at(rows, received_at=DEFAULT_RECEIVED_AT):
    return [(*row, received_at) for row in rows]


def csv_text(header, *rows):
    """Build CSV text from rows given as tuples or preformatted lines."""

    def format_row(row):
        if isinstance(row, str):
            return row
        return ",".join("" if value is None else str(value) for value in row)

    return "\n".join(map(format_row, [header, *rows])) + "\n"


def write_landing_files(directory, files):
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        Path(directory, name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def corrupt_parquet_files(directory):
    """Corrupt every Parquet file under a directory so that reading any of them fails."""
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"damaged by the test")


def bytes_read(spark):
    """Return the total number of bytes a local session has read from files so far."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def rows_per_partition(collected_df):
    """Return the mean rows per partition for each shuffle of an already collected DataFrame."""
    return [
        num_rows / num_partitions
        for num_rows, num_partitions in get_shuffle_stats(collected_df)
    ]


def get_shuffle_stats(collected_df):
    """Return (row count, partition count) for each shuffle of an already collected DataFrame."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    return list(
        walk_plan(collected_df._jdf.queryExecution().executedPlan().executedPlan())
    )


def list_file_names(directory):
    """Return the sorted names of all files under a directory, recursively."""
    return sorted(path.name for path in Path(directory).rglob("*") if path.is_file())


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_delivery(directory, users=(), videos=(), events=(), files=None):
    tables = {
        "user_rows": make_arrow_table(users, schemas.DELIVERED_USER_SCHEMA),
        "video_rows": make_arrow_table(videos, schemas.DELIVERED_VIDEO_SCHEMA),
        "video_events": make_arrow_table(events, schemas.DELIVERED_EVENT_SCHEMA),
        "event_files": make_arrow_table(
            (files or {}).items(), schemas.TEXT_FILE_SCHEMA
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(directory, f"{name}.parquet"))
    return str(directory)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def ask(data_dir, query):
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).execute(with_shared_ctes(query)).fetchall()


def collect_row_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    assert collect_row_multiset(df) == Counter(expected)


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` matches a DuckDB query's column names, types and rows, in any row order."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {query}")

    def get_schema(table):
        return [
            column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()
        ]

    def fetch_rows(table):
        return Counter(connection.execute(f"FROM {table}").fetchall())

    assert get_schema("actual") == get_schema("expected")
    assert fetch_rows("actual") == fetch_rows("expected")
