"""Test that each streaming job's final table matches the batch result, even after restarts."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmill.schemas import (
    DELIVERED_EVENT_SCHEMA,
    DELIVERED_USER_SCHEMA,
    EVENT_SCHEMA,
    REJECTED_EVENT_SCHEMA,
)
from reelmill.sources.delivery import Delivery
from reelmill.sql_definitions import get_sql_definition
from reelmill.storage.tables import VersionedTable, read_table
from reelmill.streaming import ingest, likes, tags, users
from reelmill.streaming.runner import StreamJob, file_stream_reader
from tests import awkward, brute_force
from tests.support import (
    with_received_at,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_event,
    write_landing_files,
    corrupt_parquet_files,
    user,
)

JOBS = [
    likes.distinct_likes,
    likes.top_liked_videos,
    likes.trending_videos,
    likes.hourly_engagement,
    likes.like_comment_pairs,
    tags.video_tags,
    tags.likes_by_category,
    users.user_stats,
    users.subscriber_counts,
]


class ParquetStreamSource:
    """File stream source where each `deliver` call writes one Parquet file (one micro-batch)."""

    def __init__(self, spark, folder, schema=DELIVERED_EVENT_SCHEMA):
        self._folder = Path(folder, "feed")
        self._schema = schema
        self._folder.mkdir()
        self.rows = (
            file_stream_reader(spark, 1).schema(schema).parquet(str(self._folder))
        )
        self.job = StreamJob(str(Path(folder, "job")), state_partitions=2)

    def deliver(self, rows):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, self._schema), self._folder / f".{file_name}"
        )
        (self._folder / f".{file_name}").rename(self._folder / file_name)


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once after the second micro-batch is written but before its checkpoint commit."""
    original_start = StreamJob.start
    failed_batch_ids = []

    def start_with_failure(job, stream_df, output_mode, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("power cut")

        return original_start(job, stream_df, output_mode, process_and_fail_once)

    monkeypatch.setattr(StreamJob, "start", start_with_failure)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    """Compact merged tables every two batches so the injected failure follows a snapshot."""
    monkeypatch.setitem(VersionedTable.__init__.__kwdefaults__, "compact_every", 2)


@pytest.mark.usefixtures(
    "stop_after_second_batch", "everything_hot", "frequent_snapshots"
)
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_final_table_matches_sql_after_restart(spark, tmp_path, awkward_dir, job):
    start_job = job
    rows = awkward.event_rows()
    schema = DELIVERED_EVENT_SCHEMA
    if job is users.subscriber_counts:
        rows = awkward.user_rows()
        schema = DELIVERED_USER_SCHEMA
    elif job is users.user_stats:
        static_tables = Delivery(spark, awkward_dir)
        start_job = partial(job, static_tables.users, static_tables.videos)

    source = ParquetStreamSource(spark, tmp_path, schema)
    source.deliver(rows[0::3])
    source.deliver(rows[1::3])
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_job(source.rows, source.job).wait()
    source.deliver([])
    source.deliver(rows[2::3])
    start_job(source.rows, source.job).wait()
    result_df = read_table(spark, source.job.path(job.__name__)).drop("batch_id")
    assert_matches_sql(result_df, awkward_dir, get_sql_definition(job))


def test_late_tag_edit_updates_published_like_counts(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path)
    batches = [
        (
            [
                make_event("like", 20),
                make_event("like", 40),
                make_event("created", 10, "a"),
            ],
            [("a", 2)],
        ),
        (
            [make_event("add_tags", 30, "b"), make_event("like", 20)],
            [("a", 2), ("b", 1)],
        ),
        ([make_event("remove_tags", 10, "a")], [("b", 1)]),
    ]
    for rows, expected in batches:
        source.deliver(with_received_at(rows))
        assert_rows(tags.likes_by_category(source.rows, source.job).wait(), expected)


@pytest.mark.parametrize(
    "job, history, old, new, added",
    [
        (
            tags.video_tags,
            "",
            [make_event("created", 1, "a")],
            make_event("add_tags", 2, "b"),
            (1, 2, "a,b"),
        ),
        (users.subscriber_counts, "", [user(1)], user(2, country="CA"), ("CA", "0", 1)),
        (
            tags.likes_by_category,
            "events/batch=0/shelf=0",
            [make_event("like", 5), make_event("like", 10**7)],
            make_event("add_tags", 10**6, "a"),
            ("a", 1),
        ),
    ],
)
def test_micro_batch_does_not_read_earlier_history(
    spark, tmp_path, job, history, old, new, added
):
    schema = (
        DELIVERED_USER_SCHEMA
        if job is users.subscriber_counts
        else DELIVERED_EVENT_SCHEMA
    )
    source = ParquetStreamSource(spark, tmp_path, schema)
    source.deliver(with_received_at(old))
    job(source.rows, source.job).wait()
    corrupt_parquet_files(source.job.path(history))
    source.deliver(with_received_at([new]))
    query, table = job(source.rows, source.job)
    query.awaitTermination()
    assert [row[:3] for row in table.read_batch(1).collect()] == [added]


def test_top_liked_videos_counts_likes_from_before_entering_top_n(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path)
    job = StreamJob(source.job.folder, interval="100 milliseconds", state_partitions=2)
    query, table = likes.top_liked_videos(source.rows, job, count=1)
    try:
        for video_ids, expected_top_row in [
            ([1, 1, 1, 2, 2], (1, 1, 3)),
            ([2, 2], (1, 2, 4)),
        ]:
            source.deliver(
                with_received_at(
                    make_event("like", 5, video=video_id) for video_id in video_ids
                )
            )
            query.processAllAvailable()
            assert_rows(table.read(), [expected_top_row])
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.usefixtures("stop_after_second_batch")
def test_event_lines_are_ingested_exactly_once(spark, lake):
    folders = lake.folders("events")
    files = awkward.generate_event_line_files()
    files["_hidden.jsonl"] = files["a.jsonl"]
    write_landing_files(folders.landing, files)
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest.ingest_events(spark, folders, files_per_batch=1).wait()
    valid_df = ingest.ingest_events(spark, folders, files_per_batch=1).wait()
    invalid_df = read_table(spark, folders.invalid, REJECTED_EVENT_SCHEMA)
    expected_events = brute_force.line_events(files)
    assert_rows(valid_df, [row[1:-1] for row in expected_events if not row[-1]])
    rejected_df = invalid_df.select("file_name", *EVENT_SCHEMA.names, "failed_rules")
    assert_rows(rejected_df, [row for row in expected_events if row[-1]])
