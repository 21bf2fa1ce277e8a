"""Tests for splitting JSON files into records and parsing the records into events."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.plans import inbox
from reelmill.plans.events import load_events_by_file
from reelmill.plans.full_load import load_event_lines, load_events
from reelmill.plans.inbox import Inbox
from reelmill.quality import queries
from reelmill.schemas import EVENT_SCHEMA
from reelmill.sources import json_scanning
from reelmill.sources.json_events import read_event_files
from reelmill.sources.json_records import read_json_records
from tests import awkward, brute_force
from tests.support import (
    ask,
    assert_rows,
    make_event,
    list_file_names,
    write_landing_files,
    collect_row_multiset,
)


def test_records_preserve_raw_text(spark, tmp_path):
    first = '{ "a": "}\\"{",\r\n "b": {"c": {}} }'
    second = "{not json}"
    write_landing_files(
        tmp_path, {"a.jsonl": f'note "{first}{second} }} {{"cut": {{"inner": 1}}'}
    )
    expected = [("a.jsonl", 1, first), ("a.jsonl", 2, second)]
    assert_rows(read_json_records(spark, str(tmp_path)), expected)


def test_whole_file_splitting_matches_brute_force(spark, tmp_path):
    files = awkward.event_files()
    write_landing_files(tmp_path, files)
    assert_rows(
        read_json_records(spark, str(tmp_path)), brute_force.file_records(files)
    )


@pytest.mark.parametrize("braces_per_chunk", [1, 7, 1_000])
def test_large_file_splitting_is_independent_of_chunk_boundaries(
    spark, tmp_path, braces_per_chunk
):
    files = awkward.event_files()
    write_landing_files(tmp_path, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    try:
        records_df = read_json_records(
            spark,
            str(tmp_path),
            large_file_bytes=100,
            braces_per_chunk=braces_per_chunk,
        )
        assert_rows(records_df, brute_force.file_records(files))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_file_truncated_mid_character_drops_only_last_record(spark, tmp_path):
    write_landing_files(tmp_path, {"a.jsonl": '{"a": 1}{"comment": "é'.encode()[:-1]})
    assert_rows(read_json_records(spark, str(tmp_path)), [("a.jsonl", 1, '{"a": 1}')])


def test_flattened_events_match_brute_force(spark, data_dir):
    files = dict(ask(data_dir, "FROM event_files"))
    assert_rows(
        queries.flatten_event_envelopes(spark, data_dir), brute_force.file_events(files)
    )


def test_file_audit_matches_brute_force(spark, data_dir):
    files = dict(ask(data_dir, "FROM event_files"))
    assert_rows(
        queries.event_file_audit(spark, data_dir), brute_force.file_audit(files)
    )


def test_each_event_is_written_to_exactly_one_table(spark, lake):
    folders = lake.folders("events")
    files = awkward.event_files()
    write_landing_files(folders.landing, files)
    result = load_events(spark, folders)
    events = brute_force.file_events(files)
    assert_rows(result.core, [row[3:-1] for row in events if not row[-1]])
    assert_rows(result.invalid, [row for row in events if row[-1]])
    assert result.rows_read == len(events)


def test_new_event_files_are_appended_exactly_once_after_archive_failure(
    spark, lake, monkeypatch
):
    folders = lake.folders("events")
    files = list(awkward.event_files().items())

    def failing_archive(self, delivery):
        raise OSError("power cut")

    write_landing_files(folders.landing, dict(files[:4]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Inbox, "archive", failing_archive)
        load_events_by_file(spark, folders)
    write_landing_files(folders.landing, dict(files[4:]))
    for _ in range(2):
        result = load_events_by_file(spark, folders)
    events = brute_force.file_events(dict(files))
    assert_rows(result.core, [row[3:-1] for row in events if not row[-1]])
    rejected_df = result.invalid.select(
        "file_name", "record_no", "event_no", "failed_rules"
    )
    assert_rows(rejected_df, [(*row[:3], row[-1]) for row in events if row[-1]])
    assert list_file_names(folders.landing) == ["j-left.jsonl.tmp"]
    assert list_file_names(folders.archive) == [name for name, _ in files[:-1]]


def test_malformed_line_does_not_affect_other_lines(spark, lake):
    folders = lake.folders("events")
    files = awkward.generate_event_line_files()
    write_landing_files(folders.landing, files)
    result = load_event_lines(spark, folders)
    events = brute_force.line_events(files)
    columns = ["file_name", *EVENT_SCHEMA.names]
    assert_rows(
        result.core.select(*columns), [row[:-1] for row in events if not row[-1]]
    )
    assert_rows(
        result.invalid.select(*columns, "failed_rules"),
        [row for row in events if row[-1]],
    )


def test_large_envelope_is_flattened(spark, lake):
    folders = lake.folders("events")
    likes = [make_event("like", timestamp) for timestamp in range(1, 30_001)]
    envelope = {"events": [dict(zip(EVENT_SCHEMA.names, like)) for like in likes]}
    write_landing_files(folders.landing, {"a.jsonl": json.dumps(envelope)})
    assert_rows(load_events(spark, folders).core, likes)

    chunked_df = read_event_files(spark, folders.landing, large_file_bytes=1_000)
    assert_rows(
        chunked_df.select("event_no", "timestamp"), [(n, n) for n in range(1, 30_001)]
    )
    assert (
        max(
            collect_row_multiset(chunked_df.selectExpr("spark_partition_id()")).values()
        )
        < 5_000
    )


@settings(deadline=None, max_examples=1_000)
@given(st.text('{}"\\ '), st.integers(0, 9))
def test_transition_summary_matches_full_chunk_scan(text, state):
    chunk, state = text + "{", state * (state != 1)
    *completed, (_, _, end_state) = json_scanning.iter_fragments(chunk, state)
    assert json_scanning.apply_transition(
        json_scanning.summarize_transitions(chunk), state
    ) == (end_state, len(completed))


@pytest.mark.parametrize("braces_per_chunk", [3, 10])
def test_records_spanning_chunks_yield_same_events(spark, tmp_path, braces_per_chunk):
    objects = ", ".join(json.dumps({"user_id": n, "x": {"y": "}"}}) for n in range(12))
    records = [
        f'{{"other": [{objects}], "events": [{objects}, 5, [{objects}], {objects}]}}',
        f'{{"events": [{objects}], "events": [{{}}, {objects}]}}',
        f'{{"events": [{objects}], "events": null, "tags": [{objects}], "user_id": 4}}',
        f'{{"events": [{objects}, {{"user_id": 01}}, {objects}]}}',
        f'{{"events": [{objects} {objects}]}}',
        f'{{"other": {objects}, "events": []}}',
        f'{{"other": [{objects}], "events": []}}',
    ]
    files = awkward.event_files() | {"k.jsonl": "".join(records)}
    write_landing_files(tmp_path, files)
    chunk_options = {"large_file_bytes": 100, "braces_per_chunk": braces_per_chunk}
    assert_rows(
        read_event_files(spark, str(tmp_path), **chunk_options),
        brute_force.file_events(files),
    )


def test_parser_limits_do_not_reject_valid_json(spark, lake):
    def add_extra_field(text, value):
        return text.replace("{", f'{{"extra": {value}, ', 1)

    folders = lake.folders("events")
    lines = awkward.generate_event_line_files()["b.jsonl"].split("\n")
    valid_values = [
        "[" * 1_100 + "]" * 1_100,
        '{"a":[' * 20_000 + "]}" * 20_000,
        "9" * 5_000,
    ]
    malformed_values = [
        "[" * 1_100 + "1 2" + "]" * 1_100,
        "[" * 1_100 + "]" * 1_000 + "}" + "]" * 99,
    ]
    placeholders = dict.fromkeys(valid_values, "0") | dict.fromkeys(
        malformed_values, "?"
    )
    extreme_files, reference_files = (
        {
            "a.jsonl": "\n".join(
                add_extra_field(text, value) for text in lines for value in values
            )
        }
        for values in (placeholders.keys(), placeholders.values())
    )
    write_landing_files(folders.landing, extreme_files)
    events = brute_force.line_events(reference_files)
    result = load_event_lines(spark, folders)
    assert_rows(
        result.core.select(*EVENT_SCHEMA.names),
        [row[1:-1] for row in events if not row[-1]],
    )
    rejected_df = result.invalid.select(
        "file_name", *EVENT_SCHEMA.names, "failed_rules"
    )
    assert_rows(rejected_df, [row for row in events if row[-1]])


def test_144_mib_envelope_loads_all_events(spark, lake):
    folders = lake.folders("events")
    comment_json = json.dumps(
        dict(zip(EVENT_SCHEMA.names, make_event("commented", 1, comment="x" * 990)))
    )
    write_landing_files(
        folders.landing,
        {"a.jsonl": f'{{"events": [{",".join([comment_json] * 140_000)}]}}'},
    )
    result = load_events(spark, folders)
    assert (result.core.count(), result.invalid.count()) == (140_000, 0)


@pytest.mark.parametrize("load", [load_events, load_event_lines, load_events_by_file])
def test_files_with_dot_or_underscore_prefix_are_loaded(spark, lake, load):
    folders = lake.folders("events")
    file_names = [".c.jsonl", "_b.jsonl", "_d=1.jsonl", "a.jsonl"]
    write_landing_files(folders.landing, dict.fromkeys(file_names, "{}"))
    assert_rows(
        load(spark, folders).invalid.select("file_name"),
        [(name,) for name in file_names],
    )
    assert (
        list_file_names(folders.landing) + list_file_names(folders.archive)
        == file_names
    )


def test_clock_rollback_does_not_block_or_duplicate_load(spark, lake, monkeypatch):
    folders = lake.folders("events")
    years = iter([2030, 2020, 2020, 2010])

    class FakeDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return datetime(next(years), 1, 1, tzinfo=tz)

    monkeypatch.setattr(inbox, "datetime", FakeDatetime)
    likes = [make_event("like", timestamp) for timestamp in range(1, 5)]
    for new_likes in (likes[:1], likes[1:]):
        records = [
            json.dumps(dict(zip(EVENT_SCHEMA.names, like))) for like in new_likes
        ]
        write_landing_files(
            folders.landing, {f"{n}.jsonl": record for n, record in enumerate(records)}
        )
        result = load_events_by_file(spark, folders, files_per_batch=2)
    assert_rows(result.core, likes)


def test_backlog_of_large_and_hidden_files_matches_brute_force(
    spark, site_dir, tmp_path
):
    files = dict(ask(site_dir, "FROM event_backlog"))
    write_landing_files(tmp_path, files)
    events_df = read_event_files(
        spark, str(tmp_path), large_file_bytes=200_000, braces_per_chunk=500
    )
    assert_rows(events_df, brute_force.file_events(files))
