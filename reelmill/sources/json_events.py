"""Parse events from JSON records. A record is a single event or an envelope with an `events` array.

Spark parses the records. Its parser also rejects valid JSON that is very large, deeply nested or
contains a very long number, so the few long records it rejects are reparsed in Python.
"""

import uuid
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import BooleanType

from reelmill.domain.events import TAG_SEPARATOR, event_rules
from reelmill.functions import json
from reelmill.functions.sql import quoted
from reelmill.operators.validation import FAILED_RULES, Rules, failed_rules
from reelmill.schemas import EVENT_SCHEMA, LONG, schema
from reelmill.session import shuffle_partitions
from reelmill.sources.json_records import (
    JSON_GLOB,
    RECORD_KEY,
    split_json_files,
    reassemble_records,
)
from reelmill.sources.json_scanning import find_object_runs, parse_strict_object
from reelmill.sources.text_files import Folders, Reader, read_lines
from reelmill.storage.scratch import Scratch

# Failure reasons for a record that is not strict JSON and for one that still needs reparsing.
MALFORMED_RECORD = "json"
UNPARSED_RECORD = "unread"

# Records up to this size cannot hit any of Spark's parser limits.
_SHORT_RECORD_BYTES = 1_000
_OBJECTS_PER_ROW = 64
_EVENTS_PER_BATCH = 10_000

# SQL expressions that convert each JSON field to the typed column of the same name.
_FIELD_EXPRESSIONS = {
    "user_id": json.as_integer("user_id"),
    "video_id": json.as_integer("video_id"),
    "event": json.as_string("event"),
    "timestamp": json.as_integer("timestamp"),
    "tags": f"array_join({json.as_strings('tags')}, {quoted(TAG_SEPARATOR)})",
    "comment": json.as_string("comment"),
}

_SEGMENT_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "record_no": "int64",
        "chunk": "int64",
        "series": "string",
        "before": "int64",
        "record": "string",
    }
)


def read_event_files(
    spark: SparkSession,
    folder: str,
    mask: str = JSON_GLOB,
    rules: Rules | None = None,
    scratch: Scratch | None = None,
    **sizes: int,
) -> DataFrame:
    """Read events from the matching files, regardless of their JSON formatting.

    See `materialize_events` for the output columns. `sizes` is passed to `split_json_files`.
    """
    scratch = scratch or Scratch(spark, "events")
    complete_df, fragments_df = split_json_files(spark, folder, mask, **sizes)
    events_df = materialize_events(complete_df, rules, scratch)
    return (
        events_df
        if fragments_df is None
        else events_df.union(_parse_multi_chunk_records(fragments_df, rules, scratch))
    )


def read_json_lines(
    reader: Reader, folders: Folders, mask: str = JSON_GLOB
) -> DataFrame:
    """Return `file_name` and `record` for each non-blank line of the matching files."""
    return read_lines(reader, folders, mask).selectExpr("file_name", "line AS record")


def materialize_events(
    records_df: DataFrame, rules: Rules | None = None, scratch: Scratch | None = None
) -> DataFrame:
    """Explode each `record` into events with `event_no`, the six event fields and `failed_rules`.

    `event_no` is the 1-based position in the envelope, or 0 for a standalone event. Missing values
    and values of the wrong JSON type are null. A record that is not strict JSON yields one
    malformed event with null fields. The result is materialized in scratch storage, so later
    actions do not repeat the parsing.
    """
    scratch = scratch or Scratch(records_df.sparkSession, "events")
    first_pass = scratch.save(
        parse_and_validate_events(records_df, rules), unread="count(unread)"
    )
    events_df = first_pass.rows.where("unread IS NULL").drop("unread")
    if not first_pass.metrics["unread"]:
        return events_df
    unparsed_df = first_pass.rows.where("unread IS NOT NULL").drop(
        "event_no", *_FIELD_EXPRESSIONS, FAILED_RULES
    )
    return events_df.union(
        scratch.save(_with_failed_rules(_reparse_records(unparsed_df), rules)).rows
    )


def parse_and_validate_events(
    records_df: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Parse and validate events with Spark's parser, as the first pass of `materialize_events`.

    Long records that Spark rejects keep their raw text in the `unread` column.
    """
    json.allow_repeated_keys(records_df.sparkSession)
    passthrough_cols = [name for name in records_df.columns if name != "record"]
    needs_reparse = f"_record IS NULL AND octet_length(record) > {_SHORT_RECORD_BYTES}"
    # Exploding a named column would make Spark infer a filter that parses every record twice more.
    explode_expr = "posexplode(coalesce(_envelope, array(_record))) AS (_place, _event)"
    parsed_df = (
        records_df.selectExpr("*", f"{json.parse_with_sentinel('record')} AS _sealed")
        .selectExpr(
            "*", f"{json.extract_strict_object('_sealed', 'record')} AS _record"
        )
        .selectExpr(
            *passthrough_cols, "_record", f"if({needs_reparse}, record, NULL) AS unread"
        )
        .selectExpr("*", f"{json.get_array_field('_record', 'events')} AS _envelope")
        .selectExpr(
            "*",
            "_record IS NULL AS broken",
            "bigint(_envelope IS NOT NULL) AS _first_no",
        )
        .selectExpr(*passthrough_cols, "unread", "broken", "_first_no", explode_expr)
        .selectExpr(
            "*",
            *[
                f"{json.get_field('_event', key)} AS {key}"
                for key in _FIELD_EXPRESSIONS
            ],
        )
        .selectExpr(
            *passthrough_cols,
            "unread",
            "_first_no + _place AS event_no",
            *[f"{expr} AS {key}" for key, expr in _FIELD_EXPRESSIONS.items()],
            "broken",
        )
    )
    reason_expr = (
        f"if(unread IS NULL, {quoted(MALFORMED_RECORD)}, {quoted(UNPARSED_RECORD)})"
    )
    return _with_failed_rules(parsed_df, rules, reason_expr)


def _with_failed_rules(
    events_df: DataFrame,
    rules: Rules | None,
    reason_expr: str = quoted(MALFORMED_RECORD),
) -> DataFrame:
    failed_rules_expr = (
        f"if(broken, {reason_expr}, {failed_rules(rules or event_rules())})"
    )
    return events_df.selectExpr("*", f"{failed_rules_expr} AS {FAILED_RULES}").drop(
        "broken"
    )


def _reparse_records(records_df: DataFrame) -> DataFrame:
    """Parse `unread`, which must be the last column, in Python to avoid Spark's parser limits."""
    spark_types = {field.name: field.dataType for field in EVENT_SCHEMA}
    output_schema = schema(
        records_df.drop("unread").schema,
        event_no=LONG,
        **spark_types,
        broken=BooleanType(),
    )
    arrow_schema = to_arrow_schema(output_schema)
    python_types = {
        name: int if data_type == LONG else str
        for name, data_type in spark_types.items()
    }

    def extract_field(event, name):
        value = event.get(name) if isinstance(event, dict) else None
        if name == "tags":
            is_string_list = isinstance(value, list) and {
                type(tag) for tag in value
            } == {str}
            value = TAG_SEPARATOR.join(value) if is_string_list else None
        if type(value) is not python_types[name]:
            return None
        return (
            value
            if python_types[name] is int
            else value.encode(errors="replace").decode()
        )

    def iter_event_rows(batches):
        for batch in batches:
            for cells in zip(*batch.columns):
                *passthrough_values, text = (cell.as_py() for cell in cells)
                record = parse_strict_object(text)
                envelope_events = (record or {}).get("events")
                events = (
                    enumerate(envelope_events, 1)
                    if isinstance(envelope_events, list)
                    else [(0, record)]
                )
                for event_no, event in events:
                    yield *passthrough_values, event_no, *(
                        extract_field(event, name) for name in python_types
                    ), record is None

    def parse_batches(batches):
        rows = iter_event_rows(batches)
        while batch_rows := list(islice(rows, _EVENTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return records_df.mapInArrow(parse_batches, output_schema)


def _parse_multi_chunk_records(
    fragments_df: DataFrame, rules: Rules | None, scratch: Scratch
) -> DataFrame:
    """Parse events from records that span chunks, without reassembling the full records.

    Each run of objects (`series`) in a fragment is extracted and parsed as small envelopes, and
    replaced by a placeholder event holding the run's ID and length. The remaining record skeleton
    is short, and shows which runs belong to its `events` array and at what offset. The record is
    strict JSON if the skeleton and all the small envelopes are.
    """
    sentinel = uuid.uuid4().hex

    def iter_segments(chunk, state, text):
        skeleton, copied_until = [], 0
        for spans in find_object_runs(text, state):
            run_id = f"{chunk}:{spans[0][0]}"
            for offset in range(0, len(spans), _OBJECTS_PER_ROW):
                row_spans = spans[offset : offset + _OBJECTS_PER_ROW]
                yield chunk, run_id, offset, f'{{"events":[{text[row_spans[0][0] : row_spans[-1][1]]}]}}'
            # Multiple objects are valid only in an array, so a second, empty placeholder
            # preserves the comma for validation.
            placeholders = [(run_id, len(spans)), ("", 0)][: len(spans)]
            placeholder_events = [
                f'{{"event":"{sentinel}","comment":"{s}","timestamp":{n}}}'
                for s, n in placeholders
            ]
            skeleton += [text[copied_until : spans[0][0]], ",".join(placeholder_events)]
            copied_until = spans[-1][1]
        yield chunk, None, None, "".join(skeleton) + text[copied_until:]

    def split_fragments(batches):
        for batch in batches:
            for cells in zip(*batch.columns):
                file_name, record_no, *fragment = (cell.as_py() for cell in cells)
                rows = [
                    (file_name, record_no, *segment)
                    for segment in iter_segments(*fragment)
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_SEGMENT_SCHEMA)

    run_key = [*RECORD_KEY, "series"]
    num_partitions = shuffle_partitions(fragments_df.sparkSession)
    segments_df = scratch.save(
        fragments_df.mapInArrow(split_fragments, from_arrow_schema(_SEGMENT_SCHEMA))
    ).rows
    skeleton_events_df = materialize_events(
        reassemble_records(segments_df.where("series IS NULL")), rules, scratch
    )
    envelopes_df = segments_df.where("series IS NOT NULL").repartition(
        num_partitions, *run_key, "before"
    )
    extracted_df = materialize_events(envelopes_df.drop("chunk"), rules, scratch)

    is_malformed = f"{FAILED_RULES} = {quoted(MALFORMED_RECORD)}"
    is_placeholder = f"event <=> '{sentinel}'"
    malformed_df = (
        skeleton_events_df.union(extracted_df.select(*skeleton_events_df.columns))
        .where(is_malformed)
        .distinct()
    )
    event_count = f"if({is_placeholder}, timestamp, sign(event_no))"
    running_count = f"bigint(sum({event_count}) OVER (PARTITION BY file_name, record_no ORDER BY event_no))"
    well_formed_df = skeleton_events_df.join(
        malformed_df, RECORD_KEY, "left_anti"
    ).selectExpr("*", f"{running_count} AS last_no")
    run_offsets_df = well_formed_df.where(is_placeholder).selectExpr(
        *RECORD_KEY, "comment AS series", "last_no - timestamp AS series_before"
    )

    def renumber_events(events_df: DataFrame, event_no_expr: str) -> DataFrame:
        return events_df.selectExpr(
            *RECORD_KEY,
            f"{event_no_expr} AS event_no",
            *_FIELD_EXPRESSIONS,
            FAILED_RULES,
        )

    run_events_df = renumber_events(
        extracted_df.join(run_offsets_df, run_key), "series_before + before + event_no"
    )
    return run_events_df.union(
        renumber_events(well_formed_df.where(f"NOT {is_placeholder}"), "last_no")
    ).union(malformed_df)
