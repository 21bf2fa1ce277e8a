"""Split files of concatenated JSON into top-level records.

A record extends from an opening brace to its matching closing brace, at any nesting depth. Braces
inside its strings are ignored, text between records is skipped, and a truncated final record is
dropped.

Small files are split by the task that reads them, without a shuffle. Large files are divided into
chunks that are split in parallel, which requires each chunk's initial scanner state: the nesting
depth and whether it starts inside a string. Each chunk is therefore first summarized as a state
transition table. Applying a file's tables in order gives every initial state, for any content.
"""

from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.functions.sql import alias_expressions
from reelmill.session import shuffle_partitions
from reelmill.sources.json_scanning import (
    BETWEEN_RECORDS,
    apply_transition,
    iter_fragments,
    summarize_transitions,
)
from reelmill.sources.text_files import (
    read_chunks,
    read_whole_files,
    get_folders_with_hidden_files,
)
from reelmill.storage.scratch import Scratch

JSON_SUFFIX = ".jsonl"
JSON_GLOB = f"*{JSON_SUFFIX}"

LARGE_FILE_BYTES = 32 << 20
BRACES_PER_CHUNK = 5_000

RECORD_KEY = ["file_name", "record_no"]

IS_CLOSING_ROW = "(end_state IS NOT NULL)"
# For a closing row, whether the text was truncated mid-record; null for other rows.
ENDS_INSIDE_RECORD = f"(end_state <> {BETWEEN_RECORDS})"

_ROWS_PER_BATCH = 10_000

_FRAGMENT_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "chunk": "int64",
        "record_no": "int64",
        "record": "string",
        "whole": "bool",
        "state": "int64",
        "end_state": "int64",
    }
)


class SplitRecords(NamedTuple):
    """Complete records and fragments of records that span chunks.

    `whole` holds complete records: `file_name`, a 1-based `record_no` and the raw text as `record`.
    `in_parts` holds the fragments, each with its `chunk` and initial `state` as well.
    """

    whole: DataFrame
    in_parts: DataFrame | None = None


def read_json_records(
    spark: SparkSession, folder: str, mask: str = JSON_GLOB, **sizes: int
) -> DataFrame:
    """Read the matching files as one row per record. `sizes` is passed to `split_json_files`."""
    complete_df, fragments_df = split_json_files(spark, folder, mask, **sizes)
    return (
        complete_df
        if fragments_df is None
        else complete_df.union(reassemble_records(fragments_df))
    )


def split_json_files(
    spark: SparkSession,
    folder: str,
    mask: str = JSON_GLOB,
    large_file_bytes: int = LARGE_FILE_BYTES,
    braces_per_chunk: int = BRACES_PER_CHUNK,
) -> SplitRecords:
    """Split the matching files into complete records and fragments of multi-chunk records."""
    folders = get_folders_with_hidden_files(spark, folder, mask)
    records_df = _select_complete_records(
        _split_whole_files(read_whole_files(spark, folders, mask, large_file_bytes))
    )
    chunks_df = read_chunks(
        spark, folders, mask, large_file_bytes, "{", braces_per_chunk
    )
    if chunks_df is None:
        return SplitRecords(records_df)
    fragments_df = _split_chunks_in_parallel(chunks_df)
    partial_df = fragments_df.where("NOT whole").select(
        *RECORD_KEY, "chunk", "state", "record"
    )
    return SplitRecords(
        records_df.union(_select_complete_records(fragments_df.where("whole"))),
        partial_df,
    )


def reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate each record's fragments in chunk order."""
    record_expr = "array_join(sort_array(collect_list((chunk, record))).record, '')"
    return fragments_df.groupBy(*RECORD_KEY).agg(*alias_expressions(record=record_expr))


def split_records(files_df: DataFrame) -> DataFrame:
    """Extract the records from a DataFrame with one `file_name` and `content` row per file."""
    return _select_complete_records(scan_files(files_df))


def scan_files(files_df: DataFrame) -> DataFrame:
    """Return each file's records plus a closing row with the incomplete remainder, if any.

    Every file gets a closing row, and only that row has an `end_state`. Parsing a record costs far
    more than shuffling it, so records are repartitioned to avoid skew from uneven file sizes.
    """
    fragments_df = _split_whole_files(files_df).select(
        *RECORD_KEY, "record", "end_state"
    )
    return fragments_df.repartition(
        shuffle_partitions(files_df.sparkSession), *RECORD_KEY
    )


def _select_complete_records(fragments_df: DataFrame) -> DataFrame:
    return fragments_df.where(f"NOT {IS_CLOSING_ROW}").select(*RECORD_KEY, "record")


def _split_whole_files(files_df: DataFrame) -> DataFrame:
    initial_state_exprs = (
        "0 AS chunk",
        f"{BETWEEN_RECORDS} AS state",
        "0 AS records_before",
        "-1 AS unfinished",
    )
    return _split_chunks(
        files_df.selectExpr(
            "file_name", "make_valid_utf8(content) AS content", *initial_state_exprs
        )
    )


def _split_chunks(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk into fragments that end a record, plus a closing row with the remainder.

    Fragments whose record number equals the `unfinished` column are dropped.
    """

    def iter_fragment_rows(batches):
        for batch in batches:
            for cells in zip(*batch.columns):
                file_name, chunk, text, state, records_before, truncated_record_no = (
                    cell.as_py() for cell in cells
                )
                for record_no, (fragment, is_complete, end_state) in enumerate(
                    iter_fragments(text, state), records_before + 1
                ):
                    if record_no != truncated_record_no:
                        yield file_name, chunk, record_no, fragment, is_complete, state, end_state
                    state = BETWEEN_RECORDS

    def split_batches(batches):
        rows = iter_fragment_rows(batches)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_FRAGMENT_SCHEMA)

    input_df = chunks_df.select(
        "file_name", "chunk", "content", "state", "records_before", "unfinished"
    )
    return input_df.mapInArrow(split_batches, from_arrow_schema(_FRAGMENT_SCHEMA))


def _split_chunks_in_parallel(chunks_df: DataFrame) -> DataFrame:
    """Split chunks in parallel. The sequential per-file step reads only small chunk summaries."""

    @arrow_udf("array<array<bigint>>")
    def summarize_chunks(texts: pa.Array) -> pa.Array:
        summaries = [summarize_transitions(text.as_py()) for text in texts]
        return pa.array(summaries, pa.list_(pa.list_(pa.int64())))

    def resolve_chunk_states(file_chunks: pa.Table) -> pa.Table:
        file_chunks = file_chunks.sort_by("chunk")
        states = [BETWEEN_RECORDS]
        record_offsets = [0]
        for summary in file_chunks["summary"]:
            state, num_completed = apply_transition(summary.as_py(), states[-1])
            states.append(state)
            record_offsets.append(record_offsets[-1] + num_completed)
        state_cols = {"state": states[:-1], "records_before": record_offsets[:-1]}
        unfinished_col = {"unfinished": [record_offsets[-1] + 1] * len(file_chunks)}
        return pa.table(
            file_chunks.select(["file_name", "chunk"]).to_pydict()
            | state_cols
            | unfinished_col
        )

    scratch = Scratch(chunks_df.sparkSession, "json-chunks")
    valid_utf8_df = chunks_df.withColumn("content", make_valid_utf8("content"))
    chunks_table = scratch.save(
        valid_utf8_df.withColumn("summary", summarize_chunks("content"))
    )
    chunk_no_expr = (
        "bigint(row_number() OVER (PARTITION BY file_name ORDER BY position)) AS chunk"
    )
    numbered_df = chunks_table.rows.selectExpr(
        "file_name", "position", "summary", chunk_no_expr
    )
    state_schema = (
        "file_name string, chunk long, state long, records_before long, unfinished long"
    )
    states_df = numbered_df.groupBy("file_name").applyInArrow(
        resolve_chunk_states, state_schema
    )
    chunk_metadata_df = numbered_df.drop("summary").join(
        states_df, ["file_name", "chunk"]
    )
    fragments_table = scratch.save(
        _split_chunks(
            chunks_table.rows.join(chunk_metadata_df, ["file_name", "position"])
        )
    )
    scratch.release(chunks_table)
    return fragments_table.rows
