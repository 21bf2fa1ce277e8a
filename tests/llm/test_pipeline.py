"""Test end to end that every corpus pipeline stage is reflected in the output shards."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmill.llm import __main__ as command_line
from tests.llm.support import (
    CLASHING_COLUMNS,
    assert_other_columns_kept,
    document_table,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows


def write_data_folder(folder, rows, items):
    table = document_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("mine", len(table)))
    pq.write_table(table, folder / "documents.parquet")
    benchmark = document_table(items).select([0, 1]).rename_columns(["item_id", "text"])
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def test_drops_bad_documents_then_mixes_and_shards_the_rest(spark, tmp_path):
    languages = enumerate(["north", "south"] * 45)
    question = generate_text("question", 30)
    clean_rows = [
        (n, generate_text(n, 900 + n, language), language, "abc"[n % 3])
        for n, language in languages
    ]
    bad_rows_by_stage = {
        "language_id": [
            (99, generate_text("unlearned", 200, "east"), None, "a"),
            (100, "404 - 500", "north", "a"),
            (101, None, None, None),
        ],
        "simhash_near_dedup": [
            (102, *clean_rows[4][1:]),
            (103, f"{clean_rows[6][1]} ow", "north", "b"),
        ],
        "decontamination": [
            (104, f"{generate_text('other')} {question}", "north", "c")
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    folder = write_data_folder(tmp_path, rows, [(1, question)])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    ids = Counter(row[0] for row in rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        previous_ids = ids
        ids = Counter(row.doc_id for row in docs.select("doc_id").collect())
        if name != "source_mixing":
            assert ids == previous_ids - Counter(
                row[0] for row in bad_rows_by_stage.get(name, [])
            )
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")

    word_counts = Counter()
    for row in docs.collect():
        word_counts[row.source] += len(row.text.split())
    proportions = [word_counts[source] / word_counts.total() for source in "abc"]
    assert proportions == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)
    assert {row.shard for row in docs.collect()} == set(range(40))


def test_edge_case_rows(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, edge_case_rows(), [(1, generate_text(2))])
    )
    assert {row.doc_id for row in result.collect()} == {1, None, -7, 2**62}
    assert_other_columns_kept(result, replaced=["size"])


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [], [])).isEmpty()


def test_cli_runs_operator(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "session_builder", lambda name: spark.builder)
    folder = write_data_folder(
        tmp_path,
        [(1, generate_text(1)), (2, generate_text(2))],
        [(7, generate_text(2))],
    )
    command_line.main(["benchmark_contamination", folder, f"{folder}/result"])
    assert_rows(
        spark.read.parquet(f"{folder}/result"), [(1, False, 0, None), (2, True, 13, 7)]
    )
