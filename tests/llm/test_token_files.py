"""Tests that token ids round-trip through token files and match the tokenizer's output."""

import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import queries
from reelmill.llm.frame_of_reference import BLOCK_SIZE, decode_blocks, encode_blocks
from reelmill.llm.inputs import WORD_TOKENIZER, get_tokenizer_path
from reelmill.llm.token_files import TokenFile, read_token_files, write_token_files
from reelmill.llm.tokenizing import make_text_encoder
from tests.llm.support import documents, edge_case_rows, generate_text, stored
from tests.support import assert_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZ'.,!? \t\n\x0b\x1c\x85\xa0́Σİ1",
    "'s",
    "Ab",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def by_words(tokenizer):
    return make_text_encoder(tokenizer.to_str(), by_words=True)


def reference_token_ids(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


@settings(deadline=None)
@given(
    base_values=st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1)),
    repeats=st.integers(1, 40),
    percentile=st.floats(0, 100),
)
def test_blocks_round_trip(base_values, repeats, percentile):
    values = np.array(base_values * repeats, np.uint32)
    data, index = encode_blocks(values, percentile)
    assert decode_blocks(data, index[:-1])[: len(values)].tolist() == values.tolist()


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[77] += 2**18
    data, index = encode_blocks(values, 90)
    assert index.tolist() == [0, 7 + 3 * BLOCK_SIZE // 8 + 1 + 2]
    assert data[:7].tobytes() == (1_000_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[-3] == 77


@settings(deadline=None, max_examples=500)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)))
def test_per_word_encoding_matches_reference(tokenizer, by_words, parts):
    assert by_words("".join(parts).encode()) == reference_token_ids(
        tokenizer, "".join(parts)
    )


def test_texts_without_spaces_are_not_cached(tokenizer, by_words):
    texts = [generate_text(n, 100).replace(" ", "") for n in range(100)]
    tracemalloc.start()
    matches = [
        by_words(text.encode()) == reference_token_ids(tokenizer, text)
        for text in texts
    ]
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(matches) and retained_bytes < sum(map(len, texts)) / 2


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        make_text_encoder(
            Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(), by_words=True
        )


def test_sample_corpus_token_ids_match_reference(spark, site_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(stored(site_dir, "documents")):
        ids = reference_token_ids(tokenizer, text, 2)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.stored_token_ids(spark, site_dir), expected)


def test_reads_manifest_files_as_one_stream_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "token files %20"
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = [(n, generate_text(n, n % 50)) for n in range(300)]
    docs_df = documents(spark, rows)
    size_options = {"file_tokens": 2000, "task_bytes": 15_000}
    manifest = write_token_files(
        docs_df, str(output_dir), tokenizer_path, 50256, **size_options
    ).collect()
    (output_dir / "tokens-left-by-a-lost-task.pfor").write_bytes(b"unfinished")
    byte_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_stream = b"".join(
        reference_token_ids(byte_tokenizer, text, 50256) for _, text in rows
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == list(range(300))
    assert b"".join(row.ids for row in actual) == expected_stream
    assert len(manifest) > 8
    entry = max(manifest, key=lambda entry: entry.tokens)
    with pa.OSFile(str(output_dir / entry.file)) as source:
        token_slice = TokenFile(source).ids(200, 900).tobytes()
    assert (
        token_slice
        == expected_stream[4 * (entry.start + 200) : 4 * (entry.start + 900)]
    )


def test_edge_case_rows_round_trip(spark, odd_docs, tokenizer, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        odd_docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), 2, by_words=True
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (row[0], reference_token_ids(tokenizer, row[1], 2)) for row in edge_case_rows()
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [None] * 3 + [
        -7,
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        2**62,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, no_docs, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(no_docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), 2)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), 2)
