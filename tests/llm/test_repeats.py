"""Test exact substring deduplication against a brute-force index of all substrings."""

import hashlib
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from reelmill.llm import prefix_doubling, queries, repeats
from reelmill.llm.repeats import remove_repeats
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)
from tests.support import assert_rows


def brute_force(rows, length):
    """Yield (doc_id, removed byte spans, remaining bytes) for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(result, rows, length):
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


def test_matches_brute_force_on_sample_corpus(spark, site_dir):
    rows = stored(site_dir, "documents")
    expected = []
    for doc_id, spans, kept_bytes in brute_force(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert_rows(queries.repeated_passages(spark, site_dir), expected)


def test_substring_document_and_segment_boundaries(spark):
    text = generate_text("border", 200)
    long_text = generate_text("long", 20_000)
    rows = [
        (1, text[:300]),
        (2, text[300:600]),
        (3, f"<{text[10:59]}>"),
        (4, f"<{text[10:60]}>"),
        (5, text[270:330]),
        (6, text[700:760] * 3),
        (7, text[100:150] + text[400:450]),
        (8, "é" * 40 + "ä"),
        (9, "é" * 40 + "ü"),
        (10, long_text),
        (11, long_text[2**16 - 30 : 2**16 + 30]),
        (12, "-" + long_text[: 2**17] + "-"),
    ]
    assert_matches_brute_force(remove_repeats(documents(spark, rows)), rows, 50)


@pytest.mark.parametrize(
    "length, wave_positions", [(9, None), (17, None), (33, 70_000)]
)
def test_two_letter_alphabet_across_many_blocks(
    spark, everything_hot, length, wave_positions
):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("aaab", k=rng.randrange(1500)))) for n in range(200)
    ]
    rows += [(n, rows[7][1]) for n in range(200, 300)]
    result = remove_repeats(documents(spark, rows), length, wave_positions)
    assert_matches_brute_force(result, rows, length)


def test_duplicate_rows_are_ranked_once(spark):
    text = generate_text("repeated", 1000)
    rows = [
        (1, text[500:700]),
        *[(2, text)] * 200,
        (2, text[:90]),
        (3, text[2000:2100]),
    ]
    with patch.object(
        repeats, "exchange_keys", wraps=repeats.exchange_keys
    ) as exchange_spy:
        assert_matches_brute_force(remove_repeats(documents(spark, rows)), rows, 50)
    assert exchange_spy.call_args.args[0].count() == len(set(rows))


def test_pairs_with_colliding_hashes_stay_distinct():
    first = np.array([1, 2, 1, 2], np.uint64)
    pairs = prefix_doubling.sort_pairs(first, -prefix_doubling.hash_integers(first))
    assert pairs.hashes.tolist() == [0, 0]
    assert pairs.spread(np.array([5, 6])).tolist() == [5, 6, 5, 6]


def test_edge_case_rows(odd_docs):
    result = remove_repeats(odd_docs)
    assert_matches_brute_force(result, edge_case_rows(), 50)
    assert_other_columns_kept(result)


def test_empty_corpus(no_docs):
    assert remove_repeats(no_docs).isEmpty()
