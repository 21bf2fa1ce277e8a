"""Test seed-based decontamination against a brute-force comparison of every alignment."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest
import regex

from reelmill.llm import decontamination, queries
from reelmill.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)
from tests.support import assert_rows

RESULT_COLUMNS = ["doc_id", "contaminated", "matching_words", "item_id"]


def make_benchmark_df(spark, items):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


def brute_force(rows, items):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    inverted_index = defaultdict(list)
    for item_index, (item_id, text) in enumerate(items):
        if len(item := tokenize(text)) >= 7:
            for pos, word in enumerate(item):
                inverted_index[word].append(
                    ((item_index, item_id, min(len(item), 11)), pos)
                )
    for doc_id, text, *_ in rows:
        alignments, overlaps = defaultdict(list), []
        for pos, word in enumerate(tokenize(text)):
            for item, item_pos in inverted_index.get(word, ()):
                alignments[item, pos - item_pos].append(pos)
        for ((_, item_id, min_matches), _), positions in alignments.items():
            if len(positions) >= min_matches:
                max_matches = max(
                    sum(start <= pos < start + 13 for pos in positions)
                    for start in positions
                )
                overlaps += [(max_matches, item_id)] * (max_matches >= min_matches)
        min_item_id = min((item_id for _, item_id in overlaps), default=None)
        yield doc_id, bool(overlaps), max(overlaps, default=[0])[0], min_item_id


def test_matches_brute_force_on_sample_corpus(spark, site_dir):
    expected = list(
        brute_force(stored(site_dir, "documents"), stored(site_dir, "benchmark"))
    )
    assert 0 < sum(row[1] for row in expected) < len(expected) / 4
    assert_rows(queries.benchmark_contamination(spark, site_dir), expected)


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_detects_passages_with_substituted_words(spark, everything_hot, max_broadcast):
    rng = random.Random(5)
    items = [(n, generate_text(f"item {n}", n + 4)) for n in range(20)] + [
        (20, None),
        (21, ""),
    ]
    items.append((22, items[15][1]))
    rows = [(-item_id - 1, text) for item_id, text in items]
    for doc_id in range(400):
        passage = rng.choice(items[:20])[1].split()[rng.randrange(3) :]
        for _ in range(rng.randrange(5)):
            passage[rng.randrange(len(passage))] = "other"
        context = [
            generate_text((doc_id, side), rng.choice([0, 20])) for side in range(2)
        ]
        rows.append(
            (doc_id, f"{context[0]} “{', '.join(passage).upper()}”\n{context[1]}")
        )

    expected = list(brute_force(rows, items))
    assert {row[2] for row in expected} >= {0, 7, 11, 12, 13}
    docs = documents(spark, rows)
    result = find_contamination(
        docs, make_benchmark_df(spark, items), max_broadcast=max_broadcast
    )
    assert_rows(result.select(RESULT_COLUMNS), expected)


def test_hot_passage_is_salted_and_detected_in_every_document(spark, everything_hot):
    items = [(1, generate_text("quoted", 7)), (2, generate_text(10, 30))]
    rows = [
        (n, f"{generate_text(n, 30)} {items[0][1] * (n % 3 == 0)}") for n in range(300)
    ]
    with patch.object(
        decontamination, "salted_join", wraps=decontamination.salted_join
    ) as join_spy:
        docs = documents(spark, rows)
        result = find_contamination(
            docs, make_benchmark_df(spark, items), max_broadcast=0
        )
    assert max(join_spy.call_args.kwargs["hot"].parts_by_hash.values()) > 2
    assert_rows(result.select(RESULT_COLUMNS), brute_force(rows, items))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapCriteria(masks=("1111111",))


def test_edge_case_rows(spark, odd_docs):
    items = [(9, generate_text(1))]
    result = find_contamination(odd_docs, make_benchmark_df(spark, items))
    assert_rows(result.select(RESULT_COLUMNS), brute_force(edge_case_rows(), items))
    assert_other_columns_kept(result)
    clean_df = drop_contaminated(odd_docs, make_benchmark_df(spark, items))
    assert clean_df.columns == odd_docs.columns
    assert_rows(
        clean_df.select("text"),
        [row[1:2] for row in edge_case_rows() if row[1] != generate_text(1)],
    )


def test_empty_corpus_or_benchmark(spark, no_docs, odd_docs):
    assert find_contamination(
        no_docs, make_benchmark_df(spark, [(1, generate_text(1))])
    ).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        edge_case_rows()
    )
