"""Test that source mixing meets each source's target size as closely as whole documents allow."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import queries
from reelmill.llm.mixing import apply_mix, assign_cyclic_weights, fit_budget, plan_mix
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    edge_case_rows,
    physical_plan,
    generate_text,
    stored,
)
from tests.support import collect_row_multiset


def expected_target_sizes(rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_minimizes_distance_to_budget(counts_by_size, data):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected = fit_budget(sizes, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_and_sampled_evenly_across_lengths():
    sizes = np.arange(3, 3000)
    counts = np.full(2997, 10**7)
    budget = int(sizes @ counts) // 3 + 1
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, rel=0.01)


def test_prefers_one_large_document_when_it_fits_budget_better():
    assert fit_budget(
        np.array([10, 10**6]), np.array([10**4, 1]), 900_000
    ).tolist() == [0, 1]


def test_meets_targets_on_sample_corpus(spark, site_dir):
    rows = stored(site_dir, "documents")
    targets = expected_target_sizes(rows)
    sampled_sizes = Counter()
    result = {row.doc_id: row for row in queries.source_mix(spark, site_dir).collect()}
    assert len(result) == len(rows)
    for doc_id, text, _, source, _ in rows:
        row = result[doc_id]
        assert row.size == len(text.encode().split())
        assert row.target == pytest.approx(targets[source])
        assert row.taken in {row.size * copies for copies in range(4)}
        sampled_sizes[source] += row.taken
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark, everything_hot):
    docs = documents(
        spark, [(n, generate_text(n, 5), None, "ab"[n % 9 == 0]) for n in range(900)]
    )
    weights = spark.sql("VALUES ('a', 1.0) AS t(source, weight)")

    def collect_sample(df, seed):
        return collect_row_multiset(
            plan_mix(df, weights, budget=1000, seed=seed).filter("copies > 0")
        )

    baseline = collect_sample(docs, 1)
    assert len(baseline) == 200 and {row[1] for row in baseline} == {"a"}
    assert collect_sample(docs.repartition(5), 1) == baseline != collect_sample(docs, 2)


def test_cyclic_weights_continue_across_range_partitions(spark):
    sources = [
        *sorted(f"{prefix}{n}" for prefix in "aZé😀\uffff" for n in range(40)),
        None,
    ]
    docs = documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources * 2)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights = assign_cyclic_weights(docs, (1, 2, 3))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_row_multiset(weights) == Counter(
        (source, n % 3 + 1) for n, source in enumerate(sources)
    )
    assert "SinglePartition" not in physical_plan(weights)


def test_edge_case_rows(odd_docs):
    plan = plan_mix(odd_docs, assign_cyclic_weights(odd_docs, (1, 2, 3)))
    rows = plan.collect()
    assert len(rows) == len(edge_case_rows())
    assert {row.source: row.target for row in rows} == pytest.approx(
        expected_target_sizes(edge_case_rows())
    )
    assert max(row.copies for row in rows) == 3

    mixed_df = apply_mix(odd_docs, plan)
    expected = Counter(
        (row.doc.id, row.source) for row in rows for _ in range(row.copies)
    )
    assert collect_row_multiset(mixed_df.select("doc_id", "source")) == expected
    assert_other_columns_kept(mixed_df)


def test_empty_corpus_and_blank_documents(spark, no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1,))).isEmpty()
    blank_docs = documents(spark, [(1, None), (2, " ")])
    plan = plan_mix(blank_docs, assign_cyclic_weights(blank_docs, (1,)))
    assert collect_row_multiset(plan.select("target", "copies")) == {(0.0, 0): 2}
