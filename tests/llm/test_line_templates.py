"""Test that only lines matching a recurring template are dropped."""

import math
import re
from collections import Counter, defaultdict

from reelmill.llm import queries
from reelmill.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)
from tests.support import assert_rows


def brute_force(rows):
    """Yield (doc_id, line count, dropped line count, remaining text) for each row."""

    def is_literal(tokens):
        return all(re.search("[0-9]", token) for token in tokens)

    def to_pattern(line):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        if is_literal(tokens):
            return tuple(tokens)
        return tuple("<*>" if re.search("[0-9]", token) else token for token in tokens)

    def get_token_keys(pattern):
        prefix = pattern if is_literal(pattern) else pattern[:2]
        return [(len(pattern), prefix, pos, token) for pos, token in enumerate(pattern)]

    texts_by_pattern = defaultdict(set)
    support = Counter()
    for _, text, *_ in rows:
        for pattern in map(to_pattern, text.split("\n")):
            if pattern:
                texts_by_pattern[pattern].add(text)
    for pattern, texts in texts_by_pattern.items():
        support.update(dict.fromkeys(get_token_keys(pattern), len(texts)))

    patterns_by_template = defaultdict(list)
    for pattern in texts_by_pattern:
        counts = [support[key] for key in get_token_keys(pattern)]
        cutoff = sorted(counts)[
            -max(math.ceil(len(pattern) * 3 / 5), min(len(pattern), 4))
        ]
        if cutoff >= 5:
            patterns_by_template[
                tuple(t if n >= cutoff else "<*>" for t, n in zip(pattern, counts))
            ].append(pattern)
    recurring = {
        pattern
        for patterns in patterns_by_template.values()
        if len(set().union(*map(texts_by_pattern.get, patterns))) >= 5
        for pattern in patterns
    }
    for doc_id, text, *_ in rows:
        lines = text.split("\n")
        kept_lines = [line for line in lines if to_pattern(line) not in recurring]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_matches_brute_force_on_sample_corpus(spark, site_dir):
    expected = list(brute_force(stored(site_dir, "documents")))
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows(queries.boilerplate_free_texts(spark, site_dir), expected)


def test_names_and_numbers_become_wildcards(spark, everything_hot):
    def make_body(n):
        return f"Posted by {generate_text(n, 6)}\n\n{n} {n * n}\n{generate_text(n, 12)}"

    def make_page(n):
        heading = f"Posted by {generate_text(n, 1)} on {n}.3.2024 in the forum"
        return f"{heading}\n{make_body(n)}\n{n} people like it\r"

    docs = documents(spark, [(n, make_page(n)) for n in range(90)])
    templates = find_recurring_lines(docs).groupBy("template").count()
    expected = ["Posted by <*> on <*> in the forum", "<*> people like it"]
    assert_rows(templates, [(template, 90) for template in expected])
    assert_rows(
        drop_recurring_lines(docs).select("text"), [(make_body(n),) for n in range(90)]
    )


def test_lines_with_a_digit_in_every_token_are_dropped_only_on_exact_match(
    spark, everything_hot
):
    # The URL, phone numbers and footer are synthetic test data.
    footer = [
        "https://site.example/p1",
        "+1 202 555 0100",
        "2024-03-01",
        "©2024版权所有",
    ]

    def make_body(n):
        infrequent_lines = ["12:30"] if n < 4 else []
        return "\n".join(
            [f"+1 202 555 011{n}", "", " ", f"1 2 3 4 5 6 {n}", *infrequent_lines]
        )

    pages = [(n, "\n".join([make_body(n), *footer])) for n in (0, 0, 1, 2, 3, 4)]
    docs = documents(spark, pages)
    assert_rows(
        find_recurring_lines(docs).select("template").distinct(),
        [(line,) for line in footer],
    )
    result = drop_recurring_lines(docs).select("doc_id", "text", "n_dropped")
    assert_rows(result, [(n, make_body(n), len(footer)) for n, _ in pages])


def test_only_distinct_texts_count_towards_min_documents(spark):
    rows = [(n, "a copied text") for n in range(9)] + [(9, "a refrain\n" * 9)]
    rows += [
        (10, "Home"),
        (10, "x\nHome"),
        (None, "Home\ny\nHome"),
        (12, "Menu"),
        (13, "Menu\nz"),
    ]
    result = drop_recurring_lines(
        documents(spark, rows), TemplateRules(min_documents=3)
    )
    changed_df = result.filter("n_dropped > 0").select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_rows(changed_df, [(10, "", 1, 1), (10, "x", 2, 1), (None, "y", 3, 2)])


def test_edge_case_rows(odd_docs):
    result = drop_recurring_lines(odd_docs)
    expected = [
        (row[1], 0 if row[1] is None else row[1].count("\n") + 1, 0)
        for row in edge_case_rows()
    ]
    assert_rows(result.select("text", "n_lines", "n_dropped"), expected)
    assert_other_columns_kept(result)


def test_empty_corpus(no_docs):
    assert drop_recurring_lines(no_docs).isEmpty()
