"""Test language identification, and the forward algorithm against enumerated segmentations."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import queries
from reelmill.llm.inputs import PIECE_VOCABULARY, get_tokenizer_path
from reelmill.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from reelmill.llm.segmentation import Lattice, PieceTrie
from tests.llm.support import (
    SYLLABLES,
    assert_other_columns_kept,
    documents,
    generate_text,
    stored,
)
from tests.support import assert_rows

PIECES = [bytes([value]) for value in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    "é".encode(),
]
WORDS = ["a", "abab", "babacab", "éaé", "zz", "ababababa"]


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    return train_language_model(
        documents(spark, rows), get_tokenizer_path(PIECE_VOCABULARY)
    )


def test_likelihoods_and_expected_counts_cover_all_segmentations():
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    word_counts = np.arange(1, len(WORDS) + 1)
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(WORDS, word_counts):
        paths = list(segmentations(f" {word}".encode()))
        path_probs = np.array([math.prod(piece_probs[path]) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, prob in zip(paths, path_probs[:, 0]):
            np.add.at(counts, path, weight * prob / path_probs[:, 0].sum())

    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(piece_probs[:, 0]), word_counts
    ) == pytest.approx(counts)


def test_held_out_accuracy_on_sample_corpus(spark, site_dir):
    labels = {row[0]: row[2] for row in stored(site_dir, "documents")}
    rows = queries.document_languages(spark, site_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_prediction_uses_full_text_and_ignores_case_and_label(spark, model):
    rows = [
        (
            1,
            f"{generate_text('a', 500, 'north')} {generate_text('b', 5000, 'south')}",
            "north",
        ),
        (2, generate_text("c", 4, "east").upper(), "north"),
        (3, "12, 34 … ½ 😀", "north"),
        (4, None, "north"),
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 3)"
    )
    assert_rows(
        predictions, [(1, "south", 1), (2, "east", 1), (3, "und", 0), (4, "und", 0)]
    )
    assert_rows(drop_unidentified(docs, model, 0.0).select("doc_id"), [(1,), (2,)])


def test_rejects_unseen_languages_and_random_letters(spark, model):
    # The sentences and the key-like string are synthetic test data.
    foreign_texts = [
        "Hyvää huomenta, tänään on kaunis päivä",
        "你好 今天天气很好",
        "qzx vbmk wqp jjkf xgvz",
    ]
    mixed_text = f"{generate_text('f', 12)} {foreign_texts[0]} {'qzxvbmkwqp' * 19}"
    docs = documents(spark, enumerate([mixed_text, *foreign_texts]))
    predictions = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert {row.lang_pred for row in predictions.values()} <= set(SYLLABLES)
    assert predictions.pop(0).lang_pred == "north" and all(
        row.score < 0.01 for row in predictions.values()
    )
    assert_rows(drop_unidentified(docs, model, 0.5).select("doc_id"), [(0,)])


def test_handles_text_without_spaces_and_invalid_utf8(spark, model):
    no_spaces_df = documents(
        spark, [(1, generate_text("d", 5, "south").replace(" ", "") * 30_000)]
    )
    multibyte_df = documents(spark, [(2, generate_text("e", 9, "east"))])
    docs = no_spaces_df.select("text").union(
        multibyte_df.selectExpr("string(substring(binary(text), 2))")
    )
    assert_rows(
        identify_languages(docs, model).select("lang_pred"), [("south",), ("east",)]
    )


def test_tie_resolves_to_first_language(spark, model):
    tied_model = model._replace(languages=["a", "b"], counts=model.counts[:, [0, 0]])
    predictions = identify_languages(
        documents(spark, [(1, generate_text("g", 80, "east"))]), tied_model
    )
    assert_rows(predictions.select("lang_pred", "score"), [("a", 0.5)])


def test_edge_case_rows(odd_docs):
    model = train_language_model(odd_docs, get_tokenizer_path(PIECE_VOCABULARY))
    result = identify_languages(odd_docs, model)
    predictions = sorted(row.lang_pred for row in result.collect())
    assert predictions == ["east"] + ["north"] * 6 + ["south"] + ["und"] * 4
    assert_other_columns_kept(result, replaced=["score"])


def test_empty_training_set_or_input(spark, no_docs, model):
    empty_model = train_language_model(no_docs, get_tokenizer_path(PIECE_VOCABULARY))
    predictions = identify_languages(documents(spark, [(1, "words")]), empty_model)
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0)])
    assert identify_languages(no_docs, model).isEmpty()
