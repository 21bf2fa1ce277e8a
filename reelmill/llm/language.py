"""Identify languages using one unigram model per language over a fixed subword vocabulary.

The probability of a text is the sum over all its segmentations. No piece spans two words, so the
sum factorises over words, and both training and scoring only need to segment distinct words.
Case, digits and punctuation are ignored.

The trained languages are scored against an untrained background model in which all pieces are
equally likely. It fits unknown languages and random letters best, so those get a low score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from reelmill.functions.sql import aggregate_columns
from reelmill.llm.arrays import offsets_to_run_ids, extract_words, iter_batch_slices
from reelmill.llm.corpus import unpack_rows
from reelmill.llm.segmentation import Lattice, PieceTrie, read_pieces
from reelmill.storage.scratch import Scratch

UNDETERMINED = "und"

# Limits the model, which is collected to the driver and broadcast, to tens of megabytes.
MAX_LANGUAGES = 500

_PSEUDO_COUNT = 0.05
# Expected fraction of texts that are in none of the trained languages.
_UNKNOWN_LANGUAGE_PRIOR = 0.01
# Every language has word boundaries, so the background model gives extra weight to spaces only.
_SPACES_PER_PIECE = 0.1
# Fraction of a text's words that may come from any model, such as names, quotations and code.
_LOANWORD_PROBABILITY = 0.01
_TEXT_BATCH_BYTES = 2**23
# Each lattice covers this many bytes of words, divided by the number of models.
_LATTICE_CELLS = 2**19


class LanguageModel(NamedTuple):
    """Expected counts of each of the `pieces` (rows) in each of the `languages` (columns)."""

    languages: list[str]
    pieces: list[bytes]
    counts: np.ndarray

    @property
    def log_probabilities(self) -> np.ndarray:
        """Smoothed log probabilities, with one column per language and the background last."""
        background = np.zeros(len(self.pieces))
        background[self.pieces.index(b" ")] = (
            _SPACES_PER_PIECE * _PSEUDO_COUNT * len(self.pieces)
        )
        smoothed = np.column_stack([self.counts, background]) + _PSEUDO_COUNT
        return np.log(smoothed / smoothed.sum(axis=0))

    @property
    def log_priors(self) -> np.ndarray:
        proportions = self.counts.sum(axis=0) / self.counts.sum()
        return np.log(
            [*proportions * (1 - _UNKNOWN_LANGUAGE_PRIOR), _UNKNOWN_LANGUAGE_PRIOR]
        )


def train_language_model(
    docs: DataFrame, vocabulary_file: str, iterations: int = 2
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on all rows with a non-null `lang`.

    `vocabulary_file` is a SentencePiece model, of which only the pieces are used. Rows without
    letters have no effect, and duplicate rows are counted once per occurrence.
    """
    pieces = read_pieces(vocabulary_file)
    columns = "string(lang) AS lang", "make_valid_utf8(text) AS text"
    labelled_df = docs.filter("lang IS NOT NULL").selectExpr(*columns)
    partial_counts = labelled_df.mapInArrow(
        _count_words, "lang string, word string, times bigint"
    )
    with Scratch(docs.sparkSession, "languages") as scratch:
        word_counts = scratch.save(
            partial_counts.groupBy("lang", "word").agg(
                *aggregate_columns("sum", "times")
            )
        ).rows
        labels = word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = sorted(label.lang for label in labels)
        model = LanguageModel(
            languages, pieces, np.zeros((len(pieces), len(languages)))
        )
        for _ in range(iterations):
            model = _run_em_step(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely trained language as `lang_pred` and its posterior probability as `score`.

    The prediction uses the full text and no other column. A text mostly in an unknown language
    scores near 0, while a few foreign words have little effect. Ties go to the first language in
    order. The result is `und` with score 0 if the text is null or has no letters, or if the model
    has no languages.
    """
    return unpack_rows(
        _with_predictions(docs, model),
        lang_pred="verdict.language",
        score="verdict.score",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep the rows that `identify_languages` assigns a language with at least `min_score`."""
    is_identified = (
        f"verdict.language <> '{UNDETERMINED}' AND verdict.score >= {min_score}"
    )
    return unpack_rows(_with_predictions(docs, model).filter(is_identified))


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a `row` struct, with its prediction in `verdict`."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<language: string, score: double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        trie = PieceTrie(local_model.pieces)
        for texts in batches:
            chunks = iter_batch_slices(texts, _TEXT_BATCH_BYTES)
            yield pa.concat_arrays(
                [
                    _predict_languages(texts[chunk], local_model, trie)
                    for chunk in chunks
                ]
            )

    # Mark the UDF nondeterministic, or Spark inlines it into later filters and scores texts twice.
    prediction = predict_udf.asNondeterministic()(make_valid_utf8("text"))
    return docs.select(struct("*").alias("row"), prediction.alias("verdict"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_batch_slices(texts, _TEXT_BATCH_BYTES):
                vocabulary, word_ids, _ = extract_words(texts[chunk], digits=False)
                columns = [
                    pa.repeat(language, len(vocabulary)),
                    vocabulary,
                    np.bincount(word_ids),
                ]
                yield pa.record_batch(columns, names=["lang", "word", "times"])


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Return the model updated with its expected piece counts over `word_counts`."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(tuple(model))

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(*broadcast_model.value)
        trie = PieceTrie(local_model.pieces)
        log_probabilities = local_model.log_probabilities
        counts = np.zeros_like(local_model.counts)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_idx = local_model.languages.index(language.as_py())
                for chunk in iter_batch_slices(lang_batch["word"], _LATTICE_CELLS):
                    counts[:, lang_idx] += Lattice(
                        lang_batch["word"][chunk], trie
                    ).expected_counts(
                        log_probabilities[:, lang_idx],
                        lang_batch["times"][chunk].to_numpy(),
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "expected": counts.flat[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell bigint, expected double"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(*aggregate_columns("sum", "expected"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.counts)
    counts.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    return model._replace(counts=counts)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, trie: PieceTrie
) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    if model.languages and has_letter.true_count:
        log_joint = (
            _compute_log_likelihoods(texts.filter(has_letter), model, trie)
            + model.log_priors
        )
        mask = np.asarray(has_letter)
        languages[mask] = np.array(model.languages, object)[
            log_joint[:, :-1].argmax(axis=1)
        ]
        scores[mask] = _softmax(log_joint)[:, :-1].max(axis=1)
    fields = [pa.array(languages, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(fields, ["language", "score"])


def _compute_log_likelihoods(
    texts: pa.Array, model: LanguageModel, trie: PieceTrie
) -> np.ndarray:
    """Return a (texts, models) matrix of log-likelihoods, up to an additive constant per text."""
    vocabulary, word_ids, offsets = extract_words(texts, digits=False)
    log_probabilities = model.log_probabilities.astype(np.float32)
    num_models = log_probabilities.shape[1]

    def score_words(words: pa.Array) -> np.ndarray:
        """Score words per model, smoothed for loanwords so that no outlier dominates a text."""
        probs = _softmax(Lattice(words, trie).log_likelihoods(log_probabilities))
        return np.log(
            (1 - _LOANWORD_PROBABILITY) * probs + _LOANWORD_PROBABILITY / num_models
        )

    chunks = iter_batch_slices(vocabulary, _LATTICE_CELLS // num_models)
    word_scores = np.concatenate([score_words(vocabulary[chunk]) for chunk in chunks])
    text_ids = offsets_to_run_ids(offsets)
    return np.transpose(
        [
            np.bincount(text_ids, column[word_ids], len(texts))
            for column in word_scores.T
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities that sum to 1."""
    scaled = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)
