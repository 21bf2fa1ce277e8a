"""Marginalize over all segmentations of words into the pieces of a fixed vocabulary.

Under a unigram model, a segmentation's probability is the product of its piece probabilities
(Kudo, "Subword Regularization", 2018). The forward algorithm sums over all segmentations without
enumerating them. This implementation is vectorized across words.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from reelmill.llm.arrays import mark_run_starts, from_binary

_WORD_START = "▁"


def read_pieces(model_file: str) -> list[bytes]:
    """Return all single bytes plus the lowercase word pieces of a SentencePiece model.

    Word-initial pieces are prefixed with a space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {bytes([byte]) for byte in range(256)}
    for piece in map(model.id_to_piece, range(model.get_piece_size())):
        if piece.removeprefix(_WORD_START).isalpha() and piece == piece.lower():
            pieces.add(piece.replace(_WORD_START, " ").encode())
    return sorted(pieces)


class PieceTrie:
    """Trie that finds all vocabulary pieces at every position of a text."""

    def __init__(self, pieces: Sequence[bytes]):
        self.size = len(pieces)
        # Arcs are keyed by 256 * node + byte, and the n-th arc leads to node n.
        arcs, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = arcs.setdefault(256 * node + byte, len(arcs) + 1)
            terminal_nodes.append(node)
        self._arcs = pd.Index(list(arcs))
        self._piece_at = np.full(len(arcs) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, length and piece id of every match, shortest first."""
        padded = np.append(data, 0)
        starts = np.arange(len(data))
        nodes = 0
        matches_by_length = []
        while len(starts):
            nodes = (
                self._arcs.get_indexer(
                    256 * nodes + padded[starts + len(matches_by_length)]
                )
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            hits = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (
                    starts[hits],
                    np.full(len(hits), len(matches_by_length) + 1),
                    piece_ids[hits],
                )
            )
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """All segmentations of one or more words, as a graph whose edges are pieces.

    A boundary that no piece crosses splits the text into independent spans. Each span has its own
    start and end node, so even text without spaces needs few steps.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = from_binary(
            pc.binary_join_element_wise("", words, " "), np.uint8
        )
        starts, self._lengths, self._pieces = trie.matches(data)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, starts + self._lengths)
        is_boundary = np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        span_by_position = np.cumsum(is_boundary) - 1
        span_ids = np.arange(len(boundaries) - 1)

        self._firsts = boundaries[:-1] + span_ids
        self._lasts = boundaries[1:] + span_ids
        self._word_starts = span_by_position[offsets[:-1]]
        self._stretches = span_by_position[starts]
        self._tails = starts + self._stretches
        self._heads = self._tails + self._lengths

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (words, models) log-likelihoods from (pieces, models) log-probabilities."""
        forward = self._sweep(self._firsts, self._tails, self._heads, log_probabilities)
        return np.add.reduceat(forward[self._lasts], self._word_starts)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single model, weighted by `word_counts`."""
        model = log_probabilities[:, None]
        forward = self._sweep(self._firsts, self._tails, self._heads, model)[:, 0]
        backward = self._sweep(self._lasts, self._heads, self._tails, model)[:, 0]
        edge_log_probs = (
            forward[self._tails]
            + log_probabilities[self._pieces]
            + backward[self._heads]
        )
        posteriors = np.exp(edge_log_probs - forward[self._lasts][self._stretches])
        weights = np.repeat(
            word_counts, np.diff(self._word_starts, append=len(self._firsts))
        )
        return np.bincount(
            self._pieces, posteriors * weights[self._stretches], len(model)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        models: np.ndarray,
    ) -> np.ndarray:
        """Compute the total log-probability of paths from the origin, for each node and model."""
        log_totals = np.full(
            (self._lasts[-1] + 1, models.shape[1]), -np.inf, models.dtype
        )
        log_totals[origins] = 0.0
        # Edges with the same length and distance from their origin never share a target.
        distances = np.abs(sources - origins[self._stretches])
        step_keys = distances * self._lengths[-1] + self._lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(step_keys[order])).tolist(), len(order)]
        ):
            incoming = log_totals.take(sources[start:end], 0) + models.take(
                piece_ids[start:end], 0
            )
            step_targets = targets[start:end]
            log_totals[step_targets] = _log_add_exp(
                log_totals.take(step_targets, 0), incoming
            )
        return log_totals


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using NumPy functions that are SIMD-vectorized."""
    larger = np.maximum(a, b)
    return larger + np.log(1 + np.exp(np.minimum(a, b) - larger))
