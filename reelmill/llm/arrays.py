"""Moving between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# This keeps the memory and the steps that one word takes small, also in a text without spaces.
MAX_WORD_LENGTH = 200


class EncodedWords(NamedTuple):
    """Text `i` consists of the words `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def iter_batch_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows in groups that hold about `size` bytes, or one longer text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(mark_run_starts(starts // size)).tolist()
    for start, end in pairwise([*cuts, len(texts)]):
        yield slice(start, end)
    # A worker outlives its task, and would keep the memory that the slices needed.
    pa.default_memory_pool().release_unused()


def from_binary(
    column: pa.Array | pa.ChunkedArray, kind: DTypeLike
) -> tuple[np.ndarray, ...]:
    """The bytes of all values as one array of fixed-size items, and each value's offset in it."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    items = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return items, (offsets - offsets[0]) // items.itemsize


def to_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `from_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_words(texts: pa.Array, digits: bool) -> EncodedWords:
    """The runs of letters, or of letters and digits, in lower case. A null text has none.

    A run of more than `MAX_WORD_LENGTH` characters counts as several words.
    """
    wanted, is_wanted = (
        (r"\pL\pM\pN", bytes.isalnum) if digits else (r"\pL\pM", bytes.isalpha)
    )
    lower = pc.utf8_lower(texts.fill_null(""))
    # A pattern is slow where it matches often, so ASCII signs are blanked by a table instead.
    data, offsets = from_binary(
        pc.replace_substring_regex(lower, rf"[^{wanted}\x00-\x7f]+", " "), np.uint8
    )
    table = bytes(
        b if b > 127 or is_wanted(bytes([b])) else ord(" ") for b in range(256)
    )
    blanked = to_binary(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    )
    spaced = blanked.view(pa.string())
    words = _split_at_spaces(spaced)
    if pc.utf8_length(words.vocabulary).to_numpy().max(initial=0) <= MAX_WORD_LENGTH:
        return words
    full_word = f"[^ ]{{{MAX_WORD_LENGTH}}}"
    return _split_at_spaces(pc.replace_substring_regex(spaced, full_word, r"\0 "))


def _split_at_spaces(texts: pa.Array) -> EncodedWords:
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )
