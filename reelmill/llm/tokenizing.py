"""Encode text as little-endian 32-bit token ids using the `tokenizers` library."""

import struct
from collections.abc import Callable, Sequence

from tokenizers import Tokenizer

# Covers nearly all word occurrences in a language and uses about 200 MB.
_MAX_CACHED_WORDS = 1_300_000
# Longer strings, such as sentences in scripts without spaces, rarely repeat and are not cached.
_MAX_CACHED_WORD_BYTES = 48
_TRAILING_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = "It's  a\tProbe, of 12 WORDS...\n(Größe: ΟΔΟΣ é x) end!?"


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_text_encoder(tokenizer_json: str, by_words: bool) -> Callable[[bytes], bytes]:
    """Return a function that encodes a full UTF-8 text as token ids, without adding special tokens.

    `tokenizer_json` is the serialized tokenizer. `by_words` enables a per-word cache that gives the
    same ids several times faster, for tokenizers that drop whitespace and split between letters and
    punctuation.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        return pack_token_ids(
            tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
        )

    if not by_words:
        return encode_text
    word_cache = _WordTokenCache(tokenizer, encode_text)
    if word_cache.encode(_PROBE_TEXT.encode()) != encode_text(_PROBE_TEXT.encode()):
        raise ValueError(
            "this tokenizer does not encode words independently of each other"
        )
    return word_cache.encode


class _WordTokenCache(dict):
    """Cache of token ids by word, populated from the tokenizer on a miss."""

    def __init__(self, tokenizer: Tokenizer, whole: Callable[[bytes], bytes]):
        super().__init__()
        self._pieces = tokenizer.model.tokenize
        self._whole = whole
        self._ignores_case = whole(b"Word") == whole(b"word")

    def encode(self, text: bytes) -> bytes:
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif not word.isalpha():
            ids = self._whole(word)
        elif self._ignores_case and not word.islower():
            ids = self[word.lower()]
        else:
            # Normalization and pre-tokenization leave ASCII letters as is, so call the model directly.
            ids = pack_token_ids([token.id for token in self._pieces(word.decode())])
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
