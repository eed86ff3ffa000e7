"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, so a text's ids are the concatenated ids of its
words. Each worker therefore encodes a word once and caches its ids, which gives the same result as
passing full texts to the library and is about ten times faster. Other tokenizer types fall back to
encoding full texts. Special token strings that appear in a document are treated as ordinary text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from wordvote.llm.documents import null_to_empty
from wordvote.llm.words import hash_bytes
from wordvote.ragged import Ragged, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# Each worker's word cache uses up to about 60 MB and is cleared when full.
_SLOT_BITS = 22
_MAX_WORDS = 2_000_000
_MAX_IDS = 10_000_000

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Latin or Cyrillic letters plus trailing punctuation, always pre-tokenized into these two groups.
_PLAIN_WORD = re.compile(
    r"( ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F\u0400-\u045F]+)([!-&(-/:-@]*)"
)
# Byte-level vocabularies map these bytes to code points from U+0100 up, and the rest to Latin-1.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SPELLING = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: str | Column) -> Column:
    """Prepare text for tokenization: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def get_vocab_size(path: str) -> int:
    """Return the largest token id in a tokenizer file, plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """Load an encoder, cached per worker. The tokenizer file must be readable on every executor."""
    return Encoder(path)


class CachedWordEncoder:
    """Encodes texts word by word, passing only cache misses to ``encode_words``."""

    def __init__(
        self, encode_words: Callable[[Iterable[str]], Iterable[list[int]]], n_ids: int
    ):
        self._encode_words = encode_words
        self._id_type = np.min_scalar_type(n_ids)
        self._forget(0, 0)

    def encode(self, text_bytes: Ragged) -> Ragged:
        """Return the token ids for each row of UTF-8 bytes."""
        words = Ragged(text_bytes.values, _find_word_boundaries(text_bytes))
        entries = self._entries_of(words)
        ids = self._known.take(entries)
        first_word_indices = np.searchsorted(words.offsets, text_bytes.offsets)
        return Ragged(ids.values.astype(ID_TYPE), ids.offsets[first_word_indices])

    def _entries_of(self, words: Ragged) -> np.ndarray:
        """Return each word's row index in the cache, encoding and inserting any missing words."""
        free_capacity = len(self._known.values) - self._known.offsets[self._n_known]
        if (
            self._n_known + len(words) > len(self._hashes)
            or len(words.values) > free_capacity
        ):
            self._forget(len(words), len(words.values))

        hashes = hash_bytes(words.values, words.offsets[:-1], words.offsets[1:])
        entries = self._slots.take((hashes >> (64 - _SLOT_BITS)).view(np.int64)).astype(
            np.int64
        )
        misses = np.flatnonzero(self._hashes.take(entries) != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = words.take(misses[first_indices]).to_binary().cast(pa.string())
        ids = Ragged.of(list(self._encode_words(new_words.to_numpy(False))), ID_TYPE)

        new_entries = self._n_known + np.arange(len(new_hashes))
        write_offset = self._known.offsets[self._n_known]
        self._known.values[write_offset : write_offset + len(ids.values)] = ids.values
        self._known.offsets[new_entries + 1] = write_offset + ids.offsets[1:]
        self._hashes[new_entries] = new_hashes
        self._slots[new_hashes >> (64 - _SLOT_BITS)] = new_entries
        self._n_known += len(new_hashes)
        entries[misses] = new_entries[inverse]
        return entries

    def _forget(self, n_words: int, n_ids: int) -> None:
        """Reset the cache with at least the given capacity. Empty slots point to row 0."""
        n_words = max(n_words, _MAX_WORDS) + 1
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._hashes = np.zeros(n_words, np.uint64)
        ids = np.empty(max(n_ids, _MAX_IDS), self._id_type)
        self._known = Ragged(ids, np.zeros(n_words + 1, np.int32))
        self._n_known = 1


class Encoder:
    """Encodes batches of texts that have been cleaned with `sanitize_text`."""

    def __init__(self, path: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._words = CachedWordEncoder(
            partial(map, self._encode_word), len(self._token_bytes)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return Ragged.of([encoding.ids for encoding in encodings], ID_TYPE)
        return self._words.encode(Ragged.from_binary(texts))

    def spans(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the start and end offsets of each token in each text, in code points.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        if not self._by_word:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            pairs = Ragged.of(
                [encoding.offsets for encoding in encodings], (np.int64, 2)
            )
            return pairs.holding(pairs.values[:, 0]), pairs.holding(pairs.values[:, 1])
        text_bytes = Ragged.from_binary(texts)
        ids = self.encode(texts)
        char_offsets = lengths_to_offsets(text_bytes.values & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids.values])
        text_starts = np.repeat(char_offsets[text_bytes.offsets[:-1]], ids.lengths)
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return ids.holding(starts - text_starts), ids.holding(ends - text_starts)

    @cached_property
    def spellings(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        char_to_byte = {code_point: byte for byte, code_point in enumerate(_SPELLING)}
        tokens = map(self._tokenizer.id_to_token, range(len(self._token_bytes)))
        raw_tokens = [
            (token or "").translate(char_to_byte).encode("latin-1") for token in tokens
        ]
        return pa.array(raw_tokens, pa.large_binary())

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain words go directly to the BPE model, which is three times as fast."""
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        letters, punctuation = match.groups()
        tokens = self._merge(letters.encode().decode("latin-1").translate(_SPELLING))
        if punctuation:
            tokens += self._merge(punctuation)
        return [token.id for token in tokens]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE, whose tokens concatenate to exactly the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines known to follow a word."""
    data = text_bytes.values
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    after_word = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_MAY_BE_SPACE[data[spaces - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_word]] = True
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)
