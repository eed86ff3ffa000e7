"""Encode texts as token ids with a SentencePiece model.

As in `wordvote.llm.encoding`, if the model's pieces never cross a word boundary, each word is
encoded once and cached. Otherwise, whole texts are passed to the model.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wordvote.llm.encoding import ID_TYPE, CachedWordEncoder
from wordvote.ragged import Ragged

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Every SentencePiece normalization rule changes this text, as does whitespace trimming.
_NORMALIZATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t\N{NO-BREAK SPACE} "
_CROSS_WORD_PATTERN = re.compile(rb"[^ ] |.\n|\n.", re.DOTALL)


@lru_cache(maxsize=2)
def load_piece_encoder(path: str) -> SentencePieceEncoder:
    """Load an encoder, cached per worker. The model file must be readable on every executor."""
    return SentencePieceEncoder(path)


class SentencePieceEncoder:
    """Batch encoder for valid texts. ``spellings`` maps each token id to its bytes."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        token_bytes = list(map(self._spell, range(len(self._model))))
        self.spellings = pa.array(token_bytes, pa.large_binary())
        decoded_probe = b"".join(
            token_bytes[token_id]
            for token_id in self._model.encode(_NORMALIZATION_PROBE)
        )
        only_prepends_space = decoded_probe == f" {_NORMALIZATION_PROBE}".encode()
        self._by_word = only_prepends_space and not any(
            map(_CROSS_WORD_PATTERN.search, token_bytes)
        )
        self._words = CachedWordEncoder(self._encode_words, len(token_bytes))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. The model prepends a space to non-empty texts."""
        if not self._by_word:
            return Ragged.of(
                self._model.encode(texts.to_pylist(), num_threads=1), ID_TYPE
            )
        text_bytes = Ragged.from_binary(pc.replace_substring(texts, _SPACE_MARK, " "))
        ids = self._words.encode(text_bytes.starting_with(ord(" ")))
        return (
            ids
            if text_bytes.lengths.all()
            else ids.where(np.repeat(text_bytes.lengths > 0, ids.lengths))
        )

    def _encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Encode each word after a newline, which never merges, to isolate the prepended space."""
        n_prefix_ids = len(self._model.encode("\n"))
        encoded = self._model.encode([f"\n{word}" for word in words], num_threads=1)
        return (ids[n_prefix_ids:] for ids in encoded)

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()
