"""Align the tokens of two tokenizers over the same texts, using diagonal run skipping.

Both tokenizers encode the text with a leading space and no special tokens. The byte offsets at
which both end a token split the tokens into groups, and two tokens are linked if their byte ranges
overlap. Most groups are one-to-one, so the two arrays of end offsets match over long runs once one
is shifted against the other. A cursor compares blocks of doubling size at its current shift and
skips the matching offsets. At the first mismatch it steps through that one irregular group, then
continues at the new shift. Texts are split into lanes at shared end offsets, so that NumPy can
advance thousands of cursors at once.

A tokenizer is given as the path to a byte-level ``tokenizers`` file or a SentencePiece ``.model``.

Malformed rows are handled as described in `wordvote.llm.documents`. A text yields no tokens if it
is null or empty, or if either tokenizer fails to round-trip its bytes, as with invalid UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import null_to_empty, select_document_texts
from wordvote.llm.encoding import load_encoder
from wordvote.llm.key_sums import KeyTable
from wordvote.llm.pieces import load_piece_encoder
from wordvote.operators.checkpoints import materialize
from wordvote.operators.lookup import Lookup
from wordvote.ragged import Ragged, lengths_to_offsets, concat_ranges
from wordvote.tasks import Columns, map_chunks

TOKENS_PER_LANE = 128
FIRST_PROBE = 4
MAX_SENT_PAIRS = 1_000_000

# Separators that can follow an id in the serialized groups; the empty one ends a document.
_MARKS = (",", "|", ";", "")
_SIZES = "n_a long, n_b long, n_groups long, n_links long, groups string"


def count_token_links(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Return one row per linked pair of token ids: a_id, b_id, n_docs and is_best.

    ``n_docs`` is the number of documents in which the pair is linked. ``is_best`` marks the pairs
    with the highest n_docs for their a_id, so those rows map the ``first`` vocabulary to ``second``.
    """
    count_fn = partial(_count_pairs, first=first, second=second)
    partial_counts = map_chunks(
        _prepare_texts(docs), count_fn, "a_id long, b_id long, n_docs long"
    )
    pairs = materialize(
        partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))
    )
    max_counts = Lookup.of(
        pairs.groupBy("a_id").agg(F.max("n_docs").alias("highest")), "a_id"
    )
    is_best = F.col("n_docs") == F.col("highest")
    return max_counts.join(pairs).select(*pairs.columns, is_best.alias("is_best"))


def align_documents(
    docs: DataFrame,
    first: str,
    second: str,
    link_counts: DataFrame,
    format_groups: Callable[[Column], Column] = lambda groups: groups,
    max_sent_pairs: int = MAX_SENT_PAIRS,
) -> DataFrame:
    """Return one row per document: doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum.

    ``groups`` has the format ``a1,a2|b1;a3|b2,b3`` and is empty if there are no tokens. It is
    several times longer than the text, so ``format_groups`` can be used to shrink it early.
    ``n_best`` counts the document's links that are marked is_best in ``link_counts``, and
    ``count_sum`` sums n_docs over all its links. ``max_sent_pairs`` limits how much of that table
    is sent to executors and does not affect the result.
    """
    pairs = link_counts.select(
        F.shiftleft("a_id", 32).bitwiseOR(F.col("b_id")).alias("key"),
        F.col("n_docs").alias("n"),
        F.col("is_best").cast("long").alias("n_best"),
        F.col("n_docs").alias("count_sum"),
    )
    align_fn = partial(_align_batch, first=first, second=second)
    groups_col = format_groups(F.col("groups"))
    table = KeyTable.of(pairs, max_sent_pairs)
    return table.sums(_prepare_texts(docs), align_fn, _SIZES, {"groups": groups_col})


@dataclass(frozen=True)
class Alignment:
    """Token ids ``a`` and ``b`` for a batch of texts. The other fields index into their values.

    Every group links its last tokens, whose indices are ``a_lasts`` and ``b_lasts``. The remaining
    links are the columns of ``inner``.
    """

    a: Ragged
    b: Ragged
    a_lasts: np.ndarray
    b_lasts: np.ndarray
    inner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, first: str, second: str) -> Alignment:
        """Encode valid texts with both tokenizers and align them."""
        prefixed = Ragged.from_binary(texts).starting_with(ord(" "))
        encodings = [
            _tokenize(path, texts, prefixed.to_binary()) for path in (first, second)
        ]
        is_valid = np.logical_and.reduce(
            [prefixed.lengths > 1, *(lossless for *_, lossless in encodings)]
        )
        (a, a_ends), (b, b_ends) = (
            _token_end_offsets(ids, sizes, is_valid) for ids, sizes, _ in encodings
        )
        inner = find_inner_links(a_ends, b_ends)
        a_ends_first = a_ends[inner[0]] < b_ends[inner[1]]
        a_lasts = np.delete(np.arange(len(a_ends)), inner[0][a_ends_first])
        b_lasts = np.delete(np.arange(len(b_ends)), inner[1][~a_ends_first])
        return cls(a, b, a_lasts, b_lasts, inner)

    def count_groups(self) -> np.ndarray:
        """Return the number of groups in each text."""
        return np.diff(np.searchsorted(self.a_lasts, self.a.offsets))

    def links(self) -> Ragged:
        """Return each text's links as int64 keys: the A id in the high 32 bits, the B id in the low."""
        indices = np.hstack([[self.a_lasts, self.b_lasts], self.inner])
        # Links never cross, so the sum of a link's two indices determines its sort order.
        slots = np.full(len(self.a.values) + len(self.b.values), -1)
        a_ids = self.a.values[indices[0]]
        b_ids = self.b.values[indices[1]]
        slots[indices.sum(axis=0)] = a_ids.astype(np.int64) << 32 | b_ids
        return Ragged(slots, self.a.offsets + self.b.offsets).where(slots >= 0)

    def spelled_groups(self) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        a_codes, b_codes = (side.values * len(_MARKS) for side in (self.a, self.b))
        a_codes[self.a_lasts] += _MARKS.index("|")
        b_codes[self.b_lasts] += _MARKS.index(";")
        b_codes[self.b.offsets[1:][self.b.lengths > 0] - 1] += _MARKS.index(
            ""
        ) - _MARKS.index(";")

        group_sizes = np.diff(
            np.column_stack([self.a_lasts, self.b_lasts]), axis=0, prepend=-1
        )
        is_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
        codes = np.empty(len(is_a), np.uint32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        id_strings = _build_id_strings(int(codes.max(initial=0)).bit_length())
        return _concat_entries(
            id_strings, Ragged(codes, self.a.offsets + self.b.offsets)
        )[0].view("string")


def find_inner_links(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return the indices, shape (2, n), of overlapping tokens whose end offsets differ.

    Both arrays must be ascending and end with the same offset. Only irregular groups are scanned
    token by token.
    """
    i, j, stops = _lane_bounds(a_ends, b_ends)
    probe_sizes = np.full(len(i), FIRST_PROBE)
    links = [np.zeros((2, 0), np.int64)]
    while len(i):
        lengths = np.minimum(probe_sizes, stops - i)
        n_matching = _agreeing(a_ends, b_ends, i, j - i, lengths)
        i = i + n_matching
        j = j + n_matching
        probe_sizes = 2 * probe_sizes

        mismatched = np.flatnonzero(n_matching < lengths)
        probe_sizes[mismatched] = FIRST_PROBE
        while len(mismatched):
            cursors = np.stack([i[mismatched], j[mismatched]])
            end_diff = a_ends[cursors[0]] - b_ends[cursors[1]]
            i[mismatched], j[mismatched] = cursors[0] + (end_diff <= 0), cursors[1] + (
                end_diff >= 0
            )
            mid_group = np.flatnonzero(end_diff)
            links.append(cursors.take(mid_group, axis=1))
            mismatched = mismatched[mid_group]

        active = np.flatnonzero(i < stops)
        i = i[active]
        j = j[active]
        stops = stops[active]
        probe_sizes = probe_sizes[active]
    return np.hstack(links)


def _lane_bounds(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in A, start index in B, and stop index in A."""
    a_candidates = np.arange(len(a_ends))[::-TOKENS_PER_LANE][::-1]
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
    is_shared = a_ends[a_candidates] == b_ends[b_candidates]
    a_stops = a_candidates[is_shared] + 1
    b_stops = b_candidates[is_shared] + 1
    return np.append(0, a_stops)[:-1], np.append(0, b_stops)[:-1], a_stops


def _agreeing(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    starts: np.ndarray,
    shifts: np.ndarray,
    most: np.ndarray,
) -> np.ndarray:
    """Count the consecutive matching end offsets from each start at its shift, capped at ``most``."""
    indices = concat_ranges(starts, most)
    bounds = lengths_to_offsets(most)
    is_mismatch = a_ends[indices] != b_ends.take(
        indices + np.repeat(shifts, most), mode="clip"
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), bounds[-1])
    return np.minimum(
        mismatches[lengths_to_offsets(is_mismatch)[bounds[:-1]]] - bounds[:-1], most
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return select_document_texts(docs).withColumn(
        "text", null_to_empty(F.try_validate_utf8("text"))
    )


def _tokenize(
    path: str, texts: pa.Array, prefixed: pa.Array
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the token ids, each token's byte length, and whether each text decodes to ``prefixed``."""
    if path.endswith(".model"):
        encoder = load_piece_encoder(path)
        ids = encoder.encode(texts)
    else:
        encoder = load_encoder(path)
        ids = encoder.encode(prefixed.view("string"))
    decoded, sizes = _concat_entries(encoder.spellings, ids)
    return ids, sizes, pc.equal(decoded, prefixed).to_numpy(zero_copy_only=False)


def _concat_entries(entries: pa.Array, indices: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Concatenate the entries at each row's indices, and also return each selected entry's length."""
    parts = Ragged.from_binary(entries.take(indices.values))
    return (
        Ragged(parts.values, parts.offsets[indices.offsets]).to_binary(),
        parts.lengths,
    )


def _token_end_offsets(
    ids: Ragged, sizes: np.ndarray, is_valid: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the token ids of the valid texts and each token's end offset in their concatenation."""
    if is_valid.all():
        return ids, np.cumsum(sizes)
    token_mask = np.repeat(is_valid, ids.lengths)
    return ids.where(token_mask), np.cumsum(sizes[token_mask])


@lru_cache(maxsize=2)
def _build_id_strings(n_bits: int) -> pa.Array:
    """Build a lookup table from each ``n_bits``-bit code to its decimal token id and separator."""
    codes = (divmod(code, len(_MARKS)) for code in range(2**n_bits))
    return pa.array(
        [f"{token_id}{_MARKS[sep_idx]}" for token_id, sep_idx in codes],
        pa.large_binary(),
    )


def _count_pairs(batch: pa.RecordBatch, first: str, second: str) -> Columns:
    distinct_links = Alignment.of(batch["text"], first, second).links().distinct()
    pairs, n_docs = np.unique(distinct_links.values, return_counts=True)
    return {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "n_docs": n_docs}


def _align_batch(
    batch: pa.RecordBatch, first: str, second: str
) -> tuple[Ragged, Columns]:
    alignment = Alignment.of(batch["text"], first, second)
    links = alignment.links()
    return links, {
        "n_a": alignment.a.lengths,
        "n_b": alignment.b.lengths,
        "n_groups": alignment.count_groups(),
        "n_links": links.lengths,
        "groups": alignment.spelled_groups(),
    }
