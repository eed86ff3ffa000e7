"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments (one per piece, each with its own attention block)
and loss tokens (those that contribute to the loss). Examples that exceed a limit are split into
pieces. Sequences are then filled one at a time using the dot-product heuristic (Panigrahy et al.,
2011): among the pieces that fit, pick the one whose demands best match the remaining capacity.

Token ids are materialized once and are not shuffled during placement. Only piece sizes are
shuffled, into random fixed-size groups, so no source or heavily duplicated document can cause skew.

Every input row is an example, even if its ``doc_id`` is null or duplicated, as happens after
mixing. Null text is treated as empty and encodes to just the end id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.llm.encoding import ID_TYPE, sanitize_text, load_encoder
from wordvote.operators.checkpoints import measure
from wordvote.ragged import Ragged, lengths_to_offsets
from wordvote.tasks import Columns, map_groups, map_chunks

PIECES_PER_GROUP = 16_384

_PIECES = "doc_id long, part long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True)
class PackingResult:
    """Example pieces and their placements. Both DataFrames have one row per ``piece_id``.

    ``pieces`` has example_id (one per input row), doc_id, start (token offset within the example),
    length, loss_tokens (number of trailing tokens that contribute to the loss), doc_tokens, and
    ``ids`` as little-endian 32-bit integers. ``placements`` has sequence_id and offset. Piece,
    example and sequence ids are unique but not consecutive.
    """

    pieces: DataFrame
    placements: DataFrame
    limits: SequenceLimits

    def placed(self) -> DataFrame:
        """Join pieces to their placements. Pieces that fill a whole sequence skip the shuffle."""
        is_full = F.col("length") == self.limits.tokens
        full_placement = {
            "sequence_id": F.col("piece_id"),
            "offset": F.lit(0).cast("long"),
        }
        partial_pieces = self.pieces.where(~is_full).join(self.placements, "piece_id")
        return partial_pieces.unionByName(
            self.pieces.where(is_full).withColumns(full_placement)
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Assemble the pieces into sequences; see `assemble_sequences`."""
        return assemble_sequences(self.placed(), self.limits.tokens, pad_id)


def assemble_sequences(
    placed_pieces: DataFrame, n_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate placed pieces into rows of sequence_id, ``ids`` and ordered ``segments``.

    Each sequence is padded to ``n_tokens`` unless its length is already a power of two.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    sorted_segments = F.sort_array(F.collect_list(segment)).alias("segments")
    grouped = placed_pieces.groupBy("sequence_id").agg(
        sorted_segments, F.sum("length").alias("length")
    )
    ids = F.aggregate("segments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    length = F.when(F.bit_count("length") == 1, F.col("length").cast("int")).otherwise(
        n_tokens
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(ids, length * ID_TYPE.itemsize, padding).alias("ids"),
        F.transform("segments", lambda piece: piece.dropFields("ids")).alias(
            "segments"
        ),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> PackingResult:
    """Pack (doc_id, text) rows, appending ``end_id`` to each. All tokens contribute to the loss."""
    pairs = docs.select(
        "doc_id", F.lit("").alias("prompt"), F.col("text").alias("response")
    )
    return pack_instructions(pairs, tokenizer, end_id, limits)


def extract_prompt_response_pairs(
    conversations: DataFrame, response_role: str = "assistant"
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to one (doc_id, prompt, response) row per response.

    The doc_id is the conv_id. The prompt is the preceding turn, or null if that turn is missing or
    is also a response. Duplicate prompts or responses for a turn are resolved by taking the maximum
    text. Rows with a null conv_id or turn are dropped.
    """
    is_response = F.col("role").eqNullSafe(response_role)
    response_turn = F.try_add("turn", (~is_response).cast("int")).alias("answered_in")
    return (
        conversations.groupBy(F.col("conv_id").alias("doc_id"), response_turn)
        .agg(
            F.max(F.when(~is_response, F.col("text"))).alias("prompt"),
            F.max(F.when(is_response, sanitize_text("text"))).alias("response"),
        )
        .dropna(subset=["doc_id", "answered_in", "response"])
        .drop("answered_in")
    )


def pack_instructions(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> PackingResult:
    """Pack (doc_id, prompt, response) rows. Only the response and ``end_id`` are loss tokens."""
    prompt = sanitize_text("prompt")
    response = sanitize_text("response")
    texts = examples.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.concat(prompt, response).alias("text"),
        F.octet_length(prompt).alias("prompt_bytes"),
    )
    split_batch = partial(
        _encode_and_split, tokenizer=tokenizer, end_id=end_id, limits=limits
    )
    pieces = map_chunks(texts, split_batch, _PIECES).withColumn(
        "piece_id", F.monotonically_increasing_id()
    )
    pieces, metrics = measure(pieces, as_table=True, n_pieces=F.count("*"))

    n_groups = max(1, math.ceil(metrics["n_pieces"] / PIECES_PER_GROUP))
    group = F.pmod(F.xxhash64("piece_id"), F.lit(n_groups)).alias("group")
    placements = map_groups(
        pieces.select(group, "piece_id", "length", "loss_tokens"),
        ["group"],
        partial(_place, limits=limits),
        "piece_id long, sequence_id long, offset long",
    )
    first_piece_id = F.col("piece_id") - F.col("part")
    return PackingResult(
        pieces.withColumn("example_id", first_piece_id).drop("part"), placements, limits
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield each bin's item indices using the dot-product heuristic.

    ``demands`` has one row per item. Each dimension is weighted by the number of bins it would
    require on its own. Items with identical demands are scored once, and a bin's packing pattern is
    reused while enough items remain.
    """
    item_types, type_indices, remaining = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    items_by_type = [
        part.tolist()
        for part in np.split(np.argsort(type_indices, stable=True), remaining.cumsum())
    ]
    weights = demands.sum(axis=0) / capacity
    weighted_demands = item_types * weights / capacity**2
    demands_by_dim = item_types.T.copy()
    while remaining.any():
        free_capacity, pattern, available = capacity, [], remaining.copy()
        while (
            fits := (available > 0)
            & (demands_by_dim <= free_capacity[:, None]).all(axis=0)
        ).any():
            best_type = int(np.argmax((weighted_demands @ free_capacity) * fits))
            pattern.append(best_type)
            available[best_type] -= 1
            free_capacity = free_capacity - item_types[best_type]
        used = remaining - available
        n_repeats = (remaining[pattern] // used[pattern]).min()
        remaining -= n_repeats * used
        for _ in range(n_repeats):
            yield [items_by_type[type_index].pop() for type_index in pattern]


def _encode_and_split(
    batch: pa.RecordBatch, tokenizer: str, end_id: int, limits: SequenceLimits
) -> Columns:
    text_bytes = Ragged.from_binary(batch["text"])
    bounds = np.repeat(text_bytes.offsets, 2)[:-1]
    bounds[1::2] += batch["prompt_bytes"].to_numpy()
    encoded_pairs = load_encoder(tokenizer).encode(
        Ragged(text_bytes.values, bounds).to_binary().cast("string")
    )
    ids = Ragged(encoded_pairs.values, encoded_pairs.offsets[::2]).ending_in(end_id)

    sizes = zip(ids.lengths.tolist(), encoded_pairs.lengths[::2].tolist())
    pieces = [
        (row, part, *piece)
        for row, (n_ids, n_prompt_ids) in enumerate(sizes)
        for part, piece in enumerate(_split_example(n_ids, n_prompt_ids, limits))
    ]
    rows, parts, starts, lengths, loss_tokens = np.array(pieces).T
    return {
        "doc_id": batch["doc_id"].take(rows),
        "part": parts,
        "start": starts,
        "length": lengths,
        "loss_tokens": loss_tokens,
        "doc_tokens": ids.lengths[rows],
        "ids": Ragged(ids.values, lengths_to_offsets(lengths)).to_binary(),
    }


def _split_example(
    n_ids: int, n_prompt_ids: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, loss token count) for the fewest pieces that satisfy the limits."""
    start = 0
    while start < n_ids:
        loss_start = max(start, n_prompt_ids)
        end = min(n_ids, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(0, end - loss_start)
        start = end


def _place(group: pa.Table, limits: SequenceLimits) -> Columns:
    group = group.sort_by("piece_id")
    piece_ids = group["piece_id"].to_numpy()
    lengths = group["length"].to_numpy()
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), group["loss_tokens"].to_numpy()]
    )
    bins = Ragged.of(list(pack_bins(demands, np.array(astuple(limits)))), np.int64)
    bin_starts = np.repeat(bins.offsets[:-1], bins.lengths)
    token_offsets = lengths_to_offsets(lengths[bins.values])[:-1]
    return {
        "piece_id": piece_ids[bins.values],
        "sequence_id": piece_ids[bins.values[bin_starts]],
        "offset": token_offsets - token_offsets[bin_starts],
    }
