"""Tests for packing examples into sequences."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm import corpora
from wordvote.llm import packing, queries
from wordvote.llm.encoding import get_tokenizer_path
from wordvote.llm.packing import (
    SequenceLimits,
    pack_bins,
    pack_documents,
    pack_instructions,
)


def unpack_examples(result: packing.PackingResult) -> Counter:
    """Validate the packed sequences and count their (doc_id, token IDs, loss mask) examples."""
    sequences = {row.sequence_id: row for row in result.sequences(pad_id=7).collect()}
    for row in sequences.values():
        lengths = [segment.length for segment in row.segments]
        assert [segment.offset for segment in row.segments] == [
            0,
            *np.cumsum(lengths[:-1]),
        ]
        assert (
            len(lengths) <= result.limits.segments
            and sum(lengths) <= result.limits.tokens
        )
        assert (
            sum(segment.loss_tokens for segment in row.segments)
            <= result.limits.loss_tokens
        )
        padding = np.frombuffer(row.ids, "<u4")[sum(lengths) :]
        is_padded = sum(lengths).bit_count() > 1
        assert (
            padding.tolist() == [7] * (result.limits.tokens - sum(lengths)) * is_padded
        )

    examples = defaultdict(lambda: ([], []))
    for piece in (
        result.pieces.join(result.placements, "piece_id").orderBy("start").collect()
    ):
        ids, mask = examples[piece.example_id, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(ids)
        sequence_tokens = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        ids += sequence_tokens[piece.offset : piece.offset + piece.length].tolist()
        mask += [0] * (piece.length - piece.loss_tokens) + [1] * piece.loss_tokens
    assert all(n_ids == len(ids) for (*_, n_ids), (ids, _) in examples.items())
    return Counter(
        (key[1], tuple(ids), tuple(mask)) for key, (ids, mask) in examples.items()
    )


def test_edge_case_rows_round_trip(docs, encode, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 100)
    rows = corpora.edge_case_rows() + [(77, "the same again", None)] * 300
    expected = Counter(
        (doc_id, ids, (1,) * len(ids))
        for doc_id, text, _ in rows
        for ids in [(*encode(text).ids, 0)]
    )
    assert (
        unpack_examples(pack_documents(docs(rows), get_tokenizer_path(), end_id=0))
        == expected
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(table, encode):
    rng = random.Random(0)
    # The prompts and responses are synthetic test data.
    rows = [
        (
            i,
            corpora.random_text(rng.randrange(60), i),
            corpora.random_text(rng.randrange(30), -i),
        )
        for i in range(200)
    ]
    rows += [
        (200, None, None),
        (201, corpora.random_text(200, 1), corpora.random_text(200, 2)),
    ]
    examples_df = table(rows, "doc_id long, prompt string, response string")
    result = pack_instructions(
        examples_df, get_tokenizer_path(), 9, SequenceLimits(256, 4, 70)
    )
    assert unpack_examples(result) == Counter(
        (
            i,
            (*prompt_ids, *response_ids),
            (0,) * len(prompt_ids) + (1,) * len(response_ids),
        )
        for i, prompt, response in rows
        for prompt_ids, response_ids in [
            (encode(prompt).ids, [*encode(response).ids, 9])
        ]
    )


def test_pack_bins_pairs_complementary_items():
    demands = np.array([[70, 1, 10]] * 20 + [[30, 1, 30]] * 20)
    bins = list(pack_bins(demands, np.array([100, 8, 40])))
    assert sorted(sum(bins, [])) == list(range(40))
    assert [demands[items].sum(axis=0).tolist() for items in bins] == [
        [100, 2, 40]
    ] * 20


@pytest.mark.parametrize(("n_words", "n_ids"), [(3, 4), (4, 1024)])
def test_pads_sequence_unless_length_is_power_of_two(docs, n_words, n_ids):
    packed = pack_documents(
        docs([(1, " a" * n_words, None)]), get_tokenizer_path(), end_id=0
    )
    assert [len(row.ids) for row in packed.sequences().collect()] == [4 * n_ids]


def test_empty_input_and_invalid_limits(docs):
    assert not unpack_examples(pack_documents(docs([]), get_tokenizer_path(), end_id=0))
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)


def test_query_has_low_padding_overhead(spark, table_dir, encode):
    texts = corpora.texts_by_doc_id(queries.read_documents(spark, table_dir).collect())
    ids = {i: np.array([*encode(text).ids, 0], "<u4") for i, text in texts.items()}
    pieces = queries.packed_pieces(spark, table_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_ids = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_ids
    assert len({piece.sequence_id for piece in pieces}) * 1024 < 1.01 * n_ids


def test_pairs_each_response_with_preceding_turn(table):
    # The chat turns are synthetic test data.
    turns = [
        (1, 0, "system", "be kind"),
        (1, 1, None, "hi"),
        (1, 2, "assistant", "hello"),
    ] * 2
    turns += [
        (1, 3, "assistant", None),
        (1, 4, "user", "bye"),
        (2, 2**63 - 1, "user", "last"),
    ]
    turns += [(None, 1, "assistant", "lost"), (2, None, "assistant", "lost")]
    schema = "conv_id long, turn long, role string, text string, doc_id string, prompt string"
    assert_rows_equal(
        packing.extract_prompt_response_pairs(table(turns, schema)),
        [(1, "hi", "hello"), (1, None, "")],
    )
    assert packing.extract_prompt_response_pairs(table([], schema)).collect() == []


def test_packed_conversations_reach_but_do_not_exceed_limits(spark, table_dir, encode):
    turns = spark.read.parquet(f"{table_dir}/conversations.parquet").collect()
    usage = np.array(
        [
            np.sum(
                [(piece.length, 1, piece.loss_tokens) for piece in row.segments], axis=0
            )
            for row in queries.packed_conversations(spark, table_dir).collect()
        ]
    )
    limits = np.array(astuple(queries.CHAT_LIMITS))
    assert usage.max(axis=0).tolist() == limits.tolist()
    responses = (turn.text for turn in turns if turn.role == "assistant")
    assert usage[:, 2].sum() == sum(len(encode(text).ids) + 1 for text in responses)
    assert len(usage) < 1.06 * max(usage.sum(axis=0) / limits)
