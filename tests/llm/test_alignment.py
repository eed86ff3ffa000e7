"""Test tokenizer alignment against full-text encoding by both libraries and an interval join."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_rows_equal
from tests.llm import corpora
from wordvote.llm import alignment, queries
from wordvote.llm.alignment import align_documents, count_token_links, find_inner_links
from wordvote.llm.encoding import get_tokenizer_path
from wordvote.llm.pieces import load_piece_encoder

TOKENIZERS = get_tokenizer_path(), get_tokenizer_path("piece_bpe_32k.model")
PIECES = SentencePieceProcessor(model_file=TOKENIZERS[1])


def piece_bytes(piece):
    name = PIECES.id_to_piece(piece)
    if re.fullmatch("<0x..>", name):
        return bytes.fromhex(name[3:5])
    return name.replace("▁", " ").encode()


def reference_align(text, encode):
    """Return a text's alignment groups, each a pair of (A ids, B ids), and its token links."""
    a, b = encode(f" {text}"), PIECES.encode(text)
    if b"".join(map(piece_bytes, b)) != f" {text}".encode():
        return [], []
    a_ends, b_ends = (
        list(accumulate(map(len, side))) for side in (a.tokens, map(piece_bytes, b))
    )
    a = a.ids

    def find_overlapping(ids, ends, start, end):
        return ids[bisect_right(ends, start) : bisect_left(ends, end) + 1]

    group_spans = pairwise([0, *sorted({*a_ends} & {*b_ends})])
    groups = [
        (find_overlapping(a, a_ends, *span), find_overlapping(b, b_ends, *span))
        for span in group_spans
    ]
    a_spans = zip(a, pairwise([0, *a_ends]))
    return groups, [
        (a_id, b_id)
        for a_id, span in a_spans
        for b_id in find_overlapping(b, b_ends, *span)
    ]


def brute_force(texts, encode):
    """Yield the expected (doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) rows."""
    alignments = {
        doc_id: reference_align(text, encode) for doc_id, text in texts.items()
    }
    counts = Counter(pair for _, links in alignments.values() for pair in set(links))
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    for doc_id, (groups, links) in alignments.items():
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        yield doc_id, *sizes, len(groups), len(links), serialized, n_best, sum(
            map(counts.get, links)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\r\tab.<s>\xa0▁中\U0001f33e\x00", max_size=25), min_size=1))
def test_per_word_piece_encoding_matches_full_text_encoding(texts):
    ids = load_piece_encoder(TOKENIZERS[1]).encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == PIECES.encode(texts, num_threads=1)


@pytest.mark.parametrize("irregular", [0, 0.01, 0.3, 1])
def test_find_inner_links_finds_every_overlap(irregular):
    boundary_types = np.random.default_rng(0).choice(
        3, 3000, p=[1 - irregular, *[irregular / 2] * 2]
    )
    a_ends, b_ends = (
        np.append(np.flatnonzero(boundary_types != excluded) + 1, 3001)
        for excluded in (1, 2)
    )
    a_starts = np.append(0, a_ends[:-1])
    b_starts = np.append(0, b_ends[:-1])
    overlap = (a_starts[:, None] < b_ends) & (b_starts < a_ends[:, None])
    expected = np.argwhere(overlap & (a_ends[:, None] != b_ends))
    assert sorted(find_inner_links(a_ends, b_ends).T.tolist()) == expected.tolist()


def test_long_aligned_run_needs_few_probes(monkeypatch):
    probes, original_probe = [], alignment._agreeing
    monkeypatch.setattr(alignment, "TOKENS_PER_LANE", 10**6)
    monkeypatch.setattr(
        alignment, "_agreeing", lambda *args: probes.append(1) or original_probe(*args)
    )
    a_ends = np.arange(2, 200_001, 2)
    assert find_inner_links(a_ends, np.insert(a_ends, 500, 1001)).tolist() == [
        [500],
        [500],
    ]
    assert len(probes) < 25


@pytest.mark.parametrize("max_sent_pairs", [10**6, 20])
def test_edge_cases_match_brute_force_for_any_broadcast_limit(
    docs, encode, max_sent_pairs
):
    special_texts = [
        "marked ▁ space",
        "<s> </s> <unk> <0x41>",
        " ",
        "\n",
        "ends in a space ",
    ]
    rows = corpora.edge_case_rows() + corpora.make_document_rows(special_texts, 100)
    counts_df = count_token_links(docs(rows), *TOKENIZERS)
    aligned_df = align_documents(
        docs(rows), *TOKENIZERS, counts_df, max_sent_pairs=max_sent_pairs
    )
    assert_rows_equal(aligned_df, brute_force(corpora.texts_by_doc_id(rows), encode))


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(docs):
    # The text is deliberately invalid UTF-8.
    invalid_df = docs([(1, "", "")]).withColumn(
        "text", F.unhex(F.lit("61FF62")).cast("string")
    )
    counts_df = count_token_links(invalid_df, *TOKENIZERS)
    assert counts_df.collect() == []
    assert_rows_equal(
        align_documents(invalid_df, *TOKENIZERS, counts_df), [(1, 0, 0, 0, 0, "", 0, 0)]
    )
    empty_df = docs([])
    assert (
        align_documents(
            empty_df, *TOKENIZERS, count_token_links(empty_df, *TOKENIZERS)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir, encode):
    table_dir = str(data_dir / "sf0.001")
    table = pq.read_table(f"{table_dir}/documents.parquet").to_pydict()
    texts = corpora.texts_by_doc_id(zip(table["doc_id"], table["text"]))
    expected = [
        (
            *leading_fields,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *leading_fields, groups, n_best, count_sum in brute_force(texts, encode)
    ]
    assert_rows_equal(queries.token_alignments(spark, table_dir), expected)
