"""Test the executor-side NumPy code against pure Python and the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from wordvote.llm import dac, encoding
from wordvote.llm.components import find_component_roots
from wordvote.llm.encoding import Encoder, load_encoder, get_tokenizer_path
from wordvote.llm.words import shingle_sets
from wordvote.ragged import Ragged
from wordvote.tasks import split_batches

EDGE_CASE_CHARS = [*"aAb's1. \n\t\r\v\x00\x1c\x85\xa0 ᠎   　\xe9\xe0\U0001f33e"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_CHARS, " ", " ", "longerthan8", "<|endoftext|>"])
    ).map("".join),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(deadline=None, derandomize=True, max_examples=300)


def as_lists(rows: Ragged) -> list[list]:
    return [rows[row].tolist() for row in range(len(rows))]


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = list(map(set, as_lists(shingle_sets(pa.array(["x", *texts])[1:], width))))
    unhashed = [corpora.shingle_set(corpora.words(text), width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@hypothesis_settings
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_ids_and_spans(encode, texts):
    encoder = load_encoder(get_tokenizer_path())
    expected = list(map(encode, texts))
    assert as_lists(encoder.encode(pa.array(texts))) == [
        encoded.ids for encoded in expected
    ]
    starts, ends = map(as_lists, encoder.spans(pa.array(texts)))
    assert [list(zip(*pair)) for pair in zip(starts, ends)] == [
        encoded.offsets for encoded in expected
    ]


def test_word_cache_resets_when_full(encode, monkeypatch):
    for name, size in (("_SLOT_BITS", 4), ("_MAX_WORDS", 120), ("_MAX_IDS", 700)):
        monkeypatch.setattr(encoding, name, size)
    encoder = Encoder(get_tokenizer_path())
    for text in [
        corpora.random_text(n_words, n_words) for n_words in (40, 41, 42, 43, 500, 44)
    ]:
        assert as_lists(encoder.encode(pa.array([text]))) == [encode(text).ids]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Hello  big\nWorld!", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert as_lists(Encoder(path).encode(pa.array(texts))) == [
        encoded.ids for encoded in expected
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_dac_round_trip(numbers):
    reader = dac.Reader(
        pa.BufferReader(b"".join(dac.encode(np.array(numbers, "<u4")))).read_at
    )
    assert reader.between(0, len(numbers)).tolist() == numbers
    assert [reader[index] for index in range(len(numbers))] == numbers
    with pytest.raises(IndexError):
        reader[len(numbers)]


@pytest.mark.parametrize("count", [dac.RANK_BLOCK_BITS * 300, 200_001])
def test_dac_random_access_needs_few_small_reads(count):
    numbers = (np.random.default_rng(0).zipf(1.3, count) % 50_000).astype("<u4")
    encoded = b"".join(dac.encode(numbers))
    read_sizes = []
    assert len(encoded) < 1.2 * count and len(dac.find_optimal_levels(numbers)) > 2

    def read(n_bytes, offset):
        read_sizes.append(n_bytes)
        return encoded[offset : offset + n_bytes]

    reader = dac.Reader(read)
    for index in (0, 511, 512, 513, 70_000, int(numbers.argmax()), count - 1):
        read_sizes.clear()
        assert reader[index] == numbers[index]
        assert max(read_sizes) <= 64 and len(read_sizes) <= 4 * len(
            dac.find_optimal_levels(numbers)
        )
    assert np.array_equal(reader.between(777, 99_999), numbers[777:99_999])


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_in_memory_connected_components_match_reference(edges):
    roots = find_component_roots(30, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == corpora.components(range(30), edges)


def test_split_batches_preserves_all_rows_intact():
    texts = ["a" * length for length in (0, 4, 4, 30, 0, 0, 9, 1, 1)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches(iter(batches), n_bytes=10)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)
