"""Tests for paragraph and passage deduplication."""

import random
import re

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, random_text
from wordvote.llm import queries
from wordvote.llm.passage_dedup import (
    Settings,
    minhash_band_keys,
    remove_duplicate_passages,
    tune_bands,
)
from wordvote.llm.words import shingle_sets


def brute_force(rows, settings=Settings()):
    """Deduplicate each text by exhaustively comparing all paragraphs and word n-grams."""
    texts = corpora.texts_by_doc_id(rows)
    paragraphs = {}
    first_seen = {}
    removed = set()
    for doc_id, text in texts.items():
        offset = 0
        for line in map(corpora.words, text.split("\n")):
            if len(line) >= settings.paragraph_words:
                paragraphs[doc_id, offset, offset + len(line)] = corpora.shingle_set(
                    line
                )
            offset += len(line)
    clusters = corpora.components(paragraphs, corpora.similar_pairs(paragraphs))
    for (doc_id, start, stop), (canonical_doc_id, *_) in clusters.items():
        removed.update(
            (doc_id, pos) for pos in range(start, stop) if canonical_doc_id < doc_id
        )

    removed_by_paragraph = set(removed)
    ngram_size = settings.passage_words
    for doc_id, words in zip(texts, map(corpora.words, texts.values())):
        for offset in range(len(words) - ngram_size + 1):
            span = range(offset, offset + ngram_size)
            already_removed = all((doc_id, pos) in removed_by_paragraph for pos in span)
            ngram_hash = hash(tuple(words[offset : offset + ngram_size]))
            if (
                not already_removed
                and first_seen.setdefault(ngram_hash, doc_id) < doc_id
            ):
                removed.update((doc_id, pos) for pos in span)

    def get_remaining_text(doc_id):
        leading_whitespace, *parts = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", texts[doc_id]
        )
        return leading_whitespace + "".join(
            part for pos, part in enumerate(parts) if (doc_id, pos) not in removed
        )

    return [(doc_id, get_remaining_text(doc_id)) for doc_id in texts]


def make_repeated_passage_corpus() -> list[tuple]:
    rng = random.Random(0)

    def make_document(i):
        shared_passage = rng.choice(
            [
                f"\n{replace_random_words(random_text(45, 'hot'), rng.randint(0, 1), i)}\n",
                f"\n{replace_random_words(random_text(150, i % 4), rng.randint(0, 4), i)}\n",
                f" {random_text(50, 'just long enough')} ",
                f" a{i} {random_text(49, 'one word short')} z{i} ",
                f" {random_text(30, 'two')}\n{random_text(30, 'lines').upper()} ",
                f"\n{random_text(12, 'footer')}\n",
            ]
        )
        return (
            random_text(rng.choice([0, 70]), (i, 1))
            + shared_passage
            + random_text(rng.choice([0, 70]), (i, 2))
        )

    self_repeating_text = "\n".join([random_text(60, "within one document")] * 3)
    return corpora.make_document_rows(
        [*map(make_document, range(120)), self_repeating_text], first_id=100
    )


def test_matches_brute_force_on_edge_cases_and_injected_duplicates(docs):
    rows = corpora.edge_case_rows() + make_repeated_passage_corpus()
    texts = corpora.texts_by_doc_id(rows)
    result = remove_duplicate_passages(docs(rows)).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in result], brute_force(rows))
    assert 50 < sum(row.n_removed > 0 for row in result) < 100
    for row in result:
        content = bytearray(texts[row.doc_id].encode())
        assert len(content) - row.removed_bytes == len(row.text.encode())
        for start, end in reversed(row.removed):
            del content[start:end]
        assert content.decode() == row.text and len(row.removed) == row.n_removed


def test_matches_brute_force_with_small_groups_and_broadcast_budget(
    docs, broadcast_budget
):
    broadcast_budget(500)
    settings = Settings(paragraph_words=10, passage_words=33, group_size=3)
    result_df = remove_duplicate_passages(
        docs(make_repeated_passage_corpus()), settings
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        brute_force(make_repeated_passage_corpus(), settings),
    )


def test_deduplicates_variants_connected_only_through_later_hub(docs):
    hubs = [random_text(49, ("hub", i)).split(" ") for i in range(6)]
    variants = [
        [*hub[:pos], f"edit{pos}", *hub[pos + 1 :]]
        for hub in hubs
        for pos in range(4, 45)
    ]
    random.Random(0).shuffle(variants)
    rows = corpora.make_document_rows(map(" ".join, variants + hubs))
    expected = brute_force(rows)
    assert sum(bool(text) for _, text in expected) == len(hubs)
    result_df = remove_duplicate_passages(docs(rows), Settings(group_size=4))
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_empty_input(docs):
    assert remove_duplicate_passages(docs([])).collect() == []


@pytest.mark.parametrize(("recall", "shape"), [(0.9, (8, 6)), (0.999, (14, 4))])
def test_lsh_bands_meet_recall_target_at_similarity_threshold(recall, shape):
    assert tune_bands(0.8, recall, 64) == shape
    word_lists = [[f"{pair}-{word}" for word in range(54)] for pair in range(4000)]
    band_keys = [
        minhash_band_keys(
            shingle_sets(pa.array(" ".join(words[:n]) for words in word_lists), 5),
            *shape,
        ).values
        for n in (54, 44)
    ]
    observed_recall = (
        (band_keys[0] == band_keys[1]).reshape(len(word_lists), -1).any(axis=1).mean()
    )
    assert (
        observed_recall >= recall - 3 * (recall * (1 - recall) / len(word_lists)) ** 0.5
    )
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, recall, 4)


def test_query_matches_brute_force(spark, data_dir):
    table_dir = str(data_dir / "sf0.001")
    result = queries.without_repeated_passages(spark, table_dir).collect()
    expected = brute_force(queries.read_documents(spark, table_dir).collect())
    assert_rows_equal([(row.doc_id, row.text) for row in result], expected)
    assert any(row.n_removed for row in result)
