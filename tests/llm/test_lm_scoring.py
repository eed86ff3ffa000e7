"""Tests for the attention language model and the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import corpora
from wordvote.llm import key_sums, lm_scoring, queries
from wordvote.llm.attention import (
    AttentionNetwork,
    NetworkShape,
    HuffmanTree,
    build_windows,
)
from wordvote.llm.encoding import get_tokenizer_path
from wordvote.llm.lm_scoring import (
    Settings,
    encode_subwords,
    score_subwords,
    train_language_model,
)
from wordvote.llm.unigrams import unigram_scores
from wordvote.ragged import Ragged

SMALL = NetworkShape(width=6, window=7, stride=3, fan_out=3)
END = 19
FAST_SETTINGS = Settings(
    first_shard_ids=6000, shard_ids=6000, batch_ids=1000, min_steps=150
)


@pytest.fixture
def network():
    """Return a network with random float64 weights for 20 token IDs with highly skewed counts."""
    tree = HuffmanTree.of(
        np.random.default_rng(0).lognormal(0, 2, END + 1), SMALL.fan_out
    )
    n_params = len(AttentionNetwork(SMALL, tree).state)
    return AttentionNetwork(
        SMALL, tree, np.random.default_rng(1).normal(0, 0.5, n_params)
    )


def windows(*sequences):
    return build_windows(Ragged.of(sequences, np.int64), SMALL, END, END + 1).values


def reference_log_prob(network, ids, start_id):
    """Compute a sequence's log probability token by token, without batching, masking or tiling."""
    shape = network.shape
    tree = network.tree
    weights = network.weights
    log_prob = 0.0
    for pos, target_id in enumerate(ids):
        context_length = shape.window - shape.stride + 1 + pos % shape.stride
        context = weights["embeddings"][
            ([start_id] * shape.window + ids[:pos])[-context_length:]
        ]
        position_bias = weights["distances"][:context_length, 0][::-1]
        exp_scores = np.exp(context @ (context[-1] @ weights["query"]) + position_bias)
        hidden = np.tanh(
            context[-1] + exp_scores / exp_scores.sum() @ context @ weights["value"]
        )
        reverse_rank = tree.n_ids - int(tree.ranks[target_id])
        for level in (level for level in tree.levels if len(level) >= reverse_rank):
            node, branch = divmod(level[-reverse_rank], shape.fan_out)
            logits = np.append(hidden[:-1], 1) @ weights["nodes"][node].reshape(
                shape.width, -1
            )
            log_prob += logits[branch] - np.logaddexp.reduce(logits)
    return log_prob


def reference_unigram_scores(texts, is_training):
    tokens_by_doc = {
        doc_id: [*corpora.words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for i, tokens in tokens_by_doc.items()
        if is_training(i)
        for token in tokens
    )
    n_training_tokens = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        probs = (
            (counts[token] + 1) / (n_training_tokens + len(counts) + 1)
            for token in tokens
        )
        score = math.fsum(map(math.log10, probs))
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), n_training_tokens, score


def test_windows_score_each_token_once_from_preceding_context(network):
    rng = random.Random(0)
    for length in (1, 2, 3, 4, 6, 50):
        ids = rng.choices(range(END + 1), k=length)
        log_probs = network.log_chances(windows(ids))
        assert np.count_nonzero(log_probs) == length
        assert log_probs.sum() == pytest.approx(
            reference_log_prob(network, ids, END), rel=1e-12
        )


@pytest.mark.parametrize("n_ids", [2, 16, 17, 500])
def test_untrained_network_predicts_unigram_distribution(n_ids):
    counts = np.random.default_rng(0).lognormal(0, 2, n_ids)
    shape = NetworkShape()
    untrained = AttentionNetwork.untrained(
        shape, HuffmanTree.of(counts, shape.fan_out), seed=0
    )
    single_token_windows = build_windows(
        Ragged(np.arange(n_ids), np.arange(n_ids + 1)), shape, 0, n_ids
    )
    probs = np.exp(untrained.log_chances(single_token_windows.values)[:, 0])
    assert probs == pytest.approx(counts / counts.sum(), rel=1e-4)


def test_gradients_match_finite_differences(network):
    batch = windows(random.Random(0).choices(range(END + 1), k=100), [3], [5, 5, 5, 5])
    for name, (rows, gradient) in network.gradients(batch).items():
        weights = network.weights[name]
        expected = np.zeros_like(network.weights[name])
        for index in np.ndindex(weights.shape):
            for step in (1e-5, -1e-5):
                weights[index] += step
                expected[index] -= network.log_chances(batch).sum() / step / 2
                weights[index] -= step
        assert gradient == pytest.approx(expected[rows], abs=1e-5), name
        assert not np.delete(expected, rows, axis=0).any()


def test_attention_learns_dependency_three_words_back(docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SHARDS_PER_SUM", 2)
    colours = "red green blue black".split()
    fruit = "apple pear plum fig".split()
    rng = random.Random(0)

    def make_text(shift):
        indices = rng.choices(range(4), k=12)
        return " ".join(
            f"{colours[i]} is the {fruit[(i + shift) % 4]} and" for i in indices
        )

    texts = [make_text(shift=0) for _ in range(520)] + [
        make_text(shift=1) for _ in range(20)
    ]
    corpus = encode_subwords(
        docs(corpora.make_document_rows(texts)), get_tokenizer_path()
    )
    train_corpus = corpus.where(F.col("doc_id") < 500)
    model = train_language_model(train_corpus, FAST_SETTINGS)
    assert model.n_learned == 500 * 61

    scores = dict(collect_sorted_rows(score_subwords(corpus, model), "doc_id", "score"))
    # Only the 12 colours and the end token are unpredictable, so the best score is about -8.7.
    assert min(scores[i] for i in range(500, 520)) > -11
    assert max(scores[i] for i in range(520, 540)) < -25
    repartitioned = lm_scoring.EncodedCorpus(
        train_corpus.rows.repartition(5), train_corpus.end_id
    )
    assert train_language_model(repartitioned, FAST_SETTINGS).state == pytest.approx(
        model.state, abs=1e-4
    )


def test_scores_edge_case_rows_without_truncation(docs, encode):
    corpus = encode_subwords(docs(corpora.edge_case_rows()), get_tokenizer_path())
    model = train_language_model(corpus, Settings(min_steps=1))
    network = AttentionNetwork(
        model.settings.shape, model.tree, model.state.astype(float)
    )
    scored = {row.doc_id: row for row in score_subwords(corpus, model).collect()}
    texts = corpora.texts_by_doc_id(corpora.edge_case_rows())
    assert scored.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = [
            *encode("".join(f" {word}" for word in corpora.words(text))).ids,
            model.end_id,
        ]
        assert (
            scored[doc_id].n_ids == len(ids)
            and -9 * len(ids) < scored[doc_id].score < 0
        )
        if len(ids) < 500:
            expected = reference_log_prob(network, ids, model.end_id) / math.log(10)
            assert scored[doc_id].score == pytest.approx(expected, rel=1e-4)


def test_empty_training_and_scoring_inputs(docs):
    docs_df = docs([(1, "one two", "")])
    corpus, empty_corpus = (
        encode_subwords(df, get_tokenizer_path()) for df in (docs_df, docs([]))
    )
    model = train_language_model(empty_corpus)
    assert_rows_equal(
        score_subwords(corpus, model), [(1, 3, -3 * math.log10(model.end_id + 1))], 1e-5
    )
    assert_rows_equal(
        unigram_scores(docs_df, F.lit(None).cast("boolean")), [(1, 3, 0, 0, 0.0)]
    )
    assert score_subwords(empty_corpus, model).collect() == []
    assert unigram_scores(docs([]), F.lit(True)).collect() == []


@pytest.mark.parametrize("budget", [10**8, 8])
def test_unigram_scores_match_reference_with_small_broadcast_vocabulary(
    docs, monkeypatch, broadcast_budget, budget
):
    broadcast_budget(budget)
    sizes = {
        "KEYS_PER_BUCKET": 300,
        "REQUESTS_PER_TILE": 9000,
        "REQUESTS_PER_SLICE": 90_000,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(key_sums, name, size)
    rows = corpora.edge_case_rows() + corpora.make_document_rows(
        (corpora.random_text(50, i) for i in range(40)), 100
    )
    scores_df = unigram_scores(docs(rows), F.col("doc_id") % 2 == 0, max_sent_words=12)
    assert_rows_equal(
        scores_df,
        reference_unigram_scores(corpora.texts_by_doc_id(rows), lambda i: i % 2 == 0),
    )


def test_query_holds_out_one_seventh_of_documents(spark, data_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    table_dir = str(data_dir / "sf0.001")
    table = pq.read_table(f"{table_dir}/documents.parquet").to_pydict()
    texts = corpora.texts_by_doc_id(zip(table["doc_id"], table["text"]))
    scored = queries.language_model_scores(spark, table_dir).collect()
    expected = [
        (i, not is_training(i), *rest)
        for i, *rest in reference_unigram_scores(texts, is_training)
    ]
    assert_rows_equal([row[:6] for row in scored], expected)
    held_out = [row for row in scored if row.held_out]
    bits_per_token = (
        sum(row.score for row in held_out)
        / sum(row.n_ids for row in held_out)
        / math.log10(0.5)
    )
    # Token frequencies alone would give eight bits per token.
    assert 4 < bits_per_token < 6.5
