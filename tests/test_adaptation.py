"""Tests for sharded expectation-maximisation (EM): correctness and shuffle size per iteration."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.traffic import measure_bytes_written, make_long_tailed_corpus
from wordvote.operators import shards
from wordvote.operators.adaptation import em_with_unlabelled
from wordvote.operators.model import fit


def reference_adaptation(training, unlabelled, iterations):
    """Run EM token by token in plain Python and return (doc_id, predicted, score, confidence) rows."""
    counts = labelled_counts = brute_force.train(training)
    vocab_size = len(
        {t for *_, text in training + unlabelled for t in brute_force.tokens(text)}
    )
    for _ in range(iterations + 1):
        class_totals = {label: counts[label].total() for label in sorted(counts)}
        rows = []
        expected_counts = {
            label: Counter(labelled_counts[label]) for label in class_totals
        }
        for doc_id, _, text in unlabelled:
            tokens = brute_force.tokens(text)
            scores = {
                label: math.log(n_tokens / sum(class_totals.values()))
                + sum(
                    math.log((counts[label][t] + 1) / (n_tokens + vocab_size))
                    for t in tokens
                )
                for label, n_tokens in class_totals.items()
            }
            max_score = max(scores.values())
            normalizer = sum(math.exp(score - max_score) for score in scores.values())
            predicted = min(
                label for label in scores if max_score - scores[label] <= 1e-9
            )
            rows.append((doc_id, predicted, max_score, 1 / normalizer))
            for label, score in scores.items():
                for token in tokens:
                    expected_counts[label][token] += (
                        math.exp(score - max_score) / normalizer
                    )
        counts = expected_counts
    return rows


def test_matches_reference_with_multiple_shards_and_hash_collisions(table, monkeypatch):
    xxhash64 = F.xxhash64
    # Force all terms to collide under the first salt.
    monkeypatch.setattr(
        F, "xxhash64", lambda salt, term: xxhash64(F.when(salt > 0, term))
    )
    monkeypatch.setattr(shards, "n_parts", lambda *_: 3)
    training = make_long_tailed_corpus(4, 30, length=8)
    edge_cases = [
        (-1, None, None),
        (2**62 + 1, None, "new new"),
        (None, None, "c1_1 new"),
    ]
    unlabelled = make_long_tailed_corpus(4, 60, seed=1, length=4) + edge_cases
    result_df = em_with_unlabelled(fit(table(training)), table(unlabelled), 3).drop(
        "margin"
    )
    assert_rows_equal(result_df, reference_adaptation(training, unlabelled, 3))


def test_iteration_shuffles_less_than_dense_term_class_matrix(spark, table):
    n_classes = 30
    unlabelled = make_long_tailed_corpus(n_classes, 600, seed=1)
    model = fit(table(make_long_tailed_corpus(n_classes, 600)))
    unlabelled_df = table(unlabelled)
    one_iter_bytes, two_iter_bytes = (
        measure_bytes_written(
            spark, lambda n=n: em_with_unlabelled(model, unlabelled_df, n)
        )
        for n in (1, 2)
    )
    n_terms = len(
        {term for *_, text in unlabelled for term in brute_force.tokens(text)}
    )
    assert two_iter_bytes - one_iter_bytes < 8 * n_terms * n_classes
