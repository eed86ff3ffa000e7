"""Tests that logistic regression fits rare-term weights without shuffling them every iteration."""

import pytest

from tests.comparing import assert_rows_equal
from tests.traffic import make_long_tailed_corpus
from wordvote.operators import logistic, shards
from wordvote.operators.logistic import classify_logistic


@pytest.fixture
def few_common_terms(monkeypatch):
    def set_limit(count):
        monkeypatch.setattr(logistic, "COMMON_TERMS", count, raising=False)
        monkeypatch.setattr(shards, "n_parts", lambda *_: 3)

    return set_limit


def test_terms_and_state_are_shuffled_in_few_iterations(
    table, few_common_terms, monkeypatch
):
    step_calls = []
    original_step = shards.ShardedMatrix.step
    monkeypatch.setattr(
        shards.ShardedMatrix,
        "step",
        lambda *args: step_calls.append(1) or original_step(*args),
    )
    few_common_terms(500)
    corpus = table(make_long_tailed_corpus(4, 6000))
    assert classify_logistic(corpus, corpus.where("doc_id < 10")).count() == 10
    assert 2 <= len(step_calls) <= 4


def test_weights_match_whether_terms_are_rare_or_common(table, few_common_terms):
    train_df = table(make_long_tailed_corpus(3, 150, length=15))
    edge_case_rows = [
        (None, None, "c1_3 c1_4 unknown"),
        (-1, None, None),
        *[(2**62 + 1, None, "c2_5")] * 2,
    ]
    test_df = table(make_long_tailed_corpus(3, 30, seed=1, length=5) + edge_case_rows)

    def fit_and_predict():
        return classify_logistic(train_df, test_df, 2e-3, 0.005).select(
            "doc_id", "confidence"
        )

    all_common_predictions = fit_and_predict().collect()
    assert len(all_common_predictions) == 33 and {None, 2**62 + 1} < {
        row.doc_id for row in all_common_predictions
    }
    few_common_terms(8)
    assert_rows_equal(fit_and_predict(), all_common_predictions, tolerance=0.01)
