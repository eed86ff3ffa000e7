"""Tests that leave-one-out validation needs a single term lookup, regardless of model size."""

import pytest

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.traffic import measure_shuffle_bytes, make_long_tailed_corpus
from wordvote.operators.classification import classify
from wordvote.operators.model import fit
from wordvote.operators.validation import leave_one_out


@pytest.mark.parametrize(
    ("n_classes", "budget"), [(3, 10**8), (3, 4_000), (70, 20_000)]
)
def test_predictions_match_retraining_without_each_document(
    table, broadcast_budget, n_classes, budget
):
    broadcast_budget(budget)
    edge_case_rows = [
        (-1, None, "any_1"),
        (-2, "bare", None),
        (-3, "", " "),
        (-4, "z", "mine mine any_1"),
    ]
    corpus = make_long_tailed_corpus(n_classes, 210, length=6) + edge_case_rows
    expected = []
    for doc_id, label, text in corpus:
        predicted, _ = brute_force.predict(
            brute_force.train(r for r in corpus if r[0] != doc_id), text
        )
        expected += (
            [] if label is None else [(doc_id, label, predicted, predicted != label)]
        )
    assert_rows_equal(leave_one_out(table(corpus)), expected)


@pytest.mark.parametrize("budget", [0, 10**8])
def test_duplicate_ids_are_adjusted_together_and_null_ids_are_not(
    table, broadcast_budget, budget
):
    broadcast_budget(budget)
    unique_rows = [
        (1, "a", "x x x y"),
        (2, "b", "y y y x"),
        (3, "a", "x x"),
        (4, "b", "y y"),
    ]
    duplicate_rows = [(5, "a", "x y y")] * 2
    relabelled_rows = [(6, "a", "y y"), (6, "b", "y y")]
    predictions = leave_one_out(
        table(unique_rows + duplicate_rows + relabelled_rows + [(None, "a", "x x")])
    )
    expected = [
        (1, "a", "a"),
        (2, "b", "a"),
        (3, "a", "a"),
        (4, "b", "b"),
        (5, "a", "a"),
    ]
    expected += [(6, "a", "a"), (6, "b", "b"), (None, "a", "b")]
    assert_rows_equal(predictions.select("doc_id", "label", "predicted"), expected)
    with pytest.raises(Exception, match="different texts share the key"):
        leave_one_out(table([*unique_rows, (1, "a", "y")])).collect()


def test_shuffle_size_is_comparable_to_classification(spark, table, broadcast_budget):
    broadcast_budget(4_000)
    corpus = table(make_long_tailed_corpus(5, 3000))
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: classify(corpus, fit(corpus), ["doc_id", "label"])
    )
    assert (
        measure_shuffle_bytes(spark, lambda: leave_one_out(corpus))
        < 1.3 * baseline_bytes
    )
