"""Tests that the learning curve scores documents without replicating them per training size."""

import pytest

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.traffic import measure_bytes_written, make_long_tailed_corpus
from wordvote.operators import shards
from wordvote.operators.validation import learning_curve


def test_documents_are_not_replicated_per_training_size(spark, table, broadcast_budget):
    broadcast_budget(20_000)
    train_df = table(make_long_tailed_corpus(3, 100))
    test_df = table(make_long_tailed_corpus(3, 5000, seed=1))
    single_size_bytes, multi_size_bytes = (
        measure_bytes_written(
            spark, lambda percents=percents: learning_curve(train_df, test_df, percents)
        )
        for percents in ([100], [20, 40, 60, 80, 100])
    )
    assert multi_size_bytes < 1.3 * single_size_bytes


def test_edge_case_documents_across_multiple_shards(table, monkeypatch):
    monkeypatch.setattr(shards, "n_parts", lambda *_: 3)
    train_rows = make_long_tailed_corpus(5, 100, length=5)
    edge_case_rows = [(None, "c1", "c1_1"), (0, "untrained", "new"), (-1, "c0", None)]
    test_rows = make_long_tailed_corpus(5, 60, seed=1, length=3) + edge_case_rows

    def count_correct(percent):
        model = brute_force.train(train_rows[:percent])
        return percent and sum(
            brute_force.predict(model, text)[0] == label for _, label, text in test_rows
        )

    curve = learning_curve(
        table(train_rows), table(test_rows + test_rows[:5]), [0, 3, 100]
    )
    expected = [
        (percent, len(test_rows), count_correct(percent)) for percent in (0, 3, 100)
    ]
    assert_rows_equal(curve.select("train_percent", "n_docs", "n_right"), expected)
    with pytest.raises(Exception, match="different texts share the key"):
        learning_curve(
            table(train_rows), table([(1, "c0", "a"), (1, "c0", "b")])
        ).collect()
