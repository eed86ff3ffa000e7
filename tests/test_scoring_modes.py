"""Tests that the four scoring modes share one lookup and match classifying with each separately."""

from itertools import product

import pytest

from tests.comparing import assert_rows_equal
from tests.traffic import measure_shuffle_bytes, make_long_tailed_corpus
from wordvote.functions.text import TOKENIZERS
from wordvote.operators.classification import (
    UNSEEN_RULES,
    MultiRuleScorer,
    classify,
    naive_bayes,
)
from wordvote.operators.corpus import with_terms
from wordvote.operators.model import fit
from wordvote.operators.validation import compare_scoring_modes

EDGE_CASE_ROWS = [
    (None, "c1", "c1_1\nc1_2"),
    (-1, None, "any_1  new"),
    (-2, "c0", None),
    (-3, "", " "),
]


@pytest.mark.parametrize(
    ("n_classes", "budget"), [(3, 10**8), (3, 4_000), (70, 20_000)]
)
def test_multi_rule_scorer_matches_single_rule_scorers(
    table, broadcast_budget, n_classes, budget
):
    broadcast_budget(budget)
    model = fit(table(make_long_tailed_corpus(n_classes, 210, length=10)))
    corpus = make_long_tailed_corpus(n_classes, 200, seed=1, length=10) + EDGE_CASE_ROWS
    documents = with_terms(table(corpus + corpus[-9:]), "doc_id")

    def flatten_scores(scored_df, rule=None):
        return [
            (row.doc_id, rule or row.unseen, *pair)
            for row in scored_df.collect()
            for pair in zip(row.labels, row.scores, strict=True)
        ]

    per_rule_scores = (
        flatten_scores(naive_bayes(model, rule).score(documents), rule)
        for rule in UNSEEN_RULES
    )
    expected = [row for rows in per_rule_scores for row in rows]
    assert_rows_equal(
        flatten_scores(MultiRuleScorer.of(model).score(documents)), expected
    )


def test_counts_match_classify_for_edge_case_and_duplicate_rows(table):
    model = fit(table(make_long_tailed_corpus(3, 100, length=10)))
    rows = (
        make_long_tailed_corpus(3, 30, seed=1, length=10)
        + EDGE_CASE_ROWS
        + [(0, "c2", "c2_1\tc2_2")]
    )
    corpus = table(rows + rows[-9:])
    predictions_by_mode = {}
    for rule, tokenizer in product(UNSEEN_RULES, TOKENIZERS):
        predictions = classify(
            corpus, model, ["doc_id", "label"], unseen=rule, tokenizer=tokenizer
        )
        predictions_by_mode[rule, tokenizer] = {
            (r.doc_id, r.label): r.predicted for r in predictions.collect()
        }
    expected = [
        (
            *mode,
            sum(doc_id is not None for doc_id, _ in mode_predictions),
            sum(
                label == predicted for (_, label), predicted in mode_predictions.items()
            ),
            len(
                mode_predictions.items()
                - predictions_by_mode["laplace", "whitespace"].items()
            ),
        )
        for mode, mode_predictions in predictions_by_mode.items()
    ]
    assert_rows_equal(compare_scoring_modes(corpus, model), expected)


@pytest.mark.parametrize("other", ["x z", "x\ty"])
def test_duplicate_key_with_conflicting_text_raises(table, market_model, other):
    with pytest.raises(Exception, match="different texts share the key"):
        compare_scoring_modes(
            table([(1, "a", "x y"), (1, "a", other)]), market_model
        ).collect()


@pytest.mark.parametrize(("separator", "lookups"), [(" ", 1), ("\n", 2)])
def test_second_rule_needs_no_extra_lookup(
    spark, table, broadcast_budget, separator, lookups
):
    broadcast_budget(4_000)
    rows = make_long_tailed_corpus(5, 2000)
    model = fit(table(rows))
    corpus = table(
        [
            (doc_id, label, text.replace(" ", separator, 1))
            for doc_id, label, text in rows
        ]
    )
    single_mode_bytes = measure_shuffle_bytes(
        spark, lambda: classify(corpus, model, ["doc_id", "label"])
    )
    all_modes_bytes = measure_shuffle_bytes(
        spark, lambda: compare_scoring_modes(corpus, model)
    )
    assert all_modes_bytes < (lookups + 0.6) * single_mode_bytes
