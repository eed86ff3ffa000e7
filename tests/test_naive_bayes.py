"""Tests for Naive Bayes training and scoring against hand-computed probabilities."""

from math import log

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

import wordvote
from tests import brute_force, samples
from tests.comparing import (
    assert_model_matches_corpus,
    assert_rows_equal,
    collect_sorted_rows,
)
from wordvote.operators.classification import classify_by_name
from wordvote.operators.corpus import corpus_from_files, with_terms
from wordvote.operators.model import add_counts, count_terms
from wordvote.sources.tables import Tables

NAMED_DOCUMENTS_SCHEMA = "label string, doc_name string, text string"

# Expected (farm, fuel) joint probabilities for each test document.
LAPLACE_EXPECTED = [
    (36 / 847, 4 / 1183),
    (6 / 9317, 300 / 15379),
    (6 / 77, 12 / 91),
    (3 / 77, 4 / 91),
    (3 / 77, 4 / 91),
    (3 / 7, 4 / 7),
]
INVERTED_EXPECTED = [
    (36 / 847, 676 / 7),
    (66 / 7, 300 / 15379),
    (6 / 77, 12 / 91),
    (33 / 7, 52 / 7),
    (33 / 7, 52 / 7),
    (3 / 7, 4 / 7),
]


def test_counts_and_statistics(market_model):
    assert_model_matches_corpus(market_model, samples.MARKET_TRAINING)
    assert market_model.stats == {"total_tokens": 14, "vocab_size": 5}


def test_priors_are_token_proportions(market_model):
    priors = wordvote.class_priors(market_model.class_totals)
    assert_rows_equal(priors, [("farm", 6, 3 / 7), ("fuel", 8, 4 / 7)])


def test_likelihoods_and_unseen_weights(market_model):
    farm_rows = [
        ("farm", "wheat", 4 / 11),
        ("farm", "corn", 3 / 11),
        ("farm", "price", 2 / 11),
    ]
    fuel_rows = [
        ("fuel", "oil", 5 / 13),
        ("fuel", "gas", 3 / 13),
        ("fuel", "price", 3 / 13),
    ]
    assert_rows_equal(
        wordvote.term_likelihoods(market_model).drop("n"), farm_rows + fuel_rows
    )
    assert_rows_equal(
        wordvote.unseen_weights(market_model),
        [("farm", 1 / 11, 11.0), ("fuel", 1 / 13, 13.0)],
    )


def test_probabilities_sum_to_one_on_edge_case_text(spark, odd_dir):
    model = wordvote.fit(Tables(spark, odd_dir)["train_docs"])
    assert sum(
        row.prior for row in wordvote.class_priors(model.class_totals).collect()
    ) == pytest.approx(1)
    seen_df = (
        wordvote.term_likelihoods(model)
        .groupBy("label")
        .agg(F.sum("prob"), F.count("*"))
    )
    for _, seen_prob, n_seen, unseen_prob, _ in seen_df.join(
        wordvote.unseen_weights(model), "label"
    ).collect():
        assert seen_prob + (
            model.stats["vocab_size"] - n_seen
        ) * unseen_prob == pytest.approx(1)


def test_term_counts_are_additive_across_splits(spark, odd_dir):
    corpus = Tables(spark, odd_dir)["train_docs"]
    splits = (
        corpus.where(F.pmod("doc_id", F.lit(3)) == i).repartition(i + 1)
        for i in range(3)
    )
    assert collect_sorted_rows(
        add_counts(*map(count_terms, splits))
    ) == collect_sorted_rows(count_terms(corpus))


def test_tokenizers_agree_on_cleaned_text(spark, odd_dir):
    files_df = Tables(spark, odd_dir)["corpus_files"]
    cleaned_df = wordvote.keep_word_lines(corpus_from_files(files_df)).where(
        "text != ''"
    )
    assert collect_sorted_rows(
        wordvote.space_tokens(cleaned_df)
    ) == collect_sorted_rows(wordvote.whitespace_tokens(cleaned_df))


def test_likelihoods_match_spark_ml(table, market_model):
    documents = with_terms(table(samples.MARKET_TRAINING), "label")
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(documents)
    features_df = vectorizer.transform(documents).withColumn(
        "label", (F.col("label") == "fuel").cast("int")
    )
    theta = NaiveBayes(smoothing=1.0).fit(features_df).theta.toArray()
    for label, term, _, prob in wordvote.term_likelihoods(market_model).collect():
        assert theta[
            int(label == "fuel"), vectorizer.vocabulary.index(term)
        ] == pytest.approx(log(prob))


@pytest.mark.parametrize("tokenizer", ["whitespace", "space"])
@pytest.mark.parametrize(
    ("unseen", "fractions"),
    [("laplace", LAPLACE_EXPECTED), ("inverted", INVERTED_EXPECTED)],
)
def test_scores(table, market_model, unseen, fractions, tokenizer):
    if tokenizer == "space":
        # This tokenizer turns the empty document into one unknown token, like the fourth document.
        fractions = [*fractions[:5], fractions[3]]
    expected = [
        (doc_id, label, log(fraction))
        for doc_id, pair in enumerate(fractions, start=1)
        for label, fraction in zip(("farm", "fuel"), pair)
    ]
    corpus = table(samples.MARKET_TEST)
    assert_rows_equal(
        wordvote.score_documents(
            corpus, market_model, unseen=unseen, tokenizer=tokenizer
        ),
        expected,
    )


def test_predictions_include_margin_and_confidence(table, market_model):
    expected = [
        (
            doc_id,
            "farm" if a > b else "fuel",
            log(max(a, b)),
            abs(log(a / b)),
            max(a, b) / (a + b),
        )
        for doc_id, (a, b) in enumerate(LAPLACE_EXPECTED, start=1)
    ]
    assert_rows_equal(
        wordvote.classify(table(samples.MARKET_TEST), market_model), expected
    )


def test_ties_break_by_bytewise_smallest_label(table):
    # Java compares strings as UTF-16, which would sort the second label first.
    model = wordvote.fit(table([(1, "\uff5e", "x"), (2, "\U0001f33e", "y")]))
    scores = wordvote.score_documents(table([(1, None, "x y")]), model)
    assert_rows_equal(wordvote.best_class(scores), [(1, "\uff5e", log(1 / 9))])


def test_same_name_records_are_scored_separately_and_best_is_kept(table, market_model):
    conflicting_rows = [("farm", "x", "wheat corn"), ("fuel", "x", "price")]
    duplicate_rows = [("farm", "y", "wheat corn")] * 3 + [("farm", "z", "")] * 2
    expected = [
        ("x", "fuel", log(12 / 91)),
        ("y", "farm", log(36 / 847)),
        ("z", "fuel", log(4 / 7)),
    ]
    assert_rows_equal(
        classify_by_name(
            table(conflicting_rows + duplicate_rows, NAMED_DOCUMENTS_SCHEMA),
            market_model,
        ),
        expected,
    )


def test_fit_ignores_unlabelled_and_empty_documents(table):
    ignored_rows = [(5, "void", ""), (6, "void", None), (7, None, "zinc zinc")]
    assert_model_matches_corpus(
        wordvote.fit(table(samples.MARKET_TRAINING + ignored_rows)),
        samples.MARKET_TRAINING,
    )


def test_empty_model_returns_no_predictions(table):
    model = wordvote.fit(table([]))
    corpus = table(samples.MARKET_TEST[:2])
    assert model.stats == {"total_tokens": 0, "vocab_size": 0}
    assert wordvote.classify(corpus, model).isEmpty()
    unscored_df = wordvote.classify(corpus, model, keep_unscored=True)
    assert collect_sorted_rows(unscored_df, "doc_id", "predicted", "confidence") == [
        (1, None, None),
        (2, None, None),
    ]


def test_long_document_is_scored_without_truncation(table, market_model):
    text = "wheat " * 100_000 + "oil " * 100_001
    predictions = wordvote.classify(table([(1, None, text)]), market_model)
    expected = brute_force.predict(brute_force.train(samples.MARKET_TRAINING), text)
    assert_rows_equal(predictions.select("predicted", "score"), [expected])


@pytest.mark.parametrize("option", ["unseen", "tokenizer"])
def test_invalid_option_values_are_rejected(table, market_model, option):
    with pytest.raises(ValueError, match=option):
        wordvote.classify(table([]), market_model, **{option: "other"})
