"""Brute-force checks for results with no SQL equivalent: sketches, fits, bootstrap and clustering."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from tests import brute_force, samples
from tests.comparing import assert_rows_equal, collect_sorted_rows
from wordvote.operators import discovery, shards, sketches
from wordvote.operators.calibration import fit_temperature
from wordvote.operators.discovery import discover_classes
from wordvote.operators.evaluation import bootstrap_macro_f1
from wordvote.operators.logistic import classify_logistic
from wordvote.plans import corpora, incoming, quality
from wordvote.plans.predictions import logistic_baseline

SCORES_SCHEMA = "label string, labels array<string>, scores array<double>"


@pytest.fixture(scope="module")
def table_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def stored_rows(table_dir):
    def read_rows(name):
        rows = pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_rows


@pytest.fixture(scope="module")
def exact_model(stored_rows):
    return brute_force.train(stored_rows("train_docs"))


def test_approx_vocabulary_sizes_are_within_tolerance(
    spark, table, table_dir, exact_model
):
    exact = {("class", label): counts for label, counts in exact_model.items()}
    exact["all", None] = sum(exact_model.values(), Counter())
    estimates = corpora.approx_vocabulary_sizes(spark, table_dir).collect()
    assert_rows_equal(
        (row[:3] for row in estimates), [(*key, n.total()) for key, n in exact.items()]
    )
    for scope, label, _, approx_terms in estimates:
        assert approx_terms == pytest.approx(len(exact[scope, label]), rel=0.05, abs=2)
    assert collect_sorted_rows(
        sketches.approx_vocabulary_sizes(table([(1, "a", " ")]))
    ) == [("all", None, 0, 0)]


def assert_frequent_terms(actual_df, model):
    estimates = {
        (label, term): (n, n_tokens) for label, term, n, n_tokens in actual_df.collect()
    }
    assert len(estimates) == actual_df.count()
    for label, counts in model.items():
        n_tokens = counts.total()
        assert all(
            (label, term) in estimates
            for term, n in counts.items()
            if n >= 0.005 * n_tokens
        )
    for (label, term), (approx_n, n_tokens) in estimates.items():
        assert n_tokens == model[label].total()
        assert model[label][term] >= 0.004 * n_tokens
        assert abs(approx_n - model[label][term]) <= 0.001 * n_tokens


def test_frequent_terms_are_within_error_bounds(spark, table_dir, exact_model):
    assert_frequent_terms(corpora.approx_frequent_terms(spark, table_dir), exact_model)


@pytest.mark.parametrize("partitions_per_shard", [1, 500])
def test_frequent_term_bounds_hold_when_sketches_overflow(
    table, monkeypatch, partitions_per_shard
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_SHARD", partitions_per_shard)
    # Each text has 1,000 tokens. Overall, "spread" makes up exactly 0.5% and "below" just under 0.4%.
    rows = [
        (
            i,
            "a",
            " ".join(injected + [f"w{i}x{j}" for j in range(1000 - len(injected))]),
        )
        for i in range(400)
        for injected in [
            ["spread"] * 5 + ["below"] * (4 if i else 3) + ["early"] * (700 * (i < 3))
        ]
    ] + [(400, "b", None), (401, None, "x"), (402, "", "only")]
    assert_frequent_terms(
        sketches.approx_frequent_terms(table(rows)), brute_force.train(rows)
    )


def test_margin_quantiles_are_within_one_percent_rank_error(
    spark, table_dir, stored_rows, exact_model
):
    margins = {}
    for text in {row[0]: row[-1] for row in stored_rows("incoming_docs")}.values():
        scores = brute_force.scores(exact_model, text)
        second_best, best = sorted(scores.values())[-2:]
        margins.setdefault(max(scores, key=scores.get), []).append(best - second_best)
    rows = incoming.approx_margin_quantiles(spark, table_dir).collect()
    assert_rows_equal(
        (row[:2] for row in rows),
        [(label, len(values)) for label, values in margins.items()],
    )
    for label, n_docs, *estimates in rows:
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            low, high = (
                sorted(margins[label])[math.ceil(p * n_docs) - 1]
                for p in (q - 0.01, q + 0.01)
            )
            assert low - 1e-6 <= estimate <= high + 1e-6


def test_fitted_temperature_minimizes_log_loss(
    spark, table_dir, stored_rows, exact_model
):
    test = [
        (label, text)
        for _, label, text in stored_rows("test_docs")
        if label in exact_model
    ]
    scores = np.array(
        [list(brute_force.scores(exact_model, text).values()) for _, text in test]
    )
    label_scores = scores[
        range(len(test)), [sorted(exact_model).index(label) for label, _ in test]
    ]

    def loss(temperature):
        return np.mean(
            np.logaddexp.reduce(scores / temperature, axis=1)
            - label_scores / temperature
        )

    fitted = quality.fit_temperature(spark, table_dir).first()
    assert_rows_equal(
        [fitted], [(len(test), fitted.temperature, loss(1), loss(fitted.temperature))]
    )
    assert loss(fitted.temperature) < min(
        loss(fitted.temperature * factor) for factor in (0.9999, 1.0001)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("a", ["a", "b"], [-1.0, -61.0])], (1, 1.0, math.exp(-60), math.exp(-60))),
        ([("b", ["a", "b"], [0.0, -5e6])], (1, 1000.0, 5e6, 5e3)),
        ([("b", ["a", "b"], [-3.0, -3.0])], (1, 1.0, math.log(2), math.log(2))),
        (
            [("other", ["a"], [-3.0]), (None, ["a"], [-3.0]), ("a", [], [])],
            (0, None, None, None),
        ),
    ],
)
def test_fit_temperature_boundary_cases(table, rows, expected):
    assert_rows_equal(fit_temperature(table(rows, SCORES_SCHEMA)), [expected])


def test_bootstrap_interval_matches_row_level_resampling(table):
    pairs = (
        [("a", "a")] * 40
        + [("a", "b")] * 9
        + [("b", "b")] * 14
        + [("c", "a"), ("b", None)]
    )

    def macro_f1(weights):
        f1_scores = []
        for label in "abc":
            actual, predicted = (
                np.array([pair[i] == label for pair in pairs]) for i in (0, 1)
            )
            if weights @ actual + weights @ predicted:
                f1_scores.append(
                    2
                    * (weights @ (actual & predicted))
                    / (weights @ actual + weights @ predicted)
                )
        return np.mean(f1_scores)

    predictions_df = table([*pairs, (None, "a")], "label string, predicted string")
    interval = bootstrap_macro_f1(predictions_df).first()
    resampled = [
        macro_f1(w) for w in np.random.default_rng(1).poisson(1, (5000, len(pairs)))
    ]
    bounds = np.percentile(resampled, [0.5, 5, 95, 99.5])
    assert_rows_equal([interval[:2]], [(len(pairs), macro_f1(np.ones(len(pairs))))])
    assert (
        bounds[0] <= interval.low <= bounds[1]
        and bounds[2] <= interval.high <= bounds[3]
    )
    assert bootstrap_macro_f1(predictions_df.repartition(5)).first() == interval
    assert collect_sorted_rows(bootstrap_macro_f1(predictions_df.limit(0))) == [
        (0, None, None, None)
    ]


def test_logistic_fit_matches_spark_ml(spark, table):
    topics, penalty = ["bank", "farm", "fuel"], 5e-3
    training = samples.make_topic_corpus([*topics, "farm"], 200) + [
        (200, "bank", None),
        (201, None, "x"),
    ]
    test = samples.make_topic_corpus(topics, 40, seed=1) + [
        (40, None, None),
        (41, None, "x farm0"),
    ]
    terms = sorted(set().union(*brute_force.train(training).values()))

    def vectorize(text):
        counts = Counter(brute_force.tokens(text))
        values = np.log1p([counts[term] for term in terms])
        return Vectors.dense(values / (np.linalg.norm(values) or 1))

    examples = [
        (float(topics.index(label)), vectorize(text))
        for _, label, text in training
        if label
    ]
    reference_model = LogisticRegression(
        regParam=2 * penalty, standardization=False, maxIter=500
    ).fit(spark.createDataFrame(examples, ["label", "features"]).coalesce(1))
    predictions_df = classify_logistic(
        table(training), table(test), penalty, tolerance=0.02
    )
    predictions = {row.doc_id: row for row in predictions_df.collect()}
    assert len(predictions) == len(test)
    for doc_id, _, text in test:
        probs = reference_model.predictProbability(vectorize(text))
        expected_confidence = probs[topics.index(predictions[doc_id].predicted)]
        assert predictions[doc_id].confidence == pytest.approx(
            expected_confidence, abs=0.01
        )
        assert expected_confidence == pytest.approx(max(probs), abs=0.01)
    assert classify_logistic(table([]), table(test)).isEmpty()


def test_logistic_fit_raises_when_not_converged(table):
    corpus_df = table(samples.MARKET_TRAINING)
    with pytest.raises(ArithmeticError, match="not converged"):
        classify_logistic(corpus_df, corpus_df, max_iterations=1)


def test_logistic_baseline_is_close_to_fully_converged_fit(
    spark, table_dir, stored_rows, monkeypatch
):
    training = [row for row in stored_rows("train_docs") if row[1] is not None]
    test = stored_rows("test_docs")
    labels = sorted({label for _, label, _ in training})
    vocab = {
        term: i
        for i, term in enumerate(set().union(*brute_force.train(training).values()))
    }

    def vectorize(rows):
        counts = np.zeros((len(rows), len(vocab)), np.float32)
        for row, (*_, text) in zip(counts, rows):
            np.add.at(
                row,
                [vocab[term] for term in brute_force.tokens(text) if term in vocab],
                1,
            )
        log_counts = np.log1p(counts)
        return log_counts / np.maximum(
            np.linalg.norm(log_counts, axis=1, keepdims=True), 1e-9
        )

    def softmax(logits):
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    # Nesterov accelerated gradient with weights = features.T @ params[1:] and intercepts in params[0].
    features = vectorize(training)
    kernel = features @ features.T
    one_hot = np.array([[row[1]] for row in training]) == labels
    params = lookahead = np.zeros((len(training) + 1, len(labels)), np.float32)
    for _ in range(700):
        errors = (softmax(kernel @ lookahead[1:] + lookahead[0]) - one_hot) / len(
            training
        )
        gradient = np.vstack([errors.sum(axis=0), errors + 1e-4 * lookahead[1:]])
        params, prev_params = lookahead - 3 * gradient, params
        lookahead = params + 0.966 * (params - prev_params)
    assert np.abs(gradient).max() < 1e-6
    reference_probs = softmax(vectorize(test) @ (features.T @ params[1:]) + params[0])

    monkeypatch.setattr(shards, "ENTRIES_PER_SHARD", 400_000)
    predictions = {
        row.doc_id: row for row in logistic_baseline(spark, table_dir).collect()
    }
    within_tolerance = [
        expected_confidence >= probs.max() - 0.02
        and abs(expected_confidence - predictions[doc_id].confidence) <= 0.05
        for (doc_id, *_), probs in zip(test, reference_probs)
        for expected_confidence in [probs[labels.index(predictions[doc_id].predicted)]]
    ]
    assert np.mean(within_tolerance) >= 0.95


def test_iteration_does_not_shuffle_cached_matrix(table, monkeypatch):
    plans, original_measure = [], shards.measure

    def spy_measure(df, **aggregates):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_measure(df, **aggregates)

    monkeypatch.setattr(shards, "measure", spy_measure)
    monkeypatch.setattr(shards, "ENTRIES_PER_SHARD", 200)
    with pytest.raises(ArithmeticError):
        discover_classes(
            table(samples.make_topic_corpus("ab", 90)), tolerance=0, max_iterations=2
        )
    matrix_subplans = re.findall(
        "FlatMapCoGroupsInArrow.*?InMemoryTableScan", plans[-1], re.DOTALL
    )
    assert len(matrix_subplans) == 2 and not any(
        "Exchange" in subplan for subplan in matrix_subplans
    )


def test_discovery_recovers_ground_truth_topics(table):
    corpus = samples.make_topic_corpus(["bank", "farm", "fuel"], 240, length=30)
    edge_cases = [(-1, None, None), (-2, None, "unique"), (-3, None, "the " * 5000)]
    assignments = {
        row.doc_id: row
        for row in discover_classes(table(corpus + edge_cases), 8).collect()
    }
    assert len(assignments) == len(corpus + edge_cases)
    assert [doc_id for doc_id, row in assignments.items() if row.group_id is None] == [
        -1
    ]

    topics_by_group = {}
    for doc_id, topic, _ in corpus:
        topics_by_group.setdefault(assignments[doc_id].top_terms, Counter())[topic] += 1
    assert sum(
        max(topics.values()) for topics in topics_by_group.values()
    ) >= 0.97 * len(corpus)
    assert all(
        terms.startswith(topics.most_common(1)[0][0])
        for terms, topics in topics_by_group.items()
    )
    group_sizes = Counter(row.group_id for row in assignments.values())
    assert all(
        row.group_docs == group_sizes[row.group_id]
        for row in assignments.values()
        if row.top_terms
    )
    assert discover_classes(table([])).isEmpty()


def test_discovery_stalled_by_damping_is_not_treated_as_converged(table, monkeypatch):
    monkeypatch.setattr(discovery, "_HALF_PACE_AFTER", 1e-6)
    documents_df = table(samples.make_topic_corpus(["farm", "fuel", "ship"], 90))
    with pytest.raises(ArithmeticError, match="not converged"):
        discover_classes(documents_df, n_groups=6, max_iterations=3)
