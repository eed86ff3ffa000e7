"""Tests for class merging, error attribution and model release against pure-Python references."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean

import pyarrow.parquet as pq
import pytest

import wordvote
from tests import brute_force, samples
from tests.comparing import assert_model_matches_corpus, assert_rows_equal
from tests.samples import MARKET_TRAINING, timestamp_at
from wordvote.jobs import release
from wordvote.operators.class_tree import build_class_tree, merge_similar_classes
from wordvote.operators.influence import trace_mistakes
from wordvote.plans import quality
from wordvote.sources.tables import SCHEMAS


def jensen_shannon(counts_a: Counter, counts_b: Counter) -> float:
    totals = counts_a.total(), counts_b.total()
    prob_pairs = [
        (counts_a[term] / totals[0], counts_b[term] / totals[1])
        for term in counts_a.keys() | counts_b
    ]
    return (
        math.fsum(
            p * math.log(2 * p / sum(pair)) for pair in prob_pairs for p in pair if p
        )
        / 2
    )


def reference_class_merges(model, documents):
    """Yield average-linkage merges, reclassifying all documents with each step's merged model."""
    divergences = {
        pair: jensen_shannon(*map(model.get, pair))
        for pair in combinations(sorted(model), 2)
    }
    clusters = {label: [label] for label in model}
    merged_model = dict(model)
    eval_rows = [row for row in documents if row[1] in model]
    for step in range(1, len(model)):
        linkages = {
            (a, b): fmean(
                divergences[min(pair), max(pair)]
                for pair in product(clusters[a], clusters[b])
            )
            for a, b in combinations(sorted(clusters), 2)
        }
        min_linkage = min(linkages.values())
        first, second = min(
            pair for pair, linkage in linkages.items() if linkage - min_linkage <= 1e-9
        )
        clusters[first] += clusters.pop(second)
        merged_model[first] = merged_model[first] + merged_model.pop(second)
        n_correct = sum(
            row[1] in clusters[brute_force.predict(merged_model, row[2])[0]]
            for row in eval_rows
        )
        yield step, first, second, linkages[first, second], len(clusters[first]), len(
            eval_rows
        ), n_correct


def test_class_tree_from_stored_counts_matches_reference(spark, odd_dir):
    model = defaultdict(Counter)
    for _, label, term, n in samples.edge_case_tables()["stored_counts"]:
        if n > 0:
            model[label][term] += n
    expected = reference_class_merges(model, samples.edge_case_tables()["test_docs"])
    assert_rows_equal(quality.merge_similar_classes(spark, odd_dir), expected)


@pytest.mark.parametrize("budget", [10**8, 9000])
def test_identical_classes_merge_first_and_ties_break_by_label(
    table, broadcast_budget, budget
):
    broadcast_budget(budget)
    edge_cases = samples.edge_case_tables()
    train_rows = edge_cases["train_docs"] + [
        (900 + i, f"lone{i}", f"own{i}") for i in range(3)
    ]
    report = merge_similar_classes(
        wordvote.fit(table(train_rows)), table(edge_cases["test_docs"])
    )
    assert report.first()[:5] == (1, "twin a", "twin b", 0, 2)
    assert_rows_equal(
        report,
        reference_class_merges(brute_force.train(train_rows), edge_cases["test_docs"]),
    )


def test_class_tree_with_more_nodes_than_block_size(table):
    rows = samples.make_topic_corpus([f"topic{i}x" for i in range(36)], 108)
    report = merge_similar_classes(wordvote.fit(table(rows[:72])), table(rows[72:]))
    assert_rows_equal(
        report, reference_class_merges(brute_force.train(rows[:72]), rows[72:])
    )


def test_merged_model_matches_relabelled_corpus(table, broadcast_budget):
    rows = [*MARKET_TRAINING, (5, "crop", "wheat corn wheat")]
    model = wordvote.fit(table(rows))
    relabelled_rows = [
        (doc_id, label.replace("farm", "crop"), text) for doc_id, label, text in rows
    ]
    assert_model_matches_corpus(
        build_class_tree(model).merged_model(1), relabelled_rows
    )
    broadcast_budget(100)
    with pytest.raises(ValueError, match="3 classes"):
        build_class_tree(model)


@pytest.mark.parametrize("rows", [[], MARKET_TRAINING[:2]], ids=len)
def test_no_merges_with_fewer_than_two_classes(table, rows):
    assert merge_similar_classes(wordvote.fit(table(rows)), table(rows)).collect() == []


def test_attribution_matches_leave_one_out_retraining(table):
    mislabelled_row = (5, "fuel", "wheat corn wheat corn corn wheat")
    train_rows = [
        *MARKET_TRAINING,
        mislabelled_row,
        (6, "farm", None),
        (7, "ship", "sail"),
        (8, None, "x"),
    ]
    held_out_rows = [
        (1, "farm", "corn zinc"),
        (2, "farm", "price"),
        (3, "ship", ""),
        (4, "new", "oil"),
    ]
    model = brute_force.train(train_rows)
    vocab_size = len(set().union(*model.values()))
    misclassified = [
        (brute_force.predict(model, row[2])[0], *row[1:]) for row in held_out_rows[:3]
    ]
    assert {predicted for predicted, *_ in misclassified} == {"fuel"}

    def sum_margins(rows):
        counts = brute_force.train(rows)

        def score(label, text):
            class_total = counts[label].total()
            likelihoods = (
                (counts[label][term] + 1) / (class_total + vocab_size)
                for term in text.split()
            )
            return math.log(class_total * math.prod(likelihoods))

        return sum(
            score(predicted, text) - score(label, text)
            for predicted, label, text in misclassified
        )

    expected = [
        (
            *row[:2],
            2 + (row[1] == "fuel"),
            sum_margins(train_rows) - sum_margins(set(train_rows) - {row}),
        )
        for row in train_rows[:6]
    ]
    attributions = trace_mistakes(
        table(train_rows), table(held_out_rows), wordvote.fit(table(train_rows))
    )
    assert_rows_equal(attributions, [*expected, (7, "ship", 1, None)])


def make_release_inputs(table, reviewed_as):
    """Build inputs with one corpus delete and two queued documents, one labelled twice, one not."""
    queue = [
        (1, None, None, timestamp_at(0), "zinc " * 4),
        (2, None, None, timestamp_at(0), "zinc"),
    ] * 2
    reviews = [
        (1, 1, "ship", timestamp_at(1)),
        (2, 1, reviewed_as, timestamp_at(1)),
        (3, 2, None, timestamp_at(1)),
    ]
    return (
        table(MARKET_TRAINING),
        table(
            [(1, 3, "delete", None, None, timestamp_at(0))], SCHEMAS["corpus_changes"]
        ),
        table(queue, SCHEMAS["incoming_docs"]),
        table(reviews, SCHEMAS["label_reviews"]),
        table([(1, "fuel", "zinc"), (2, "farm", "wheat"), (3, None, "oil")]),
    )


@pytest.mark.parametrize(
    ("reviewed_as", "decision"),
    [("fuel", ("candidate", 2, 2)), ("farm", ("current", 2, 1))],
)
def test_candidate_is_released_unless_accuracy_regresses(
    spark, table, tmp_path, reviewed_as, decision
):
    corpora = {"current": MARKET_TRAINING}
    corpora["candidate"] = [
        *MARKET_TRAINING[:2],
        MARKET_TRAINING[3],
        (1, reviewed_as, "zinc " * 4),
    ]
    run = release.retrain_and_release(
        *make_release_inputs(table, reviewed_as), str(tmp_path)
    )
    prediction = brute_force.predict(brute_force.train(corpora[decision[0]]), "zinc")
    assert_rows_equal(run.predictions, [(2, *prediction, *decision)])
    assert_rows_equal(wordvote.read_table(spark, f"{tmp_path}/decision"), [decision])
    for name, rows in corpora.items():
        assert_model_matches_corpus(
            wordvote.load_model(spark, f"{tmp_path}/{name}"), rows
        )


def test_interrupted_release_is_atomic_and_resumable(
    spark, table, tmp_path, monkeypatch
):
    def fail_on_candidate_write(counts, folder):
        if "/candidate/" not in folder:
            return write_model(counts, folder)
        counts.write.parquet(f"{folder}/term_counts")
        raise InterruptedError

    job_args = (*make_release_inputs(table, "fuel"), str(tmp_path))
    write_model = release.write_model
    first_run = release.retrain_and_release(*job_args)
    released_files = release.load_released_model(
        spark, str(tmp_path)
    ).term_counts.inputFiles()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "write_model", fail_on_candidate_write)
        release.retrain_and_release(*job_args)
    assert (
        release.load_released_model(spark, str(tmp_path)).term_counts.inputFiles()
        == released_files
    )

    resumed_run = release.retrain_and_release(*job_args, resume=True)
    assert list(resumed_run.progress.finished) == [
        "candidate",
        "decision",
        "predictions",
    ]
    assert pq.read_table(resumed_run.folder) == pq.read_table(first_run.folder)
