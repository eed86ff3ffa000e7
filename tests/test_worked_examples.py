"""Tests of the built-in queries against hand-computed results, including ties and boundary cases.

In the market corpus, farm has prior 3/7 and term likelihoods wheat 4/11, corn 3/11, price 2/11 and
1/11 for any other term. Fuel has prior 4/7 and likelihoods oil 5/13, gas and price 3/13 each, and
1/13 for any other term.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log

import pytest

from tests import samples
from tests.comparing import assert_rows_equal
from tests.samples import MARKET_TEST, MARKET_TRAINING, timestamp_at
from wordvote.commands import discover_queries

TWO_CLASS_CORPUS = [(1, "a", "x"), (2, "b", "y")]
CROSS_VALIDATION_CORPUS = [
    (-1, "a", "x"),
    (4, "a", "x own"),
    (0, "a", "x"),
    (1, "b", "y y y"),
    (2, None, "z"),
]
EXAMPLES = {}


def register_example(name, expected, **tables):
    """Register a test case named ``<query>: <description>``. Inputs default to the market corpus."""
    EXAMPLES[name] = {
        "train_docs": MARKET_TRAINING,
        "test_docs": MARKET_TEST,
        **tables,
    }, expected


def make_unlabelled_rows(*texts):
    return [(i, None, text) for i, text in enumerate(texts, 1)]


def make_incoming_row(doc_id, text, queued_at=timestamp_at(0), feed=None):
    return doc_id, feed, None, queued_at, text


def rounded_log(ratio):
    return round(log(ratio), 6)


def march_date(day):
    return date(2025, 3, day)


def kl_divergence(p_counts, q_counts):
    return sum(
        p / sum(p_counts) * log(p / sum(p_counts) * sum(q_counts) / q)
        for p, q in zip(p_counts, q_counts)
    )


def class_a_posterior(iterations):
    """Return the posterior of class a for the single document "x" after ``iterations`` EM steps.

    Each step assigns the document to class a with weight p and to class b with weight 1 - p.
    """
    if not iterations:
        return 2 / 3
    p = class_a_posterior(iterations - 1)
    score_a = (1 + p) * (2 + p) / (3 + p)
    score_b = (2 - p) * (2 - p) / (4 - p)
    return score_a / (score_a + score_b)


register_example(
    "classify_with_bigrams: order matters, also across lines",
    [
        (1, "b", log((2 / 7) ** 3 / 2)),
        (2, "a", log((2 / 7) ** 3 / 2)),
        (3, "a", log(1 / 2)),
    ],
    train_docs=[(1, "a", "x\ny"), (2, "b", "y x")],
    test_docs=make_unlabelled_rows("y x", "x y", None),
)
register_example(
    "classify_hashed_terms: two words with one CRC-32",
    [(1, "b", log(1 / 2 * 2 / 3)), (2, "a", log(1 / 2))],
    train_docs=[(1, "a", "other"), (2, "b", "plumless")],
    test_docs=make_unlabelled_rows("buckeroo", ""),
)
register_example(
    "classify_selected_terms: a word of every document is not selected",
    [(1, "a", log(1 / 3 * 2 / 3)), (2, "b", log(2 / 3))],
    train_docs=[(1, "a", "x the"), (2, "b", "y y the")],
    test_docs=make_unlabelled_rows("x the the new", "the"),
)
SINGLE_OCCURRENCE_WEIGHT = log(2) * log(3)
register_example(
    "classify_tfidf: three occurrences weigh twice one",
    [
        (
            1,
            "a",
            log(1 / 3)
            + 2
            * SINGLE_OCCURRENCE_WEIGHT
            * log((SINGLE_OCCURRENCE_WEIGHT + 1) / (SINGLE_OCCURRENCE_WEIGHT + 2)),
        ),
        (2, "b", log(2 / 3)),
    ],
    train_docs=[(1, "a", "x"), (2, "b", "y y y")],
    test_docs=make_unlabelled_rows("x x x new", "new"),
)
register_example(
    "classify_complement: unknown words are skipped and there is no prior",
    [(1, "farm", log(13)), (2, "farm", 0.0), (3, "fuel", log(11 / 2))],
    test_docs=make_unlabelled_rows("wheat zinc", "zinc", "price"),
)
register_example(
    "classify_bernoulli: five documents make a term and four do not",
    [(1, "a", log(4 / 6 * 5 / 6)), (2, "b", log(2 / 6 * 1 / 2))],
    train_docs=[*((i, "a", "x x y") for i in range(4)), (4, "b", "x"), (5, "b", None)],
    test_docs=make_unlabelled_rows("x x", "y"),
)
register_example(
    "classify_multi_label: several classes, none at even odds, the best document of a name",
    [
        *(("two", label, log(2)) for label in "ab"),
        *(("both", label, log(4)) for label in "ab"),
        ("both", "c", log(2)),
    ],
    packed_records=[
        *((key, "x", "training") for key in ("a:1", "b:1", "b:1", "all:1")),
        *((key, "y", "training") for key in ("c:2", "all:2", "nocolon")),
        *(
            (key, text, "test")
            for key, text in (("q:two", "x"), ("q:none", "x y"), ("q:void", ""))
        ),
        *((key, text, "test") for key, text in (("q:both", "x x"), ("r:both", "y"))),
    ],
)
register_example(
    "classify_held_out_documents: a negative id, null columns and a tie",
    [(5, "b"), (-10, "a")],
    documents=[
        (1, "x", "b"),
        (2, "y", "a"),
        (3, "x x x", None),
        (5, "x", "a"),
        (-10, None, None),
    ],
)
register_example(
    "top_classes: ties go by label and tiny posteriors are 0",
    [
        *(
            (1, rank, *pair)
            for rank, pair in enumerate([("c", 0.4), ("a", 0.2), ("b", 0.2)], 1)
        ),
        *(
            (2, rank, *pair)
            for rank, pair in enumerate([("c", 1.0), ("a", 0.0), ("b", 0.0)], 1)
        ),
    ],
    train_docs=[(1, "b", "x"), (2, "a", "x"), (3, "c", "y y"), (4, "d", "z")],
    test_docs=make_unlabelled_rows("", "y " * 2000),
)
register_example(
    "explain_predictions: unknown words tie and an empty document has none",
    [
        (1, 1, "farm", "fuel", "wheat", rounded_log((52 / 11) ** 2)),
        (1, 2, "farm", "fuel", "corn", rounded_log(39 / 11)),
        (1, 3, "farm", "fuel", "tin", rounded_log(13 / 11)),
    ],
    test_docs=make_unlabelled_rows("wheat wheat zinc tin corn", ""),
)
register_example(
    "distinctive_terms: twenty of twenty-one equal terms",
    [
        *(("a", i + 1, f"t{i:02}", 1, rounded_log(2 / 43 * 23)) for i in range(20)),
        ("b", 1, "y", 1, rounded_log(2 / 23 * 43)),
    ],
    train_docs=[(1, "a", " ".join(f"t{i:02}" for i in range(21))), (2, "b", "y")],
)
register_example(
    "chi_square_terms: only terms that favour the class, ties by term",
    [
        ("farm", 1, "corn", 2, 1.333333),
        ("farm", 2, "wheat", 2, 1.333333),
        ("fuel", 1, "gas", 1, 4.0),
        ("fuel", 2, "oil", 1, 4.0),
        ("fuel", 3, "price", 1, 1.333333),
    ],
)
register_example(
    "class_divergence: not symmetric, and 0 for a copy",
    [
        *(
            (farm, "fuel", 1, kl_divergence([4, 3, 2, 1, 1], [1, 1, 3, 5, 3]))
            for farm in ("farm", "")
        ),
        *(
            ("fuel", farm, 1, kl_divergence([1, 1, 3, 5, 3], [4, 3, 2, 1, 1]))
            for farm in ("farm", "")
        ),
        ("farm", "", 3, 0.0),
        ("", "farm", 3, 0.0),
    ],
    train_docs=[*MARKET_TRAINING, (5, "", "wheat wheat wheat corn corn price")],
)
register_example(
    "audit_packed_records: every problem, each within its pack",
    [
        ("p", "bare", "no_colon", 1),
        ("p", "a:b:c", "extra_colon", 1),
        ("p", "a:b:c", "unclean_value", 1),
        *(
            ("p", ":", problem, 1)
            for problem in ("empty_class", "empty_name", "empty_value")
        ),
        ("p", "a:n", "repeated_key", 2),
        ("p", "a:n", "shared_name", 2),
        ("p", "b:n", "shared_name", 1),
    ],
    packed_records=[
        *(
            (key, "sound words ", "p")
            for key in ("bare", "a:n", "a:n", "b:n", "a:bare")
        ),
        ("a:b:c", "no last space", "p"),
        (":", "", "p"),
        ("a:n", "sound ", "other pack"),
    ],
)
register_example(
    "corpus_profile: the lower median, and null as a label",
    [("train", "a", 4, 1, 8, 2, 1, 5), ("test", None, 1, 1, 0, 0, 0, 0)],
    train_docs=[(1, "a", " "), (2, "a", "x"), (3, "a", "x X"), (4, "a", "x x x x x")],
    test_docs=make_unlabelled_rows(None),
)
register_example(
    "confusion_matrix: a label that the model lacks",
    [
        ("farm", "farm", 1, 1 / 3),
        ("farm", "fuel", 2, 2 / 3),
        ("fuel", "fuel", 2, 1.0),
        ("Farm", "farm", 1, 1.0),
    ],
    test_docs=[*MARKET_TEST, (7, "Farm", "corn")],
)
register_example(
    "overall_metrics: the market", [(5, 3 / 5, 3 / 4, 2 / 3, 7 / 12, 2 / 5)]
)
register_example(
    "overall_metrics: an empty model", [(5, 0.0, 0.0, 0.0, 0.0, 0.0)], train_docs=[]
)
register_example(
    "roc_auc_by_class: equal leads count half",
    [("farm", 3, 2, 0.75), ("fuel", 2, 3, 0.75)],
)
register_example(
    "calibration_bins: 0.7 opens a bin and 1 does not",
    [(7, 2, 0.7, 0.5), (9, 1, 1.0, 1.0)],
    train_docs=[(1, "a", "x " * 7), (2, "b", "y " * 3)],
    test_docs=[(1, "a", ""), (2, "b", None), (3, "b", "y " * 900), (4, None, "x")],
)
register_example(
    "reject_thresholds: 19 of 20 is enough, and one class never is",
    [("farm", 21, rounded_log(39 / 11), 20, 19), ("fuel", 2, None, 0, 0)],
    test_docs=[
        *((i, "farm", "wheat wheat") for i in range(19)),
        *(
            (19, "fuel", "wheat"),
            (20, "fuel", "corn"),
            (21, "fuel", "oil"),
            (22, "farm", "oil"),
        ),
    ],
)
register_example(
    "cross_validate: -1 is in fold 4, and each fold has its own V",
    [(0, 1, 1, 1.0, 3), (1, 1, 0, 0.0, 2), (4, 2, 2, 1.0, 2)],
    train_docs=CROSS_VALIDATION_CORPUS,
)
register_example(
    "leave_one_out: a class goes with its only document",
    [*((i, "a", "a", False) for i in (-1, 0, 4)), (1, "b", "a", True)],
    train_docs=CROSS_VALIDATION_CORPUS,
)
register_example(
    "leave_one_out: no class remains",
    [(1, "a", None, True)],
    train_docs=TWO_CLASS_CORPUS[:1],
)
register_example(
    "learning_curve: 5 is not below 5, and -1 is 99",
    [
        (5, 1, 1, 3, 1, 1 / 3),
        *((percent, 2, 2, 3, 2, 2 / 3) for percent in (10, 25, 50)),
        (100, 3, 3, 3, 3, 1.0),
    ],
    train_docs=[(4, "a", "x"), (5, "b", "y"), (-1, "c", "z")],
    test_docs=[(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (4, None, "x")],
)
register_example(
    "smoothing_sweep: priors by documents favour farm, and alpha 2 loses its last document",
    [
        *((alpha, "documents", 6, 5, 5 / 6) for alpha in (0.01, 0.1, 0.5, 1.0, 2.0)),
        *((alpha, "tokens", 6, 4, 4 / 6) for alpha in (0.01, 0.1, 0.5, 1.0)),
        (2.0, "tokens", 6, 3, 3 / 6),
    ],
    test_docs=[*MARKET_TEST, (7, "farm", "corn price price price price")],
)
register_example(
    "compare_scoring_modes: a tab and a null text",
    [
        ("laplace", "whitespace", 3, 2, 0),
        ("laplace", "space", 3, 1, 1),
        ("inverted", "whitespace", 3, 0, 2),
        ("inverted", "space", 3, 0, 2),
    ],
    test_docs=[(1, "farm", "wheat"), (2, "farm", "wheat\twheat"), (3, None, None)],
)
register_example(
    "compare_models: runs add up and a wrapped count is ignored",
    [("farm", 3, 0, 2, 1, 3), ("fuel", 2, 0, 0, 2, 2)],
    stored_counts=[
        *((0, "farm", "price", 5), (1, "farm", "price", 4)),
        *((0, "fuel", "wheat", 2), (1, "fuel", "price", -7)),
    ],
)
register_example(
    "daily_retrain_backtest: midnight belongs to the new day, and the later review id wins",
    [
        (march_date(8), 0, 2, 0),
        (march_date(9), 1, 2, 1),
        (march_date(10), 3, 1, 0),
        (march_date(11), 5, 0, 0),
    ],
    train_docs=TWO_CLASS_CORPUS[:1],
    incoming_docs=[
        *(
            make_incoming_row(1, "y y"),
            make_incoming_row(1, "y y"),
            make_incoming_row(2, "z z", timestamp_at(24, -1)),
        ),
        *(
            make_incoming_row(3, "y", timestamp_at(24)),
            make_incoming_row(4, "z", timestamp_at(30)),
        ),
        *(
            make_incoming_row(5, "y", timestamp_at(48)),
            make_incoming_row(6, "never reviewed", timestamp_at(72)),
        ),
    ],
    label_reviews=[
        *(
            (1, 1, "c", timestamp_at(24, -1)),
            (2, 1, "b", timestamp_at(24, -1)),
            (3, 1, None, timestamp_at(99)),
        ),
        *(
            (4, 2, "c", timestamp_at(24)),
            (5, 3, "b", timestamp_at(25)),
            (6, 4, "c", timestamp_at(60)),
            (7, 5, "c", timestamp_at(0)),
        ),
    ],
)
register_example(
    "unknown_term_rates: UTC days, a null feed and no tokens",
    [(march_date(8), "f", 2, 4, 3, 2, 3 / 4), (march_date(9), None, 1, 0, 0, 0, None)],
    incoming_docs=[
        *[make_incoming_row(1, "zinc zinc oil", feed="f")] * 2,
        *(
            make_incoming_row(2, "Oil", timestamp_at(24, -1), "f"),
            make_incoming_row(3, None, timestamp_at(24)),
        ),
    ],
)
register_example(
    "review_queue: 25 per class, ties by id, and an undecided review is none",
    [
        ("farm", 1, 40, rounded_log(117 / 44)),
        *(("farm", i, i, rounded_log(39 / 11)) for i in range(2, 26)),
        ("fuel", 1, 30, rounded_log(4 / 3)),
    ],
    incoming_docs=[
        *(make_incoming_row(i, "wheat") for i in range(1, 28)),
        *(make_incoming_row(30, None), make_incoming_row(40, "corn")),
    ],
    label_reviews=[(1, 1, "farm", timestamp_at(1)), (2, 2, None, timestamp_at(1))],
)
register_example(
    "estimate_class_shares: the odds double twenty times",
    [("a", 0.5, 2**20 / (2**20 + 1)), ("b", 0.5, 1 / (2**20 + 1))],
    train_docs=TWO_CLASS_CORPUS,
    incoming_docs=[make_incoming_row(1, "x")] * 2,
)
register_example(
    "estimate_class_shares: no documents",
    [("farm", 3 / 7, 3 / 7), ("fuel", 4 / 7, 4 / 7)],
    incoming_docs=[],
)
register_example(
    "em_with_unlabelled: five iterations, and a repeated row counts once",
    [(1, "a", class_a_posterior(5))],
    train_docs=TWO_CLASS_CORPUS,
    incoming_docs=[make_incoming_row(1, "x")] * 2,
)
register_example(
    "em_with_unlabelled: a tie stays one",
    [(1, "a", 0.5), (2, "a", 0.5)],
    train_docs=[*TWO_CLASS_CORPUS, (3, "", " ")],
    incoming_docs=[make_incoming_row(1, "new"), make_incoming_row(2, None)],
)
register_example(
    "self_training: 8 ln 2 is enough and 7 ln 2 is not, until the model has learned more",
    [(1, 1, "a"), (2, 2, "a"), (3, 2, "b"), (4, None, "a")],
    train_docs=TWO_CLASS_CORPUS,
    incoming_docs=[
        *[make_incoming_row(1, "x " * 8 + "new " * 40)] * 9,
        *(
            make_incoming_row(2, "new new"),
            make_incoming_row(3, "y " * 7),
            make_incoming_row(4, None),
        ),
    ],
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected examples concurrently, since a single one leaves most cores idle."""

    def run_example(name, data_dir):
        query = discover_queries()[name.partition(":")[0]]
        return query(spark, samples.write_tables(data_dir, EXAMPLES[name][0])).collect()

    items = (
        item
        for item in request.session.items
        if item.originalname == "test_worked_example"
    )
    selected_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp("example"))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][1])
