"""Tests for the text, key, date and score column expressions."""

import math
import re
import zlib
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force, samples
from wordvote.functions import dates, keys, scores, text

hypothesis_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
texts = st.lists(st.text("abB: \t\n\r\f\x0b\xa0\x85 \xe9\U0001f33e\\"), min_size=40)
contents = st.lists(
    st.lists(st.sampled_from(b"aZ1 \r\n\x00\x80\xc3\xe2\xed\xf0\xff")).map(bytes),
    min_size=40,
)


@pytest.fixture(scope="module")
def evaluate(table):
    """Return a helper that evaluates a column expression on each value, in input order."""

    def apply(func, values, data_type="string"):
        df = table(list(enumerate(values)), f"i int, value {data_type}")
        return [
            row[1] for row in sorted(df.select("i", func(F.col("value"))).collect())
        ]

    return apply


@pytest.mark.parametrize(
    ("value", "on_whitespace", "on_spaces"),
    [
        ("a b ", ["a", "b"], ["a", "b"]),
        ("a  b", ["a", "b"], ["a", "", "b"]),
        (" a", ["a"], ["", "a"]),
        ("a\tb", ["a", "b"], ["a\tb"]),
        ("a\nb\n", ["a", "b"], ["a\nb\n"]),
        ("off\fon", ["off", "on"], ["off\fon"]),
        ("a\x0bb", ["a\x0bb"], ["a\x0bb"]),
        ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
        ("", [], [""]),
        (None, [], [""]),
        ("  ", [], []),
    ],
)
def test_whitespace_and_space_tokenizers(evaluate, value, on_whitespace, on_spaces):
    assert evaluate(text.split_on_whitespace, [value]) == [on_whitespace]
    assert evaluate(text.split_on_spaces, [value]) == [on_spaces]


@hypothesis_settings
@given(values=texts)
def test_text_features_match_reference_tokenization(evaluate, values):
    values = values + samples.EDGE_CASE_TEXTS
    token_lists = [brute_force.tokens(value) for value in values]
    assert evaluate(text.split_on_whitespace, values) == token_lists
    assert [dict(counts) for counts in evaluate(text.term_frequencies, values)] == list(
        map(Counter, token_lists)
    )
    assert evaluate(text.words_and_pairs, values) == [
        tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
        for tokens in token_lists
    ]
    assert evaluate(lambda value: text.hashed_words(value, 1000), values) == [
        [str(zlib.crc32(token.encode()) % 1000) for token in tokens]
        for tokens in token_lists
    ]


@hypothesis_settings
@given(values=contents)
def test_decodes_and_cleans_arbitrary_bytes(evaluate, values):
    values = values + list(samples.EDGE_CASE_FILES.values())
    replacement = text.REPLACEMENT_CHARACTER
    decoded = [
        re.sub(f"{replacement}+", replacement, value.decode(errors="replace"))
        for value in values
    ]
    assert evaluate(text.decode_utf8, values, "binary") == decoded

    cleaned = [
        b"".join(line + b" " for line in v.splitlines() if line.isalpha())
        for v in values
    ]
    assert evaluate(text.word_lines, decoded) == [value.decode() for value in cleaned]


def test_only_cr_and_lf_are_line_terminators(evaluate):
    values = ["oil ", "oil\x85gas", "oil\fgas", "oil\rgas\r\n", None]
    assert evaluate(text.word_lines, values) == ["", "", "", "oil gas ", ""]
    assert evaluate(text.count_lines, values) == [1, 1, 1, 2, 0]


def test_detects_cleaned_text_of_any_length(evaluate):
    clean = ["", "a ", "Oil gas ", "word " * 200_000]
    unclean = ["a", " a ", "a  b ", "a1 ", "a\n", " "]
    assert evaluate(text.is_cleaned, clean + unclean) == [True] * 4 + [False] * 6


def test_term_frequencies_handles_heavily_repeated_token(evaluate):
    assert dict(evaluate(text.term_frequencies, ["ab " * 300_000 + "a"])[0]) == {
        "ab": 300_000,
        "a": 1,
    }


def test_keys_split_on_first_colon(evaluate):
    values = ["A:d1", "A:d:1", ":d", "A:", "nocolon"]
    assert evaluate(keys.key_label, values) == ["A", "A", "", "A", "nocolon"]
    assert evaluate(keys.key_name, values) == ["d1", "d:1", "d", "", "nocolon"]


def test_path_validation_reports_first_error(evaluate):
    expected = {
        "p/c/n.txt": None,
        "p/c/a._b\n": None,
        "p/.c": "wrong_depth",
        "p//n": "wrong_depth",
        "/p/c/n": "wrong_depth",
        "p/c/n/": "wrong_depth",
        "_p/c/a:b": "hidden",
        "p/c/.n": "hidden",
        "p/a:b/n": "colon",
    }
    assert evaluate(keys.path_problem, list(expected)) == list(expected.values())


def test_dates_and_durations_ignore_session_time_zone(evaluate):
    timestamps = [
        samples.timestamp_at(0),
        samples.timestamp_at(0, -1),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    expected_dates = [date(2025, 3, 8), date(2025, 3, 7), date(1969, 12, 31)]
    assert evaluate(dates.utc_day, timestamps, "timestamp") == expected_dates

    start = F.timestamp_seconds(F.lit(int(samples.START.timestamp())))
    elapsed = evaluate(
        lambda end: dates.seconds_between(start, end),
        [samples.timestamp_at(72)],
        "timestamp",
    )
    assert elapsed == [72 * 3600]


def test_near_ties_resolve_to_first_class(evaluate):
    values = [[-2.0, -1.0 - 5e-10, -1.0], [-1.0 - 5e-9, -1.0], [-3.0], []]
    assert evaluate(scores.best_position, values, "array<double>") == [1, 1, 0, -1]
    ranked = evaluate(
        lambda value: scores.top_k_indices(value, 3), values, "array<double>"
    )
    assert ranked == [[1, 2, 0], [1, 0], [0], []]


def test_probabilities_do_not_underflow_for_very_negative_scores(evaluate):
    values = [[-1e6, -1e6 - math.log(3), -2e6]]
    assert evaluate(scores.posteriors, values, "array<double>")[0] == pytest.approx(
        [0.75, 0.25, 0]
    )
    assert evaluate(scores.confidence, values, "array<double>") == pytest.approx([0.75])


def test_top_and_per_class_margins(evaluate):
    values = [[-5.0, -1.0, -3.0], [-1.0, -1.0], [-4.0]]
    assert evaluate(scores.margin, values, "array<double>") == [2, 0, 0]
    assert evaluate(scores.leads, values, "array<double>") == [[-4, 2, -2], [0, 0], [0]]
