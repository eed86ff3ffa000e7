"""Tests for attributing tokens to document sections."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm import corpora
from wordvote.llm import queries
from wordvote.llm.encoding import get_tokenizer_path
from wordvote.llm.token_counts import ATTRIBUTION_RULES, attribute_tokens, concat_fields

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def brute_force(doc_id, encoding, sections, rule):
    """Attribute tokens character by character; (name, start, end) ``sections`` must cover the text."""
    section_by_char = [
        index
        for index, (_, start, end) in enumerate(sections)
        for _ in range(start, end)
    ]
    token_counts, shared_counts = Counter(), Counter()
    for start, end in encoding.offsets:
        token_sections = section_by_char[start:end]
        token_counts[
            {
                "first": token_sections[0],
                "last": token_sections[-1],
                "most": max(token_sections, key=token_sections.count),
            }[rule]
        ] += 1
        shared_counts.update(
            set(token_sections) if token_sections[0] != token_sections[-1] else ()
        )
    return [
        (
            doc_id,
            index,
            *section,
            token_counts[index],
            shared_counts[index],
            len(encoding.ids),
        )
        for index, section in enumerate(sections)
    ]


def expected_line_counts(rows, encode):
    for doc_id, text in corpora.texts_by_doc_id(rows).items():
        lines = [
            ("line", *line.span())
            for line in re.finditer(r"[^\n]*\n|[^\n]+|\A\Z", text)
        ]
        yield from brute_force(doc_id, encode(text), lines, "most")


def test_line_token_counts_on_edge_case_rows(docs, encode):
    counts_df = attribute_tokens(docs(corpora.edge_case_rows()), get_tokenizer_path())
    assert_rows_equal(counts_df, expected_line_counts(corpora.edge_case_rows(), encode))


def test_query_matches_brute_force(spark, data_dir, encode):
    table_dir = str(data_dir / "sf0.001")
    expected = expected_line_counts(
        queries.read_documents(spark, table_dir).collect(), encode
    )
    assert_rows_equal(queries.line_token_counts(spark, table_dir), expected)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_spanning_section_boundaries(table, encode, rule):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(40):
        text = (
            f"international {corpora.random_text(8, doc_id)} \U0001f33e中 understanding"
        )
        bounds = [0, *sorted(rng.choices(range(len(text)), k=12)), len(text)]
        sections = [
            (f"part {start}", start, end) for start, end in zip(bounds, bounds[1:])
        ]
        rows.append((doc_id, text, rng.sample(sections, len(sections))))
        expected += brute_force(doc_id, encode(text), sections, rule)
    counts_df = attribute_tokens(
        table(rows, SECTIONED_DOCUMENTS_SCHEMA), get_tokenizer_path(), "parts", rule
    )
    assert_rows_equal(counts_df, expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_handles_gaps_overlaps_and_missing_sections(table):
    sections = [("b", 4, 9), ("a", 2, 6), None, ("no end", 1, None)]
    sections += [("late", 11, 99), ("early", -5, 1)]
    rows = [(1, "one two three", sections), (2, "one", None), (3, None, [])]
    counts_df = attribute_tokens(
        table(rows, SECTIONED_DOCUMENTS_SCHEMA), get_tokenizer_path(), "parts"
    )
    assert collect_sorted_rows(
        counts_df, "doc_id", "section", "name", "start", "end", "n_tokens"
    ) == [
        (1, 0, "early", 0, 1, 1),
        (1, 1, None, 1, 2, 0),
        (1, 2, "a", 2, 6, 1),
        (1, 3, "b", 6, 9, 1),
        (1, 4, None, 9, 11, 0),
        (1, 5, "late", 11, 13, 0),
        (2, 0, None, 0, 3, 1),
        (3, 0, None, 0, 0, 0),
    ]


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_attributes_tokens_to_concatenated_fields(table, tokenizer):
    schema = "doc_id long, a string, b string, c string"
    concatenated_df = concat_fields(
        table([(1, "the title", None, "a longer body")], schema), "abc", " "
    )
    counts_df = attribute_tokens(
        concatenated_df, get_tokenizer_path(tokenizer), "sections", rule="last"
    )
    assert collect_sorted_rows(counts_df.dropna(), "name", "n_tokens") == [
        ("a", 2),
        ("b", 0),
        ("c", 3),
    ]


def test_empty_input_and_unknown_rule(docs):
    assert attribute_tokens(docs([]), get_tokenizer_path()).collect() == []
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(docs([]), get_tokenizer_path(), rule="split")
