"""Tests for mixing sources according to target weights."""

import itertools
import math
import re
from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm import corpora
from wordvote.llm import queries
from wordvote.llm.mixing import MixConfig, mix_sources, plan_mix
from wordvote.operators import ranking


def brute_force(sizes, weights, budget, max_rate):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped
        )
        targets |= {
            s: min(budget_per_weight * weights[s], max_rate * sizes[s])
            for s in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] < budget_per_weight * weights[source]
        }
        remaining_budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


def assign_cyclic_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return dict(zip(sorted_sources, itertools.cycle((5, 2, 1))))


def get_source_targets(mix):
    return mix.allot(mix.sizes).select("row.source", "target").distinct()


@pytest.mark.parametrize("many_sources", [False, True])
def test_redistributes_excess_from_capped_sources(
    docs, broadcast_budget, monkeypatch, many_sources
):
    if many_sources:
        broadcast_budget(300)
        monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 2)
    sizes = {
        "a": 3,
        "B": 900,
        "～": 40,
        "\U0001f33e": 200,
        "": 70,
        "empty": 0,
        None: 500,
    }
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    expected = brute_force(sizes, assign_cyclic_weights(sizes), 1.5, 2.0)
    assert_rows_equal(
        get_source_targets(plan_mix(docs(rows), queries.MIX_CONFIG)), expected.items()
    )


def test_oversized_budget_caps_every_positive_weight_source(docs):
    rows = [(1, "a b", "x"), (2, "a", None), (3, "a", "unlisted"), (4, "a", "refused")]
    mix = plan_mix(
        docs(rows), MixConfig({"x": 1, None: 9, "refused": -1}, budget=50, max_rate=3)
    )
    assert_rows_equal(
        get_source_targets(mix),
        [("x", 6.0), (None, 3.0), ("unlisted", 0.0), ("refused", 0.0)],
    )


def test_resamples_documents_at_source_rate(docs):
    rows = [(i, "one two", "hot" if i % 4 else "rare") for i in range(8000)]
    config = MixConfig({"hot": 3, "rare": 5})
    mixed_df = mix_sources(docs(rows), config)
    assert mixed_df.columns == docs(rows).columns
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(mixed_df)
    )

    copies = Counter(row.doc_id for row in mixed_df.collect())
    for source_name, rate in (("hot", 0.5), ("rare", 2.5)):
        counts = [copies[i] for i, _, source in rows if source == source_name]
        assert set(counts) == {int(rate), int(rate) + 1}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.04)
    reordered_df = mix_sources(docs(rows[::-1]).coalesce(1), config)
    assert collect_sorted_rows(reordered_df, "doc_id") == collect_sorted_rows(
        mixed_df, "doc_id"
    )
    reseeded_df = mix_sources(docs(rows), MixConfig(config.weights, seed=1))
    assert collect_sorted_rows(reseeded_df, "doc_id") != collect_sorted_rows(
        mixed_df, "doc_id"
    )


@pytest.mark.parametrize(
    "rows", [corpora.edge_case_rows()[3:], [(1, None, None)], []], ids=len
)
def test_treats_each_edge_case_row_as_one_document(docs, rows):
    mixed_df = mix_sources(docs(rows), MixConfig((1,), budget=2, max_rate=2))
    has_words = any(text for _, text, _ in rows)
    expected = [*corpora.texts_by_doc_id(rows).items()] * 2 * has_words
    assert_rows_equal(
        [(row.doc_id, row.text or "") for row in mixed_df.collect()], expected
    )


def test_query_reports_sizes_targets_and_sampled_words(spark, table_dir):
    docs_by_id = {
        row.doc_id: row for row in queries.read_documents(spark, table_dir).collect()
    }
    sizes = Counter()
    result = queries.source_mix(spark, table_dir).collect()
    for row in docs_by_id.values():
        sizes[row.source] += len(corpora.words(row.text))
    targets = brute_force(sizes, assign_cyclic_weights(sizes), 1.5, 2)
    assert len(result) == len(docs_by_id)
    for doc_id, size, source_size, target, n_sampled in result:
        source = docs_by_id[doc_id].source
        assert (size, source_size) == (
            len(corpora.words(docs_by_id[doc_id].text)),
            sizes[source],
        )
        assert target == pytest.approx(targets[source]) and n_sampled in (
            0,
            size,
            2 * size,
        )
    assert sum(row.taken for row in result) == pytest.approx(
        1.5 * sizes.total(), rel=0.05
    )

    # Each document's last copy is a Bernoulli trial, so allow a few standard deviations per source.
    for source, target in targets.items():
        source_rows = [row for row in result if docs_by_id[row.doc_id].source == source]
        prob = target / sizes[source] % 1
        stddev = math.sqrt(prob * (1 - prob) * sum(row.size**2 for row in source_rows))
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= 3.5 * stddev + 1e-6
        )
