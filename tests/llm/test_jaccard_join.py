"""Tests for the Jaccard similarity join and its underlying connected components algorithm."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, random_text
from wordvote.llm import jaccard_join as module
from wordvote.llm import queries, queries_sql, set_groups
from wordvote.llm.components import connected_components
from wordvote.llm.jaccard_join import jaccard_join
from wordvote.llm.set_groups import SetGroup, ParitySketch, similar_pairs
from wordvote.ragged import Ragged


def brute_force(rows, width=5, threshold="0.8"):
    texts = corpora.texts_by_doc_id(rows)
    shingles = {
        i: corpora.shingle_set(corpora.words(text), width) for i, text in texts.items()
    }
    edges = corpora.similar_pairs(shingles, threshold)
    roots = corpora.components(shingles, edges)
    degrees = Counter(i for edge in edges for i in edge)
    return [(i, len(shingles[i]), roots[i], degrees[i]) for i in shingles]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with near-threshold pairs, long chains, templates and heavy boilerplate."""
    rng = random.Random(0)
    chain_words = random_text(400, "chain").split(" ")
    boundary_texts = [
        " ".join(f"w{i}" for i in range(n_words)) for n_words in (44, 54, 43)
    ]
    texts = [
        *boundary_texts,
        *(
            replace_random_words(random_text(120, i % 3), rng.randint(0, 4), i)
            for i in range(150)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 300, 5)),
        *(f"{random_text(40, 'form')} serial{i // 2}" for i in range(40)),
        *(f"{random_text(40, 'hub')} {random_text(6 * (i > 0), i)}" for i in range(12)),
        *(f"{random_text(40, 'no hub')} {random_text(6, -i)}" for i in range(1, 12)),
        *(
            f"{random_text(rng.randint(1, 40), (i, i))}\n{random_text(30, 'footer')}"
            for i in range(60)
        ),
    ]
    rng.shuffle(texts)
    return corpora.make_document_rows(texts, first_id=100)


def test_matches_brute_force_on_edge_cases_and_near_duplicates(docs):
    rows = corpora.edge_case_rows() + make_near_duplicate_corpus()
    assert_rows_equal(jaccard_join(docs(rows)), brute_force(rows))


def test_matches_brute_force_with_small_groups_shards_and_broadcast_budget(
    docs, broadcast_budget, monkeypatch
):
    broadcast_budget(500)
    monkeypatch.setattr(module, "SHINGLES_PER_SHARD", 3000)
    joined_df = jaccard_join(
        docs(make_near_duplicate_corpus()), width=3, threshold=0.7, group_size=7
    )
    assert_rows_equal(joined_df, brute_force(make_near_duplicate_corpus(), 3, "0.7"))


def test_dense_cluster_avoids_all_pairs_comparison_without_link_counts(
    docs, monkeypatch
):
    pair_counts = []
    original_compare = set_groups._compare

    def compare_spy(groups, candidate_pairs, threshold):
        pair_counts.append(candidate_pairs.count())
        return original_compare(groups, candidate_pairs, threshold)

    def make_near_duplicate(i):
        words = random_text(200, "crowd").split(" ")
        return " ".join(
            word for pos, word in enumerate(words) if pos not in (i % 97, 100 + i % 89)
        )

    monkeypatch.setattr(set_groups, "_compare", compare_spy)
    rows = make_near_duplicate_corpus() + corpora.make_document_rows(
        map(make_near_duplicate, range(900)), first_id=1000
    )
    joined_df = jaccard_join(docs(rows), group_size=10, count_links=False)
    assert_rows_equal(joined_df, [row[:3] for row in brute_force(rows)])
    # An all-pairs comparison of the dense cluster's 90 groups alone would need 4005 pairs.
    assert sum(pair_counts) < 300


def test_star_clusters_spanning_many_groups_stay_connected_without_link_counts(docs):
    texts = [
        replace_random_words(random_text(120, i % 4), 2 * (i >= 4), i)
        for i in range(280)
    ]
    random.Random(0).shuffle(texts)
    rows = corpora.make_document_rows(texts)
    joined_df = jaccard_join(docs(rows), group_size=6, count_links=False)
    assert_rows_equal(joined_df, [row[:3] for row in brute_force(rows)])


@pytest.mark.parametrize("n_docs", [500, 2000])
def test_prunes_boilerplate_candidates_before_fetching_matrices(
    docs, monkeypatch, n_docs
):
    counts = Counter()
    original_filter = set_groups._promising

    def filter_spy(groups, candidate_pairs, threshold):
        filtered_pairs = original_filter(groups, candidate_pairs, threshold)
        counts.update(met=candidate_pairs.count(), fetched=filtered_pairs.count())
        return filtered_pairs

    monkeypatch.setattr(set_groups, "_promising", filter_spy)
    rng = random.Random(0)
    boilerplate = [random_text(15, ("stock", i)) for i in range(40)]
    texts = [" ".join(rng.sample(boilerplate, 8)) for _ in range(n_docs)]
    rows = corpora.make_document_rows(
        texts + [replace_random_words(text, 2, i) for i, text in enumerate(texts[:10])]
    )
    joined_df = jaccard_join(docs(rows), group_size=16, count_links=False)
    assert_rows_equal(joined_df, [row[:3] for row in brute_force(rows)])
    assert counts["met"] > n_docs and 0 < counts["fetched"] <= 20


def test_parity_sketches_have_no_false_negatives_across_widths():
    rng = np.random.default_rng(0)
    tokens = rng.integers(2**64, size=3000, dtype=np.uint64)
    n_pruned = 0
    for size, shift, filler_size in rng.integers([5, 0, 1], [300, 60, 1500], (500, 3)):
        sketch = ParitySketch.of(
            np.array([size]), Ragged.of([tokens[:size]], np.uint64)
        )
        other_sets = Ragged.of(
            [tokens[shift : size + shift], tokens[-filler_size:]], np.uint64
        )
        is_candidate = sketch.may_link(
            ParitySketch.of(other_sets.lengths, other_sets), Fraction(4, 5)
        )
        assert is_candidate or 5 * (size - shift) < 4 * (size + shift)
        n_pruned += not is_candidate
    assert n_pruned > 300


def test_empty_input(docs):
    assert jaccard_join(docs([])).collect() == []


def test_skips_incidence_matrix_when_group_union_overlap_is_too_low(monkeypatch):
    def make_group(*sets):
        members = np.array([range(len(sets)), list(map(len, sets)), [1] * len(sets)])
        return SetGroup.of(members, Ragged.of(sets, np.uint64))

    target = make_group(range(10), range(5, 15))
    expanded_groups = []
    original_incidence = SetGroup.incidence
    monkeypatch.setattr(
        SetGroup,
        "incidence",
        lambda *args: expanded_groups.append(args[0]) or original_incidence(*args),
    )
    assert not len(similar_pairs(make_group(range(8, 18)), target, Fraction(4, 5))[0])
    assert not any(group is target for group in expanded_groups)

    pairs = similar_pairs(
        make_group(range(3, 13), range(6, 15), range(8, 18)), target, Fraction(4, 5)
    )
    assert np.transpose(pairs).tolist() == [[1, 1]]


def test_connected_components_across_many_blocks(table):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1200), 200)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(600)), (5000, 5000)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    roots = corpora.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(edges, "node long, other long"), edges_per_block=150
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_query_matches_sql(spark, table_dir):
    assert_matches_sql(
        queries.near_copies(spark, table_dir), queries_sql.NEAR_COPIES, table_dir
    )
