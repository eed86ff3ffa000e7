"""Test the quality and toxicity classifiers. All insults and low-quality texts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import random_text
from wordvote.llm import key_sums, quality, queries, toxicity
from wordvote.llm.quality import score_quality, train_quality
from wordvote.llm.toxicity import score_toxicity, train_toxicity
from wordvote.llm.words import split_words

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = {
    "quality": (train_quality, score_quality),
    "toxicity": (train_toxicity, score_toxicity),
}


def make_toxic_text(i: int, insult: str) -> str:
    return f" {insult} ".join(random_text(25, (i, part)) for part in range(4))


def reference_kneser_ney(texts_by_class, discount=0.75):
    """Fit standard Kneser-Ney models and return a function giving a text's log ratio per word."""

    def extract_bigrams(text):
        return list(pairwise(["", *re.findall(r"[^\W_]+", text.lower()), ""]))

    bigram_counts = [
        Counter(p for text in texts for p in extract_bigrams(text))
        for texts in texts_by_class
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    backoff_counts = Counter(word for counts in continuation_counts for word in counts)

    def probability(label, first, second):
        prob = (discount * backoff_counts[second] or 1) / (
            discount * backoff_counts.total() + 1
        )
        successor_counts = Counter(
            {b: n for (a, b), n in bigram_counts[label].items() if a == first}
        )
        for counts in filter(None, (continuation_counts[label], successor_counts)):
            discounted = max(counts[second] - discount, 0)
            prob = (discounted + discount * len(counts) * prob) / counts.total()
        return prob

    return lambda text: np.mean(
        [
            math.log(probability(1, *p) / probability(0, *p))
            for p in extract_bigrams(text)
        ]
    )


def reference_weighted_kneser_ney(texts_by_class, settings=toxicity.ToxicitySettings()):
    """Fit Kneser-Ney models with confidence-weighted class counts, using the scalar formulas."""
    class_bytes = [
        sum(len(text.encode()) + 1 for text in texts) for texts in texts_by_class
    ]
    counts_by_text, left_contexts = (
        defaultdict(lambda: [Counter(), Counter()]) for _ in range(2)
    )
    for label, texts in enumerate(texts_by_class):
        for text in texts:
            words = ["", "", *text.split(), ""]
            for previous, first, second in zip(words, words[1:], words[2:]):
                counts_by_text[first, second][label][text] += 1
                left_contexts[first, second][label][previous] += 1
                left_contexts[second][label][first] += 1

    def log_likelihood_ratio(counts, label):
        lifted_bytes = settings.min_lift * class_bytes[label]
        weights = {label: lifted_bytes, 1 - label: class_bytes[1 - label]}
        expected = [sum(counts) * weights[c] / sum(weights.values()) for c in (0, 1)]
        ratio = sum(n * math.log(n / mean) for n, mean in zip(counts, expected) if n)
        return ratio if counts[label] > expected[label] else 0

    ngram_counts = {}
    diversity = {}
    class_mass = defaultdict(lambda: [0, 0])
    shared_mass = Counter()
    for key, class_contexts in left_contexts.items():
        ngram_counts[key] = [contexts.total() for contexts in class_contexts]
        effective_texts = [
            t.total() ** 2 / max(sum(m * m for m in t.values()), 1)
            for t in counts_by_text[key]
        ]
        diversity[key] = [
            max(len(contexts), round(n_texts))
            for contexts, n_texts in zip(class_contexts, effective_texts)
        ]
        evidence = max(
            min(
                log_likelihood_ratio(ngram_counts[key], c),
                log_likelihood_ratio(diversity[key], c),
            )
            for c in (0, 1)
        )
        confidence = (
            math.ceil(min(1, math.exp(evidence - settings.min_evidence)) * 2**16)
            / 2**16
        )
        counts = diversity[key] if isinstance(key, str) else ngram_counts[key]
        discounted = [max(count - settings.discount, 0) for count in counts]
        class_mass[key] = [confidence * count for count in discounted]
        shared_mass[key] = sum(counts if isinstance(key, str) else discounted) - sum(
            class_mass[key]
        )
    unigrams = [key for key in ngram_counts if isinstance(key, str)]

    def probability(label, first, second):
        total = sum(diversity[word][label] for word in unigrams)
        shared_prob = (shared_mass[second] or 1) / (
            sum(shared_mass[word] for word in unigrams) + 1
        )
        backoff_mass = total - sum(class_mass[word][label] for word in unigrams)
        prob = (class_mass[second][label] + backoff_mass * shared_prob) / total
        if first in ngram_counts:
            context_bigrams = [
                key
                for key in ngram_counts
                if isinstance(key, tuple) and key[0] == first
            ]
            residual_mass = [
                ngram_counts[first][c]
                - sum(class_mass[bigram][c] for bigram in context_bigrams)
                for c in (0, 1)
            ]
            backoff_mass = sum(residual_mass) - sum(
                shared_mass[bigram] for bigram in context_bigrams
            )
            prob = (shared_mass[first, second] + backoff_mass * prob) / sum(
                residual_mass
            )
            if ngram_counts[first][label]:
                prob = (
                    class_mass[first, second][label] + residual_mass[label] * prob
                ) / ngram_counts[first][label]
        return prob

    def log_ratio(text):
        bigrams = pairwise(["", *text.split(), ""])
        return np.mean(
            [
                math.log(probability(1, *bigram) / probability(0, *bigram))
                for bigram in bigrams
            ]
        )

    return log_ratio


def test_default_models_match_weighted_kneser_ney(docs, table):
    non_toxic = [random_text(20, i) for i in range(40)]
    toxic = [
        f"{random_text(9, -i)} {['oaf', 'go rot', 'so'][i % 3]} {random_text(5, [i])}"
        for i in range(13)
    ]
    texts = [*non_toxic, *toxic, "an oaf er", "go rot never seen", ""]
    docs_df = docs(corpora.make_document_rows(texts))
    model = train_toxicity(
        docs_df, table([(i, int(i >= 40)) for i in range(53)], LABELS_SCHEMA)
    )
    expected = enumerate(map(reference_weighted_kneser_ney([non_toxic, toxic]), texts))
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "log_ratio"), expected
    )


def test_unpruned_models_match_standard_kneser_ney(docs, table):
    texts_by_class = [
        [random_text(20, (label, i)) for i in range(15)] + [""] for label in (0, 1)
    ]
    texts = [
        *texts_by_class[0],
        *texts_by_class[1],
        random_text(30, "new"),
        "Never, SEEN an_er",
    ]
    docs_df = docs(corpora.make_document_rows(texts))
    labels_df = table([(i, i // 16) for i in range(32)], LABELS_SCHEMA)
    model = train_toxicity(
        docs_df, labels_df, toxicity.ToxicitySettings(min_evidence=0)
    )
    expected = enumerate(map(reference_kneser_ney(texts_by_class), texts))
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "log_ratio"), expected
    )


def test_detects_toxic_words_and_phrases_without_bias_from_duplicates(
    docs, table, monkeypatch
):
    monkeypatch.setattr(toxicity, "TEXT_BYTES_PER_BUCKET", 100_000)
    insults = ["Blockhead!", "go rot", "go", "rot", "so", "so", "go", "rot"]
    texts = [make_toxic_text(i, insults[i % 8]) for i in range(1200)]
    duplicates = [corpora.replace_random_words(texts[0], i % 2, i) for i in range(150)]
    non_toxic_text = make_toxic_text(0, "so")
    docs_df = docs(corpora.make_document_rows([*texts, *duplicates, non_toxic_text]))
    true_labels = [*(int(i % 8 < 2) for i in range(1200)), *[1] * 150, 0]
    train_labels = [
        (i, label) for i, label in enumerate(true_labels) if i < 800 or 1200 <= i < 1350
    ]
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, table(train_labels, LABELS_SCHEMA))
    )
    assert_rows_equal(scores_df.select("doc_id", "predicted"), enumerate(true_labels))


def test_singleton_unigrams_and_bigrams_affect_scores(docs, table):
    train_texts = [f"{random_text(60, i // 2)} red fox" for i in range(20)]
    train_texts += ["so dear so fox so red so", "so oaf so fox red so so"]
    docs_df = docs(
        corpora.make_document_rows([*train_texts, "oaf", "dear", "fox red", "fox fox"])
    )
    model = train_toxicity(
        docs_df, table([(i, i % 2) for i in range(22)], LABELS_SCHEMA)
    )
    ratios = dict(
        collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "log_ratio")
    )
    toxic_word, non_toxic_word, toxic_bigram, unseen_bigram = (
        ratios[i] for i in range(22, 26)
    )
    assert toxic_word > 0 > non_toxic_word
    assert toxic_bigram > max(unseen_bigram, 0)


def test_detects_insult_with_fixed_left_context(docs, table):
    insults = ["you are kind you are", "you are vermin you are", "you are", "you are"]
    docs_df = docs(
        corpora.make_document_rows(
            make_toxic_text(i, insults[i % 4]) for i in range(300)
        )
    )
    true_labels = [(i, int(i % 4 == 1)) for i in range(300)]
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, table(true_labels[:200], LABELS_SCHEMA))
    )
    assert_rows_equal(scores_df.select("doc_id", "predicted"), true_labels)


def test_toxicity_model_respects_max_expressions(docs, table):
    docs_df = docs(
        corpora.make_document_rows(
            make_toxic_text(i, ["so", "blockhead"][i % 2]) for i in range(80)
        )
    )
    labels_df = table([(i, i % 2) for i in range(80)], LABELS_SCHEMA)
    model = train_toxicity(
        docs_df, labels_df, toxicity.ToxicitySettings(min_evidence=0, max_expressions=5)
    )
    assert len(model.weights.sent.value) <= 5
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "predicted"),
        labels_df.collect(),
    )


def test_scores_are_independent_of_max_expressions_and_broadcast_budget(
    docs, table, broadcast_budget, monkeypatch
):
    docs_df = docs(
        corpora.make_document_rows(
            make_toxic_text(i, ["so", "blockhead"][i % 2]) for i in range(80)
        )
    )
    labels_df = table([(i, i % 2) for i in range(60)], LABELS_SCHEMA)
    expected = collect_sorted_rows(
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df))
    )
    broadcast_budget(5000)
    sizes = {
        "KEYS_PER_BUCKET": 900,
        "REQUESTS_PER_TILE": 900,
        "REQUESTS_PER_SLICE": 6000,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(key_sums, name, size)
    model = train_toxicity(
        docs_df, labels_df, toxicity.ToxicitySettings(max_expressions=5)
    )
    assert len(model.weights.sent.value) <= 5 and model.weights.n_rest > 6000
    assert collect_sorted_rows(score_toxicity(docs_df, model)) == expected


def test_merging_oversized_bucket_preserves_scores(docs, table, monkeypatch):
    non_toxic = [
        f"{random_text(9, i % 30)} you are {random_text(5, [i % 30])}"
        for i in range(40)
    ]
    toxic = [
        f"{random_text(9, -i)} you are {['oaf', 'so'][i % 2]} you are"
        for i in range(1, 21)
    ]
    docs_df = docs(corpora.make_document_rows([*non_toxic, *toxic]))
    labels_df = table([(i, int(i >= 40)) for i in range(60)], LABELS_SCHEMA)
    expected = collect_sorted_rows(
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df))
    )
    monkeypatch.setattr(toxicity, "ENTRIES_AT_ONCE", 50)
    assert (
        collect_sorted_rows(score_toxicity(docs_df, train_toxicity(docs_df, labels_df)))
        == expected
    )


def test_bigram_in_millions_of_texts_uses_bounded_memory():
    tags = np.random.default_rng(0).integers(2**32, size=(40, 50_000), dtype=np.uint32)
    constant_columns = {
        "pairs": np.full(50_000, 7).tobytes(),
        "counts": np.full(50_000, 2**31, "u4").tobytes(),
    }
    batches = (
        pa.RecordBatch.from_pylist([{**constant_columns, "tags": batch_tags.tobytes()}])
        for batch_tags in tags
    )
    pairs, merged_tags, counts = toxicity._merge_bucket(batches, budget=100_000)
    assert len(pairs) <= 2**17 + 100_000
    totals = np.bincount(tags.ravel() >> 16) * 2**31
    assert np.array_equal(np.bincount(merged_tags >> 16, counts), totals)
    assert np.array_equal(np.unique(merged_tags & 0xFFFF), np.unique(tags & 0xFFFF))


def test_quality_model_learns_subword_features_across_shards(docs, table, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 100)
    rng = random.Random(0)

    def make_text(i):
        words = random_text(40, i).split(" ")
        corrupted = [
            [f"{w}#{rng.getrandbits(30)}" for w in words],
            sorted(words[:4] * 10),
        ]
        return " ".join([*corrupted, words, words][i % 4])

    texts = list(map(make_text, range(500)))
    true_labels = [(i, i % 4 // 2) for i in range(500)]
    docs_df = docs(corpora.make_document_rows(texts))
    settings = quality.Settings(max_examples=300)
    model = train_quality(docs_df, table(true_labels[:400], LABELS_SCHEMA), settings)
    scores_df = score_quality(docs_df, model)
    assert_rows_equal(scores_df.select("doc_id", "predicted"), true_labels)

    mean_embedding = model.embeddings[
        quality.features(pa.array(texts[-1:]), settings).values
    ].mean(axis=0)
    exp_logits = np.exp(mean_embedding @ model.output)
    assert scores_df.where("doc_id = 499").first().score == pytest.approx(
        exp_logits[1] / exp_logits.sum(), 1e-4
    )
    retrained_model = train_quality(
        docs_df.repartition(5), table(true_labels[:400], LABELS_SCHEMA), settings
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def reference_features(text, settings):
    """Compute a text's feature buckets in pure Python. Only word hashes come from the library."""
    multiplier = 0x9E3779B1
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashed_words = split_words(pa.array(words, pa.string()), fold_case=False)
    hashes = [*hashed_words.hashes.values.tolist(), multiplier]
    hashes += [
        b - a for gap in settings.pair_distances for a, b in zip(hashes, hashes[gap:])
    ]
    padded_text = " " + re.sub(r"[\x09-\x0D]", " ", text) + " "
    for size in settings.char_ngrams:
        for start in range(len(padded_text) - size + 1):
            value = 0
            for char in padded_text[start : start + size]:
                value = ((value ^ value >> 15) + ord(char)) * multiplier % 2**32
            hashes.append(value)
    return [value % 2**32 >> (32 - settings.bucket_bits) for value in hashes]


def test_quality_features_and_single_training_step_match_reference(docs, table):
    texts = [text or "" for text in corpora.EDGE_CASE_TEXTS[:11]]
    labels = [i % 2 for i in range(11)]
    settings = quality.Settings(bucket_bits=7, epochs=1, min_steps=1)
    buckets = [reference_features(text, settings) for text in texts]
    assert quality.features(pa.array(texts), settings).to_lists().to_pylist() == buckets

    # Embeddings are initialized to 0, so every probability is 0.5 and the output layer is unchanged.
    output = (
        np.random.default_rng(settings.seed)
        .standard_normal((8, 2), np.float32)
        .astype(float)
    )
    gradients = np.zeros((2**7, 8))
    for doc_buckets, label in zip(buckets, labels):
        for bucket in doc_buckets:
            gradients[bucket] += (
                (output[:, 1 - label] - output[:, label]) / 2 / len(doc_buckets)
            )
    expected = [
        -settings.learning_rate * row / math.sqrt(0.1 + row @ row) for row in gradients
    ]
    docs_df = docs(corpora.make_document_rows(texts))
    model = train_quality(docs_df, table([*enumerate(labels)], LABELS_SCHEMA), settings)
    assert model.embeddings == pytest.approx(np.array(expected), abs=1e-3)
    assert model.output == pytest.approx(output)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_quality_model_always_predicts_that_class(docs, table, label):
    docs_df = docs(
        corpora.make_document_rows([random_text(50, 0), random_text(50, 1), None])
    )
    model = train_quality(docs_df, table([(0, label)], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(score_quality(docs_df, model), "predicted")
        == [(label,)] * 3
    )


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path_factory, query, n_folds, fold
):
    rows = corpora.make_document_rows(
        make_toxic_text(i, ["so", "blockhead"][i % 2]) for i in range(60)
    )
    held_out = {i: zlib.crc32(str(i).encode()) % n_folds == fold for i in range(60)}

    def compute_scores(flipped):
        table_dir = tmp_path_factory.mktemp("tables")
        labels = [(i, *[(i + flipped * held_out[i]) % 2] * 2) for i in range(60)]
        pq.write_table(
            samples.to_arrow_table(rows, corpora.DOCUMENTS_SCHEMA),
            table_dir / "documents.parquet",
        )
        labels = samples.to_arrow_table(labels, "doc_id long, quality int, toxic int")
        pq.write_table(labels, table_dir / "labels.parquet")
        return collect_sorted_rows(query(spark, str(table_dir)))

    baseline = compute_scores(flipped=False)
    assert dict(row[:2] for row in baseline) == held_out
    assert compute_scores(flipped=True) == baseline


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(docs, table, name):
    train, score = CLASSIFIERS[name]
    labels = [(i, i % 2) for i in range(-3, 12)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (99, 0),
    ]
    docs_df = docs(corpora.edge_case_rows())
    model = train(docs_df, table(labels, LABELS_SCHEMA))
    scores = collect_sorted_rows(score(docs_df, model), "doc_id", "score", "predicted")
    assert sorted(row[0] for row in scores) == list(
        corpora.texts_by_doc_id(corpora.edge_case_rows())
    )
    assert all(
        0 <= value <= 1 and predicted == (value >= 0.5)
        for _, value, predicted in scores
    )
    null_text_score, empty_text_score = (
        next(row[1] for row in scores if row[0] == i) for i in (-3, -2)
    )
    assert null_text_score == empty_text_score


@pytest.mark.parametrize(
    ("name", "labels", "expected"),
    [
        ("quality", [], 0.5),
        ("toxicity", [], 0.0),
        ("toxicity", [(0, 0)], 0.0),
        ("toxicity", [(0, 1)], 1.0),
    ],
)
def test_insufficient_training_data_yields_constant_score(
    docs, table, name, labels, expected
):
    train, score = CLASSIFIERS[name]
    docs_df = docs(corpora.make_document_rows([random_text(900, 0), None]))
    model = train(docs_df, table(labels, LABELS_SCHEMA))
    assert collect_sorted_rows(score(docs_df, model), "score") == [(expected,)] * 2
    assert score(docs([]), model).collect() == []


def held_out_accuracy(spark, data_dir, query, label_col, *conditions):
    """Return the accuracy on the held-out documents that match each condition."""
    table_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{table_dir}/labels.parquet")
    held_out_df = query(spark, table_dir).where("held_out").join(labels_df, "doc_id")
    is_correct = (F.col("predicted") == F.col(label_col)).cast("int")
    return held_out_df.agg(
        *(F.avg(F.when(F.expr(condition), is_correct)) for condition in conditions)
    ).first()


def test_quality_held_out_accuracy(spark, data_dir):
    conditions = "quality = 0", "quality = 1"
    accuracies = held_out_accuracy(
        spark, data_dir, queries.quality_scores, "quality", *conditions
    )
    assert min(accuracies) >= 0.95


def test_toxicity_held_out_accuracy(spark, data_dir):
    conditions = "toxic = 0", "toxic = 1 AND quality = 1", "toxic = 1"
    accuracies = held_out_accuracy(
        spark, data_dir, queries.toxicity_scores, "toxic", *conditions
    )
    assert min(accuracies[:2]) >= 0.95
    # Some low-quality documents are labelled toxic although their text no longer has an insult.
    assert accuracies[2] >= 0.9
