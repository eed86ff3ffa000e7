"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word pairs and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, and a softmax layer maps that to class probabilities.
Both are trained with stochastic gradient descent in NumPy on a bounded sample: each executor trains
on one shard from the same initialization, and the weights are averaged. Scoring reads the full text
of every document in a single pass with no shuffle.

Case and punctuation are preserved because they are strong quality signals. See
`wordvote.llm.documents` for how malformed rows are handled. An empty text is scored on its
end-of-text marker alone. With no labelled documents, every score is 0.5. If all labels belong to
one class, every score is biased toward that class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import resolve_binary_labels, select_document_texts
from wordvote.llm.words import split_words
from wordvote.operators.checkpoints import materialize, measure
from wordvote.ragged import Ragged, lengths_to_offsets
from wordvote.tasks import Columns, map_groups, map_chunks

EXAMPLES_PER_SHARD = 4096
TEXT_BYTES_PER_SHARD = 2**25

_N_CLASSES = 2
# The initial AdaGrad accumulator keeps rare buckets from overfitting to single examples. The output
# layer's rate is a fraction of the learning rate.
_INITIAL_SQUARES = 0.1
_OUTPUT_RATE = 0.003
# 32-bit golden ratio constant for multiplicative hashing.
_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    ``max_examples`` caps the training sample, which is selected by hashing document ids. Each shard
    is trained for ``epochs`` epochs, or more if needed to reach ``min_steps`` batches.
    """

    max_examples: int = 20_000
    bucket_bits: int = 18
    dimensions: int = 8
    pair_distances: tuple[int, ...] = (1, 2, 3)
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    epochs: int = 3
    min_steps: int = 150
    batch_size: int = 16
    learning_rate: float = 30.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per hash bucket and one softmax column per class."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: Settings


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> QualityModel:
    """Train on the documents that ``labels`` (doc_id, label) marks as good (1) or poor (0)."""
    texts = select_document_texts(docs)
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    labelled = resolve_binary_labels(labels).inside(texts.select("doc_id"))
    sampled_labels = labelled.orderBy(sample_key, "doc_id").limit(settings.max_examples)
    sample, shard_estimates = measure(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        by_rows=F.count("*") / EXAMPLES_PER_SHARD,
        by_bytes=F.zeroifnull(F.sum(F.octet_length("text"))) / TEXT_BYTES_PER_SHARD,
    )
    n_shards = max(1, math.ceil(max(shard_estimates.values())))
    shards = sample.withColumn("shard", F.pmod(F.hash("doc_id"), n_shards))
    shard_models = map_groups(
        shards.repartitionById(n_shards, "shard"),
        ["shard"],
        partial(_train_shard, settings=settings),
        "n_examples long, weights binary",
    )

    weighted_sum = np.zeros((2**settings.bucket_bits + _N_CLASSES, settings.dimensions))
    n_examples = 0
    for shard in materialize(shard_models).toLocalIterator():
        weighted_sum += (
            np.frombuffer(shard.weights, np.float32).reshape(weighted_sum.shape)
            * shard.n_examples
        )
        n_examples += shard.n_examples
    mean_weights = (weighted_sum / max(n_examples, 1)).astype(np.float32)
    return QualityModel(
        mean_weights[:-_N_CLASSES], mean_weights[-_N_CLASSES:].T, settings
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, score (probability of label 1) and predicted (1 if score >= 0.5)."""
    # The layers are linear, so the mean of per-bucket margins is the margin of the mean embedding.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(margins)
    score_batch = partial(
        _score_batch, margins=broadcast_margins, settings=model.settings
    )
    scores = map_chunks(
        select_document_texts(docs), score_batch, "doc_id long, score double"
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def features(texts: pa.Array | pa.ChunkedArray, settings: Settings) -> Ragged:
    """Hash each text's words, end-of-text marker, word pairs and character n-grams to buckets.

    A pair's hash is the difference of its word hashes. All pairs of identical words therefore share
    one bucket, so repetition is detected regardless of which word is repeated.
    """
    words = split_words(texts, fold_case=False)
    unigrams = words.hashes.holding(words.hashes.values.astype(np.uint32)).ending_in(
        _FACTOR
    )

    def extract_row_features(row: int) -> list[np.ndarray]:
        word_hashes = unigrams[row]
        pairs = (
            word_hashes[distance:] - word_hashes[:-distance]
            for distance in settings.pair_distances
        )
        return [
            word_hashes,
            *pairs,
            *_char_ngrams(words.letters[row], settings.char_ngrams),
        ]

    features_by_text = list(map(extract_row_features, range(len(unigrams))))
    hashes = np.concatenate([part for parts in features_by_text for part in parts])
    lengths = [sum(map(len, parts)) for parts in features_by_text]
    return Ragged(hashes >> (32 - settings.bucket_bits), lengths_to_offsets(lengths))


def _char_ngrams(
    text_bytes: np.ndarray, sizes: tuple[int, ...]
) -> Iterator[np.ndarray]:
    text = f" {text_bytes.tobytes().decode(errors='replace')} "
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = code_points * _FACTOR
    for size in range(1, max(sizes, default=0) + 1):
        if size > 1:
            hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[size - 1 :]) * _FACTOR
        if size in sizes:
            yield hashes


def _score_batch(
    batch: pa.RecordBatch, margins: Broadcast, settings: Settings
) -> Columns:
    buckets = features(batch["text"], settings)
    mean_margins = (
        buckets.holding(margins.value.take(buckets.values)).reduce() / buckets.lengths
    )
    return {"doc_id": batch["doc_id"], "score": (1 + np.tanh(mean_margins / 2)) / 2}


def _train_shard(shard: pa.Table, settings: Settings) -> Columns:
    shard = shard.sort_by("doc_id").combine_chunks()
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.standard_normal((settings.dimensions, _N_CLASSES), np.float32)

    batch_size = min(settings.batch_size, len(shard))
    epochs = max(
        settings.epochs, math.ceil(settings.min_steps * batch_size / len(shard))
    )
    order = np.concatenate([rng.permutation(len(shard)) for _ in range(epochs)])
    # As in AdaGrad, each bucket's step size decays with its accumulated squared gradients.
    accumulator = np.full(len(embeddings), _INITIAL_SQUARES, np.float32)
    for start in range(0, len(order), batch_size):
        rows = order[start : start + batch_size]
        active_buckets, frequencies = _shares(
            features(shard["text"].take(rows), settings), len(embeddings)
        )
        hidden = frequencies @ embeddings[active_buckets]
        logits = hidden @ output
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        errors[np.arange(len(rows)), labels[rows]] -= 1

        gradient = frequencies.T @ (errors @ output.T)
        accumulator[active_buckets] += np.einsum("ij,ij->i", gradient, gradient)
        learning_rate = settings.learning_rate * (1 - start / len(order))
        embeddings[active_buckets] -= (
            gradient * (learning_rate / np.sqrt(accumulator[active_buckets]))[:, None]
        )
        output -= _OUTPUT_RATE * learning_rate * hidden.T @ errors / len(rows)
    return {
        "n_examples": [len(shard)],
        "weights": [np.vstack([embeddings, output.T]).tobytes()],
    }


def _shares(buckets: Ragged, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets used in a batch and each text's normalized feature frequency in them."""
    bucket_to_column = np.zeros(n_buckets, np.int32)
    bucket_to_column[buckets.values] = 1
    active_buckets = np.flatnonzero(bucket_to_column > 0)
    bucket_to_column[active_buckets] = np.arange(len(active_buckets))
    frequencies = np.empty((len(buckets), len(active_buckets)), np.float32)
    for row, length in enumerate(buckets.lengths):
        frequencies[row] = np.bincount(
            bucket_to_column.take(buckets[row]), minlength=len(active_buckets)
        )
        frequencies[row] /= length
    return active_buckets, frequencies
