"""Document scoring with a causal self-attention model trained on the corpus itself.

Texts are lowercased (A-Z), whitespace-normalized, encoded once into subword token ids, and
materialized. Training covers every token of every training document, in rounds. All shards of a
round start from the same weights, each runs stochastic gradient descent in one task, and their
weight deltas are averaged. The first round has one shard, and each later round is several times
larger than all previous ones combined, so a corpus of any size needs few rounds. Between rounds the
model takes only a few megabytes on the driver, and losing an executor loses only its shards.

The model is defined in `wordvote.llm.attention`. Scoring needs no shuffle.

Malformed rows are handled as described in `wordvote.llm.documents`. A text without words encodes to
just the end token. With no training data, the model gives all tokens the same probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.attention import (
    AttentionNetwork,
    NetworkShape,
    HuffmanTree,
    build_windows,
)
from wordvote.llm.documents import select_document_texts
from wordvote.llm.encoding import get_vocab_size, sanitize_text, load_encoder
from wordvote.llm.words import normalize_text
from wordvote.operators.checkpoints import materialize, releasing_shuffles
from wordvote.operators.dense import sum_by_index
from wordvote.ragged import Ragged
from wordvote.tasks import (
    Batches,
    Columns,
    map_groups_in_batches,
    map_groups,
    map_partitions,
    map_chunks,
    split_batches,
)

# The cumulative amount of training data grows by this factor with each round.
ROUND_GROWTH = 8
SHARDS_PER_SUM = 64

# Smoothing pseudocount, so that tokens unseen in training never give a text zero probability.
_UNSEEN_COUNT = 0.1
_IDS_SCORED_AT_ONCE = 2**16
_CHANGES = "shard long, n_ids long, places binary, changes binary"


@dataclass(frozen=True)
class Settings:
    """Model architecture and training hyperparameters.

    The first round has ``first_shard_ids`` tokens, and runs for multiple epochs if that gives fewer
    than ``min_steps`` batches. Later shards have up to ``shard_ids``, which bounds task memory.
    """

    shape: NetworkShape = NetworkShape()
    first_shard_ids: int = 2**21
    shard_ids: int = 2**23
    batch_ids: int = 2**14
    min_steps: int = 100
    learning_rate: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class EncodedCorpus:
    """Tokenized ``rows`` of doc_id and ``ids``, each ending in ``end_id``, the largest token id."""

    rows: DataFrame
    end_id: int

    def where(self, condition: Column) -> EncodedCorpus:
        """Filter the documents by a condition on doc_id."""
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and the number of tokens they were trained on."""

    settings: Settings
    tree: HuffmanTree
    state: np.ndarray
    end_id: int
    n_learned: int = 0

    def windows(self, ids: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build the context windows of each text in the ``ids`` column of an `EncodedCorpus`."""
        sequences = Ragged.from_binary(ids, np.min_scalar_type(self.end_id))
        return build_windows(
            sequences, self.settings.shape, self.end_id, self.end_id + 1
        )


def encode_subwords(docs: DataFrame, tokenizer: str) -> EncodedCorpus:
    """Tokenize and materialize all documents. The end id is outside the tokenizer's vocabulary."""
    end_id = get_vocab_size(tokenizer)
    texts = select_document_texts(docs).withColumn("text", sanitize_text("text"))
    encode = partial(_encode_batch, tokenizer=tokenizer, end_id=end_id)
    encoded_df = map_chunks(texts, encode, "doc_id long, ids binary")
    return EncodedCorpus(materialize(encoded_df, as_table=True), end_id)


def train_language_model(
    training: EncodedCorpus, settings: Settings = Settings()
) -> LanguageModel:
    """Build the output Huffman tree from token counts, then train on every document."""
    count_tokens = partial(_count, end_id=training.end_id)
    partial_counts = map_partitions(
        training.rows.select("ids"), count_tokens, "place long, value long"
    )
    counts = sum_by_index(partial_counts, training.end_id + 1)
    tree = HuffmanTree.of(counts + _UNSEEN_COUNT, settings.shape.fan_out)
    state = AttentionNetwork.untrained(settings.shape, tree, settings.seed).state
    model = LanguageModel(settings, tree, state, training.end_id)

    n_ids = int(counts.sum())
    doc_hash = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), n_ids)
    for start, end, n_shards in _plan_rounds(n_ids, settings):
        sharded_df = training.rows.withColumn(
            "shard", (doc_hash % n_shards).cast("int")
        )
        model = _train_round(
            model, sharded_df.where((doc_hash >= start) & (doc_hash < end)), n_shards
        )
    return model


def score_subwords(documents: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_ids (including the end token) and the log10 probability as ``score``."""
    task = partial(
        _score_batch, sent=documents.rows.sparkSession.sparkContext.broadcast(model)
    )
    return map_chunks(
        documents.rows, task, "doc_id long, n_ids long, score double", by="ids"
    )


def _plan_rounds(n_ids: int, settings: Settings) -> Iterator[tuple[int, int, int]]:
    """Yield each round's hash range, whose size approximates its token count, and shard count."""
    start = 0
    end = min(settings.first_shard_ids, n_ids)
    while start < n_ids:
        min_shards = min(ROUND_GROWTH, (end - start) // settings.first_shard_ids)
        yield start, end, max(math.ceil((end - start) / settings.shard_ids), min_shards)
        start, end = end, min(end * ROUND_GROWTH, n_ids)


def _train_round(
    model: LanguageModel, shards: DataFrame, n_shards: int
) -> LanguageModel:
    """Update the model with the mean of the shards' weight deltas, weighted by token count."""
    spark = shards.sparkSession
    train = partial(_train_shard, sent=spark.sparkContext.broadcast(model))
    deltas = map_groups(
        shards.repartitionById(n_shards, "shard"), ["shard"], train, _CHANGES
    )
    while n_shards > 1:
        regrouped = deltas.withColumn("shard", F.floor(F.col("shard") / SHARDS_PER_SUM))
        deltas = map_groups_in_batches(
            regrouped, ["shard"], partial(_add_up, size=len(model.state)), _CHANGES
        )
        n_shards = math.ceil(n_shards / SHARDS_PER_SUM)
    with releasing_shuffles(spark):
        total = deltas.toArrow()
    state = model.state.copy()
    n_ids = int(total["n_ids"].to_numpy().sum())
    indices, delta_sums = _decode_weight_deltas(total)
    state[indices] += delta_sums / max(n_ids, 1)
    return replace(model, state=state, n_learned=model.n_learned + n_ids)


def _encode_batch(batch: pa.RecordBatch, tokenizer: str, end_id: int) -> Columns:
    ids = (
        load_encoder(tokenizer).encode(normalize_text(batch["text"])).ending_in(end_id)
    )
    downcast_ids = ids.holding(ids.values.astype(np.min_scalar_type(end_id)))
    return {"doc_id": batch["doc_id"], "ids": downcast_ids.to_binary()}


def _count(batches: Batches, end_id: int) -> Iterator[Columns]:
    counts = np.zeros(end_id + 1, np.int64)
    for batch in split_batches(batches, "ids"):
        ids = Ragged.from_binary(batch["ids"], np.min_scalar_type(end_id))
        counts += np.bincount(ids.values, minlength=len(counts))
    yield {"place": np.flatnonzero(counts), "value": counts[counts > 0]}


def _train_shard(shard: pa.Table, sent: Broadcast) -> Columns:
    model, settings = sent.value, sent.value.settings
    network = AttentionNetwork(settings.shape, model.tree, model.state.copy())
    windows = model.windows(shard.sort_by("doc_id")["ids"]).values
    n_batches = math.ceil(len(windows) * settings.shape.stride / settings.batch_ids)
    rng = np.random.default_rng(settings.seed)
    for _ in range(1 if model.n_learned else math.ceil(settings.min_steps / n_batches)):
        for batch_indices in np.array_split(rng.permutation(len(windows)), n_batches):
            network.learn(windows.take(batch_indices, axis=0), settings.learning_rate)
    n_ids = np.count_nonzero(windows[:, -settings.shape.stride :] <= model.end_id)
    return _encode_weight_deltas(
        shard["shard"][0].as_py(), n_ids, (network.state - model.state) * n_ids
    )


def _add_up(batches: Batches, size: int) -> Columns:
    total, n_ids = np.zeros(size), 0
    for batch in batches:
        total += np.bincount(*_decode_weight_deltas(batch), size)
        n_ids += batch["n_ids"].to_numpy().sum()
    return _encode_weight_deltas(batch["shard"][0].as_py(), n_ids, total)


def _encode_weight_deltas(shard: int, n_ids: int, changes: np.ndarray) -> Columns:
    """Encode only nonzero deltas, since a shard leaves most tokens and tree nodes untouched."""
    indices = np.flatnonzero(changes).astype(np.int32)
    packed = {
        "places": [indices.tobytes()],
        "changes": [changes[indices].astype("f4").tobytes()],
    }
    return {"shard": [shard], "n_ids": [n_ids], **packed}


def _decode_weight_deltas(
    changes: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    indices = Ragged.from_binary(changes["places"], np.int32)
    return indices.values, Ragged.from_binary(changes["changes"], "f4").values


def _score_batch(batch: pa.RecordBatch, sent: Broadcast) -> Columns:
    model, settings = sent.value, sent.value.settings
    network = AttentionNetwork(settings.shape, model.tree, model.state)
    windows = model.windows(batch["ids"])
    n_batches = math.ceil(windows.values.size / _IDS_SCORED_AT_ONCE)
    batches = np.array_split(windows.values, n_batches)
    log_probs = np.concatenate(
        [network.log_chances(chunk).sum(axis=1, dtype=float) for chunk in batches]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_ids": Ragged.from_binary(
            batch["ids"], np.min_scalar_type(model.end_id)
        ).lengths,
        "score": windows.holding(log_probs).reduce() / math.log(10),
    }
