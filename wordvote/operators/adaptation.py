"""Semi-supervised learning from unlabelled documents (doc_id, text), which must be unique.

Every iteration is checkpointed, so query plans stay short and losing an executor costs only one
iteration.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.functions.arrays import constant_vector
from wordvote.operators.checkpoints import materialize, materialize_all, measure
from wordvote.operators.classification import (
    NEGLIGIBLE_PROBABILITY,
    classify,
    naive_bayes,
)
from wordvote.operators.corpus import with_terms
from wordvote.operators.counted import (
    CountedShards,
    get_count_matrix,
    get_doc_lengths,
    log_likelihoods,
)
from wordvote.operators.decisions import (
    decisions_to_predictions,
    compute_decisions,
    decisions_schema,
    empty_predictions,
    deduplicate_documents,
)
from wordvote.operators.dense import sum_by_index, sum_over_rows
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import (
    Model,
    add_class_totals,
    add_counts,
    class_priors,
    count_class_tokens,
    count_terms,
    filter_counts_to_corpus,
    vocabulary,
)
from wordvote.operators.scorer import assign_slots
from wordvote.operators.shards import Arrays, Shard, ShardedMatrix, softmax
from wordvote.tasks import Columns

# Expected counts are quantized to this step. With add-one smoothing, finer precision would be lost
# to rounding in the scores anyway, and dropping it makes the many tiny posteriors cheap to store.
_COUNT_PRECISION = 2.0**-44


def em_with_unlabelled(
    model: Model, unlabelled: DataFrame, iterations: int = 5
) -> DataFrame:
    """Adapt a model by expectation-maximisation (Nigam et al., 2000), then classify the documents.

    Each iteration adds every document's counts, weighted by its class posteriors, to the labelled
    counts. The vocabulary covers both labelled and unlabelled documents from the start.
    """
    unlabelled = deduplicate_documents(
        materialize(unlabelled.select("doc_id", "text")), "doc_id"
    )
    slots = assign_slots(model.class_totals)
    if not slots.n_rows or unlabelled.isEmpty():
        return empty_predictions(unlabelled, slots)
    term_counts = slots.join(model.term_counts).select(
        "term", F.col("slot").cast("int"), "n"
    )
    class_tokens = slots.frame.select("slot", "n_tokens").toDF("place", "value")

    with CountedShards(
        unlabelled, term_counts, model.vocabulary, slots.n_rows
    ) as shards:
        em_state = _EMState(sum_by_index(class_tokens, slots.n_rows), shards.n_terms)
        # The first step has no posteriors yet, so it scores with the labelled counts only.
        for _ in range(iterations + 1):
            em_state.step(shards)
        decisions = materialize(
            shards.read(em_state.result, decisions_schema(unlabelled))
        )
    return decisions_to_predictions(decisions, slots)


class _EMState:
    """Per-class token totals sent to tasks. Posteriors (``beliefs``) are stored in the shards."""

    def __init__(self, labelled_tokens: np.ndarray, vocab_size: int):
        self.labelled_tokens = labelled_tokens
        self.vocab_size = vocab_size
        self.class_tokens = labelled_tokens

    def step(self, shards: ShardedMatrix) -> None:
        """Add the expected counts to the labelled counts, then recompute the posteriors."""
        expected_tokens = shards.step(
            self._beliefs, self._update, len(self.class_tokens), _quantize_counts
        )
        self.class_tokens = self.labelled_tokens + expected_tokens

    def result(self, shard: Shard) -> Columns:
        """Return the shard's decisions from the last step."""
        names = "slot", "score", "margin", "confidence"
        return {"doc_id": shard.ids, **{name: shard.state[name] for name in names}}

    def _beliefs(self, shard: Shard) -> np.ndarray:
        return shard.state.get(
            "beliefs", np.zeros((len(shard), len(self.class_tokens)))
        )

    def _update(
        self, shard: Shard, counts: np.ndarray, _: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        counts += get_count_matrix(shard, len(self.class_tokens))
        scores = log_likelihoods(shard, counts, self.class_tokens, self.vocab_size)
        scores += np.log(self.class_tokens / self.class_tokens.sum())
        posteriors = softmax(scores)
        return {"beliefs": posteriors, **compute_decisions(scores)}, (
            posteriors * get_doc_lengths(shard)[:, None]
        ).sum(0)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.rint(counts / _COUNT_PRECISION) * _COUNT_PRECISION


def self_training(
    model: Model, unlabelled: DataFrame, iterations: int = 5, min_margin: float = 5.0
) -> DataFrame:
    """Iteratively pseudo-label documents with a margin of at least ``min_margin`` and retrain.

    Returns, per document, the iteration that labelled it (``adopted_round``, or null) and
    ``predicted``, its pseudo-label or else the final model's prediction. Retraining is incremental:
    it only adds the counts of newly labelled documents.
    """
    remaining = materialize(unlabelled.select("doc_id", "text"))
    # Only the counts of these documents' terms are read or updated; the rest reduce to two constants.
    counts = materialize(filter_counts_to_corpus(remaining, model.term_counts))
    totals = materialize(model.class_totals)
    n_unlisted = model.stats["vocab_size"] - vocabulary(counts).count()

    def predict_remaining() -> DataFrame:
        return classify(
            remaining,
            Model(counts, totals, vocabulary(counts), unlisted_terms=n_unlisted),
        )

    results = []
    for iteration in range(1, iterations + 1):
        confident = predict_remaining().where(F.col("margin") >= min_margin)
        pseudo_labels = Lookup.of(
            confident.select("doc_id", "predicted"), "doc_id", as_table=True
        )
        if not pseudo_labels.n_rows:
            break
        results.append(
            pseudo_labels.frame.withColumn("adopted_round", F.lit(iteration))
        )
        newly_labelled = pseudo_labels.join_unskewed(remaining).withColumnRenamed(
            "predicted", "label"
        )
        counts, totals, remaining = materialize_all(
            add_counts(counts, count_terms(newly_labelled)),
            add_class_totals(totals, count_class_tokens(newly_labelled)),
            pseudo_labels.join_unskewed(remaining, "anti"),
        )
    remaining_predictions = predict_remaining().select(
        "doc_id", F.lit(None).cast("int").alias("adopted_round"), "predicted"
    )
    return reduce(DataFrame.unionByName, results, remaining_predictions)


def estimate_class_shares(
    model: Model, unlabelled: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each class's ``prior`` and estimated ``class_share`` (Saerens et al., 2002).

    Starting from the priors, each iteration sets the shares to the mean of the posteriors they
    imply. Texts are scored only once; each iteration just reweights those scores and averages them.
    """
    scored = naive_bayes(model).score(with_terms(unlabelled, "doc_id")).select("scores")
    scored, stats = measure(scored, n_docs=F.count("*"))
    classes = assign_slots(class_priors(model.class_totals)).frame
    priors_by_slot = F.sort_array(F.collect_list(F.struct("slot", "prior")))["prior"]
    shares = priors = np.array(classes.agg(priors_by_slot).first()[0])

    def reweight_posteriors(scores: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            shifted = scores + np.log(shares / priors)
        odds = np.exp(shifted - shifted.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    for _ in range(iterations if stats["n_docs"] and len(priors) else 0):
        shares = (
            sum_over_rows(scored, reweight_posteriors, len(priors)) / stats["n_docs"]
        )

    shares_col = constant_vector(np.where(shares < NEGLIGIBLE_PROBABILITY, 0.0, shares))
    return classes.select(
        "label",
        "prior",
        F.get(shares_col, F.col("slot").cast("int")).alias("class_share"),
    )
