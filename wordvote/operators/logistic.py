"""Multinomial logistic regression on the same tokens, as a baseline for the count-based models.

Spark ML keeps several copies of the full term-by-class matrix in one process, which does not scale
to an unbounded vocabulary. Here all terms have weights, split into two alternately updated blocks.

A bounded set of *common* terms accounts for nearly all the curvature, and so for nearly all the
iterations. Their weights are sent to the shards, and each iteration transfers only their gradient.
Step sizes follow Barzilai and Borwein (1988). Scores are centred, which decouples the weights from
the unpenalised intercepts and reduces the number of iterations to about ten.

The optimal weights of the remaining *rare* terms are a linear combination of training residuals, so
the fit stores one row of dual variables (``held``) per document. A dual ascent step (Shalev-Shwartz
and Zhang, 2013) moves them towards the current residuals. Only these steps shuffle a vector per
term, and a large corpus needs just one or two.

The documents to classify are stored in the same shards, where they are scored with zero residuals.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.functions.text import count_tokens, damped_frequencies
from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import filter_labelled, with_terms
from wordvote.operators.decisions import (
    decisions_to_predictions,
    compute_decisions,
    decisions_schema,
    empty_predictions,
    deduplicate_documents,
)
from wordvote.operators.dense import sum_by_index
from wordvote.operators.model import class_sizes
from wordvote.operators.scorer import assign_slots
from wordvote.operators.shards import Arrays, Shard, ShardedMatrix, softmax
from wordvote.tasks import Columns

# Number of terms in the common block. Affects the optimisation path, but not the optimum.
COMMON_TERMS = 2**13

_FIRST_STEP = 0.5
# Scales the intercept updates so that their curvature is close to that of a typical weight.
_INTERCEPT_PACE = 3.0
# Curvature of a single document's loss, which exceeds that of the penalty only in a tiny corpus.
_DOCUMENT_CURVATURE = 0.1
# Guard bits kept in the rare-term vectors beyond the precision that the tolerance requires.
_SPARE_BITS = 6
# Sentinel slot for the documents to classify.
_UNLABELLED = -1
_TINY = 1e-30


def classify_logistic(
    training: DataFrame,
    documents: DataFrame,
    penalty: float = 5e-5,
    tolerance: float = 0.04,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit on a corpus (doc_id, label, text) and predict labels for documents (doc_id, text).

    Features are ln(1 + occurrences) of the training terms, L2-normalised. The fit minimises the
    mean log loss plus ``penalty`` times the sum of squared weights. It stops once the gradient
    bounds the relative error of the weights by ``tolerance``, and raises `ArithmeticError` if it
    has not converged after ``max_iterations``.
    """
    size_lookup, n_docs = class_sizes(training)
    slots = assign_slots(size_lookup.frame)
    if not n_docs:
        return empty_predictions(documents, slots)
    priors = slots.frame.select("slot", F.col("class_docs") / n_docs).toDF(
        "place", "value"
    )

    # A training document's id is only used to assign it to a shard.
    shard_key = F.hash("doc_id", "text").try_cast(documents.schema["doc_id"].dataType)
    examples = slots.join(filter_labelled(training)).select(
        shard_key.alias("doc_id"), "slot", "text"
    )
    unlabelled = deduplicate_documents(documents, "doc_id").withColumn(
        "slot", F.lit(_UNLABELLED)
    )
    corpus = examples.unionByName(unlabelled)
    features = with_terms(corpus, "doc_id", "slot", tokenizer=damped_frequencies)
    n_tokens = corpus.agg(F.sum(count_tokens("text") + 1)).first()[0]

    with ShardedMatrix(features, n_tokens, slots.n_rows) as shards:
        shards.step(_example_scales, _store_term_masses, 0)
        optimizer = _GradientDescent(
            *_select_common_terms(shards),
            sum_by_index(priors, slots.n_rows),
            n_docs,
            2 * penalty,
        )
        if not any(optimizer.step(shards, tolerance) for _ in range(max_iterations)):
            raise ArithmeticError(
                f"the logistic fit has not converged in {max_iterations} steps"
            )
        decisions = materialize(
            shards.read(optimizer.fit.result, decisions_schema(documents))
        )
    return decisions_to_predictions(decisions, slots)


class _FitState:
    """Model parameters that are shared by all documents and sent to the tasks.

    Shard state holds each document's L2 normalisation factor (``scale``) and each term's feature
    sum (``mass``). Once the rare terms have weights, it also holds the dual variables that define
    those weights (``held``) and the resulting ``scores``.
    """

    def __init__(self, terms: np.ndarray, biases: np.ndarray, total_ridge: float):
        self.terms = terms
        self.biases = biases
        self.total_ridge = total_ridge
        self.weights = np.zeros((len(terms), len(biases)), np.float32)

    def result(self, shard: Shard) -> Columns:
        """Return the decisions for the shard's unlabelled documents."""
        is_unlabelled = shard.state["slot"] == _UNLABELLED
        scores = self._scores(self._common(shard, is_unlabelled))
        return {
            "doc_id": shard.ids.filter(is_unlabelled),
            **compute_decisions(scores[is_unlabelled]),
        }

    def slopes(self, shard: Shard) -> np.ndarray:
        """Compute a shard's partial sums for one gradient step.

        In order: an upper bound on the rare weights' squared gradient norm, their squared norm, the
        residuals summed per class, and the same residuals weighted by each common term's features.
        """
        common_shard = self._common(shard, shard.state["slot"] != _UNLABELLED)
        residuals = self._errors(common_shard)
        duals = shard.state.get("held", 0)
        rare_grad_sq = self._overlaps(shard) @ ((residuals - duals) ** 2).sum(axis=1)
        rare_weight_sq = -np.sum(duals * shard.state.get("scores", 0), dtype=float)
        squared_norms = (
            rare_grad_sq / self.total_ridge**2,
            rare_weight_sq / self.total_ridge,
        )
        per_term = common_shard.per_term(residuals * shard.state["scale"][:, None])
        return np.concatenate(
            [squared_norms, residuals.sum(axis=0), per_term.ravel()], dtype=np.float32
        )

    def coefficients(self, shard: Shard) -> np.ndarray:
        """Return each document's contribution to the next rare weights, per unit feature value."""
        return (
            self._next_held(shard) * shard.state["scale"][:, None] / -self.total_ridge
        )

    def with_rare_weights(
        self, shard: Shard, weights: np.ndarray, _: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        """Return the new shard state, given the rare weights aggregated from `coefficients`."""
        scale = shard.state["scale"]
        mass = shard.state["mass"]
        scores = self._rare(shard).times(weights) * scale[:, None]
        return dict(
            scale=scale, mass=mass, held=self._next_held(shard), scores=scores
        ), np.zeros(0)

    def _next_held(self, shard: Shard) -> np.ndarray:
        """Return the dual variables moved towards the residuals, damped to avoid overshooting."""
        residuals = self._errors(
            self._common(shard, shard.state["slot"] != _UNLABELLED)
        )
        duals = shard.state.get("held", 0)
        squared_diffs = (residuals - duals) ** 2
        probs = np.maximum(np.maximum(residuals, duals) + self._truth(shard), _TINY)
        curvatures = squared_diffs.sum(axis=1) / np.maximum(
            (squared_diffs / probs).sum(axis=1), _TINY
        )
        damping = 1 + curvatures * self._overlaps(shard) / self.total_ridge
        return duals + (residuals - duals) / damping[:, None]

    def _overlaps(self, shard: Shard) -> np.ndarray:
        """Return each document's rare-term dot product with the sum of all training examples."""
        rare_shard = self._rare(shard)
        products = rare_shard.values * shard.state["mass"][rare_shard.places]
        return np.bincount(rare_shard.rows, products, len(shard)) * shard.state["scale"]

    def _errors(self, common_shard: Shard) -> np.ndarray:
        is_labelled = common_shard.state["slot"][:, None] != _UNLABELLED
        return (
            softmax(self._scores(common_shard)) - self._truth(common_shard)
        ) * is_labelled

    def _scores(self, common_shard: Shard) -> np.ndarray:
        scores = common_shard.times(self.weights) * common_shard.state["scale"][:, None]
        return scores + common_shard.state.get("scores", 0) + self.biases

    def _truth(self, shard: Shard) -> np.ndarray:
        return shard.state["slot"][:, None] == np.arange(len(self.biases))

    def _common(self, shard: Shard, documents: np.ndarray) -> Shard:
        """Select the common-term entries of the masked documents, reindexed to ``self.terms``."""
        filtered = shard.only(
            np.isin(shard.terms, self.terms)[shard.places] & documents[shard.rows]
        )
        term_indices = np.searchsorted(self.terms, shard.terms)[filtered.places]
        return replace(filtered, places=term_indices, terms=self.terms)

    def _rare(self, shard: Shard) -> Shard:
        return shard.only(~np.isin(shard.terms, self.terms)[shard.places])


class _GradientDescent:
    """Gradient descent on the common weights, with dual ascent when the rare gradient dominates."""

    def __init__(
        self,
        terms: np.ndarray,
        masses: np.ndarray,
        priors: np.ndarray,
        n_docs: int,
        ridge: float,
    ):
        self.fit = _FitState(terms, np.log(priors), n_docs * ridge)
        self.means = masses / n_docs
        self.shares = priors
        self.n_docs = n_docs
        self.ridge = ridge
        curvature_ratio = max(1.0, _DOCUMENT_CURVATURE / (n_docs * ridge))
        self.length = _FIRST_STEP / curvature_ratio
        self.intercept_pace = _INTERCEPT_PACE * curvature_ratio
        self.earlier = None
        self.n_steps = 0
        self.has_rare_weights = False

    def step(self, shards: ShardedMatrix, tolerance: float) -> bool:
        """Update one block and return whether the combined gradient was within tolerance."""
        fit = self.fit
        sums = shards.total(fit.slopes)
        (rare_grad_sq, rare_weight_sq), residuals = sums[:2], sums[2:].reshape(
            -1, len(self.shares)
        )
        gradient = (
            fit.weights
            + (residuals[1:] - np.outer(self.means, residuals[0])) / fit.total_ridge
        )
        mean_residual = residuals[0] / self.n_docs
        intercept_rates = self.intercept_pace / self.shares
        full_gradient = np.append(
            gradient, mean_residual * np.sqrt(intercept_rates / self.ridge)
        )

        common_grad_sq = full_gradient @ full_gradient
        threshold = tolerance**2 * max(
            np.sum(fit.weights**2, dtype=float) + rare_weight_sq, 1.0
        )
        within_tolerance = common_grad_sq + rare_grad_sq <= threshold
        needs_rare_weights = rare_grad_sq > 0 and not self.has_rare_weights
        if (
            needs_rare_weights
            if within_tolerance
            else rare_grad_sq > 4 * common_grad_sq
        ):
            n_bits = _SPARE_BITS - math.floor(math.log2(np.clip(tolerance, _TINY, 1)))
            quantize = partial(_round_to_bits, n_bits=n_bits)
            shards.step(fit.coefficients, fit.with_rare_weights, 0, quantize)
            self.earlier, self.has_rare_weights = None, True
            return False

        self._adapt_length(full_gradient)
        fit.weights = (fit.weights - self.length * gradient).astype(np.float32)
        fit.biases = fit.biases - self.length * (
            intercept_rates * mean_residual - self.means @ gradient
        )
        return within_tolerance

    def _adapt_length(self, gradient: np.ndarray) -> None:
        if self.earlier is not None:
            grad_diff = self.earlier - gradient
            if (curvature := self.earlier @ grad_diff) > 0:
                self.length *= curvature / (grad_diff @ grad_diff)
        # A slowly decaying cap ensures convergence even where Barzilai-Borwein steps would cycle.
        self.length = min(self.length, 20 / (20 + self.n_steps))
        self.earlier = gradient
        self.n_steps += 1


def _unit_scales(shard: Shard) -> np.ndarray:
    """Return each document's L2 normalisation factor, or 0 for an empty document."""
    norms = np.sqrt(np.bincount(shard.rows, shard.values**2, len(shard)))
    return np.divide(1, norms, out=np.zeros(len(shard)), where=norms > 0)


def _example_scales(shard: Shard) -> np.ndarray:
    return (_unit_scales(shard) * (shard.state["slot"] != _UNLABELLED))[:, None]


def _store_term_masses(
    shard: Shard, masses: np.ndarray, _: np.ndarray
) -> tuple[Arrays, np.ndarray]:
    """Store term masses and document scales, ignoring zero-mass (unseen) terms in the norms."""
    in_vocabulary = shard.only(masses[shard.places, 0] > 0)
    return {"scale": _unit_scales(in_vocabulary), "mass": masses[:, 0]}, np.zeros(0)


def _select_common_terms(shards: ShardedMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `COMMON_TERMS` terms by mass, sorted by term, and their masses."""
    candidates = shards.read(
        partial(_top_terms_by_mass, count=COMMON_TERMS), "term long, mass float"
    )
    top_terms = (
        candidates.distinct()
        .orderBy(F.desc("mass"), "term")
        .limit(COMMON_TERMS)
        .toArrow()
    )
    terms, first_indices = np.unique(
        top_terms["term"].to_numpy().view("u8"), return_index=True
    )
    return terms, top_terms["mass"].to_numpy()[first_indices].astype(float)


def _top_terms_by_mass(shard: Shard, count: int) -> Columns:
    terms = shard.terms.view("i8")
    masses = shard.state["mass"]
    top_indices = np.lexsort((terms, -masses))[: min(count, np.count_nonzero(masses))]
    return {"term": terms[top_indices], "mass": masses[top_indices]}


def _round_to_bits(numbers: np.ndarray, n_bits: int) -> np.ndarray:
    """Round to single-precision values with at most ``n_bits`` significant bits."""
    mantissas, exponents = np.frexp(numbers.astype(np.float32))
    return np.ldexp(np.rint(np.ldexp(mantissas, n_bits)), exponents - n_bits)
