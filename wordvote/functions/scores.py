"""Column expressions over a document's array of per-class log scores.

Classes are sorted by label in ascending order, so ties resolve to the bytewise smallest label.
All expressions operate on a single row and require no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordvote.functions.arrays import array_sum, bind

# Scores within this tolerance of the maximum count as ties; smaller gaps are floating-point noise.
TIE_TOLERANCE = 1e-9


def subtract_max_score(scores: Column | str) -> Column:
    """Subtract the maximum from each score to keep `exp` numerically stable on long documents."""
    return bind(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda score: score - max_score),
    )


def best_position(scores: Column | str) -> Column:
    """Return the zero-based index of the highest score (argmax), ignoring nulls."""
    is_max = bind(
        F.array_max(scores),
        lambda max_score: F.transform(
            scores, lambda score: max_score - score <= TIE_TOLERANCE
        ),
    )
    return (F.array_position(is_max, True) - 1).cast("int")


def best_label(labels: Column | str, scores: Column | str) -> Column:
    """Return the label with the highest score, or null if there are no classes."""
    return F.get(labels, best_position(scores))


def top_k_indices(scores: Column | str, count: int) -> Column:
    """Return the indices of the top ``count`` scores by taking the argmax of those remaining."""

    def append_next_best(selected: Column, _: Column) -> Column:
        remaining = F.transform(
            scores, lambda score, i: F.when(~F.array_contains(selected, i), score)
        )
        return F.array_append(selected, bind(remaining, best_position))

    return F.aggregate(
        F.slice(scores, 1, count), F.array().cast("array<int>"), append_next_best
    )


def margin(scores: Column | str) -> Column:
    """Return the difference between the top two scores, or 0 for a single class."""
    sorted_scores = F.sort_array(scores, asc=False)
    return F.coalesce(
        bind(sorted_scores, lambda ranked: F.get(ranked, 0) - F.get(ranked, 1)),
        F.lit(0.0),
    )


def leads(scores: Column | str) -> Column:
    """Return each score minus the maximum of the other scores, or 0 for a single class."""
    return bind(
        margin(scores),
        lambda top_margin: F.transform(
            subtract_max_score(scores),
            lambda gap: F.when(gap < 0, gap).otherwise(top_margin),
        ),
    )


def _odds(scores: Column | str) -> Column:
    return bind(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda score: F.exp(score - max_score)),
    )


def posteriors(scores: Column | str) -> Column:
    """Convert log scores to probabilities that sum to 1 (softmax)."""

    def normalize(odds: Column) -> Column:
        return bind(
            array_sum(odds), lambda total: F.transform(odds, lambda x: x / total)
        )

    return bind(_odds(scores), normalize)


def confidence(scores: Column | str) -> Column:
    """Return the probability of the predicted class, or null if there are no classes."""
    return F.try_divide(F.lit(1.0), array_sum(_odds(scores)))


def round_for_ranking(value: Column | str) -> Column:
    """Round a value so that rankings do not depend on floating-point summation order."""
    return F.round(value, 6)
