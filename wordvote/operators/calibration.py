"""Calibration metrics for classifier scores: ROC AUC, confidence bins and rejection thresholds.

``scored`` tables come from `Scorer.score` and ``predictions`` from `Scorer.predict`, both with the
document's true ``label``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.functions.scores import leads, round_for_ranking
from wordvote.operators.checkpoints import measure
from wordvote.operators.classification import explode_class_scores
from wordvote.operators.dense import sum_over_rows
from wordvote.operators.evaluation import is_correct
from wordvote.operators.ranking import with_running_totals

# Loss gradients this small are floating-point noise.
_FLAT_TOLERANCE = 1e-13
_STEP_TOLERANCE = 1e-10


def roc_auc_by_class(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each ``label`` in ``classes``.

    Documents are ranked by lead: their score for the class minus their highest other score. A
    running count of the negatives below each lead avoids joining positives to negatives.
    """
    is_positive = F.col("label") == F.col("candidate")
    lead_scores = scored.select(
        "label",
        "labels",
        leads("scores").alias("scores"),
        (F.size("labels") > 1).alias("has_rival"),
    )
    lead_counts = (
        explode_class_scores(lead_scores)
        .groupBy("candidate", "has_rival", round_for_ranking("score").alias("lead"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative = with_running_totals(
        lead_counts, ["candidate"], ["lead"], {"negatives_so_far": "negatives"}
    )
    concordant_pairs = F.col("positives") * (
        F.col("negatives_so_far") - F.col("negatives") / 2
    )
    n_positive = F.zeroifnull(F.sum("positives"))
    n_negative = F.zeroifnull(F.sum("negatives"))
    u_statistic = F.sum(F.when(F.col("has_rival"), concordant_pairs))
    return (
        cumulative.withColumnRenamed("candidate", "label")
        .unionByName(classes.select("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            F.try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
                "auc"
            ),
        )
    )


def calibration_bins(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the document count, mean confidence and accuracy of each confidence bin."""
    bin_index = F.least(
        F.lit(n_bins - 1), F.floor(n_bins * F.col("confidence") + 1e-9)
    ).cast("int")
    return predictions.groupBy(bin_index.alias("conf_bin")).agg(
        F.count("*").alias("n_docs"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(is_correct().cast("double")).alias("accuracy"),
    )


def reject_thresholds(predictions: DataFrame, min_precision_pct: int = 95) -> DataFrame:
    """Find the lowest margin threshold that meets the target precision for each predicted class."""
    margin_counts = predictions.groupBy(
        "predicted", round_for_ranking("margin").alias("margin")
    ).agg(F.count("*").alias("docs"), F.count_if(is_correct()).alias("hits"))
    cumulative = with_running_totals(
        margin_counts,
        ["predicted"],
        [F.desc("margin")],
        {"n_accepted": "docs", "n_right": "hits"},
    )

    def when_target_met(column: str) -> Column:
        return F.when(
            100 * F.col("n_right") >= min_precision_pct * F.col("n_accepted"),
            F.col(column),
        )

    return cumulative.groupBy("predicted").agg(
        F.sum("docs").alias("n_docs"),
        F.min(when_target_met("margin")).alias("min_margin"),
        F.zeroifnull(F.max(when_target_met("n_accepted"))).alias("n_accepted"),
        F.zeroifnull(F.max(when_target_met("n_right"))).alias("n_right"),
    )


class _LogLoss(NamedTuple):
    """Mean log loss and its first two derivatives at an inverse temperature (``sharpness``)."""

    sharpness: float
    value: float
    slope: float
    curvature: float


def fit_temperature(scored: DataFrame, max_temperature: float = 1000.0) -> DataFrame:
    """Return one row with the temperature in [1, ``max_temperature``] that minimizes log loss.

    Documents whose label is not one of the model's classes are excluded. Scores are materialized
    once, and each iteration runs a single aggregation over them.
    """
    label_index = (F.array_position("labels", F.col("label")) - 1).cast("int")
    labelled_scores, metrics = measure(
        scored.where(label_index >= 0).select(label_index.alias("own"), "scores"),
        n_docs=F.count("*"),
    )

    def compute_loss(inv_temperature: float) -> _LogLoss:
        def compute_row_losses(
            label_indices: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            rows = np.arange(len(scores))
            top_indices = scores.argmax(axis=1)
            shifted = scores - scores[rows, top_indices, None]
            # Exclude the top class's odds of 1 so that `log1p` preserves losses far below 1e-16.
            odds = np.exp(inv_temperature * shifted)
            odds[rows, top_indices] = 0
            odds_sum = odds.sum(axis=1)
            label_score = shifted[rows, label_indices]
            mean, mean_square = (
                (odds * shifted**power).sum(axis=1) / (1 + odds_sum) for power in (1, 2)
            )
            loss = np.log1p(odds_sum) - inv_temperature * label_score
            return np.column_stack([loss, mean - label_score, mean_square - mean**2])

        return _LogLoss(
            inv_temperature,
            *(
                sum_over_rows(labelled_scores, compute_row_losses, 3)
                / metrics["n_docs"]
            ).tolist(),
        )

    result = dict.fromkeys(("temperature", "loss_before", "loss_after"))
    if metrics["n_docs"]:
        baseline = compute_loss(1.0)
        best = _minimize_loss(compute_loss, 1 / max_temperature, baseline)
        result.update(
            temperature=1 / best.sharpness,
            loss_before=baseline.value,
            loss_after=min(best.value, baseline.value),
        )
    return labelled_scores.sparkSession.range(1, numPartitions=1).select(
        F.lit(metrics["n_docs"]).cast("bigint").alias("n_docs"),
        *(F.lit(value).cast("double").alias(name) for name, value in result.items()),
    )


def _minimize_loss(
    loss_fn: Callable[[float], _LogLoss], lower_bound: float, upper_point: _LogLoss
) -> _LogLoss:
    """Minimize a convex loss with Newton's method, bisecting if a step would leave the bracket."""
    if upper_point.slope <= _FLAT_TOLERANCE:
        return upper_point
    point = loss_fn(lower_bound)
    low = lower_bound
    high = lower_bound if point.slope >= 0 else upper_point.sharpness
    while high - low > _STEP_TOLERANCE * high:
        step = point.slope / point.curvature if point.curvature > 0 else math.inf
        if abs(step) <= _STEP_TOLERANCE * point.sharpness:
            break
        target = point.sharpness - step
        point = loss_fn(target if low < target < high else math.sqrt(low * high))
        low, high = (
            (point.sharpness, high) if point.slope < 0 else (low, point.sharpness)
        )
    return point
