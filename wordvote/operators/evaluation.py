"""Evaluate predictions against ground-truth labels.

Unless stated otherwise, predictions have one row per document with its true ``label`` and its
``predicted`` class, which is null if the model made no prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.scores import TIE_TOLERANCE
from wordvote.operators.classification import classify_with_models
from wordvote.operators.corpus import filter_labelled
from wordvote.operators.model import Model


def is_correct() -> Column:
    """Return whether the prediction matches the label, or false if either is null."""
    return F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))


def accuracy_by(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_docs``, ``n_right`` and ``accuracy`` for each group."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("label").alias("n_docs"), F.count_if(is_correct()).alias("n_right")
    )
    return counts.withColumn("accuracy", F.try_divide("n_right", "n_docs"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute ``n_docs`` per label and prediction, and its row-normalised ``label_share``."""
    label_docs = F.sum("n_docs").over(Window.partitionBy("label"))
    return _confusion_cells(predictions).withColumn(
        "label_share", F.col("n_docs") / label_docs
    )


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute tp, fp, fn, precision, recall and F1 for each true or predicted class."""
    return _metrics_from_cells(_confusion_cells(predictions))


def class_metrics_by_name(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute `class_metrics` for one prediction per ``doc_name`` and any number of true labels.

    Names without ground truth are excluded, and ground-truth rows are deduplicated.
    """
    joined = (
        ground_truth.select("label", "doc_name")
        .distinct()
        .join(predictions, "doc_name", "left")
    )
    label_outcomes = joined.select(
        "label",
        is_correct().cast("int").alias("tp"),
        (~is_correct()).cast("int").alias("fn"),
    )
    fp_flags = joined.groupBy("doc_name", "predicted").agg(
        (~F.bool_or(is_correct())).cast("int").alias("fp")
    )
    prediction_outcomes = fp_flags.select(F.col("predicted").alias("label"), "fp")
    return _aggregate_metrics(
        label_outcomes.unionByName(prediction_outcomes, allowMissingColumns=True)
    )


def overall_metrics(predictions: DataFrame, model: Model) -> DataFrame:
    """Return one row with accuracy, macro averages and the majority-class baseline accuracy."""
    log_sizes = model.class_totals.select("label", F.log("n_tokens").alias("size"))
    largest_classes = log_sizes.where(
        log_sizes.agg(F.max("size")).scalar() - F.col("size") <= TIE_TOLERANCE
    )
    majority_label = largest_classes.agg(F.min("label")).scalar()

    support = F.col("tp") + F.col("fn")
    per_class = class_metrics(predictions).withColumn(
        "is_guess", F.col("label") == majority_label
    )
    return per_class.agg(
        F.zeroifnull(F.sum(support)).alias("n_docs"),
        (F.sum("tp") / F.sum(support)).alias("accuracy"),
        F.avg("class_precision").alias("macro_precision"),
        F.avg("class_recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.when(F.col("is_guess"), support).otherwise(0)) / F.sum(support)).alias(
            "baseline_accuracy"
        ),
    )


def bootstrap_macro_f1(
    predictions: DataFrame,
    n_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with ``macro_f1`` and its Poisson bootstrap interval (``low``, ``high``).

    Each resample gives every document a Poisson(1) weight, so a confusion matrix cell with n
    documents has a Poisson(n) total. Resampling cells keeps the cost independent of corpus size.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = zip(batch["n_docs"].to_pylist(), batch["seed"].to_pylist())
            draws = [
                np.append(
                    n, np.random.default_rng(cell_seed % 2**64).poisson(n, n_resamples)
                )
                for n, cell_seed in cells
            ]
            yield batch.select(["label", "predicted"]).append_column(
                "draws", pa.array(draws, pa.list_(pa.int64()))
            )

    cells = _confusion_cells(predictions)
    seeded = cells.withColumn("seed", F.xxhash64(F.lit(seed), "label", "predicted"))
    resampled = seeded.mapInArrow(
        resample, "label string, predicted string, draws array<bigint>"
    )
    # Sample 0 holds the original counts.
    samples = resampled.select(
        "label", "predicted", F.posexplode("draws").alias("sample", "n_docs")
    )
    # Decimal addition is order-independent, so the result is exactly reproducible.
    macro_f1 = F.avg(F.col("f1").cast("decimal(20, 18)")).cast("double")
    per_sample = (
        _metrics_from_cells(samples.where(F.col("n_docs") > 0), by=["sample"])
        .groupBy("sample")
        .agg(macro_f1.alias("f1"), F.sum(F.col("tp") + F.col("fn")).alias("n_docs"))
    )
    is_original = F.col("sample") == 0
    resampled_f1 = F.when(~is_original, F.col("f1"))
    return per_sample.agg(
        F.zeroifnull(F.max(F.when(is_original, F.col("n_docs")))).alias("n_docs"),
        F.max(F.when(is_original, F.col("f1"))).alias("macro_f1"),
        F.percentile(resampled_f1, (1 - confidence_level) / 2).alias("low"),
        F.percentile(resampled_f1, (1 + confidence_level) / 2).alias("high"),
    )


def compare_models(
    corpus: DataFrame, stored_model: Model, fresh_model: Model
) -> DataFrame:
    """Count two models' correct predictions and disagreements per label of a held-out corpus."""
    predictions = classify_with_models(
        filter_labelled(corpus),
        {"stored": stored_model, "fresh": fresh_model},
        ["doc_id", "label"],
    )
    stored_correct = F.col("stored").eqNullSafe(F.col("label"))
    fresh_correct = F.col("fresh").eqNullSafe(F.col("label"))
    return predictions.groupBy("label").agg(
        F.count("*").alias("n_docs"),
        F.count_if(stored_correct & fresh_correct).alias("both_right"),
        F.count_if(stored_correct & ~fresh_correct).alias("only_stored_right"),
        F.count_if(fresh_correct & ~stored_correct).alias("only_fresh_right"),
        F.count_if(~F.col("stored").eqNullSafe(F.col("fresh"))).alias("n_disagree"),
    )


def _confusion_cells(predictions: DataFrame) -> DataFrame:
    return (
        filter_labelled(predictions)
        .groupBy("label", "predicted")
        .agg(F.count("*").alias("n_docs"))
    )


def _metrics_from_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class metrics; off-diagonal cells are fn for the label and fp for the prediction."""
    n_correct = F.when(is_correct(), F.col("n_docs"))
    n_incorrect = F.when(~is_correct(), F.col("n_docs"))
    null = F.lit(None).cast("bigint")
    outcomes = F.stack(
        F.lit(2),
        "label",
        n_correct,
        null,
        n_incorrect,
        "predicted",
        null,
        n_incorrect,
        null,
    )
    return _aggregate_metrics(
        cells.select(*by, outcomes.alias("label", "tp", "fp", "fn")), by
    )


def _aggregate_metrics(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("tp", "fp", "fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    metrics = {
        "class_precision": safe_divide(tp, tp + fp),
        "class_recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    return (
        filter_labelled(outcomes).groupBy(*by, "label").agg(*sums).withColumns(metrics)
    )
