"""Queries that evaluate the classifier and its sensitivity to training data and hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordvote.operators import (
    backtest,
    calibration,
    class_tree,
    evaluation,
    influence,
    validation,
)
from wordvote.operators.classification import classify, naive_bayes
from wordvote.operators.corpus import filter_labelled, with_terms
from wordvote.operators.model import Model
from wordvote.plans.models import stored_term_counts, trained_model
from wordvote.sources.tables import Tables


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the confusion matrix on the test documents."""
    return evaluation.confusion_matrix(
        _HeldOutEvaluation(spark, table_dir).predictions()
    )


def overall_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute test accuracy, macro-averaged metrics and the prior-only baseline accuracy."""
    held_out = _HeldOutEvaluation(spark, table_dir)
    return evaluation.overall_metrics(
        held_out.predictions(keep_unscored=True), held_out.model
    )


def bootstrap_macro_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute test macro F1 with a 95% bootstrap interval to distinguish real gains from noise."""
    return evaluation.bootstrap_macro_f1(
        _HeldOutEvaluation(spark, table_dir).predictions(keep_unscored=True)
    )


def roc_auc_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class on the test documents."""
    held_out = _HeldOutEvaluation(spark, table_dir)
    return calibration.roc_auc_by_class(held_out.scores(), held_out.model.class_totals)


def calibration_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare mean confidence with accuracy in each confidence bin."""
    return calibration.calibration_bins(
        _HeldOutEvaluation(spark, table_dir).predictions()
    )


def reject_thresholds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the lowest margin threshold that gives at least 95% precision for each class."""
    return calibration.reject_thresholds(
        _HeldOutEvaluation(spark, table_dir).predictions()
    )


def fit_temperature(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit the temperature scaling parameter that calibrates the overconfident scores."""
    return calibration.fit_temperature(_HeldOutEvaluation(spark, table_dir).scores())


def cross_validate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training documents."""
    return validation.cross_validate(Tables(spark, table_dir)["train_docs"])


def leave_one_out(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute leave-one-out predictions to find mislabelled training documents."""
    return validation.leave_one_out(Tables(spark, table_dir)["train_docs"])


def learning_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute vocabulary size and test accuracy at increasing training set sizes."""
    tables = Tables(spark, table_dir)
    return validation.learning_curve(tables["train_docs"], tables["test_docs"])


def smoothing_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute test accuracy for five smoothing constants with token and document priors."""
    tables = Tables(spark, table_dir)
    return validation.smoothing_sweep(tables["train_docs"], tables["test_docs"])


def compare_scoring_modes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure how the two legacy scoring options affect the test predictions."""
    tables = Tables(spark, table_dir)
    return validation.compare_scoring_modes(tables["test_docs"], trained_model(tables))


def compare_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the stored model with a newly trained model on the same test documents."""
    tables = Tables(spark, table_dir)
    stored_model = Model.from_counts(stored_term_counts(tables))
    return evaluation.compare_models(
        tables["test_docs"], stored_model, trained_model(tables)
    )


def daily_retrain_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Backtest daily accuracy with nightly retraining on the reviewed documents."""
    tables = Tables(spark, table_dir)
    return backtest.daily_retrain_backtest(
        tables["train_docs"], tables["incoming_docs"], tables["label_reviews"]
    )


def merge_similar_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Iteratively merge the stored model's classes and report test accuracy after each step."""
    tables = Tables(spark, table_dir)
    stored_model = Model.from_counts(stored_term_counts(tables))
    return class_tree.merge_similar_classes(stored_model, tables["test_docs"])


def trace_mistakes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each training document's influence on the test misclassifications."""
    tables = Tables(spark, table_dir)
    model = trained_model(tables)
    return influence.trace_mistakes(tables["train_docs"], tables["test_docs"], model)


class _HeldOutEvaluation:
    """Fit a model on the training documents and apply it to the labelled test documents."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        tables = Tables(spark, table_dir)
        self.model = trained_model(tables)
        self.corpus = filter_labelled(tables["test_docs"])

    def predictions(self, keep_unscored: bool = False) -> DataFrame:
        return classify(
            self.corpus, self.model, ["doc_id", "label"], keep_unscored=keep_unscored
        )

    def scores(self) -> DataFrame:
        return naive_bayes(self.model).score(with_terms(self.corpus, "doc_id", "label"))
