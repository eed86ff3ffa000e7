"""Retrain on corrections and reviews, and release the new model only if it does not regress.

A run writes four outputs under its path: the ``current`` and ``candidate`` models, the release
``decision``, and the released model's ``predictions`` for unreviewed documents. A release
overwrites nothing, so both models remain loadable whichever one is selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.jobs.classification import ClassificationResult
from wordvote.jobs.stages import run_stages
from wordvote.operators import changes as change_log
from wordvote.operators.classification import classify, classify_with_models
from wordvote.operators.corpus import filter_labelled
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import Model, add_counts, count_terms, signed_term_counts
from wordvote.operators.monitoring import deduplicate_incoming, get_latest_review_labels
from wordvote.sources.models import read_model_tables, write_model
from wordvote.sources.tables import read_table
from wordvote.sources.versions import list_committed_versions, resolve_read_path

CURRENT, CANDIDATE = "current", "candidate"


def retrain_and_release(
    training: DataFrame,
    changes: DataFrame,
    incoming: DataFrame,
    reviews: DataFrame,
    holdout: DataFrame,
    output_path: str,
    resume: bool = False,
) -> ClassificationResult:
    """Train a candidate, compare it with the model trained on ``training``, and classify the backlog.

    The candidate is trained on the corpus with ``changes`` applied, plus each reviewed ``incoming``
    document labelled by its latest review. Only changed documents are re-tokenized. The candidate
    is released if it classifies at least as many ``holdout`` documents correctly as the current
    model; an empty model scores zero. Each prediction row has doc_id, predicted and score, plus the
    decision and both models' correct counts. With ``resume``, stages already committed by an
    incomplete run are skipped.
    """
    spark = training.sparkSession
    review_labels = Lookup.of(get_latest_review_labels(reviews), "doc_id")

    def load_model(name: str) -> Model:
        return read_model_tables(
            spark, resolve_read_path(spark, f"{output_path}/{name}")
        )

    def join_reviews(how: str) -> DataFrame:
        return review_labels.join_unskewed(
            deduplicate_incoming(incoming.select("doc_id", "text")), how
        )

    def train_candidate(path: str) -> None:
        revisions = change_log.compute_revisions(
            change_log.corpus_to_states(training), change_log.changes_to_states(changes)
        )
        count_deltas = signed_term_counts(revisions), count_terms(join_reviews("inner"))
        write_model(add_counts(load_model(CURRENT).term_counts, *count_deltas), path)

    def write_decision(path: str) -> None:
        models = {name: load_model(name) for name in (CURRENT, CANDIDATE)}
        classified = classify_with_models(
            filter_labelled(holdout), models, ["doc_id", "label"]
        )
        n_correct = [F.count_if(F.col(name) == F.col("label")) for name in models]
        classified.agg(
            F.when(n_correct[1] >= n_correct[0], CANDIDATE)
            .otherwise(CURRENT)
            .alias("released"),
            *(count.alias(f"{name}_right") for name, count in zip(models, n_correct)),
        ).write.parquet(path)

    def write_predictions(path: str) -> None:
        decision = read_table(spark, f"{output_path}/decision")
        row = decision.first()
        decision_cols = (
            F.lit(row[name]).cast(dtype).alias(name) for name, dtype in decision.dtypes
        )
        predictions = classify(
            join_reviews("anti"), load_released_model(spark, output_path)
        )
        predictions.select(
            "doc_id", "predicted", "score", *decision_cols
        ).write.parquet(path)

    stages = {
        CURRENT: lambda path: write_model(count_terms(training), path),
        CANDIDATE: train_candidate,
        "decision": write_decision,
        "predictions": write_predictions,
    }
    progress = run_stages(spark, output_path, stages, resume)
    predictions_path = resolve_read_path(spark, f"{output_path}/predictions")
    return ClassificationResult(
        read_table(spark, predictions_path), predictions_path, progress
    )


def load_released_model(spark: SparkSession, output_path: str) -> Model:
    """Load the model selected by the latest decision, even while a newer run is still training."""
    if not (decisions := list_committed_versions(spark, f"{output_path}/decision")):
        raise FileNotFoundError(f"{output_path} holds no release")
    released = read_table(spark, decisions[max(decisions)]).first().released
    versions = list_committed_versions(spark, f"{output_path}/{released}")
    return read_model_tables(spark, versions[max(decisions)])
