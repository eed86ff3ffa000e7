"""Incremental updates to stored corpora, models and predictions.

Each job atomically publishes one new version with all of its changes, including the history of
what has been applied. An interrupted job leaves the previous version intact, and reruns are
idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.jobs.progress import log
from wordvote.operators import changes as change_log
from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import classify_with_models
from wordvote.operators.model import (
    Model,
    add_counts,
    count_terms,
    drop_rare_terms,
    fit,
    apply_count_deltas,
    signed_term_counts,
    filter_valid_counts,
)
from wordvote.sources import storage
from wordvote.sources.models import MODEL_SCHEMAS, load_model, save_counts
from wordvote.sources.tables import empty_table, read_table, write_table, write_tables
from wordvote.sources.versions import (
    list_committed_versions,
    publish,
    resolve_read_path,
)

# History tables, stored alongside a model's counts, that track applied batches and changes.
HISTORY_SCHEMAS = {
    "applied_batches": "batch_id string",
    "applied_changes": change_log.STATE_SCHEMA,
}
MOVED_COUNTS_SCHEMA = "label string, term string, n_before bigint, n_after bigint"


def add_training_batch(model_path: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of labelled documents to a saved model, skipping batch ids already applied.

    Returns the model's term counts with each row's ``merge_status`` from the latest batch.
    """
    spark = batch.sparkSession
    history = _read_history(spark, model_path)
    if history["applied_batches"].where(F.col("batch_id") == batch_id).isEmpty():
        model, _ = apply_count_deltas(load_model(spark, model_path), count_terms(batch))
        merge_status = (
            F.when(F.col("n_before") == 0, "inserted")
            .when(F.col("n_before") == F.col("n"), "unchanged")
            .otherwise("updated")
        )
        model = replace(
            model,
            term_counts=model.term_counts.withColumn("merge_status", merge_status),
        )
        batch_id_df = spark.sql("SELECT :id AS batch_id", {"id": batch_id})
        history["applied_batches"] = history["applied_batches"].unionByName(batch_id_df)
        _publish_model(model_path, model, **history)
    else:
        log.info("batch %s is already part of %s", batch_id, model_path)
    schema = f"{MODEL_SCHEMAS['term_counts']}, merge_status string"
    return read_table(spark, f"{model_path}/term_counts", schema)


def update_model_from_changes(
    model_path: str, corpus: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update a saved model from a change log, reading only changed documents.

    ``corpus`` must hold the documents as originally trained on, including added batches. The model
    tracks the latest change per document, so logs may overlap or arrive out of order. Returns the
    counts changed by this call, with ``n_before`` and ``n_after``.
    """
    spark = corpus.sparkSession
    history = _read_history(spark, model_path)
    known_states = change_log.corpus_to_states(corpus).unionByName(
        history["applied_changes"]
    )
    revisions = materialize(
        change_log.compute_revisions(
            known_states, change_log.changes_to_states(changes)
        )
    )
    if revisions.isEmpty():
        return empty_table(spark, MOVED_COUNTS_SCHEMA)

    model, changed_counts = apply_count_deltas(
        load_model(spark, model_path), signed_term_counts(revisions)
    )
    history["applied_changes"] = change_log.get_latest_states(
        history["applied_changes"].unionByName(change_log.get_new_states(revisions))
    )
    changed_counts = changed_counts.select(
        "label", "term", "n_before", F.col("n").alias("n_after")
    )
    _publish_model(model_path, model, moved_counts=changed_counts, **history)
    return read_table(spark, f"{model_path}/moved_counts", MOVED_COUNTS_SCHEMA)


def prune_model(
    term_counts: DataFrame, model_path: str, min_count: int = 5, overwrite: bool = False
) -> Model:
    """Drop terms that occur fewer than ``min_count`` times and save the remaining counts.

    The result is a new model with no history of applied batches or changes.
    """
    pruned_counts = drop_rare_terms(
        add_counts(filter_valid_counts(term_counts)), min_count
    )
    return save_counts(pruned_counts, model_path, overwrite=overwrite)


def apply_corpus_changes(corpus: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Apply a change log to a corpus, publish it to ``path/documents`` and read it back.

    Changes of unknown type go to ``path/rejected``. ``corpus`` may be read from ``path`` itself.
    """
    spark = corpus.sparkSession
    documents = change_log.apply_changes(corpus, changes)
    with publish(spark, path, overwrite=True) as folder:
        write_tables(
            folder,
            documents=documents,
            rejected=change_log.get_rejected_changes(changes),
        )
    return spark.read.schema(documents.schema).parquet(f"{folder}/documents")


def rescore_after_changes(
    corpus: DataFrame, changes: DataFrame, documents: DataFrame, predictions_path: str
) -> DataFrame:
    """Reclassify documents after changes to the training corpus and upsert the predictions.

    In the returned table, ``predicted`` is the class after the changes and ``predicted_before`` is
    the class under the original corpus. Existing rows for other documents are preserved.
    """
    spark = corpus.sparkSession
    old_model = fit(corpus)
    revisions = change_log.compute_revisions(
        change_log.corpus_to_states(corpus), change_log.changes_to_states(changes)
    )
    new_model = Model.from_counts(
        add_counts(old_model.term_counts, signed_term_counts(revisions))
    )
    predictions = classify_with_models(
        documents, {"predicted": new_model, "predicted_before": old_model}
    )
    if list_committed_versions(spark, predictions_path):
        unmatched_predictions = read_table(spark, predictions_path).join(
            documents, "doc_id", "anti"
        )
        predictions = predictions.unionByName(
            unmatched_predictions, allowMissingColumns=True
        )
    return write_table(predictions, predictions_path, overwrite=True)


def _publish_model(path: str, model: Model, **others: DataFrame) -> None:
    with publish(model.term_counts.sparkSession, path, overwrite=True) as folder:
        write_tables(
            folder,
            term_counts=model.term_counts.drop("n_before"),
            class_totals=model.class_totals,
            vocabulary=model.vocabulary,
            **others,
        )


def _read_history(spark: SparkSession, model_path: str) -> dict[str, DataFrame]:
    folder = resolve_read_path(spark, model_path)

    def read_or_empty(name: str, schema: str) -> DataFrame:
        if storage.exists(spark, f"{folder}/{name}"):
            return read_table(spark, f"{folder}/{name}", schema)
        return empty_table(spark, schema)

    return {
        name: read_or_empty(name, schema) for name, schema in HISTORY_SCHEMAS.items()
    }
