"""End-to-end batch jobs for training, classification and evaluation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.functions.keys import KEY_SEPARATOR
from wordvote.jobs.exchange import write_packs_from_tree
from wordvote.jobs.progress import Progress, log
from wordvote.jobs.stages import run_stages
from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import (
    check_scoring_mode,
    classify,
    classify_by_name,
)
from wordvote.operators.corpus import true_labels, unpack_records
from wordvote.operators.evaluation import class_metrics_by_name
from wordvote.operators.model import Model, count_terms
from wordvote.sources import storage
from wordvote.sources.models import load_model, save_counts, write_model
from wordvote.sources.packs import (
    TEST_PACK,
    TRAINING_PACK,
    read_corpus_seq,
    read_packs,
    read_records,
)
from wordvote.sources.predictions import read_predictions, write_predictions
from wordvote.sources.tables import read_corpus, read_table, write_table
from wordvote.sources.versions import check_writable, resolve_read_path


class ClassificationResult(NamedTuple):
    """A classification job's predictions, output ``folder`` and run statistics."""

    predictions: DataFrame
    folder: str
    progress: Progress
    ignored_counts: int = 0


def train_model(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    model_format: str = "sequencefile",
) -> Model:
    """Train on a pack and save the model, overwriting any existing one.

    SequenceFiles cannot store a class with 2^31 or more tokens; the job fails with an explicit
    error in that case.
    """
    counts = count_terms(read_corpus_seq(spark, training_path))
    return save_counts(counts, model_path, model_format, overwrite=True)


def classify_pack(
    model: Model,
    test_path: str,
    predictions_path: str,
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
) -> DataFrame:
    """Classify a pack by document name and overwrite the prediction SequenceFiles.

    The returned predictions also include the top ``score``, which the files do not store.
    """
    corpus = read_corpus_seq(model.term_counts.sparkSession, test_path)
    predictions = materialize(
        classify_by_name(corpus, model, unseen=unseen, tokenizer=tokenizer)
    )
    write_predictions(predictions, predictions_path, "sequencefile", overwrite=True)
    return predictions


def train_and_classify(
    spark: SparkSession,
    training_path: str,
    test_path: str,
    model_path: str,
    predictions_path: str,
    *,
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
    model_format: str = "parquet",
) -> ClassificationResult:
    """Run the main job: `train_model` on the training pack, then `classify_pack` on the test pack.

    Scoring reloads the saved model, so it starts only after all three model tables are committed.
    Pass ``unseen="inverted", tokenizer="space"`` for legacy scoring.
    """
    check_scoring_mode(unseen, tokenizer)
    check_writable(spark, predictions_path, overwrite=True)
    progress = Progress()
    with progress.stage("train"):
        model = train_model(spark, training_path, model_path, model_format)
    with progress.stage("classify"):
        predictions = classify_pack(
            model, test_path, predictions_path, unseen, tokenizer
        )
    return ClassificationResult(
        predictions, resolve_read_path(spark, predictions_path), progress
    )


def classify_table(
    training: DataFrame,
    documents: DataFrame,
    model_path: str,
    predictions_path: str,
    overwrite: bool = False,
    plain: bool = False,
) -> ClassificationResult:
    """Train on a (label, text) table, save the model and classify a (doc_id, text) table.

    See `write_table` for the ``plain`` option.
    """
    check_writable(training.sparkSession, predictions_path, overwrite and not plain)
    progress = Progress()
    with progress.stage("train"):
        model = save_counts(count_terms(training), model_path, overwrite=overwrite)
    with progress.stage("classify"):
        predictions = classify(documents, model).select("doc_id", "predicted")
        predictions = write_table(predictions, predictions_path, overwrite, plain)
    return ClassificationResult(
        predictions,
        resolve_read_path(training.sparkSession, predictions_path),
        progress,
    )


def classify_with_stored_model(
    spark: SparkSession,
    model_path: str,
    documents_path: str,
    predictions_path: str,
    plain: bool = False,
) -> ClassificationResult:
    """Classify a table with a stored model, overwriting any existing predictions.

    ``model_path`` is a saved or streaming model, or any (label, term, n) table that can be
    aggregated into one. Rows with non-positive counts are ignored, and their number is reported.
    """
    progress = Progress()
    with progress.stage("load"):
        has_model_tables = storage.exists(
            spark, f"{resolve_read_path(spark, model_path)}/class_totals"
        )
        if has_model_tables:
            model = load_model(spark, model_path)
        else:
            model = Model.from_stored(read_table(spark, model_path))
        log.info("ignored %d count rows that are not positive", model.ignored_counts)
    with progress.stage("classify"):
        documents = read_corpus(spark, documents_path)
        predictions = classify(documents, model).select("doc_id", "predicted")
        predictions = write_table(
            predictions, predictions_path, overwrite=True, plain=plain
        )
    return ClassificationResult(
        predictions,
        resolve_read_path(spark, predictions_path),
        progress,
        model.ignored_counts,
    )


def classify_folders(
    spark: SparkSession, root: str, output_path: str, resume: bool = False
) -> ClassificationResult:
    """Pack a directory tree, train on its ``training`` pack and classify every ``test`` file.

    Writes ``packs``, ``model`` and ``predictions`` under the output path. All stages of a run share
    a version number, which ``resume`` uses to skip stages an incomplete run already committed.
    """
    packs_path = f"{output_path}/packs"
    model_path = f"{output_path}/model"

    def read_pack_corpus(pack: str) -> DataFrame:
        return unpack_records(
            read_packs(spark, packs_path).where(F.col("pack") == pack)
        )

    def predict(folder: str) -> None:
        key_columns = ["label", "doc_name"]
        predictions = classify(
            read_pack_corpus(TEST_PACK), load_model(spark, model_path), key_columns
        )
        predictions.select(*key_columns, "predicted").write.parquet(folder)

    stages = {
        "packs": lambda folder: write_packs_from_tree(spark, root, folder),
        "model": lambda folder: write_model(
            count_terms(read_pack_corpus(TRAINING_PACK)), folder
        ),
        "predictions": predict,
    }
    progress = run_stages(spark, output_path, stages, resume)
    folder = resolve_read_path(spark, f"{output_path}/predictions")
    return ClassificationResult(read_predictions(spark, folder), folder, progress)


def evaluate_predictions(
    spark: SparkSession, predictions_path: str, test_path: str
) -> DataFrame:
    """Compute per-class precision, recall and F1 for predictions written by `train_and_classify`.

    Records whose key has no colon are unlabelled, so they are excluded from the ground truth.
    """
    records = read_records(spark, test_path).where(
        F.col("record_key").contains(KEY_SEPARATOR)
    )
    predictions = read_predictions(spark, predictions_path, "sequencefile")
    return class_metrics_by_name(predictions, true_labels(records))
