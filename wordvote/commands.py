"""CLI wrappers for the jobs. Every command-line argument is a path or a simple option."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wordvote.jobs import classification, exchange, maintenance, release
from wordvote.operators.audits import audit_corpus_files
from wordvote.operators.class_tree import build_class_tree
from wordvote.plans import corpora, incoming, models, predictions, quality
from wordvote.sources import folders, versions
from wordvote.sources.models import load_model, save_model
from wordvote.sources.tables import read_corpus, read_table, write_table
from wordvote.streaming import corpus, learning, serving
from wordvote.streaming.arrivals import read_file_stream
from wordvote.streaming.outputs import SAVE_EVERY

FileFormat = Literal["parquet", "sequencefile"]
UnseenTermMode = Literal["laplace", "inverted"]
Tokenizer = Literal["whitespace", "space"]

COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def pack(
    spark: SparkSession,
    root: str,
    packs: str,
    only: Sequence[str] = (),
    paths: str = "",
) -> None:
    """Pack a root/pack/class/name directory tree of one-word-per-line files into SequenceFiles.

    Pass a Parquet table of paths (file_path, relative to the root) to skip the directory listing.
    """
    exchange.pack_corpus(
        spark, root, packs, only, read_table(spark, paths) if paths else None
    )


@command
def train(
    spark: SparkSession,
    training_pack: str,
    model: str,
    model_format: FileFormat = "sequencefile",
) -> None:
    """Train on a pack and save the model."""
    classification.train_model(spark, training_pack, model, model_format)


@command
def train_and_classify(
    spark: SparkSession,
    training_pack: str,
    test_pack: str,
    model: str,
    output: str,
    unseen: UnseenTermMode = "laplace",
    tokenizer: Tokenizer = "whitespace",
    model_format: FileFormat = "parquet",
) -> None:
    """Train on the training pack and write a prediction per document name in the test pack."""
    options = {"unseen": unseen, "tokenizer": tokenizer, "model_format": model_format}
    classification.train_and_classify(
        spark, training_pack, test_pack, model, output, **options
    )


@command
def classify_pack(
    spark: SparkSession,
    model: str,
    test_pack: str,
    output: str,
    unseen: UnseenTermMode = "laplace",
    tokenizer: Tokenizer = "whitespace",
) -> None:
    """Classify a pack with a saved model and write a prediction per document name."""
    classification.classify_pack(
        load_model(spark, model), test_pack, output, unseen, tokenizer
    )


@command
def evaluate(spark: SparkSession, predicted: str, test_pack: str, output: str) -> None:
    """Write and print per-class precision, recall and F1 for a pack's predictions."""
    metrics = classification.evaluate_predictions(spark, predicted, test_pack)
    write_table(metrics, output, overwrite=True).orderBy("label").show(
        100, truncate=False
    )


@command
def classify_folders(
    spark: SparkSession, root: str, output: str, resume: bool = False
) -> None:
    """Pack a directory tree, train on its training pack and classify every test file."""
    classification.classify_folders(spark, root, output, resume)


@command
def classify_table(
    spark: SparkSession,
    training: str,
    documents: str,
    model: str,
    output: str,
    overwrite: bool = False,
    plain: bool = False,
) -> None:
    """Train on a Parquet table, save the model and classify another table."""
    tables = read_table(spark, training), read_corpus(spark, documents)
    print(
        classification.classify_table(*tables, model, output, overwrite, plain).folder
    )


@command
def classify(
    spark: SparkSession, model: str, documents: str, output: str, plain: bool = False
) -> None:
    """Classify a Parquet table with a saved model or a table of term counts."""
    print(
        classification.classify_with_stored_model(
            spark, model, documents, output, plain
        ).folder
    )


@command
def audit_tree(spark: SparkSession, root: str, output: str) -> None:
    """Report which files packing would skip in a directory tree and how many lines it would drop."""
    files = folders.read_files(folders.list_files(spark, root), root)
    write_table(audit_corpus_files(files), output, overwrite=True)


@command
def import_tree(
    spark: SparkSession,
    root: str,
    output: str,
    paths: str = "",
    overwrite: bool = False,
    plain: bool = False,
) -> None:
    """Import a directory tree into one Parquet table without cleaning the text."""
    paths_df = read_table(spark, paths) if paths else None
    write_table(
        folders.read_corpus_dir(spark, root, paths=paths_df), output, overwrite, plain
    )


@command
def import_packs(
    spark: SparkSession, packs: str, output: str, overwrite: bool = False
) -> None:
    """Import all packs in a folder into one Parquet table."""
    exchange.import_packs(spark, packs, output, overwrite)


@command
def export_corpus(
    spark: SparkSession, table: str, output: str, overwrite: bool = False
) -> None:
    """Export a Parquet corpus as a pack."""
    exchange.export_corpus(read_table(spark, table), output, overwrite=overwrite)


@command
def import_counts(
    spark: SparkSession, counts: Sequence[str], model: str, overwrite: bool = False
) -> None:
    """Aggregate term count SequenceFiles from previous training runs into one Parquet model."""
    exchange.import_counts(spark, counts, model, overwrite)


@command
def add_batch(spark: SparkSession, model: str, batch: str, batch_id: str) -> None:
    """Add a table of labelled documents to a saved model. Idempotent per batch id."""
    maintenance.add_training_batch(model, read_table(spark, batch), batch_id)


@command
def update_model(spark: SparkSession, model: str, training: str, changes: str) -> None:
    """Incrementally update a saved model from the change log of its training table."""
    maintenance.update_model_from_changes(
        model, read_table(spark, training), read_table(spark, changes)
    )


@command
def apply_changes(spark: SparkSession, table: str, changes: str, output: str) -> None:
    """Apply a change log to a corpus table and write the result."""
    maintenance.apply_corpus_changes(
        read_table(spark, table), read_table(spark, changes), output
    )


@command
def prune(
    spark: SparkSession,
    model: str,
    output: str,
    min_count: int = 5,
    overwrite: bool = False,
) -> None:
    """Drop rare terms from a model and save the result."""
    maintenance.prune_model(
        load_model(spark, model).term_counts, output, min_count, overwrite
    )


@command
def merge_classes(
    spark: SparkSession, model: str, merges: int, output: str, overwrite: bool = False
) -> None:
    """Merge the two most similar classes the given number of times and save the model."""
    merged_model = build_class_tree(load_model(spark, model)).merged_model(merges)
    save_model(merged_model, output, overwrite=overwrite)


@command
def retrain_and_release(
    spark: SparkSession,
    training: str,
    changes: str,
    documents: str,
    reviews: str,
    held_out: str,
    output: str,
    resume: bool = False,
) -> None:
    """Retrain on changes and reviews, release if no regression, and classify unreviewed documents."""
    tables = (
        read_table(spark, path)
        for path in (training, changes, documents, reviews, held_out)
    )
    print(release.retrain_and_release(*tables, output, resume).folder)


@command
def query(
    spark: SparkSession,
    name: str,
    table_dir: str,
    output: str,
    overwrite: bool = False,
    plain: bool = False,
) -> None:
    """Run a predefined query on a folder of the standard tables and write the result."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is called {name}; choose from {', '.join(sorted(queries))}"
        )
    write_table(queries[name](spark, table_dir), output, overwrite, plain)


@command
def stream_pack_files(
    spark: SparkSession, files: str, output: str, every: str = ""
) -> None:
    """Clean incoming files and append them to a corpus."""
    stream = read_file_stream(spark, files, "corpus_files")
    corpus.stream_pack_files(stream, output, every).awaitTermination()


@command
def stream_corpus_changes(
    spark: SparkSession, training: str, changes: str, output: str, every: str = ""
) -> None:
    """Update a corpus's class sizes and priors from a stream of changes."""
    inputs = read_table(spark, training), read_file_stream(
        spark, changes, "corpus_changes"
    )
    corpus.stream_corpus_changes(*inputs, output, every).awaitTermination()


@command
def stream_train(
    spark: SparkSession,
    records: str,
    model: str,
    every: str = "",
    save_every: int = SAVE_EVERY,
) -> None:
    """Incrementally train a model on a stream of packed training records."""
    stream = read_file_stream(spark, records, "packed_records")
    learning.stream_train(stream, model, every, save_every).awaitTermination()


@command
def stream_learn_from_reviews(
    spark: SparkSession,
    documents: str,
    reviews: str,
    model: str,
    every: str = "",
    save_every: int = SAVE_EVERY,
) -> None:
    """Incrementally train a model on incoming documents and their reviews."""
    streams = _read_incoming_docs(spark, documents), _read_label_reviews(spark, reviews)
    learning.stream_learn_from_reviews(
        *streams, model, every, save_every
    ).awaitTermination()


@command
def stream_classify_while_learning(
    spark: SparkSession,
    training: str,
    documents: str,
    reviews: str,
    output: str,
    every: str = "",
    save_every: int = SAVE_EVERY,
) -> None:
    """Classify incoming documents while updating the model from their reviews."""
    inputs = (
        _read_incoming_docs(spark, documents),
        _read_label_reviews(spark, reviews),
        read_table(spark, training),
    )
    learning.stream_classify_while_learning(
        *inputs, output, every, save_every
    ).awaitTermination()


@command
def stream_classify(
    spark: SparkSession,
    model: str,
    documents: str,
    output: str,
    every: str = "",
    repeats_within: str = "",
) -> None:
    """Deduplicate incoming documents and classify them with a saved model."""
    inputs = _read_incoming_docs(spark, documents), load_model(spark, model)
    serving.stream_classify(*inputs, output, every, repeats_within).awaitTermination()


@command
def stream_class_mix(
    spark: SparkSession,
    model: str,
    documents: str,
    output: str,
    every: str = "",
    repeats_within: str = "",
) -> None:
    """Maintain daily counts of incoming documents by predicted class."""
    inputs = _read_incoming_docs(spark, documents), load_model(spark, model)
    serving.stream_class_mix(*inputs, output, every, repeats_within).awaitTermination()


@command
def stream_new_terms(
    spark: SparkSession,
    model: str,
    documents: str,
    output: str,
    every: str = "",
    repeats_within: str = "",
    save_every: int = SAVE_EVERY,
) -> None:
    """Maintain counts of a saved model's out-of-vocabulary terms in incoming documents."""
    inputs = _read_incoming_docs(spark, documents), load_model(spark, model).vocabulary
    query = serving.stream_new_terms(
        *inputs, output, every, repeats_within, save_every=save_every
    )
    query.awaitTermination()


@command
def stream_review_accuracy(
    spark: SparkSession,
    model: str,
    documents: str,
    reviews: str,
    output: str,
    every: str = "",
    repeats_within: str = "",
) -> None:
    """Track a saved model's daily accuracy against incoming reviews."""
    inputs = (
        _read_incoming_docs(spark, documents),
        _read_label_reviews(spark, reviews),
        load_model(spark, model),
    )
    serving.stream_review_accuracy(
        *inputs, output, every, repeats_within
    ).awaitTermination()


@command
def snapshot_model(
    spark: SparkSession, streamed: str, model: str, overwrite: bool = False
) -> None:
    """Save a snapshot of a streaming model as a regular batch model."""
    save_model(learning.read_model(spark, streamed), model, overwrite=overwrite)


@command
def current(spark: SparkSession, output: str) -> None:
    """Print the folder that holds the current version of an output."""
    print(versions.resolve_read_path(spark, output))


@command
def unused(spark: SparkSession, output: str) -> None:
    """Print an output's stale folders, which will not be read again. Nothing is deleted."""
    for folder in versions.list_stale_folders(spark, output):
        print(folder)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `wordvote.plans` functions that take ``table_dir``, keyed by name."""
    return {
        name: function
        for module in (corpora, models, predictions, quality, incoming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "table_dir" in inspect.signature(function).parameters
    }


def _read_incoming_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_file_stream(spark, folder, "incoming_docs")


def _read_label_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_file_stream(spark, folder, "label_reviews")
