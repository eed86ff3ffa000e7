"""Save and load models as one output with ``term_counts``, ``class_totals`` and ``vocabulary``.

Parquet supports 64-bit counts and arbitrary labels. SequenceFiles are for interoperability with
MapReduce programs: keys are ``class:term``, ``class`` and ``term``, and values are 32-bit integers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.functions.keys import (
    build_record_key,
    key_label,
    key_name,
    label_validation_error,
)
from wordvote.operators.model import Model, class_totals, vocabulary
from wordvote.session import run_concurrently
from wordvote.sources.sequence_files import (
    contains_sequence_files,
    is_sequence_file,
    read_pairs,
    write_pairs,
)
from wordvote.sources.tables import write_parquet, write_tables
from wordvote.sources.versions import publish, resolve_read_path

MODEL_SCHEMAS = {
    "term_counts": "label string, term string, n bigint",
    "class_totals": "label string, n_tokens bigint",
    "vocabulary": "term string",
}


def save_model(
    model: Model, path: str, file_format: str = "parquet", overwrite: bool = False
) -> Model:
    """Publish a model's three tables atomically and return the model read back from storage."""
    if model.by:
        raise ValueError("a family of models cannot be saved as one model")
    return save_counts(model.term_counts, path, file_format, overwrite)


def save_counts(
    term_counts: DataFrame,
    path: str,
    file_format: str = "parquet",
    overwrite: bool = False,
) -> Model:
    """Like `save_model`, but take unmaterialized term counts to avoid a checkpoint."""
    spark = term_counts.sparkSession
    with publish(spark, path, overwrite) as folder:
        write_model(term_counts, folder, file_format)
    return read_model_tables(spark, folder)


def write_model(
    term_counts: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Write the term counts and derive the other two tables from them, keeping all consistent."""
    if is_sequence_file(file_format):
        tables = _model_to_records(Model.from_counts(term_counts))
        writes = (
            partial(write_pairs, pairs, f"{folder}/{name}")
            for name, pairs in tables.items()
        )
        run_concurrently(term_counts.sparkSession, writes)
    else:
        counts = write_parquet(term_counts, f"{folder}/term_counts")
        write_tables(
            folder, class_totals=class_totals(counts), vocabulary=vocabulary(counts)
        )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model saved at a path by a batch or streaming job, detecting its format.

    Counts written by programs that use 32-bit integers can overflow, so non-positive counts are
    dropped and reported in ``ignored_counts``. If there are any, or a class total does not match
    the sum of its counts, the totals and the vocabulary are rebuilt from the remaining counts.
    """
    model = read_model_tables(spark, resolve_read_path(spark, path))
    return model if _is_consistent(model) else Model.from_stored(model.term_counts)


def read_model_tables(spark: SparkSession, folder: str) -> Model:
    """Read the three model tables without validation, for a model this library has just written."""
    if not contains_sequence_files(spark, f"{folder}/class_totals"):
        schemas = MODEL_SCHEMAS.items()
        return Model(
            *(
                spark.read.schema(ddl).parquet(f"{folder}/{name}")
                for name, ddl in schemas
            )
        )
    return Model(
        split_count_keys(read_count_records(spark, f"{folder}/term_counts")),
        read_pairs(spark, f"{folder}/class_totals", MODEL_SCHEMAS["class_totals"]),
        read_pairs(spark, f"{folder}/vocabulary", "term string, one int").select(
            "term"
        ),
    )


def read_count_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw count records from SequenceFiles as ``model_key`` and ``n``."""
    return read_pairs(spark, path, "model_key string, n bigint")


def split_count_keys(records: DataFrame) -> DataFrame:
    """Parse term count records into (label, term, n), preserving colons within terms."""
    return records.select(
        key_label("model_key").alias("label"), key_name("model_key").alias("term"), "n"
    )


def _is_consistent(model: Model) -> bool:
    counts = model.term_counts.select("label", F.zeroifnull("n").alias("n"))
    by_label = counts.unionByName(model.class_totals, allowMissingColumns=True).groupBy(
        "label"
    )
    is_valid = (F.min("n") > 0) & (F.sum("n") == F.sum("n_tokens"))
    return by_label.agg(is_valid.alias("agrees")).where("agrees IS NOT TRUE").isEmpty()


def _model_to_records(model: Model) -> dict[str, DataFrame]:
    message = F.format_string(
        "label '%s' cannot be part of a key; use Parquet", "label"
    )
    is_valid_label = label_validation_error(F.col("label")).isNull()
    label = F.when(is_valid_label, F.col("label")).otherwise(F.raise_error(message))
    return {
        "term_counts": model.term_counts.select(
            build_record_key(label, "term").alias("model_key"), "n"
        ),
        "class_totals": model.class_totals.select("label", "n_tokens"),
        "vocabulary": model.vocabulary.select("term", F.lit(1).alias("one")),
    }
