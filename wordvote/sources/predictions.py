"""Read and write predictions as Parquet, or as SequenceFiles mapping document name to class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.sources.sequence_files import is_sequence_file, read_pairs, write_pairs
from wordvote.sources.tables import read_table, write_table
from wordvote.sources.versions import publish


def write_predictions(
    predictions: DataFrame,
    path: str,
    file_format: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Publish predictions and return them read back from storage.

    Parquet keeps every column. SequenceFiles keep only the first column, as the document name,
    and ``predicted``.
    """
    if not is_sequence_file(file_format):
        return write_table(predictions, path, overwrite)
    spark = predictions.sparkSession
    doc_name = F.col(predictions.columns[0]).cast("string").alias("doc_name")
    with publish(spark, path, overwrite) as folder:
        write_pairs(predictions.select(doc_name, "predicted"), folder)
    return read_predictions(spark, path, file_format)


def read_predictions(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current predictions. SequenceFiles yield ``doc_name`` and ``predicted``."""
    if is_sequence_file(file_format):
        return read_pairs(spark, path, "doc_name string, predicted string")
    return read_table(spark, path)
