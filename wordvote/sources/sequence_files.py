"""Read and write key-value DataFrames as Hadoop SequenceFiles.

Spark has no DataFrame source for this format, only the RDD methods ``sequenceFile`` and
``saveAsSequenceFile``. Their Python versions pickle every record through a Python worker, which
costs several times as much as the job itself for small records. This module calls the Scala
versions instead, so records stay in the JVM. `_WritableCodec` holds the arguments that Scala would
supply as implicits.

Compression follows the session's Hadoop configuration.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from wordvote.session import jvm_class
from wordvote.sources import storage
from wordvote.sources.versions import resolve_read_path

INT_MAX = 2**31 - 1
FILE_FORMATS = ("parquet", "sequencefile")


def is_sequence_file(file_format: str) -> bool:
    """Return whether the format is SequenceFile, raising `ValueError` if it is unsupported."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return file_format == "sequencefile"


def contains_sequence_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the first part file is named like Spark or MapReduce SequenceFile output."""
    return any(
        storage.exists(spark, f"{folder}/{part}")
        for part in ("part-00000", "part-r-00000")
    )


def read_pairs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read key-value pairs from a SequenceFile, a folder of part files, or a glob.

    String fields in ``schema`` are read from ``Text`` and integer fields from ``IntWritable``.
    """
    struct_type = StructType.fromDDL(schema)
    key_codec, value_codec = (
        _get_codec(spark, field.dataType) for field in struct_type
    )
    pair_rdd = spark._jsc.sc().sequenceFile(
        resolve_read_path(spark, path),
        spark.sparkContext.defaultParallelism,
        key_codec.class_tag,
        value_codec.class_tag,
        key_codec.reader,
        value_codec.reader,
    )
    encoder = _get_spark_class(spark, "sql.Encoders").tuple(
        key_codec.encoder, value_codec.encoder
    )
    df = DataFrame(spark._jsparkSession.createDataset(pair_rdd, encoder).toDF(), spark)
    return df.toDF(*struct_type.names).to(struct_type)


def write_pairs(pairs: DataFrame, folder: str) -> None:
    """Write text keys with text or 32-bit integer values to a new folder, one file per partition."""
    spark = pairs.sparkSession
    if isinstance(pairs.schema[1].dataType, IntegralType):
        pairs = _with_32_bit_counts(pairs)
    key_codec, value_codec = (
        _get_codec(spark, field.dataType) for field in pairs.schema
    )
    encoder = _get_spark_class(spark, "sql.Encoders").tuple(
        key_codec.encoder, value_codec.encoder
    )
    _get_spark_class(spark, "rdd.RDD").rddToSequenceFileRDDFunctions(
        getattr(pairs._jdf, "as")(encoder).rdd(),
        key_codec.class_tag,
        value_codec.class_tag,
        key_codec.writer,
        value_codec.writer,
    ).saveAsSequenceFile(folder, jvm_class(spark, "scala.Option").empty())


def _with_32_bit_counts(pairs: DataFrame) -> DataFrame:
    key_col, count_col = pairs.columns
    message = F.format_string(
        "count %d of '%s' does not fit 32 bits; use Parquet", count_col, key_col
    )
    fits_int32 = F.col(count_col).between(-INT_MAX - 1, INT_MAX)
    return pairs.select(
        key_col,
        F.when(fits_int32, F.col(count_col).cast("int")).otherwise(
            F.raise_error(message)
        ),
    )


class _WritableCodec(NamedTuple):
    """The Scala class tag, encoder and Writable converters for one column type."""

    class_tag: Any
    encoder: Any
    reader: Any
    writer: Any


def _get_codec(spark: SparkSession, data_type: DataType) -> _WritableCodec:
    if isinstance(data_type, IntegralType):
        encoder = _get_spark_class(spark, "sql.Encoders").scalaInt()
        reader = _get_spark_class(spark, "WritableConverter").intWritableConverterFn()
        writer = _get_spark_class(spark, "WritableFactory").intWritableFactory()
    else:
        encoder = _get_spark_class(spark, "sql.Encoders").STRING()
        reader = _get_spark_class(
            spark, "WritableConverter"
        ).stringWritableConverterFn()
        writer = _get_spark_class(spark, "WritableFactory").stringWritableFactory()
    return _WritableCodec(encoder.clsTag(), encoder, reader, writer)


def _get_spark_class(spark: SparkSession, name: str) -> Any:
    return jvm_class(spark, f"org.apache.spark.{name}")
